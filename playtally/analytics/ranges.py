"""Period-over-period comparison of activity and revenue between a date range and the preceding one of equal length."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    pmod,
    to_date,
    try_divide,
    when,
)

from playtally.functions.columns import all_not_null, record, explode_records, total
from playtally.functions.money import CENTS_PER_EURO
from playtally.operators.facts import player_activity, deduplicate_purchases
from playtally.operators.frames import union_by_name
from playtally.sources.schema import PURCHASES, SESSIONS
from playtally.sources.tables import load

# Maps each metric to the divisor that converts it to its reporting unit (e.g. cents to euros).
_METRICS = {
    "active_players": 1.0,
    "session_count": 1.0,
    "payers": 1.0,
    "revenue_eur": CENTS_PER_EURO,
}


def date_range_report(
    spark: SparkSession, warehouse_dir: str, *, first_day: date, last_day: date
) -> DataFrame:
    """Compare a date range with the preceding one, per day and overall. Only those two ranges are read."""
    if last_day < first_day:
        raise ValueError("The last day must not lie before the first")
    previous_first_day = first_day - (last_day - first_day) - timedelta(days=1)
    sessions, purchases = load(
        spark, warehouse_dir, SESSIONS, PURCHASES, days=(previous_first_day, last_day)
    )
    return compare_ranges(sessions, purchases, first_day, last_day)


def compare_ranges(
    sessions: DataFrame, purchases: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return `value`, the preceding range's `previous_value` and `ratio` per `period` (a day or `all`) and `metric`."""
    num_days = (last_day - first_day).days + 1
    offset = datediff("day", lit(first_day))
    periods = array(
        date_add(lit(first_day), pmod(offset, num_days)).cast("string"), lit("all")
    )

    def explode_periods(df: DataFrame) -> DataFrame:
        in_range = df.filter(offset.between(-num_days, num_days - 1))
        return in_range.withColumn("period", explode(periods)).withColumn(
            "is_current", offset >= 0
        )

    priced_purchases = purchases.filter(all_not_null("purchase_time_utc", "price_eur"))
    sales = deduplicate_purchases(
        priced_purchases,
        to_date("purchase_time_utc").alias("day"),
        "player_id",
        "price_eur",
    )
    payers = count_distinct(when(col("price_eur") > 0, col("player_id"))).alias(
        "payers"
    )
    activity_aggs = map(
        expr,
        (
            "count(DISTINCT player_id) active_players",
            "count(DISTINCT session_id) session_count",
        ),
    )
    date_spine = sessions.sparkSession.range(num_days).select(
        (lit(first_day) + col("id").cast("int")).alias("day")
    )
    metrics = union_by_name(
        [
            explode_periods(player_activity(sessions, "session_id"))
            .groupBy("period", "is_current")
            .agg(*activity_aggs),
            explode_periods(sales)
            .groupBy("period", "is_current")
            .agg(payers, F.sum("price_eur").alias("revenue_eur")),
            explode_periods(date_spine),
        ]
    )
    is_current = col("is_current")
    comparisons = (
        record(
            metric=name,
            value=total(name, is_current) / divisor,
            previous_value=total(name, ~is_current) / divisor,
        )
        for name, divisor in _METRICS.items()
    )
    return (
        metrics.groupBy("period")
        .agg(explode_records(comparisons))
        .withColumn("ratio", try_divide("value", "previous_value"))
    )
