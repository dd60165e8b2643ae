"""Streaming revenue metrics computed from purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtally.functions.clock import add_hours, hour_start
from playtally.functions.columns import all_not_null
from playtally.functions.money import cents_to_euros
from playtally.sources.keyed import KeyedTable
from playtally.sources.schema import LONG, PURCHASES, TEXT, TIME, Table
from playtally.sources.tables import open_source_and_target
from playtally.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    read_stream,
    run_stream,
)

HOURLY_REVENUE = Table(
    "hourly_revenue",
    {
        "hour_start": TIME,
        "platform": TEXT,
        "purchase_count": LONG,
        "cents": LONG,
        "late_count": LONG,
        "late_cents": LONG,
    },
    primary_key=("hour_start", "platform"),
)


def stream_hourly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    late_after_hours: int = 24,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update revenue per hour and platform, and return the stored metrics.

    Redelivered purchases are deduplicated with no time limit. Purchases that reached the collector late are counted
    in separate columns, so that finalized totals do not change, and are also written to `late_purchases.parquet`.
    """
    source, target = open_source_and_target(spark, data_dir, output_dir)
    valid_purchases = read_stream(source, PURCHASES, pace).filter(
        all_not_null("purchase_time_utc", "price_eur")
    )
    metrics_table = KeyedTable(target, HOURLY_REVENUE)
    is_late = (
        col("received_at") > add_hours("purchase_time_utc", late_after_hours)
    ).eqNullSafe(True)

    def process_batch(purchases: DataFrame, batch_id: int) -> None:
        target.save_batch(purchases.filter(is_late), "late_purchases", batch_id)
        late_flag = is_late.cast(LONG)
        on_time_flag = (~is_late).cast(LONG)
        revenue_cols = {
            "hour_start": hour_start("purchase_time_utc"),
            "purchase_count": on_time_flag,
            "cents": on_time_flag * col("price_eur"),
            "late_count": late_flag,
            "late_cents": late_flag * col("price_eur"),
        }
        metrics_table.add(purchases.withColumns(revenue_cols), batch_id)

    run_stream(
        deduplicate_stream(valid_purchases, "purchase_id"),
        process_batch,
        target,
        HOURLY_REVENUE.name,
        pace,
    )
    return metrics_table.read().select(
        "hour_start",
        "platform",
        "purchase_count",
        cents_to_euros("cents").alias("revenue_eur"),
        "late_count",
        cents_to_euros("late_cents").alias("late_revenue_eur"),
    )
