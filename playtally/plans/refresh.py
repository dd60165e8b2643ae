"""Incrementally refresh active user and revenue KPIs, restating periods affected by late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, row_number, to_date, when

from playtally.analytics.dashboard import (
    DAU_DAILY,
    MAU_MONTHLY,
    REVENUE_DAILY,
    WAU_WEEKLY,
)
from playtally.functions.columns import all_not_null, record, explode_records
from playtally.functions.money import cents_to_euros
from playtally.functions.periods import GRAINS, day_key, month_key
from playtally.operators.facts import player_activity
from playtally.operators.frames import union_by_name
from playtally.plans.batches import Batch, find_new_delivery
from playtally.plans.publish import upsert_kpis
from playtally.sources.keyed import KeyedTable
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.schema import LONG, PURCHASES, SESSIONS, TEXT, Table
from playtally.sources.tables import DataSet, open_source_and_target

REVENUE = "revenue_eur"
_REFRESHED_DATASETS = (DAU_DAILY, WAU_WEEKLY, MAU_MONTHLY, REVENUE_DAILY)

# Every KPI is a sum over distinct members: a player contributes 1, and a purchase contributes its price in cents.
# A member is attributed to its earliest arrival month; `moved_from` is the later month it was previously counted in.
_MEMBER_KEY = ["metric", "period", "member_id"]
_MEMBERS = Table(
    "kpi_members",
    {
        "metric": TEXT,
        "period": TEXT,
        "member_id": LONG,
        "amount": LONG,
        "batch_month": TEXT,
        "moved_from": TEXT,
    },
)
_DELTAS = Table(
    "kpi_gains",
    {
        "batch_month": TEXT,
        "metric": TEXT,
        "period": TEXT,
        "members": LONG,
        "amount": LONG,
    },
    primary_key=("batch_month", "metric", "period"),
)


class KpiState:
    """Incremental KPI state: the members counted so far, and the delta to each KPI per arrival month.

    Each refresh is a numbered step whose members only count once its deltas are committed. An interrupted step is
    therefore overwritten by the next one, and replayed rows have no effect.
    """

    def __init__(self, target: DataSet) -> None:
        # `month` is the month in which the period starts.
        self._members = PartitionedTable(
            target, _MEMBERS, {"step": LONG, "month": TEXT}
        )
        self._gains = KeyedTable(target, _DELTAS)

    def refresh(self, batch: Batch) -> None:
        """Apply a batch of `kpi_facts`, reading stored members only from the affected month partitions."""
        step = self._gains.next_batch()
        incoming_df = _members(batch.rows).withColumn("batch_month", lit(batch.month))
        month_filter = col("month").isin(
            [row.month for row in incoming_df.select("month").distinct().collect()]
        )
        existing_df = self._members.read().filter(month_filter & (col("step") < step))
        first_seen_df = existing_df.groupBy(*_MEMBER_KEY).agg(
            F.min("batch_month").alias("moved_from")
        )
        updates_df = incoming_df.join(first_seen_df, _MEMBER_KEY, "left").filter(
            "moved_from IS NULL OR batch_month < moved_from"
        )
        self._members.replace_partition(updates_df, str(step))

        addition = record(
            batch_month=col("batch_month"), members=1, amount=col("amount")
        )
        retraction = record(
            batch_month=col("moved_from"), members=-1, amount=-col("amount")
        )
        deltas_df = self._members.read([str(step)]).select(
            "metric", "period", explode_records([addition, retraction])
        )
        self._gains.add(deltas_df.filter(all_not_null("batch_month")), step)

    def change_log(self) -> DataFrame:
        """Return each KPI value per arrival month in which it appears or changes. A purchase and its refund net out."""
        running_window = Window.partitionBy("metric", "period").orderBy("batch_month")
        running_total = F.sum("amount").over(running_window)
        value = when(col("metric") == REVENUE, cents_to_euros(running_total)).otherwise(
            running_total
        )
        derived_columns = {
            "value": value,
            "restated": row_number().over(running_window) > 1,
        }
        monthly_df = (
            self._gains.read().filter("members > 0").withColumns(derived_columns)
        )
        return monthly_df.filter("amount <> 0 OR NOT restated").drop(
            "members", "amount"
        )


def kpi_facts(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the KPI input rows: `day` and `received_at`, plus either a `player_id` or a `purchase_id` and price."""
    valid_purchases = purchases.filter(all_not_null("purchase_time_utc", "price_eur"))
    sales = valid_purchases.select(
        to_date("purchase_time_utc").alias("day"),
        "received_at",
        "purchase_id",
        "price_eur",
    )
    return union_by_name([player_activity(sessions, "received_at"), sales])


def _members(facts: DataFrame) -> DataFrame:
    activity_records = [
        record(
            metric=grain.metric,
            period=grain.key("day"),
            month=month_key(grain.start("day")),
            member_id=col("player_id"),
            amount=1,
        )
        for grain in GRAINS
    ]
    revenue_record = record(
        metric=REVENUE,
        period=day_key("day"),
        month=month_key("day"),
        member_id=col("purchase_id"),
        amount=col("price_eur"),
    )
    return (
        facts.select(explode_records([*activity_records, revenue_record]))
        .filter(all_not_null("member_id"))
        .distinct()
    )


def _latest_kpi_values(change_log: DataFrame, dataset: Table) -> DataFrame:
    period, metric = dataset.columns
    by_period = change_log.filter(col("metric") == metric).groupBy(
        col("period").alias(period)
    )
    return by_period.agg(max_by("value", "batch_month").alias(metric))


def refresh_kpis_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the published DAU, WAU, MAU and revenue using only new input files, and return the change log.

    Each period's value covers all rows this job has processed for the output directory, in this run or earlier ones.
    """
    source, target = open_source_and_target(spark, data_dir, output_dir)
    state = KpiState(target)
    with find_new_delivery(
        source, [SESSIONS, PURCHASES], target.location("kpis", "batches")
    ) as delivery:
        if not delivery.new_files:
            return state.change_log()
        delivery.for_each_batch(
            kpi_facts(delivery.read(SESSIONS), delivery.read(PURCHASES)), state.refresh
        )
        change_log = target.save(state.change_log(), "kpi_change_log")
        upsert_kpis(
            {
                dataset.name: _latest_kpi_values(change_log, dataset)
                for dataset in _REFRESHED_DATASETS
            },
            target,
        )
    return change_log
