"""Incremental jobs that keep stored fact tables up to date and are safe to replay or restart.

Each job creates its table or extends one written by a load. Only input files that no earlier run has processed are
read, and rows of erased accounts are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from playtally.functions.columns import all_not_null
from playtally.operators.facts import (
    keep_first_received,
    latest_session_uploads,
    upload_order,
)
from playtally.operators.frames import union_by_name
from playtally.operators.prepare import screen
from playtally.plans.batches import Batch, arrival_period, table_delivery
from playtally.session import run_concurrently
from playtally.sources.partitioned import (
    BATCH_COLUMN,
    PartitionedTable,
    OverwriteTable,
    UpsertTable,
)
from playtally.sources.schema import GAME_EVENTS, PURCHASES, SESSIONS, TEXT, Table
from playtally.sources.tables import DATE_COLUMN, DataSet, open_source_and_target
from playtally.sources.tombstones import Tombstones


def append_fact_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    daily: bool = False,
) -> DataFrame:
    """Append events and purchases in batches, deduplicated by id, and return stored row counts per table and date.

    Rows are batched by arrival month, or by arrival day if `daily`. Late-arriving rows are appended to the partition
    for their event date. Rows missing a player or timestamp are quarantined. `batches` counts the arrival periods
    that added rows.
    """
    source, target = open_source_and_target(spark, data_dir, output_dir)

    def append_and_count(table: Table) -> DataFrame:
        stored_df = append_arrivals(source, target, table, daily).read()
        return stored_df.groupBy(lit(table.name).alias("table_name"), DATE_COLUMN).agg(
            count("*").alias("row_count"),
            count_distinct("player_id").alias("players"),
            count_distinct(arrival_period(daily)).alias("batches"),
        )

    return union_by_name(
        run_concurrently(spark, append_and_count, (GAME_EVENTS, PURCHASES))
    )


def upsert_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    daily: bool = False,
    complete_only: bool = False,
) -> DataFrame:
    """Upsert the latest upload of each session into a table partitioned by start date, and return that table.

    Rows are batched by arrival month, or by arrival day if `daily`. With `complete_only`, uploads missing a player
    or start time are ignored.
    """
    source, target = open_source_and_target(spark, data_dir, output_dir)
    return upsert_uploads(source, target, daily, complete_only).read().drop(DATE_COLUMN)


def append_arrivals(
    source: DataSet, target: DataSet, table: Table, daily: bool
) -> UpsertTable:
    """Append new rows to a fact table whose rows are immutable."""
    stored, tombstones, (key,) = (
        UpsertTable(target, table),
        Tombstones(target),
        table.primary_key,
    )
    quarantine_schema = Table(
        f"{table.name}_arrivals", {**table.columns, "reason": TEXT}
    )
    quarantine_table = PartitionedTable(
        target.quarantine, quarantine_schema, {BATCH_COLUMN: TEXT}
    )

    def append_batch(batch: Batch) -> None:
        if not stored.begin(batch.name):
            return
        OverwriteTable(target.quarantine, quarantine_schema).begin(batch.name)
        valid_df, rejected_df = screen(
            tombstones.screen(batch.rows), "player_id", table.time_column
        )
        existing_df = (
            quarantine_table.read([f"{batch.month}*"])
            .filter(col(BATCH_COLUMN) != batch.name)
            .select(key)
            .distinct()
        )
        quarantine_table.replace_partition(
            rejected_df.join(existing_df, key, "left_anti"), batch.name
        )
        # A redelivered row has the same timestamp, so duplicates can only be in this batch's date partitions.
        existing_df = stored.read(stored.dates_of(batch.rows))
        stored.append(
            keep_first_received(valid_df, key).join(existing_df, key, "left_anti"),
            batch.name,
        )

    with table_delivery(source, target, table) as delivery:
        delivery.for_each_batch(delivery.read(table), append_batch, daily)
    return stored


def upsert_uploads(
    source: DataSet, target: DataSet, daily: bool, complete_only: bool
) -> UpsertTable:
    """Upsert new session uploads."""
    stored = UpsertTable(target, SESSIONS)
    tombstones = Tombstones(target)

    def upsert_batch(batch: Batch) -> None:
        uploads = (
            batch.rows.filter(all_not_null("player_id", SESSIONS.time_column))
            if complete_only
            else batch.rows
        )
        stored.upsert(
            latest_session_uploads(tombstones.screen(uploads)),
            batch.name,
            precedence=upload_order(),
        )

    with table_delivery(source, target, SESSIONS) as delivery:
        delivery.for_each_batch(delivery.read(SESSIONS), upsert_batch, daily)
    return stored
