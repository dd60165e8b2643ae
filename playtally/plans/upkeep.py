"""Warehouse maintenance: initial load, incremental batches, membership changes, erasures and exports.

Each stage is a standalone job that takes the warehouse as its output, so a scheduler can run them separately and in
any order after the load. They also work on a warehouse written by `load_warehouse` or `import_database_dump`.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    to_date,
)

from playtally.functions.columns import all_not_null
from playtally.operators.facts import best_rows, upload_order
from playtally.operators.frames import union_by_name
from playtally.operators.joins import resolve_duplicates
from playtally.plans.batches import table_delivery
from playtally.plans.erasure import erase_accounts
from playtally.plans.incremental import append_arrivals, upsert_uploads
from playtally.plans.ingest import merge_membership_changes
from playtally.plans.publish import write_kpis
from playtally.session import run_concurrently
from playtally.sources.progress import ProgressTracker
from playtally.sources.schema import (
    ACCOUNT_REVIEWS,
    EXPERIMENT_ASSIGNMENTS,
    GAME_EVENTS,
    LONG,
    PURCHASES,
    WAREHOUSE_TABLES,
    Table,
)
from playtally.sources.tables import DATE_COLUMN, DataSet, open_source_and_target
from playtally.sources.tombstones import Tombstones

FIRST_BATCH_DAY = date(2025, 5, 1)


def maintain_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    before: date = FIRST_BATCH_DAY,
    daily: bool = False,
    verdict: str = "bot",
) -> DataFrame:
    """Bring a warehouse up to date with the input, and return row, player and null counts per table and date.

    A warehouse that does not exist yet is backfilled with the data received before the cutoff date `before`. The
    remaining facts are added in monthly or `daily` batches, and membership changes are merged. Accounts reviewed
    with the given `verdict` are then erased, and the KPIs are published under `kpis`. The job is idempotent: the
    next run completes an interrupted one, and replayed input has no effect.
    """
    source, warehouse = open_source_and_target(spark, data_dir, output_dir)
    if not _is_loaded(warehouse):
        _load_history_tables(source, warehouse, before)
    update_jobs = [
        partial(append_arrivals, source, warehouse, GAME_EVENTS, daily),
        partial(append_arrivals, source, warehouse, PURCHASES, daily),
        partial(upsert_uploads, source, warehouse, daily, complete_only=True),
        partial(merge_membership_changes, spark, data_dir, warehouse.folder),
    ]
    run_concurrently(spark, lambda job: job(), update_jobs)
    erase_reviewed_accounts(spark, data_dir, warehouse.folder, verdict=verdict)
    write_kpis(warehouse, warehouse.within("kpis"))
    return _summarize_tables(warehouse)


def load_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    before: date = FIRST_BATCH_DAY,
) -> DataFrame:
    """Backfill a warehouse with the facts received `before` a date, and return row, player and null counts per date.

    Unlike `load_warehouse`, this does not reject orphan rows, since their parents may arrive later. Facts that have a
    player and a timestamp are deduplicated to the latest row per id, and each player keeps their first assignment
    per experiment. All seven tables are overwritten, but previously erased accounts stay erased.
    """
    source, warehouse = open_source_and_target(spark, data_dir, output_dir)
    _load_history_tables(source, warehouse, before)
    return _summarize_tables(warehouse)


def erase_reviewed_accounts(
    spark: SparkSession, reviews_dir: str, output_dir: str, *, verdict: str = "bot"
) -> DataFrame:
    """Erase from a warehouse every account with a row in `account_reviews` that exactly matches `verdict`."""
    reviews = DataSet(spark, reviews_dir).read(ACCOUNT_REVIEWS)
    return erase_accounts(spark, output_dir, reviews.filter(col("verdict") == verdict))


def _load_history_tables(source: DataSet, warehouse: DataSet, before: date) -> None:
    raw_tables = source.read_all(WAREHOUSE_TABLES)
    tombstones = Tombstones(warehouse)

    def load_table(table: Table) -> None:
        warehouse.write(
            _deduplicate_history(
                tombstones.screen(raw_tables[table.name]), table, before
            ),
            table,
        )
        if table.time_column:
            table_delivery(source, warehouse, table).mark_loaded(before)

    _history_progress(warehouse).mark_done("load", "started")
    run_concurrently(source.spark, load_table, WAREHOUSE_TABLES)
    _history_progress(warehouse).mark_done("load", "finished")


def _deduplicate_history(rows: DataFrame, table: Table, before: date) -> DataFrame:
    if table is EXPERIMENT_ASSIGNMENTS:
        first_assignment = F.min(struct("assigned_at_utc", "variant")).alias("first")
        return (
            rows.groupBy(*table.primary_key)
            .agg(first_assignment)
            .select(*table.primary_key, "first.*")
        )
    if not table.time_column:
        return rows
    valid_df = rows.filter(
        all_not_null("player_id", table.time_column)
        & (to_date(upload_order()) < before)
    )
    (key,) = table.primary_key
    return resolve_duplicates(
        valid_df, key, partial(best_rows, key=key, precedence=upload_order())
    )


def _history_progress(warehouse: DataSet) -> ProgressTracker:
    return ProgressTracker(warehouse.spark, warehouse.location("history", "progress"))


def _is_loaded(warehouse: DataSet) -> bool:
    """Return whether `load_history` has finished or, if it never ran, whether another job wrote all the tables."""
    load_status = _history_progress(warehouse).stamp_of("load")
    return (
        all(warehouse.holds(table.name) for table in WAREHOUSE_TABLES)
        if load_status is None
        else load_status == "finished"
    )


def _summarize_tables(warehouse: DataSet) -> DataFrame:
    def summarize_table(table: Table) -> DataFrame:
        row_date = (
            to_date(table.time_column) if table.time_column else lit(None).cast("date")
        )
        player_count = (
            count_distinct("player_id")
            if "player_id" in table.columns
            else lit(0).cast(LONG)
        )
        nulls_per_row = sum(isnull(name).cast(LONG) for name in table.columns)
        by_date = warehouse.read(table).groupBy(
            lit(table.name).alias("table_name"), row_date.alias(DATE_COLUMN)
        )
        return by_date.agg(
            count("*").alias("row_count"),
            player_count.alias("players"),
            F.sum(nulls_per_row).alias("null_values"),
        )

    return union_by_name(
        run_concurrently(warehouse.spark, summarize_table, WAREHOUSE_TABLES)
    )
