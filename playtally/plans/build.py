"""Jobs that build or backfill warehouse tables from reports, receipts and player profiles."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playtally.game import (
    LAUNCH_DATE,
    SEASON_DAYS,
    SEED,
    SHOP_EXPERIMENT,
    VARIANT_WEIGHTS,
)
from playtally.operators import prepare
from playtally.operators.facts import latest_session_uploads
from playtally.operators.frames import union_by_name
from playtally.operators.sampling import draw_variants
from playtally.session import run_concurrently
from playtally.sources import files
from playtally.sources.schema import (
    EXPERIMENT_ASSIGNMENTS,
    GAME_EVENTS,
    MATCH_REPORTS,
    PLAYERS,
    PRODUCT_CATALOG,
    PURCHASES,
    SESSION_REPORTS,
    SESSIONS,
    STORE_RECEIPTS,
    Table,
)
from playtally.sources.tables import DataSet, open_source_and_target


def _write_with_quarantine(
    target: DataSet, rows: DataFrame, table: Table, rejected_df: DataFrame, feed: Table
) -> DataFrame:
    """Overwrite `table` and the quarantine of its source `feed`, then read the table back."""
    output_table = table.as_uploaded()
    writes = (
        lambda: target.write(rows, output_table),
        lambda: target.quarantine.save(rejected_df, feed.name),
    )
    run_concurrently(target.spark, lambda write: write(), writes)
    return target.read(output_table)


def build_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    launch: date = LAUNCH_DATE,
    season_days: int = SEASON_DAYS,
) -> DataFrame:
    """Write the sessions table from reports in local time, quarantining invalid reports with a reason."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    reports_df = source.read(SESSION_REPORTS)
    accepted_df, rejected_df = prepare.validate_session_reports(reports_df)
    normalized_df = prepare.normalize_sessions(
        accepted_df.distinct(), launch, season_days
    )
    sessions_df = prepare.with_player_attributes(
        normalized_df, source.read(PLAYERS), skewed_like=reports_df
    )
    return _write_with_quarantine(
        target, sessions_df, SESSIONS, rejected_df, SESSION_REPORTS
    )


def build_match_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the events table from match reports, quarantining invalid reports with a reason."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    accepted_df, rejected_df = prepare.validate_match_reports(
        source.read(MATCH_REPORTS)
    )
    events_df = prepare.match_events(prepare.with_running_level(accepted_df.distinct()))
    return _write_with_quarantine(
        target, events_df, GAME_EVENTS, rejected_df, MATCH_REPORTS
    )


def build_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the purchases table from store receipts and the product catalog, quarantining invalid receipts."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    receipts_df = source.read(STORE_RECEIPTS)
    accepted_df, rejected_df = prepare.validate_receipts(
        prepare.price_purchases(receipts_df, source.read(PRODUCT_CATALOG))
    )
    purchases_df = prepare.with_player_attributes(
        accepted_df.distinct(), source.read(PLAYERS), skewed_like=receipts_df
    )
    return _write_with_quarantine(
        target,
        purchases_df,
        PURCHASES,
        rejected_df.select(*receipts_df.columns, "reason"),
        STORE_RECEIPTS,
    )


def assign_variants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = SHOP_EXPERIMENT,
    weights: Mapping[str, float] = VARIANT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Assign every player to a variant of `experiment` and return its stored assignments.

    Only unassigned players are appended, so a rerun never reassigns a player, even with different weights. Other
    experiments in the table are unaffected.
    """
    source, target = open_source_and_target(spark, data_dir, output_dir)

    def read_assignments() -> DataFrame:
        return target.read(EXPERIMENT_ASSIGNMENTS).filter(
            col("experiment_name") == experiment
        )

    players_df = source.read(PLAYERS)
    if files.exists(spark, target.location(EXPERIMENT_ASSIGNMENTS.name)):
        players_df = players_df.join(read_assignments(), "player_id", "left_anti")
    target.write(
        draw_variants(players_df, experiment, weights, seed),
        EXPERIMENT_ASSIGNMENTS,
        mode="append",
    )
    return read_assignments()


def backfill_player_attributes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated sessions and purchases, backfilling a missing country or platform from the player profile.

    Returns the backfilled rows, which are also saved as `<table>_repairs.parquet`.
    """
    source, target = open_source_and_target(spark, data_dir, output_dir)
    players_df = source.read(PLAYERS)

    def deduplicate_and_fill(raw_df: DataFrame, table: Table) -> DataFrame:
        deduplicated_df = (
            latest_session_uploads(raw_df) if table is SESSIONS else raw_df.distinct()
        )
        return prepare.fill_player_attributes(
            deduplicated_df, players_df, skewed_like=raw_df
        )

    def backfill_table(table: Table) -> DataFrame:
        raw_df, (key_col,) = source.read(table), table.primary_key
        target.write(deduplicate_and_fill(raw_df, table), table)
        # A second pass over a few columns is cheaper than caching the whole table.
        audit_cols = ("player_id", "country_code", "platform")
        repairs_df = (
            deduplicate_and_fill(
                raw_df.select(key_col, "received_at", *audit_cols), table
            )
            .filter("filled_country OR filled_platform")
            .withColumns({"table_name": lit(table.name), "row_id": col(key_col)})
            .select(
                "table_name", "row_id", *audit_cols, "filled_country", "filled_platform"
            )
        )
        return target.save(repairs_df, f"{table.name}_repairs")

    return union_by_name(run_concurrently(spark, backfill_table, (SESSIONS, PURCHASES)))
