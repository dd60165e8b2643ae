"""Entry points for the data quality checks and profiles. Each takes a Spark session and a telemetry data directory."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.frames import union_by_name
from playtally.quality import consistency, constraints, profiling
from playtally.session import run_concurrently
from playtally.sources.schema import (
    GAME_EVENTS,
    PRODUCT_CATALOG,
    PURCHASES,
    SESSIONS,
    TABLES,
    TEAM_MEMBERSHIPS,
    TEAMS,
    WAREHOUSE_TABLES,
)
from playtally.sources.tables import DataSet, load


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return required columns that contain nulls."""
    dataset = DataSet(spark, data_dir)
    return union_by_name(
        constraints.find_null_violations(dataset.read(table), table)
        for table in WAREHOUSE_TABLES
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary keys that occur more than once, as exact duplicates or as conflicting rows."""
    dataset = DataSet(spark, data_dir)
    return union_by_name(
        constraints.find_duplicate_keys(dataset.read(table), table)
        for table in WAREHOUSE_TABLES
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that reference a player, team or session that does not exist."""
    dfs = DataSet(spark, data_dir).read_all(WAREHOUSE_TABLES)
    foreign_keys = [
        (dfs[table.name], table, column, dfs[parent])
        for table in WAREHOUSE_TABLES
        for column, parent in table.parents.items()
    ]
    return union_by_name(
        run_concurrently(
            spark,
            lambda foreign_key: constraints.find_orphan_rows(*foreign_key),
            foreign_keys,
        )
    )


def multi_leader_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams with more than one leader."""
    return constraints.find_multi_leader_teams(*load(spark, data_dir, TEAM_MEMBERSHIPS))


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that overlap another session of the same player and therefore inflate play time."""
    return consistency.overlapping_sessions(*load(spark, data_dir, SESSIONS))


def membership_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team memberships with inconsistent dates, which distort rosters and team metrics."""
    return consistency.membership_conflicts(
        *load(spark, data_dir, TEAM_MEMBERSHIPS, TEAMS)
    )


def facts_outside_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events and purchases whose player or timestamp is inconsistent with the session they reference."""
    return consistency.facts_outside_sessions(
        *load(spark, data_dir, GAME_EVENTS, PURCHASES, SESSIONS)
    )


def attach_sessionless_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely session for each event that has no session ID."""
    return consistency.attach_sessionless_events(
        *load(spark, data_dir, GAME_EVENTS, SESSIONS)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving data per day, which indicates when a day's KPIs become final."""
    return consistency.late_arrival_report(
        *load(spark, data_dir, SESSIONS, GAME_EVENTS, PURCHASES)
    )


def purchase_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases that do not match the product catalog."""
    return consistency.purchase_price_audit(
        *load(spark, data_dir, PURCHASES, PRODUCT_CATALOG)
    )


def _discover_tables(
    spark: SparkSession, data_dir: str, undeclared: bool
) -> profiling.Tables:
    dataset = DataSet(spark, data_dir)
    names = [name for name in dataset.table_names() if undeclared or name in TABLES]
    return dict(zip(names, run_concurrently(spark, dataset.discover, names)))


def table_counts(
    spark: SparkSession, data_dir: str, *, undeclared: bool = False
) -> DataFrame:
    """Return the row count of each telemetry table in `data_dir`, and of any other tables if `undeclared` is set."""
    return profiling.table_counts(spark, _discover_tables(spark, data_dir, undeclared))


def sample_rows(
    spark: SparkSession, data_dir: str, *, undeclared: bool = False
) -> DataFrame:
    """Return a deterministic sample of each telemetry table: its first row in sort order, cast to strings."""
    return profiling.sample_rows(
        spark, _discover_tables(spark, data_dir, undeclared), repeatable=True
    )


def inspect_tables(
    spark: SparkSession, data_dir: str, *, undeclared: bool = False
) -> DataFrame:
    """Return each telemetry table's schema, constraints, row count and sample row; `undeclared` adds other tables."""
    return profiling.profile_tables(
        spark, _discover_tables(spark, data_dir, undeclared)
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and approximate distinct count of each column in the warehouse tables."""
    dataset = DataSet(spark, data_dir)
    return union_by_name(
        profiling.approx_column_profile(dataset.read(table), table.name)
        for table in WAREHOUSE_TABLES
    )


def event_metadata_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types that clients send in event metadata, and how much of it is malformed."""
    return profiling.event_metadata_profile(*load(spark, data_dir, GAME_EVENTS))
