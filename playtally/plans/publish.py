"""Jobs that publish metrics for dashboards and analysts."""

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics import dashboard, players, revenue, sketches
from playtally.analytics.audience import add_month_labels
from playtally.analytics.dashboard import (
    AB_RETENTION,
    KPI_DATASETS,
    LTV_CURVES,
    KPIS_BY_COUNTRY_PLATFORM,
    MAU_MONTHLY,
)
from playtally.analytics.sessions import SESSION_SUMMARY, summarize_sessions
from playtally.operators.facts import sessions_per_day
from playtally.quality.consistency import grant_balances
from playtally.session import run_concurrently, persisted
from playtally.sources import files
from playtally.sources.schema import (
    EXPERIMENT_ASSIGNMENTS,
    GAME_EVENTS,
    PLAYERS,
    PURCHASES,
    SESSIONS,
    TEAM_MEMBERSHIPS,
    Table,
)
from playtally.sources.scratch import materialize, temporary_table
from playtally.sources.tables import (
    DataSet,
    conform_to_schema,
    create_empty_df,
    read_table,
    open_source_and_target,
    write_table,
)


def _kpi_location(published: DataSet, dataset: Table) -> str:
    """Return the dataset's path, which is the same for every format so that each export overwrites the last."""
    return published.within(dataset.name).folder


def write_kpis(source: DataSet, target: DataSet, file_format: str = "parquet") -> None:
    """Write the five KPI datasets, each sorted by its primary key, from a single scan of the sessions."""
    sessions, purchases, assignments = map(
        source.read, (SESSIONS, PURCHASES, EXPERIMENT_ASSIGNMENTS)
    )
    with persisted(sessions_per_day(sessions)) as daily_sessions:
        kpis = dashboard.compute_kpis(daily_sessions, purchases, assignments)

        def write_dataset(dataset: Table) -> None:
            sorted_df = kpis[dataset.name].orderBy(*dataset.primary_key)
            write_table(sorted_df, _kpi_location(target, dataset), dataset, file_format)

        run_concurrently(source.spark, write_dataset, KPI_DATASETS)


def upsert_kpis(kpis: dashboard.Kpis, published: DataSet) -> None:
    """Upsert `kpis` into the Parquet KPI datasets, preserving other periods. A missing dataset starts empty."""
    spark = published.spark

    def upsert_dataset(dataset: Table) -> None:
        location = _kpi_location(published, dataset)
        key_columns = list(dataset.primary_key)
        updates_df = conform_to_schema(
            kpis.get(dataset.name, create_empty_df(spark, dataset)), dataset
        )
        if not files.exists(spark, location):
            write_table(updates_df.orderBy(key_columns), location, dataset)
        elif dataset.name in kpis:
            unchanged_df = read_table(spark, location, dataset).join(
                updates_df, key_columns, "left_anti"
            )
            with temporary_table(updates_df.union(unchanged_df)) as merged_df:
                write_table(merged_df.orderBy(key_columns), location, dataset)

    run_concurrently(spark, upsert_dataset, KPI_DATASETS)


def read_kpis(published: DataSet, file_format: str = "parquet") -> dashboard.Kpis:
    """Read the five published KPI datasets in the given format. Raises an error if any is missing."""
    return {
        dataset.name: read_table(
            published.spark, _kpi_location(published, dataset), dataset, file_format
        )
        for dataset in KPI_DATASETS
    }


def write_dashboard(kpis: dashboard.Kpis, target: DataSet) -> DataFrame:
    """Write the variant summary, the labelled monthly player counts and the chart data, and return the chart data."""
    tables = {
        "variant_summary": dashboard.avg_d1_by_variant(kpis[AB_RETENTION.name]),
        "monthly_players": add_month_labels(kpis[MAU_MONTHLY.name]),
        "charts": dashboard.dashboard_series(kpis),
    }
    return run_concurrently(
        target.spark, lambda name: target.save(tables[name], name), tables
    )[-1]


def export_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "parquet"
) -> DataFrame:
    """Publish DAU, WAU, MAU, daily revenue and A/B retention, and return all written values in long format."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    write_kpis(source, target, file_format)
    return dashboard.unpivot_kpis(read_kpis(target, file_format))


def build_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "parquet"
) -> DataFrame:
    """Publish the KPIs under `kpis`, derive the dashboard data under `dashboard`, and return the chart data."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    write_kpis(source, target.within("kpis"), file_format)
    return write_dashboard(
        read_kpis(target.within("kpis"), file_format), target.within("dashboard")
    )


def render_dashboard(
    spark: SparkSession, published_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the data for all nine charts using only published datasets, and return the four revenue charts.

    No telemetry is read. A missing dataset raises an error before anything is written.
    """
    published, target = open_source_and_target(spark, published_dir, output_dir)
    datasets = {
        dataset.name: read_table(spark, _kpi_location(published, dataset), dataset)
        for dataset in (*KPI_DATASETS, KPIS_BY_COUNTRY_PLATFORM, LTV_CURVES)
    }
    write_dashboard(datasets, target)
    return target.save(dashboard.revenue_series(datasets), "revenue_charts")


def dashboard_from_published(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish KPIs, country/platform metrics and LTV curves under `published`, then render the dashboard from them."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    published = target.within("published")
    sessions, purchases, accounts = map(source.read, (SESSIONS, PURCHASES, PLAYERS))

    def write_dataset(df: DataFrame, dataset: Table) -> None:
        write_table(df, _kpi_location(published, dataset), dataset)

    steps = (
        lambda: write_kpis(source, published),
        lambda: write_dataset(
            revenue.kpis_by_country_platform(sessions, purchases, accounts),
            KPIS_BY_COUNTRY_PLATFORM,
        ),
        lambda: write_dataset(
            revenue.ltv_cohort_curves(sessions, purchases), LTV_CURVES
        ),
    )
    run_concurrently(spark, lambda step: step(), steps)
    return render_dashboard(spark, published.folder, target.within("dashboard").folder)


def session_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each session's number, matches, currency flow, spend and last event, partitioned by start date."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    target.write(
        summarize_sessions(*map(source.read, (SESSIONS, GAME_EVENTS, PURCHASES))),
        SESSION_SUMMARY,
    )
    return target.read(SESSION_SUMMARY)


def reconcile_purchase_grants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each player's purchased currency against the currency granted, and publish the discrepancies."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    balances = materialize(
        grant_balances(source.read(PURCHASES), source.read(GAME_EVENTS))
    )
    target.save(balances.filter("owed <> 0"), "unbalanced_grants")
    return balances


def player_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per player with activity, progress, spend and team, for analysts and campaigns."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    tables = map(
        source.read, (PLAYERS, SESSIONS, GAME_EVENTS, PURCHASES, TEAM_MEMBERSHIPS)
    )
    return target.save(players.player_summary(*tables), "player_summary")


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a compact sketch of each day's players, and estimate active users per period from the sketches alone."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    daily_sketches = target.save(
        sketches.daily_player_sketches(source.read(SESSIONS)), "daily_player_sketches"
    )
    return sketches.approx_active_users(daily_sketches)
