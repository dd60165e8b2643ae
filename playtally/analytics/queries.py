"""Report entry points. Each takes a SparkSession and the directory that contains the telemetry tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics import (
    audience,
    bursts,
    dashboard,
    experiments,
    gameplay,
    retention,
    revenue,
    sessions,
    sketches,
    teams,
)
from playtally.game import CALENDAR_DAYS, LAUNCH_DATE, SEED
from playtally.sources.schema import (
    EXPERIMENT_ASSIGNMENTS,
    GAME_EVENTS,
    PLAYERS,
    PURCHASES,
    SESSIONS,
    TEAM_MEMBERSHIPS,
    TEAMS,
)
from playtally.sources.tables import load

# Optional inclusive bound on the UTC dates a report reads. A bound inside a week or month yields a partial period.
DateBound = date | None


def dau(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: DateBound = None,
    last_day: DateBound = None
) -> DataFrame:
    """Return the exact distinct player count per UTC day."""
    return audience.dau(*load(spark, data_dir, SESSIONS, days=(first_day, last_day)))


def wau(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: DateBound = None,
    last_day: DateBound = None
) -> DataFrame:
    """Return the exact distinct player count per calendar week."""
    return audience.wau(*load(spark, data_dir, SESSIONS, days=(first_day, last_day)))


def mau(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: DateBound = None,
    last_day: DateBound = None
) -> DataFrame:
    """Return the exact distinct player count per calendar month, with a chart label for each month."""
    return audience.add_month_labels(
        audience.mau(*load(spark, data_dir, SESSIONS, days=(first_day, last_day)))
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling weekly and monthly active users and stickiness for each day."""
    return audience.rolling_active_users(*load(spark, data_dir, SESSIONS))


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly active user growth into new, retained, returned and lapsed players."""
    return audience.growth_accounting(*load(spark, data_dir, SESSIONS))


def play_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest and current streak of consecutive active days, for streak rewards."""
    return audience.play_streaks(*load(spark, data_dir, SESSIONS))


def eligible_players(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = LAUNCH_DATE,
    days: int = CALENDAR_DAYS
) -> DataFrame:
    """Return the eligible players for each calendar day: those already created and not yet churned."""
    return audience.eligible_players(
        *load(spark, data_dir, PLAYERS, SESSIONS), start, days
    )


def sample_daily_players(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = LAUNCH_DATE,
    days: int = CALENDAR_DAYS,
    seed: int = SEED
) -> DataFrame:
    """Draw a reproducible random sample of eligible players per day, sized at twice that day's DAU."""
    return audience.sample_daily_players(
        *load(spark, data_dir, PLAYERS, SESSIONS), start, days, seed
    )


def first_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's first session date, which determines their cohort."""
    return retention.first_session(*load(spark, data_dir, SESSIONS))


def experiment_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the experiments, variants and first session date of each assigned player who has played."""
    return retention.experiment_cohorts(
        *load(spark, data_dir, EXPERIMENT_ASSIGNMENTS, SESSIONS)
    )


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sessions to their players' experiment cohorts, as a base table for further analysis."""
    return retention.cohort_activity(
        experiment_cohorts(spark, data_dir), *load(spark, data_dir, SESSIONS)
    )


def ab_session_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session-weighted D1, D7 and D30 retention per variant and cohort date."""
    return retention.ab_session_retention(
        *load(spark, data_dir, SESSIONS, EXPERIMENT_ASSIGNMENTS)
    )


def ab_player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute D1, D7 and D30 retention per variant and cohort date, counting each player once."""
    return retention.ab_player_retention(
        *load(spark, data_dir, SESSIONS, EXPERIMENT_ASSIGNMENTS)
    )


def avg_d1_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean D1 retention across each variant's cohorts, the dashboard's summary metric."""
    return dashboard.avg_d1_by_variant(ab_session_retention(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retention triangle, with one row per daily cohort and age."""
    return retention.retention_matrix(*load(spark, data_dir, SESSIONS))


def player_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate player survival per acquisition channel, treating still-active players as censored."""
    return retention.player_survival_curve(*load(spark, data_dir, SESSIONS, PLAYERS))


def daily_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: DateBound = None,
    last_day: DateBound = None
) -> DataFrame:
    """Return revenue in euros per UTC day, net of refunds."""
    return revenue.daily_revenue(
        *load(spark, data_dir, PURCHASES, days=(first_day, last_day))
    )


def player_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's lifetime spend."""
    return revenue.player_spend(*load(spark, data_dir, PLAYERS, PURCHASES))


def monthly_arpu_arppu(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: DateBound = None,
    last_day: DateBound = None
) -> DataFrame:
    """Compute monthly revenue in total, per active player (ARPU) and per paying player (ARPPU)."""
    return revenue.monthly_arpu_arppu(
        *load(spark, data_dir, SESSIONS, PURCHASES, days=(first_day, last_day))
    )


def kpis_by_country_platform(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: DateBound = None,
    last_day: DateBound = None
) -> DataFrame:
    """Aggregate daily active players, payers and revenue by country and platform, with subtotals."""
    tables = load(
        spark, data_dir, SESSIONS, PURCHASES, PLAYERS, days=(first_day, last_day)
    )
    return revenue.kpis_by_country_platform(*tables)


def ltv_cohort_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per player (LTV) by age for each weekly cohort."""
    return revenue.ltv_cohort_curves(*load(spark, data_dir, SESSIONS, PURCHASES))


def acquisition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activation, retention and monetization per acquisition channel and campaign."""
    return revenue.acquisition_quality(
        *load(spark, data_dir, PLAYERS, SESSIONS, PURCHASES)
    )


def top_products(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: DateBound = None,
    last_day: DateBound = None
) -> DataFrame:
    """Return the top five products by revenue per month and country."""
    return revenue.top_products(
        *load(spark, data_dir, PURCHASES, days=(first_day, last_day))
    )


def spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment players by spend rank into whales, dolphins and minnows, to show revenue concentration."""
    return revenue.spend_segments(*load(spark, data_dir, PLAYERS, PURCHASES))


def ab_retention_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each variant's retention differs significantly from control."""
    return experiments.ab_retention_significance(
        *load(spark, data_dir, SESSIONS, EXPERIMENT_ASSIGNMENTS)
    )


def ab_revenue_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each variant's revenue per player differs significantly from control."""
    return experiments.ab_revenue_comparison(
        *load(spark, data_dir, PURCHASES, EXPERIMENT_ASSIGNMENTS)
    )


def ab_revenue_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each variant's revenue per player."""
    return experiments.ab_revenue_bootstrap(
        *load(spark, data_dir, PURCHASES, EXPERIMENT_ASSIGNMENTS)
    )


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect experiments with a sample ratio mismatch (SRM), which makes their results unreliable."""
    return experiments.sample_ratio_check(
        *load(spark, data_dir, EXPERIMENT_ASSIGNMENTS)
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent sessions per day, for game server capacity planning."""
    return sessions.peak_concurrency(*load(spark, data_dir, SESSIONS))


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize active players, season-over-season retention, play time and revenue per season."""
    return sessions.season_summary(*load(spark, data_dir, SESSIONS, PURCHASES))


def local_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session starts by the player's local weekday and hour, for scheduling notifications."""
    return sessions.local_hour_activity(*load(spark, data_dir, SESSIONS, PLAYERS))


def client_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily adoption and unclosed session counts per client version."""
    return sessions.client_version_adoption(*load(spark, data_dir, SESSIONS))


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure first-week drop-off for new accounts, from first match to first purchase."""
    return gameplay.onboarding_funnel(
        *load(spark, data_dir, PLAYERS, GAME_EVENTS, PURCHASES)
    )


def mode_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize match difficulty, duration and rewards per mode and level."""
    return gameplay.mode_balance(*load(spark, data_dir, GAME_EVENTS))


def level_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player count, time to reach and drop-off for each level."""
    return gameplay.level_progression(*load(spark, data_dir, GAME_EVENTS, PLAYERS))


def currency_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's running currency balances, flagging overdrafts."""
    return gameplay.currency_ledger(*load(spark, data_dir, GAME_EVENTS))


def currency_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily inflow and outflow per in-game currency, to detect inflation early."""
    return gameplay.currency_flows(*load(spark, data_dir, GAME_EVENTS))


def season_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 players per season and mode."""
    return gameplay.season_leaderboard(*load(spark, data_dir, GAME_EVENTS))


def play_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events into bursts of continuous play by event time, ignoring client-reported sessions."""
    return bursts.play_bursts(*load(spark, data_dir, GAME_EVENTS))


def team_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, leader and turnover of each team."""
    return teams.team_rosters(*load(spark, data_dir, TEAMS, TEAM_MEMBERSHIPS))


def team_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sessions and revenue per team, counting players only while they were members."""
    return teams.team_monthly_activity(
        *load(spark, data_dir, TEAM_MEMBERSHIPS, SESSIONS, PURCHASES)
    )


def team_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of teams that share players, for cluster-randomizing team feature experiments."""
    return teams.team_networks(*load(spark, data_dir, TEAMS, TEAM_MEMBERSHIPS))


def team_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by PageRank over player transfers, to show which attract players from other teams."""
    return teams.team_transfer_rank(*load(spark, data_dir, TEAMS, TEAM_MEMBERSHIPS))


def approx_session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail session lengths per month and platform using quantile sketches."""
    return sketches.approx_session_lengths(*load(spark, data_dir, SESSIONS))


def approx_heavy_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that send at least 1% of a month's events, which are likely bots or shared logins."""
    return sketches.approx_heavy_players(*load(spark, data_dir, GAME_EVENTS))
