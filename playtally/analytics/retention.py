"""Cohort retention by first session date, overall and per experiment variant.

A player's cohort is set by their first-ever session, even if it predates their assignment, so these functions
require the full session history. "Day N" means exactly N calendar days after that session.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    first,
    lead,
    lit,
    product,
    sequence,
    try_divide,
)

from playtally.functions.columns import total
from playtally.functions.periods import day_key
from playtally.game import CHURN_DAYS, RETENTION_HORIZONS
from playtally.operators.facts import (
    player_activity,
    last_active_day,
    player_days,
    sessions_per_day,
)
from playtally.operators.joins import lookup_join

COHORT_KEY = ("experiment_name", "variant", "cohort_first_day")


def first_session(sessions: DataFrame) -> DataFrame:
    """Return `player_id` and `first_day`, the UTC date of the player's earliest session."""
    return (
        player_activity(sessions)
        .groupBy("player_id")
        .agg(F.min("day").alias("first_day"))
    )


def distinct_enrolments(assignments: DataFrame) -> DataFrame:
    """Deduplicate assignments by experiment, variant and player. A player in two variants counts in both."""
    return assignments.select("experiment_name", "variant", "player_id").distinct()


def experiment_cohorts(assignments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the enrolments of players with at least one session, along with their `first_day`."""
    cohorts = distinct_enrolments(assignments).join(
        first_session(sessions), "player_id"
    )
    return cohorts.select("experiment_name", "variant", "player_id", "first_day")


def cohort_activity(cohorts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join each `experiment_cohorts` row to every session of that player, adding `session_id` and `day`."""
    activity = player_activity(sessions, "session_id")
    cohort_sessions = lookup_join(
        activity.distinct(), cohorts, "player_id", skewed_like=activity
    )
    return cohort_sessions.select(*cohorts.columns, "session_id", "day")


def active_column(horizon: int) -> str:
    """Return the name of the column that counts activity `horizon` days after the first day."""
    return f"day{horizon}_active"


def player_retention_activity(
    daily_activity: DataFrame,
    weight_col: str | None = None,
    horizons: Sequence[int] = RETENTION_HORIZONS,
) -> DataFrame:
    """Return each player's `first_day`, contribution to `cohort_size` and activity at each horizon.

    `daily_activity` has one row per player and day. If `weight_col` is set, each day is weighted by that column.
    Otherwise a player counts once in the cohort and once at each horizon at which they were active.
    """
    with_first_day = daily_activity.withColumn(
        "first_day", F.min("day").over(Window.partitionBy("player_id"))
    )
    weight, cohort_size = (
        (col(weight_col), F.sum(weight_col)) if weight_col else (lit(1), lit(1))
    )
    age = datediff("day", "first_day")
    horizon_aggs = (
        total(weight, age == horizon).alias(active_column(horizon))
        for horizon in horizons
    )
    return with_first_day.groupBy("player_id", "first_day").agg(
        cohort_size.alias("cohort_size"), *horizon_aggs
    )


def with_retention_rates(
    counts: DataFrame, size_col: str, horizons: Sequence[int] = RETENTION_HORIZONS
) -> DataFrame:
    """Add `d<N>_retention` columns: the activity at each horizon divided by `size_col`."""
    return counts.withColumns(
        {
            f"d{horizon}_retention": try_divide(active_column(horizon), size_col)
            for horizon in horizons
        }
    )


def cohort_retention(
    retention_activity: DataFrame,
    assignments: DataFrame,
    horizons: Sequence[int] = RETENTION_HORIZONS,
) -> DataFrame:
    """Aggregate `player_retention_activity` by experiment, variant and cohort date. Unreached horizons report 0."""
    counts = (
        retention_activity.join(distinct_enrolments(assignments), "player_id")
        .groupBy(
            "experiment_name", "variant", day_key("first_day").alias("cohort_first_day")
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("cohort_size", *map(active_column, horizons))
            )
        )
    )
    return with_retention_rates(counts, "cohort_size", horizons)


def ab_session_retention(
    sessions: DataFrame,
    assignments: DataFrame,
    horizons: Sequence[int] = RETENTION_HORIZONS,
) -> DataFrame:
    """Compute session-weighted retention, as published in the KPI export.

    `cohort_size` counts the cohort's lifetime sessions, so its rates keep falling as more sessions accumulate.
    Use `ab_player_retention` for the conventional metric.
    """
    retention_activity = player_retention_activity(
        sessions_per_day(sessions), "sessions", horizons
    )
    return cohort_retention(retention_activity, assignments, horizons).orderBy(
        *COHORT_KEY
    )


def ab_player_retention(
    sessions: DataFrame,
    assignments: DataFrame,
    horizons: Sequence[int] = RETENTION_HORIZONS,
) -> DataFrame:
    """Compute conventional retention per experiment, variant and cohort date, counting each player once."""
    retention_activity = player_retention_activity(
        player_days(sessions), horizons=horizons
    )
    return cohort_retention(retention_activity, assignments, horizons).orderBy(
        *COHORT_KEY
    )


def retention_matrix(sessions: DataFrame) -> DataFrame:
    """Count players active at, and at or after, each age of each daily cohort, up to the latest active day."""
    player_window = Window.partitionBy("player_id")
    first_day = F.min("day").over(player_window)
    counts_by_age = (
        player_days(sessions)
        .select(
            first_day.alias("cohort_first_day"),
            datediff("day", first_day).alias("age"),
            (col("day") == F.max("day").over(player_window)).alias("is_last"),
        )
        .groupBy("cohort_first_day", "age")
        .agg(count("*").alias("players"), count_if("is_last").alias("leavers"))
    )

    # Fill gaps by extending each observed age over the following ages that have no activity.
    age_window = Window.partitionBy("cohort_first_day").orderBy("age")
    age_ranges = counts_by_age.withColumn(
        "oldest", datediff(last_active_day(sessions), "cohort_first_day")
    ).withColumns(
        {
            "cohort_size": first("players").over(age_window),
            "gone": F.sum("leavers").over(age_window),
            "until": coalesce(lead("age").over(age_window) - 1, "oldest"),
        }
    )
    return (
        age_ranges.withColumn("age_days", explode(sequence("age", "until")))
        .selectExpr(
            "cohort_first_day",
            "age_days",
            "cohort_size",
            "IF(age_days = age, players, 0) AS active",
            "cohort_size - gone + IF(age_days = age, leavers, 0) AS still_playing",
        )
        .withColumn("retention", try_divide("active", "cohort_size"))
    )


def player_survival_curve(
    sessions: DataFrame, players: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of player lifetime per acquisition channel.

    Players active within the last `churn_days` may still return, so they are censored rather than churned.
    """
    lifetimes = (
        player_activity(sessions)
        .groupBy("player_id")
        .agg(
            datediff(F.max("day"), F.min("day")).alias("lifetime_days"),
            F.max("day").alias("last_day"),
        )
        .withColumn(
            "has_churned", datediff(last_active_day(sessions), "last_day") >= churn_days
        )
    )
    lifetime_counts = (
        lifetimes.join(players, "player_id")
        .groupBy("acquisition_channel", "lifetime_days")
        .agg(count("*").alias("ended"), count_if("has_churned").alias("churned"))
    )
    channel_window = Window.partitionBy("acquisition_channel")
    return lifetime_counts.withColumn(
        "at_risk", F.sum("ended").over(channel_window.orderBy(desc("lifetime_days")))
    ).select(
        "acquisition_channel",
        "lifetime_days",
        "at_risk",
        "churned",
        expr("ended - churned").alias("censored"),
        product(expr("1 - churned / at_risk"))
        .over(channel_window.orderBy("lifetime_days"))
        .alias("survival"),
    )
