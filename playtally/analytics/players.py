"""Denormalized player summary with one row per player."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    max_by,
    struct,
    to_date,
    when,
)

from playtally.functions.money import cents_to_euros
from playtally.operators.facts import (
    latest_valid_sessions,
    is_event,
    played_seconds,
    deduplicate_purchases,
)


def player_summary(
    players: DataFrame,
    sessions: DataFrame,
    events: DataFrame,
    purchases: DataFrame,
    memberships: DataFrame,
) -> DataFrame:
    """Return each player's activity, progress, spend and current team.

    Each table is aggregated to one row per player first, so the joins share one partitioning and have no skew.
    """
    summary = players.select("player_id")
    for player_agg in (
        _aggregate_play_time(sessions),
        _aggregate_progress(events),
        _aggregate_spend(purchases),
        _current_team(memberships),
    ):
        summary = summary.join(player_agg, "player_id", "left")
    return summary.fillna(
        0, ["active_days", "session_count", "play_sec", "matches", "total_spend_eur"]
    )


def _aggregate_play_time(sessions: DataFrame) -> DataFrame:
    return (
        latest_valid_sessions(sessions)
        .select(
            "player_id",
            to_date("session_start_utc").alias("day"),
            played_seconds().alias("seconds"),
        )
        .groupBy("player_id")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count_distinct("day").alias("active_days"),
            count("*").alias("session_count"),
            F.sum("seconds").alias("play_sec"),
        )
    )


def _aggregate_progress(events: DataFrame) -> DataFrame:
    completed_match_id = when(is_event("match_end"), col("match_id"))
    return events.groupBy("player_id").agg(
        count_distinct(completed_match_id).alias("matches"),
        F.max("level").alias("top_level"),
    )


def _aggregate_spend(purchases: DataFrame) -> DataFrame:
    paid_at = when(col("price_eur") > 0, col("purchase_time_utc"))
    return (
        deduplicate_purchases(purchases, "player_id", "purchase_time_utc", "price_eur")
        .groupBy("player_id")
        .agg(
            cents_to_euros(F.sum("price_eur")).alias("total_spend_eur"),
            F.min(paid_at).alias("first_purchase_at"),
        )
    )


def _current_team(memberships: DataFrame) -> DataFrame:
    latest_team = max_by("team_id", struct("joined_at_utc", "membership_id"))
    return (
        memberships.filter(isnull("left_at_utc"))
        .groupBy("player_id")
        .agg(latest_team.alias("team_id"))
    )
