"""Approximate metrics from mergeable sketches, for cases where exact results would require a full shuffle."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from playtally.functions.columns import all_not_null, record
from playtally.functions.periods import month_key, month_start, enclosing_periods
from playtally.operators.facts import player_activity, latest_valid_sessions

# 2**14 HyperLogLog registers take about 16 KB and have a standard error of 0.8%.
SKETCH_PRECISION = 14


def daily_player_sketches(sessions: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of active players per `day`. Its size is bounded regardless of cardinality."""
    return (
        player_activity(sessions)
        .groupBy("day")
        .agg(hll_sketch_agg("player_id", SKETCH_PRECISION).alias("sketch"))
    )


def _active_players_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch")).alias("active_estimate")


def approx_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time active players by merging daily sketches."""
    periods = array_append(
        enclosing_periods("day"), record(grain="total", period="all")
    )
    return (
        sketches.select(inline(periods), "sketch")
        .groupBy("grain", "period")
        .agg(_active_players_estimate())
    )


def approx_active_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return a single row with the estimated active player count for an inclusive date range."""
    return sketches.filter(col("day").between(first_day, last_day)).agg(
        _active_players_estimate()
    )


def approx_session_lengths(sessions: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 session length per month and platform, with a rank error of at most `rank_error`."""
    quantiles = percentile_approx(
        "duration_sec", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        latest_valid_sessions(sessions)
        .filter("duration_sec > 0")
        .groupBy(month_start("session_start_utc").alias("start"), "platform")
        .agg(count("*").alias("session_count"), quantiles.alias("q"))
        .withColumn("month", month_key("start"))
        .selectExpr(
            "month",
            "platform",
            "session_count",
            "q[0] AS p50_sec",
            "q[1] AS p90_sec",
            "q[2] AS p99_sec",
        )
    )


def approx_heavy_players(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Find accounts with at least `share` of a month's rows, including duplicates, using a frequent-items sketch.

    The sketch overestimates by less than a quarter of `share`, so all such heavy hitters are returned, and no
    account below half of `share` is.
    """
    if not 0.001 <= share <= 1:
        raise ValueError("share must lie between 0.001 and 1")
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(20 / share)
    heavy_hitters = call_function(
        "approx_top_k", col("player_id"), lit(top_k), lit(max_items_tracked)
    )
    return (
        events.filter(all_not_null("player_id", "received_at"))
        .groupBy(month_start("received_at").alias("start"))
        .agg(heavy_hitters.alias("heaviest"), count("*").alias("month_rows"))
        .withColumn("month", month_key("start"))
        .select(
            "month", inline("heaviest").alias("player_id", "row_estimate"), "month_rows"
        )
        .filter(col("row_estimate") >= 0.75 * share * col("month_rows"))
    )
