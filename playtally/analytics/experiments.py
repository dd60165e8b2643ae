"""A/B test analysis: sample ratio mismatch (SRM) checks and significance tests against control."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    date_add,
    expr,
    isnotnull,
    lit,
    lower,
    percentile,
    shiftrightunsigned,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from playtally.analytics.retention import active_column, player_retention_activity
from playtally.functions.columns import record, explode_records, total
from playtally.functions.money import CENTS_PER_EURO
from playtally.game import RETENTION_HORIZONS, SEED, VARIANT_WEIGHTS
from playtally.operators.facts import last_active_day, player_days, valid_purchases
from playtally.operators.frames import union_by_name
from playtally.operators.joins import lookup_join
from playtally.sources.scratch import materialize

CONTROL = "control"
VARIANT_KEY = ("experiment_name", "variant")

# Chi-square critical value at the 0.1% significance level with two degrees of freedom.
SRM_CHI2_THRESHOLD = 13.816

# Amounts are resampled in fixed-width buckets, which bounds the group size, and in batches within each bucket.
_BUCKET_WIDTH_CENTS = 2**14
_AMOUNTS_PER_DRAW = 512


def _assigned_players(assignments: DataFrame) -> DataFrame:
    """Return the first assignment time and lowercased `variant` (null on conflict) per experiment and player."""
    min_variant = F.min(lower("variant"))
    max_variant = F.max(lower("variant"))
    return assignments.groupBy("experiment_name", "player_id").agg(
        when(min_variant == max_variant, min_variant).alias("variant"),
        F.min("assigned_at_utc").alias("assigned_at_utc"),
    )


def single_variant_participants(assignments: DataFrame) -> DataFrame:
    """Return one row per experiment and player, excluding multi-variant players, who would contaminate the results."""
    return _assigned_players(assignments).filter(isnotnull("variant"))


def participant_revenue(purchases: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return `single_variant_participants` with the `cents` spent since assignment, or 0 for non-payers."""
    participants = materialize(single_variant_participants(assignments))
    participant_purchases = lookup_join(
        valid_purchases(purchases), participants, "player_id", skewed_like=purchases
    )
    attributed = participant_purchases.filter(
        "purchase_time_utc >= assigned_at_utc"
    ).select(*participants.columns, "price_eur")
    return (
        union_by_name([participants, attributed])
        .groupBy(*participants.columns)
        .agg(total("price_eur").alias("cents"))
    )


def _join_control(variant_stats: DataFrame, *partition_cols: str) -> DataFrame:
    """Add the control group's row as a `control` struct, which is null for control rows or if no control exists."""
    is_control = col("variant") == CONTROL
    control = F.max(when(is_control, struct("*"))).over(
        Window.partitionBy("experiment_name", *partition_cols)
    )
    return variant_stats.withColumn("control", when(~is_control, control))


def ab_retention_significance(
    sessions: DataFrame,
    assignments: DataFrame,
    horizons: Sequence[int] = RETENTION_HORIZONS,
) -> DataFrame:
    """Run a two-proportion z-test of each variant's retention against control, for players who reached the horizon."""
    outcomes = explode_records(
        record(horizon_days=horizon, returned=col(active_column(horizon)))
        for horizon in horizons
    )
    variant_stats = (
        player_retention_activity(player_days(sessions), horizons=horizons)
        .join(single_variant_participants(assignments), "player_id")
        .select(*VARIANT_KEY, "first_day", outcomes)
        .filter(date_add("first_day", "horizon_days") <= last_active_day(sessions))
        .groupBy(*VARIANT_KEY, "horizon_days")
        .agg(F.count("*").alias("players"), F.sum("returned").alias("retained"))
        .withColumn("rate", try_divide("retained", "players"))
    )
    lift = expr("rate - control.rate")
    pooled_rate = expr("(retained + control.retained) / (players + control.players)")
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * expr("1 / players + 1 / control.players")
    )
    with_control = _join_control(variant_stats, "horizon_days")
    return with_control.select(
        *variant_stats.columns,
        lift.alias("lift"),
        try_divide(lift, std_error).alias("z_score"),
    )


def ab_revenue_comparison(purchases: DataFrame, assignments: DataFrame) -> DataFrame:
    """Run Welch's t-test of each variant's revenue per assigned player against control."""
    variant_stats = (
        participant_revenue(purchases, assignments)
        .groupBy(*VARIANT_KEY)
        .agg(
            F.count("*").alias("players"),
            count_if(col("cents") > 0).alias("payers"),
            (avg("cents") / CENTS_PER_EURO).alias("mean_eur"),
            (stddev_samp("cents") / CENTS_PER_EURO).alias("stddev_eur"),
        )
    )
    lift = expr("mean_eur - control.mean_eur")
    std_error = expr(
        "sqrt(pow(stddev_eur, 2) / players + pow(control.stddev_eur, 2) / control.players)"
    )
    return _join_control(variant_stats).select(
        *variant_stats.columns,
        lift.alias("lift_eur"),
        try_divide(lift, std_error).alias("t_score"),
    )


def ab_revenue_bootstrap(
    purchases: DataFrame,
    assignments: DataFrame,
    resamples: int = 2000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap a confidence interval for each variant's revenue per player that tolerates heavy-tailed spend.

    Uses the Poisson bootstrap: each resample gives every player a Poisson(1) weight. The k players who
    spent the same amount share a single Poisson(k) weight, so the number of draws scales with the number
    of distinct amounts rather than with the number of players.
    """
    amount_counts = (
        participant_revenue(purchases, assignments)
        .groupBy(*VARIANT_KEY, "cents")
        .agg(F.count("*").alias("players"))
        .withColumn(
            "seed",
            shiftrightunsigned(
                xxhash64(
                    lit(seed), *VARIANT_KEY, expr(f"cents DIV {_BUCKET_WIDTH_CENTS}")
                ),
                1,
            ),
        )
    )

    def resample_bucket(bucket: pa.Table) -> pa.Table:
        rng = np.random.default_rng(bucket["seed"][0].as_py())
        players, cents = np.zeros((2, resamples + 1), dtype=np.int64)
        for batch in bucket.sort_by("cents").to_batches(_AMOUNTS_PER_DRAW):
            weights = rng.poisson(
                batch["players"].to_numpy()[:, None], (len(batch), resamples + 1)
            )
            # Sample 0 holds the observed data.
            weights[:, 0] = batch["players"]
            players += weights.sum(axis=0)
            cents += batch["cents"].to_numpy() @ weights
        key_columns = {
            name: pa.repeat(bucket[name][0], resamples + 1) for name in VARIANT_KEY
        }
        return pa.table(
            {
                **key_columns,
                "sample": np.arange(resamples + 1),
                "players": players,
                "cents": cents,
            }
        )

    samples = (
        amount_counts.groupBy(*VARIANT_KEY, "seed")
        .applyInArrow(
            resample_bucket,
            "experiment_name string, variant string, sample long, players long, cents long",
        )
        .groupBy(*VARIANT_KEY, "sample")
        .agg(F.sum("players").alias("players"), F.sum("cents").alias("cents"))
    )
    is_observed = col("sample") == 0
    mean = try_divide("cents", "players") / CENTS_PER_EURO
    tail_prob = (1 - confidence) / 2
    return samples.groupBy(*VARIANT_KEY).agg(
        F.max(when(is_observed, col("players"))).alias("players"),
        F.max(when(is_observed, mean)).alias("mean_eur"),
        percentile(when(~is_observed, mean), tail_prob).alias("low_eur"),
        percentile(when(~is_observed, mean), 1 - tail_prob).alias("high_eur"),
    )


def sample_ratio_check(
    assignments: DataFrame,
    weights: Mapping[str, float] = VARIANT_WEIGHTS,
    threshold: float = SRM_CHI2_THRESHOLD,
) -> DataFrame:
    """Run a chi-square SRM test per experiment against `weights`; count players in unknown or conflicting variants."""
    variant = col("variant")
    shares = {
        name.lower(): weight / sum(weights.values()) for name, weight in weights.items()
    }
    observed: dict[str, Column] = {name: count_if(variant == name) for name in shares}
    expected = {name: sum(observed.values()) * share for name, share in shares.items()}
    chi_square = sum(
        try_divide((observed[name] - expected[name]) ** 2, expected[name])
        for name in shares
    )
    return (
        _assigned_players(assignments)
        .groupBy("experiment_name")
        .agg(
            *(count.alias(f"{name}_players") for name, count in observed.items()),
            count_if(~variant.isin(*shares)).alias("other_players"),
            count_if(variant.isNull()).alias("conflicted"),
            chi_square.alias("chi_square"),
        )
        .withColumn("mismatch", col("chi_square") > threshold)
    )
