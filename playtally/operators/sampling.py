"""Deterministic sampling by hashing each row's key, independent of row order, partitioning and task retries."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, row_number, when

from playtally.functions.columns import uniform_hash
from playtally.game import SEED, SHOP_EXPERIMENT, VARIANT_WEIGHTS
from playtally.operators.joins import lookup_join
from playtally.session import shuffle_partitions
from playtally.sources.scratch import materialize

_MIN_BANDS, _MAX_BANDS = 64, 4096


def draw_variants(
    players: DataFrame,
    experiment: str = SHOP_EXPERIMENT,
    weights: Mapping[str, float] = VARIANT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each player a variant by weight, using the account creation time as the assignment time.

    Weights need not sum to 1. Zero-weight variants are never assigned, unless all weights are zero, in which case
    all variants are equally likely.
    """
    if not weights or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "Give at least one variant, and only finite, non-negative weights"
        )
    effective_weights = {
        variant: weight for variant, weight in weights.items() if weight > 0
    } or dict.fromkeys(weights, 1)
    *bounds, total_weight = accumulate(effective_weights.values())
    *variants, last_variant = effective_weights
    scaled_hash = (
        uniform_hash(lit(seed), lit(experiment), col("player_id").cast("bigint"))
        * total_weight
    )
    variant = coalesce(
        *(when(scaled_hash < bound, name) for name, bound in zip(variants, bounds)),
        lit(last_variant)
    )
    return players.select(
        lit(experiment).alias("experiment_name"),
        "player_id",
        variant.alias("variant"),
        col("created_at_utc").alias("assigned_at_utc"),
    )


def sample_daily(
    eligible_df: DataFrame, quotas_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Uniformly sample exactly min(`quota`, `pool_size`) eligible players per day.

    Args:
        eligible_df: One row per `day` and `player_id`.
        quotas_df: One row per `day` with its `quota`. Days without a quota are not sampled.

    The players with the lowest hashes are selected. Counting players per hash range (band) identifies the band in
    which each day's quota is reached. Lower bands are selected in full, so only that boundary band is ranked.
    """
    num_bands = min(
        max(shuffle_partitions(eligible_df.sparkSession), _MIN_BANDS), _MAX_BANDS
    )
    row_hash = uniform_hash(lit(seed), "day", "player_id")
    pool_df = eligible_df.select(
        "day",
        "player_id",
        row_hash.alias("draw"),
        floor(row_hash * num_bands).alias("band"),
    )

    day_window = Window.partitionBy("day")
    band_counts_df = (
        pool_df.groupBy("day", "band")
        .count()
        .join(quotas_df, "day")
        .withColumns(
            {
                "pool_size": F.sum("count").over(day_window),
                "open_places": col("quota")
                - F.sum("count").over(day_window.orderBy("band"))
                + col("count"),
            }
        )
    )
    cutoffs_df = (
        band_counts_df.filter("open_places > 0")
        .groupBy("day", "pool_size", "quota")
        .agg(
            F.max("band").alias("last_band"), F.min("open_places").alias("open_places")
        )
    )

    candidates_df = lookup_join(pool_df, materialize(cutoffs_df), "day")
    band_rank = row_number().over(
        Window.partitionBy("day", "band").orderBy("draw", "player_id")
    )
    full_bands_df = candidates_df.filter("band < last_band")
    last_band_df = (
        candidates_df.filter("band = last_band")
        .withColumn("place", band_rank)
        .filter("place <= open_places")
    )
    return full_bands_df.unionByName(last_band_df.drop("place")).select(
        "day", "player_id", "pool_size", "quota"
    )
