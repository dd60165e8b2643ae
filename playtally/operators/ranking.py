"""Exact top-k items per owner, ranked by each item's points summed over all of the owner's lists.

Aggregating full lists costs O(owners * items) as soon as one list is both popular and long. This threshold algorithm
reads only a prefix of each sorted list. Items in the prefixes get exact sums, and the first entries past the prefixes
give an upper bound for all unseen items. An owner is resolved once no unseen item can beat its k-th item; the
remaining owners are processed again with longer prefixes.

See Fagin et al., "Optimal aggregation algorithms for middleware" (2001).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    desc,
    isnull,
    lit,
    row_number,
)

from playtally.functions.columns import record
from playtally.operators.frames import union_by_name
from playtally.operators.joins import lookup_join, tiled_join
from playtally.operators.running import with_preceding_aggregates
from playtally.sources.scratch import materialize

_DEPTH_GROWTH_FACTOR = 8


def top_k_by_sum(
    holdings: DataFrame, lists_df: DataFrame, places: int, first_depth: int = 64
) -> DataFrame:
    """Return each owner's top `places` items as `owner`, `item`, `rank`, summed `points` and 1-based `place`.

    Args:
        holdings: Distinct (`owner`, `key`) pairs. Items that an owner holds as a key are excluded from its results.
        lists_df: One row per `key` and `item`, with positive integer `points` and the item's `rank`. The rank is unique
            per item and the same in all lists; the lower rank wins ties. Neither DataFrame may contain nulls.
        first_depth: Number of entries read from each list in the first iteration. Does not affect the result.
    """
    if places < 1 or first_depth < 1:
        raise ValueError("places and first_depth must be positive")
    lengths_df = lists_df.groupBy("key").agg(count("*").alias("length"))
    if lengths_df.filter(col("length") > first_depth).isEmpty():
        return _placed(lookup_join(holdings, lists_df, "key"), holdings, places)

    negated_df = lists_df.withColumn("descending", -col("points"))
    indexed_df = materialize(
        with_preceding_aggregates(
            negated_df, ["key"], ["descending", "rank"], sums={"depth": lit(1)}
        )
    )
    by_owner = lookup_join(holdings, materialize(lengths_df), "key").groupBy("owner")
    owner_stats_df = by_owner.agg(
        count("*").alias("held"), avg("length").alias("mean_length")
    )
    pending_df = materialize(lookup_join(holdings, owner_stats_df, "owner"))

    results, depth = [], first_depth
    while not pending_df.isEmpty():
        # Every prefix item is looked up in every list, which only beats full aggregation for sufficiently long lists.
        is_short = col("mean_length") <= col("held") * depth
        short_df = pending_df.filter(is_short)
        long_df = pending_df.filter(~is_short)
        top_df = materialize(
            _placed(_candidate_entries(long_df, indexed_df, depth), long_df, places)
        )
        retry_df = materialize(
            _unresolved_owners(
                long_df, indexed_df, depth, top_df.filter(col("place") == places)
            )
        )
        results += [
            _placed(lookup_join(short_df, lists_df, "key"), short_df, places),
            top_df.join(retry_df, "owner", "left_anti"),
        ]
        pending_df = materialize(lookup_join(long_df, retry_df, "owner", "left_semi"))
        depth = depth * _DEPTH_GROWTH_FACTOR
    return (
        union_by_name(results)
        if results
        else _placed(lookup_join(pending_df, lists_df, "key"), pending_df, places)
    )


def _candidate_entries(
    holdings: DataFrame, indexed_df: DataFrame, depth: int
) -> DataFrame:
    """Return the entries from all of an owner's lists for items in the top `depth` of any of those lists."""
    prefixes_df = indexed_df.filter(col("depth") < depth).select("key", "item")
    candidates_df = (
        lookup_join(holdings, prefixes_df, "key")
        .select("owner", "held", "item")
        .distinct()
    )
    probes_df = tiled_join(
        holdings.select("owner", "held", "key"), candidates_df, "owner", "held"
    )
    return lookup_join(
        materialize(probes_df.drop("held")),
        indexed_df.drop("descending", "depth"),
        ["key", "item"],
    )


def _unresolved_owners(
    holdings: DataFrame, indexed_df: DataFrame, depth: int, kth_items_df: DataFrame
) -> DataFrame:
    """Return the owners for whom an unseen item could still enter the top k.

    An unseen item's points are bounded by the sum of the entries at `depth`. To reach that bound it must tie with
    each of those entries, and since it sorts before none of them, its rank is no better than their worst rank.
    """
    frontier_by_owner = lookup_join(
        holdings, indexed_df.filter(col("depth") == depth), "key"
    ).groupBy("owner")
    bounds_df = frontier_by_owner.agg(
        record(descending=F.sum("descending"), rank=F.max("rank")).alias("bound")
    )
    cutoffs_df = kth_items_df.select(
        "owner", record(descending=-col("points"), rank=col("rank")).alias("last")
    )
    return (
        bounds_df.join(cutoffs_df, "owner", "left")
        .filter("last IS NULL OR bound < last")
        .select("owner")
    )


def _placed(entries: DataFrame, holdings: DataFrame, places: int) -> DataFrame:
    owned_df = holdings.selectExpr("owner", "key AS item", "true AS is_own")
    totals_df = (
        union_by_name([entries.select("owner", "item", "rank", "points"), owned_df])
        .groupBy("owner", "item")
        .agg(
            F.min("rank").alias("rank"),
            F.sum("points").alias("points"),
            bool_or("is_own").alias("is_own"),
        )
    )
    rank_window = Window.partitionBy("owner").orderBy(desc("points"), "rank")
    ranked_df = (
        totals_df.filter(isnull("is_own"))
        .drop("is_own")
        .withColumn("place", row_number().over(rank_window))
    )
    return ranked_df.filter(col("place") <= places)
