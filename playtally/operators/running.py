"""Skew-resistant running aggregates and exact medians over groups of any size.

A window processes each group in a single task, which stalls on a hot key such as a shared account with a third of
all rows. Instead, sampled split points range-partition each group into consecutive slices in proportion to its size,
regardless of its value distribution. Windows run within a slice and are combined with the aggregate of the preceding
slices. Small groups are rarely split and so incur no overhead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.functions.columns import pushdown_barrier
from playtally.operators.frames import bounded_sample
from playtally.session import shuffle_partitions

_SPLIT_POINTS_PER_TASK = 32
# Bounds both broadcasts below: the split points, and the prefix aggregates of at most twice as many slices.
_MAX_SPLIT_POINTS = 2**16


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the strictly preceding rows, partitioned by `keys` and sorted by ascending `order`.

    Args:
        df: A deterministic DataFrame. Ties in `order` are broken arbitrarily.
        sums: Output column names mapped to expressions to sum; 0 if there are no preceding values.
        maxima: Output column names mapped to expressions to take the maximum of; null if there are no preceding values.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_fns = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    value_exprs = {**sums, **maxima}
    sliced_df = _assign_slices(df, keys, order)

    prefix_window = Window.partitionBy(*keys).orderBy("_slice")
    prefix_df = (
        sliced_df.filter("_is_cut")
        .groupBy(*keys, "_slice")
        .agg(*(fn(value_exprs[name]).alias(name) for name, fn in agg_fns.items()))
        .withColumn(
            "_carried",
            struct(
                *(
                    fn(name).over(prefix_window).alias(name)
                    for name, fn in agg_fns.items()
                )
            ),
        )
        .select(*keys, (col("_slice") + 1).alias("_slice"), "_carried")
    )

    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_df = sliced_df.withColumns(
        {name: fn(value_exprs[name]).over(slice_window) for name, fn in agg_fns.items()}
    )
    prefix_aggs = col("_carried")
    return partial_df.join(broadcast(prefix_df), [*keys, "_slice"], "left").select(
        *df.columns,
        *(
            (zeroifnull(prefix_aggs[name]) + zeroifnull(name)).alias(name)
            for name in sums
        ),
        *(greatest(prefix_aggs[name], name).alias(name) for name in maxima),
    )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `_slice`, the count of the group's split points before the row, and `_is_cut`, whether the group is split.

    Each split point is an actual row and the inclusive upper bound of its slice, so slice numbers have no gaps.
    """
    num_splits = (
        min(
            _SPLIT_POINTS_PER_TASK * shuffle_partitions(df.sparkSession),
            _MAX_SPLIT_POINTS,
        )
        - 1
    )
    sort_key = struct(*order)
    sample_df = bounded_sample(
        df.select(*keys, *order), num_splits, xxhash64(*keys, *order)
    )
    splits_df = sample_df.groupBy(*keys).agg(
        sort_array(collect_list(sort_key)).alias("_cuts")
    )

    # Binary search, unrolled into projections so that it stays within whole-stage codegen.
    sliced_df = df.join(broadcast(splits_df), list(keys), "left").withColumns(
        {"_position": sort_key, "_slice": lit(0)}
    )
    for power in reversed(range(num_splits.bit_length())):
        step = 2**power
        next_slice = expr(
            f"_slice + IF(get(_cuts, _slice + {step - 1}) < _position, {step}, 0)"
        )
        sliced_df = sliced_df.withColumn("_slice", next_slice)
    return sliced_df.select(
        *df.columns,
        isnotnull("_cuts").alias("_is_cut"),
        pushdown_barrier(col("_slice")).alias("_slice"),
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return `keys` and the exact `median` of the non-null values, averaging the middle two for an even count.

    For a group of n rows, a running sum (`balance`) starts at -n and each row adds 2 in value order. The middle
    values are those at which the sum reaches or leaves zero.
    """
    counts_df = (
        df.filter(isnotnull(value_col))
        .groupingSets([[*keys, value_col], list(keys)], *keys, value_col)
        .agg(count("*").alias("rows"))
    )
    is_group_total = isnull(value_col)
    steps_df = counts_df.withColumn(
        "step", when(is_group_total, -col("rows")).otherwise(2 * col("rows"))
    )
    cumulative_df = with_preceding_aggregates(
        steps_df, keys, [value_col], sums={"balance": col("step")}
    )
    middle_df = cumulative_df.filter("balance <= 0 AND balance + step >= 0")
    return middle_df.groupBy(*keys).agg(avg(value_col).alias("median"))
