"""Skew-aware joins between fact and dimension tables."""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from playtally.operators.frames import bounded_sample, union_by_name
from playtally.session import shuffle_partitions
from playtally.sources.scratch import materialize

_ONE_SIDED_JOINS = ("inner", "left", "left_semi", "left_anti")

# A key is hot if it would fill a quarter of a task. The sample size cap limits detection to 1,024 keys, each with
# at least 0.1% of the rows; milder skew is left to adaptive query execution.
_SAMPLE_ROWS_PER_TASK = 64
_HOT_SAMPLE_ROWS = 16
_MAX_SAMPLE_ROWS = 2**14
_SALTS_PER_TASK = 8

_BITMAP_WORD_BITS = 20
_TILE_ROWS = 256


class HotKeys:
    """Detect hot join keys by sampling and salt them to spread their rows across tasks."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        num_partitions = shuffle_partitions(rows.sparkSession)
        # Comparing hashes handles composite and null keys. A collision only salts a key unnecessarily.
        key_hash = xxhash64(
            *(col(key).cast(rows.schema[key].dataType.simpleString()) for key in keys)
        )
        sample_size = min(_SAMPLE_ROWS_PER_TASK * num_partitions, _MAX_SAMPLE_ROWS)
        sample_df = bounded_sample(
            rows.select(key_hash.alias("key")),
            sample_size,
            xxhash64(monotonically_increasing_id()),
        )
        hot_hashes = [
            row.key
            for row in sample_df.groupBy("key")
            .count()
            .filter(col("count") >= _HOT_SAMPLE_ROWS)
            .collect()
        ]
        self._keys = list(keys)
        self._salts = (
            when(key_hash.isin(hot_hashes), _SALTS_PER_TASK * num_partitions).otherwise(
                1
            )
            if hot_hashes
            else None
        )

    def join(
        self, fact_df: DataFrame, dim_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join on the keys, salting fact rows and replicating dimension rows for hot keys only."""
        if self._salts is None:
            return fact_df.join(dim_df, self._keys, how)
        hashable_cols = (name for name, dtype in fact_df.dtypes if "map<" not in dtype)
        # The input partition ID spreads exact duplicates across salts and is stable across task retries.
        salted_df = fact_df.withColumn(
            "_salt", pmod(F.hash(spark_partition_id(), *hashable_cols), self._salts)
        )
        replicated_df = dim_df.withColumn(
            "_salt", explode(sequence(lit(0), self._salts - 1))
        )
        return salted_df.join(replicated_df, [*self._keys, "_salt"], how).drop("_salt")


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with few rows per key, equivalent to `fact_df.join(dim_df, keys, how)`.

    The dimension is broadcast if it fits within the session's broadcast threshold. Otherwise, both sides are
    shuffled and hot keys are salted. Filter and project the facts beforehand, as Spark cannot push filters or
    projections past the salt column.

    Args:
        how: inner, left, left_semi or left_anti.
        skewed_like: A DataFrame with the same hot keys that is cheaper to sample, such as the raw table.
    """
    if how not in _ONE_SIDED_JOINS:
        raise ValueError(f"A lookup cannot be a {how} join")
    keys = [keys] if isinstance(keys, str) else list(keys)
    broadcast_threshold = (
        fact_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if _estimate_size_bytes(dim_df) <= broadcast_threshold:
        dim_df, variable_bytes = _measure_variable_bytes(dim_df)
        if variable_bytes <= broadcast_threshold:
            return fact_df.join(broadcast(dim_df), keys, how)
        # Force a sort-merge join, or Spark would broadcast based on the same underestimate.
        dim_df = dim_df.hint("merge")
    return HotKeys(fact_df if skewed_like is None else skewed_like, keys).join(
        fact_df, dim_df, how
    )


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, key: str, size_col: str
) -> DataFrame:
    """Inner join on a `key` that may be skewed on both sides, where salting one side is not enough.

    Both sides must have `size_col`, the key's row count in `left_df`. The rows of a large key are hashed into
    buckets, and each pair of buckets is joined as a separate tile.
    """
    num_buckets = ceil(col(size_col) / _TILE_ROWS)
    tile_keys = [key, size_col, "_row", "_column"]

    def assign_tiles(rows: DataFrame, bucket_col: str, replica_col: str) -> DataFrame:
        bucketed_df = rows.withColumn(
            bucket_col, pmod(xxhash64(*rows.columns), num_buckets)
        )
        tiled_df = bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), num_buckets - 1))
        )
        # Fix the partition count, or Spark would coalesce partitions by their small input size despite large output.
        return tiled_df.repartition(shuffle_partitions(rows.sparkSession), *tile_keys)

    return (
        assign_tiles(left_df, "_row", "_column")
        .join(assign_tiles(right_df, "_column", "_row"), tile_keys)
        .drop("_row", "_column")
    )


def sift(rows: DataFrame, keys_df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split wide `rows` into possible matches and definite non-matches on `key` in `keys_df`, without shuffling them.

    Only the possible matches then need to be shuffled for a join. Membership is tested against a fixed-size
    broadcast bitmap, so more keys only raise the false positive rate.
    """
    word_index = shiftrightunsigned(xxhash64(key), 64 - _BITMAP_WORD_BITS)
    bit_mask = expr(f"shiftleft(1L, hash({key}))")
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bitmap_df), is_set, "left_semi"), rows.join(
        broadcast(bitmap_df), is_set, "left_anti"
    )


def split_by_keys_or_flag(
    rows: DataFrame, keys_df: DataFrame, key: str, is_flagged: Column
) -> tuple[DataFrame, DataFrame]:
    """Apply `sift` on a bigint `key`, also treating rows where `is_flagged` is true as possible matches.

    Flagged rows are probed with the sentinel key 0, which is added to the key set, so each output still needs one scan.
    """
    probe_df = rows.withColumn("_probe", when(is_flagged, 0).otherwise(col(key)))
    sentinel_df = rows.sparkSession.range(1, numPartitions=1)
    candidates_df, unmatched_df = sift(
        probe_df, keys_df.select(key).union(sentinel_df).toDF("_probe"), "_probe"
    )
    return candidates_df.drop("_probe"), unmatched_df.drop("_probe")


def flag_possible_matches(
    rows: DataFrame, lookups: Mapping[str, DataFrame], flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if any column's value may be in its lookup, without shuffling `rows`. Nulls never match.

    `lookups` maps each column name to a DataFrame with a column of the same name and type. All lookups share one
    fixed-size broadcast bitmap, so more values only raise the false positive rate.
    """
    flagged_df = rows.withColumn(flag_col, lit(False))
    if not lookups:
        return flagged_df
    word_indexes = {
        name: shiftrightunsigned(xxhash64(lit(name), name), 64 - _BITMAP_WORD_BITS)
        for name in lookups
    }
    masks = {name: expr(f"shiftleft(1L, hash({name}))") for name in lookups}
    bits_df = union_by_name(
        df.select(word_indexes[name], masks[name]).toDF("_word", "_bits")
        for name, df in lookups.items()
    )
    bitmap_df = broadcast(bits_df.groupBy("_word").agg(bit_or("_bits").alias("_bits")))
    for name in lookups:
        is_set = isnotnull(name) & (masks[name].bitwiseAND(zeroifnull("_bits")) != 0)
        joined_df = flagged_df.join(
            bitmap_df, word_indexes[name] == col("_word"), "left"
        )
        flagged_df = joined_df.withColumn(flag_col, col(flag_col) | is_set).drop(
            "_word", "_bits"
        )
    return flagged_df


def resolve_duplicates(
    rows: DataFrame, key: str, resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `resolve` only to rows whose `key` may be duplicated, and pass the rest through.

    `resolve` must compare only rows with the same key and leave rows with a unique key unchanged. Keys are counted
    first, so wide rows are shuffled only if they may be duplicates. Null is treated as a key value.
    """
    candidates_df, unique_df = sift(
        rows, rows.groupBy(key).agg(count("*").alias("_rows")).filter("_rows > 1"), key
    )
    return unique_df.unionByName(resolve(candidates_df))


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on compressed file sizes and triggers no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _measure_variable_bytes(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return `rows` and the total size of its variable-width values, which can far exceed their size on disk.

    Plans with an aggregate, join or window are materialized first, so measuring does not compute them twice.
    """
    widths = [
        zeroifnull(width)
        for width in map(_variable_width_bytes, rows.schema)
        if width is not None
    ]
    if not widths:
        return rows, 0
    if re.search(
        r"\b(Aggregate|Join|Window) ",
        rows._jdf.queryExecution().optimizedPlan().toString(),
    ):
        rows = materialize(rows)
    return rows, rows.agg(zeroifnull(F.sum(sum(widths)))).first()[0]


def _variable_width_bytes(field: StructField) -> Column | None:
    if isinstance(field.dataType, StringType | BinaryType):
        return octet_length(field.name).cast("long")
    if isinstance(field.dataType, AtomicType):
        return None
    # An element takes eight bytes in memory and at least two characters as JSON.
    return 4 * octet_length(to_json(struct(field.name))).cast("long")
