"""Split a corpus into contiguous shards of nearly equal size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from playtally.llm.corpus import ROW_BITS, replicate_rows, unique_column_name, stored
from playtally.operators.joins import sift

RECORD_OVERHEAD = 16


def record_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 for null) plus a fixed record framing overhead."""
    return zeroifnull(octet_length("text")).cast("long") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive `slot` within that shard.

    Rows are sorted by `order`, their cumulative size is divided into `num_shards` equal intervals, and each row goes
    to the interval containing its midpoint. A shard's size therefore differs from the mean by less than the largest
    row, and a shard may be empty if a row is larger than the mean. Every row gets a unique slot: null keys sort first,
    and ties and duplicates are adjacent, in ascending order of size. Empty input returns no rows. Existing `shard`
    and `slot` columns are replaced; all other columns are preserved.

    Full rows are shuffled once, by range partitioning. A row's offset is the total size of the preceding partitions
    plus a running sum within its own, so no task has to hold an entire shard.

    Args:
        size: The per-row size to balance. Defaults to `record_size`. Nulls and values below 1 are treated as 1.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    df, size = df.drop("shard", "slot"), record_size() if size is None else size
    weight_col, salt_col, row_id_col = (
        unique_column_name(df, name) for name in ("weight", "origin", "place")
    )

    # Salt with the input partition id so range partitioning can split a large group of identical rows.
    sized_df = df.withColumns(
        {
            weight_col: greatest(size.cast("long"), lit(1)),
            salt_col: spark_partition_id(),
        }
    )
    sorted_df = sized_df.repartitionByRange(
        *order, weight_col, salt_col
    ).sortWithinPartitions(*order, weight_col)
    indexed_df = stored(
        sorted_df.withColumn(row_id_col, monotonically_increasing_id()).drop(salt_col)
    )

    # Each boundary row ends a partition or a shard, so there are fewer of them than partitions plus shards.
    bounds_df = _shard_boundaries(
        indexed_df.select(
            col(row_id_col).alias("place"), col(weight_col).alias("size")
        ),
        num_shards,
    )
    same_partition = shiftright(indexed_df[row_id_col], ROW_BITS) == bounds_df["range"]
    in_bounds = same_partition & indexed_df[row_id_col].between(
        bounds_df["first"], bounds_df["last"]
    )
    slot = bounds_df["first_slot"] + indexed_df[row_id_col] - bounds_df["first"]
    sharded_df = indexed_df.join(broadcast(bounds_df), in_bounds).select(
        indexed_df["*"], bounds_df["shard"], slot.alias("slot")
    )
    return sharded_df.drop(weight_col, row_id_col)


def shuffled_shards(docs_df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Run `assign_shards` ordered by a seeded hash, which also spreads out duplicate rows.

    Duplicates are distinguished by a copy index, so the order depends only on the rows and the seed. Only rows with
    a duplicate id need an extra shuffle to be numbered.
    """
    duplicate_ids_df = stored(docs_df.groupBy("doc_id").count().filter("count > 1"))
    candidates_df, unique_df = sift(
        docs_df.select("doc_id", struct("*").alias("row")), duplicate_ids_df, "doc_id"
    )
    by_row_hash = candidates_df.groupBy(sha2(to_json("row"), 256))
    distinct_df = by_row_hash.agg(first("row").alias("row"), count("*").alias("copies"))
    replicated_df = replicate_rows(
        distinct_df, duplicate_ids_df.agg(F.max("count")).first()[0] or 1
    )

    hash_col = unique_column_name(docs_df, "draw")
    numbered_df = replicated_df.union(unique_df.select("row", lit(0)))
    hashed_df = numbered_df.select(
        "row.*", xxhash64(lit(seed), "row.doc_id", "row.text", "copy").alias(hash_col)
    )
    return assign_shards(hashed_df, num_shards, order=[hash_col]).drop(hash_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as a new Parquet table partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _shard_boundaries(sizes_df: DataFrame, num_shards: int) -> DataFrame:
    """Return the `first` and `last` row id and the `first_slot` of each overlapping partition (`range`) and `shard`."""
    sizes_df = sizes_df.withColumn("range", shiftright("place", ROW_BITS))
    range_sizes_df = sizes_df.groupBy("range").agg(F.sum("size").alias("bytes"))
    all_ranges = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_ranges = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals_df = range_sizes_df.select(
        "range",
        zeroifnull(F.sum("bytes").over(preceding_ranges)).alias("before"),
        F.sum("bytes").over(all_ranges).alias("total"),
    )

    running = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = sizes_df.join(broadcast(totals_df), "range").withColumn(
        "end", col("before") + F.sum("size").over(running)
    )
    shard = expr(
        f"CAST(CAST(2 * end - size AS DECIMAL(20)) * {num_shards} DIV (2 * total) AS INT)"
    )
    by_range_and_shard = offsets_df.groupBy("range", shard.alias("shard"))
    bounds_df = by_range_and_shard.agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    prior_in_shard = (
        Window.partitionBy("shard")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return bounds_df.withColumn(
        "first_slot", zeroifnull(F.sum(expr("last - first + 1")).over(prior_in_shard))
    )
