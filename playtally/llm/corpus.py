"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    md5,
    struct,
    to_json,
    translate,
    xxhash64,
    zip_with,
)

from playtally.session import default_settings, shuffle_partitions
from playtally.sources.scratch import materialize

# `monotonically_increasing_id` stores the row number in this many low bits and the partition ID above them.
ROW_BITS = 33

# Shuffle files are never read again once a step's output is written, so they can be cleaned up.
_COMPACT_STORAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_MAX_INLINE_COPIES = 256
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the named Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def compact_storage_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager with Spark settings that reduce the disk usage of materialized steps."""
    return default_settings(spark, _COMPACT_STORAGE_CONF)


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage, where it survives executor loss, and read it back."""
    with compact_storage_conf(df.sparkSession):
        return materialize(df)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and keep the row with the lexicographically greatest text for each ID.

    The IDs are checked first, so texts are shuffled only if there are duplicates.
    """
    valid_docs = docs.filter(isnotnull("doc_id"))
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    packed = valid_docs.select("doc_id", "text", struct("*").alias("row"))
    sort_key = struct("text", md5(to_json("row")))
    return stored(
        packed.groupBy("doc_id")
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `sample_size` IDs, sampled by hash. Null labels are skipped.

    `sample_size` also bounds the broadcast join that fetches the texts without a shuffle.
    """
    doc_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    # Pre-filter by hash, or every partition would send `sample_size` rows to the task that applies the limit.
    id_hash = xxhash64("doc_id")
    fraction = (2 * sample_size + 100) / max(doc_labels.count(), 1)
    sampled = (
        doc_labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(sample_size)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")


def replicate_rows(df: DataFrame, most: int) -> DataFrame:
    """Repeat each `row` `copies` times, adding a zero-based `copy` index. `copies` must be between 1 and `most`.

    To avoid skew, rows with many copies are exploded in two stages with a repartition in between.
    """
    ranges = df.select("row", lit(0).alias("first"), col("copies").alias("end"))
    if most > _MAX_INLINE_COPIES:
        chunk_size = max(isqrt(most), _MAX_INLINE_COPIES)
        is_heavy = col("end") > _MAX_INLINE_COPIES
        chunks = ranges.filter(is_heavy).withColumn(
            "first", explode(expr(f"sequence(0, end - 1, {chunk_size})"))
        )
        repartitioned = chunks.repartition(
            shuffle_partitions(df.sparkSession), "row.doc_id", "first"
        )
        ranges = ranges.filter(~is_heavy).union(
            repartitioned.withColumn("end", expr(f"least(end, first + {chunk_size})"))
        )
    return ranges.select(
        "row", explode(expr("sequence(bigint(first), end - 1)")).alias("copy")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def valid_text(column: str) -> Column:
    """Convert the column to valid UTF-8, which Python requires, and replace nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def merge_spans(
    spans: Column, should_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge adjacent spans where `should_merge(left, right)` is true.

    `spans` must be a sorted array of structs with an `end` field.
    """

    def is_boundary(left: Column, right: Column) -> Column:
        return ~coalesce(should_merge(left, right), lit(False))

    first_spans = F.filter(
        spans, lambda span, index: is_boundary(get(spans, index - 1), span)
    )
    last_spans = F.filter(
        spans, lambda span, index: is_boundary(span, get(spans, index + 1))
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )
