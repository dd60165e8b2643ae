"""Exact substring deduplication: remove long strings that occur more than once in a corpus.

A suffix array of the whole corpus is too large for one task, so the corpus is partitioned into blocks such that
identical strings always land in the same block. Each block is then searched independently using its Burrows-Wheeler
transform (`bwt`).

1. Texts are split into segments by `anchors`. A segment with a unique anchor cannot contain a repeat.
2. Every other anchor is assigned a partition key (`home`) for the text region where it first occurs, and all its
   segments are routed by that key. Segments of one copied passage share a key and are shuffled as a single chunk.
   Identical chunks are deduplicated first.
3. A skewed anchor, one with too many segments for a block, is split by recursing on its distinct segments with
   longer anchors. In the base case the anchor is the whole string, so all its segments are identical.

Anchors are used only for partitioning; the suffix order determines what is a repeat. Identical long strings have
identical prefixes, so a search for two lengths partitions once, by the shorter length, and uses one transform for both.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from playtally.functions.columns import record
from playtally.llm.anchors import anchored_segments
from playtally.llm.bwt import SuffixArrayBlock
from playtally.llm.corpus import (
    compact_storage_conf,
    merge_spans,
    deduplicate_by_id,
    stored,
)
from playtally.operators.joins import lookup_join, sift
from playtally.session import shuffle_partitions
from playtally.sources.scratch import temporary_table

# About 50 tokens, the usual threshold for treating shared text as copied.
PASSAGE_BYTES = 200

# Each partition key covers _HOME_BYTES of text and receives at most _CROWD segments per anchor in that region, which
# bounds the block size regardless of corpus size.
_HOME_BYTES = 4096
_CROWD = 128
_BLOCK_BYTES = 2**19
_REACH_DIVISOR = 16


class _SearchSpec(NamedTuple):
    """A search for repeated `length`-byte strings, across documents only if `across`. Spans go in column `name`."""

    name: str
    length: int
    across: bool


def remove_repeats(
    docs_df: DataFrame, min_bytes: int = 400, shared_bytes: int | None = None
) -> DataFrame:
    """Remove repeated substrings and return `doc_id`, `n_bytes`, the maximal removed `spans` and the `kept` bytes.

    A byte is removed if it is part of a string of `min_bytes` UTF-8 bytes that also occurs at another position, in
    the same document or a different one. All occurrences are removed, and a span may split a multi-byte character.
    Null text is treated as empty, and long texts are never truncated. Rows with a null id are dropped, duplicate ids
    are deduplicated (keeping the greatest text), other columns are ignored, and empty input returns no rows.

    Args:
        shared_bytes: If set, also return the `n_shared` column of `shared_passages` for this length, which must not
            exceed `min_bytes`. This is much cheaper than running a second search.
    """
    searches = [_SearchSpec("spans", min_bytes, across=False)]
    count_cols = []
    if shared_bytes is not None:
        if shared_bytes > min_bytes:
            raise ValueError("shared_bytes must not exceed min_bytes")
        searches.append(_SearchSpec("passages", shared_bytes, across=True))
        count_cols.append(zeroifnull(_total_span_length("passages")).alias("n_shared"))
    texts_df = _deduplicate_texts(docs_df)
    spans_df = _find_repeated_spans(texts_df, searches)
    candidates_df, unmatched_df = sift(texts_df, spans_df, "id")
    annotated_df = candidates_df.join(spans_df, "id", "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
    return annotated_df.withColumn("spans", coalesce("spans", array())).select(
        col("id").alias("doc_id"),
        F.length("data").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(col("data"), col("spans")).alias("kept"),
        *count_cols,
    )


def shared_passages(docs_df: DataFrame, min_bytes: int = PASSAGE_BYTES) -> DataFrame:
    """Find documents that share a substring of `min_bytes` bytes with another document.

    Returns `doc_id`, the shared `spans`, and their total byte count as `n_shared`. Uses the same search and edge-case
    handling as `remove_repeats`, but ignores repeats within a single document.
    """
    spans_df = _find_repeated_spans(
        _deduplicate_texts(docs_df), [_SearchSpec("spans", min_bytes, across=True)]
    )
    return spans_df.select(
        col("id").alias("doc_id"),
        "spans",
        _total_span_length("spans").alias("n_shared"),
    )


def _deduplicate_texts(docs_df: DataFrame) -> DataFrame:
    """Deduplicate documents by id and convert them to the search input schema.

    `copied` marks a row that represents several identical texts, and `shared` means they have more than one `owner`.
    """
    data = coalesce(col("text").cast("string"), lit("")).cast("binary")
    texts_df = deduplicate_by_id(docs_df).select(
        "doc_id", data, lit(False), lit(False), xxhash64("doc_id")
    )
    return texts_df.toDF("id", "data", "copied", "shared", "owner")


def _find_repeated_spans(
    texts_df: DataFrame, searches: Sequence[_SearchSpec]
) -> DataFrame:
    """Return the `id` of each text with a match, and one column of maximal spans per search."""
    if any(search.length < 1 for search in searches):
        raise ValueError("The length of a repeat must be positive")

    def collect_ranges(name: str) -> Column:
        return sort_array(
            collect_list(when(col("search") == name, struct("start", "end")))
        ).alias(name)

    def merge_ranges(name: str) -> Column:
        return merge_spans(
            col(name), lambda left, right: right["start"] <= left["end"]
        ).alias(name)

    names = [search.name for search in searches]
    ranges_df = (
        _find_repeated_ranges(texts_df, searches)
        .groupBy("id")
        .agg(*map(collect_ranges, names))
    )
    return stored(ranges_df.select("id", *map(merge_ranges, names)))


def _find_repeated_ranges(
    texts_df: DataFrame, searches: Sequence[_SearchSpec], depth: int = 0
) -> DataFrame:
    """Return `id`, `start` and `end` of the ranges each `search` finds. `depth` counts recursions on skewed anchors."""
    min_len, max_len = (
        agg_fn(search.length for search in searches) for agg_fn in (min, max)
    )
    chunks_df = stored(
        _extract_candidate_pieces(
            texts_df,
            min_len,
            max_len,
            reach=max(1, 2 * min_len // 3 // _REACH_DIVISOR**depth),
        )
    )
    distinct_df = chunks_df.groupBy(col("digest").alias("id"), "home").agg(
        first("data").alias("data"),
        expr("bool_or(copied) OR count(*) > 1 AS copied"),
        expr("bool_or(shared) OR min(owner) < max(owner) AS shared"),
        F.min("owner").alias("owner"),
    )
    routed_df = distinct_df.filter(isnotnull("home")).repartition(
        shuffle_partitions(texts_df.sparkSession), "home"
    )
    matches_df = routed_df.sortWithinPartitions("home").mapInArrow(
        partial(_search_blocks, searches=searches),
        "id binary, search string, length int, start int, end int",
    )
    if not chunks_df.filter(isnull("home")).isEmpty():
        skewed_df = stored(distinct_df.filter(isnull("home")).drop("home"))
        # Recurse per search: a frequent short string can have any number of continuations, which only the anchors
        # of the longer search distinguish.
        for search in searches:
            matches_df = matches_df.union(
                _find_repeated_ranges(skewed_df, [search], depth + 1)
            )
    offsets_df = chunks_df.select("id", "digest", "last", col("start").alias("offset"))
    joined_df = lookup_join(
        offsets_df, stored(matches_df).withColumnRenamed("id", "digest"), "digest"
    )
    # Chunks overlap, so each reports only the strings that start in its own range. This prevents nested ranges.
    clipped_df = joined_df.filter("offset + start <= last").withColumn(
        "end", expr("least(offset + end, last + length)")
    )
    return clipped_df.selectExpr(
        "id", "search", "length", "offset + start AS start", "end"
    )


def _extract_candidate_pieces(
    texts_df: DataFrame, length: int, max_length: int, reach: int
) -> DataFrame:
    """Extract the chunks that may contain a repeat, each with its partition key `home` (null for skewed anchors).

    A chunk covers the strings of up to `max_length` bytes that begin between its `start` and `last` offsets.
    """
    schema = f"id {texts_df.schema['id'].dataType.simpleString()}, anchor long, start int, end int, recurring boolean"
    segment_fn = partial(anchored_segments, length=length, reach=reach)
    anchored_df = texts_df.select("id", "data", "copied").mapInArrow(segment_fn, schema)
    with compact_storage_conf(texts_df.sparkSession), temporary_table(
        anchored_df
    ) as segments_df:
        spans_df = stored(_route_spans(segments_df, length, reach))

    def to_chunk(span: Column, index: Column) -> Column:
        start, last = span["start"], span["end"] - length
        # If no span follows immediately, the next window is unique, so no repeat can extend across it.
        end = last + when(
            get("wanted", index + 1)["start"] == last + 1, max_length
        ).otherwise(length)
        return record(
            start=start,
            last=last,
            home=span["home"],
            data=_slice_bytes(col("data"), start, end),
        )

    candidates_df, _ = sift(texts_df, spans_df, "id")
    chunks_df = candidates_df.join(spans_df, "id").select(
        "id", "copied", "shared", "owner", inline(transform("wanted", to_chunk))
    )
    return chunks_df.withColumn("digest", unhex(sha2("data", 256)))


def _route_spans(segments_df: DataFrame, length: int, reach: int) -> DataFrame:
    """Merge adjacent segments with recurring anchors and the same partition key into a `wanted` array per `id`."""
    # The region index only affects the low bits, so the same text has the minimum key for all anchors two texts share.
    region_key = xxhash64("id").bitwiseXOR(expr(f"start DIV {_HOME_BYTES}"))
    anchor_keys_df = stored(
        segments_df.groupBy("anchor")
        .agg(
            count("*").alias("segments"),
            bool_or("recurring").alias("recurring"),
            F.min(region_key).alias("home"),
        )
        .filter("segments > 1 OR recurring")
        .select(
            "anchor",
            when((col("segments") <= _CROWD) | (reach == 1), col("home")).alias("home"),
        )
    )
    candidates_df, _ = sift(segments_df.drop("recurring"), anchor_keys_df, "anchor")
    grouped = lookup_join(candidates_df, anchor_keys_df, "anchor").groupBy("id")
    collected_df = grouped.agg(
        sort_array(collect_list(struct("start", "end", "home"))).alias("segments")
    )

    def can_merge(left: Column, right: Column) -> Column:
        return (left["home"] == right["home"]) & (
            right["start"] == left["end"] - length + 1
        )

    return collected_df.select(
        "id", merge_spans(col("segments"), can_merge).alias("wanted")
    )


def _search_blocks(
    batches: Iterable[pa.RecordBatch], searches: Sequence[_SearchSpec]
) -> Iterator[pa.RecordBatch]:
    for chunks in _pack_blocks(
        chunk for batch in batches for chunk in batch.to_pylist()
    ):
        ids, passages, *metadata = zip(
            *map(itemgetter("id", "data", "copied", "shared", "owner"), chunks)
        )
        copied, shared, owners = map(np.array, metadata)
        block = SuffixArrayBlock(passages, max(search.length for search in searches))
        for name, length, across in searches:
            index, start, end = block.repeated_ranges(
                shared if across else copied, length, owners if across else None
            )
            yield pa.record_batch(
                {
                    "id": pa.array(ids, pa.binary()).take(index),
                    "search": pa.repeat(name, len(index)),
                    "length": np.full(len(index), length, np.int32),
                    "start": start.astype(np.int32),
                    "end": end.astype(np.int32),
                }
            )


def _pack_blocks(chunks: Iterable[dict]) -> Iterator[list[dict]]:
    """Batch chunks into blocks of about `_BLOCK_BYTES`, never splitting a partition key across blocks."""
    block, size = [], 0
    for _, group in groupby(chunks, itemgetter("home")):
        for chunk in group:
            block.append(chunk)
            size += len(chunk["data"])
        if size >= _BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _total_span_length(spans: str) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start)


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(F.length(data)))
    # Casting between binary and string is lossless, and strings can be concatenated in a single pass.
    kept_parts = zip_with(
        starts, ends, lambda start, end: _slice_bytes(data, start, end).cast("string")
    )
    return array_join(kept_parts, "").cast("binary")
