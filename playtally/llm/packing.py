"""Bin-pack document chunks into as few training sequences as possible, without splitting them further.

A chunk longer than a third of the capacity is considered large, so a sequence holds at most two large chunks. These
are paired greedily: the largest is matched with the largest one that still fits. The small chunks are then placed
with best-fit decreasing, which starts a new sequence when no existing one has room.

Chunks of equal length are interchangeable, so both steps run on the length histogram, whose row count is bounded by
the sequence capacity. The result matches a single sequential pass over the corpus, with no space wasted at partition
boundaries. Each chunk's position is then derived from its rank among the chunks of the same length.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from playtally.llm.corpus import stored
from playtally.operators.running import with_preceding_aggregates
from playtally.sources.schema import LONG, Table
from playtally.sources.tables import create_small_df


class Placement(NamedTuple):
    """Assignment of a rank range of equal-length chunks to consecutive sequences, `per_sequence` chunks each."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


_PLACEMENTS_TABLE = Table("placements", dict.fromkeys(Placement._fields, LONG))


def pack_pieces(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` within that sequence.

    Sequences are numbered from 0 and filled contiguously. Chunks of equal length are ordered by a hash of their
    ids, which separates adjacent chunks in the corpus and makes the result independent of partitioning.

    Every row gets a unique position, including duplicates and rows with a null id. Empty input returns no rows.
    Existing `sequence_id` and `offset` columns are replaced; all other columns are preserved and shuffled once.

    Raises:
        ValueError: If any length is null or not between 1 and `capacity`.
    """
    sort_hash = xxhash64("doc_id", "piece").alias("draw")
    # A unique row id lets a large group of identical rows be ranked across many tasks.
    row_id = monotonically_increasing_id().alias("serial")
    keyed_df = stored(
        chunks_df.select(
            col("length").cast("long"), sort_hash, row_id, struct("*").alias("row")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(keyed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    plan_df = create_small_df(
        chunks_df.sparkSession, _PLACEMENTS_TABLE, plan_sequences(histogram, capacity)
    )
    ranked_df = with_preceding_aggregates(
        keyed_df, ["length"], ["draw", "serial"], sums={"rank": lit(1)}
    )
    placed_df = ranked_df.join(broadcast(plan_df), "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    return placed_df.select(
        *(
            col("row")[name].alias(name)
            for name in chunks_df.drop("sequence_id", "offset").columns
        ),
        expr("first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id"),
        expr("first_offset + (rank - first_rank) % per_sequence * length AS offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return the `length`, token `ids` and `pieces` per `sequence_id`. Chunk offsets mark attention boundaries."""
    chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), chunks.alias("pieces")
    )
    # Casting between binary and string is lossless, and strings can be concatenated in a single pass.
    ids = array_join(col("pieces.ids").cast("array<string>"), "").cast("binary")
    chunk_metadata = transform("pieces", lambda chunk: chunk.dropFields("ids"))
    return sequences_df.select(
        "sequence_id", "length", ids.alias("ids"), chunk_metadata.alias("pieces")
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute chunk placements from a histogram of chunk lengths.

    Sequences with the same layout are handled as one range. Each length splits only a few ranges, and filling a
    gap at least halves it, so there are O(capacity * log(capacity)) placements regardless of corpus size.
    """
    packer = _SequencePacker(histogram, capacity)
    packer.match([length for length in sorted(histogram) if 3 * length > capacity])
    for length in sorted(histogram, reverse=True):
        packer.best_fit(length)
    return packer.placements


class _SequencePacker:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._waiting = Counter(histogram)
        self._opened = 0
        self._gaps: list[tuple[int, range]] = []

    def match(self, large_lengths: list[int]) -> None:
        """Place all chunks of the given lengths, in pairs where possible. The lengths must be sorted ascending."""
        for length in reversed(large_lengths):
            candidates = large_lengths[
                : bisect_right(large_lengths, min(length, self._capacity - length))
            ]
            while self._waiting[length] and candidates:
                pair_len = candidates.pop()
                if num_pairs := min(self._waiting[length], self._waiting[pair_len]) // (
                    2 if pair_len == length else 1
                ):
                    sequences = self._open(num_pairs)
                    gap = self._put(length, 1, sequences, self._capacity)
                    self._offer(self._put(pair_len, 1, sequences, gap), sequences)
            if unpaired_sequences := self._open(self._waiting[length]):
                self._offer(
                    self._put(length, 1, unpaired_sequences, self._capacity),
                    unpaired_sequences,
                )

    def best_fit(self, length: int) -> None:
        """Place the remaining chunks of one length. The best-fit gap stays the best fit while they still fit in it."""
        while remaining := self._waiting[length]:
            best_index = bisect_left(self._gaps, length, key=itemgetter(0))
            if best_index < len(self._gaps):
                gap, sequences = self._gaps.pop(best_index)
            else:
                gap = self._capacity
                sequences = self._open(-(-remaining // (self._capacity // length)))
            per_sequence = min(gap // length, remaining)
            filled = sequences[: remaining // per_sequence]
            self._offer(self._put(length, per_sequence, filled, gap), filled)
            self._offer(gap, sequences[len(filled) :])

    def _open(self, count: int) -> range:
        self._opened += count
        return range(self._opened - count, self._opened)

    def _put(self, length: int, per_seq: int, sequences: range, gap: int) -> int:
        """Place `per_seq` chunks in the gap of each sequence and return the remaining gap size."""
        rank = self._histogram[length] - self._waiting[length]
        count = per_seq * len(sequences)
        self.placements.append(
            Placement(
                length,
                rank,
                rank + count,
                sequences.start,
                per_seq,
                self._capacity - gap,
            )
        )
        self._waiting[length] -= count
        return gap - per_seq * length

    def _offer(self, gap: int, sequences: range) -> None:
        if gap and sequences:
            insort(self._gaps, (gap, sequences), key=itemgetter(0))
