"""Build the sparse document-shingle incidence matrix, reduced to the entries that affect pairwise overlaps.

Two reductions are applied, both of which preserve every overlap. Shingles that occur in only one document are
dropped. Shingles that occur in exactly the same documents are merged into one column, weighted by their count, so a
passage of any length that several documents share becomes a single entry in each of their rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, size

from playtally.llm.arrays import find_run_starts, splitmix64
from playtally.llm.corpus import stored
from playtally.llm.packets import (
    BUCKET_RECORDS,
    Batches,
    iter_buckets,
    rebatch_records,
    shuffle_records,
)
from playtally.llm.shingles import hash_shingles

# Hot shingles (very high document frequency) are never grouped: each keeps its own column, ranked as most frequent.
# These thresholds only decide which shingles are treated as hot; they do not affect the overlaps.
_MAX_HOT_SHINGLES = 2**16
_HOT_SHARE = 0.03
_MANY_HOLDERS = 2**14


def build_incidence_rows(docs: DataFrame, words: int) -> tuple[DataFrame, DataFrame]:
    """Return each document's `n_shingles` and the non-empty rows of the reduced matrix. IDs must be unique.

    Each matrix row has `doc_id`, its `columns` in ascending order of document frequency, their `weights`, the
    suffix sums of the weights as `rests`, and the total weight as `shared`.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    stats = stored(
        texts.mapInArrow(
            partial(_collect_shingle_stats, words=words),
            "doc_id long, n_shingles long, votes array<long>",
        )
    )
    n_entries, n_votes = (
        stats.agg(F.sum("n_shingles"), F.sum(size("votes"))).fillna(0).first()
    )

    # A hot shingle needs a minimum fraction of all votes, which bounds the number of hot shingles.
    vote_counts = (
        stats.select(explode("votes").alias("shingle")).groupBy("shingle").count()
    )
    hot_df = vote_counts.filter(col("count") >= max(3, n_votes / _MAX_HOT_SHINGLES))
    hot = np.sort(hot_df.toArrow()["shingle"].to_numpy())

    by_shingle = shuffle_records(
        texts, partial(_entries, words=words), partial(_shuffle_key, hot=hot), n_entries
    )
    by_document = shuffle_records(
        by_shingle,
        partial(_shared_shingle_entries, hot=hot),
        lambda records: records[0],
        n_entries,
    )
    rows = by_document.mapInArrow(
        _rows, "doc_id long, columns array<long>, weights array<long>, rests array<int>"
    )
    return stats.drop("votes"), rows.withColumn("shared", col("rests")[0].cast("long"))


def _collect_shingle_stats(batches: Batches, words: int) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct shingle count.

    The first row of each chunk also lists the chunk's frequent shingles in `votes`, as hot shingle candidates.
    """
    for batch in batches:
        for chunk, sizes, shingles in hash_shingles(batch["text"], words):
            unique_shingles, doc_freqs = np.unique(shingles, return_counts=True)
            frequent = unique_shingles[doc_freqs >= max(2, _HOT_SHARE * len(sizes))]
            votes = pa.ListArray.from_arrays(
                [0] + [len(frequent)] * len(sizes), frequent
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][chunk], "n_shingles": sizes, "votes": votes}
            )


def _entries(batches: Batches, words: int) -> Iterator[np.ndarray]:
    """Yield (document ID, shingle) records."""
    for batch in batches:
        for chunk, sizes, shingles in hash_shingles(batch["text"], words):
            yield np.stack(
                (np.repeat(batch["doc_id"][chunk].to_numpy(), sizes), shingles)
            )


def _fast_isin(shingles: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Equivalent to `np.isin`, but pre-filters with a lookup table on the low bits to reject most hashes cheaply."""
    lookup = np.zeros(2**20, np.bool_)
    lookup[targets & (len(lookup) - 1)] = True
    mask = lookup[shingles & (len(lookup) - 1)]
    mask[mask] = np.isin(shingles[mask], targets)
    return mask


def _shuffle_key(records: np.ndarray, hot: np.ndarray) -> np.ndarray:
    doc_ids, shingles = records
    return np.where(_fast_isin(shingles, hot), doc_ids, shingles)


def _shared_shingle_entries(batches: Batches, hot: np.ndarray) -> Iterator[np.ndarray]:
    """Yield (document ID, column, document frequency of the column) records."""
    for bucket in iter_buckets(batches):
        bucket_hot = hot
        buffered = np.empty((2, 0), np.int64)
        for records in rebatch_records(bucket):
            buffered = np.hstack((buffered, records))
            if buffered.shape[1] > 2 * BUCKET_RECORDS:
                shingles, doc_freqs = np.unique(buffered[1], return_counts=True)
                bucket_hot = np.union1d(
                    bucket_hot, shingles[doc_freqs >= _MANY_HOLDERS]
                )
            is_hot = _fast_isin(buffered[1], bucket_hot)
            yield np.vstack((buffered[:, is_hot], np.full(is_hot.sum(), _MANY_HOLDERS)))
            buffered = buffered.compress(~is_hot, axis=1)
        yield _merge_identical_columns(*buffered)


def _merge_identical_columns(doc_ids: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Key each shared shingle's column by a hash of its document set, so that identical columns get the same key."""
    order = np.argsort(shingles)
    starts = find_run_starts(shingles[order])
    doc_freqs = np.diff(starts, append=len(order))
    doc_set_hashes = np.add.reduceat(splitmix64(doc_ids[order]), starts).view(np.int64)
    columns = np.where(
        doc_freqs < _MANY_HOLDERS, doc_set_hashes, shingles[order[starts]]
    )
    group_idx = np.empty_like(order)
    group_idx[order] = np.repeat(np.arange(len(starts)), doc_freqs)
    is_shared = doc_freqs[group_idx] > 1
    return np.stack(
        (
            doc_ids[is_shared],
            columns[group_idx[is_shared]],
            np.minimum(doc_freqs[group_idx[is_shared]], _MANY_HOLDERS),
        )
    )


def _rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    for bucket in iter_buckets(batches):
        doc_ids, columns, doc_freqs = np.hstack(list(bucket))
        order = np.lexsort((columns, doc_freqs.astype(np.uint16), doc_ids))
        cell_starts = find_run_starts(doc_ids[order], columns[order])
        doc_ids = doc_ids[order[cell_starts]]
        columns = columns[order[cell_starts]]
        weights = np.diff(cell_starts, append=len(order))
        doc_starts = find_run_starts(doc_ids)
        offsets = np.append(doc_starts, len(cell_starts)).astype(np.int32)
        prefix_sums = np.append(cell_starts, len(order))
        suffix_sums = (
            np.repeat(prefix_sums[offsets[1:]], np.diff(offsets)) - cell_starts
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_starts],
                "columns": pa.ListArray.from_arrays(offsets, columns),
                "weights": pa.ListArray.from_arrays(offsets, weights),
                "rests": pa.ListArray.from_arrays(
                    offsets, suffix_sums.astype(np.int32)
                ),
            }
        )
