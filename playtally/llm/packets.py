"""Shuffling trillions of small integer records in compressed packets rather than as one Spark row each.

Records are the columns of an int64 matrix. Its first row is delta-encoded, so it should be mostly ascending.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from playtally.llm.arrays import find_run_starts, splitmix64
from playtally.session import shuffle_partitions

Batches = Iterable[pa.RecordBatch]
RecordProducer = Callable[[Batches], Iterable[np.ndarray]]
KeyFunction = Callable[[np.ndarray], np.ndarray]

# The number of records a task buffers at a time, and the maximum number of packets it splits them into.
BUCKET_RECORDS = 2**20
_FAN_OUT = 2**13


def shuffle_records(
    rows: DataFrame, produce: RecordProducer, key: KeyFunction, expected_records: int
) -> DataFrame:
    """Shuffle the records that `produce` generates from `rows` as packets, hash-partitioned into buckets by `key`.

    The bucket count is derived from `expected_records` to give about `BUCKET_RECORDS` per bucket. If there are so many
    buckets that packets would be tiny, the shuffle runs in several stages, each into narrower bucket ranges.
    Read the result with `iter_buckets`.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    buckets = num_partitions * max(
        1, ceil(expected_records / BUCKET_RECORDS / num_partitions)
    )
    widths = [1]
    while buckets > widths[-1] * _FAN_OUT:
        widths.append(widths[-1] * _FAN_OUT)
    for width in reversed(widths):
        encode = partial(
            _encode_packets, produce=produce, key=key, buckets=buckets, width=width
        )
        packets = rows.mapInArrow(
            encode, "bucket int, fields int, size int, payload binary"
        )
        # A bucket range need not be co-located, so salt it by source partition to spread it over `width` tasks.
        partition_id = col("bucket") * width + spark_partition_id() % width
        rows = packets.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions("bucket")
        produce = _unpack_records
    return rows


def iter_buckets(batches: Batches) -> Iterator[Iterator[np.ndarray]]:
    """Yield an iterator of decoded record matrices for each bucket in a partition of `shuffle_records` output."""
    packets = (packet for batch in batches for packet in zip(*batch.columns))
    for _, bucket in groupby(packets, itemgetter(0)):
        yield (
            _decode_packet(fields.as_py(), size.as_py(), payload.as_buffer())
            for _, fields, size, payload in bucket
        )


def rebatch_records(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate record matrices into batches of about `BUCKET_RECORDS` records."""
    buffer, count = [], 0
    for records in matrices:
        buffer.append(records)
        count += records.shape[1]
        if count >= BUCKET_RECORDS:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


def _unpack_records(batches: Batches) -> Iterator[np.ndarray]:
    return chain.from_iterable(iter_buckets(batches))


def _encode_packets(
    batches: Batches,
    produce: RecordProducer,
    key: KeyFunction,
    buckets: int,
    width: int,
) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd", 1)
    for records in rebatch_records(produce(batches)):
        bucket_ids = (splitmix64(key(records)) % buckets // width).astype(
            np.min_scalar_type(buckets // width)
        )
        order = np.argsort(bucket_ids, kind="stable")
        starts = find_run_starts(bucket_ids[order])
        chunks = np.split(records.take(order, axis=1), starts[1:], axis=1)
        for chunk in chunks:
            chunk[0, 1:] = np.diff(chunk[0])
        yield pa.record_batch(
            {
                "bucket": pa.array(bucket_ids[order[starts]], pa.int32()),
                "fields": pa.array([len(records)] * len(chunks), pa.int32()),
                "size": pa.array([chunk.nbytes for chunk in chunks], pa.int32()),
                "payload": pa.array(
                    [codec.compress(chunk.tobytes(), asbytes=True) for chunk in chunks],
                    pa.binary(),
                ),
            }
        )


def _decode_packet(fields: int, size: int, payload: pa.Buffer) -> np.ndarray:
    records = np.frombuffer(pa.decompress(payload, size, "zstd"), np.int64).reshape(
        fields, -1
    )
    np.cumsum(records[0], out=records[0])
    return records
