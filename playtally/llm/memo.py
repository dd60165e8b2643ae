"""Caches that persist across tasks in a Python worker."""

from collections.abc import Callable, Iterable, Sequence
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

Plain = TypeVar("Plain")
Value = TypeVar("Value")

_MAX_CACHED_WORD_LENGTH = 40


def cache_per_worker(
    spark: SparkSession, data: Plain, build: Callable[[Plain], Value]
) -> Callable[[], Value]:
    """Return a function that tasks call to get `build(data)`, computed lazily once per worker.

    `data` is broadcast, so it must be bounded in size and must not contain instances of this library's classes.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Value:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_build


class WordCache(Generic[Value]):
    """Memoize a function over batches of distinct words, passing it only the cache misses.

    Up to `capacity` short words are cached. The limit only bounds memory: any other word is recomputed.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable[Value]], capacity: int
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._known: dict[str, Value] = {}

    def __call__(self, words: Sequence[str]) -> list[Value]:
        values = list(map(self._known.get, words))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        for index, value in zip(
            miss_indices, self._compute([words[index] for index in miss_indices])
        ):
            values[index] = value
            if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[index]] = value
        # Frequent words tend to appear early, so evict the newest entries first.
        if len(self._known) > self._capacity:
            for _ in range(len(self._known) - 3 * self._capacity // 4):
                self._known.popitem()
        return values
