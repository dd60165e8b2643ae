"""Hash-partitioned Parquet storage that lets key lookups skip unrelated buckets."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from playtally.session import shuffle_partitions

BUCKET_COLUMN = "bucket"
_MAX_BUCKETS = 4096


@dataclass(frozen=True)
class Buckets:
    """A layout of `count` hash buckets on `keys`. The key columns must have the same types wherever they are hashed."""

    keys: Sequence[str]
    count: int

    @classmethod
    def sized_for(cls, spark: SparkSession, keys: Sequence[str]) -> "Buckets":
        """Create a layout with one bucket per shuffle partition, capped to keep directory listing fast."""
        return cls(keys, min(shuffle_partitions(spark), _MAX_BUCKETS))

    def write(self, df: DataFrame, location: str, order: Iterable[str] = ()) -> None:
        """Overwrite the table at `location`. Large buckets are split across tasks, and files are sorted by key."""
        bucketed_df = df.withColumn(BUCKET_COLUMN, self._bucket()).hint(
            "rebalance", BUCKET_COLUMN
        )
        writer = bucketed_df.sortWithinPartitions(
            BUCKET_COLUMN, *self.keys, *order
        ).write.partitionBy(BUCKET_COLUMN)
        writer.option("partitionOverwriteMode", "STATIC").parquet(
            location, mode="overwrite"
        )

    def folders_of(self, df: DataFrame) -> str:
        """Return a glob pattern matching the bucket directories that may contain the keys in `df`."""
        bucket_ids = (
            [row[0] for row in df.select(self._bucket()).distinct().collect()]
            if self.count > 1
            else [0]
        )
        return f"{BUCKET_COLUMN}={{{','.join(map(str, bucket_ids))}}}"

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(self.count))
