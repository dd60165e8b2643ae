"""A merge-on-read Parquet table for frequent upserts by key that are not confined to a few date partitions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit, xxhash64

from playtally.operators.joins import sift
from playtally.sources.buckets import Buckets
from playtally.sources.changes import first_compacted_batch, latest
from playtally.sources.progress import CHANGES, LAYOUT
from playtally.sources.schema import Table
from playtally.sources.tables import (
    DataSet,
    conform_to_schema,
    create_empty_df,
    write_table,
)


class KeyedTable:
    """A table stored as batches of changed rows, numbered from 0. Reads return the latest row for each key.

    A batch becomes visible only once it is committed, and never modifies another batch's files. Reports read this
    table like any other.

    Args:
        bucketed: Store rows in hash buckets, so that a small batch reads only the buckets of its keys. Use this for
            tables that grow with the number of players. The bucket count is fixed by the first batch.
    """

    def __init__(
        self, data_set: DataSet, table: Table, *, bucketed: bool = False
    ) -> None:
        self.spark = data_set.spark
        self.table = table
        self.location = data_set.location(table.name, CHANGES)
        self._data_set = data_set
        self._bucketed = bucketed

    def next_batch(self) -> int:
        """Return the number of the first uncommitted batch."""
        return self._data_set.committed_changes(self.table.name)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return a snapshot as of the last committed batch. Later batches do not affect the returned DataFrame.

        Args:
            near: Rows with the table's key columns. If given, only the buckets of those keys are listed and read.
        """
        if not (num_batches := self.next_batch()):
            return create_empty_df(self.spark, self.table)
        bucket_dirs = (
            ""
            if near is None
            else self._buckets().folders_of(conform_to_schema(near, self.table))
        )
        return self._data_set.read_changes(self.table, range(num_batches), bucket_dirs)

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Upsert `rows`, which must be unique by key. Replaying a batch is a no-op."""
        expected_batch = self.next_batch()
        if batch < expected_batch:
            return
        if batch > expected_batch:
            raise ValueError(
                f"{self.location} expects batch {expected_batch}, not {batch}"
            )
        if not batch:
            num_buckets = (
                Buckets.sized_for(self.spark, self.table.primary_key).count
                if self._bucketed
                else 1
            )
            self._data_set.ledger(self.table.name, LAYOUT).mark_done(
                "buckets", str(num_buckets)
            )
        rows = conform_to_schema(rows, self.table)
        if batches_to_compact := range(first_compacted_batch(batch), batch):
            previous_df = self._data_set.read_changes(
                self.table, batches_to_compact
            ).withColumn("batch", lit(batch - 1))
            rows = latest(
                previous_df.union(rows.withColumn("batch", lit(batch))), self.table
            )
        self._buckets().write(rows, f"{self.location}/batch={batch}")
        self._data_set.ledger(self.table.name, CHANGES).mark_done(str(batch))

    def merge(self, rows: DataFrame, batch: int, combine: Mapping[str, Column]) -> None:
        """Aggregate `rows` with the stored row for each key, using the per-column expressions in `combine`.

        `rows` may contain duplicate keys. Stored rows of other keys are not shuffled. Replaying a batch is a no-op.
        """
        key_hash = xxhash64(*self.table.primary_key)
        new_df = conform_to_schema(rows, self.table).withColumns(
            {"_key": key_hash, "_is_new": lit(True)}
        )
        stored_df, _ = sift(
            self.read(near=new_df).withColumns(
                {"_key": key_hash, "_is_new": lit(False)}
            ),
            new_df,
            "_key",
        )
        agg_exprs = (expr.alias(name) for name, expr in combine.items())
        merged_df = (
            stored_df.union(new_df)
            .groupBy(*self.table.primary_key)
            .agg(bool_or("_is_new").alias("changed"), *agg_exprs)
        )
        self.upsert(merged_df.filter("changed"), batch)

    def add(self, increments_df: DataFrame, batch: int) -> None:
        """Merge increments into a table of counters by summing every non-key column."""
        counter_columns = (
            name for name in self.table.columns if name not in self.table.primary_key
        )
        self.merge(
            increments_df, batch, {name: F.sum(name) for name in counter_columns}
        )

    def compact(self, rows: DataFrame) -> None:
        """Rewrite the table as a plain Parquet table of `rows` and retire all of its batches.

        `rows` may be derived from the table itself. Readers use the batches until the plain table is complete.
        Batch numbering then restarts from 0.
        """
        write_table(rows, self._data_set.location(self.table.name), self.table)
        self._data_set.start_edition(self.table.name)

    def _buckets(self) -> Buckets:
        return Buckets(
            self.table.primary_key,
            int(self._data_set.ledger(self.table.name, LAYOUT).stamp_of("buckets")),
        )
