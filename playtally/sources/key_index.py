"""Index from primary keys to the date partitions of a fact table, used for partition pruning in upserts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    shiftright,
    to_date,
)

from playtally.sources import files
from playtally.sources.progress import LAYOUT
from playtally.sources.schema import LONG, Table
from playtally.sources.scratch import temporary_table
from playtally.sources.tables import KEY_INDEX, DataSet, read_partitions

# A range covers 64 consecutive keys, stored as a bitmap in `keys`. A region partitions ranges in blocks of 2**20.
_ENTRIES = Table(
    "key_index", {"key_range": LONG, "day": "date", "keys": LONG, "region": LONG}
)
_RANGE_BITS, _REGION_BITS, _REGIONS = 6, 20, 1024
_FILES_PER_REGION = 64


class KeyIndex:
    """A Parquet bitmap index for a fact table with a single integer key, with an entry per key range and date.

    Lookups may return false positives (dates that no longer contain a key) but never false negatives, because
    entries are added before their rows are published. The index is built on first use and rebuilt after the table
    has been written by other means.
    """

    def __init__(self, data_set: DataSet, table: Table) -> None:
        self._spark, self._table = data_set.spark, table
        self._location = data_set.location(table.name, "keys")
        self._ledger = data_set.ledger(table.name, LAYOUT)

    def is_built(self) -> bool:
        """Return whether the index covers all stored rows."""
        return self._ledger.is_done(KEY_INDEX, "complete")

    def build(self, stored_df: DataFrame) -> None:
        """Build the index from the full table."""
        self._replace(self._entries(stored_df), "STATIC")

    def add(self, rows: DataFrame) -> None:
        """Index rows that are about to be stored. This is a no-op if the index has not been built."""
        if self.is_built():
            self._write(self._entries(rows), "append")

    def dates_holding(self, rows: DataFrame) -> DataFrame:
        """Return the dates, as `day`, that may contain a key from `rows`. Only the regions of those keys are read."""
        lookup_df = self._entries(rows)
        region_bounds = (
            lookup_df.groupBy("region")
            .agg(F.min("key_range"), F.max("key_range"))
            .collect()
        )
        regions, min_ranges, max_ranges = (
            zip(*region_bounds) if region_bounds else ((), [0], [0])
        )
        if regions_to_compact := [
            region
            for region in regions
            if self._count_files(region) > _FILES_PER_REGION
        ]:
            with temporary_table(self._read(regions_to_compact)) as entries_df:
                self._replace(entries_df, "DYNAMIC")
        bitmaps_df = lookup_df.groupBy("key_range").agg(bit_or("keys").alias("sought"))
        candidates_df = self._read(list(regions)).filter(
            col("key_range").between(min(min_ranges), max(max_ranges))
        )
        return (
            candidates_df.join(bitmaps_df, "key_range")
            .filter("keys & sought <> 0")
            .select("day")
        )

    def _entries(self, rows: DataFrame) -> DataFrame:
        (key,) = self._table.primary_key
        entries_df = rows.filter(isnotnull(key)).select(
            shiftright(key, _RANGE_BITS).alias("key_range"),
            to_date(self._table.time_column).alias("day"),
            expr(f"shiftleft(1L, int({key} & {2**_RANGE_BITS - 1})) AS keys"),
        )
        return entries_df.withColumn("region", _region())

    def _read(self, regions: list[int]) -> DataFrame:
        return read_partitions(
            self._spark,
            self._location,
            f"region={{{','.join(map(str, regions))}}}",
            _ENTRIES,
        )

    def _count_files(self, region: int) -> int:
        return files.count_glob_matches(
            self._spark, f"{self._location}/region={region}/part-*"
        )

    def _replace(self, entries_df: DataFrame, overwrite_mode: str) -> None:
        self._ledger.mark_done(KEY_INDEX, "incomplete")
        self._write(entries_df, "overwrite", partitionOverwriteMode=overwrite_mode)
        self._ledger.mark_done(KEY_INDEX, "complete")

    def _write(self, entries_df: DataFrame, mode: str, **options: str) -> None:
        merged_df = entries_df.groupBy("region", "key_range", "day").agg(
            bit_or("keys").alias("keys")
        )
        sorted_df = merged_df.hint("rebalance", "region").sortWithinPartitions(
            "region", "key_range"
        )
        sorted_df.write.options(**options).parquet(
            self._location, mode, partitionBy="region"
        )


def _region() -> Column:
    return pmod(shiftright("key_range", _REGION_BITS), lit(_REGIONS))
