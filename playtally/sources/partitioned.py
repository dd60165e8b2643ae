"""Plain Parquet tables with restart-safe batch updates."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, to_date

from playtally.session import run_concurrently, default_settings
from playtally.sources import files
from playtally.sources.key_index import KeyIndex
from playtally.sources.schema import Table
from playtally.sources.scratch import temporary_table
from playtally.sources.tables import (
    DATE_COLUMN,
    DataSet,
    repartition_by_date,
    conform_to_schema,
    create_empty_df,
    partitioned_io_conf,
    read_partitions,
    write_table,
)

BATCH_COLUMN = "batch"

# Spark's directory name for rows whose partition value is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Tasks that copy stored rows sort them by output partition, so keep input splits small enough to sort in memory.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


class PartitionedTable:
    """A table that is written by partition and reads as empty before the first write."""

    def __init__(
        self, data_set: DataSet, table: Table, partitions: Mapping[str, str]
    ) -> None:
        self.spark = data_set.spark
        self.table = table
        self.location = data_set.location(table.name)
        self._partitions = list(partitions)
        self._stored = table.extended(**partitions)

    def read(self, partition_values: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given top-level partitions without listing the others."""
        pattern = (
            ""
            if partition_values is None
            else f"{self._partitions[0]}={{{','.join(partition_values)}}}"
        )
        return read_partitions(self.spark, self.location, pattern, self._stored)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        writer = conform_to_schema(rows, self._stored).write.partitionBy(
            *self._partitions
        )
        writer.option("partitionOverwriteMode", "DYNAMIC").parquet(
            self.location, mode="overwrite"
        )

    def replace_partition(self, rows: DataFrame, value: str) -> None:
        """Overwrite one top-level partition, even if `rows` is empty."""
        partition_column, *subpartition_columns = self._partitions
        writer = (
            conform_to_schema(rows, self._stored)
            .drop(partition_column)
            .write.partitionBy(subpartition_columns)
        )
        writer.option("partitionOverwriteMode", "STATIC").parquet(
            self.folder(value), mode="overwrite"
        )

    def folder(self, value: str) -> str:
        """Return the directory of a top-level partition."""
        return f"{self.location}/{self._partitions[0]}={value}"


class _StagedTable(ABC):
    """Base class for tables whose changes are fully staged and committed before they are published."""

    def __init__(self, data_set: DataSet, table: Table) -> None:
        self.spark = data_set.spark
        self.data_set = data_set
        self.table = table
        self.location = data_set.location(table.name)
        self._staging = data_set.staging(table.name)

    def begin(self, batch: str) -> bool:
        """Publish any interrupted change so the table is readable. Return False if `batch` is already applied."""
        self._finish()
        return not self._staging.ledger.is_done(batch)

    def _commit(self, batch: str, **metadata: object) -> None:
        self._staging.commit(batch, **metadata)
        self._finish()

    def _finish(self) -> None:
        if change := self._staging.pending():
            self._publish(change)
            self._staging.ledger.mark_done(change["batch"])

    @abstractmethod
    def _publish(self, change: dict) -> None:
        """Publish the staged rows to the table. Must be idempotent, including after a partial attempt."""


class OverwriteTable(_StagedTable):
    """A table without date partitions, fully overwritten by rows derived from itself. Batch partitioning is kept."""

    def read(self) -> DataFrame:
        """Read the stored rows. Fails if the table does not exist."""
        return self.data_set.read(self.table)

    def replace(self, rows: DataFrame, batch: str) -> None:
        """Overwrite the table with `rows`. `begin` must have returned True for `batch`."""
        write_table(rows, self._staging.folder, self.table)
        self._commit(batch)

    def _publish(self, change: dict) -> None:
        staged_df = self.spark.read.parquet(self._staging.folder)
        writer = staged_df.write.partitionBy(
            [name for name in staged_df.columns if name == BATCH_COLUMN]
        )
        writer.option("partitionOverwriteMode", "STATIC").parquet(
            self.location, mode="overwrite"
        )


class UpsertTable(_StagedTable):
    """A date-partitioned fact table, as written by a load. Only partitions with removed rows are rewritten."""

    def __init__(self, data_set: DataSet, table: Table) -> None:
        super().__init__(data_set, table)
        file_system, path = files.hadoop_path(self.spark, self.location)
        # Spark cannot read a table that mixes partitioned and unpartitioned files.
        if file_system.isFile(path) or files.count_glob_matches(
            self.spark, f"{self.location}/*.parquet"
        ):
            raise ValueError(
                f"{self.location} is not stored by date; load it into a warehouse first"
            )
        self._dates = PartitionedTable(data_set, table, {DATE_COLUMN: "date"})
        self._index = KeyIndex(data_set, table)

    def read(self, partition_values: Collection[str] | None = None) -> DataFrame:
        """Read all rows with their `utc_date`, or only the given date partitions without listing the others."""
        return self._dates.read(partition_values)

    def dates_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct date partitions of `rows`. The result is small, with one entry per date."""
        return _collect_date_partitions(rows, self.table.time_column)

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append `rows` as new files in their date partitions. `begin` must have returned True for `batch`."""
        self._stage(rows, [], batch, added=rows)

    def commit(self, changes_df: DataFrame, batch: str) -> None:
        """Apply a batch of inserts and deletes. `begin` must have returned True for `batch`.

        `changes_df` has the table's columns plus a `removed` flag: true to delete a stored row (only its key and
        time column are needed), false to insert a row.
        """
        with temporary_table(
            conform_to_schema(changes_df, self.table.extended(removed="boolean"))
        ) as materialized_df:
            deletes_df = materialized_df.filter("removed")
            inserts_df = materialized_df.filter("NOT removed")
            replaced_dates = self.dates_of(deletes_df)
            retained_df = self.read(replaced_dates).join(
                deletes_df, list(self.table.primary_key), "left_anti"
            )
            self._stage(
                conform_to_schema(retained_df, self.table).union(
                    conform_to_schema(inserts_df, self.table)
                ),
                replaced_dates,
                batch,
                inserts_df,
            )

    def rewrite(
        self,
        rows: DataFrame,
        dates: Collection[date | None],
        batch: str,
        unmoved: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions in `dates` with the stored `rows` whose `utc_date` matches.

        `begin` must have returned True for `batch`. Additional stored rows that have not been shuffled since they
        were read can be passed as `unmoved`, and are written without a shuffle.
        """
        date_col = col(DATE_COLUMN)
        is_target_date = date_col.isin([day for day in dates if day]) | (
            date_col.isNull() & (None in dates)
        )
        output_df = repartition_by_date(rows.filter(is_target_date), self.table)
        if unmoved is not None:
            output_df = output_df.unionByName(unmoved.filter(is_target_date))
        writer = conform_to_schema(
            output_df, self.table.extended(**{DATE_COLUMN: "date"})
        ).write.partitionBy(DATE_COLUMN)
        with partitioned_io_conf(self.spark), default_settings(
            self.spark, _SMALL_SPLIT_CONF
        ):
            writer.option("partitionOverwriteMode", "STATIC").parquet(
                self._staging.folder, "overwrite"
            )
        self._commit_staged(
            [day.isoformat() if day else _NULL_PARTITION for day in dates], batch
        )

    def upsert(self, rows: DataFrame, batch: str, precedence: Column) -> None:
        """Upsert `rows`, which must be unique by key, replacing stored rows of lower `precedence`.

        An update may move a row to another date partition, so stored rows are located through a `KeyIndex`. A batch
        containing only new keys reads no partitions.
        """
        if not self.begin(batch):
            return
        if not self._index.is_built():
            self._index.build(self.read())
        (key,), time_column = self.table.primary_key, self.table.time_column
        old_version = struct(precedence.alias("precedence"), time_column).alias("old")
        with temporary_table(rows) as incoming_df:
            stored_df = self.read(
                _collect_date_partitions(self._index.dates_holding(incoming_df), "day")
            ).select(key, old_version)
            upserts_df = incoming_df.join(stored_df, key, "left").filter(
                isnull("old") | (precedence > col("old.precedence"))
            )
            changes_df = upserts_df.withColumn(
                "removed",
                expr("explode(IF(old IS NULL, array(false), array(false, true)))"),
            )
            self.commit(
                changes_df.withColumn(
                    time_column, expr(f"IF(removed, old.{time_column}, {time_column})")
                ),
                batch,
            )

    def _stage(
        self, rows: DataFrame, replaced_dates: list[str], batch: str, added: DataFrame
    ) -> None:
        writes = [
            partial(write_table, rows, self._staging.folder, self.table),
            partial(self._index.add, added),
        ]
        run_concurrently(self.spark, lambda write: write(), writes)
        self._commit_staged(replaced_dates, batch)

    def _commit_staged(self, replaced_dates: list[str], batch: str) -> None:
        partition_specs = (
            name.partition("=")
            for name in files.list_names(self.spark, self._staging.folder)
        )
        staged_dates = [
            value for column, _, value in partition_specs if column == DATE_COLUMN
        ]
        self._commit(
            batch,
            staged=staged_dates,
            replaced=replaced_dates,
            columns=dict(self.table.columns),
        )

    def _publish(self, change: dict) -> None:
        # The job that staged the change may have had more columns in its schema than the job that publishes it.
        table = self.table.extended(**change["columns"])
        target_table = PartitionedTable(self.data_set, table, {DATE_COLUMN: "date"})
        staged_paths = {
            day: f"{self._staging.folder}/{DATE_COLUMN}={day}"
            for day in change["staged"]
        }
        for day in staged_paths.keys() - change["replaced"]:
            files.move_data_files(
                self.spark, staged_paths[day], target_table.folder(day)
            )
        if rewritten_paths := [
            staged_paths[day] for day in change["replaced"] if day in staged_paths
        ]:
            with partitioned_io_conf(self.spark), default_settings(
                self.spark, _SMALL_SPLIT_CONF
            ):
                # Each staged file contains a single date, so the copy needs no shuffle.
                staged_df = self.spark.read.schema(table.ddl).parquet(*rewritten_paths)
                target_table.replace_partitions(
                    staged_df.withColumn(DATE_COLUMN, to_date(table.time_column))
                )
        for day in change["replaced"] - staged_paths.keys():
            target_table.replace_partition(create_empty_df(self.spark, table), day)


def _collect_date_partitions(rows: DataFrame, time_column: str) -> list[str]:
    partition_value = coalesce(
        to_date(time_column).cast("string"), lit(_NULL_PARTITION)
    )
    return sorted(row[0] for row in rows.select(partition_value).distinct().collect())
