"""Incremental ingestion of unprocessed input files, committing one batch per arrival period."""

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, to_date

from playtally.functions.periods import day_key, month_key
from playtally.operators.frames import union_by_name
from playtally.sources import files
from playtally.sources.progress import DELIVERIES, ProgressTracker
from playtally.sources.schema import Table
from playtally.sources.scratch import temporary_table
from playtally.sources.tables import DataSet, create_empty_df, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """The rows of a delivery received in one `month` (YYYY-MM) or on one day of it, identified by a unique `name`."""

    month: str
    name: str
    rows: DataFrame


@dataclass(frozen=True)
class Delivery:
    """The unprocessed input files found by a run. The same set of files always identifies the same delivery.

    Use as a context manager: the files are marked as processed when the block exits without an exception.
    """

    source: DataSet
    new_files: Sequence[Row]
    progress: ProgressTracker

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if self.new_files and not exc_type:
            files.write_text_file_atomic(
                self.source.spark,
                f"{self.progress.folder}/{self.name}.json",
                self.manifest,
            )

    @property
    def manifest(self) -> str:
        """The file listing in JSON Lines format."""
        return "\n".join(json.dumps(file.asDict()) for file in sorted(self.new_files))

    @property
    def name(self) -> str:
        """A digest of the files' paths, sizes and modification times."""
        return hashlib.sha256(self.manifest.encode()).hexdigest()[:20]

    def read(self, table: Table) -> DataFrame:
        """Read `table` from the new files only, excluding rows already covered by `mark_loaded`."""
        paths = [
            files.escape_glob(file.path)
            for file in self.new_files
            if file.table == table.name
        ]
        if not paths:
            return create_empty_df(self.source.spark, table)
        df = read_table(
            self.source.spark, paths, table, self.source.format_of(table.name)
        ).select(*table.columns)
        load_marker = self.progress.details_of(f"loaded_{self.name}")
        return (
            df.filter(
                to_date("received_at") >= date.fromisoformat(load_marker["before"])
            )
            if load_marker
            else df
        )

    def mark_loaded(self, cutoff_date: date) -> None:
        """Record that rows received before `cutoff_date` have been loaded from this exact set of files."""
        self.progress.record(f"loaded_{self.name}", {"before": cutoff_date.isoformat()})

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[Batch], None], daily: bool = False
    ) -> None:
        """Call `process_batch` for each uncommitted `arrival_period`, oldest first, committing after each call.

        Rows may be redelivered in a retried batch or in other files, so `process_batch` must be idempotent per row.
        """
        if not self.new_files:
            return
        # Partition the input once so that each batch scans only its own period.
        with temporary_table(
            df.withColumn("arrival", arrival_period(daily)), partition_by="arrival"
        ) as staged_df:
            row_counts = dict(staged_df.groupBy("arrival").count().collect())
            if None in row_counts:
                raise ValueError(
                    f"{row_counts[None]} rows have no received_at and so belong to no batch"
                )
            for period in sorted(row_counts):
                batch_name = f"{period}_{self.name}"
                if not self.progress.is_done(batch_name):
                    process_batch(
                        Batch(
                            period[:7],
                            batch_name,
                            staged_df.filter(col("arrival") == period).drop("arrival"),
                        )
                    )
                    self.progress.mark_done(batch_name)
                    log.info(
                        "Committed %d rows of %s in %s",
                        row_counts[period],
                        period,
                        self.progress.folder,
                    )


def arrival_period(daily: bool) -> Column:
    """Return the UTC day or month of `received_at`."""
    return day_key("received_at") if daily else month_key("received_at")


def find_new_delivery(
    source: DataSet, tables: Sequence[Table], ledger_dir: str
) -> Delivery:
    """Return the files of `tables` that are not listed as processed by any manifest in `ledger_dir`.

    The input may therefore contain the full history or only the latest files. An overwritten file counts as new.
    """
    spark = source.spark
    manifest_glob = f"{ledger_dir}/*.json"
    files_df = union_by_name(
        source.files_of(table.name).select(lit(table.name).alias("table"), "*")
        for table in tables
    )
    if files.count_glob_matches(spark, manifest_glob):
        files_df = files_df.join(
            spark.read.schema(files_df.schema).json(manifest_glob),
            files_df.columns,
            "left_anti",
        )
    return Delivery(source, files_df.collect(), ProgressTracker(spark, ledger_dir))


def table_delivery(source: DataSet, target: DataSet, table: Table) -> Delivery:
    """Return the source files of `table` not ingested into the target table since it was last overwritten."""
    return find_new_delivery(
        source, [table], target.ledger(table.name, DELIVERIES).folder
    )
