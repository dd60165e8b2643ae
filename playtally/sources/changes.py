"""Merge-on-read table layout with one directory of changed rows per batch and tiered compaction.

Every 8th batch compacts the last 8 into its own directory, every 64th the last 64, and so on. As a result, a row is
rewritten only a logarithmic number of times, and a reader merges only a logarithmic number of directories.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from playtally.sources.schema import Table

_FOLD = 8


def first_compacted_batch(batch: int) -> int:
    """Return the earliest batch whose rows are stored in the directory of `batch`."""
    span = 1
    while (batch + 1) % (span * _FOLD) == 0:
        span *= _FOLD
    return batch + 1 - span


def batch_folder_glob(batches: range) -> str:
    """Return a glob pattern matching the directories that contain the rows of a non-empty range of batches."""
    batch_ids, batch = [], batches[-1]
    while batch in batches:
        batch_ids.append(str(batch))
        batch = first_compacted_batch(batch) - 1
    return f"batch={{{','.join(batch_ids)}}}"


def latest(rows: DataFrame, table: Table) -> DataFrame:
    """Return the latest row for each primary key, according to the `batch` partition column."""
    latest_values = (
        max_by(name, "batch").alias(name)
        for name in table.columns
        if name not in table.primary_key
    )
    return rows.groupBy(*table.primary_key).agg(*latest_values).select(*table.columns)
