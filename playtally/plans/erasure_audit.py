"""Verify that an erasure is complete by scanning the underlying files rather than the tables.

Readers see only a table's current rows. Its directory may contain more, and other jobs may have derived their own
tables from it, so the scan does not rely on commit logs or table definitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from playtally.sources import files
from playtally.sources.schema import LONG, TEXT, Table
from playtally.sources.tables import DataSet, partitioned_io_conf
from playtally.sources.tombstones import Tombstones

_TRACES = Table("traces", {"player_id": LONG, "session_id": LONG, "line_text": TEXT})


def audit_erasure(
    spark: SparkSession, warehouse_dir: str, *, search_dir: str = ""
) -> DataFrame:
    """Find the Parquet files that still contain data erased from a warehouse. An empty result means none do.

    Returns each `file_name` with its `erased_rows` and `erased_links` (other players' rows that reference an erased
    session). The scan is recursive, so it covers derived tables, staged changes, superseded batches and the
    quarantine. Text files and files that Spark treats as hidden are skipped. The audit is a single read-only scan
    of the columns that can identify an account or a session. A missing directory raises `FileNotFoundError`.

    Args:
        search_dir: A directory to scan instead of the warehouse, such as a backup or the output of a job.
    """
    warehouse = DataSet(spark, warehouse_dir)
    scan_target = DataSet(spark, search_dir or warehouse_dir)
    for data_set in (warehouse, scan_target):
        if not data_set.exists():
            raise FileNotFoundError(f"No data set at {data_set.folder}")
    reader = spark.read.schema(_TRACES.ddl).options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    with partitioned_io_conf(spark):
        scanned_df = reader.parquet(files.escape_glob(scan_target.folder)).selectExpr(
            "*", "_metadata.file_path AS file_name"
        )
    matches_by_file = (
        Tombstones(warehouse)
        .mark(scanned_df)
        .filter("deleted OR unlinked")
        .groupBy("file_name")
    )
    return matches_by_file.agg(
        count_if("deleted").alias("erased_rows"),
        count_if("unlinked").alias("erased_links"),
    )
