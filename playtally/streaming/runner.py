"""Helpers for reading tables as streams and running streaming queries that write to tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr, first

from playtally.session import default_settings
from playtally.sources import files
from playtally.sources.progress import CHANGES, UPDATES
from playtally.sources.schema import Table
from playtally.sources.scratch import temporary_table
from playtally.sources.tables import DataSet

log = logging.getLogger(__name__)

# State grows without bound, so store it on disk rather than on the executor heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        every: Processing-time trigger interval for a long-running query, such as "5 minutes". By default the query
            stops after processing all available data, which suits scheduled runs.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def format_batch_name(batch_id: int | str) -> str:
    """Prefix a micro-batch ID to distinguish it from other batches written to the same table."""
    return f"stream-{batch_id}"


def read_stream(source: DataSet, table: Table, pace: TriggerConfig) -> DataFrame:
    """Read a table's existing and newly arriving Parquet files as a stream."""
    if source.format_of(table.name) != "parquet":
        raise ValueError(
            f"Only Parquet tables can be streamed, and {table.name} is none"
        )
    reader = source.spark.readStream.schema(table.ddl).option(
        "recursiveFileLookup", True
    )
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # The file source rejects a plain path to a single file, but a glob works for both files and directories.
    return reader.parquet(source.location(f"{{{table.name}}}"))


def deduplicate_stream(stream_df: DataFrame, *key: str) -> DataFrame:
    """Emit one row per `key`, in the micro-batch where the key first appears.

    Streaming `dropDuplicates` shuffles every duplicate to the task that owns its key, whereas an aggregation combines
    them map-side. `current_timestamp` is fixed per micro-batch, so a key is new if its min and max timestamps match.
    """
    value_aggs = (
        first(name).alias(name) for name in stream_df.columns if name not in key
    )
    grouped = stream_df.withColumn("_seen", current_timestamp()).groupBy(*key)
    return (
        grouped.agg(expr("min(_seen) = max(_seen) AS _is_new"), *value_aggs)
        .filter("_is_new")
        .select(*stream_df.columns)
    )


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: DataSet,
    name: str,
    pace: TriggerConfig,
) -> None:
    """Run the query until it stops, calling `process_batch` with each micro-batch's new and updated rows and its ID.

    `name` is the table that `process_batch` writes to; the query's checkpoint is stored next to it.
    """
    checkpoint = target.location(name, "checkpoint")
    # A new checkpoint would restart batch IDs at 0, and the table would skip those batches as replays.
    committed_batches = target.ledger(name, CHANGES).count_done() + target.ledger(
        name, UPDATES
    ).count_done(format_batch_name(""))
    if committed_batches and not files.exists(target.spark, checkpoint):
        raise ValueError(
            f"The table {name} exists but {checkpoint} does not; choose another output folder"
        )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so state is updated exactly once, whether `process_batch` reads it twice or not at all.
        # Read it back in the job's own session, because adaptive query execution is disabled in the streaming session.
        with temporary_table(batch_df, reader=target.spark) as materialized_df:
            process_batch(materialized_df, batch_id)
        log.info("Stored micro-batch %d of %s", batch_id, name)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with default_settings(target.spark, ROCKSDB_STATE_STORE_CONF):
        query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
