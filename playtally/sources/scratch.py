"""Scratch space on the cluster's shared storage, which survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playtally.sources.files import hadoop_path, list_names

_COPY_BUFFER_BYTES = 2**20


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_dir()


@cache
def _get_local_scratch_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="playtally-")).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/playtally/{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to a Parquet table in the scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size statistics.
    The table's directory is created here and deleted when the application exits.
    """
    spark = rows.sparkSession
    temp_dir = new_scratch_path(spark, "step")
    rows.write.parquet(temp_dir, compression=compression)
    file_system, path = hadoop_path(spark, temp_dir)
    file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(temp_dir)


def write_single_text_file(lines_df: DataFrame, file_name: str, header: str) -> str:
    """Write `header` and the single-column `lines_df`, in order, to one new file and return its path.

    The lines are computed and written in parallel. Since a file can have only one writer, the part files are then
    concatenated through a small buffer, and each is deleted once it has been copied.
    """
    spark = lines_df.sparkSession
    temp_dir = new_scratch_path(spark, "text")
    lines_df.write.text(f"{temp_dir}/parts", compression="none", lineSep="\n")
    part_files = (
        part
        for part in list_names(spark, f"{temp_dir}/parts")
        if part.startswith("part-")
    )
    file_system, path = hadoop_path(spark, f"{temp_dir}/{file_name}")
    with closing(file_system.create(path, False, _COPY_BUFFER_BYTES)) as output_stream:
        output_stream.write(bytearray(f"{header}\n".encode()))
        for part in sorted(
            part_files, key=lambda part: (int(part.split("-")[1]), len(part), part)
        ):
            _, part_path = hadoop_path(spark, f"{temp_dir}/parts/{part}")
            with closing(
                file_system.open(part_path, _COPY_BUFFER_BYTES)
            ) as input_stream:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, _COPY_BUFFER_BYTES
                )
            file_system.delete(part_path, False)
    return f"{temp_dir}/{file_name}"


@contextmanager
def temporary_table(
    rows: DataFrame, partition_by: str | None = None, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block, optionally reading them back in the `reader` session."""
    spark = reader or rows.sparkSession
    temp_dir = new_scratch_path(spark, "step")
    try:
        rows.write.parquet(temp_dir, partitionBy=partition_by)
        yield spark.read.schema(rows.schema).parquet(temp_dir)
    finally:
        file_system, path = hadoop_path(spark, temp_dir)
        file_system.delete(path, True)


@contextmanager
def successive_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` function for iterative jobs.

    Each table is deleted once the next one is written, and the last is deleted when the block exits.
    """
    with ExitStack() as stack:

        def materialize_next(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(temporary_table(rows))

        yield materialize_next
