"""Read and write whole tables as Parquet, CSV or JSON Lines using their declared schemas."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from datetime import date
from uuid import uuid4

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    format_string,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    to_date,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from playtally.functions.parsing import parse_text
from playtally.session import default_settings
from playtally.sources import files
from playtally.sources.changes import batch_folder_glob, first_compacted_batch, latest
from playtally.sources.progress import (
    CHANGES,
    LAYOUT,
    UPDATES,
    ProgressTracker,
    StagingArea,
)
from playtally.sources.records import read_records
from playtally.sources.schema import LONG, TABLES, TEXT, TIME, Table
from playtally.sources.scratch import new_scratch_path

FORMATS = ("parquet", "csv", "json")
DATE_COLUMN = "utc_date"
STAGING, KEY_INDEX = "staging", "key_index"

# The first and last UTC date to read, both inclusive; None leaves that end unbounded.
DateRange = tuple[date | None, date | None]
ALL_DATES: DateRange = (None, None)

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "lineSep": "\n"},
    "json": {"ignoreNullFields": False},
}
_READ_OPTIONS = {
    "parquet": {},
    # Null is written as an empty field and an empty string as "". Spark only distinguishes them on read if
    # `nullValue` is a sentinel that never occurs in the data.
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "nullValue": uuid4().hex,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of {', '.join(FORMATS)}"
        )


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table schema. Missing columns get their default, or null."""
    present = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({name if name in present else table.defaults.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        )
    )


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    return conform_to_schema(spark.range(0).limit(0), table)


def create_small_df(
    spark: SparkSession, table: Table, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model parameters. Uses Arrow to avoid starting Python workers."""
    if not rows:
        return create_empty_df(spark, table)
    return conform_to_schema(
        spark.createDataFrame(
            pa.table(dict(zip(table.columns, map(list, zip(*rows)))))
        ),
        table,
    )


def repartition_by_date(rows: DataFrame, table: Table) -> DataFrame:
    """Add `utc_date` and rebalance on it to get a few large files per date. Skewed dates are split across tasks."""
    return rows.withColumn(DATE_COLUMN, to_date(table.time_column)).hint(
        "rebalance", DATE_COLUMN
    )


def partitioned_io_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Spark for listing or writing a date-partitioned table, where the cost is per partition.

    By default Spark starts one task per directory when listing, but writes all partitions of a small table from a
    single task. One task per core works well for both.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    }
    return default_settings(spark, settings)


def write_rows(
    rows: DataFrame,
    location: str,
    file_format: str = "parquet",
    mode: str = "overwrite",
    **options: str,
) -> None:
    """Write a DataFrame without enforcing a schema, overwriting by default. `options` are passed to Spark's writer.

    Text formats use ISO 8601 timestamps, with fractional seconds only when they are non-zero.
    """
    _check_format(file_format)
    if file_format != "parquet":
        time_cols = (name for name, data_type in rows.dtypes if data_type == TIME)
        rows = rows.withColumns(
            {
                name: expr(f"replace(string(`{name}`), ' ', 'T') || 'Z'")
                for name in time_cols
            }
        )
    rows.write.save(
        location, file_format, mode, **_WRITE_OPTIONS[file_format], **options
    )


def write_table(
    rows: DataFrame,
    location: str,
    table: Table,
    file_format: str = "parquet",
    mode: str = "overwrite",
) -> None:
    """Overwrite or append to a declared table. Parquet fact tables are partitioned by UTC date."""
    rows = conform_to_schema(rows, table)
    if not table.time_column or file_format != "parquet":
        write_rows(rows, location, file_format, mode)
        return
    writer = (
        repartition_by_date(rows, table)
        .write.partitionBy(DATE_COLUMN)
        .option("partitionOverwriteMode", "STATIC")
    )
    with partitioned_io_conf(rows.sparkSession):
        writer.parquet(location, mode)


def _schema_with_defaults(table: Table, ddl: str) -> StructType:
    """Build a schema whose metadata makes Spark fill in defaults for columns missing from a file or record."""
    schema = StructType.fromDDL(ddl)
    for name, default in table.defaults.items():
        schema[name].metadata = {
            "EXISTS_DEFAULT": f"CAST({default} AS {schema[name].dataType.simpleString()})"
        }
    return schema


def _is_plain_csv(spark: SparkSession, location: str | list[str]) -> bool:
    """Check that the files are splittable by Spark's built-in CSV reader and all have the same header.

    A multiline value is detected by a line with an odd number of quotes. Both checks share a single scan.
    """
    lines = spark.read.text(location)
    has_odd_quotes = (
        octet_length("value") - octet_length(replace("value", lit('"')))
    ) % 2 == 1
    if len(lines.inputFiles()) <= 1:
        return lines.filter(has_odd_quotes).isEmpty()
    may_be_header = (col("_metadata.file_block_start") == 0) & (col("value") != "")
    header_hash = min_by(xxhash64("value"), "place").alias("header")
    indexed_df = lines.select(
        "value",
        "_metadata.file_path",
        when(may_be_header, monotonically_increasing_id()),
    )
    file_stats = (
        indexed_df.toDF("value", "file", "place")
        .groupBy("file")
        .agg(header_hash, bool_or(has_odd_quotes).alias("spans_lines"))
    )
    header_count, multiline_count = file_stats.agg(
        count_distinct("header"), count_if("spans_lines")
    ).first()
    return header_count <= 1 and not multiline_count


def read_table(
    spark: SparkSession,
    location: str | list[str],
    table: Table,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table, or a subset of its files, using its declared schema. Raises if the location does not exist.

    Columns are matched by name in each file, and missing ones get their default, or null. In text formats, malformed
    numbers and timestamps become null. A date-partitioned table also has a `utc_date` column, which supports
    partition pruning. Large CSV files are read in parallel, even if they contain multiline values,
    and a malformed CSV record raises an error.
    """
    _check_format(file_format)
    reader = spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    if file_format == "parquet":
        with partitioned_io_conf(spark):
            return reader.schema(_schema_with_defaults(table, table.ddl)).load(location)
    if file_format == "csv":
        if not _is_plain_csv(spark, location):
            error = raise_error(
                format_string(
                    "Malformed CSV record in %s on line %d", "file_name", "first_line"
                )
            )
            assert_valid = when(col("is_well_formed"), True).otherwise(error)
            return (
                read_records(spark, location, table, with_text=False)
                .filter(assert_valid)
                .select(*table.columns)
            )
        reader = reader.option("multiLine", False)
    else:
        reader = reader.schema(
            _schema_with_defaults(
                table, ", ".join(f"{name} {TEXT}" for name in table.columns)
            )
        )
    raw_df = reader.load(location)
    col_types = {
        name: dtype for name, dtype in table.columns.items() if name in raw_df.columns
    }
    parsed_cols = {
        name: parse_text(raw_df[name], dtype, fractional_seconds=True)
        for name, dtype in col_types.items()
    }
    return conform_to_schema(raw_df.withColumns(parsed_cols), table)


def read_partitions(
    spark: SparkSession, location: str, pattern: str, table: Table
) -> DataFrame:
    """Read the partitions of a Parquet table that match the glob `pattern`, or all of them if it is empty.

    Other partitions are not listed, and missing ones are treated as empty. `table` may include partition columns.
    """
    path_glob = f"{location}/{pattern}".rstrip("/")
    if not files.count_glob_matches(spark, path_glob):
        return create_empty_df(spark, table)
    with partitioned_io_conf(spark):
        return (
            spark.read.schema(table.ddl)
            .option("basePath", location)
            .parquet(path_glob)
            .selectExpr(*table.columns)
        )


@dataclass(frozen=True)
class DataSet:
    """A directory of tables, each stored as a file or directory named `<table>.<format>`.

    Jobs write their tables in the same layout, so one job's output can be another's input. Jobs that update a table
    in place store progress metadata next to it. This metadata is scoped to one version (edition) of the table and is
    invalidated when the table is overwritten.

    Attributes:
        stored_as: Maps declared table names to their names in storage, where the two differ.
    """

    spark: SparkSession
    folder: str
    stored_as: Mapping[str, str] = field(default_factory=dict)

    def location(self, name: str, suffix: str = "parquet") -> str:
        """Return the path of a table, or of its auxiliary data if `suffix` is not a file format."""
        return f"{self.folder.rstrip('/')}/{self.stored_as.get(name, name)}.{suffix}"

    def exists(self) -> bool:
        """Check whether the data set's directory exists."""
        return files.exists(self.spark, self.folder)

    def holds(self, name: str) -> bool:
        """Check whether the table exists in any supported format."""
        return any(
            files.exists(self.spark, self.location(name, file_format))
            for file_format in FORMATS
        )

    def ledger(self, name: str, kind: str) -> ProgressTracker:
        """Return the progress tracker for one kind of operation on the current version of a table."""
        versions = ProgressTracker(self.spark, self.location(name, "progress"))
        return ProgressTracker(
            self.spark, f"{versions.folder}/edition-{versions.count_done()}/{kind}"
        )

    def start_edition(self, name: str) -> None:
        """Start a new table version, invalidating its progress metadata, change batches, index and staged changes."""
        versions = ProgressTracker(self.spark, self.location(name, "progress"))
        versions.mark_done(f"edition-{versions.count_done()}")

    def staging(self, name: str) -> StagingArea:
        """Return the staging area that holds a table's changes until they are published."""
        return StagingArea(self.location(name, STAGING), self.ledger(name, UPDATES))

    def committed_changes(self, name: str) -> int:
        """Return the number of committed change batches in a table, or 0 if it has no change log."""
        return self.ledger(name, CHANGES).count_done() if self._has_ledgers(name) else 0

    def _has_ledgers(self, name: str) -> bool:
        return files.exists(self.spark, self.location(name, "progress"))

    def files_of(self, name: str) -> DataFrame:
        """List the `path`, `length` and `modified` time of a table's files without opening them."""
        location = self.location(name, self.format_of(name))
        with partitioned_io_conf(self.spark):
            files_df = self.spark.read.load(
                location, "binaryFile", recursiveFileLookup=True
            )
        return files_df.select(
            "path", "length", unix_millis("modificationTime").alias("modified")
        )

    def stamp(self, name: str) -> str:
        """Return a fingerprint that changes whenever one of the table's files is added, replaced or removed."""
        files_df = self.files_of(name)
        return "{}-{}".format(
            *files_df.agg(count("*"), bit_xor(xxhash64(*files_df.columns))).first()
        )

    def format_of(self, name: str) -> str:
        """Detect a table's file format, preferring Parquet. Raises if the table does not exist."""
        for file_format in FORMATS:
            if files.exists(self.spark, self.location(name, file_format)):
                return file_format
        raise FileNotFoundError(f"No table {name} in {self.folder}")

    def table_names(self) -> list[str]:
        """Return the sorted names of all stored tables, declared or not. Raises if the directory does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"No data set at {self.folder}")
        entries = (
            entry.rpartition(".") for entry in files.list_names(self.spark, self.folder)
        )
        return sorted(
            {name for name, _, suffix in entries if name and suffix in FORMATS}
        )

    def read(self, table: Table, days: DateRange = ALL_DATES) -> DataFrame:
        """Read the table's declared columns. Fact tables are filtered to `days`, pruning other date partitions."""
        df = self._stored_rows(table)
        if table.time_column and days != ALL_DATES:
            date_col = (
                col(DATE_COLUMN)
                if DATE_COLUMN in df.columns
                else to_date(table.time_column)
            )
            start_date, end_date = days
            df = df.filter(date_col >= start_date) if start_date else df
            df = df.filter(date_col <= end_date) if end_date else df
        return df.selectExpr(*table.columns)

    def _stored_rows(self, table: Table) -> DataFrame:
        if not table.time_column and self._has_ledgers(table.name):
            if batch_count := self.committed_changes(table.name):
                return self.read_changes(table, range(batch_count))
            if self.staging(table.name).pending():
                return read_table(self.spark, self.location(table.name, STAGING), table)
        file_format = self.format_of(table.name)
        return read_table(
            self.spark, self.location(table.name, file_format), table, file_format
        )

    def read_changes(
        self, table: Table, batches: range, partition_glob: str = ""
    ) -> DataFrame:
        """Read the latest row per key from a non-empty range of batches, optionally limited to `partition_glob`."""
        pattern = f"{batch_folder_glob(batches)}/{partition_glob}"
        df = read_partitions(
            self.spark,
            self.location(table.name, CHANGES),
            pattern,
            table.extended(batch=LONG),
        )
        return (
            latest(df, table)
            if first_compacted_batch(batches[-1]) > batches[0]
            else df.drop("batch")
        )

    def as_stored(self, table: Table) -> Table:
        """Extend a table's schema with any extra columns in its Parquet files, so that a rewrite preserves them."""
        is_keyed = bool(self.committed_changes(table.name))
        reader = self.spark.read.options(
            mergeSchema=True, recursiveFileLookup=is_keyed or bool(table.time_column)
        )
        try:
            with partitioned_io_conf(self.spark):
                stored_dtypes = reader.parquet(
                    self.location(table.name, CHANGES if is_keyed else "parquet")
                ).dtypes
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return table
        return table.extended(
            **{
                name: data_type
                for name, data_type in stored_dtypes
                if name not in table.columns
            }
        )

    def read_all(self, tables: Iterable[Table]) -> dict[str, DataFrame]:
        """Read the given tables into a dict keyed by table name."""
        return {table.name: self.read(table) for table in tables}

    def discover(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, or the declared schema if the files have no types."""
        file_format = self.format_of(name)
        if name in TABLES and (
            file_format != "parquet" or self.committed_changes(name)
        ):
            return self.read(TABLES[name])
        try:
            with partitioned_io_conf(self.spark):
                return self.spark.read.load(
                    self.location(name, file_format),
                    file_format,
                    **_READ_OPTIONS[file_format],
                )
        except AnalysisException as error:
            # An empty partitioned table has no files to infer a schema from.
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA" and name in TABLES:
                return self.read(TABLES[name])
            raise

    def write(
        self,
        rows: DataFrame,
        table: Table,
        file_format: str = "parquet",
        mode: str = "overwrite",
    ) -> None:
        """Overwrite or append to a declared table."""
        if file_format == "parquet" and self._has_ledgers(table.name):
            if mode == "overwrite":
                self.start_edition(table.name)
            elif self.committed_changes(table.name):
                raise ValueError(
                    f"{table.name} is kept by key; merge rows into it instead of appending them"
                )
            else:
                self.ledger(table.name, LAYOUT).mark_done(KEY_INDEX, "incomplete")
        write_table(
            rows, self.location(table.name, file_format), table, file_format, mode
        )

    def save(self, rows: DataFrame, name: str) -> DataFrame:
        """Overwrite the undeclared Parquet table `name` with `rows`, and read it back."""
        if self._has_ledgers(name):
            self.start_edition(name)
        write_rows(rows, self.location(name))
        return self.spark.read.schema(rows.schema).parquet(self.location(name))

    def save_batch(self, rows: DataFrame, name: str, batch_id: str | int) -> None:
        """Write `rows` as one batch partition of the Parquet table `name`, overwriting any earlier attempt."""
        write_rows(rows, f"{self.location(name)}/batch={batch_id}")

    def within(self, name: str) -> "DataSet":
        """Return the data set in the subdirectory `name`."""
        return DataSet(self.spark, f"{self.folder.rstrip('/')}/{name}")

    @property
    def quarantine(self) -> "DataSet":
        """The data set where jobs write rejected rows."""
        return self.within("quarantine")


def load(
    spark: SparkSession, data_dir: str, *tables: Table, days: DateRange = ALL_DATES
) -> list[DataFrame]:
    """Read the given tables from the data set at `data_dir`, in order, filtering fact tables to `days`."""
    return [DataSet(spark, data_dir).read(table, days) for table in tables]


def open_source_and_target(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataSet, DataSet]:
    """Return a job's input and output data sets. `output_dir` defaults to a new path in the shared scratch space."""
    if output_dir is None:
        output_dir = new_scratch_path(spark, "output")
    elif f"{files.qualify_path(spark, data_dir)}/".startswith(
        f"{files.qualify_path(spark, output_dir).rstrip('/')}/"
    ):
        raise ValueError(
            f"The output folder {output_dir} must not be or contain the input folder"
        )
    return DataSet(spark, data_dir), DataSet(spark, output_dir.rstrip("/"))
