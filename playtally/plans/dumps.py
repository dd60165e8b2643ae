"""Jobs that import text dumps of the game database into the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from playtally.functions.columns import all_not_null
from playtally.operators.frames import union_by_name
from playtally.quality.profiling import exact_column_profile
from playtally.session import run_concurrently, with_smaller_splits
from playtally.sources import files
from playtally.sources.landing import MALFORMED, MISSING_REQUIRED, OK
from playtally.sources.records import read_records
from playtally.sources.schema import GAME_EVENTS, WAREHOUSE_TABLES, Table
from playtally.sources.scratch import materialize
from playtally.sources.tables import DataSet, create_small_df, open_source_and_target
from playtally.sources.tombstones import Tombstones

# Maps game database table names to warehouse table names where they differ.
DATABASE_NAMES = {"events": GAME_EVENTS.name}


def import_database_dump(
    spark: SparkSession,
    dump_dir: str,
    output_dir: str | None = None,
    *,
    table_names: Mapping[str, str] = DATABASE_NAMES,
) -> DataFrame:
    """Overwrite the seven warehouse tables with a dump's rows as is, and return a profile of every imported column.

    `table_names` maps dump table names to warehouse table names where they differ. A missing table raises an error
    before anything is written. Dumps have no `received_at`, so that column is null after the import. Rows of erased
    accounts are filtered out, so an old dump cannot restore them.
    """
    _, target = open_source_and_target(spark, dump_dir, output_dir)
    dump = DataSet(
        spark,
        dump_dir,
        stored_as={
            target_name: dump_name for dump_name, target_name in table_names.items()
        },
    )
    dump_dfs = dump.read_all(table.as_uploaded() for table in WAREHOUSE_TABLES)
    # Each profiling task counts integer, timestamp and string values together, so use a third of the usual split size.
    profiling_dataset = DataSet(with_smaller_splits(spark, 3), target.folder)

    def import_table(table: Table) -> DataFrame:
        target.write(Tombstones(target).screen(dump_dfs[table.name]), table)
        profile_df = exact_column_profile(profiling_dataset.read(table.as_uploaded()))
        source_name = lit(dump.stored_as.get(table.name, table.name)).alias(
            "source_name"
        )
        return profile_df.select(
            lit(table.name).alias("table_name"),
            "column_name",
            source_name,
            *profile_df.columns[1:],
        )

    report_df = union_by_name(run_concurrently(spark, import_table, WAREHOUSE_TABLES))
    # Collect the report (one row per declared column) and recreate it in the caller's session.
    return create_small_df(
        spark, Table("account", dict(report_df.dtypes)), report_df.collect()
    )


def import_events_file(
    spark: SparkSession, csv_file: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the events table from a single CSV file of any size, tracking each record's source line.

    The file is read in parallel even if it has multiline values. Returns each record's `record_number`,
    `first_line`, `status` and values. Records that are `malformed` or `missing_required` are written to
    `quarantine/game_events_records.parquet` with their file name, line number and raw text. Records of erased
    accounts are filtered out. Raises `FileNotFoundError` if the file does not exist.
    """
    if not files.exists(spark, csv_file):
        raise FileNotFoundError(f"No file at {csv_file}")
    _, target = open_source_and_target(spark, csv_file, output_dir)
    table = GAME_EVENTS.as_uploaded()
    status = (
        when(~col("is_well_formed"), MALFORMED)
        .when(all_not_null(*table.required), OK)
        .otherwise(MISSING_REQUIRED)
    )
    is_ok = col("status") == OK
    parsed_df = (
        Tombstones(target)
        .screen(read_records(spark, files.escape_glob(csv_file), table))
        .withColumn("status", status)
    )
    records_df = materialize(
        parsed_df.withColumn("line_text", when(~is_ok, col("line_text")))
    )

    target.write(records_df.filter(is_ok), table)
    quarantine_cols = (
        "file_name",
        "record_number",
        "first_line",
        "status",
        "player_id",
        "line_text",
    )
    target.quarantine.save(
        records_df.filter(~is_ok).select(*quarantine_cols), f"{table.name}_records"
    )
    return records_df.select("record_number", "first_line", "status", *table.columns)
