"""Erase the data of deleted accounts from a warehouse.

An erasure first writes tombstones for the accounts and their sessions and memberships, then purges every table
against the full set of tombstones. The next run therefore completes an interrupted one, regardless of the order in
which the tables were processed.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract

from playtally.functions.columns import total
from playtally.operators.frames import union_by_name
from playtally.quality.constraints import find_orphan_keys
from playtally.session import run_concurrently
from playtally.sources import files
from playtally.sources.keyed import KeyedTable
from playtally.sources.partitioned import OverwriteTable, UpsertTable
from playtally.sources.progress import CHANGES
from playtally.sources.schema import (
    EXPERIMENT_ASSIGNMENTS,
    GAME_EVENTS,
    PLAYERS,
    PURCHASES,
    SESSIONS,
    TEAM_MEMBERSHIPS,
    Table,
)
from playtally.sources.tables import (
    DATE_COLUMN,
    STAGING,
    DataSet,
    create_empty_df,
    partitioned_io_conf,
    write_rows,
)
from playtally.sources.tombstones import Tombstones, survivors

PERSONAL_TABLES = (
    TEAM_MEMBERSHIPS,
    GAME_EVENTS,
    PURCHASES,
    EXPERIMENT_ASSIGNMENTS,
    SESSIONS,
)

StoredTable = UpsertTable | OverwriteTable


def erase_players(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Delete, in place, the rows of accounts that are no longer in `players`.

    Equivalent to calling `erase_accounts` for those accounts. Returns the before, deleted, unlinked and after row
    counts per table and date.
    """
    erasure = _ErasureRun(DataSet(spark, warehouse_dir))
    player_ids = union_by_name(
        df.select("player_id")
        for df in erasure.rows.values()
        if "player_id" in df.columns
    )
    summaries = erasure.run(
        find_orphan_keys(
            player_ids, "player_id", erasure.rows[erasure.tables[PLAYERS.name]]
        )
    )
    return union_by_name(summaries[table.name] for table in PERSONAL_TABLES)


def erase_accounts(
    spark: SparkSession, warehouse_dir: str, accounts: DataFrame
) -> DataFrame:
    """Permanently delete the `player_id`s in `accounts` from the warehouse. Rows that arrive later are dropped too.

    A session with any upload from such an account is deleted entirely, along with its events and purchases that
    have no player. Other players' rows are unlinked from it. Only date partitions with affected rows are rewritten.
    The quarantine is also purged, as are the superseded copies left next to a table by earlier updates and merges.
    Returns the before, deleted, unlinked and after row counts per table and date.
    """
    return union_by_name(
        _ErasureRun(DataSet(spark, warehouse_dir)).run(accounts).values()
    )


class _ErasureRun:
    """A single erasure run over the warehouse and quarantine tables. `rows` maps each table to its initial rows."""

    def __init__(self, warehouse: DataSet) -> None:
        self._spark = warehouse.spark
        self._batch = f"erasure-{uuid4().hex}"
        self._tombstones = Tombstones(warehouse)
        stored_tables = run_concurrently(
            self._spark, partial(self._open, warehouse), (PLAYERS, *PERSONAL_TABLES)
        )
        quarantine = warehouse.quarantine
        quarantine_tables = run_concurrently(
            self._spark,
            partial(self._open, quarantine),
            _discover_quarantine_tables(quarantine),
        )
        self.tables = {stored.table.name: stored for stored in stored_tables}
        stored_tables += [
            stored
            for stored in quarantine_tables
            if {"player_id", "line_text"} & stored.table.columns.keys()
        ]
        self.rows = dict(
            zip(
                stored_tables,
                run_concurrently(
                    self._spark, lambda stored: stored.read(), stored_tables
                ),
            )
        )

    def run(self, accounts: DataFrame) -> dict[str, DataFrame]:
        """Erase the accounts and return a row count summary for each warehouse table."""
        self._tombstones.add(accounts, "player_id")
        run_concurrently(self._spark, self._bury_ids, (SESSIONS, TEAM_MEMBERSHIPS))
        counts = dict(
            zip(self.rows, run_concurrently(self._spark, self._clear, self.rows))
        )
        return {
            name: _summarize_erasure(stored, counts[stored])
            for name, stored in self.tables.items()
        }

    def _open(self, data_set: DataSet, table: Table) -> StoredTable:
        table_cls = UpsertTable if table.time_column else OverwriteTable
        table_cls(data_set, table).begin(self._batch)
        if (
            not data_set.committed_changes(table.name)
            and data_set.format_of(table.name) != "parquet"
        ):
            raise ValueError(
                f"Rows can be erased from Parquet tables only, and {table.name} is none"
            )
        return table_cls(data_set, data_set.as_stored(table))

    def _bury_ids(self, table: Table) -> None:
        (key,) = table.primary_key
        owners = self.rows[self.tables[table.name]].select(key, "player_id")
        self._tombstones.add(self._tombstones.mark(owners).filter("deleted"), key)

    def _clear(self, stored: StoredTable) -> DataFrame:
        """Purge tombstoned rows from a table and its superseded copies, and return the pre-erasure counts per date."""
        counts_before = self._tombstones.tally(
            _ensure_date_column(self.rows[stored]), DATE_COLUMN
        )
        if stored.data_set.committed_changes(stored.table.name):
            KeyedTable(stored.data_set, stored.table).compact(
                union_by_name(self._remaining(stored))
            )
            self._blank_copies(stored, STAGING, subfolder="")
        elif affected_dates := [
            row[DATE_COLUMN]
            for row in counts_before.filter("deleted + unlinked > 0").collect()
        ]:
            # Staging the remaining rows overwrites the superseded copy, so it does not need to be scanned.
            purged_df, unaffected_df = self._remaining(stored)
            if isinstance(stored, UpsertTable):
                stored.rewrite(
                    purged_df, affected_dates, self._batch, unmoved=unaffected_df
                )
            else:
                stored.replace(purged_df.unionByName(unaffected_df), self._batch)
        else:
            self._blank_copies(stored, STAGING, subfolder="")
        self._blank_copies(stored, CHANGES, subfolder="/batch=[0-9]+")
        return counts_before

    def _remaining(self, stored: StoredTable) -> tuple[DataFrame, DataFrame]:
        """Return the rows to retain, split into those that needed a join with the tombstones and all others."""
        candidates_df, unaffected_df = self._tombstones.sift(self.rows[stored])
        return survivors(self._tombstones.mark(candidates_df)), unaffected_df

    def _blank_copies(self, stored: StoredTable, suffix: str, subfolder: str) -> None:
        """Overwrite each superseded copy that contains an erased row with an empty table. Others are unchanged."""
        location = stored.data_set.location(stored.table.name, suffix)
        if not files.exists(self._spark, location):
            return
        with partitioned_io_conf(self._spark):
            copies_df = self._spark.read.schema(stored.table.ddl).parquet(
                location, recursiveFileLookup=True
            )
        copy_subpath = regexp_extract(
            "_metadata.file_path", rf".*\.{suffix}({subfolder})/", 1
        )
        affected_df = self._tombstones.mark(
            copies_df.withColumn("origin", copy_subpath)
        ).filter("deleted OR unlinked")
        for row in affected_df.select("origin").distinct().collect():
            write_rows(
                create_empty_df(self._spark, stored.table), location + row.origin
            )


def _discover_quarantine_tables(quarantine: DataSet) -> list[Table]:
    """List the quarantine tables, which are not declared, including any an interrupted run was about to replace."""
    entries = (
        files.list_names(quarantine.spark, quarantine.folder)
        if quarantine.exists()
        else []
    )
    names = {entry.rpartition(".")[0] for entry in entries}
    table_names = (
        name
        for name in names
        if f"{name}.parquet" in entries or quarantine.staging(name).pending()
    )
    return [Table(name, {}) for name in sorted(table_names)]


def _ensure_date_column(df: DataFrame) -> DataFrame:
    return (
        df
        if DATE_COLUMN in df.columns
        else df.withColumn(DATE_COLUMN, lit(None).cast("date"))
    )


def _summarize_erasure(stored: StoredTable, counts_before: DataFrame) -> DataFrame:
    counts = union_by_name(
        [
            counts_before,
            _ensure_date_column(stored.read()).select(
                DATE_COLUMN, lit(1).alias("rows_after")
            ),
        ]
    )
    return counts.groupBy(lit(stored.table.name).alias("table_name"), DATE_COLUMN).agg(
        *(
            total(name).alias(name)
            for name in ("rows_before", "deleted", "unlinked", "rows_after")
        )
    )
