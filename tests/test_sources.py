"""Tests for reading, writing and updating stored tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, spark_partition_id

from playtally.sources import changes, files, key_index
from playtally.sources.keyed import KeyedTable
from playtally.sources.partitioned import PartitionedTable, UpsertTable
from playtally.sources.progress import ProgressTracker
from playtally.sources.schema import (
    LONG,
    PURCHASES,
    SESSIONS,
    TEAM_MEMBERSHIPS,
    TEXT,
    TIME,
    Table,
)
from playtally.sources.scratch import (
    materialize,
    get_scratch_dir,
    successive_tables,
    temporary_table,
)
from playtally.sources.tables import (
    FORMATS,
    DataSet,
    read_table,
    open_source_and_target,
    write_rows,
)
from tests.support import (
    assert_rows_equal,
    parse_timestamp,
    crashing,
    get_data_file_mtimes,
    make_df,
    settings,
)

NOTES = Table(
    "notes",
    {"id": LONG, "time": TIME, "version": LONG, "text": TEXT},
    ("id",),
    time_column="time",
)
COUNTERS = Table("counters", {"name": TEXT, "count": LONG}, ("name",))

# Synthetic edge cases for the CSV and JSON writers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    ",",
    '"',
    '""',
    '"a"',
    "\\",
    '\\"',
    "\\N",
    "null",
    "NA",
    "#",
    "007",
    "霧🎁",
    "\t",
]
EDGE_CASE_TEXTS += [
    "\n",
    "\r",
    "\r\n",
    "a\r\nb\rc\nd\n\r",
    "\x00",
    "a\x00b",
    "\ufeffa",
    "\u2028",
    'x,"\n' * 50_000,
]


@pytest.fixture
def store(spark, tmp_path):
    return DataSet(spark, str(tmp_path))


def make_notes_df(spark, *rows):
    return make_df(spark, NOTES, [dict(zip(NOTES.columns, row)) for row in rows])


def make_counters_df(spark, *rows):
    return make_df(spark, COUNTERS, [dict(zip(COUNTERS.columns, row)) for row in rows])


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_schema_and_rows(spark, store, file_format):
    timestamps = [
        None,
        parse_timestamp("2025-03-09 02:30"),
        parse_timestamp("1500-01-01"),
    ]
    rows = [
        (note_id, timestamps[note_id % 3], -(2**63), text)
        for note_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    store.write(make_notes_df(spark, *rows), NOTES, file_format)
    assert store.read(NOTES).dtypes == list(NOTES.columns.items())
    assert_rows_equal(store.read(NOTES), rows)


def test_write_fills_missing_columns_with_defaults_and_preserves_nulls(spark, store):
    store.write(spark.createDataFrame([(1,)], "purchase_id int"), PURCHASES)
    store.write(
        spark.createDataFrame([(2, None)], "purchase_id long, quantity long"),
        PURCHASES,
        mode="append",
    )
    assert_rows_equal(
        store.read(PURCHASES).select("purchase_id", "quantity", "platform"),
        [(1, 1, None), (2, None, None)],
    )


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_read_fills_missing_columns_with_defaults(spark, store, file_format):
    location = store.location("purchases", file_format)
    write_rows(spark.createDataFrame([(1,)], "purchase_id long"), location, file_format)
    write_rows(
        spark.createDataFrame([(2, None)], "purchase_id long, quantity long"),
        location,
        file_format,
        "append",
    )
    assert_rows_equal(
        store.read(PURCHASES).select("purchase_id", "quantity"), [(1, 1), (2, None)]
    )
    assert_rows_equal(
        store.read(PURCHASES).filter("quantity IS NOT NULL").select("purchase_id"),
        [(1,)],
    )


def test_external_csv_columns_are_resolved_by_name(store, tmp_path):
    lines = [
        "joined_at_utc,membership_id",
        "2025-01-01T10:00:00Z,1",
        "2025-01-01T10:00:00+09:00,2",
        "",
    ]
    (tmp_path / "team_memberships.csv").write_bytes("\r\n".join(lines).encode())
    memberships_df = store.read(TEAM_MEMBERSHIPS).select(
        "membership_id", "joined_at_utc", "is_leader"
    )
    assert_rows_equal(
        memberships_df, [(1, parse_timestamp("2025-01-01 10:00"), 0), (2, None, 0)]
    )


def test_date_filter_prunes_partitions(spark, store):
    store.write(make_notes_df(spark, (1, "2025-01-01 23:59"), (2, "2025-01-02")), NOTES)
    filtered_df = read_table(spark, store.location("notes"), NOTES).filter(
        col("utc_date") == date(2025, 1, 2)
    )
    assert_rows_equal(filtered_df.select("id"), [(2,)])
    assert (
        "PartitionFilters: [isnotnull(utc_date"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_missing_input_raises(spark, store):
    with pytest.raises(FileNotFoundError, match="sessions"):
        store.read(SESSIONS)
    with pytest.raises(FileNotFoundError):
        store.within("nowhere").table_names()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, store.location("sessions", "csv"), SESSIONS, "csv")


@pytest.mark.parametrize("subfolder", ["", "quarantine"])
def test_rejects_output_dir_that_is_or_contains_input_dir(spark, tmp_path, subfolder):
    with pytest.raises(ValueError, match="must not be or contain"):
        open_source_and_target(spark, str(tmp_path / subfolder), f"file:{tmp_path}/")


def test_intermediate_tables_use_scratch_dir_and_temporary_table_is_deleted(spark):
    scratch_dir = files.qualify_path(spark, get_scratch_dir(spark))
    assert files.qualify_path(
        spark, materialize(spark.range(3)).inputFiles()[0]
    ).startswith(scratch_dir)
    with temporary_table(spark.range(3)) as df:
        data_file = df.inputFiles()[0]
        assert files.exists(spark, data_file)
    assert not files.exists(spark, data_file)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(fake_spark)


def test_append_is_idempotent_per_batch(spark, store):
    store.write(make_notes_df(spark, (0, "2025-01-01")), NOTES)
    table = UpsertTable(store, NOTES)
    for batch_id, note_id in [("a", 1), ("b", 2), ("a", 1)]:
        if table.begin(batch_id):
            table.append(make_notes_df(spark, (note_id, "2025-01-01")), batch_id)
    assert_rows_equal(store.read(NOTES).select("id"), [(0,), (1,), (2,)])
    assert table.read(["2025-01-02"]).isEmpty()


def test_upsert_table_rejects_unpartitioned_data(spark, store):
    write_rows(make_notes_df(spark, (1, "2025-01-01")), store.location("notes"))
    with pytest.raises(ValueError, match="not stored by date"):
        UpsertTable(store, NOTES)


def test_upsert_reads_only_partitions_containing_its_keys(spark, store, monkeypatch):
    monkeypatch.setattr(key_index, "_FILES_PER_REGION", 1)
    store.write(
        make_notes_df(
            spark, (1, "2025-01-01", 1), (2, "2025-01-02", 1), (-(2**63), None, 1)
        ),
        NOTES,
    )
    table = UpsertTable(store, NOTES)
    version = col("version")
    original_read = PartitionedTable.read
    scanned_partitions = set()
    table.upsert(
        make_notes_df(spark, (63, "2025-01-03", 1)), "builds the index", version
    )
    table.append(make_notes_df(spark, (2**40, "2025-01-04", 1)), "appended")

    def spy_read(self, only=None):
        df = original_read(self, only)
        scanned_partitions.update(
            Path(name).parent.name.removeprefix("utc_date=") for name in df.inputFiles()
        )
        return df

    monkeypatch.setattr(PartitionedTable, "read", spy_read)
    table.upsert(
        make_notes_df(spark, (0, "2025-01-02", 1), (3, "2025-01-02", 1)),
        "new keys",
        version,
    )
    assert scanned_partitions == set()
    table.upsert(
        make_notes_df(
            spark, *((key, "2025-01-09", 2) for key in (-(2**63), 63, 2**40))
        ),
        "late",
        version,
    )
    assert scanned_partitions == {
        "__HIVE_DEFAULT_PARTITION__",
        "2025-01-03",
        "2025-01-04",
    }
    expected = [(0, 1), (1, 1), (2, 1), (3, 1), (-(2**63), 2), (63, 2), (2**40, 2)]
    assert_rows_equal(table.read().select("id", "version"), expected)


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_upsert_matches_externally_written_rows(spark, store, mode):
    UpsertTable(store, NOTES).upsert(
        make_notes_df(spark, (1, "2025-01-01", 1)), "first", col("version")
    )
    store.write(make_notes_df(spark, (2, "2025-01-02", 1)), NOTES, mode=mode)
    UpsertTable(store, NOTES).upsert(
        make_notes_df(spark, (2, "2025-01-03", 2)), "second", col("version")
    )
    assert_rows_equal(store.read(NOTES).filter("id = 2").select("version"), [(2,)])


def test_overwrite_discards_change_log_and_interrupted_update(spark, store):
    KeyedTable(store, COUNTERS).upsert(make_counters_df(spark, ("old", 1)), 0)
    with crashing(files, "move_data_files"):
        UpsertTable(store, NOTES).append(
            make_notes_df(spark, (1, "2025-01-01")), "stopped"
        )
    store.write(make_counters_df(spark, ("new", 1)), COUNTERS)
    store.write(make_notes_df(spark, (2, "2025-01-01")), NOTES)
    assert UpsertTable(store, NOTES).begin("stopped")
    assert_rows_equal(store.read(COUNTERS), [("new", 1)])
    assert_rows_equal(store.read(NOTES).select("id"), [(2,)])


def test_upsert_moves_rows_between_partitions_without_rewriting_others(spark, store):
    table = UpsertTable(store, NOTES)
    version = col("version")
    table.upsert(
        make_notes_df(spark, (1, "2025-01-01", 1), (2, "2025-01-02", 5), (3, None, 1)),
        "first",
        version,
    )
    unaffected_partition = Path(table.location) / "utc_date=2025-01-02"
    mtimes_before = get_data_file_mtimes(unaffected_partition)
    table.upsert(
        make_notes_df(
            spark, (1, "2025-01-03", 2), (2, "2025-01-09", 4), (3, "2025-01-03", 2)
        ),
        "second",
        version,
    )
    expected = [
        (1, 2, date(2025, 1, 3)),
        (2, 5, date(2025, 1, 2)),
        (3, 2, date(2025, 1, 3)),
    ]
    assert_rows_equal(table.read().select("id", "version", "utc_date"), expected)
    assert get_data_file_mtimes(unaffected_partition) == mtimes_before


def test_next_upsert_completes_interrupted_partition_replacement(spark, store):
    table = UpsertTable(store, NOTES)
    version = col("version")
    table.upsert(
        make_notes_df(spark, (1, "2025-01-01", 1), (2, "2025-01-01", 1)),
        "first",
        version,
    )
    with crashing(PartitionedTable, "replace_partitions"):
        table.upsert(make_notes_df(spark, (1, "2025-01-01", 2)), "second", version)
    # Simulate the worst-case crash: the partition's old files are deleted but its new files are not yet in place.
    PartitionedTable(store, NOTES, {"utc_date": "date"}).replace_partition(
        make_notes_df(spark), "2025-01-01"
    )
    UpsertTable(store, NOTES).upsert(
        make_notes_df(spark, (3, "2025-01-01", 1)), "third", version
    )
    assert_rows_equal(table.read().select("id", "version"), [(1, 2), (2, 1), (3, 1)])


def test_keyed_table_add_is_idempotent_and_compacts_only_recent_batches(
    spark, store, monkeypatch
):
    monkeypatch.setattr(changes, "_FOLD", 2)
    table = KeyedTable(store, COUNTERS)
    batches = [
        [("a", 1), (None, 1), ("still", 1)],
        [("a", 2), ("a", 3)],
        [(None, 4)],
        [("b", 5), ("a", -6)],
    ]
    batches += [[("b", 1)], [("c", 1)]]
    for batch_id in [0, 1, 1, 2, 0, 3, 4, 5]:
        table.add(make_counters_df(spark, *batches[batch_id]), batch_id)
    assert_rows_equal(
        table.read(), [("a", 0), (None, 5), ("still", 1), ("b", 6), ("c", 1)]
    )
    assert {Path(name).parent.parent.name for name in table.read().inputFiles()} == {
        "batch=3",
        "batch=5",
    }
    assert_rows_equal(
        spark.read.parquet(f"{table.location}/batch=5").drop("bucket"),
        [("b", 6), ("c", 1)],
    )


def test_keyed_table_hides_uncommitted_batch_and_rejects_batch_id_gap(spark, store):
    table = KeyedTable(store, COUNTERS)
    table.upsert(make_counters_df(spark, ("a", 1)), 0)
    with crashing(ProgressTracker, "mark_done"):
        table.upsert(make_counters_df(spark, ("a", 2)), 1)
    assert_rows_equal(table.read(), [("a", 1)])
    with pytest.raises(ValueError, match="expects batch 1"):
        table.upsert(make_counters_df(spark, ("a", 3)), 2)


def test_keyed_table_read_is_isolated_from_later_batches(spark, store):
    table = KeyedTable(store, COUNTERS)
    table.upsert(make_counters_df(spark, ("a", 1)), 0)
    snapshot_df = table.read()
    table.upsert(make_counters_df(spark, ("a", 2)), 1)
    assert_rows_equal(snapshot_df, [("a", 1)])
    assert_rows_equal(table.read(), [("a", 2)])


def test_upsert_appends_new_keys_without_rewriting_partition_even_after_crash(
    spark, store
):
    table = UpsertTable(store, NOTES)
    version = col("version")
    table.upsert(make_notes_df(spark, (1, "2025-01-01", 1)), "first", version)
    mtimes_before = get_data_file_mtimes(Path(table.location))
    inserts_df = make_notes_df(spark, (2, "2025-01-01", 1), (3, "2025-01-02", 1))
    with crashing(files, "move_data_files", on_call=2):
        table.upsert(inserts_df, "second", version)
    table.upsert(inserts_df, "second", version)
    assert_rows_equal(table.read().select("id"), [(1,), (2,), (3,)])
    assert mtimes_before.items() < get_data_file_mtimes(Path(table.location)).items()


def test_large_csv_without_multiline_values_is_read_in_splits(spark, tmp_path):
    lines = (
        f'{note_id},2025-01-01T00:00:00.25Z,,"a, ""b"""' for note_id in range(5000)
    )
    (tmp_path / "jottings.csv").write_text(
        "\n".join(["id,time,version,text", *lines, '-1,,,""', "-2,,,"])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        df = DataSet(spark, str(tmp_path), stored_as={"notes": "jottings"}).read(NOTES)
        assert df.select(spark_partition_id()).distinct().count() > 4
        expected = [
            (note_id, parse_timestamp("2025-01-01 00:00:00.25"), None, 'a, "b"')
            for note_id in range(5000)
        ]
        assert_rows_equal(df, [*expected, (-1, None, None, ""), (-2, None, None, None)])


def test_successive_tables_deletes_previous_iteration(spark):
    with successive_tables() as materialize_next:
        first_df = materialize_next(spark.range(3))
        first_file = first_df.inputFiles()[0]
        second_df = materialize_next(first_df.filter("id > 0"))
        assert not files.exists(spark, first_file) and second_df.count() == 2
