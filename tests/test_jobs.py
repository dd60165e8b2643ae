"""Tests for batch job output and its idempotency across reruns, replays and restarts."""

import csv
import json
import os
import shutil
from collections import Counter
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from playtally.analytics import queries as analytics
from playtally.analytics import ranges
from playtally.analytics.dashboard import unpivot_kpis
from playtally.plans import (
    build,
    dumps,
    erasure,
    full_report,
    incremental,
    publish,
    refresh,
    warehouse,
)
from playtally.quality import queries as quality
from playtally.sources import files
from playtally.sources.keyed import KeyedTable
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.progress import ProgressTracker
from playtally.sources.schema import (
    EXPERIMENT_ASSIGNMENTS,
    GAME_EVENTS,
    PLAYERS,
    PURCHASES,
    SESSIONS,
    WAREHOUSE_TABLES,
)
from playtally.sources.tables import DataSet
from tests.support import (
    append_parquet_file,
    assert_matches_sql_definition,
    assert_rows_equal,
    crashing,
    get_data_file_mtimes,
    write_data_set,
)

PLAYER = {
    "player_id": 1,
    "created_at_utc": "2025-01-01",
    "country_code": "DE",
    "platform": "iOS",
}


def session(session_id, start_time, received_at, **overrides):
    return {
        "session_id": session_id,
        "player_id": 1,
        "session_start_utc": start_time,
        "received_at": received_at,
        **overrides,
    }


def event(event_id, event_time, received_at):
    return {
        "event_id": event_id,
        "player_id": 1,
        "event_time_utc": event_time,
        "event_type": "x",
        "received_at": received_at,
    }


def purchase(purchase_id, purchase_time, received_at, cents):
    return {
        "purchase_id": purchase_id,
        "player_id": 1,
        "purchase_time_utc": purchase_time,
        "price_eur": cents,
        "received_at": received_at,
    }


@pytest.fixture
def three_months(tmp_path):
    """Write three months of input, including a correction to a session's date, late-arriving rows and a refund."""
    write_data_set(
        tmp_path / "in",
        players=[PLAYER],
        sessions=[
            session(1, "2025-01-30", "2025-01-30"),
            session(2, "2025-01-31", "2025-01-31"),
            session(2, "2025-02-01", "2025-02-01"),
            session(3, "2025-01-31", "2025-03-01", player_id=2),
        ],
        game_events=[
            event(1, "2025-01-30", "2025-01-30"),
            event(2, "2025-01-30", "2025-02-02"),
            event(3, None, "2025-03-01"),
        ],
        purchases=[
            purchase(1, "2025-01-30", "2025-01-30", 500),
            purchase(2, "2025-01-30", "2025-02-03", 99),
            purchase(3, "2025-01-30", "2025-02-04", -99),
            purchase(4, "2025-01-30", "2025-03-01", -500),
        ],
    )
    return tmp_path / "in"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def list_partition_dirs(table_path):
    return sorted(path.name for path in table_path.iterdir() if path.is_dir())


def test_load_enforces_constraints_and_quarantines_all_rejected_rows(
    spark, awkward_dir, out
):
    warehouse.load_warehouse(spark, awkward_dir, str(out))
    for check in (
        quality.null_violations,
        quality.duplicate_keys,
        quality.orphan_rows,
        quality.multi_leader_teams,
    ):
        assert check(spark, str(out)).isEmpty()
    for table in WAREHOUSE_TABLES:
        output_counts = Counter(DataSet(spark, str(out)).read(table).collect())
        for *values, _, row_count in spark.read.parquet(
            f"{out}/quarantine/{table.name}.parquet"
        ).collect():
            output_counts[tuple(values)] += row_count
        assert output_counts == Counter(
            DataSet(spark, awkward_dir).read(table).collect()
        )
    assert "utc_date=2025-03-09" in list_partition_dirs(out / "game_events.parquet")


def test_load_overwrites_previous_load_and_resolves_key_conflicts(
    spark, three_months, tmp_path, out
):
    warehouse.load_warehouse(spark, str(three_months), str(out))
    conflicting_players = [
        PLAYER | {"device_model": "x"},
        PLAYER | {"os_version": "x"},
        PLAYER | {"player_id": None},
    ]
    later_dir = write_data_set(
        tmp_path / "later",
        players=conflicting_players,
        sessions=[session(9, "2025-05-05", None)],
    )
    summary_df = warehouse.load_warehouse(spark, later_dir, str(out)).filter(
        "rows_in > 0"
    )
    assert_rows_equal(
        summary_df, [("players", 3, 1, 1, 0, 0, 1), ("sessions", 1, 0, 0, 0, 0, 1)]
    )
    assert list_partition_dirs(out / "sessions.parquet") == ["utc_date=2025-05-05"]


def test_load_compares_only_rows_that_may_violate_constraints(spark, tmp_path, out):
    valid_events = [
        event(event_id, "2025-01-30", "2025-01-30") for event_id in range(1, 51)
    ]
    null_overrides = [
        {"event_id": None},
        {"event_id": None},
        {"event_id": 2, "event_type": None},
    ]
    orphan_overrides = [
        {"event_id": 60, "player_id": 9},
        {"event_id": 61, "session_id": 9},
        {"event_id": 61, "session_id": 9},
    ]
    events = valid_events + [
        valid_events[0] | overrides
        for overrides in ({}, *null_overrides, *orphan_overrides)
    ]
    sessions = [
        session(0, "2025-01-30", None),
        session(9, "2025-01-30", None, player_id=9),
    ]
    data_dir = write_data_set(
        tmp_path / "in", players=[PLAYER], sessions=sessions, game_events=events
    )
    with patch.object(
        warehouse, "row_versions", side_effect=warehouse.row_versions
    ) as row_versions_spy:
        summary_df = warehouse.load_warehouse(spark, data_dir, str(out)).filter(
            "rows_in > 1"
        )
    assert_rows_equal(
        summary_df,
        [("sessions", 2, 0, 0, 1, 0, 1), ("game_events", 57, 3, 2, 2, 0, 50)],
    )
    (candidates_df,) = (
        call.args[0]
        for call in row_versions_spy.call_args_list
        if call.args[1] is GAME_EVENTS
    )
    assert {row.event_id for row in candidates_df.collect()} == {None, 1, 2, 60, 61}


def test_load_with_missing_table_writes_nothing(spark, tmp_path, out):
    append_parquet_file(tmp_path / "in", PLAYERS, [PLAYER])
    with pytest.raises(FileNotFoundError):
        warehouse.load_warehouse(spark, str(tmp_path / "in"), str(out))
    assert not out.exists()


@pytest.mark.parametrize(
    ("job", "origin", "key", "reasons"),
    [
        (
            build.build_sessions,
            "session_reports",
            "session_id",
            {"missing_local_start", "invalid_time_zone"},
        ),
        (
            build.build_match_events,
            "match_reports",
            "match_id",
            {"missing_started_at_utc"},
        ),
        (
            build.build_purchases,
            "store_receipts",
            "purchase_id",
            {"missing_purchase_time_utc", "missing_sku", "unknown_sku"},
        ),
    ],
)
def test_every_source_record_is_written_or_quarantined(
    spark, awkward_dir, out, job, origin, key, reasons
):
    job(spark, awkward_dir, str(out))
    result_df = job(spark, awkward_dir, str(out))
    assert_matches_sql_definition(result_df, job, awkward_dir)
    assert all("/utc_date=" in name for name in result_df.inputFiles())
    rejected_df = spark.read.parquet(f"{out}/quarantine/{origin}.parquet")
    assert {row.reason for row in rejected_df.collect()} == {
        "missing_player_id",
        *reasons,
    }
    source_keys_df = (
        spark.read.parquet(f"{awkward_dir}/{origin}.parquet").select(key).distinct()
    )
    assert_rows_equal(
        result_df.select(key).distinct().union(rejected_df.select(key).distinct()),
        source_keys_df.collect(),
    )


def test_assign_variants_rerun_enrols_only_new_players(spark, three_months, out):
    build.assign_variants(spark, str(three_months), str(out), weights={"old": 1})
    build.assign_variants(
        spark, str(three_months), str(out), experiment="other", weights={"other": 1}
    )
    append_parquet_file(three_months, PLAYERS, [PLAYER | {"player_id": 2}])
    assignments_df = build.assign_variants(
        spark, str(three_months), str(out), weights={"new": 1}
    )
    assert_rows_equal(
        assignments_df.select("player_id", "variant"), [(1, "old"), (2, "new")]
    )
    assert DataSet(spark, str(out)).read(EXPERIMENT_ASSIGNMENTS).count() == 3


def test_backfill_writes_complete_tables_and_is_idempotent(
    spark, three_months, tmp_path, out
):
    assert (
        build.backfill_player_attributes(spark, str(three_months), str(out)).count()
        == 6
    )
    backfilled_df = (
        DataSet(spark, str(out))
        .read(SESSIONS)
        .select("session_id", "country_code", "platform")
    )
    assert_rows_equal(
        backfilled_df, [(1, "DE", "iOS"), (2, "DE", "iOS"), (3, None, None)]
    )
    append_parquet_file(out, PLAYERS, [PLAYER])
    assert build.backfill_player_attributes(
        spark, str(out), str(tmp_path / "again")
    ).isEmpty()


def test_full_report_runs_on_csv_dump_without_arrival_times(
    spark, three_months, tmp_path, out
):
    warehouse.load_warehouse(spark, str(three_months), str(tmp_path / "clean"))
    clean = DataSet(spark, str(tmp_path / "clean"))
    dump = DataSet(spark, str(tmp_path / "dump"))
    for table in WAREHOUSE_TABLES:
        dump.write(clean.read(table), table.as_uploaded(), "csv")
    report_df = full_report.run_full_report(spark, dump.folder, str(out))
    assert_matches_sql_definition(report_df, full_report.run_full_report, three_months)


def test_kpi_csv_export_is_sorted_and_overwrites_previous_export(
    spark, awkward_dir, three_months, out
):
    kpis_df = publish.export_kpis(spark, awkward_dir, str(out), file_format="csv")
    assert_matches_sql_definition(kpis_df, publish.export_kpis, awkward_dir)
    publish.export_kpis(spark, str(three_months), str(out), file_format="csv")
    assert list_partition_dirs(out) == [
        "AB_retention",
        "DAU_daily",
        "MAU_monthly",
        "Revenue_daily",
        "WAU_weekly",
    ]
    (dau_file,) = out.glob("DAU_daily/part-*")
    assert dau_file.read_text().splitlines() == [
        "day,dau",
        "2025-01-30,1",
        "2025-01-31,2",
        "2025-02-01,1",
    ]


def test_dashboard_requires_kpi_datasets_and_does_not_modify_them(
    spark, three_months, out
):
    published = DataSet(spark, str(out / "kpis"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        publish.read_kpis(published)
    publish.export_kpis(spark, str(three_months), published.folder)
    mtimes_before = get_data_file_mtimes(out / "kpis")
    publish.write_dashboard(
        publish.read_kpis(published), DataSet(spark, str(out / "dashboard"))
    )
    assert list_partition_dirs(out / "dashboard") == [
        "charts.parquet",
        "monthly_players.parquet",
        "variant_summary.parquet",
    ]
    assert get_data_file_mtimes(out / "kpis") == mtimes_before


def test_full_report_resumes_after_crash_and_recomputes_after_success(
    spark, three_months, out
):
    with crashing(full_report, "write_kpis"):
        full_report.run_full_report(spark, str(three_months), str(out))
    mtimes_before = get_data_file_mtimes(out / "warehouse")
    report_df = full_report.run_full_report(spark, str(three_months), str(out))
    assert_matches_sql_definition(report_df, full_report.run_full_report, three_months)
    assert get_data_file_mtimes(out / "warehouse") == mtimes_before

    append_parquet_file(
        three_months, SESSIONS, [session(7, "2025-04-01", "2025-04-01")]
    )
    report_df = full_report.run_full_report(spark, str(three_months), str(out))
    assert_matches_sql_definition(report_df, full_report.run_full_report, three_months)


# Maps each monthly job to the function or method that commits a batch.
MONTHLY_JOBS = {
    incremental.append_fact_batches: (files, "move_data_files"),
    incremental.upsert_sessions: (files, "move_data_files"),
    refresh.refresh_kpis_incremental: (KeyedTable, "add"),
}


@pytest.mark.parametrize("job", MONTHLY_JOBS)
def test_monthly_jobs_handle_crashes_replays_and_new_rows_in_processed_month(
    spark, three_months, tmp_path, out, job
):
    with crashing(*MONTHLY_JOBS[job], on_call=2):
        job(spark, str(three_months), str(out))
    with crashing(ProgressTracker, "mark_done"):
        job(spark, str(three_months), str(out))
    assert_matches_sql_definition(
        job(spark, str(three_months), str(out)), job, three_months
    )

    mtimes_before = get_data_file_mtimes(out)
    job(spark, str(three_months), str(out))
    assert get_data_file_mtimes(out) == mtimes_before

    append_parquet_file(
        three_months, SESSIONS, [session(1, "2025-03-02", "2025-03-02")]
    )
    append_parquet_file(
        three_months, GAME_EVENTS, [event(4, "2025-01-30", "2025-03-02")]
    )
    assert_matches_sql_definition(
        job(spark, str(three_months), str(out)), job, three_months
    )

    replay_dir = shutil.copytree(three_months, tmp_path / "replayed")
    assert_matches_sql_definition(
        job(spark, str(replay_dir), str(out)), job, three_months
    )


@pytest.mark.parametrize("job", MONTHLY_JOBS)
def test_incremental_loads_match_single_full_load(spark, tmp_path, out, job):
    def make_table_rows(*row_ids):
        return {
            "sessions": [
                session(row_id, "2025-01-05", "2025-01-06", player_id=row_id)
                for row_id in row_ids
            ],
            "game_events": [
                event(row_id, "2025-01-05", "2025-01-06") for row_id in row_ids
            ],
            "purchases": [
                purchase(row_id, "2025-01-05", "2025-01-06", 100) for row_id in row_ids
            ],
        }

    for name, row_ids in [
        ("first", (1, 2)),
        ("as_many", (3, 4)),
        ("late", (5,)),
        ("late", (5, 6)),
    ]:
        # Corrupt the processed files, preserving their size and mtime, so that rereading one fails.
        for processed_file in (tmp_path / name).rglob("part-*"):
            file_stat = processed_file.stat()
            processed_file.write_bytes(bytes(file_stat.st_size))
            os.utime(processed_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
        result_df = job(
            spark,
            write_data_set(tmp_path / name, **make_table_rows(*row_ids)),
            str(out),
        )
    assert_matches_sql_definition(
        result_df,
        job,
        write_data_set(tmp_path / "all", **make_table_rows(*range(1, 7))),
    )


def test_append_deduplicates_redelivered_rows(spark, three_months, out):
    append_parquet_file(
        three_months,
        GAME_EVENTS,
        [event(1, "2025-01-30", "2025-01-31"), event(1, "2025-01-30", "2025-03-09")],
    )
    summary_df = incremental.append_fact_batches(spark, str(three_months), str(out))
    assert_rows_equal(
        summary_df.filter("table_name = 'game_events'").select("row_count", "batches"),
        [(2, 2)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{out}/quarantine/game_events_arrivals.parquet").select(
            "event_id", "reason"
        ),
        [(3, "missing_event_time_utc")],
    )


def test_late_rows_for_closed_month_restate_subsequent_batches(spark, tmp_path, out):
    job = refresh.refresh_kpis_incremental
    data_dir = tmp_path / "in"
    write_data_set(
        data_dir,
        sessions=[
            session(1, "2025-01-30", "2025-01-30"),
            session(2, "2025-01-31", "2025-02-01"),
        ],
    )
    job(spark, str(data_dir), str(out))
    append_parquet_file(data_dir, SESSIONS, [session(3, "2025-01-31", "2025-01-31")])
    assert_matches_sql_definition(job(spark, str(data_dir), str(out)), job, data_dir)


def test_incremental_refresh_matches_full_recomputation(spark, awkward_dir, out):
    refresh.refresh_kpis_incremental(spark, awkward_dir, str(out))
    refreshed_df = unpivot_kpis(publish.read_kpis(DataSet(spark, str(out))))
    recomputed_df = publish.export_kpis(spark, awkward_dir).filter(
        "dataset <> 'AB_retention'"
    )
    assert_rows_equal(refreshed_df, recomputed_df.collect())


def test_incremental_refresh_preserves_unaffected_periods(
    spark, three_months, tmp_path, out
):
    publish.export_kpis(spark, str(three_months), str(out))
    june_sessions = [session(9, "2025-06-02", "2025-06-02")]
    refresh.refresh_kpis_incremental(
        spark, write_data_set(tmp_path / "june", sessions=june_sessions), str(out)
    )
    append_parquet_file(three_months, SESSIONS, june_sessions)
    published_kpis = publish.read_kpis(DataSet(spark, str(out)))
    assert_matches_sql_definition(
        unpivot_kpis(published_kpis), publish.export_kpis, three_months
    )


def test_full_dashboard_renders_from_published_datasets_only(
    spark, three_months, tmp_path, out
):
    publish.dashboard_from_published(spark, str(three_months), str(out))
    mtimes_before = get_data_file_mtimes(out / "published")
    charts_df = publish.render_dashboard(
        spark, str(out / "published"), str(out / "dashboard")
    )
    assert_matches_sql_definition(
        charts_df, publish.dashboard_from_published, three_months
    )
    assert {"charts.parquet", "revenue_charts.parquet"} <= set(
        list_partition_dirs(out / "dashboard")
    )
    assert get_data_file_mtimes(out / "published") == mtimes_before

    partial_dir = shutil.copytree(
        out / "published",
        tmp_path / "partial",
        ignore=shutil.ignore_patterns("LTV_curves"),
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        publish.render_dashboard(spark, str(partial_dir), str(tmp_path / "never"))


def test_date_range_report_prunes_partitions_outside_compared_ranges(
    spark, three_months, out
):
    dataset = DataSet(spark, str(out))
    for table in (SESSIONS, PURCHASES):
        dataset.write(DataSet(spark, str(three_months)).read(table), table)
    # Corrupt an earlier date partition, so that the test fails if it is read.
    for part_file in out.glob("*/utc_date=2025-01-30/part-*"):
        part_file.write_bytes(b"not Parquet")
    day = date(2025, 2, 1)
    report_df = ranges.date_range_report(spark, str(out), first_day=day, last_day=day)
    metrics = [("active_players", 1.0, 2.0, 0.5), ("session_count", 1.0, 2.0, 0.5)]
    metrics += [("payers", 0.0, 0.0, None), ("revenue_eur", 0.0, 0.0, None)]
    assert_rows_equal(
        report_df,
        [(period, *metric) for period in ("2025-02-01", "all") for metric in metrics],
    )
    assert_rows_equal(
        analytics.dau(spark, str(out), first_day=day), [("2025-02-01", 1)]
    )


def test_dump_import_preserves_rows_and_supports_kpi_export(
    spark, three_months, tmp_path, out
):
    dump = DataSet(spark, str(tmp_path / "dump"), {"game_events": "events"})
    for table in WAREHOUSE_TABLES:
        dump.write(
            DataSet(spark, str(three_months)).read(table), table.as_uploaded(), "csv"
        )
    with pytest.raises(FileNotFoundError):
        dumps.import_database_dump(spark, dump.folder, str(out), table_names={})
    assert not out.exists()

    profile_df = dumps.import_database_dump(spark, dump.folder, str(out))
    assert profile_df.sparkSession is spark
    expected = [
        ("game_events", "event_type", "events", 3, 0, 1, 3),
        ("teams", "tier_level", "teams", 0, 0, 0, None),
    ]
    assert_rows_equal(
        profile_df.filter("column_name IN ('event_type', 'tier_level')"), expected
    )
    assert "utc_date=2025-01-30" in list_partition_dirs(out / "game_events.parquet")
    assert_matches_sql_definition(
        publish.export_kpis(spark, str(out)), publish.export_kpis, three_months
    )


@pytest.mark.parametrize("stop_at", [1, 2])
def test_erasure_resumes_after_crash_and_skips_unaffected_partitions(
    spark, tmp_path, out, stop_at
):
    raw_dir = write_data_set(
        tmp_path / "raw",
        players=[PLAYER],
        sessions=[
            session(1, "2025-01-01", "2025-01-01"),
            session(2, "2025-01-02", "2025-01-02", player_id=7),
            session(2, "2025-01-03", "2025-01-03"),
            session(3, "2025-01-03", "2025-01-03", player_id=None),
        ],
        game_events=[
            event(event_id, None, "2025-01-02")
            | {"session_id": 2, "player_id": player_id}
            for event_id, player_id in [(1, 1), (1, 1), (2, None), (3, 7)]
        ],
        experiment_assignments=[{"player_id": 1}, {"player_id": 7}],
    )
    dataset = DataSet(spark, str(out))
    with pytest.raises(FileNotFoundError, match="players"):
        erasure.erase_players(spark, str(out))
    with pytest.raises(ValueError, match="not stored by date"):
        erasure.erase_players(spark, raw_dir)
    for table in (PLAYERS, *erasure.PERSONAL_TABLES):
        dataset.write(DataSet(spark, raw_dir).read(table), table)
    unaffected_mtimes = get_data_file_mtimes(
        out / "sessions.parquet/utc_date=2025-01-01"
    )

    with crashing(PartitionedTable, "replace_partitions", on_call=stop_at):
        erasure.erase_players(spark, str(out))
    erasure.erase_players(spark, str(out))
    assert_rows_equal(dataset.read(SESSIONS).select("session_id"), [(1,), (3,)])
    assert_rows_equal(
        dataset.read(GAME_EVENTS).select("event_id", "session_id"),
        [(1, None), (1, None)],
    )
    assert_rows_equal(dataset.read(EXPERIMENT_ASSIGNMENTS).select("player_id"), [(1,)])
    assert (
        get_data_file_mtimes(out / "sessions.parquet/utc_date=2025-01-01")
        == unaffected_mtimes
    )

    mtimes_before = get_data_file_mtimes(out)
    assert (
        erasure.erase_players(spark, str(out))
        .filter("rows_before <> rows_after OR unlinked > 0")
        .isEmpty()
    )
    assert get_data_file_mtimes(out) == mtimes_before
