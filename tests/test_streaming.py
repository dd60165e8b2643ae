"""Streaming jobs produce the same tables regardless of arrival order, micro-batch boundaries and restarts."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from playtally.analytics.queries import play_bursts
from playtally.sources.keyed import KeyedTable
from playtally.sources.schema import GAME_EVENTS, LANDING_LINES, PURCHASES, SESSIONS
from playtally.sources.tables import DataSet
from playtally.streaming.audience import (
    ACTIVE_USERS,
    stream_ab_retention,
    stream_active_users,
)
from playtally.streaming.bursts import stream_play_bursts
from playtally.streaming.events import (
    stream_ingest_events,
    stream_match_pairs,
    stream_player_state,
)
from playtally.streaming.revenue import stream_hourly_revenue
from playtally.streaming.runner import ROCKSDB_STATE_STORE_CONF, TriggerConfig
from tests.support import (
    append_parquet_file,
    assert_matches_sql_definition,
    assert_rows_equal,
    parse_timestamp,
    get_data_file_mtimes,
    make_df,
    run_sql,
    write_data_set,
)

STREAMS = [
    (stream_active_users, SESSIONS),
    (stream_ab_retention, SESSIONS),
    (stream_hourly_revenue, PURCHASES),
    (stream_ingest_events, LANDING_LINES),
    (stream_match_pairs, GAME_EVENTS),
    (stream_player_state, GAME_EVENTS),
    (stream_play_bursts, GAME_EVENTS),
]
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def test_late_event_merges_two_bursts_across_midnight(spark, tmp_path):
    def make_event(event_id, event_time):
        return {
            "event_id": event_id,
            "player_id": 1,
            "session_id": 5,
            "event_time_utc": event_time,
        }

    events = [
        make_event(1, "2025-01-01 23:40"),
        make_event(2, "2025-01-02 00:40"),
        make_event(3, "2025-01-02 01:10:00.000001"),
    ]
    data_dir = write_data_set(tmp_path / "in", game_events=events)
    out = str(tmp_path / "out")
    assert stream_play_bursts(spark, data_dir, out).count() == 3
    append_parquet_file(
        tmp_path / "in", GAME_EVENTS, [make_event(4, "2025-01-02 00:10")]
    )
    isolated_ts = parse_timestamp("2025-01-02 01:10:00.000001")
    expected = [
        (
            1,
            parse_timestamp("2025-01-01 23:40"),
            parse_timestamp("2025-01-02 00:40"),
            3,
            1,
        ),
        (1, isolated_ts, isolated_ts, 1, 1),
    ]
    assert_rows_equal(stream_play_bursts(spark, data_dir, out), expected)


def test_long_running_burst_counts_distinct_sessions_across_batches(spark, tmp_path):
    events = [
        {
            "event_id": event_id,
            "player_id": 1,
            "session_id": event_id // 7 if event_id % 5 else 0,
            "event_time_utc": parse_timestamp("2025-01-01")
            + timedelta(minutes=10 * event_id + 600 * (event_id >= 390)),
        }
        for event_id in range(400)
    ]
    for batch in (
        events[:150:2],
        events[140:300],
        events[395:] + events[31:150:2],
        events[300:395],
    ):
        append_parquet_file(tmp_path / "in", GAME_EVENTS, batch)
        streamed_df = stream_play_bursts(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        assert_rows_equal(
            streamed_df, play_bursts(spark, str(tmp_path / "in")).collect()
        )


def test_late_session_shifts_first_active_day_and_corrects_retention(spark, tmp_path):
    def make_sessions(*days):
        return [
            {
                "session_id": day,
                "player_id": 1,
                "session_start_utc": f"2025-01-{day:02}",
            }
            for day in days
        ]

    assignments = [{"experiment_name": "exp", "player_id": 1, "variant": "A"}]
    data_dir = write_data_set(
        tmp_path / "in",
        sessions=make_sessions(8, 9),
        experiment_assignments=assignments,
    )
    assert_rows_equal(
        stream_ab_retention(spark, data_dir, str(tmp_path / "out")),
        [("exp", "A", 1, 1, 0, 0, 1.0, 0.0, 0.0)],
    )
    append_parquet_file(tmp_path / "in", SESSIONS, make_sessions(1))
    assert_rows_equal(
        stream_ab_retention(spark, data_dir, str(tmp_path / "out")),
        [("exp", "A", 1, 0, 1, 0, 0.0, 1.0, 0.0)],
    )


def test_late_purchases_are_written_to_side_output_once(spark, awkward_dir, tmp_path):
    stream_hourly_revenue(spark, awkward_dir, str(tmp_path))
    late_purchases_sql = """
        SELECT DISTINCT purchase_id FROM purchases
        WHERE received_at > purchase_time_utc + INTERVAL 24 HOUR AND price_eur IS NOT NULL
    """
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/late_purchases.parquet").select("purchase_id"),
        run_sql(awkward_dir, late_purchases_sql),
    )
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_STORE_CONF)


def test_rejected_event_lines_are_quarantined_with_source_metadata(spark, tmp_path):
    # Synthetic invalid uploads.
    texts = ['{"event_id": 1', '{"event_id": 2}']
    lines = [
        {"line_id": n, "feed": "game_events", "file_name": "a.jsonl", "line_text": text}
        for n, text in enumerate(texts)
    ]
    assert stream_ingest_events(
        spark,
        write_data_set(tmp_path / "in", landing_lines=lines),
        str(tmp_path / "out"),
    ).isEmpty()
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/out/quarantine/game_events_lines.parquet"
    ).drop("batch")
    assert_rows_equal(
        quarantined_df,
        [
            (0, "a.jsonl", texts[0], "malformed"),
            (1, "a.jsonl", texts[1], "missing_required"),
        ],
    )


def test_new_events_do_not_rewrite_existing_partition_files(spark, tmp_path):
    def ingest_and_get_mtimes(event_id):
        event = {
            "event_id": event_id,
            "player_id": 1,
            "event_time_utc": "2025-01-01T00:00:00Z",
            "event_type": "x",
        }
        line = {
            "line_id": event_id,
            "feed": "game_events",
            "file_name": "a.jsonl",
            "line_text": json.dumps(event),
        }
        append_parquet_file(tmp_path / "in", LANDING_LINES, [line])
        assert (
            stream_ingest_events(
                spark, str(tmp_path / "in"), str(tmp_path / "out")
            ).count()
            == event_id
        )
        return get_data_file_mtimes(tmp_path / "out/game_events.parquet").items()

    assert ingest_and_get_mtimes(1) < ingest_and_get_mtimes(2)


def test_stream_rejects_existing_table_without_checkpoint(spark, awkward_dir, tmp_path):
    KeyedTable(DataSet(spark, str(tmp_path)), ACTIVE_USERS).upsert(
        make_df(spark, ACTIVE_USERS, []), 0
    )
    with pytest.raises(ValueError, match="checkpoint"):
        stream_active_users(spark, awkward_dir, str(tmp_path))


def test_date_partitioned_table_can_be_streamed(spark, awkward_dir, tmp_path):
    DataSet(spark, str(tmp_path)).write(
        DataSet(spark, awkward_dir).read(SESSIONS), SESSIONS
    )
    assert_matches_sql_definition(
        stream_active_users(spark, str(tmp_path)), stream_active_users, awkward_dir
    )


def test_running_stream_processes_new_files(spark, tmp_path):
    def append_session(player_id):
        append_parquet_file(
            tmp_path / "in",
            SESSIONS,
            [
                {
                    "session_id": 1,
                    "player_id": player_id,
                    "session_start_utc": "2025-01-01",
                }
            ],
        )

    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while active_users_table.next_batch() < count:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    active_users_table = KeyedTable(DataSet(spark, str(tmp_path / "out")), ACTIVE_USERS)
    append_session(player_id=1)
    with ThreadPoolExecutor() as pool:
        dirs = str(tmp_path / "in"), str(tmp_path / "out")
        future = pool.submit(
            stream_active_users, spark, *dirs, pace=TriggerConfig(every="1 second")
        )
        try:
            wait_for_batches(1)
            append_session(player_id=2)
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert {row.active_players for row in future.result().collect()} == {2}
