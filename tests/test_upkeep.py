"""Test load, append, merge, erasure and read jobs against a shared warehouse directory."""

import json
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playtally.plans import erasure, publish, timeline, upkeep, warehouse
from playtally.sources import files
from playtally.sources.keyed import KeyedTable
from playtally.sources.partitioned import OverwriteTable
from playtally.sources.schema import PLAYERS, TEAM_MEMBERSHIPS, WAREHOUSE_TABLES
from playtally.sources.tables import DataSet
from tests.support import (
    assert_matches_sql_definition,
    assert_rows_equal,
    parse_timestamp,
    crashing,
    make_df,
    write_data_set,
)
from tests.test_jobs import PLAYER, event, purchase, session

BOT_PLAYER_ID = 7_654_321
MEMBERSHIP = {
    "player_id": 1,
    "team_id": 1,
    "joined_at_utc": "2025-01-01T00:00:00",
    "is_leader": 0,
}


def line(line_id: int, text: str) -> dict:
    return {
        "line_id": line_id,
        "feed": "team_memberships",
        "file_name": "a",
        "line_text": text,
    }


EXISTING_ROWS = {
    "players": [PLAYER, PLAYER | {"player_id": BOT_PLAYER_ID}],
    "teams": [
        {
            "team_id": 1,
            "created_at_utc": "2025-01-01",
            "tier_level": 0,
            "max_members": 5,
        }
    ],
    "team_memberships": [
        MEMBERSHIP | {"membership_id": 1},
        *(
            MEMBERSHIP | {"membership_id": n, "player_id": BOT_PLAYER_ID}
            for n in (2, 3)
        ),
    ],
    "sessions": [
        session(1, "2025-04-01", "2025-04-01"),
        *[session(2, "2025-04-02", "2025-04-02", player_id=BOT_PLAYER_ID)] * 2,
    ],
    "game_events": [event(1, "2025-04-02", "2025-04-02") | {"session_id": 2}],
    "experiment_assignments": [
        {
            "experiment_name": "e",
            "player_id": player_id,
            "variant": variant,
            "assigned_at_utc": "2025-01-01",
        }
        for player_id, variant in [(1, "B"), (1, "A"), (BOT_PLAYER_ID, "A")]
    ],
}
NEW_ROWS = {
    "sessions": [
        session(2, "2025-04-02", "2025-05-01", player_id=BOT_PLAYER_ID, duration_sec=5),
        session(3, "2025-05-01", "2025-05-01"),
        session(3, "2025-05-02", "2025-05-02", player_id=BOT_PLAYER_ID),
    ],
    "game_events": [
        event(2, "2025-04-02", "2025-05-01"),
        event(3, "2025-05-01", "2025-05-01") | {"player_id": BOT_PLAYER_ID},
        event(4, None, "2025-05-02") | {"player_id": BOT_PLAYER_ID},
    ],
    "purchases": [
        purchase(1, "2025-05-01", "2025-05-01", 99) | {"player_id": BOT_PLAYER_ID}
    ],
    # Synthetic uploads: two memberships are reassigned to another player, and one JSON line is truncated.
    "landing_lines": [
        line(
            1, json.dumps(MEMBERSHIP | {"membership_id": 1, "player_id": BOT_PLAYER_ID})
        ),
        line(2, json.dumps(MEMBERSHIP | {"membership_id": 2})),
        line(3, f'{{"membership_id": 4, "player_id": {BOT_PLAYER_ID}, "te'),
    ],
    "account_reviews": [
        {"player_id": BOT_PLAYER_ID, "verdict": "bot"},
        {"player_id": 1, "verdict": "Bot"},
    ],
}
ALL_ROWS = {
    name: EXISTING_ROWS.get(name, []) + NEW_ROWS.get(name, [])
    for name in EXISTING_ROWS | NEW_ROWS
}


def collect_warehouse_tables(store: DataSet) -> dict[str, list]:
    return {
        table.name: sorted(store.read(table).collect(), key=repr)
        for table in WAREHOUSE_TABLES
    }


def find_files_containing_player(player_id: int, folder: Path) -> list[str]:
    def read_as_text(path: Path) -> str:
        return str(
            pq.ParquetFile(path).read().to_pylist()
            if path.suffix == ".parquet"
            else path.read_bytes()
        )

    return [
        str(path)
        for path in folder.rglob("*")
        if path.is_file() and str(player_id) in read_as_text(path)
    ]


def test_daily_maintenance_recovers_from_crashes_with_same_result(spark, tmp_path):
    data_dir = write_data_set(tmp_path / "in", **ALL_ROWS)
    output_dir = tmp_path / "out"
    for crash_point in [
        (upkeep, "table_delivery"),
        (files, "move_data_files"),
        (KeyedTable, "compact"),
    ]:
        with crashing(*crash_point):
            upkeep.maintain_warehouse(spark, data_dir, str(output_dir), daily=True)
    summary_df = upkeep.maintain_warehouse(spark, data_dir, str(output_dir), daily=True)
    assert_matches_sql_definition(summary_df, upkeep.maintain_warehouse, data_dir)
    assert find_files_containing_player(BOT_PLAYER_ID, output_dir) == []
    assert_rows_equal(
        publish.read_kpis(DataSet(spark, str(output_dir / "kpis")))["DAU_daily"],
        [("2025-04-01", 1)],
    )

    reloaded_df = upkeep.load_history(
        spark, data_dir, str(output_dir), before=date(2026, 1, 1)
    )
    assert {row.players for row in reloaded_df.collect()} == {
        0,
        1,
    } and find_files_containing_player(BOT_PLAYER_ID, output_dir) == []


def test_interrupted_overwrite_stays_readable_and_completes_before_erasure(
    spark, tmp_path
):
    store = DataSet(spark, str(tmp_path / "out"))
    upkeep.load_history(
        spark, write_data_set(tmp_path / "in", **EXISTING_ROWS), store.folder
    )
    with crashing(OverwriteTable, "_publish"):
        OverwriteTable(store, PLAYERS).replace(
            make_df(spark, PLAYERS, [PLAYER]), "stopped"
        )
    # Simulate the worst-case crash: the old files are deleted but the new ones are not yet published.
    shutil.rmtree(store.location(PLAYERS.name))
    assert_rows_equal(store.read(PLAYERS).select("player_id"), [(1,)])
    erasure.erase_players(spark, store.folder)
    assert_rows_equal(store.read(TEAM_MEMBERSHIPS).select("membership_id"), [(1,)])
    assert find_files_containing_player(BOT_PLAYER_ID, tmp_path / "out") == []


def test_player_history_reads_single_bucket(spark, sample_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        timeline.player_history(spark, str(tmp_path), player_id=1000)
    timeline_rows = (
        timeline.player_timeline(spark, sample_dir, str(tmp_path))
        .filter("player_id = 1000")
        .collect()
    )
    since = parse_timestamp("2025-03-09 02:30")
    until = max(row.at_utc for row in timeline_rows)
    history_df = timeline.player_history(
        spark, str(tmp_path), player_id=1000, since=since, until=until
    )
    assert_rows_equal(
        history_df, [row for row in timeline_rows if since <= row.at_utc < until]
    )
    assert (
        len({Path(file_path).parent for file_path in history_df.inputFiles()})
        == 1
        < len(list(tmp_path.glob("*/bucket=*")))
    )
