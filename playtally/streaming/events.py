"""Streaming jobs that maintain the event, match and player state tables from in-game events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when

from playtally.analytics.gameplay import currency_changes, pair_match_events
from playtally.functions.clock import SECONDS_PER_HOUR, add_seconds
from playtally.functions.columns import all_not_null
from playtally.operators.facts import best_rows
from playtally.sources.keyed import KeyedTable
from playtally.sources.landing import accepted_lines, parse_json_lines, rejected_lines
from playtally.sources.partitioned import UpsertTable
from playtally.sources.schema import GAME_EVENTS, LANDING_LINES, LONG, TEXT, TIME, Table
from playtally.sources.tables import open_source_and_target
from playtally.sources.tombstones import Tombstones
from playtally.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    format_batch_name,
    deduplicate_stream,
    read_stream,
    run_stream,
)

MATCHES = Table(
    "matches",
    {
        "player_id": LONG,
        "match_id": LONG,
        "status": TEXT,
        "started_at": TIME,
        "ended_at": TIME,
        "game_mode": TEXT,
        "match_outcome": TEXT,
    },
    primary_key=("player_id", "match_id"),
)

PLAYER_STATE = Table(
    "player_state",
    {
        "player_id": LONG,
        "event_count": LONG,
        "first_event_at": TIME,
        "last_event_at": TIME,
        "level": LONG,
        "soft_balance": LONG,
        "hard_balance": LONG,
    },
    primary_key=("player_id",),
)


def stream_ingest_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest uploaded JSON lines into the events table, partitioned by UTC date, and return that table.

    Events are deduplicated by keeping the lowest `line_id`, even if that line arrives last. Invalid lines are
    quarantined with their file name and status. The target may be a warehouse table, in which case events loaded from
    other sources are left unchanged and lines from erased accounts are rejected.
    """
    source, target = open_source_and_target(spark, data_dir, output_dir)
    upload_schema = GAME_EVENTS.as_uploaded()
    event_table = UpsertTable(target, GAME_EVENTS.extended(line_id=LONG))

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        lines = Tombstones(target).screen(lines)
        target.quarantine.save_batch(
            rejected_lines(lines), f"{upload_schema.name}_lines", batch_id
        )
        priority = -col("line_id")
        event_table.upsert(
            best_rows(accepted_lines(lines), "event_id", priority),
            format_batch_name(batch_id),
            priority,
        )

    run_stream(
        parse_json_lines(read_stream(source, LANDING_LINES, pace), upload_schema),
        process_batch,
        target,
        upload_schema.name,
        pace,
    )
    return event_table.read().select(*upload_schema.columns)


def stream_match_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    longest_match_sec: int = SECONDS_PER_HOUR,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update and return the matches table, with status `completed`, `abandoned` or `no_start`.

    An open match is written as abandoned immediately and updated when its end event arrives, so no timeout is needed.
    """
    source, target = open_source_and_target(spark, data_dir, output_dir)
    started_at = col("start.at")
    ended_at = col("end.at")
    status = (
        when(started_at.isNull(), "no_start")
        .when(
            ended_at.between(started_at, add_seconds(started_at, longest_match_sec)),
            "completed",
        )
        .otherwise("abandoned")
    )
    matches = pair_match_events(read_stream(source, GAME_EVENTS, pace)).select(
        "player_id",
        "match_id",
        status.alias("status"),
        started_at.alias("started_at"),
        ended_at.alias("ended_at"),
        "start.game_mode",
        "end.match_outcome",
    )
    match_table = KeyedTable(target, MATCHES)
    run_stream(matches, match_table.upsert, target, MATCHES.name, pace)
    return match_table.read()


def stream_player_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update and return each player's level, currency balances and first and last event times."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    events = (
        read_stream(source, GAME_EVENTS, pace)
        .filter(all_not_null("player_id", "event_time_utc"))
        .select("event_id", "player_id", "event_time_utc", "level", *currency_changes())
    )
    event_time = col("event_time_utc")
    level_sort_key = when(isnotnull("level"), struct(event_time, "event_id"))
    state_updates = deduplicate_stream(events, "event_id").withColumns(
        {
            "event_count": lit(1),
            "first_event_at": event_time,
            "last_event_at": event_time,
            "soft_balance": col("soft_change"),
            "hard_balance": col("hard_change"),
            "level_seen": level_sort_key,
        }
    )
    merge_aggs = {
        **{
            name: F.sum(name)
            for name in ("event_count", "soft_balance", "hard_balance")
        },
        "first_event_at": F.min("first_event_at"),
        "last_event_at": F.max("last_event_at"),
        "level": max_by("level", "level_seen"),
        "level_seen": F.max("level_seen"),
    }
    storage_schema = PLAYER_STATE.extended(
        level_seen=f"struct<at {TIME}, event_id {LONG}>"
    )
    player_table = KeyedTable(target, storage_schema, bucketed=True)
    run_stream(
        state_updates,
        partial(player_table.merge, combine=merge_aggs),
        target,
        PLAYER_STATE.name,
        pace,
    )
    return player_table.read().select(*PLAYER_STATE.columns)
