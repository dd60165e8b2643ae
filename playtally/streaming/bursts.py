"""Streaming sessionization of events into play bursts, where a late event may extend one burst or merge two."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from playtally.analytics.bursts import (
    BURST_GAP_SEC,
    select_burst_events,
    merge_slots_into_bursts,
    aggregate_play_slots,
    time_slot_index,
)
from playtally.functions.clock import add_seconds
from playtally.operators.frames import union_by_name
from playtally.operators.joins import lookup_join
from playtally.sources.partitioned import BATCH_COLUMN, UpsertTable
from playtally.sources.progress import LAYOUT
from playtally.sources.schema import GAME_EVENTS, LONG, TEXT, TIME, Table
from playtally.sources.scratch import temporary_table
from playtally.sources.tables import DATE_COLUMN, open_source_and_target
from playtally.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    format_batch_name,
    deduplicate_stream,
    read_stream,
    run_stream,
)

PLAY_SLOTS = Table(
    "play_slots",
    {
        "player_id": LONG,
        "slot": LONG,
        "session_id": LONG,
        "first_at": TIME,
        "last_at": TIME,
        "event_count": LONG,
    },
    time_column="first_at",
)

# Partitioned by end date, so the bursts that a new event can affect are in the most recent partitions.
PLAY_BURSTS = Table(
    "play_bursts",
    {
        "player_id": LONG,
        "burst_start": TIME,
        "burst_end": TIME,
        "event_count": LONG,
        "session_count": LONG,
    },
    primary_key=("player_id", "burst_start"),
    time_column="burst_end",
)


def stream_play_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Incrementally update each player's bursts (periods of continuous play), and return the stored table.

    Events are aggregated into half-hour slots as they arrive. For each player in a micro-batch, the bursts within
    the inactivity gap of their new events are then recomputed, reading slots for only the affected dates. A burst
    that was already in progress resumes from its stored totals, which avoids reprocessing the full history of an
    account that is continuously active.
    """
    source, target = open_source_and_target(spark, data_dir, output_dir)
    slot_table = UpsertTable(target, PLAY_SLOTS.extended(batch=TEXT))
    burst_table = UpsertTable(target, PLAY_BURSTS)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        batch_name = format_batch_name(batch_id)
        if burst_table.begin(batch_name) and not events.isEmpty():
            if slot_table.begin(batch_name):
                slot_table.append(
                    aggregate_play_slots(events).withColumn(
                        BATCH_COLUMN, lit(batch_name)
                    ),
                    batch_name,
                )
            _recompute_bursts(events, slot_table, burst_table, batch_name)

    events = deduplicate_stream(
        select_burst_events(read_stream(source, GAME_EVENTS, pace)), "event_id"
    )
    run_stream(events, process_batch, target, PLAY_BURSTS.name, pace)
    return burst_table.read().drop(DATE_COLUMN)


def _recompute_bursts(
    events: DataFrame, slot_table: UpsertTable, burst_table: UpsertTable, batch: str
) -> None:
    """Recompute and replace the stored bursts affected by `events`. `slot_table` must already include this batch."""
    time_bounds = F.min("event_time_utc").alias("since"), F.max("event_time_utc").alias(
        "until"
    )
    event_ranges = events.groupBy("player_id").agg(*time_bounds)
    days = _collect_dates_between(
        event_ranges,
        add_seconds("since", -BURST_GAP_SEC),
        add_seconds("until", BURST_GAP_SEC),
    )
    is_recent = col(DATE_COLUMN) >= to_date(lit(days[0]))
    start_index = _EarliestStartIndex(burst_table)
    candidates = start_index.bursts_on(days)
    affected_players, affected_bursts = _find_affected_bursts(event_ranges, candidates)

    within_head = isnotnull("head") & expr(
        "first_at BETWEEN head.burst_start AND head.burst_end"
    )
    counted_in_head = within_head & (col(BATCH_COLUMN) != batch)
    with ExitStack() as stack:
        players = stack.enter_context(temporary_table(affected_players))
        candidate_slots = slot_table.read(
            _collect_dates_between(
                players, coalesce("head.burst_start", "since"), col("until")
            )
        )
        recent_slots = lookup_join(
            candidate_slots.filter(is_recent), players, "player_id", skewed_like=events
        )
        slots_to_merge = (
            recent_slots.filter("first_at BETWEEN since AND until")
            .filter(~counted_in_head)
            .select(*PLAY_SLOTS.columns)
        )
        open_slots = stack.enter_context(temporary_table(slots_to_merge))

        # Session IDs increase over time, so this lower bound lets the shared-session lookup skip older files.
        may_be_shared = (
            col("session_id") >= open_slots.agg(F.min("session_id")).first()[0]
        )
        shared_slots = lookup_join(
            candidate_slots.filter(may_be_shared),
            players,
            "player_id",
            skewed_like=events,
        )
        head_slots = shared_slots.filter(counted_in_head)

        merged = merge_slots_into_bursts(
            union_by_name(
                [open_slots, _head_bursts_to_slots(players, head_slots, open_slots)]
            )
        )
        new_bursts = stack.enter_context(temporary_table(merged))
        start_index.update(days, union_by_name([candidates, new_bursts]))
        changes = [
            new_bursts.withColumn("removed", lit(False)),
            affected_bursts.withColumn("removed", lit(True)),
        ]
        burst_table.commit(union_by_name(changes), batch)


class _EarliestStartIndex:
    """Maps each end-date partition to a lower bound on the start dates of its bursts.

    Used for partition pruning: a late event only requires reading a later partition if a burst in it may have started
    early enough to overlap. If the index is missing, all partitions are read.
    """

    def __init__(self, burst_table: UpsertTable) -> None:
        self._bursts = burst_table
        self._ledger = burst_table.data_set.ledger(PLAY_BURSTS.name, LAYOUT)
        self._by_end = self._ledger.details_of("earliest_starts")

    def bursts_on(self, days: list[str]) -> DataFrame:
        """Read every partition that may contain a burst overlapping any of `days`."""
        return self._bursts.read(
            None if self._by_end is None else self._dates_reaching(days)
        )

    def update(self, days: list[str], bursts: DataFrame) -> None:
        """Update the index from the union of `bursts_on(days)` and the new bursts. Call before committing them."""
        end_date, start_date = (
            to_date(name).cast("string") for name in ("burst_end", "burst_start")
        )
        scanned_dates = self._dates_reaching(days)
        earliest_starts = {
            end: start
            for end, start in (self._by_end or {}).items()
            if end not in scanned_dates
        }
        for end, start in bursts.groupBy(end_date).agg(F.min(start_date)).collect():
            earliest_starts[end] = min(start, earliest_starts.get(end, start))
        self._ledger.record("earliest_starts", earliest_starts)

    def _dates_reaching(self, days: list[str]) -> list[str]:
        return [
            end
            for end, start in (self._by_end or {}).items()
            if any(start <= day <= end for day in days)
        ]


def _find_affected_bursts(
    event_ranges: DataFrame, stored_bursts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the players with new events, and their stored bursts that may change.

    Each player row has `since` (the time of their earliest new event), `head` (the burst in progress at that time, if
    any) and `until` (the end of the affected time range).
    """
    ends_in_range = add_seconds("burst_end", BURST_GAP_SEC) >= col("since")
    starts_in_range = add_seconds("burst_start", -BURST_GAP_SEC) <= col("until")
    affected = stored_bursts.join(event_ranges, "player_id").filter(
        ends_in_range & starts_in_range
    )
    head = when(col("burst_start") < col("since"), struct(*PLAY_BURSTS.columns))
    bounds = affected.groupBy("player_id").agg(
        F.max(head).alias("head"), F.max("burst_end").alias("last_end")
    )
    return (
        event_ranges.join(bounds, "player_id", "left").withColumn(
            "until", greatest("until", "last_end")
        ),
        affected,
    )


def _collect_dates_between(
    players: DataFrame, first: Column, last: Column
) -> list[str]:
    days = explode(sequence(to_date(first), to_date(last)))
    return sorted(
        day.isoformat() for (day,) in players.select(days).distinct().collect()
    )


def _head_bursts_to_slots(
    players: DataFrame, head_slots: DataFrame, open_slots: DataFrame
) -> DataFrame:
    """Convert each head burst to one long slot, listing session IDs only for sessions that are also in `open_slots`."""
    totals = players.filter("head IS NOT NULL").selectExpr(
        "player_id",
        "head",
        "head.event_count",
        "head.session_count AS unlisted_sessions",
    )
    session_key = ["player_id", "session_id"]
    shared_sessions = (
        head_slots.select(*session_key, "head")
        .distinct()
        .join(open_slots.select(*session_key).distinct(), session_key, "left_semi")
        .withColumn("unlisted_sessions", lit(-1))
    )
    slots = union_by_name([totals, shared_sessions]).selectExpr(
        "*", "head.burst_start AS first_at", "head.burst_end AS last_at"
    )
    return slots.withColumn("slot", time_slot_index("first_at")).drop("head")
