"""Sessionize events into bursts of continuous play, using event times rather than client session ids.

Events are bucketed into time slots as long as the inactivity gap that ends a burst, so a player's events within
one slot always belong to the same burst. Only the slots are sorted, and a player has at most 48 slots per day
regardless of event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, count_distinct, lit, when

from playtally.functions.clock import MICROS_PER_SECOND, add_seconds, to_micros
from playtally.functions.columns import all_not_null, total
from playtally.operators.joins import lookup_join
from playtally.sources.scratch import materialize

BURST_GAP_SEC = 30 * 60


def select_burst_events(events: DataFrame) -> DataFrame:
    """Select the columns needed for sessionization from events with a player and a timestamp. Duplicates are kept."""
    valid_events = events.filter(all_not_null("player_id", "event_time_utc"))
    return valid_events.select("event_id", "player_id", "session_id", "event_time_utc")


def time_slot_index(timestamp_col: str) -> Column:
    """Return the index of the time slot that contains the timestamp."""
    return call_function(
        "div", to_micros(timestamp_col), lit(BURST_GAP_SEC * MICROS_PER_SECOND)
    )


def aggregate_play_slots(distinct_events: DataFrame) -> DataFrame:
    """Return the first and last event time and the event count per player, `slot` and session."""
    return distinct_events.groupBy(
        "player_id", time_slot_index("event_time_utc").alias("slot"), "session_id"
    ).agg(
        F.min("event_time_utc").alias("first_at"),
        F.max("event_time_utc").alias("last_at"),
        count("*").alias("event_count"),
    )


def merge_slots_into_bursts(slots: DataFrame) -> DataFrame:
    """Merge the output of `aggregate_play_slots` into bursts. A slot may have multiple rows.

    A row may also represent a longer interval of continuous play that starts in its slot. The optional
    `unlisted_sessions` column is then added to the session count.
    """
    player_window = Window.partitionBy("player_id").orderBy("slot")
    previous_end = F.max("last_at").over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = previous_end.isNull() | (
        col("first_at") > add_seconds(previous_end, BURST_GAP_SEC)
    )
    slot_to_burst = (
        slots.groupBy("player_id", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("opening", when(is_burst_start, col("first_at")))
        .select(
            "player_id",
            "slot",
            F.max("opening").over(player_window).alias("burst_start"),
        )
    )
    unlisted_count = (
        total("unlisted_sessions") if "unlisted_sessions" in slots.columns else 0
    )
    return (
        lookup_join(slots, slot_to_burst, ["player_id", "slot"])
        .groupBy("player_id", "burst_start")
        .agg(
            F.max("last_at").alias("burst_end"),
            F.sum("event_count").alias("event_count"),
            (count_distinct("session_id") + unlisted_count).alias("session_count"),
        )
    )


def play_bursts(events: DataFrame) -> DataFrame:
    """Return one row per burst: a sequence of a player's events with gaps of at most 30 minutes."""
    return merge_slots_into_bursts(
        materialize(aggregate_play_slots(select_burst_events(events).distinct()))
    )
