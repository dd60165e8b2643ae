"""Build an ordered activity timeline for each player, bucketed for single-player lookups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit

from playtally.functions.columns import all_not_null, record, explode_records
from playtally.operators.facts import latest_session_uploads
from playtally.operators.frames import union_by_name
from playtally.operators.running import with_preceding_aggregates
from playtally.sources import files
from playtally.sources.buckets import Buckets
from playtally.sources.schema import (
    EXPERIMENT_ASSIGNMENTS,
    GAME_EVENTS,
    LONG,
    PLAYERS,
    PURCHASES,
    SESSIONS,
    TEAM_MEMBERSHIPS,
    TEXT,
    TIME,
    Table,
)
from playtally.sources.scratch import temporary_table
from playtally.sources.tables import (
    DataSet,
    conform_to_schema,
    read_partitions,
    open_source_and_target,
)

TIMELINE = Table(
    "player_timeline",
    {
        "player_id": LONG,
        "position": LONG,
        "at_utc": TIME,
        "kind": TEXT,
        "source_id": LONG,
        "detail": TEXT,
    },
    primary_key=("player_id", "position"),
)
# Tie-break order for entries with the same timestamp.
ENTRY_KINDS = (
    "created",
    "assigned",
    "team_join",
    "session_start",
    "event",
    "purchase",
    "session_end",
    "team_leave",
)
_BUCKET_MARKER = "_buckets"


def player_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored timelines of all players, and return them.

    `position` numbers a player's entries from 1, ordered by time, kind, `source_id` and `detail`. Sessions use their
    latest upload, and other rows are deduplicated. Entries missing a player or timestamp are dropped. Skewed keys
    such as shared accounts keep their full timeline, which is numbered and written across multiple tasks.
    """
    source, target = open_source_and_target(spark, data_dir, output_dir)
    location = target.location(TIMELINE.name)
    buckets = Buckets.sized_for(spark, ["player_id"])
    with temporary_table(_entries(source)) as entries:
        sort_columns = ["at_utc", "kind", "source_id", "detail"]
        numbered_df = with_preceding_aggregates(
            entries, ["player_id"], sort_columns, sums={"earlier": lit(1)}
        )
        timeline_df = numbered_df.withColumns(
            {
                "position": col("earlier") + 1,
                "kind": get(lit(list(ENTRY_KINDS)), "kind"),
            }
        )
        buckets.write(
            conform_to_schema(timeline_df, TIMELINE), location, order=["position"]
        )
    files.write_text_file_atomic(
        spark, f"{location}/{_BUCKET_MARKER}", str(buckets.count)
    )
    return target.read(TIMELINE)


def player_history(
    spark: SparkSession,
    timeline_dir: str,
    *,
    player_id: int,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Read one player's entries from the `player_timeline` output, within the UTC range [`since`, `until`).

    Only the player's bucket is listed, and its files are sorted so that Parquet can skip other players' rows.
    """
    location = DataSet(spark, timeline_dir).location(TIMELINE.name)
    if not (
        bucket_count := files.read_text_file(spark, f"{location}/{_BUCKET_MARKER}")
    ):
        raise FileNotFoundError(f"No complete {TIMELINE.name} in {timeline_dir}")
    player_key_df = spark.range(1).select(lit(player_id).cast(LONG).alias("player_id"))
    entries = read_partitions(
        spark,
        location,
        Buckets(["player_id"], int(bucket_count)).folders_of(player_key_df),
        TIMELINE,
    )
    if since:
        entries = entries.filter(col("at_utc") >= lit(since.isoformat()).cast(TIME))
    if until:
        entries = entries.filter(col("at_utc") < lit(until.isoformat()).cast(TIME))
    return entries.filter(col("player_id") == player_id)


def _entries(source: DataSet) -> DataFrame:
    """Return the timeline entries of all players, with `kind` encoded as an index into `ENTRY_KINDS`."""
    players, assignments, memberships, sessions, events, purchases = map(
        source.read,
        (
            PLAYERS,
            EXPERIMENT_ASSIGNMENTS,
            TEAM_MEMBERSHIPS,
            SESSIONS,
            GAME_EVENTS,
            PURCHASES,
        ),
    )
    session_time_columns = {
        "session_start": "session_start_utc",
        "session_end": "session_end_utc",
    }
    # These rows are identified by their own id, so they can be deduplicated after the wide columns are dropped.
    keyed_entries = [
        _to_timeline_entries(
            players, "player_id", "acquisition_channel", created="created_at_utc"
        ),
        _to_timeline_entries(
            memberships,
            "membership_id",
            "team_id",
            team_join="joined_at_utc",
            team_leave="left_at_utc",
        ),
        _to_timeline_entries(events, "event_id", "event_type", event="event_time_utc"),
        _to_timeline_entries(
            purchases, "purchase_id", "product_id", purchase="purchase_time_utc"
        ),
    ]
    label_expr = "experiment_name || ':' || variant"
    assignment_entries = _to_timeline_entries(
        assignments.distinct(), "NULL", label_expr, assigned="assigned_at_utc"
    )
    session_entries = _to_timeline_entries(
        latest_session_uploads(sessions),
        "session_id",
        "entry_point",
        **session_time_columns,
    )
    return union_by_name(
        [union_by_name(keyed_entries).distinct(), assignment_entries, session_entries]
    )


def _to_timeline_entries(
    rows: DataFrame, source_id: str, detail: str, **time_columns: str
) -> DataFrame:
    exploded_times = explode_records(
        record(at_utc=col(column), kind=ENTRY_KINDS.index(kind))
        for kind, column in time_columns.items()
    )
    attribute_columns = expr(source_id).cast(LONG).alias("source_id"), expr(
        detail
    ).cast(TEXT).alias("detail")
    return rows.select("player_id", exploded_times, *attribute_columns).filter(
        all_not_null("player_id", "at_utc")
    )
