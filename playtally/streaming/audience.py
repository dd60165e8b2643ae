"""Streaming active user and retention metrics computed from sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    col,
    collect_set,
    inline,
    lit,
)

from playtally.analytics.retention import (
    active_column,
    distinct_enrolments,
    with_retention_rates,
)
from playtally.functions.periods import enclosing_periods
from playtally.game import RETENTION_HORIZONS
from playtally.operators.facts import player_activity
from playtally.operators.joins import sift
from playtally.sources.buckets import Buckets
from playtally.sources.keyed import KeyedTable
from playtally.sources.progress import LAYOUT
from playtally.sources.schema import EXPERIMENT_ASSIGNMENTS, LONG, SESSIONS, TEXT, Table
from playtally.sources.tables import (
    conform_to_schema,
    read_partitions,
    open_source_and_target,
)
from playtally.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    read_stream,
    run_stream,
)

ACTIVE_USERS = Table(
    "active_users",
    {"grain": TEXT, "period": TEXT, "active_players": LONG},
    ("grain", "period"),
)

_COUNTERS = dict.fromkeys(("players", *map(active_column, RETENTION_HORIZONS)), LONG)
PLAYER_RETURNS = Table(
    "player_returns", {"player_id": LONG, **_COUNTERS}, ("player_id",)
)
ENROLMENTS = Table(
    "enrolments", {"experiment_name": TEXT, "variant": TEXT, "player_id": LONG}
)
VARIANT_RETENTION = Table(
    "variant_retention",
    {"experiment_name": TEXT, "variant": TEXT, **_COUNTERS},
    ("experiment_name", "variant"),
)


def stream_active_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Incrementally update exact daily, weekly and monthly active player counts, and return the stored metrics."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    player_periods = player_activity(read_stream(source, SESSIONS, pace)).select(
        "player_id", inline(enclosing_periods("day"))
    )
    increments = deduplicate_stream(player_periods, *player_periods.columns).withColumn(
        "active_players", lit(1)
    )
    metrics_table = KeyedTable(target, ACTIVE_USERS)
    run_stream(increments, metrics_table.add, target, ACTIVE_USERS.name, pace)
    return metrics_table.read()


def stream_ab_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Incrementally update D1, D7 and D30 player retention per variant, and return the stored metrics.

    The streaming state holds each player's set of active days, because a late session can shift their first day and
    therefore every horizon. Each micro-batch applies a delta (new minus old values) for the changed players and
    reads only their buckets. Totals are fully recomputed only when a run detects that the assignments have changed.
    """
    source, target = open_source_and_target(spark, data_dir, output_dir)
    player_table = KeyedTable(target, PLAYER_RETURNS, bucketed=True)
    metrics_table = KeyedTable(target, VARIANT_RETENTION)
    fingerprint = source.stamp(EXPERIMENT_ASSIGNMENTS.name)
    tracker = target.ledger(VARIANT_RETENTION.name, LAYOUT)
    enrolments_path = target.location(VARIANT_RETENTION.name, ENROLMENTS.name)

    retention_flags = (
        array_contains("days", array_min("days") + horizon)
        .cast(LONG)
        .alias(active_column(horizon))
        for horizon in RETENTION_HORIZONS
    )
    player_retention = (
        player_activity(read_stream(source, SESSIONS, pace))
        .groupBy("player_id")
        .agg(collect_set("day").alias("days"))
        .select("player_id", lit(1).alias("players"), *retention_flags)
    )

    def apply_deltas(batch_df: DataFrame, batch_id: int, buckets: Buckets) -> None:
        pruned_dfs = player_table.read(near=batch_df), read_partitions(
            spark, enrolments_path, buckets.folders_of(batch_df), ENROLMENTS
        )
        (stored_df, _), (enrolments_df, _) = (
            sift(df, batch_df, "player_id") for df in pruned_dfs
        )
        retractions = stored_df.join(batch_df, "player_id", "left_semi").withColumns(
            {name: -col(name) for name in _COUNTERS}
        )
        metrics_table.add(
            batch_df.unionByName(retractions).join(enrolments_df, "player_id"), batch_id
        )
        player_table.upsert(batch_df, batch_id)

    def recompute_totals(batch_df: DataFrame, batch_id: int) -> None:
        player_table.upsert(batch_df, batch_id)
        if batch_id < metrics_table.next_batch():
            return
        buckets = Buckets.sized_for(spark, ["player_id"])
        tracker.record("counted", {})
        buckets.write(
            conform_to_schema(
                distinct_enrolments(source.read(EXPERIMENT_ASSIGNMENTS)), ENROLMENTS
            ),
            enrolments_path,
        )
        enrolled_df = player_table.read().join(
            read_partitions(spark, enrolments_path, "", ENROLMENTS), "player_id"
        )
        totals = (F.sum(name).alias(name) for name in _COUNTERS)
        metrics_table.upsert(
            enrolled_df.groupBy(*VARIANT_RETENTION.primary_key).agg(*totals), batch_id
        )
        tracker.record(
            "counted", {"assignments": fingerprint, "buckets": buckets.count}
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_recompute = tracker.details_of("counted")
        if last_recompute and last_recompute["assignments"] == fingerprint:
            apply_deltas(
                batch_df, batch_id, Buckets(["player_id"], last_recompute["buckets"])
            )
        else:
            recompute_totals(batch_df, batch_id)

    run_stream(player_retention, process_batch, target, VARIANT_RETENTION.name, pace)
    return with_retention_rates(metrics_table.read(), "players")
