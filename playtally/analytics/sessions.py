"""Session metrics: concurrency, timing, duration and client version adoption."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    hour,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_date,
    weekday,
    when,
)

from playtally.analytics.gameplay import currency_changes
from playtally.functions.clock import SECONDS_PER_HOUR, day_start, zone_hours
from playtally.functions.columns import all_not_null, record, explode_records, total
from playtally.functions.money import cents_to_euros
from playtally.operators.facts import (
    latest_valid_sessions,
    is_event,
    played_seconds,
    deduplicate_events,
    deduplicate_purchases,
)
from playtally.operators.joins import lookup_join
from playtally.operators.running import exact_medians, with_preceding_aggregates
from playtally.sources.schema import DOUBLE, LONG, TEXT, TIME, Table
from playtally.sources.scratch import materialize

HOURS_PER_DAY, HOURS_PER_WEEK = 24, 168

_SESSION_TOTALS = (
    "event_count",
    "matches",
    "wins",
    "soft_change",
    "hard_change",
    "purchase_count",
)
SESSION_SUMMARY = Table(
    "session_summary",
    {
        "session_id": LONG,
        "player_id": LONG,
        "session_start_utc": TIME,
        "duration_sec": LONG,
        "session_number": LONG,
    },
    primary_key=("session_id",),
    time_column="session_start_utc",
).extended(
    **dict.fromkeys(_SESSION_TOTALS, LONG), revenue_eur=DOUBLE, last_event_type=TEXT
)


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Return the peak number of concurrent sessions per UTC day and the earliest timestamp at which it occurs.

    Sessions that span midnight are split by day, so each day's running count starts from zero.
    """
    start = col("session_start_utc")
    end = col("session_end_utc")
    last_day = to_date(end - expr("INTERVAL 1 MICROSECOND"))
    boundary_events = [
        record(instant=greatest(start, day_start("day")), change=1),
        record(instant=end, change=-1),
    ]
    deltas = (
        latest_valid_sessions(sessions)
        .filter(end > start)
        .select(start, end, explode(sequence(to_date(start), last_day)).alias("day"))
        .select("day", explode_records(boundary_events))
        .filter(to_date("instant") == col("day"))
        .groupBy("day", "instant")
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
    )
    concurrency = expr("before + change")
    return (
        with_preceding_aggregates(
            deltas, ["day"], ["instant"], sums={"before": col("change")}
        )
        .groupBy("day")
        .agg(
            F.max(concurrency).alias("peak_sessions"),
            min_by("instant", struct(-concurrency, "instant")).alias("peak_at"),
        )
    )


def season_summary(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Summarize each season's players, retention from the previous season, play time and in-session revenue."""
    sales = deduplicate_purchases(purchases, "session_id", "price_eur")
    spend = sales.groupBy("session_id").agg(F.sum("price_eur").alias("cents"))
    season_sessions = materialize(
        latest_valid_sessions(sessions)
        .filter(all_not_null("season_id"))
        .join(spend, "session_id", "left")
        .select("season_id", "player_id", played_seconds().alias("seconds"), "cents")
    )
    previous_season = lag("season_id").over(
        Window.partitionBy("player_id").orderBy("season_id")
    )
    totals = (
        season_sessions.groupBy("player_id", "season_id")
        .agg(
            count("*").alias("sessions"),
            F.sum("seconds").alias("seconds"),
            F.sum("cents").alias("cents"),
        )
        .withColumn("stayed", previous_season + 1 == col("season_id"))
        .groupBy("season_id")
        .agg(
            F.sum("sessions").alias("session_count"),
            count("*").alias("players"),
            count_if("stayed").alias("carried_over"),
            (total("seconds") / SECONDS_PER_HOUR).alias("play_hours"),
            cents_to_euros(F.sum("cents")).alias("revenue_eur"),
        )
    )
    return totals.join(
        exact_medians(season_sessions, ["season_id"], "seconds"), "season_id", "left"
    ).selectExpr(
        "season_id",
        "session_count",
        "players",
        "carried_over",
        "play_hours",
        "median AS median_sec",
        "revenue_eur",
    )


def local_hour_activity(sessions: DataFrame, players: DataFrame) -> DataFrame:
    """Count sessions and players by the player's local weekday and hour, and by entry point.

    Sessions are pre-aggregated by player and UTC hour of the week before the join. A UTC offset maps those hours
    one-to-one to local hours, so each pre-aggregated row is one distinct player in its local hour.
    """
    utc_hour = weekday(to_date("session_start_utc")) * HOURS_PER_DAY + hour(
        "session_start_utc"
    )
    utc_offsets = players.select(
        "player_id", zone_hours("time_zone").alias("zone")
    ).filter(all_not_null("zone"))
    local_hour = pmod(expr("utc_hour + zone"), HOURS_PER_WEEK)
    hourly_counts = (
        latest_valid_sessions(sessions)
        .groupBy("player_id", utc_hour.alias("utc_hour"), "entry_point")
        .count()
    )
    return (
        lookup_join(hourly_counts, utc_offsets, "player_id", skewed_like=sessions)
        .groupBy(
            (floor(local_hour / HOURS_PER_DAY) + 1).cast("int").alias("local_weekday"),
            (local_hour % HOURS_PER_DAY).alias("local_hour"),
            "entry_point",
        )
        .agg(F.sum("count").alias("session_count"), count("*").alias("players"))
    )


def client_version_adoption(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, players, session share and unclosed sessions per day, platform and client version."""
    session_share = col("session_count") / F.sum("session_count").over(
        Window.partitionBy("day", "platform")
    )
    return (
        latest_valid_sessions(sessions)
        .groupBy(
            to_date("session_start_utc").alias("day"), "platform", "client_version"
        )
        .agg(
            count("*").alias("session_count"),
            count_distinct("player_id").alias("players"),
            count_if(isnull("session_end_utc")).alias("unclosed"),
        )
        .withColumn("session_share", session_share)
        .select(
            "day",
            "platform",
            "client_version",
            "session_count",
            "players",
            "session_share",
            "unclosed",
        )
    )


def summarize_sessions(
    sessions: DataFrame, events: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Build the `SESSION_SUMMARY` table, attributing events and purchases to sessions by `session_id`."""
    order_cols = ["session_start_utc", "session_id"]
    latest_sessions = materialize(
        latest_valid_sessions(sessions).select("player_id", "duration_sec", *order_cols)
    )
    numbered = with_preceding_aggregates(
        latest_sessions, ["player_id"], order_cols, sums={"earlier": lit(1)}
    )

    ended_match = when(is_event("match_end"), col("match_id")).alias("ended_match")
    event_sort_key = when(
        isnotnull("event_time_utc"), struct("event_time_utc", "event_id", "event_type")
    ).alias("last")
    event_cols = (
        "session_id",
        ended_match,
        expr("match_outcome = 'win' AS won"),
        event_sort_key,
        *currency_changes(),
    )
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("event_count", "soft_change", "hard_change")
    ]
    event_stats = (
        deduplicate_events(events.filter(all_not_null("session_id")), *event_cols)
        .withColumn("event_count", lit(1))
        .groupBy("session_id", "ended_match")
        .agg(*sum_aggs, F.max("last").alias("last"), bool_or("won").alias("won"))
        .groupBy("session_id")
        .agg(
            *sum_aggs,
            F.max("last")["event_type"].alias("last_event_type"),
            count("ended_match").alias("matches"),
            count_if(col("won") & isnotnull("ended_match")).alias("wins"),
        )
    )
    sales_by_session = deduplicate_purchases(
        purchases.filter(all_not_null("session_id")), "session_id", "price_eur"
    ).groupBy("session_id")
    spend = sales_by_session.agg(
        count("*").alias("purchase_count"), F.sum("price_eur").alias("cents")
    )
    joined = (
        numbered.join(event_stats, "session_id", "left")
        .join(spend, "session_id", "left")
        .fillna(0, _SESSION_TOTALS)
    )
    derived_cols = {
        "session_number": col("earlier") + 1,
        "revenue_eur": cents_to_euros("cents"),
    }
    return joined.withColumns(derived_cols).select(*SESSION_SUMMARY.columns)
