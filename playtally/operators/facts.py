"""Canonical views of raw telemetry, which contains duplicates, re-uploads and incomplete rows.

Deduplication uses aggregations rather than window functions: Spark aggregates partially before the shuffle, so
even a heavily duplicated row causes no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    lower,
    max_by,
    to_date,
    when,
)

from playtally.functions.clock import min_timestamp, to_micros
from playtally.functions.columns import all_not_null
from playtally.functions.money import cents


def best_rows(rows: DataFrame, key: str, precedence: Column) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `precedence`. Unused columns are pruned from the scan."""
    agg_exprs = (
        max_by(name, "_precedence").alias(name) for name in rows.columns if name != key
    )
    return rows.withColumn("_precedence", precedence).groupBy(key).agg(*agg_exprs)


def upload_order() -> Column:
    """Return the sort key for uploads of the same row. Bulk-built tables have a null `received_at`."""
    return coalesce("received_at", min_timestamp())


def latest_session_uploads(sessions: DataFrame) -> DataFrame:
    """Return the latest received row for each session, even if it is incomplete."""
    return best_rows(sessions, "session_id", upload_order())


def keep_first_received(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key`, keeping the earliest received row."""
    return best_rows(rows, key, -to_micros(upload_order()))


def latest_valid_sessions(sessions: DataFrame) -> DataFrame:
    """Return the latest received row for each session, dropping it if its player or start time is null."""
    return latest_session_uploads(sessions).filter(
        all_not_null("player_id", "session_start_utc")
    )


def played_seconds() -> Column:
    """Return the session duration if it is positive, otherwise null."""
    return when(col("duration_sec") > 0, col("duration_sec"))


def player_activity(sessions: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `player_id`, UTC start `day` and `columns` from uploads with a player and start time. Keeps duplicates."""
    valid_df = sessions.filter(all_not_null("player_id", "session_start_utc"))
    return valid_df.select(
        "player_id", to_date("session_start_utc").alias("day"), *columns
    )


def player_days(sessions: DataFrame) -> DataFrame:
    """Return one row per player and active day, partitioned by player.

    A player's active days are bounded by the date range, so the collected set stays small even for hot keys.
    Windows and joins by player on the result are therefore skew-safe and need no further shuffle.
    """
    days_by_player = (
        player_activity(sessions)
        .groupBy("player_id")
        .agg(collect_set("day").alias("days"))
    )
    return days_by_player.select("player_id", explode("days").alias("day"))


def sessions_per_day(sessions: DataFrame) -> DataFrame:
    """Count the distinct `sessions` started per player and active day."""
    distinct_sessions = player_activity(sessions, "session_id").distinct()
    return distinct_sessions.groupBy("player_id", "day").agg(
        count("*").alias("sessions")
    )


def last_active_day(sessions: DataFrame) -> Column:
    """Return the latest day with any player activity, as a scalar subquery."""
    return player_activity(sessions).agg(F.max("day")).scalar()


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `event_id` and `columns`, dropping redelivered duplicates."""
    return events.select("event_id", *columns).distinct()


def is_event(event_type: str) -> Column:
    """Match events of the given type. The column is lowercased because some clients send types in upper case."""
    return lower("event_type") == event_type


def deduplicate_purchases(purchases: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `purchase_id` and `columns`, dropping redelivered duplicates."""
    return purchases.select("purchase_id", *columns).distinct()


def valid_purchases(purchases: DataFrame) -> DataFrame:
    """Return deduplicated purchases with a non-null player, timestamp and price."""
    required_columns = ("player_id", "purchase_time_utc", "price_eur")
    return deduplicate_purchases(
        purchases.filter(all_not_null(*required_columns)), *required_columns
    )


def catalog_products(catalog: DataFrame) -> DataFrame:
    """Add `product_id` and `list_cents` to the catalogue, matching how purchases record a product."""
    return catalog.withColumns(
        {
            "product_id": concat(lit("prod_"), "sku"),
            "list_cents": cents("list_price_eur"),
        }
    )
