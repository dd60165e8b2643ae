"""Validate and transform client reports and store receipts into the sessions, events and purchases tables."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from playtally.functions.clock import add_hours, add_seconds, zone_hours
from playtally.functions.columns import all_not_null, record, explode_records
from playtally.functions.periods import season_of
from playtally.game import LAUNCH_DATE, MIN_SESSION_SEC, SEASON_DAYS
from playtally.operators.facts import catalog_products
from playtally.operators.joins import lookup_join
from playtally.operators.running import with_preceding_aggregates

# `metadata_json` values for the match start and end events.
START_NOTE = '{"note": "match_started"}'
END_NOTE = '{"note": "match_ended"}'


class ValidationResult(NamedTuple):
    """Input rows split into accepted and rejected rows. Rejected rows have a `reason` column."""

    accepted: DataFrame
    rejected: DataFrame


def screen(
    df: DataFrame, *required_cols: str, **reject_rules: Column
) -> ValidationResult:
    """Reject rows that have a null in `required_cols` or match `reject_rules`, reporting the first failure as `reason`."""
    reject_rules = {
        **{f"missing_{name}": isnull(name) for name in required_cols},
        **reject_rules,
    }
    reason = coalesce(
        *(when(condition, name) for name, condition in reject_rules.items())
    )
    return ValidationResult(
        df.filter(reason.isNull()),
        df.withColumn("reason", reason).filter(all_not_null("reason")),
    )


def validate_session_reports(reports_df: DataFrame) -> ValidationResult:
    """Accept session reports that have a player ID, a local start time and a valid time zone."""
    return screen(
        reports_df,
        "player_id",
        "local_start",
        invalid_time_zone=zone_hours("time_zone").isNull(),
    )


def validate_match_reports(reports_df: DataFrame) -> ValidationResult:
    """Accept match reports that have a player ID and a start time."""
    return screen(reports_df, "player_id", "started_at_utc")


def validate_receipts(priced_receipts_df: DataFrame) -> ValidationResult:
    """Accept rows from `price_purchases` that have a player ID, a purchase time and a SKU found in the catalog."""
    return screen(
        priced_receipts_df,
        "player_id",
        "purchase_time_utc",
        "sku",
        unknown_sku=isnull("product_id"),
    )


def normalize_sessions(
    reports_df: DataFrame,
    launch_date: date = LAUNCH_DATE,
    season_days: int = SEASON_DAYS,
    min_sec: int = MIN_SESSION_SEC,
) -> DataFrame:
    """Add the UTC start and end times and the season, and clamp durations to at least `min_sec`.

    Seasons change at the player's local midnight, so they are derived from the local date rather than the UTC date.
    """
    start_utc = add_hours("local_start", -zone_hours("time_zone"))
    duration = when(col("duration_sec") < min_sec, min_sec).otherwise(
        col("duration_sec")
    )
    return reports_df.withColumns(
        {
            "session_start_utc": start_utc,
            "session_end_utc": add_seconds(start_utc, duration),
            "duration_sec": duration,
            "season_id": season_of("local_start", launch_date, season_days),
        }
    )


def with_running_level(matches_df: DataFrame) -> DataFrame:
    """Add the `level` at which each match was played: 1 plus the level-ups in the player's earlier matches."""
    level_up = (col("leveled_up") == 1).cast("bigint")
    cumulative_df = with_preceding_aggregates(
        matches_df, ["player_id"], ["match_id"], sums={"level": level_up}
    )
    return cumulative_df.withColumn("level", col("level") + 1)


def match_events(leveled_df: DataFrame) -> DataFrame:
    """Explode each match into a start event and, unless it was abandoned, an end event."""
    start = record(
        event_id=col("match_id") * 2 - 1,
        event_time_utc=col("started_at_utc"),
        event_type="match_start",
        match_outcome=None,
        soft_delta=0,
        metadata_json=START_NOTE,
    )
    end = record(
        event_id=col("match_id") * 2,
        event_time_utc=col("ended_at_utc"),
        event_type="match_end",
        match_outcome=col("outcome"),
        soft_delta=col("soft_reward"),
        metadata_json=END_NOTE,
    )
    events_df = leveled_df.select(
        "player_id",
        "session_id",
        "game_mode",
        "level",
        "match_id",
        explode_records([start, end]),
    )
    return events_df.filter(all_not_null("event_time_utc")).withColumns(
        {"soft_currency_purchased": lit(0), "hard_delta": lit(0)}
    )


def price_purchases(receipts_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Enrich receipts with the product, its grants and its price in euro cents. All are null for an unknown SKU."""
    products_df = catalog_products(catalog_df).select(
        "sku",
        "product_id",
        "product_type",
        lit("EUR").alias("currency_code"),
        col("list_cents").alias("price_local"),
        col("list_cents").alias("price_eur"),
        col("soft_grant").alias("grants_soft_amount"),
        col("hard_grant").alias("grants_hard_amount"),
    )
    return lookup_join(receipts_df, products_df, "sku", "left")


def with_player_attributes(
    fact_df: DataFrame, players_df: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Add the player's `country_code` and `platform`. Both are null for an unknown player."""
    attributes_df = players_df.select("player_id", "country_code", "platform")
    return lookup_join(
        fact_df, attributes_df, "player_id", "left", skewed_like=skewed_like
    )


def fill_player_attributes(
    fact_df: DataFrame, players_df: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Fill a null `country_code` or `platform` from the player profile, setting `filled_country` and `filled_platform`.

    Only the few rows with a missing value are joined.
    """
    is_complete = all_not_null("country_code", "platform")
    profiles_df = players_df.select(
        "player_id", struct("country_code", "platform").alias("profile")
    )
    filled_df = lookup_join(
        fact_df.filter(~is_complete),
        profiles_df,
        "player_id",
        "left",
        skewed_like=skewed_like,
    ).withColumns(
        {
            "filled_country": isnull("country_code")
            & isnotnull("profile.country_code"),
            "filled_platform": isnull("platform") & isnotnull("profile.platform"),
            "country_code": coalesce("country_code", "profile.country_code"),
            "platform": coalesce("platform", "profile.platform"),
        }
    )
    complete_df = fact_df.filter(is_complete).withColumns(
        {"filled_country": lit(False), "filled_platform": lit(False)}
    )
    return complete_df.unionByName(filled_df.drop("profile"))
