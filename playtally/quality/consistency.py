"""Consistency checks for rows that satisfy the declared constraints but are logically invalid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    to_date,
    when,
)

from playtally.functions.clock import SECONDS_PER_HOUR, seconds_between, to_micros
from playtally.functions.columns import all_not_null, record, explode_records, total
from playtally.operators.facts import (
    latest_valid_sessions,
    keep_first_received,
    is_event,
    catalog_products,
    deduplicate_events,
    deduplicate_purchases,
)
from playtally.operators.frames import union_by_name
from playtally.operators.intervals import OPEN_END, find_covering_intervals
from playtally.operators.joins import lookup_join
from playtally.operators.running import with_preceding_aggregates
from playtally.sources.schema import GAME_EVENTS, PURCHASES, SESSIONS, Table
from playtally.sources.scratch import materialize


def _normalize_facts(df: DataFrame, table: Table, *columns: str) -> DataFrame:
    """Project a fact table onto a common schema: `table_name`, `row_id`, its time column as `at`, and `columns`."""
    (key,) = table.primary_key
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"{key} AS row_id",
        f"{table.time_column} AS at",
        *columns,
    )


def overlapping_sessions(sessions: DataFrame) -> DataFrame:
    """Return sessions that start during an earlier session of the same player, with the overlap in seconds."""
    start = col("session_start_utc")
    end = col("session_end_utc")
    closed_sessions = (
        latest_valid_sessions(sessions)
        .filter(end > start)
        .select("session_id", "player_id", start, end)
    )
    overlap = seconds_between(start, least(end, "covered_until"))
    return (
        with_preceding_aggregates(
            closed_sessions,
            ["player_id"],
            ["session_start_utc", "session_id"],
            maxima={"covered_until": end},
        )
        .filter(start < col("covered_until"))
        .select(
            "session_id", "player_id", "covered_until", overlap.alias("overlap_sec")
        )
    )


def membership_conflicts(memberships: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per membership and date conflict, whether internal, with its team or with another membership.

    A membership with no end date is treated as open-ended. When two overlap, the one that starts later is reported.
    """
    joined_at = to_micros("joined_at_utc")
    left_at = coalesce(to_micros("left_at_utc"), lit(OPEN_END))
    with_previous_end = with_preceding_aggregates(
        memberships,
        ["player_id"],
        ["joined_at_utc", "membership_id"],
        maxima={"taken_until": left_at},
    )
    problems = array(
        when(left_at < joined_at, "ends_before_start"),
        when(
            (joined_at < col("taken_until")) & (joined_at < left_at),
            "overlaps_earlier_stay",
        ),
        when(joined_at < to_micros("created_at_utc"), "before_team_created"),
        when(
            greatest(joined_at, left_at) > to_micros("disbanded_at_utc"),
            "after_team_disbanded",
        ),
    )
    return (
        lookup_join(
            with_previous_end, teams, "team_id", "left", skewed_like=memberships
        )
        .select(
            "membership_id", explode(problems).alias("problem"), "player_id", "team_id"
        )
        .filter(all_not_null("problem"))
    )


def facts_outside_sessions(
    events: DataFrame, purchases: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return events and purchases that reference another player's session or fall outside their session's time range."""
    facts = union_by_name(
        _normalize_facts(
            df.filter(all_not_null("session_id")), table, "session_id", "player_id"
        )
        for df, table in ((events, GAME_EVENTS), (purchases, PURCHASES))
    )
    session_intervals = latest_valid_sessions(sessions).selectExpr(
        "session_id", "player_id AS owner", "session_start_utc", "session_end_utc"
    )
    problem = (
        when(expr("player_id <> owner"), "other_player")
        .when(expr("at < session_start_utc"), "before_start")
        .when(expr("at > session_end_utc"), "after_end")
    )
    seconds_outside = when(
        col("problem") == "before_start", seconds_between("at", "session_start_utc")
    ).when(col("problem") == "after_end", seconds_between("session_end_utc", "at"))
    # Deduplicate last, when only the few violations remain.
    return (
        lookup_join(facts, session_intervals, "session_id")
        .withColumn("problem", problem)
        .filter(all_not_null("problem"))
        .select(
            "table_name",
            "row_id",
            "session_id",
            "problem",
            seconds_outside.alias("seconds_outside"),
        )
        .distinct()
    )


def attach_sessionless_events(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Match each sessionless event to its player's most recently started active session, and count the candidates."""
    sessionless_events = materialize(
        deduplicate_events(
            events.filter(isnull("session_id")), "player_id", "event_time_utc"
        )
    )
    event_times = sessionless_events.filter(
        all_not_null("player_id", "event_time_utc")
    ).select("event_id", "player_id", to_micros("event_time_utc").alias("tick"))
    session_intervals = latest_valid_sessions(sessions).select(
        "player_id",
        to_micros("session_start_utc").alias("start"),
        (to_micros("session_end_utc") + 1).alias("end"),
        struct("session_start_utc", "session_id").alias("label"),
    )
    candidate_intervals = lookup_join(
        session_intervals,
        event_times.select("player_id").distinct(),
        "player_id",
        "left_semi",
        skewed_like=sessions,
    )
    covered_events = find_covering_intervals(
        event_times, materialize(candidate_intervals), "player_id"
    )
    matches = covered_events.selectExpr(
        "event_id", "label.session_id", "covers AS candidates"
    )
    return sessionless_events.join(matches, "event_id", "left").fillna(
        0, ["candidates"]
    )


def late_arrival_report(
    sessions: DataFrame, events: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Count, per table and day, the rows first received before their timestamp, over an hour late or over a day late."""
    arrivals = union_by_name(
        [
            _normalize_facts(
                keep_first_received(sessions, "session_id"), SESSIONS, "received_at"
            ),
            _normalize_facts(events, GAME_EVENTS, "received_at").distinct(),
            _normalize_facts(purchases, PURCHASES, "received_at").distinct(),
        ]
    )
    delay = col("delay")
    return (
        arrivals.filter(all_not_null("at"))
        .withColumn("delay", seconds_between("at", "received_at"))
        .groupBy("table_name", to_date("at").alias("day"))
        .agg(
            count("*").alias("row_count"),
            count_if(delay < 0).alias("from_future"),
            count_if(delay > SECONDS_PER_HOUR).alias("over_1h"),
            count_if(delay > 24 * SECONDS_PER_HOUR).alias("over_24h"),
            F.max(delay).alias("max_delay_sec"),
        )
    )


def purchase_price_audit(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per purchase and catalog mismatch: price, type, grants or unknown product."""
    products = catalog_products(catalog).withColumnRenamed("product_type", "list_type")

    def differs(actual: str, expected: str) -> Column:
        return ~equal_null(actual, expected)

    mismatches = array(
        when(differs("price_eur", "list_cents"), "price"),
        when(differs("product_type", "list_type"), "type"),
        when(
            differs("grants_soft_amount", "soft_grant")
            | differs("grants_hard_amount", "hard_grant"),
            "grants",
        ),
    )
    problems = when(isnull("sku"), lit(["unknown_product"])).otherwise(mismatches)
    return (
        lookup_join(purchases, products, "product_id", "left")
        .select(
            "purchase_id",
            explode(problems).alias("problem"),
            "product_id",
            "price_eur",
            "list_cents",
        )
        .filter(all_not_null("problem"))
        .distinct()
    )


def grant_balances(purchases: DataFrame, events: DataFrame) -> DataFrame:
    """Return the amounts `promised` by non-refund purchases, `delivered` and `owed`, per player and `currency`."""

    def unpivot_currencies(df: DataFrame, amount_column: str) -> DataFrame:
        amounts = (
            record(currency=currency, **{amount_column: col(currency)})
            for currency in ("soft", "hard")
        )
        return df.filter(all_not_null("player_id")).select(
            "player_id", explode_records(amounts)
        )

    grant_amounts = (
        expr(f"grants_{currency}_amount * coalesce(quantity, 1) AS {currency}")
        for currency in ("soft", "hard")
    )
    promised = deduplicate_purchases(
        purchases.filter("price_eur IS NULL OR price_eur >= 0"),
        "player_id",
        *grant_amounts,
    )
    pack_amounts = col("soft_currency_purchased").alias("soft"), col(
        "hard_delta"
    ).alias("hard")
    delivered = deduplicate_events(
        events.filter(is_event("pack_granted")), "player_id", *pack_amounts
    )
    return (
        union_by_name(
            [
                unpivot_currencies(promised, "promised"),
                unpivot_currencies(delivered, "delivered"),
            ]
        )
        .groupBy("player_id", "currency")
        .agg(total("promised").alias("promised"), total("delivered").alias("delivered"))
        .filter("promised <> 0 OR delivered <> 0")
        .withColumn("owed", col("promised") - col("delivered"))
    )
