"""Gameplay metrics: onboarding, matches, levels and currencies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    row_number,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from playtally.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    add_hours,
    micros_between,
)
from playtally.functions.columns import all_not_null, record, explode_records, total
from playtally.functions.periods import season_of
from playtally.operators.facts import is_event, deduplicate_events
from playtally.operators.frames import union_by_name
from playtally.operators.joins import lookup_join
from playtally.operators.running import exact_medians, with_preceding_aggregates
from playtally.sources.scratch import materialize

FUNNEL_EVENTS = ("match_start", "match_end", "level_up", "shop_open")
FUNNEL_STEPS = ("account", *FUNNEL_EVENTS, "purchase")


def onboarding_funnel(
    players: DataFrame, events: DataFrame, purchases: DataFrame, within_hours: int = 168
) -> DataFrame:
    """Count new accounts per platform that reach each funnel step, in order and within `within_hours` of creation.

    The fact tables are scanned once and filtered to each account's conversion window. Each step is then a join
    and a min aggregation over that step's rows, so a player's full history is never collected in one place.
    """
    funnel_events = materialize(
        _early_funnel_events(players, events, purchases, within_hours)
    )
    reached = players.selectExpr(
        "player_id",
        "platform",
        "'account' AS step_name",
        "created_at_utc AS reached_at",
    )
    step_dfs = [reached]
    for name in FUNNEL_STEPS[1:]:
        candidates = lookup_join(
            funnel_events.filter(col("step_name") == name),
            reached.drop("step_name"),
            "player_id",
        )
        reached = materialize(
            candidates.filter("at >= reached_at")
            .groupBy("player_id", "platform", "step_name")
            .agg(F.min("at").alias("reached_at"))
        )
        step_dfs.append(reached)
    return _build_funnel_rows(union_by_name(step_dfs))


def _early_funnel_events(
    players: DataFrame, events: DataFrame, purchases: DataFrame, within_hours: int
) -> DataFrame:
    """Return distinct (`player_id`, `step_name`, `at`) funnel events within `within_hours` of account creation."""
    game_events = events.selectExpr(
        "player_id", "lower(event_type) AS step_name", "event_time_utc AS at"
    )
    purchase_events = purchases.filter("price_eur > 0").selectExpr(
        "player_id", "'purchase'", "purchase_time_utc"
    )
    funnel_events = game_events.filter(col("step_name").isin(*FUNNEL_EVENTS)).union(
        purchase_events
    )
    return (
        lookup_join(
            funnel_events, players.select("player_id", "created_at_utc"), "player_id"
        )
        .filter(col("at") < add_hours("created_at_utc", within_hours))
        .drop("created_at_utc")
        .distinct()
    )


def _build_funnel_rows(reached_steps: DataFrame) -> DataFrame:
    """Return one row per platform and step, including steps that no player reached."""
    counts = [count_if(col("step_name") == name).alias(name) for name in FUNNEL_STEPS]
    conversions = [None, *map(try_divide, FUNNEL_STEPS[1:], FUNNEL_STEPS)]
    steps = [
        record(step=step, step_name=name, players=col(name), conversion=conversion)
        for step, (name, conversion) in enumerate(
            zip(FUNNEL_STEPS, conversions), start=1
        )
    ]
    return (
        reached_steps.groupBy("platform")
        .agg(*counts)
        .select("platform", explode_records(steps))
    )


def _first_event(event_type: str, *extra_cols: str) -> Column:
    """Return an aggregate for the earliest event of a type, as a struct of `at`, `event_id` and `extra_cols`."""
    return F.min(
        when(
            is_event(event_type),
            struct(col("event_time_utc").alias("at"), "event_id", *extra_cols),
        )
    )


def pair_match_events(events: DataFrame) -> DataFrame:
    """Return the earliest `start` and `end` event per player and match as structs, or null if missing.

    The min aggregation is unaffected by duplicates and arrival order, so this also works on a streaming DataFrame.
    """
    return (
        events.filter(all_not_null("player_id", "match_id", "event_time_utc"))
        .filter(is_event("match_start") | is_event("match_end"))
        .groupBy("player_id", "match_id")
        .agg(
            _first_event("match_start", "game_mode", "level").alias("start"),
            _first_event("match_end", "match_outcome", "soft_delta").alias("end"),
        )
    )


def mode_balance(events: DataFrame) -> DataFrame:
    """Return match counts, outcomes, win rate, mean duration and mean reward per game mode and starting level."""
    started_matches = pair_match_events(events).filter(all_not_null("start"))
    matches = started_matches.selectExpr(
        "start", "IF(end.at >= start.at, end, NULL) AS finish"
    )
    outcome = col("finish.match_outcome")
    return matches.groupBy(
        col("start.game_mode").alias("game_mode"), col("start.level").alias("level")
    ).agg(
        count("*").alias("started"),
        count("finish").alias("finished"),
        count_if(outcome == "win").alias("wins"),
        count_if(outcome == "loss").alias("losses"),
        count_if(outcome == "draw").alias("draws"),
        try_divide(count_if(outcome == "win"), count("finish")).alias("win_rate"),
        (avg(micros_between("start.at", "finish.at")) / MICROS_PER_SECOND).alias(
            "mean_seconds"
        ),
        avg("finish.soft_delta").alias("mean_reward"),
    )


def season_leaderboard(events: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` players by wins per season and game mode, breaking ties by fewest matches."""
    player_stats = (
        events.filter(
            is_event("match_end")
            & all_not_null("player_id", "match_id", "game_mode", "event_time_utc")
        )
        .groupBy("player_id", "match_id")
        .agg(_first_event("match_end", "game_mode", "match_outcome").alias("result"))
        .groupBy(
            season_of("result.at").alias("season_id"),
            col("result.game_mode").alias("game_mode"),
            "player_id",
        )
        .agg(
            count_if(col("result.match_outcome") == "win").alias("wins"),
            count("*").alias("matches"),
        )
        .filter("wins > 0")
    )
    # A constant limit on the row number enables window group limit pushdown, so each task shuffles only its top rows.
    rank_window = Window.partitionBy("season_id", "game_mode").orderBy(
        desc("wins"), "matches", "player_id"
    )
    return (
        player_stats.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("season_id", "game_mode", "place", "player_id", "wins", "matches")
    )


def level_progression(events: DataFrame, players: DataFrame) -> DataFrame:
    """Return, per level, how many players reached it, how many stopped there, and the median hours to reach it."""
    level_events = events.filter(all_not_null("player_id", "level", "event_time_utc"))
    first_reached = materialize(
        level_events.groupBy("player_id", "level").agg(
            F.min("event_time_utc").alias("reached_at")
        )
    )
    top_levels = (
        first_reached.groupBy("player_id")
        .agg(F.max("level").alias("top_level"))
        .join(players, "player_id")
    )
    time_to_level = materialize(
        lookup_join(first_reached, top_levels, "player_id").select(
            "level",
            micros_between("created_at_utc", "reached_at").alias("micros"),
            expr("level = top_level AS is_highest"),
        )
    )
    counts = time_to_level.groupBy("level").agg(
        count("*").alias("players"), count_if("is_highest").alias("stopped_here")
    )
    return counts.join(
        exact_medians(time_to_level, ["level"], "micros"), "level", "left"
    ).select(*counts.columns, (col("median") / MICROS_PER_HOUR).alias("median_hours"))


def currency_changes() -> list[Column]:
    """Return an event's `soft_change` (earned plus purchased) and `hard_change` columns, treating nulls as 0."""
    soft_change = zeroifnull("soft_delta") + zeroifnull("soft_currency_purchased")
    return [
        soft_change.alias("soft_change"),
        zeroifnull("hard_delta").alias("hard_change"),
    ]


def currency_ledger(events: DataFrame) -> DataFrame:
    """Return each currency-changing event with the player's running balances and a flag for negative balances."""
    valid_events = events.filter(all_not_null("player_id", "event_time_utc"))
    entries = deduplicate_events(
        valid_events, "player_id", "event_time_utc", *currency_changes()
    ).filter("soft_change <> 0 OR hard_change <> 0")
    opening_balances = with_preceding_aggregates(
        entries,
        keys=["player_id"],
        order=["event_time_utc", "event_id"],
        sums={"soft_before": col("soft_change"), "hard_before": col("hard_change")},
    )
    balances = opening_balances.selectExpr(
        *entries.columns,
        "soft_before + soft_change AS soft_balance",
        "hard_before + hard_change AS hard_balance",
    )
    return balances.withColumn("overdrawn", least("soft_balance", "hard_balance") < 0)


def currency_flows(events: DataFrame) -> DataFrame:
    """Return the amounts gained and spent and the cumulative end-of-day `supply` per UTC day and currency."""
    valid_events = events.filter(all_not_null("event_time_utc"))
    changes = deduplicate_events(
        valid_events, to_date("event_time_utc").alias("day"), *currency_changes()
    )
    change = col("change")
    return (
        changes.filter("soft_change <> 0 OR hard_change <> 0")
        .select(
            "day",
            explode_records(
                record(currency=name, change=col(f"{name}_change"))
                for name in ("soft", "hard")
            ),
        )
        .filter(change != 0)
        .groupBy("day", "currency")
        .agg(
            total(change, change > 0).alias("gained"),
            total(-change, change < 0).alias("spent"),
        )
        .withColumn(
            "supply",
            F.sum(expr("gained - spent")).over(
                Window.partitionBy("currency").orderBy("day")
            ),
        )
    )
