"""Active player metrics: DAU, WAU, MAU, growth accounting, streaks and churn."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from playtally.functions.columns import record, explode_records, total
from playtally.functions.periods import (
    DAY,
    MONTH,
    WEEK,
    Grain,
    monday_of_week,
    month_name,
)
from playtally.game import CALENDAR_DAYS, CHURN_DAYS, LAUNCH_DATE, SEED
from playtally.operators.facts import player_activity, last_active_day, player_days
from playtally.operators.frames import date_spine
from playtally.operators.sampling import sample_daily
from playtally.sources.scratch import materialize

WEEK_DAYS, MONTH_DAYS = 7, 30


def active_players(days: DataFrame, grain: Grain) -> DataFrame:
    """Return the exact distinct player count for each period with activity, given `player_id` and `day` rows."""
    counts = days.groupBy(grain.start("day").alias("start")).agg(
        count_distinct("player_id").alias(grain.metric)
    )
    return counts.select(grain.key("start").alias(grain.name), grain.metric)


def dau(sessions: DataFrame) -> DataFrame:
    """Return `dau` per `day`, sorted by day. A session that crosses midnight counts on its start day only."""
    return active_players(player_activity(sessions), DAY).orderBy("day")


def wau(sessions: DataFrame) -> DataFrame:
    """Return `wau` per `week`, sorted by week. Uses calendar weeks split at the year boundary, not rolling windows."""
    return active_players(player_activity(sessions), WEEK).orderBy("week")


def mau(sessions: DataFrame) -> DataFrame:
    """Return `mau` per `month`, sorted by month."""
    return active_players(player_activity(sessions), MONTH).orderBy("month")


def add_month_labels(monthly: DataFrame) -> DataFrame:
    """Add `month_name`, the chart label of each `month`."""
    return monthly.withColumn("month_name", month_name("month"))


def rolling_active_users(sessions: DataFrame) -> DataFrame:
    """Return exact distinct player counts over the trailing 1, 7 and 30 days, plus stickiness, for every day.

    Each active day covers the days until the player's next one, up to 30. These intervals never overlap, so
    the counts are additive. Only the aggregated (day, reach) counts are exploded, not the player-level rows.
    """
    next_day = lead("day").over(Window.partitionBy("player_id").orderBy("day"))
    days_covered = least(datediff(next_day, "day"), lit(MONTH_DAYS))
    days_since_active = col("age")
    rolling_counts = (
        player_days(sessions)
        .select("day", days_covered.alias("reach"))
        .groupBy("day", "reach")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(date_add("day", days_since_active).alias("day"))
        .agg(
            total("count", days_since_active == 0).alias("dau"),
            total("count", days_since_active < WEEK_DAYS).alias("active_7d"),
            total("count").alias("active_30d"),
        )
    )
    daily_counts = (
        date_spine(player_activity(sessions), "day")
        .join(rolling_counts, "day", "left")
        .fillna(0)
    )
    return daily_counts.withColumn("stickiness", try_divide("dau", "active_30d"))


def growth_accounting(sessions: DataFrame) -> DataFrame:
    """Count active players (split into new, retained and returned) and lapsed players per Monday-to-Sunday week."""
    week = col("week_start")
    player_window = Window.partitionBy("player_id").orderBy("week_start")
    prev_active_week = lag(week).over(player_window)
    next_active_week = lead(week).over(player_window)
    active_status = (
        when(prev_active_week.isNull(), "new_players")
        .when(prev_active_week == week - WEEK_DAYS, "retained")
        .otherwise("returned")
    )
    lapsed_status = when(~next_active_week.eqNullSafe(week + WEEK_DAYS), "lapsed")
    this_week = record(week_start=week, move=col("arrival"))
    next_week = record(week_start=week + WEEK_DAYS, move=col("departure"))
    weekly_activity = player_activity(sessions).select(
        "player_id", monday_of_week("day").alias("week_start")
    )
    transitions = (
        weekly_activity.distinct()
        .withColumns({"arrival": active_status, "departure": lapsed_status})
        .select(explode_records([this_week, next_week]))
    )
    statuses = ("new_players", "retained", "returned", "lapsed")
    counts = transitions.groupBy(week).agg(
        *(count_if(col("move") == status).alias(status) for status in statuses)
    )
    weekly_counts = (
        date_spine(weekly_activity, "week_start", WEEK_DAYS)
        .join(counts, "week_start", "left")
        .fillna(0)
    )
    return weekly_counts.selectExpr(
        "week_start", "new_players + retained + returned AS active", *statuses
    )


def play_streaks(sessions: DataFrame) -> DataFrame:
    """Return each player's streak count, longest streak and current streak of consecutive active days."""
    # Gaps and islands: the date minus the row number is constant within a streak, so it identifies the streak.
    streak_id = date_sub(
        "day", row_number().over(Window.partitionBy("player_id").orderBy("day"))
    )
    streaks = (
        player_days(sessions)
        .withColumn("run", streak_id)
        .groupBy("player_id", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("days"),
        )
        .withColumn("is_current", col("last_day") == last_active_day(sessions))
    )
    return streaks.groupBy("player_id").agg(
        count("*").alias("streak_count"),
        F.max("days").alias("longest_days"),
        min_by("first_day", struct(-col("days"), "first_day")).alias("longest_start"),
        total("days", col("is_current")).alias("current_days"),
    )


def player_lifetimes(
    players: DataFrame, sessions: DataFrame, as_of: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return each player's `created_day` and `churn_day`, the day last seen if inactive for at least `churn_days`."""
    last_activity = (
        player_activity(sessions)
        .groupBy("player_id")
        .agg(F.max("day").alias("last_day"))
    )
    created_day = to_date("created_at_utc")
    last_seen = coalesce("last_day", created_day)
    churn_day = when(last_seen <= as_of - timedelta(days=churn_days), last_seen)
    return players.join(last_activity, "player_id", "left").select(
        "player_id", created_day.alias("created_day"), churn_day.alias("churn_day")
    )


def expand_player_days(
    lifetimes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Explode each lifetime, from creation through churn (if any), into `day` and `player_id` rows within the range."""
    range_start = greatest("created_day", lit(first_day))
    range_end = least("churn_day", lit(last_day))
    return lifetimes.filter(range_start <= range_end).select(
        explode(sequence(range_start, range_end)).alias("day"), "player_id"
    )


def eligible_players(
    players: DataFrame,
    sessions: DataFrame,
    start: date = LAUNCH_DATE,
    days: int = CALENDAR_DAYS,
) -> DataFrame:
    """Apply `expand_player_days` to `days` days from `start`, evaluating churn as of the last day."""
    last_day = start + timedelta(days=days - 1)
    return expand_player_days(
        player_lifetimes(players, sessions, last_day), start, last_day
    )


def sample_daily_players(
    players: DataFrame,
    sessions: DataFrame,
    start: date = LAUNCH_DATE,
    days: int = CALENDAR_DAYS,
    seed: int = SEED,
    per_active_player: int = 2,
) -> DataFrame:
    """Draw a uniform daily sample of `eligible_players`, sized as a multiple of that day's DAU."""
    last_day = start + timedelta(days=days - 1)
    # Sampling scans the eligible rows several times; re-expanding the lifetimes is cheaper than materializing the rows.
    eligible = expand_player_days(
        materialize(player_lifetimes(players, sessions, last_day)), start, last_day
    )
    quotas = (
        player_activity(sessions)
        .groupBy("day")
        .agg((count_distinct("player_id") * per_active_player).alias("quota"))
    )
    return sample_daily(eligible, quotas, seed)
