"""Anomaly scoring of accounts against a baseline, to flag possible bots, cheats or shared logins for review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    to_date,
    trim,
    upper,
    when,
)

from playtally.analytics.gameplay import currency_changes
from playtally.functions.clock import SECONDS_PER_HOUR
from playtally.functions.columns import all_not_null, record, total
from playtally.operators.facts import (
    latest_valid_sessions,
    is_event,
    played_seconds,
    deduplicate_events,
    deduplicate_purchases,
)
from playtally.sources.schema import (
    DOUBLE,
    GAME_EVENTS,
    PURCHASES,
    SESSIONS,
    TEXT,
    Table,
)
from playtally.sources.scratch import materialize
from playtally.sources.tables import open_source_and_target

# Maps each account metric to the anomaly type that an unusually high value indicates.
ANOMALY_TYPE_BY_METRIC = {
    "crowded_sessions_per_day": "shared_login",
    "parallel_hours_per_day": "shared_login",
    "countries_in_a_day": "shared_login",
    "clock_hours_per_day": "bot",
    "play_hours_per_day": "bot",
    "events_per_session": "bot",
    "win_surplus": "cheat",
    "reward_per_match": "cheat",
    "overdraft": "cheat",
    "refunds": "refund_abuse",
}

# The saved model: the median and upper-tail spread of ln(1 + metric) across all accounts.
BASELINE = Table("normal_play", {"measure": TEXT, "typical": DOUBLE, "spread": DOUBLE})

# The z-score of the 97.5th percentile of a normal distribution.
_UPPER_QUANTILE_Z_SCORE = 1.96
# Prevents small deviations from getting extreme scores on metrics with near-zero variance.
_MIN_SPREAD = 0.3


def _session_totals(sessions: DataFrame) -> DataFrame:
    daily_stats = (
        latest_valid_sessions(sessions)
        .groupBy("player_id", to_date("session_start_utc"))
        .agg(
            count("*").alias("sessions"),
            (total(played_seconds()) / SECONDS_PER_HOUR).alias("hours"),
            (F.max(played_seconds()) / SECONDS_PER_HOUR).alias("longest"),
            expr(
                "bit_count(bit_or(shiftleft(1L, hour(session_start_utc)))) AS clock_hours"
            ),
            count_distinct(upper(trim("country_code"))).alias("countries"),
        )
    )
    return daily_stats.groupBy("player_id").agg(
        count("*").alias("days"),
        F.sum("sessions").alias("sessions"),
        F.sum("clock_hours").alias("clock_hours"),
        # Log-transform daily hours, since a single session left open does not indicate a bot.
        F.sum(log1p("hours")).alias("log_hours"),
        # Play time beyond both 24 hours and the day's longest session implies concurrent sessions.
        expr("sum(greatest(hours - greatest(longest, 24), 0)) AS parallel_hours"),
        F.max("countries").alias("countries_in_a_day"),
    )


def _event_totals(events: DataFrame) -> DataFrame:
    is_match_end = is_event("match_end").alias("ended")
    return (
        deduplicate_events(
            events.filter(all_not_null("player_id")),
            "player_id",
            is_match_end,
            "match_outcome",
            *currency_changes(),
        )
        .groupBy("player_id")
        .agg(
            count("*").alias("events"),
            count_if("ended").alias("matches"),
            expr(
                "count_if(ended AND match_outcome = 'win') - count_if(ended AND match_outcome = 'loss') AS lead"
            ),
            total("soft_change", col("ended")).alias("rewards"),
            least(F.sum("soft_change"), F.sum("hard_change")).alias("lower_balance"),
        )
    )


def _refund_counts(purchases: DataFrame) -> DataFrame:
    deduplicated = deduplicate_purchases(
        purchases.filter(all_not_null("player_id")), "player_id", "price_eur"
    )
    return deduplicated.groupBy("player_id").agg(
        count_if(col("price_eur") < 0).alias("refunds")
    )


def compute_account_metrics(
    sessions: DataFrame, events: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compute every metric in `ANOMALY_TYPE_BY_METRIC` for each account with a session, event or purchase.

    Rate denominators are smoothed, so that a single unusual day or match does not make an account an outlier.
    A session counts as crowded if another one started in the same clock hour.
    """
    account_totals = (
        _session_totals(sessions)
        .join(_event_totals(events), "player_id", "full")
        .join(_refund_counts(purchases), "player_id", "full")
        .fillna(0)
    )
    return account_totals.selectExpr(
        "player_id",
        "(sessions - clock_hours) / (days + 1) AS crowded_sessions_per_day",
        "parallel_hours / (days + 1) AS parallel_hours_per_day",
        "countries_in_a_day",
        "clock_hours / (days + 1) AS clock_hours_per_day",
        "expm1(log_hours / (days + 3)) AS play_hours_per_day",
        "events / (sessions + 1) AS events_per_session",
        "greatest(lead, 0) / sqrt(matches + 1) AS win_surplus",
        "greatest(rewards, 0) / (matches + 1) AS reward_per_match",
        "greatest(-lower_balance, 0) AS overdraft",
        "refunds",
    )


def fit_baseline(account_metrics: DataFrame) -> DataFrame:
    """Compute the `BASELINE` table from quantiles, which, unlike means, are robust to the outliers being detected."""
    log_values = account_metrics.unpivot(
        [],
        [log1p(name).alias(name) for name in ANOMALY_TYPE_BY_METRIC],
        "measure",
        "value",
    )
    quantiles = log_values.groupBy("measure").agg(
        percentile_approx("value", [0.5, 0.975]).alias("q")
    )
    return quantiles.selectExpr(
        "measure",
        "q[0] AS typical",
        f"greatest((q[1] - q[0]) / {_UPPER_QUANTILE_Z_SCORE}, {_MIN_SPREAD}) AS spread",
    )


def score_accounts(
    account_metrics: DataFrame, baseline: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Add `anomaly_score`, each account's highest z-score above the baseline, and the metric that produced it."""
    stats_by_metric = {
        row.measure: (row.typical, row.spread)
        for row in baseline.head(len(ANOMALY_TYPE_BY_METRIC))
    }
    metric_scores = []
    for metric, anomaly_type in ANOMALY_TYPE_BY_METRIC.items():
        median, spread = stats_by_metric.get(metric, (0.0, _MIN_SPREAD))
        z_score = greatest((log1p(metric) - median) / spread, lit(0.0))
        metric_scores.append(
            record(anomaly_score=z_score, measure=metric, suspicion=anomaly_type)
        )
    is_flagged = col("worst.anomaly_score") >= threshold
    return account_metrics.withColumn("worst", greatest(*metric_scores)).select(
        "player_id",
        "worst.anomaly_score",
        is_flagged.alias("flagged"),
        when(is_flagged, col("worst.suspicion")).alias("suspicion"),
        when(col("worst.anomaly_score") > 0, col("worst.measure")).alias(
            "strongest_signal"
        ),
        *ANOMALY_TYPE_BY_METRIC,
    )


def flag_unusual_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the baseline, then write each account's anomaly score with its underlying metrics."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    account_metrics = materialize(
        compute_account_metrics(*map(source.read, (SESSIONS, GAME_EVENTS, PURCHASES)))
    )
    target.write(fit_baseline(account_metrics), BASELINE)
    return target.save(
        score_accounts(account_metrics, target.read(BASELINE)), "account_scores"
    )
