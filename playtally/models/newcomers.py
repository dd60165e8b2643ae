"""Training examples for new-player models, with features from early activity and labels from later activity.

A player's age is the number of UTC days since their first session. Features (the `x_*` and profile columns) use only
the observation window. `label` uses the label window that follows, and is null until the data covers that window.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    log1p,
    lower,
    sign,
    to_date,
    when,
    zeroifnull,
)

from playtally.functions.columns import all_not_null, normalize_country_code, total
from playtally.functions.money import cents_to_euros
from playtally.operators.facts import (
    player_activity,
    last_active_day,
    played_seconds,
    valid_purchases,
    deduplicate_events,
)
from playtally.sources.scratch import materialize

PROFILE_COLUMNS = ("platform", "country_code", "acquisition_channel")
FEATURE_PREFIX = "x_"

# Players who started on or after this date form the test set, so that models are evaluated on later cohorts.
TEST_START_DATE = date(2025, 2, 1)

_COUNTED_EVENTS = (
    "match_start",
    "level_up",
    "shop_open",
    "currency_spend",
    "client_error",
)


@dataclass(frozen=True)
class Horizon:
    """The observation window (ages 0 through `observed`) and label window (`observed` + 1 through `judged`)."""

    observed: int
    judged: int

    def observes(self) -> Column:
        return datediff("day", "first_day") <= self.observed

    def judges(self) -> Column:
        return datediff("day", "first_day").between(self.observed + 1, self.judged)


CHURN = Horizon(observed=6, judged=20)
FIRST_PURCHASE = Horizon(observed=2, judged=32)
LIFETIME_VALUE = Horizon(observed=6, judged=59)


def build_churn_examples(
    sessions: DataFrame, players: DataFrame, test_start: date = TEST_START_DATE
) -> DataFrame:
    """Build first-week session features, labelled with whether the player was inactive for the next two weeks."""
    return _build_examples(
        _early_session_features(sessions, CHURN), ~col("came_back"), players, test_start
    )


def build_first_purchase_examples(
    sessions: DataFrame,
    events: DataFrame,
    purchases: DataFrame,
    players: DataFrame,
    test_start: date = TEST_START_DATE,
) -> DataFrame:
    """Build features from non-payers' first three days, labelled with whether they converted in the next 30 days."""
    session_features = materialize(_early_session_features(sessions, FIRST_PURCHASE))
    event_type = lower("event_type")
    filtered_events = events.filter(
        all_not_null("player_id", "event_time_utc") & event_type.isin(*_COUNTED_EVENTS)
    )
    event_features = (
        deduplicate_events(
            filtered_events,
            "player_id",
            to_date("event_time_utc").alias("day"),
            event_type.alias("kind"),
        )
        .groupBy("player_id", "day", "kind")
        .count()
        .join(session_features, "player_id")
        .filter(FIRST_PURCHASE.observes())
        .groupBy("player_id")
        .agg(
            *(
                total("count", col("kind") == name).alias(f"x_{name}")
                for name in _COUNTED_EVENTS
            )
        )
    )
    paid_purchases = purchases.filter("price_eur > 0")
    first_purchase_dates = paid_purchases.groupBy("player_id").agg(
        to_date(F.min("purchase_time_utc")).alias("day")
    )
    non_payers = session_features.join(
        first_purchase_dates, "player_id", "left"
    ).filter(isnull("day") | ~FIRST_PURCHASE.observes())
    converted = isnotnull("day") & FIRST_PURCHASE.judges()
    return _build_examples(
        non_payers.join(event_features, "player_id", "left"),
        converted,
        players,
        test_start,
    )


def build_lifetime_value_examples(
    sessions: DataFrame,
    purchases: DataFrame,
    players: DataFrame,
    test_start: date = TEST_START_DATE,
) -> DataFrame:
    """Build first-week session and spend features, labelled with subsequent spend in euros through the 60th day."""
    session_features = materialize(_early_session_features(sessions, LIFETIME_VALUE))
    early_purchase_count = total("paid", LIFETIME_VALUE.observes())
    spend = (
        valid_purchases(purchases)
        .groupBy("player_id", to_date("purchase_time_utc").alias("day"))
        .agg(
            F.sum("price_eur").alias("cents"),
            count_if(col("price_eur") > 0).alias("paid"),
        )
        .join(session_features, "player_id")
        .groupBy("player_id")
        .agg(
            cents_to_euros(total("cents", LIFETIME_VALUE.observes())).alias("x_euros"),
            early_purchase_count.alias("x_purchases"),
            sign(early_purchase_count).alias("x_pays"),
            total("cents", LIFETIME_VALUE.judges()).alias("later_cents"),
        )
    )
    return _build_examples(
        session_features.join(spend, "player_id", "left"),
        cents_to_euros("later_cents"),
        players,
        test_start,
    )


def _early_session_features(sessions: DataFrame, horizon: Horizon) -> DataFrame:
    """Compute session features, `came_back` and `is_judged` for players with a complete observation window."""
    age = datediff("day", "first_day")
    is_observed = horizon.observes()
    # Log-transform durations so that a session left open for days does not dominate the total.
    log_duration = log1p(zeroifnull(played_seconds()) / 60)
    daily_activity = (
        player_activity(sessions, "session_id", log_duration.alias("length"))
        .groupBy("player_id", "day", "session_id")
        .agg(F.max("length").alias("length"))
        .groupBy("player_id", "day")
        .agg(count("*").alias("sessions"), F.sum("length").alias("length"))
        .withColumn("first_day", F.min("day").over(Window.partitionBy("player_id")))
    )
    return (
        daily_activity.groupBy("player_id", "first_day")
        .agg(
            *(
                total("sessions", age == day).alias(f"x_sessions_on_{day}")
                for day in range(horizon.observed + 1)
            ),
            total("sessions", is_observed).alias("x_sessions"),
            total("length", is_observed).alias("x_play_length"),
            count_if(is_observed).alias("x_active_days"),
            F.max(when(is_observed, age)).alias("x_last_active_age"),
            bool_or(horizon.judges()).alias("came_back"),
        )
        .withColumn("age_today", datediff(last_active_day(sessions), "first_day"))
        .filter(col("age_today") >= horizon.observed)
        .withColumn("is_judged", col("age_today") >= horizon.judged)
    )


def _build_examples(
    features_df: DataFrame, label: Column, players: DataFrame, test_start: date
) -> DataFrame:
    """Add the split, label and profile columns, and log-transform numeric features so bots do not dominate the fit."""
    profiles = players.withColumn(
        "country_code", normalize_country_code("country_code")
    ).select("player_id", *PROFILE_COLUMNS)
    feature_cols = [
        name for name in features_df.columns if name.startswith(FEATURE_PREFIX)
    ]
    return features_df.join(profiles, "player_id", "left").select(
        "player_id",
        when(col("first_day") < test_start, "train").otherwise("test").alias("split"),
        when(col("is_judged"), label).alias("label"),
        *PROFILE_COLUMNS,
        *(expr(f"log1p(greatest({name}, 0)) AS {name}") for name in feature_cols),
    )
