"""Classification of ranked accounts as bots, cheats or shared logins, trained on moderator verdicts.

Abuse shows up in only some of an account's sessions, so metrics are computed per session first, and account features
include extremes and ratios as well as means. Every step is an aggregation, so high-volume accounts cause no task skew.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    element_at,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    stddev_samp,
    struct,
    trim,
    upper,
    when,
)

from playtally.functions.clock import MICROS_PER_HOUR, seconds_between, to_micros
from playtally.functions.columns import (
    all_not_null,
    record,
    explode_records,
    total,
    uniform_hash,
)
from playtally.game import SEED
from playtally.operators.facts import is_event
from playtally.sources.schema import ACCOUNT_REVIEWS, RANKED_EVENTS
from playtally.sources.scratch import materialize
from playtally.sources.tables import load, open_source_and_target

VERDICTS = ("clean", "bot", "cheat", "shared_login")

_TRAIN_FRACTION = 0.7
# Thresholds, in percent, on the variation in match duration below which a session counts as steady.
_STEADY_PERCENTS = (2, 5, 10)
# Sizes, in hours, of the tumbling windows used to detect activity from multiple countries.
_TRAVEL_WINDOW_HOURS = (1, 6, 24, 168)
# Sentinel for null features. It is lower than any real value, so the trees can split on it.
_MISSING_VALUE = -1000.0


def resolve_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each reviewed account's `reviews` count, final `verdict`, and whether it `overturned` the first one.

    The latest review with a verdict is final, with ties broken by the highest review ID. Duplicate rows count once,
    and the verdict is null if all of an account's reviews are undecided.
    """
    sort_key = when(isnotnull("verdict"), struct("reviewed_at_utc", "review_id"))
    first_verdict = min_by("verdict", sort_key)
    last_verdict = max_by("verdict", sort_key)
    return (
        reviews.distinct()
        .groupBy("player_id")
        .agg(
            F.count("*").alias("reviews"),
            last_verdict.alias("verdict"),
            F.max(sort_key)["reviewed_at_utc"].alias("decided_at_utc"),
            (~first_verdict.eqNullSafe(last_verdict)).alias("overturned"),
        )
    )


def aggregate_ranked_sessions(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per player and session, with start time, platform, country and match statistics.

    Duplicate events do not affect the result. A player's matches with no session ID form one row with a null `spread`.
    """
    event_time = col("event_time_utc")
    is_end = is_event("match_end")
    duration_sec = seconds_between(
        F.min(when(is_event("match_start"), event_time)),
        F.min(when(is_end, event_time)),
    )
    matches = (
        events.filter(all_not_null("player_id", "match_id"))
        .groupBy("player_id", "match_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("session_id", "session_start_utc", "platform", "game_mode")
            ),
            F.max(upper(trim("country_code"))).alias("country"),
            log(duration_sec).alias("log_length"),
            F.max(when(is_end, col("match_outcome") == "win")).alias("won"),
            F.max(when(is_end, log1p("soft_delta"))).alias("log_reward"),
        )
    )
    return matches.groupBy("player_id", "session_id").agg(
        *(
            F.max(name).alias(name)
            for name in ("session_start_utc", "platform", "country")
        ),
        F.count("*").alias("matches"),
        greatest(F.count("log_length") - 1, lit(0)).alias("repeats"),
        when(isnotnull("session_id"), stddev_samp("log_length")).alias("spread"),
        expr("min(game_mode) = max(game_mode) AS one_mode"),
        expr("count_if(won) AS wins"),
        expr("count_if(NOT won) AS defeats"),
        expr("avg(log_reward) FILTER (WHERE won) AS win_reward"),
        expr("avg(log_length) FILTER (WHERE won) AS win_length"),
        expr("avg(log_length) FILTER (WHERE NOT won) AS defeat_length"),
    )


def compute_conduct_features(sessions: DataFrame) -> DataFrame:
    """Compute per-account regularity, performance and location features from `aggregate_ranked_sessions` output."""
    accounts = _gameplay_features(sessions).join(
        _location_features(sessions), "player_id", "left"
    )
    accounts = accounts.join(_travel_features(sessions), "player_id", "left")
    feature_cols = (
        coalesce(col(name).cast("double"), lit(_MISSING_VALUE)).alias(name)
        for name in accounts.columns[1:]
    )
    return accounts.select("player_id", *feature_cols)


def _gameplay_features(sessions: DataFrame) -> DataFrame:
    steady_counts = {
        percent: total("repeats", 100 * col("spread") < percent)
        for percent in _STEADY_PERCENTS
    }
    return sessions.groupBy("player_id").agg(
        F.count("*").alias("sessions"),
        avg("matches").alias("matches_per_session"),
        *(count.alias(f"steady_{percent}") for percent, count in steady_counts.items()),
        *(
            (count / (F.sum("repeats") + 2)).alias(f"steady_share_{percent}")
            for percent, count in steady_counts.items()
        ),
        expr("min(spread) FILTER (WHERE repeats > 1) AS least_spread"),
        (total("repeats", col("one_mode")) / (F.sum("repeats") + 2)).alias(
            "one_mode_share"
        ),
        expr("sum(wins - defeats) / sqrt(sum(matches)) AS win_surplus"),
        avg("win_reward").alias("mean_win_reward"),
        F.max("win_reward").alias("top_win_reward"),
        stddev_samp("win_reward").alias("win_reward_spread"),
        F.min("win_length").alias("fastest_wins"),
        expr("avg(win_length) - avg(defeat_length) AS win_speed"),
    )


def _location_features(sessions: DataFrame) -> DataFrame:
    location_counts = (
        sessions.filter(all_not_null("country", "platform"))
        .groupBy("player_id", "country", "platform")
        .count()
    )
    country_counts = location_counts.groupBy("player_id", "country").agg(
        F.count("*").alias("places"), F.sum("count").alias("sessions")
    )
    return country_counts.groupBy("player_id").agg(
        F.count("*").alias("countries"),
        F.sum("places").alias("places"),
        expr("1 - max(sessions) / sum(sessions) AS away_share"),
    )


def _travel_features(sessions: DataFrame) -> DataFrame:
    """Count each player's multi-country windows per window size. Travellers have few; shared accounts have many."""
    windows = explode_records(
        record(
            hours=hours,
            span=floor(to_micros("session_start_utc") / (hours * MICROS_PER_HOUR)),
        )
        for hours in _TRAVEL_WINDOW_HOURS
    )
    window_flags = (
        sessions.filter(all_not_null("session_start_utc", "country"))
        .select("player_id", "country", windows)
        .groupBy("player_id", "hours", "span")
        .agg(expr("min(country) <> max(country) AS is_mixed"))
    )
    counts = (
        expr(f"count_if(is_mixed AND hours = {hours}) AS mixed_{hours}h")
        for hours in _TRAVEL_WINDOW_HOURS
    )
    return window_flags.groupBy("player_id").agg(*counts)


def fit_triage(
    accounts: DataFrame, verdicts: DataFrame, seed: int = SEED
) -> PipelineModel:
    """Train a random forest, which tolerates label noise, to predict `VERDICTS` from `compute_conduct_features` output.

    Unknown and null verdicts are ignored. With no training examples, the model predicts clean for every account.
    """
    feature_names = accounts.columns[1:]
    label = array_position(lit(list(VERDICTS)), col("verdict")) - 1.0
    labelled_df = accounts.join(
        verdicts.filter(col("verdict").isin(*VERDICTS)), "player_id"
    )
    train_df = materialize(labelled_df.select(*feature_names, label.alias("label")))
    if train_df.isEmpty():
        train_df = accounts.sparkSession.range(1).select(
            *(lit(0.0).alias(name) for name in train_df.columns)
        )
    stages = [
        VectorAssembler(inputCols=feature_names, outputCol="features"),
        RandomForestClassifier(
            numTrees=60, maxDepth=7, minInstancesPerNode=2, seed=seed
        ),
    ]
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(VERDICTS)}}
    return Pipeline(stages=stages).fit(train_df.withMetadata("label", label_metadata))


def score_conduct(model: PipelineModel, accounts: DataFrame) -> DataFrame:
    """Predict each account's `likely_verdict`, its `risk` of any offence, and the probability of each offence."""
    probabilities = vector_to_array(col("probability"))
    offence_probs = {
        f"p_{verdict}": col("chances")[index]
        for index, verdict in enumerate(VERDICTS)
        if index
    }
    argmax_position = array_position("chances", array_max("chances")).cast("int")
    return (
        model.transform(accounts)
        .withColumn("chances", probabilities)
        .select(
            "player_id",
            element_at(lit(list(VERDICTS)), argmax_position).alias("likely_verdict"),
            least(sum(offence_probs.values()), lit(1.0)).alias("risk"),
            *(prob.alias(name) for name, prob in offence_probs.items()),
        )
    )


def triage_quality(predictions: DataFrame) -> DataFrame:
    """Compute `precision` and `recall` for each verdict on the test split."""

    def build_one_vs_rest(verdict: str) -> Column:
        return record(
            verdict=verdict,
            given=col("verdict") == verdict,
            predicted=col("likely_verdict") == verdict,
        )

    test_df = predictions.filter(
        (col("split") == "test") & col("verdict").isin(*VERDICTS)
    )
    return (
        test_df.select(explode_records(map(build_one_vs_rest, VERDICTS)))
        .groupBy("verdict")
        .agg(
            count_if("given").alias("test_accounts"),
            expr(
                "try_divide(count_if(given AND predicted), count_if(predicted)) AS precision"
            ),
            expr(
                "try_divide(count_if(given AND predicted), count_if(given)) AS recall"
            ),
        )
    )


def account_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed account's final moderator verdict, and whether an appeal overturned the first one."""
    return resolve_verdicts(*load(spark, data_dir, ACCOUNT_REVIEWS))


def triage_ranked_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on moderator verdicts and score how likely each ranked account is to be a bot, cheat or shared login.

    Accounts without a verdict get the split `open`; sorted by `risk`, they form the review queue. Of the labelled
    accounts, 30% are held out to evaluate the model.
    """
    source, target = open_source_and_target(spark, data_dir, output_dir)
    accounts = materialize(
        compute_conduct_features(
            materialize(aggregate_ranked_sessions(source.read(RANKED_EVENTS)))
        )
    )
    split = when(
        uniform_hash(lit(SEED), "player_id") < _TRAIN_FRACTION, "train"
    ).otherwise("test")
    labelled_df = resolve_verdicts(source.read(ACCOUNT_REVIEWS)).filter(
        all_not_null("verdict")
    )
    verdicts = labelled_df.select("player_id", split.alias("split"), "verdict")

    model = fit_triage(accounts, verdicts.filter("split = 'train'"))
    model.write().overwrite().save(target.location("triage", "model"))
    scored_df = (
        score_conduct(model, accounts)
        .join(verdicts, "player_id", "left")
        .fillna({"split": "open"})
    )
    predictions = target.save(scored_df, "ranked_triage")
    target.save(triage_quality(predictions), "triage_quality")
    return predictions
