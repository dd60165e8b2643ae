"""Predicting churn, first purchase and lifetime value from a player's early activity."""

from collections.abc import Callable

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
)

from playtally.functions.columns import total
from playtally.models import newcomers
from playtally.session import run_concurrently, persisted
from playtally.sources.schema import GAME_EVENTS, PLAYERS, PURCHASES, SESSIONS
from playtally.sources.scratch import materialize
from playtally.sources.tables import DataSet, open_source_and_target

_PROFILE_HASH_BUCKETS = 128
_L2_PENALTY = 0.01

# Evaluation metrics are computed over log-scale score bins of this width, which keeps the row count small.
_SCORE_BIN_WIDTH = 0.001


def fit_probability(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression for a binary label on the labelled training examples."""
    return PipelineModel(
        _fit_logistic_stages(
            _filter_labelled_train(examples), col("label"), "prediction"
        )
    )


def fit_amount(examples: DataFrame) -> PipelineModel:
    """Fit a hurdle model for a zero-inflated amount: P(amount > 0) times the expected amount when it is positive.

    The amount model is trained only on payers, who are few, so it uses just two features.
    """
    train_df = _filter_labelled_train(examples)
    is_payer = col("label") > 0
    assembler = VectorAssembler(inputCols=["x_euros", "x_sessions"], outputCol="sizing")
    amount_model = _fit_glm(
        assembler.transform(train_df.filter(is_payer)),
        "sizing",
        col("label"),
        "gamma",
        "log",
    )
    combiner = SQLTransformer(
        statement="SELECT *, chance * size AS prediction FROM __THIS__"
    )
    return PipelineModel(
        [
            *_fit_logistic_stages(train_df, is_payer, "chance"),
            assembler,
            amount_model.setPredictionCol("size"),
            combiner,
        ]
    )


def _filter_labelled_train(examples: DataFrame) -> DataFrame:
    return examples.filter("split = 'train' AND label IS NOT NULL")


def _fit_logistic_stages(
    train_df: DataFrame, outcome: Column, output: str
) -> list[Transformer]:
    feature_cols = [
        name for name in train_df.columns if name.startswith(newcomers.FEATURE_PREFIX)
    ]
    encoders = [
        FeatureHasher(
            inputCols=list(newcomers.PROFILE_COLUMNS),
            outputCol="profile",
            numFeatures=_PROFILE_HASH_BUCKETS,
        ),
        VectorAssembler(inputCols=[*feature_cols, "profile"], outputCol="features"),
    ]
    logistic_model = _fit_glm(
        PipelineModel(encoders).transform(train_df),
        "features",
        outcome,
        "binomial",
        "logit",
    )
    return [*encoders, logistic_model.setPredictionCol(output)]


def _fit_glm(
    rows: DataFrame, features_col: str, outcome: Column, family: str, link: str
) -> GeneralizedLinearRegressionModel:
    """Fit an L2-regularised generalised linear model, which needs only a few passes over the data."""
    train_df = rows.select(
        features_col, outcome.cast("double").alias("outcome"), lit(1.0).alias("weight")
    )
    # Two low-weight pseudo-observations keep the fit well defined for empty input, one class or a constant feature.
    num_features = rows.schema[features_col].metadata["ml_attr"]["num_attrs"]
    pseudo_features = array_to_vector(
        array_repeat(col("id").cast("double"), num_features)
    )
    pseudo_observations = rows.sparkSession.range(2, numPartitions=1).select(
        pseudo_features, lit(0.5), lit(0.01)
    )
    regression = GeneralizedLinearRegression(
        family=family,
        link=link,
        featuresCol=features_col,
        labelCol="outcome",
        weightCol="weight",
        regParam=_L2_PENALTY,
    )
    with persisted(train_df.union(pseudo_observations)) as weighted_df:
        return regression.setTol(1e-4).fit(weighted_df)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return `player_id`, `split`, `label` and the model's `prediction`. Load saved models with `PipelineModel.load`."""
    return model.transform(examples).select("player_id", "split", "label", "prediction")


def evaluate_holdout(scored: DataFrame) -> DataFrame:
    """Return one row of calibration and ranking metrics for the labelled test players.

    `auc` is the probability that a player with a positive label is scored above one without. `top_fifth_share`
    is the share of the label total captured by the top-scoring 20% of players.
    """
    score_bins = (
        scored.filter("split = 'test' AND label IS NOT NULL")
        .withColumn("label", col("label").cast("double"))
        .groupBy("split", floor(log("prediction") / _SCORE_BIN_WIDTH).alias("band"))
        .agg(
            count("*").alias("players"),
            count_if(col("label") > 0).alias("positives"),
            F.sum("label").alias("actual"),
            F.sum("prediction").alias("predicted"),
        )
    )
    split_window = Window.partitionBy("split")
    cumulative_window = split_window.orderBy(desc("band"))
    remaining_top_slots = (
        F.sum("players").over(split_window) / 5
        - F.sum("players").over(cumulative_window)
        + col("players")
    )
    ranked = score_bins.withColumns(
        {
            "negatives": expr("double(players - positives)"),
            "positives_above": F.sum("positives").over(cumulative_window)
            - col("positives") / 2,
            "in_top_fifth": least(
                greatest(remaining_top_slots / col("players"), lit(0)), lit(1)
            ),
        }
    )
    return ranked.select(
        total("players").alias("test_players"),
        total("positives").alias("positives"),
        expr("sum(actual) / sum(players) AS mean_actual"),
        expr("sum(predicted) / sum(players) AS mean_predicted"),
        expr(
            "try_divide(sum(negatives * positives_above), sum(negatives) * sum(positives)) AS auc"
        ),
        expr("try_divide(sum(actual * in_top_fifth), sum(actual)) AS top_fifth_share"),
    )


def _train_and_score(
    examples: DataFrame,
    fit_fn: Callable[[DataFrame], PipelineModel],
    name: str,
    target: DataSet,
) -> DataFrame:
    """Fit a model, save `<name>.model` and `<name>_quality.parquet`, and score every example."""
    examples = materialize(examples)
    model = fit_fn(examples)
    scored = score(model, examples)
    write_tasks = (
        lambda: model.write().overwrite().save(target.location(name, "model")),
        lambda: target.save(evaluate_holdout(scored), f"{name}_quality"),
    )
    run_concurrently(target.spark, lambda write: write(), write_tasks)
    return scored


def predict_churn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict from each player's first week the probability that they are inactive for the next two weeks."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    examples = newcomers.build_churn_examples(*map(source.read, (SESSIONS, PLAYERS)))
    return _train_and_score(examples, fit_probability, "churn", target).toDF(
        "player_id", "split", "churned", "churn_probability"
    )


def predict_first_purchase(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict from each non-payer's first three days the probability of a first purchase in the next 30 days."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    examples = newcomers.build_first_purchase_examples(
        *map(source.read, (SESSIONS, GAME_EVENTS, PURCHASES, PLAYERS))
    )
    scored = _train_and_score(examples, fit_probability, "first_purchase", target)
    return scored.toDF("player_id", "split", "converted", "purchase_probability")


def predict_ltv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict from each player's first week their expected subsequent spend in euros through their 60th day."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    examples = newcomers.build_lifetime_value_examples(
        *map(source.read, (SESSIONS, PURCHASES, PLAYERS))
    )
    return _train_and_score(examples, fit_amount, "ltv", target).toDF(
        "player_id", "split", "actual_eur", "predicted_eur"
    )
