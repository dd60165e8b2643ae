"""Uplift modelling to find the experiment variant that maximizes revenue for each player segment."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    log,
    max_by,
    pmod,
    sqrt,
    struct,
    to_date,
    transform,
    try_divide,
    var_samp,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.analytics.experiments import VARIANT_KEY, CONTROL, participant_revenue
from playtally.functions.columns import total, uniform_hash
from playtally.functions.money import cents_to_euros
from playtally.game import SEED
from playtally.operators.facts import player_days, valid_purchases
from playtally.operators.frames import union_by_name
from playtally.operators.joins import lookup_join
from playtally.sources.schema import (
    DOUBLE,
    EXPERIMENT_ASSIGNMENTS,
    OFFER_ASSIGNMENTS,
    PLAYERS,
    PURCHASES,
    SESSIONS,
    TEXT,
    WEBSHOP_PURCHASES,
    Table,
)
from playtally.sources.scratch import materialize
from playtally.sources.tables import DataSet, create_empty_df, open_source_and_target

# The persisted model.
RULES = Table(
    "uplift_rules",
    {
        "experiment_name": TEXT,
        "traits": "array<string>",
        "recommended_variant": TEXT,
        "uplift_eur": DOUBLE,
    },
)

_TRAIN_FRACTION = 0.7
_RECENT_DAYS = 14

# Regularization: an effect observed in this many players is shrunk by half, so one high spender cannot dominate.
_PRIOR_PLAYERS = 200
# One in three training players is held out for validation. A recommendation is kept only if its uplift on the
# validation set exceeds the minimum z-score.
_VALIDATION_ONE_IN = 3
_MIN_VALIDATION_Z_SCORE = 2.5


def build_uplift_examples(
    assignments: DataFrame,
    players: DataFrame,
    sessions: DataFrame,
    purchases: DataFrame,
    seed: int = SEED,
    *,
    sales: DataFrame | None = None,
) -> DataFrame:
    """Build one row per experiment and participant: `variant`, post-assignment `revenue_eur`, `split` and `traits`.

    To avoid leaking the treatment effect, traits use only the player profile and the days before assignment.

    Args:
        sales: Purchases to count as revenue, if the experiment targets a shop other than the in-game one.
    """
    outcomes = materialize(
        participant_revenue(purchases if sales is None else sales, assignments)
    )
    purchases_by_day = valid_purchases(purchases).groupBy(
        "player_id", to_date("purchase_time_utc").alias("day")
    )
    daily_activity = union_by_name(
        [
            player_days(sessions).withColumn("played", lit(1)),
            purchases_by_day.agg(F.sum("price_eur").alias("spent")),
        ]
    )
    pre_assignment_df = (
        daily_activity.join(outcomes, "player_id")
        .filter(col("day") < to_date("assigned_at_utc"))
        .groupBy("experiment_name", "player_id")
        .agg(
            total("played", datediff("assigned_at_utc", "day") <= _RECENT_DAYS).alias(
                "recent_days"
            ),
            cents_to_euros(F.sum("spent")).alias("earlier_eur"),
        )
    )
    traits = {
        "all": lit(""),
        "platform": col("platform"),
        "channel": col("acquisition_channel"),
        "activity": _log_bucket("recent_days", base=3),
        "spend": _log_bucket("earlier_eur", base=10),
        # These flags pool the buckets above, each of which may have too few players to detect an effect.
        "active": zeroifnull("recent_days") > 0,
        "payer": zeroifnull("earlier_eur") > 0,
    }
    return (
        outcomes.join(pre_assignment_df, ["experiment_name", "player_id"], "left")
        .join(players, "player_id", "left")
        .select(
            *VARIANT_KEY,
            "player_id",
            cents_to_euros("cents").alias("revenue_eur"),
            when(uniform_hash(lit(seed), "player_id") < _TRAIN_FRACTION, "train")
            .otherwise("test")
            .alias("split"),
            array(
                *(concat_ws("=", lit(name), value) for name, value in traits.items())
            ).alias("traits"),
        )
    )


def _log_bucket(amount: str, base: int) -> Column:
    """Bucket `amount` on a log scale: 0 for null or non-positive values, then one bucket per power of `base`."""
    return ceil(log(float(base), greatest(amount, lit(0)) + 1))


def _with_interaction_terms(rows: DataFrame) -> DataFrame:
    """Add `terms`: for each trait, a per-experiment main effect and a variant interaction that captures uplift."""
    main_effects = transform(
        "traits", lambda trait: concat_ws("|", "experiment_name", trait)
    )
    interactions = transform(main_effects, lambda term: concat_ws("|", term, "variant"))
    return rows.withColumn("terms", concat(main_effects, interactions))


def _fit_revenue(groups: DataFrame) -> PipelineModel:
    """Fit a ridge regression of each group's mean revenue (`label`) on its terms, weighted by `players`."""
    player_count, mean, mean_square, max_vocab_size = groups.selectExpr(
        "sum(players)",
        "sum(players * label) / sum(players)",
        "sum(players * label * label) / sum(players)",
        "sum(2 * size(traits))",
    ).first()
    # Spark divides the penalty by the label's standard deviation.
    reg_param = _PRIOR_PLAYERS / player_count * math.sqrt(max(mean_square - mean**2, 0))
    stages = [
        CountVectorizer(
            inputCol="terms", outputCol="features", vocabSize=max_vocab_size
        ),
        LinearRegression(
            weightCol="players", regParam=reg_param, standardization=False
        ),
    ]
    return Pipeline(stages=stages).fit(_with_interaction_terms(groups))


def fit_rules(examples: DataFrame, min_players: int = 50) -> DataFrame:
    """Fit `RULES`: the best variant and its uplift over control for each experiment and combination of traits.

    A single regression of revenue on traits and trait-variant interactions covers all experiments. Players with
    the same traits have identical features, so it is fitted on group means. A variant is considered only if at
    least `min_players` of the players used for fitting received it. The maximum of several noisy estimates is
    biased upwards, so a rule falls back to control unless the held-out validation set confirms the variant.
    """
    is_train = col("split") == "train"
    is_validation = pmod(xxhash64("player_id"), lit(_VALIDATION_ONE_IN)) == 0
    candidate_rules = materialize(
        _propose_rules(examples, is_train & ~is_validation, min_players)
    )
    validation_results = _validate_variants(
        apply_rules(examples.filter(is_train & is_validation), candidate_rules)
    )
    return candidate_rules.join(
        validation_results, ["experiment_name", "recommended_variant"], "left"
    ).select(
        "experiment_name",
        "traits",
        when(col("confirmed"), col("recommended_variant"))
        .otherwise(CONTROL)
        .alias("recommended_variant"),
        when(col("confirmed"), col("uplift_eur")).otherwise(0.0).alias("uplift_eur"),
    )


def _validate_variants(recommendations: DataFrame) -> DataFrame:
    """Test whether each experiment's recommended variants significantly beat control among the players they target."""
    treatment_revenue, control_revenue = (
        when(col("assigned_variant") == variant, col("revenue_eur"))
        for variant in (col("recommended_variant"), CONTROL)
    )
    variance = sum(
        try_divide(var_samp(revenue), count(revenue))
        for revenue in (treatment_revenue, control_revenue)
    )
    is_significant = avg(treatment_revenue) - avg(
        control_revenue
    ) > _MIN_VALIDATION_Z_SCORE * sqrt(variance)
    return recommendations.groupBy("experiment_name", "recommended_variant").agg(
        is_significant.alias("confirmed")
    )


def _propose_rules(
    examples: DataFrame, is_train: Column, min_players: int
) -> DataFrame:
    is_control = col("variant") == CONTROL
    groups = materialize(
        examples.groupBy(*VARIANT_KEY, "traits").agg(
            count_if(is_train).alias("players"),
            avg(when(is_train, col("revenue_eur"))).alias("label"),
        )
    )
    train_df = groups.filter("players > 0")
    if train_df.isEmpty():
        return create_empty_df(examples.sparkSession, RULES)

    eligible_variants = (
        groups.groupBy(*VARIANT_KEY)
        .agg(F.sum("players").alias("players"))
        .filter(col("players") >= min_players)
    )
    variants_by_experiment = eligible_variants.groupBy("experiment_name").agg(
        collect_set("variant").alias("variants")
    )
    candidates = (
        groups.select("experiment_name", "traits")
        .distinct()
        .join(variants_by_experiment, "experiment_name")
        .withColumn("variant", explode(array_union("variants", lit([CONTROL]))))
    )
    return (
        _fit_revenue(train_df)
        .transform(_with_interaction_terms(candidates))
        .groupBy("experiment_name", "traits")
        .agg(
            max_by("variant", struct("prediction", is_control, "variant")).alias(
                "recommended_variant"
            ),
            (F.max("prediction") - F.max(when(is_control, col("prediction")))).alias(
                "uplift_eur"
            ),
        )
    )


def apply_rules(examples: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each player's `recommended_variant` and `uplift_eur`, defaulting to control when no rule matches."""
    assigned_df = examples.withColumnRenamed("variant", "assigned_variant")
    joined_df = lookup_join(assigned_df, rules, ["experiment_name", "traits"], "left")
    return joined_df.fillna({"recommended_variant": CONTROL, "uplift_eur": 0.0})


def estimate_policy_value(recommendations: DataFrame) -> DataFrame:
    """Estimate the recommendations' per-player revenue gain over control for each experiment, using the test split.

    Assignment was randomized, so each variant's players represent everyone who would be targeted with it, and the
    control group provides the counterfactual. A few high spenders can cause a spurious effect, so `roll_out`
    is true only if the gain exceeds twice its standard error.
    """
    is_control = col("assigned_variant") == CONTROL
    is_recommended = col("assigned_variant") == col("recommended_variant")
    effect = col("revenue_eur") * (is_recommended.cast("int") - is_control.cast("int"))
    variant_stats = (
        recommendations.filter("split = 'test'")
        .groupBy("experiment_name", "assigned_variant")
        .agg(
            count("*").alias("players"),
            avg("revenue_eur").alias("mean_eur"),
            avg(effect).alias("effect"),
            (var_samp(effect) / count("*")).alias("variance"),
        )
    )
    experiment_stats = variant_stats.groupBy("experiment_name").agg(
        F.sum("players").alias("test_players"),
        F.max(when(is_control, col("mean_eur"))).alias("control_eur"),
        F.sum("effect").alias("gain_eur"),
        sqrt(F.sum("variance")).alias("gain_error_eur"),
    )
    is_significant = expr("control_eur IS NOT NULL AND gain_eur > 2 * gain_error_eur")
    return experiment_stats.withColumn("roll_out", is_significant.eqNullSafe(True))


def variant_uplift_targeting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the variant with the highest expected revenue per player, and whether the test split confirms the gain."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    return _run_targeting(
        build_uplift_examples(
            *map(source.read, (EXPERIMENT_ASSIGNMENTS, PLAYERS, SESSIONS, PURCHASES))
        ),
        target,
    )


def target_mailed_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mailed offer (or no offer) with the highest expected web shop revenue for each player."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    tables = map(source.read, (OFFER_ASSIGNMENTS, PLAYERS, SESSIONS, PURCHASES))
    return _run_targeting(
        build_uplift_examples(*tables, sales=source.read(WEBSHOP_PURCHASES)), target
    )


def _run_targeting(examples: DataFrame, target: DataSet) -> DataFrame:
    """Fit the rules and save them, along with their test-split evaluation and the per-player recommendations."""
    examples = materialize(examples)
    target.write(fit_rules(examples), RULES)
    recommendations = apply_rules(examples, target.read(RULES)).drop("traits")
    rollout_flags = target.save(
        estimate_policy_value(recommendations), "uplift_quality"
    ).select("experiment_name", "roll_out")
    result_df = lookup_join(
        recommendations, rollout_flags, "experiment_name", "left", skewed_like=examples
    ).fillna(False)
    return target.save(result_df, "variant_targeting")
