"""K-means engagement segmentation of players by session frequency and duration."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    to_date,
)

from playtally.functions.columns import record, total
from playtally.game import SEED
from playtally.operators.facts import latest_valid_sessions, played_seconds
from playtally.session import run_concurrently, persisted
from playtally.sources.schema import SESSIONS, TEXT, Table
from playtally.sources.scratch import materialize
from playtally.sources.tables import (
    create_empty_df,
    create_small_df,
    open_source_and_target,
)

SEGMENTS = ("casual", "midcore", "heavy")
ENGAGEMENT_METRICS = ("active_days", "sessions_per_day", "minutes_per_session")

_KMEANS_RUNS = 3
_MIN_TASKS = 4
_MAX_TASKS = 4096
_PLAYERS_PER_TASK = 100_000

# The persisted model. Each engagement metric is scaled to a feature as (ln(1 + metric) - mean) * factor.
SEGMENT_CENTRES = Table(
    "segment_centres",
    {
        "segment": TEXT,
        "centre": "array<double>",
        "mean": "array<double>",
        "factor": "array<double>",
    },
)


def compute_engagement(sessions: DataFrame) -> DataFrame:
    """Compute the `ENGAGEMENT_METRICS` for each player with at least one valid session."""
    active_days = count_distinct(to_date("session_start_utc"))
    session_count = count("*")
    return (
        latest_valid_sessions(sessions)
        .groupBy("player_id")
        .agg(
            active_days.alias("active_days"),
            (session_count / active_days).alias("sessions_per_day"),
            (total(played_seconds()) / 60 / session_count).alias("minutes_per_session"),
        )
    )


def _scaled_features(mean: list[float], factor: list[float]) -> list[Column]:
    return [
        (log1p(name) - shift) * scale
        for name, shift, scale in zip(ENGAGEMENT_METRICS, mean, factor)
    ]


def fit_segments(players: DataFrame, seed: int = SEED) -> DataFrame:
    """Fit `SEGMENT_CENTRES` on `compute_engagement` output. Identical players may yield fewer than three centres."""
    spark = players.sparkSession
    log_metrics = [log1p(name) for name in ENGAGEMENT_METRICS]
    stats = players.agg(
        count("*"), array(*map(avg, log_metrics)), array(*map(stddev_pop, log_metrics))
    )
    player_count, mean, stddevs = stats.first()
    if player_count == 0:
        return create_empty_df(spark, SEGMENT_CENTRES)
    factor = [1 / stddev if stddev > 1e-9 else 0.0 for stddev in stddevs]
    centres = _fit_centres(players, _scaled_features(mean, factor), seed)
    return create_small_df(
        spark,
        SEGMENT_CENTRES,
        [(*pair, mean, factor) for pair in zip(SEGMENTS, centres)],
    )


def _fit_centres(
    players: DataFrame, feature_cols: list[Column], seed: int
) -> list[list[float]]:
    """Return the centres of the lowest-cost k-means run, sorted by each cluster's mean active days.

    Several runs are needed because a single run may give an outlier, such as the guest account, its own cluster.
    """
    spark = players.sparkSession
    # Seeded initialization samples rows by position, so repartition and sort to make it independent of input order.
    num_partitions = min(_MIN_TASKS + players.count() // _PLAYERS_PER_TASK, _MAX_TASKS)
    sorted_df = players.repartition(num_partitions, "player_id").sortWithinPartitions(
        "player_id"
    )
    with persisted(
        sorted_df.select(
            "active_days", array_to_vector(array(*feature_cols)).alias("features")
        )
    ) as features_df:

        def fit_kmeans(seed_offset: int) -> KMeansModel:
            # The default solver fails when there are fewer distinct points than clusters.
            return KMeans(
                k=len(SEGMENTS),
                seed=seed + seed_offset,
                maxIter=100,
                tol=0.005,
                solver="row",
            ).fit(features_df)

        best_model = min(
            run_concurrently(spark, fit_kmeans, range(_KMEANS_RUNS)),
            key=lambda model: model.summary.trainingCost,
        )
        mean_days = dict(
            best_model.transform(features_df)
            .groupBy("prediction")
            .avg("active_days")
            .collect()
        )
    centres = [centre.tolist() for centre in best_model.clusterCenters()]
    return [
        centre
        for _, centre in sorted(
            (days, centres[cluster]) for cluster, days in mean_days.items()
        )
    ]


def assign_segments(players: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the `segment` of the nearest cluster centre to each row of `compute_engagement` output."""

    def build_candidate(row: Row) -> Column:
        squared_distance = sum(
            (feature - centre) ** 2
            for feature, centre in zip(
                _scaled_features(row.mean, row.factor), row.centre
            )
        )
        return record(distance=squared_distance, segment=row.segment)

    candidates = [build_candidate(row) for row in centres.head(len(SEGMENTS))]
    nearest_segment = (
        array_min(array(*candidates))["segment"] if candidates else lit(None).cast(TEXT)
    )
    return players.withColumn("segment", nearest_segment)


def cluster_players(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Cluster players into casual, midcore and heavy segments, and save the centres for scoring new players."""
    source, target = open_source_and_target(spark, data_dir, output_dir)
    players = materialize(compute_engagement(source.read(SESSIONS)))
    target.write(fit_segments(players, seed), SEGMENT_CENTRES)
    return assign_segments(players, target.read(SEGMENT_CENTRES))
