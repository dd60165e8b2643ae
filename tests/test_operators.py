"""Tests for the shared operators: correctness against brute force, and partition balance under key skew."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from playtally.analytics.queries import team_monthly_activity
from playtally.operators import prepare
from playtally.operators.frames import bounded_sample
from playtally.operators.graph import connected_components, page_rank
from playtally.operators.intervals import (
    OPEN_END,
    find_covering_intervals,
    label_points,
)
from playtally.operators.joins import lookup_join, resolve_duplicates, tiled_join
from playtally.operators.running import exact_medians, with_preceding_aggregates
from playtally.operators.sampling import draw_variants, sample_daily
from playtally.sources.schema import MATCH_REPORTS, SESSION_REPORTS
from playtally.sources.scratch import materialize
from tests.support import (
    assert_matches_sql_definition,
    assert_rows_equal,
    parse_timestamp,
    exact_page_rank,
    make_df,
    settings,
    unreadable,
    write_data_set,
)

ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share key 0 and one `time`; some keys and values are null."""
    return spark.range(ROWS).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 997 END AS key",
        "IF(id % 3 = 0, 0, hash(id) % 50) AS time",
        "id",
        "IF(id % 7 = 0, NULL, hash(id, 1) % 100) AS value",
    )


@pytest.fixture
def eight_tasks(spark, no_broadcast):
    """Disable AQE partition coalescing so that skew can be measured on small shuffles."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def max_partition_share(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_running_aggregates_match_native_window(skewed):
    window = (
        Window.partitionBy("key")
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "*", zeroifnull(F.sum("value").over(window)), F.max("value").over(window)
    )
    actual = with_preceding_aggregates(
        skewed,
        ["key"],
        ["time", "id"],
        sums={"sum": col("value")},
        maxima={"max": col("value")},
    )
    assert_rows_equal(actual, expected.collect())


def test_running_aggregates_spread_hot_key_across_partitions(skewed, eight_tasks):
    assert max_partition_share(skewed.repartition("key")) > 1 / 3
    assert (
        max_partition_share(
            with_preceding_aggregates(
                skewed, ["key"], ["time", "id"], sums={"n": lit(1)}
            )
        )
        < 0.2
    )


def test_medians_are_exact(skewed):
    values_by_key = defaultdict(list)
    for row in skewed.filter("value IS NOT NULL").collect():
        values_by_key[row.key].append(row.value)
    expected = [
        (key, float(statistics.median(values))) for key, values in values_by_key.items()
    ]
    assert_rows_equal(exact_medians(skewed, ["key"], "value"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_native_join(spark, skewed, no_broadcast, how):
    dimension = spark.range(0, 1000).selectExpr("int(id % 500) AS key", "id AS detail")
    assert_rows_equal(
        lookup_join(skewed, dimension, "key", how),
        skewed.join(dimension, "key", how).collect(),
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, eight_tasks, hot_key
):
    facts = skewed.withColumn("key", expr(f"IF(key = 0, {hot_key}, key)"))
    assert (
        max_partition_share(
            lookup_join(
                facts,
                spark.range(1000).selectExpr("id AS key", "-id AS x"),
                "key",
                "left",
            )
        )
        < 0.2
    )


def test_lookup_join_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, "key", "full")


def test_tiled_join_emits_each_pair_once_and_spreads_hot_key(spark, monkeypatch):
    monkeypatch.setattr("playtally.operators.joins._TILE_ROWS", 16)
    df = spark.range(300).selectExpr(
        "IF(id < 200, 0, id DIV 2) AS key", "IF(id < 200, 200, 2) AS size", "id"
    )
    pairs = tiled_join(df, df.withColumnRenamed("id", "other"), "key", "size")
    assert pairs.count() == pairs.distinct().count() == 200**2 + 50 * 2**2
    assert max_partition_share(pairs) < 0.3


def test_sample_is_bounded_and_uniform(skewed):
    sample = bounded_sample(skewed, 600, xxhash64("id")).collect()
    assert len({row.id for row in sample}) == 600
    assert sum(row.key == 0 for row in sample) == pytest.approx(200, abs=50)


@pytest.mark.parametrize(
    "interval_count", [60, 400], ids=["few_per_key", "many_per_key"]
)
def test_interval_lookups_match_brute_force(spark, interval_count):
    rng = random.Random(3)
    starts = [rng.randrange(200) for _ in range(interval_count)]
    ends = [
        OPEN_END if rng.random() < 0.01 else start + rng.choice([-1, 0, 1, 2, 3, 8, 64])
        for start in starts
    ]
    intervals = [
        (rng.choice([1, 1, 2, 3]), start, end, rng.randrange(1000))
        for start, end in zip(starts, ends)
    ]
    points = [
        (key, tick, copy)
        for key in (1, 2, 4)
        for tick in range(280)
        for copy in range(2)
    ]
    labels_by_point = {
        point: [
            label
            for key, start, end, label in intervals
            if key == point[0] and start <= point[1] < end
        ]
        for point in points
    }
    input_dfs = (
        spark.createDataFrame(points, "key long, tick long, copy long"),
        spark.createDataFrame(intervals, "key long, start long, end long, label long"),
    )
    expected = [
        (*point, len(labels), max(labels))
        for point, labels in labels_by_point.items()
        if labels
    ]
    assert_rows_equal(find_covering_intervals(*input_dfs, "key"), expected)
    assert_rows_equal(
        label_points(*input_dfs, "key"), [(*row[:3], row[4]) for row in expected]
    )


def test_wide_compressible_dimension_is_not_broadcast(spark, skewed):
    wide_df = materialize(
        spark.range(900).selectExpr("id AS key", "array_repeat(0D, 6000) AS zeros")
    )
    for dimension, should_broadcast in [
        (wide_df, False),
        (wide_df.selectExpr("key", "slice(zeros, 1, 5) AS zeros"), True),
    ]:
        plan = (
            lookup_join(skewed, dimension, "key", "left")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert ("BroadcastExchange" in plan) == should_broadcast


def test_derived_dimension_is_not_recomputed_after_size_check(spark, skewed, tmp_path):
    spark.range(100).selectExpr("id % 10 AS key", "string(id) AS name").write.parquet(
        str(tmp_path / "names")
    )
    dimension = (
        spark.read.parquet(str(tmp_path / "names"))
        .groupBy("key")
        .agg(F.max("name").alias("name"))
    )
    expected = skewed.join(dimension, "key").collect()
    actual = lookup_join(skewed, dimension, "key")
    with unreadable(tmp_path.rglob("part-*")):
        assert_rows_equal(actual, expected)


def test_team_activity_handles_player_with_many_memberships(spark, tmp_path):
    hours = [
        parse_timestamp("2025-01-01") + timedelta(hours=hour) for hour in range(2010)
    ]
    memberships = [
        {
            "membership_id": i,
            "team_id": i % 7,
            "joined_at_utc": hours[2 * i],
            "left_at_utc": hours[2 * i + i % 5],
        }
        for i in range(1000)
    ]
    sessions = [
        {"session_id": i, "session_start_utc": start, "duration_sec": 60}
        for i, start in enumerate(hours)
    ]
    data_dir = write_data_set(
        tmp_path,
        teams=[{"team_id": team} for team in range(7)],
        team_memberships=[membership | {"player_id": 1} for membership in memberships],
        sessions=[session | {"player_id": 1} for session in sessions],
    )
    assert_matches_sql_definition(
        team_monthly_activity(spark, data_dir), team_monthly_activity, data_dir
    )


def test_connected_components_handles_long_chains_and_stars(spark, no_broadcast):
    chain = random.Random(5).sample(range(-100, 100), 200)
    star = [(5000, leaf) for leaf in range(1000, 1300)]
    edges = [*zip(chain, chain[1:]), *star, *star[:9], (7000, 7000)]
    actual = connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    expected = [(node, -100) for node in range(-99, 100)] + [
        (node, 1000) for node in [*range(1001, 1300), 5000]
    ]
    assert_rows_equal(actual, expected)


def test_page_rank_is_within_tolerance_with_hub_rank_sink_and_dangling_nodes(
    spark, no_broadcast
):
    edges = [
        *((0, leaf, 1 + leaf % 3) for leaf in range(1, 60)),
        (1, 0, 1),
        (2, 70, 5),
        (70, 71, 1),
        (71, 70, 1),
    ]
    ranks_df = page_rank(
        spark.range(80).toDF("node"),
        spark.createDataFrame(edges, "source long, target long, weight long"),
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        exact_page_rank(range(80), edges), rel=0.008
    )


def collect_variants(spark, num_players=20_000, **options):
    players = spark.range(num_players).selectExpr(
        "id AS player_id", "TIMESTAMP_NTZ '2025-01-01' AS created_at_utc"
    )
    return dict(
        draw_variants(players, **options).select("player_id", "variant").collect()
    )


def assert_shares(variants, expected_shares):
    counts = Counter(variants)
    assert counts.keys() == expected_shares.keys()
    for name, share in expected_shares.items():
        assert abs(counts[name] - counts.total() * share) < 5 * math.sqrt(
            counts.total() * share * (1 - share)
        )


def test_variant_shares_match_weights(spark):
    assert_shares(
        collect_variants(spark).values(), {"Control": 0.5, "A": 0.25, "B": 0.25}
    )
    assert_shares(
        collect_variants(spark, weights={"x": 0, "y": 3, "z": 1, "w": 0}).values(),
        {"y": 0.75, "z": 0.25},
    )
    assert_shares(
        collect_variants(spark, weights={"x": 0, "y": 0}).values(), {"x": 0.5, "y": 0.5}
    )
    with pytest.raises(ValueError):
        collect_variants(spark, weights={"x": -1, "y": 2})


def test_variants_are_deterministic_and_independent_across_experiments(spark):
    equal_weights = {"x": 1, "y": 1}
    first = collect_variants(spark, weights=equal_weights)
    second = collect_variants(spark, weights=equal_weights, experiment="other")
    assert collect_variants(spark, 500, weights=equal_weights).items() <= first.items()
    assert_shares(
        (first[player] + second[player] for player in first),
        dict.fromkeys(["xx", "xy", "yx", "yy"], 0.25),
    )


def test_daily_samples_have_exact_sizes_regardless_of_row_order(spark):
    quota_by_day = {
        date(2025, 1, day): size
        for day, size in enumerate([0, -3, 1, 7000, 7000, 20_000, 50_000], start=1)
    }
    quotas_df = spark.createDataFrame(quota_by_day.items(), "day date, quota long")
    population_df = spark.range(160_000).selectExpr(
        "date_add(DATE '2025-01-01', int(id % 8)) AS day", "id DIV 8 AS player_id"
    )
    sampled_rows = sample_daily(population_df, quotas_df).collect()
    samples_by_day = defaultdict(set)
    for row in sampled_rows:
        samples_by_day[row.day.day].add(row.player_id)
    assert {day: len(sample) for day, sample in samples_by_day.items()} == {
        3: 1,
        4: 7000,
        5: 7000,
        6: 20_000,
        7: 20_000,
    }
    assert len(samples_by_day[4] & samples_by_day[5]) == pytest.approx(
        7000 * 0.35, abs=200
    )
    assert sum(player < 10_000 for player in samples_by_day[4]) == pytest.approx(
        3500, abs=200
    )
    assert_rows_equal(
        sample_daily(population_df.repartition(3), quotas_df), sampled_rows
    )


def test_session_season_is_derived_from_local_date(spark):
    report = {
        "session_id": 1,
        "player_id": 1,
        "local_start": "2025-03-01 22:30",
        "time_zone": "UTC-8",
        "duration_sec": 10,
    }
    session = prepare.normalize_sessions(
        make_df(spark, SESSION_REPORTS, [report])
    ).first()
    assert (session.session_start_utc, session.session_end_utc) == (
        parse_timestamp("2025-03-02 06:30"),
        parse_timestamp("2025-03-02 06:31"),
    )
    assert (session.duration_sec, session.season_id) == (60, 1)


def test_level_up_takes_effect_from_next_match(spark):
    reports = [
        {
            "match_id": i,
            "player_id": 1,
            "started_at_utc": f"2025-01-0{9 - i}",
            "leveled_up": flag,
        }
        for i, flag in enumerate([0, 1, 0, 1], start=1)
    ]
    reports[2]["ended_at_utc"] = "2025-01-06 00:05"
    events = prepare.match_events(
        prepare.with_running_level(make_df(spark, MATCH_REPORTS, reports))
    )
    assert_rows_equal(
        events.select("event_id", "level"), [(1, 1), (3, 1), (5, 2), (6, 2), (7, 2)]
    )


def test_lookup_join_salts_struct_key_with_mismatched_nullability_and_map_column(
    spark, no_broadcast
):
    facts = spark.range(600).selectExpr(
        "named_struct('part', id % 2) AS key", "map('a', id) AS tags"
    )
    dimension = spark.range(2).selectExpr("named_struct('part', nullif(id, 1)) AS key")
    assert lookup_join(facts, dimension, "key").count() == 300


def test_resolve_duplicates_passes_only_duplicate_keys_to_resolver(spark):
    duplicate_rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c")]
    unique_rows = [(i, "d") for i in range(2, 50)]
    df = spark.createDataFrame(duplicate_rows + unique_rows, "id long, text string")
    resolver_inputs = []
    assert_rows_equal(
        resolve_duplicates(
            df, "id", lambda dup_df: resolver_inputs.append(dup_df) or dup_df.distinct()
        ),
        {*duplicate_rows, *unique_rows},
    )
    assert_rows_equal(resolver_inputs[0], duplicate_rows)
