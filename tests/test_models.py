"""Tests for model quality on held-out players, data leakage and reuse of saved models."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import avg, count, datediff, to_date

from playtally.analytics.queries import ab_revenue_comparison
from playtally.analytics.retention import first_session
from playtally.definitions import definition_sql
from playtally.models import (
    anomalies,
    forecast,
    newcomers,
    offers,
    predictions,
    segments,
    uplift,
)
from playtally.sources.schema import GAME_EVENTS, PLAYERS, PURCHASES, SESSIONS
from playtally.sources.scratch import materialize
from playtally.sources.tables import DataSet, load
from tests.support import assert_rows_equal, parse_timestamp, run_sql, write_data_set

STARTERS_CTE = """
    WITH starters AS (
        SELECT player_id, min(session_start_utc)::DATE AS day0, list(session_start_utc::DATE) AS days,
            if(day0 < DATE '2025-02-01', 'train', 'test') AS split,
            max(max(session_start_utc)::DATE) OVER () - day0 AS age
        FROM sessions
        WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
        GROUP BY player_id
    ), paid AS (
        SELECT DISTINCT purchase_id, player_id, price_eur, purchase_time_utc::DATE - day0 AS paid_at
        FROM purchases JOIN starters USING (player_id)
    )
"""
LABEL_QUERIES = {
    predictions.predict_churn: """
        SELECT player_id, split, if(age >= 20, len([d FOR d IN days IF d - day0 BETWEEN 7 AND 20]) = 0, NULL)
        FROM starters WHERE age >= 6
    """,
    predictions.predict_first_purchase: """
        SELECT player_id, split, if(age >= 32, coalesce(min(paid_at) <= 32, false), NULL)
        FROM starters LEFT JOIN (FROM paid WHERE price_eur > 0) USING (player_id)
        WHERE age >= 2 GROUP BY player_id, split, age HAVING coalesce(min(paid_at) > 2, true)
    """,
    predictions.predict_ltv: """
        SELECT player_id, split, if(age >= 59, coalesce(sum(price_eur), 0) / 100, NULL)
        FROM starters LEFT JOIN (FROM paid WHERE paid_at BETWEEN 7 AND 59) USING (player_id)
        WHERE age >= 6 GROUP BY player_id, split, age
    """,
}
PURCHASE_HISTORIES_SQL = """
    SELECT player_id, list(product_id) FILTER (day < '2025-03-01') AS earlier, list(product_id)
    FROM (
        SELECT player_id, product_id, min(purchase_time_utc) AS day
        FROM purchases JOIN product_catalog ON product_id = 'prod_' || sku
        WHERE player_id IS NOT NULL AND purchase_time_utc IS NOT NULL AND price_eur > 0 GROUP BY ALL
    )
    GROUP BY player_id HAVING earlier IS NOT NULL
"""


def held_out(scored_df):
    holdout_df = scored_df.toDF("player_id", "split", "label", "score").where(
        "split = 'test' AND label IS NOT NULL"
    )
    return holdout_df.toPandas().astype({"label": float})


def compute_auc(pdf):
    positives = pdf.score[pdf.label > 0].to_numpy()
    negatives = pdf.score[pdf.label <= 0].to_numpy()
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.mark.parametrize("job", LABEL_QUERIES, ids=lambda job: job.__name__)
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_prediction_players_and_labels_match_reference_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    rows = job(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows], run_sql(data_dir, STARTERS_CTE + LABEL_QUERIES[job])
    )
    assert all(
        0 <= row[3] <= (np.inf if job is predictions.predict_ltv else 1) for row in rows
    )


def test_churn_model_meets_auc_is_calibrated_and_round_trips(
    spark, large_sample_dir, tmp_path
):
    scored_df = predictions.predict_churn(spark, large_sample_dir, str(tmp_path))
    holdout = held_out(scored_df)
    assert compute_auc(holdout) >= 0.78
    assert holdout.score.mean() == pytest.approx(holdout.label.mean(), abs=0.05)
    metrics = spark.read.parquet(f"{tmp_path}/churn_quality.parquet").first()
    assert (metrics.test_players, metrics.auc) == (
        len(holdout),
        pytest.approx(compute_auc(holdout), abs=0.002),
    )
    examples = newcomers.build_churn_examples(
        *load(spark, large_sample_dir, SESSIONS, PLAYERS)
    )
    assert_rows_equal(
        predictions.score(PipelineModel.load(f"{tmp_path}/churn.model"), examples),
        scored_df.collect(),
    )


def test_first_purchase_model_meets_auc_threshold(spark, large_sample_dir):
    assert (
        compute_auc(
            held_out(predictions.predict_first_purchase(spark, large_sample_dir))
        )
        >= 0.8
    )


def test_ltv_model_ranks_top_spenders_and_estimates_total_revenue(
    spark, large_sample_dir, tmp_path
):
    holdout = held_out(predictions.predict_ltv(spark, large_sample_dir, str(tmp_path)))
    top_share = (
        holdout.nlargest(len(holdout) // 5, "score").label.sum() / holdout.label.sum()
    )
    assert top_share >= 0.7
    assert 0.5 <= holdout.score.sum() / holdout.label.sum() <= 2
    assert spark.read.parquet(
        f"{tmp_path}/ltv_quality.parquet"
    ).first().top_fifth_share == pytest.approx(top_share, abs=0.01)


def test_ltv_model_stays_calibrated_with_few_payers(spark, sample_dir):
    holdout = held_out(predictions.predict_ltv(spark, sample_dir))
    assert 0.5 <= holdout.score.sum() / holdout.label.sum() <= 2


def test_features_do_not_leak_data_after_observation_window(spark, sample_dir):
    sessions, events, purchases, players = load(
        spark, sample_dir, SESSIONS, GAME_EVENTS, PURCHASES, PLAYERS
    )

    def truncate_to_window(df, table, horizon):
        joined_df = df.join(first_session(sessions), "player_id")
        return joined_df.where(
            datediff(to_date(table.time_column), "first_day") <= horizon.observed
        ).drop("first_day")

    def assert_same_features(full_df, truncated_df):
        assert_rows_equal(
            truncated_df.drop("label").where("split = 'train'"),
            full_df.drop("label").where("split = 'train'").collect(),
        )

    observed_sessions = truncate_to_window(sessions, SESSIONS, newcomers.CHURN)
    assert_same_features(
        newcomers.build_churn_examples(sessions, players),
        newcomers.build_churn_examples(observed_sessions, players),
    )
    assert_same_features(
        newcomers.build_lifetime_value_examples(sessions, purchases, players),
        newcomers.build_lifetime_value_examples(
            observed_sessions,
            truncate_to_window(purchases, PURCHASES, newcomers.LIFETIME_VALUE),
            players,
        ),
    )
    tables = [(sessions, SESSIONS), (events, GAME_EVENTS), (purchases, PURCHASES)]
    assert_same_features(
        newcomers.build_first_purchase_examples(sessions, events, purchases, players),
        newcomers.build_first_purchase_examples(
            *(truncate_to_window(*table, newcomers.FIRST_PURCHASE) for table in tables),
            players,
        ),
    )


def test_segments_are_compact_ordered_and_deterministic(
    spark, large_sample_dir, tmp_path
):
    segmented_df = segments.cluster_players(spark, large_sample_dir, str(tmp_path))
    players = segmented_df.toPandas()
    log_metrics = np.log1p(players[list(segments.ENGAGEMENT_METRICS)])
    points = (log_metrics - log_metrics.mean()) / log_metrics.std(ddof=0)
    means = points.groupby(players.segment).mean()
    distances = pd.DataFrame(
        {name: ((points - mean) ** 2).sum(axis=1) for name, mean in means.iterrows()}
    )
    assert (distances.idxmin(axis=1) == players.segment).mean() >= 0.98
    assert distances.min(axis=1).sum() <= 0.6 * (points**2).to_numpy().sum()
    assert (
        tuple(players.groupby("segment").active_days.mean().sort_values().index)
        == segments.SEGMENTS
    )

    metrics_df = segmented_df.drop("segment").repartition(3)
    for centroids in (
        DataSet(spark, str(tmp_path)).read(segments.SEGMENT_CENTRES),
        segments.fit_segments(metrics_df),
    ):
        assert_rows_equal(
            segments.assign_segments(metrics_df, centroids), segmented_df.collect()
        )


def test_engagement_metrics_use_latest_record_per_session(spark, awkward_dir):
    expected_sql = """
        SELECT player_id, count(DISTINCT session_start_utc::DATE) AS days, count(*) / days,
            sum(greatest(duration_sec, 0)) / 60 / count(*)
        FROM (FROM sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) = 1)
        WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
        GROUP BY player_id
    """
    assert_rows_equal(
        segments.cluster_players(spark, awkward_dir).drop("segment"),
        run_sql(awkward_dir, expected_sql),
    )


@pytest.mark.parametrize(
    ("seconds", "names"), [(120, {"casual"}), (240, {"casual", "midcore"})]
)
def test_fewer_than_three_distinct_feature_vectors_yield_fewer_segments(
    spark, tmp_path, seconds, names
):
    durations = [(1, 120), (1, -5), (2, seconds), (2, None)]
    sessions = [
        {
            "session_id": i,
            "player_id": player,
            "session_start_utc": "2025-01-01",
            "duration_sec": duration,
        }
        for i, (player, duration) in enumerate(durations)
    ]
    segmented_df = segments.cluster_players(
        spark, write_data_set(tmp_path, sessions=sessions)
    )
    assert_rows_equal(
        segmented_df.drop("segment"), [(1, 1, 2.0, 1.0), (2, 1, 2.0, seconds / 120)]
    )
    assert {row.segment for row in segmented_df.collect()} == names


def test_recommendations_exclude_owned_products_and_beat_popularity_baseline(
    spark, large_sample_dir, tmp_path
):
    recommendations = (
        offers.recommend_products(spark, large_sample_dir, str(tmp_path))
        .toPandas()
        .sort_values("place")
    )
    recs_by_player = dict(list(recommendations.groupby("player_id")))
    hits = []
    for player, train_products, all_products in run_sql(
        large_sample_dir, PURCHASE_HISTORIES_SQL
    ):
        player_recs = recs_by_player.pop(player)
        assert (
            list(player_recs.place) == [1, 2, 3, 4, 5]
            and player_recs.score.is_monotonic_decreasing
        )
        assert len(set(player_recs.product_id) - set(train_products)) == 5
        if len(all_products) > len(train_products):
            hits.append(player_recs.product_id.isin(all_products).any())
    assert not recs_by_player
    metrics = spark.read.parquet(f"{tmp_path}/offers_quality.parquet").first()
    assert (metrics.test_players, metrics.personal_hit_rate) == (
        len(hits),
        pytest.approx(np.mean(hits)),
    )
    assert metrics.personal_hit_rate >= 1.5 * metrics.popular_hit_rate > 0


def test_recommendations_match_brute_force_even_with_few_candidates(spark, awkward_dir):
    baskets = {
        player: set(train_products)
        for player, train_products, _ in run_sql(awkward_dir, PURCHASE_HISTORIES_SQL)
    }
    catalog = {
        product
        for (product,) in run_sql(
            awkward_dir, "SELECT 'prod_' || sku FROM product_catalog"
        )
    }

    def score(product, basket):
        return np.mean(
            [
                np.mean(
                    [product in other for other in baskets.values() if owned in other]
                )
                for owned in basket
            ]
        )

    recommendations = (
        offers.recommend_products(spark, awkward_dir).orderBy("place").collect()
    )
    assert any(len(catalog - basket) < 5 for basket in baskets.values())
    for player, basket in baskets.items():
        top_scores = sorted(
            (score(product, basket) for product in catalog - basket), reverse=True
        )[:5]
        player_recs = [row for row in recommendations if row.player_id == player]
        assert [row.score for row in player_recs] == pytest.approx(top_scores, abs=1e-6)
        assert [score(row.product_id, basket) for row in player_recs] == pytest.approx(
            top_scores, abs=1e-6
        )


def test_recommendations_support_large_catalog(spark, tmp_path):
    purchased_skus = [(1, 49_998), (1, 49_999), (2, 49_998), (3, 7), (4, 7)]
    data_dir = write_data_set(
        tmp_path,
        product_catalog=[{"sku": f"{i:05}"} for i in range(50_000)],
        purchases=[
            {
                "player_id": player,
                "product_id": f"prod_{sku:05}",
                "purchase_time_utc": "2025-01-01",
                "price_eur": 1,
            }
            for player, sku in purchased_skus
        ],
    )
    player_recs = (
        offers.recommend_products(spark, data_dir)
        .where("player_id = 2")
        .orderBy("place")
        .collect()
    )
    assert [(int(row.product_id[5:]), row.score) for row in player_recs] == [
        (49_999, 0.5),
        (7, 0),
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_forecast_covers_every_test_day_for_countries_with_history(spark, awkward_dir):
    actuals_sql = """
        WITH active AS (
            SELECT DISTINCT upper(trim(p.country_code)) AS country, session_start_utc::DATE AS day, player_id
            FROM sessions JOIN players p USING (player_id)
        ), grid AS (
            SELECT DISTINCT country, (SELECT max(day) FROM active) - unnest(range(14))::INTEGER AS day
            FROM active WHERE active.day <= (SELECT max(day) FROM active) - 14
        )
        SELECT country, day, count(player_id) FROM grid LEFT JOIN active USING (country, day) GROUP BY ALL
    """
    rows = forecast.forecast_dau(spark, awkward_dir).collect()
    assert_rows_equal([row[:3] for row in rows], run_sql(awkward_dir, actuals_sql))
    assert all(0 <= row.forecast_dau < np.inf for row in rows)


def test_forecast_backtest_error_is_bounded_after_launch_period(
    spark, large_sample_dir
):
    dau_df = materialize(
        forecast.dau_by_country(*load(spark, large_sample_dir, SESSIONS, PLAYERS))
    )
    actuals = {(country, day): dau for country, day, dau in dau_df.collect()}
    for fold in range(11):
        forecast_rows = forecast.forecast(
            dau_df, date(2025, 1, 27) + timedelta(weeks=2 * fold), 14
        ).collect()
        pairs = [
            (predicted, actuals.get((country, day), 0))
            for country, day, predicted in forecast_rows
        ]
        assert sum(abs(predicted - actual) for predicted, actual in pairs) <= 0.3 * sum(
            actual for _, actual in pairs
        )


def test_forecast_error_is_bounded_on_held_out_days(spark, large_sample_dir):
    holdout = forecast.forecast_dau(spark, large_sample_dir).toPandas()
    assert (holdout.groupby("country_code").day.nunique() == 14).all()
    assert (
        holdout.forecast_dau - holdout.actual_dau
    ).abs().sum() <= 0.25 * holdout.actual_dau.sum()


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    first_day = date(2025, 3, 3)
    history_days = [first_day - timedelta(days=lag) for lag in range(1, 50)]
    rows = [("DE", day, 2000 if day.weekday() >= 5 else 1000) for day in history_days]
    rows += [
        ("DE", first_day, 9999),
        ("NEW", first_day, 5),
        ("GONE", history_days[-1], 5),
    ]
    forecast_df = forecast.forecast(
        spark.createDataFrame(rows, "country_code string, day date, dau long"),
        first_day,
        7,
    )
    predicted = [
        row.forecast_dau for row in forecast_df.orderBy("country_code", "day").collect()
    ]
    assert predicted[:7] == pytest.approx([1000] * 5 + [2000] * 2, rel=0.01)
    assert len(predicted) == 14 and all(0 < dau < 0.01 for dau in predicted[7:])


def test_injected_anomalies_are_flagged_with_correct_type(spark, tmp_path):
    shared_login = 1
    cheater = 2
    refund_abuser = 3
    bot = 4
    idle_player = 5
    starts = [
        (player, parse_timestamp("2025-01-01 18:00") + timedelta(days=day))
        for player in range(200)
        for day in range(5)
    ]
    starts += [(shared_login, start) for _, start in starts[:300]]
    starts += [
        (bot, parse_timestamp("2025-01-06") + timedelta(hours=hour))
        for hour in range(24 * 9)
    ]
    # The idle player leaves one session open for three days, which alone must not be flagged.
    duration_overrides = {5 * idle_player: 72 * 3600}
    results = [
        (player, outcome, 20) for player in range(200) for outcome in ("win", "loss")
    ] + [(cheater, "win", 9000)]
    data_dir = write_data_set(
        tmp_path,
        sessions=[
            {
                "session_id": i,
                "player_id": player,
                "session_start_utc": start,
                "duration_sec": duration_overrides.get(i, 1800),
            }
            for i, (player, start) in enumerate(starts)
        ],
        game_events=[
            {
                "event_id": i,
                "player_id": player,
                "event_type": "match_end",
                "match_outcome": outcome,
                "soft_delta": reward,
            }
            for i, (player, outcome, reward) in enumerate(results)
        ],
        purchases=[
            {"purchase_id": i, "player_id": refund_abuser, "price_eur": -99}
            for i in range(8)
        ],
    )
    flagged_df = (
        anomalies.flag_unusual_accounts(spark, data_dir)
        .where("flagged")
        .select("player_id", "suspicion")
    )
    assert_rows_equal(
        flagged_df,
        [
            (shared_login, "shared_login"),
            (cheater, "cheat"),
            (refund_abuser, "refund_abuse"),
            (bot, "bot"),
        ],
    )


def test_every_account_with_events_gets_one_finite_score(spark, awkward_dir):
    accounts = anomalies.flag_unusual_accounts(spark, awkward_dir).toPandas()
    event_player_ids = {
        player
        for (player,) in run_sql(awkward_dir, "SELECT player_id FROM game_events")
    } - {None}
    assert accounts.player_id.is_unique and event_player_ids <= set(accounts.player_id)
    assert np.isfinite(
        accounts[["anomaly_score", *anomalies.ANOMALY_TYPE_BY_METRIC]]
    ).all(axis=None)


def test_guest_account_has_top_anomaly_score_and_flag_rate_is_low(
    spark, large_sample_dir
):
    accounts = anomalies.flag_unusual_accounts(spark, large_sample_dir).toPandas()
    ((guest_id,),) = run_sql(large_sample_dir, "SELECT mode(player_id) FROM sessions")
    assert accounts.nlargest(1, "anomaly_score").player_id.item() == guest_id
    assert accounts.flagged.mean() < 0.01


def test_uplift_recommends_best_variant_per_platform(spark, tmp_path):
    cents_by_arm = {("iOS", "A"): 900, ("Android", "A"): 100, ("Android", "B"): 300}
    participants = [
        (i, ["iOS", "Android"][i % 2], ["Control", "A", "B"][i % 3])
        for i in range(6000)
    ]
    data_dir = write_data_set(
        tmp_path / "in",
        players=[
            {"player_id": player, "platform": platform}
            for player, platform, _ in participants
        ],
        experiment_assignments=[
            {
                "experiment_name": "exp",
                "player_id": player,
                "variant": variant,
                "assigned_at_utc": "2025-01-01",
            }
            for player, _, variant in participants
        ],
        purchases=[
            {
                "purchase_id": player,
                "player_id": player,
                "purchase_time_utc": "2025-01-02",
                "price_eur": cents_by_arm.get(tuple(arm), 500),
            }
            for player, *arm in participants
        ],
    )
    targeting = uplift.variant_uplift_targeting(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(
        targeting.selectExpr("player_id % 2", "recommended_variant").distinct(),
        [(0, "a"), (1, "control")],
    )
    policy_value = spark.read.parquet(f"{tmp_path}/out/uplift_quality.parquet").first()
    assert (policy_value.control_eur, policy_value.gain_eur, policy_value.roll_out) == (
        5,
        pytest.approx(2, abs=0.3),
        True,
    )


def test_uplift_covers_every_participant_and_defaults_to_control(spark, awkward_dir):
    targeting = uplift.variant_uplift_targeting(spark, awkward_dir)
    arms = targeting.groupBy("experiment_name", "assigned_variant").agg(
        count("*"), avg("revenue_eur")
    )
    assert_rows_equal(
        arms,
        [
            (*row[:3], row[4])
            for row in run_sql(awkward_dir, definition_sql(ab_revenue_comparison))
        ],
    )
    assert_rows_equal(
        targeting.select("recommended_variant", "roll_out").distinct(),
        [("control", False)],
    )


def test_targeted_offers_beat_best_single_offer_on_holdout(
    spark, large_sample_dir, tmp_path
):
    targeting = uplift.target_mailed_offers(spark, large_sample_dir, str(tmp_path))
    webshop_sql = definition_sql(ab_revenue_comparison).replace(
        "FROM purchases", "FROM webshop_purchases"
    )
    expected = run_sql(
        large_sample_dir,
        webshop_sql.replace("experiment_assignments", "offer_assignments"),
    )
    arms = targeting.groupBy("experiment_name", "assigned_variant").agg(
        count("*"), avg("revenue_eur")
    )
    assert_rows_equal(arms, [(*row[:3], row[4]) for row in expected])

    untargeted_revenue = (
        targeting.where("split = 'test'")
        .toPandas()
        .groupby("assigned_variant")
        .revenue_eur.mean()
    )
    policy_value = spark.read.parquet(f"{tmp_path}/uplift_quality.parquet").first()
    assert (
        policy_value.roll_out
        and policy_value.control_eur + policy_value.gain_eur
        > untargeted_revenue.max() + policy_value.gain_error_eur
    )


def test_uplift_recommends_control_when_effect_is_noise(spark):
    examples = spark.range(20_000).selectExpr(
        "id AS player_id",
        "'exp' AS experiment_name",
        "IF(id % 2 = 0, 'control', 'a') AS variant",
        "IF(pmod(hash(id), 100) = 0, 500D, 0D) AS revenue_eur",
        "IF(id % 3 = 0, 'test', 'train') AS split",
        "array(string(id % 7)) AS traits",
    )
    targeting = uplift.apply_rules(examples, uplift.fit_rules(examples))
    assert_rows_equal(
        targeting.select("recommended_variant", "uplift_eur").distinct(),
        [("control", 0.0)],
    )
    assert not uplift.estimate_policy_value(targeting).first().roll_out
