"""Tests for ranked account triage: features, model quality on held-out verdicts, and reloading the saved model."""

from datetime import timedelta

import pytest
from pyspark.ml import PipelineModel

from playtally.models import triage
from playtally.sources.schema import ACCOUNT_REVIEWS, RANKED_EVENTS
from playtally.sources.tables import load
from tests.support import assert_rows_equal, parse_timestamp, make_df, run_sql


def session(
    player_id: int, session_id: int, country_code: str, match_durations: list[int]
) -> list[dict]:
    start = parse_timestamp("2025-03-09") + timedelta(hours=session_id)
    return [
        {
            "player_id": player_id,
            "session_id": session_id,
            "match_id": 10 * session_id + match_index,
            "event_type": event_type,
            "event_time_utc": start + timedelta(seconds=600 * match_index + offset),
            "session_start_utc": start,
            "country_code": country_code,
            "platform": "iOS",
        }
        for match_index, duration in enumerate(match_durations)
        for event_type, offset in (("match_start", 0), ("MATCH_END", duration))
    ]


def test_resolve_verdicts_uses_latest_non_null_verdict(spark):
    reviews = [
        (1, 7, "2025-01-01", "bot"),
        (2, 7, "2025-01-01", "clean"),
        (2, 7, "2025-01-01", "clean"),
        (3, 7, "2025-01-02", None),
        (4, 8, "2025-01-02", None),
    ]
    reviews_df = make_df(
        spark,
        ACCOUNT_REVIEWS,
        [dict(zip(ACCOUNT_REVIEWS.columns, review)) for review in reviews],
    )
    assert_rows_equal(
        triage.resolve_verdicts(reviews_df),
        [
            (7, 3, "clean", parse_timestamp("2025-01-01"), True),
            (8, 1, None, None, False),
        ],
    )


def test_uniform_match_duration_and_rapid_travel_features_ignore_duplicates(spark):
    events = [
        *session(1, 0, "US", [100, 100, 101]) * 3,
        *session(1, 2, "us ", [60, 300]),
        *session(2, 3, "DE", [60, 300]),
        *session(2, 4, "BR", [-5]),
        {"player_id": 3, "match_id": 99},
    ]
    features_df = triage.compute_conduct_features(
        triage.aggregate_ranked_sessions(make_df(spark, RANKED_EVENTS, events))
    )
    assert_rows_equal(
        features_df.select(
            "player_id", "sessions", "steady_2", "away_share", "mixed_1h", "mixed_6h"
        ),
        [(1, 2, 2, 0, 0, 0), (2, 2, 0, 0.5, 0, 1), (3, 1, 0, -1000, -1000, -1000)],
    )


def test_model_meets_holdout_precision_and_recall_and_can_be_reloaded(
    spark, large_sample_dir, tmp_path
):
    triaged_df = triage.triage_ranked_accounts(spark, large_sample_dir, str(tmp_path))
    players_sql = "SELECT DISTINCT player_id FROM ranked_events WHERE player_id IS NOT NULL AND match_id IS NOT NULL"
    assert_rows_equal(
        triaged_df.select("player_id"), run_sql(large_sample_dir, players_sql)
    )

    test_pdf = triaged_df.where("split = 'test'").toPandas()
    metrics = {
        row.verdict: row
        for row in spark.read.parquet(f"{tmp_path}/triage_quality.parquet").collect()
    }
    for verdict in triage.VERDICTS:
        actual = test_pdf.verdict == verdict
        predicted = test_pdf.likely_verdict == verdict
        precision = actual[predicted].mean()
        recall = predicted[actual].mean()
        assert precision > 0.75 and recall > 0.5
        assert (metrics[verdict].precision, metrics[verdict].recall) == pytest.approx(
            (precision, recall)
        )

    features_df = triage.compute_conduct_features(
        triage.aggregate_ranked_sessions(*load(spark, large_sample_dir, RANKED_EVENTS))
    )
    rescored_df = triage.score_conduct(
        PipelineModel.load(f"{tmp_path}/triage.model"), features_df
    )
    assert_rows_equal(
        rescored_df.select("player_id", "likely_verdict"),
        triaged_df.select("player_id", "likely_verdict").collect(),
    )


def test_model_fit_without_verdicts_predicts_all_accounts_clean(spark):
    features_df = spark.range(3).selectExpr("id AS player_id", "double(id) AS sessions")
    model = triage.fit_triage(features_df, make_df(spark, ACCOUNT_REVIEWS, []))
    assert_rows_equal(
        triage.score_conduct(model, features_df).select("likely_verdict", "risk"),
        [("clean", 0.0)] * 3,
    )
