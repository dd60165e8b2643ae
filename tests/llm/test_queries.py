"""Tests for the queries and the pipeline, run against the sample corpus."""

import hashlib
import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from playtally.definitions import definition_sql
from playtally.llm import queries
from playtally.llm.corpus import read, stored
from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_rows_equal


def run_reference_query(query, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(data_dir) / f"{table_name}.parquet")
            ).create_view(table_name)
        return connection.sql(definition_sql(query)).fetchall()


@pytest.mark.parametrize(
    "query",
    [
        queries.shard_layout,
        queries.near_duplicate_classes,
        queries.benchmark_contamination,
    ],
)
def test_queries_match_reference_sql(spark, data_root, query):
    assert_rows_equal(
        query(spark, str(data_root / "sf0.001")),
        run_reference_query(query, data_root / "sf0.001"),
    )


def test_secret_counts_and_digests_match_regex_scan(spark, sample_dir):
    rules = {
        "assign": (
            r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    expected = []
    for doc_id, text in (
        read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    ):
        spans = {
            kind: [
                match.span()
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[1]) >= min_length
            ]
            for kind, (pattern, min_length) in rules.items()
        }
        findings = sorted(
            ((kind, *span) for kind in spans for span in spans[kind]),
            key=lambda finding: finding[1],
        )
        serialized = ",".join(":".join(map(str, finding)) for finding in findings)
        expected.append(
            (
                doc_id,
                *map(len, spans.values()),
                hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    assert_rows_equal(
        queries.secret_findings(spark, sample_dir).drop("spans"), expected
    )


def test_assignment_span_starts_at_key_and_requires_min_value_length(spark, tmp_path):
    # These credentials are fake test data.
    rows = [(1, f"😀 Token = '{'ab12' * 4}'"), (2, f"password={'x' * 11}"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, count, 0, count, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, count, spans in [
            (1, 1, "assign:2:27,hex:11:27"),
            (2, 0, ""),
            (3, 0, ""),
        ]
    ]
    assert_rows_equal(queries.secret_findings(spark, str(tmp_path)), expected)


def test_toxicity_recall_and_precision_on_holdout(spark, large_sample_dir):
    holdout_df = queries.toxicity_scores(spark, large_sample_dir).filter("held_out")
    predictions = (
        holdout_df.join(read(spark, large_sample_dir, "labels"), "doc_id")
        .select("toxic", "predicted")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in predictions)
    assert true_positives >= 0.9 * sum(row.toxic for row in predictions)
    assert true_positives >= 0.95 * sum(row.predicted for row in predictions)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    corpus_df = read(spark, sample_dir, "documents").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs"))
    )
    docs_df = corpus_df.select(
        "doc_id", "text", *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).union(make_documents_df(spark, EDGE_CASE_ROWS))
    columns = docs_df.columns
    ids_by_stage = [[row.doc_id for row in docs_df.select("doc_id").collect()]]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stored(stage(spark, docs_df, sample_dir))
        ids_by_stage.append([row.doc_id for row in docs_df.select("doc_id").collect()])
    raw, non_toxic, deduplicated, decontaminated, mixed, _ = map(set, ids_by_stage)

    assert raw > non_toxic > deduplicated > decontaminated > mixed
    assert {doc_id for doc_id, _ in EDGE_CASE_ROWS} <= decontaminated and len(
        ids_by_stage[2]
    ) == len(deduplicated)
    contaminated = {
        row[0]
        for row in run_reference_query(queries.benchmark_contamination, sample_dir)
        if row[-1]
    }
    assert decontaminated == deduplicated - contaminated
    assert (
        len(ids_by_stage[-2])
        == len(ids_by_stage[-1])
        == docs_df.select("shard", "slot").distinct().count()
    )


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for table_name in ("documents", "labels", "benchmark"):
        read(spark, sample_dir, table_name).limit(0).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
