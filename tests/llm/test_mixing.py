from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from playtally.llm import queries
from playtally.llm.corpus import replicate_rows
from playtally.llm.mixing import fit_mixture
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    uses_python_udf,
    table,
)

DOMAIN_ALPHABETS = {"big": "abc", "small": "klm", "unwanted": "xyz"}
DOMAINS = dict(enumerate(["big"] * 140 + ["small"] * 30 + ["unwanted"] * 30))
ROWS = [
    (doc_id, generate_text(doc_id, 100, DOMAIN_ALPHABETS[domain]))
    for doc_id, domain in DOMAINS.items()
]
MIXED_DOMAIN_ROW = (500, "aa kk")


@pytest.fixture
def labels(spark):
    label_rows = [*list(DOMAINS.items())[::2], (1, None), (None, "big"), (3, "other")]
    return table(spark, label_rows, doc_id=pa.int64(), label=pa.string())


def test_rates_meet_targets_and_samples_follow_rates(spark, labels):
    docs_df = make_documents_df(spark, [*ROWS, MIXED_DOMAIN_ROW, *EDGE_CASE_ROWS[:-1]])
    mixture = fit_mixture(
        docs_df,
        labels,
        {"big": 1, "small": 1, "unwanted": 0},
        budget=0.8,
        max_examples=80,
    )
    assert not uses_python_udf(mixture.rates)
    samples = {row.document.doc_id: row for row in mixture.draw().collect()}
    token_budget = 0.8 * sum(row.n_rows * row.n_tokens for row in samples.values())
    for domain_index, share in enumerate((0.5, 0.5, 0)):
        domain_tokens = sum(
            row.rate * row.n_rows * row.n_tokens * row.posteriors[domain_index]
            for row in samples.values()
        )
        assert domain_tokens == pytest.approx(
            share * token_budget, abs=0.002 * token_budget
        )
    assert all(
        row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in samples.values()
    )
    assert all(
        samples[doc_id].posteriors[list(DOMAIN_ALPHABETS).index(domain)] > 0.9
        for doc_id, domain in DOMAINS.items()
    )
    assert min(samples[500].posteriors[:2]) > 0.1
    assert [samples[doc_id].rate for doc_id in (9001, 9002, 9003)] == [0, 0, 0]

    mixed_df = mixture.apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    expected_counts = Counter(
        {doc_id: row.copies * row.n_rows for doc_id, row in samples.items()}
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_target_domain_without_documents_reports_zero_expected_tokens(spark, labels):
    mixture = fit_mixture(
        make_documents_df(spark, ROWS[:20] + EDGE_CASE_ROWS),
        labels,
        {"big": 1, "absent": 1},
    )
    assert mixture.available["big"] > 130_000
    assert mixture.expected == pytest.approx(
        {"big": mixture.wanted["big"], "absent": 0}
    )


def test_upsampling_is_capped_at_max_rate(spark, labels):
    mixture = fit_mixture(
        make_documents_df(spark, ROWS[:170]), labels, {"big": 1, "small": 1}, max_rate=2
    )
    assert max(row.rate for row in mixture.rates.collect()) == 2
    assert mixture.expected["small"] == pytest.approx(
        2 * mixture.available["small"], rel=0.02
    )
    assert mixture.expected["big"] == pytest.approx(mixture.wanted["big"], rel=0.02)
    with pytest.raises(ValueError):
        fit_mixture(
            make_documents_df(spark, ROWS), labels, {"big": 1}, budget=3, max_rate=2
        )


def test_skewed_key_is_salted_without_losing_rows(spark, labels, no_broadcast):
    docs_df = make_documents_df(spark, ROWS + [(None, ROWS[150][1])] * 100)
    mixture = fit_mixture(docs_df, labels, {"big": 1, "small": 3, "unwanted": 0})
    mixed_df = mixture.apply(docs_df)
    assert "_salt" in mixed_df._jdf.queryExecution().optimizedPlan().toString()
    expected_counts = Counter(
        {
            row.document.doc_id: row.copies * row.n_rows
            for row in mixture.draw().collect()
        }
    )
    assert (
        expected_counts[None] >= 100
        and Counter(row.doc_id for row in mixed_df.collect()) == expected_counts
    )


def test_empty_input_returns_no_rates(spark, labels):
    assert (
        fit_mixture(make_documents_df(spark, []), labels, {"big": 1}).draw().isEmpty()
    )


def test_posteriors_and_rates_match_reference_classifier_and_closed_form_solution(
    spark,
):
    texts = ["a a a b", "a b a", "b b c", "c c b a", "a a", "c b c c", "b"]
    labels_df = table(spark, enumerate("xxyy"), doc_id=pa.int64(), label=pa.string())
    mixture = fit_mixture(
        make_documents_df(spark, enumerate(texts)),
        labels_df,
        {"x": 0.55, "y": 0.45},
        tolerance=1e-4,
    )
    actual = mixture.rates.orderBy("document.doc_id").collect()

    term_counts = np.array([[text.count(token) for token in "abc"] for text in texts])
    domain_counts = term_counts[:4].reshape(2, 2, 3).sum(axis=1)
    doc_lengths = term_counts.sum(axis=1)
    likelihoods = (
        domain_counts / domain_counts.sum(axis=1, keepdims=True)
        + domain_counts.sum(axis=0) / domain_counts.sum()
    ) / 2
    scores = np.exp(term_counts @ np.log(likelihoods).T / np.sqrt(doc_lengths)[:, None])
    posteriors = scores / scores.sum(axis=1, keepdims=True)
    # No rate is near zero, so the descent converges to the minimum-norm rate adjustment that meets the targets.
    token_deficit = (
        doc_lengths.sum() * np.array([0.55, 0.45]) - doc_lengths @ posteriors
    )
    rates = 1 + posteriors @ np.linalg.solve(
        posteriors.T * doc_lengths @ posteriors, token_deficit
    )
    assert np.array([row.posteriors for row in actual]) == pytest.approx(posteriors)
    assert [row.rate for row in actual] == pytest.approx(rates, abs=0.005)


def test_query_meets_targets_and_assigns_most_likely_domain(spark, sample_dir):
    rates_pdf = queries.mixing_rates(spark, sample_dir).toPandas()
    domains = np.array(list(queries.DOMAIN_TARGETS))
    posteriors = rates_pdf[[f"p_{domain}" for domain in domains]].to_numpy()
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert dict(zip(rates_pdf.doc_id, rates_pdf.n_tokens)) == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    assert (rates_pdf.domain == domains[posteriors.argmax(axis=1)]).all() and (
        abs(rates_pdf.copies - rates_pdf.rate) < 1
    ).all()
    shares = (
        (rates_pdf.rate * rates_pdf.n_tokens).to_numpy()
        @ posteriors
        / rates_pdf.n_tokens.sum()
    )
    assert shares == pytest.approx(list(queries.DOMAIN_TARGETS.values()), abs=0.001)


def test_replicate_rows_spreads_copies_across_partitions(spark):
    input_df = spark.sql(
        "SELECT named_struct('doc_id', id) AS row, IF(id = 0, 20000L, 3L) AS copies FROM range(2)"
    )
    copies = (
        replicate_rows(input_df, most=20_000)
        .select("row.doc_id", "copy", spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in copies) == [
        (0, copy_index) for copy_index in range(20_000)
    ] + [(1, 0), (1, 1), (1, 2)]
    assert max(Counter(row[2] for row in copies).values()) < 5000
