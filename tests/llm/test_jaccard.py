import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import incidence, jaccard, packets
from playtally.llm.shingles import hash_shingles
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    deduplicate_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in deduplicate_by_id(rows).items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    link_counts = Counter()
    for left_id, right_id in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            link_counts.update((left_id, right_id))
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]), link_counts[doc_id])
        for doc_id in shingle_sets
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    base_words = generate_text(1, 400).split()
    template = generate_text(2, 120).split()
    texts = [" ".join(base_words[start : start + 104]) for start in range(0, 130, 13)]
    boundary_words = generate_text(3, 104).split()
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:79]),
        " ".join(boundary_words[26:]),
    ]
    for _ in range(70):
        edited_positions = rng.sample(range(120), rng.randint(0, 6))
        words = (
            f"x{rng.randrange(3)}" if i in edited_positions else word
            for i, word in enumerate(template)
        )
        texts.append(" ".join(words))
    texts += [
        f"{generate_text(4, 30)} {generate_text(seed, rng.randint(1, 12))}"
        for seed in range(100, 130)
    ]
    texts += [generate_text(5, 40)] * 40 + [
        "Two Words",
        "two\twords",
        "two words more",
        "É",
        "é",
        None,
        "",
    ]
    return [
        *zip(rng.sample(range(1000), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (2**62, LONG_TEXT + " and more"),
    ]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbé\0 \n\v", max_size=40), max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashes_preserve_intersection_sizes(texts, width):
    actual = []
    for _, sizes, hashes in hash_shingles(pa.array(texts, pa.string()), width):
        actual += [
            set(doc_hashes) for doc_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
        ]
    expected = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_clusters_and_link_counts_match_brute_force_with_small_limits(
    spark, rows, monkeypatch
):
    for module, name, value in (
        (jaccard, "_BLOCK_ROWS", 4),
        (jaccard, "_PANEL_COLUMNS", 16),
        (incidence, "_MANY_HOLDERS", 20),
        (incidence, "_HOT_SHARE", 0.3),
        (incidence, "BUCKET_RECORDS", 500),
        (packets, "BUCKET_RECORDS", 10_000),
        (packets, "_FAN_OUT", 8),
    ):
        monkeypatch.setattr(module, name, value)
    assert_rows_equal(
        jaccard.cluster_near_duplicates(
            make_documents_df(spark, rows), count_links=True
        ),
        brute_force_clusters(rows),
    )


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark, rows):
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = [
        (doc_id,)
        for doc_id, _, component, _ in brute_force_clusters(rows)
        if doc_id == component
    ]
    assert_rows_equal(deduplicated_df.select("doc_id"), [*representatives, (None,)])


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_templated_pages_below_threshold_are_pruned_from_candidates(spark):
    template = generate_text(7, 204)
    # Each group of three pages shares a few words, so the reduced matrix rows differ.
    pages = [
        (
            i,
            f"{template} {generate_text(i // 3 + 10, 7)} {generate_text(i + 1000, 36 + i % 5)}",
        )
        for i in range(600)
    ]
    docs_df = make_documents_df(spark, [*pages, (600, f"{pages[0][1]} again")])
    matrix_rows_df = jaccard._build_reduced_matrix(docs_df, 5, 75).rows
    assert matrix_rows_df.count() > 500
    assert (
        jaccard._candidate_tiles(matrix_rows_df, every_link=True)
        .select("id")
        .distinct()
        .count()
        <= 4
    )


def test_rejects_non_integer_ids(spark):
    with pytest.raises(TypeError, match="integer"):
        jaccard.cluster_near_duplicates(
            spark.sql("SELECT 'a' AS doc_id, 'text' AS text")
        )
