import re
from collections import Counter
from hashlib import sha256
from math import log

import pytest
import xxhash
from pyspark.sql.functions import col, expr

from playtally.llm import fingerprints
from playtally.llm.fingerprints import (
    SUBSET_HALVINGS,
    build_lexicon,
    compare_revisions,
    fingerprint_texts,
    signature_similarity,
    subset_bitmasks,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    deduplicate_by_id,
    make_documents_df,
    generate_text,
    uses_python_udf,
)

BASE_TEXT = generate_text(0, 200, "abcd")
ROWS = [
    (100, BASE_TEXT),
    (101, f"{' '.join(reversed(BASE_TEXT.upper().split()))}, unheardof!"),
    (102, BASE_TEXT[:-30]),
    *((doc_id, generate_text(doc_id, 200, "abcd")) for doc_id in range(1, 40)),
    *EDGE_CASE_ROWS,
]


def codes(text: str | None) -> set[int]:
    return {
        xxhash.xxh64_intdigest(word.encode(), 42)
        for word in re.findall(r"[^\W_]+", (text or "").lower())
    }


@pytest.mark.parametrize("max_broadcast", [2**21, 0])
def test_signatures_match_iff_term_subsets_match(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(fingerprints, "_MAX_BROADCAST_TERMS", max_broadcast)
    docs_df = make_documents_df(spark, ROWS)
    fingerprints_df = fingerprint_texts(docs_df, build_lexicon(docs_df))
    assert not uses_python_udf(fingerprints_df)
    rows_by_id = {row.doc_id: row for row in fingerprints_df.collect()}
    assert len(rows_by_id) == len(set(ROWS))

    doc_freqs = Counter(term_hash for _, text in ROWS for term_hash in codes(text))
    lexicon = {
        term_hash
        for term_hash, count in doc_freqs.items()
        if count > 1 and log(len(ROWS) / count) >= 1
    }
    lexicon_terms_by_id = {
        doc_id: terms for doc_id, text in ROWS if (terms := codes(text) & lexicon)
    }
    for i, bitmask in enumerate(subset_bitmasks(SUBSET_HALVINGS, 0)):
        pairs = {
            (
                frozenset(term_hash for term_hash in terms if not term_hash & bitmask),
                rows_by_id[doc_id].signatures[i],
            )
            for doc_id, terms in lexicon_terms_by_id.items()
        }
        assert (
            len(pairs) == len(dict(pairs)) == len({signature for _, signature in pairs})
        )
        assert all((signature is None) == (not subset) for subset, signature in pairs)
    assert (
        rows_by_id[100].fingerprint
        == rows_by_id[101].fingerprint
        != rows_by_id[1].fingerprint
    )
    assert (
        rows_by_id[9001].fingerprint
        == rows_by_id[9002].fingerprint
        != rows_by_id[9003].fingerprint
    )


def test_revision_and_peer_similarity_match_term_subset_similarity(spark):
    texts = deduplicate_by_id(ROWS)
    revised_rows = [
        (doc_id, text and text[: len(text) * 9 // 10]) for doc_id, text in ROWS
    ] + [(77, "of no document")]
    revisions_df = make_documents_df(spark, revised_rows).withColumn(
        "peer_id", expr("IF(doc_id = 5, NULL, doc_id + 1)")
    )
    comparison_df = compare_revisions(make_documents_df(spark, ROWS), revisions_df)
    assert not uses_python_udf(comparison_df)

    doc_freqs = Counter(
        term_hash for text in texts.values() for term_hash in codes(text)
    )
    lexicon = {
        term_hash
        for term_hash, count in doc_freqs.items()
        if count > 1 and log(len(texts) / count) >= 1
    }

    def get_term_subsets(text):
        terms, (_, *bitmasks) = codes(text) & lexicon, subset_bitmasks(
            SUBSET_HALVINGS, 0
        )
        return [
            terms or {text},
            *(
                {term_hash for term_hash in terms if not term_hash & bitmask}
                for bitmask in bitmasks
            ),
        ]

    def compute_similarity(text_a, text_b):
        if text_a is None or text_b is None:
            return None
        matches = [
            left == right
            for left, right in zip(get_term_subsets(text_a), get_term_subsets(text_b))
            if left or right
        ]
        return sum(matches) / len(matches)

    actual = comparison_df.collect()
    assert sorted(row.doc_id for row in actual) == sorted(
        deduplicate_by_id(revised_rows)
    )
    for row in actual:
        text, revised_text = (
            texts.get(row.doc_id),
            deduplicate_by_id(revised_rows)[row.doc_id],
        )
        assert row.n_chars == (None if text is None else len(text))
        assert row.revised_sha256 == sha256(revised_text.encode()).hexdigest()
        assert row.near_revised == compute_similarity(text, revised_text)
        assert row.near_peer == compute_similarity(
            text, None if row.doc_id == 5 else texts.get(row.doc_id + 1)
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, "the only text")]], ids=["no_document", "one_document"]
)
def test_self_similarity_is_one_for_tiny_corpus(spark, rows):
    docs_df = make_documents_df(spark, rows)
    comparison_df = compare_revisions(
        docs_df, docs_df.withColumn("peer_id", col("doc_id"))
    )
    assert comparison_df.select("near_revised", "near_peer").collect() == [
        (1.0, 1.0)
    ] * len(rows)


def test_similarity_ignores_signatures_null_on_both_sides(spark):
    similarity = signature_similarity(
        expr("array(1, 2, NULL, NULL, 5)"), expr("array(1, 3, 4, NULL, 5)")
    )
    assert spark.range(1).select(similarity).first()[0] == 0.5


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert fingerprint_texts(docs_df, build_lexicon(docs_df)).isEmpty()
