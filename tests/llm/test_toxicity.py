import math
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.levenshtein import NO_MATCH, FuzzyLexicon
from playtally.llm.toxicity import ToxicityModel, train_toxicity
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    table,
)
from tests.support import assert_rows_equal

# The insults in this file, and their misspellings, are made up for the test.
INSULTS = ("snorkwit", "vurtzlewump", "zurx")


def edit_distance(source: str, target: str) -> int:
    prev_row = row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_prev_row, prev_row, row = prev_row, row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
            if (
                i > 1
                and j
                and (source[i - 2], source_char) == (target_char, target[j - 1])
            ):
                row[-1] = min(row[-1], prev_prev_row[j - 1] + 1)
    return row[-1]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aé", min_size=1, max_size=12)),
    st.lists(st.text("aéz", min_size=1, max_size=14)),
)
def test_fuzzy_lexicon_matches_pairwise_edit_distances(terms, words):
    def min_distance(word: str) -> int:
        distances = ((edit_distance(word, term), term) for term in terms)
        return min(
            (
                edits
                for edits, term in distances
                if edits <= (len(term) > 4) + (len(term) > 8)
            ),
            default=NO_MATCH,
        )

    transposed = [
        term[:pos] + term[pos : pos + 2][::-1] + term[pos + 2 :]
        for term in terms
        for pos in (0, 1, 4)
    ]
    words = [
        *words,
        *transposed,
        *(f"{term[:-2]}za" for term in terms + transposed),
        "",
        "a" * 31,
        "a" * 90,
    ]
    assert FuzzyLexicon(terms).distances(words).tolist() == list(
        map(min_distance, words)
    )


@pytest.mark.parametrize("length", [4, 5, 8, 9, 10, 70])
def test_edit_tolerance_applies_across_positions_and_term_lengths(length):
    def generate_edits(word: str, positions: range) -> set[str]:
        splits = [(word[:pos], word[pos:]) for pos in positions]
        return {
            a + rest
            for a, b in splits
            for rest in (b[1:], f"z{b}", f"z{b[1:]}", b[:2][::-1] + b[2:])
        }

    term = ("abcdefghijk" * 7)[:length]
    positions = range(0, length + 1, 1 if length < 20 else 17)
    words = sorted(
        {
            variant
            for single_edit in generate_edits(term, positions)
            for variant in {single_edit} | generate_edits(single_edit, positions)
        }
    )
    distances = [edit_distance(word, term) for word in words]
    expected = [
        edits if edits <= (length > 4) + (length > 8) else NO_MATCH
        for edits in distances
    ]
    assert FuzzyLexicon([term]).distances(words).tolist() == expected


def plain_score(text: str) -> float:
    """Compute the reference score for the untrained model, assuming lowercase words and balanced quotes."""
    words = [
        (match[0], text.count('"', 0, match.start()) % 2)
        for match in re.finditer("[a-z]+", text)
    ]
    weights = []
    for pos, (word, is_quoted) in enumerate(words):
        distances = [edit_distance(word, term) for term in INSULTS]
        edits = min(
            (
                edits
                for edits, max_edits in zip(distances, (1, 2, 0))
                if edits <= max_edits
            ),
            default=None,
        )
        context_words = {neighbour for neighbour, _ in words[max(pos - 5, 0) : pos + 6]}
        weight = (
            0
            if edits is None
            else (
                1.5
                if "you" in context_words and not is_quoted
                else (1, 0.7, 0.5)[edits]
            )
        )
        weights.append(
            weight
            * (0.15 if is_quoted else 1)
            * (0.4 if "said" in context_words else 1)
        )
    density = sum(weights) * 100 / max(len(words), 100)
    peak = max((sum(weights[pos : pos + 100]) for pos in range(len(words))), default=0)
    return 1 / (1 + math.exp(4 - 3 * math.log1p(density) - 2 * math.log1p(peak)))


def test_scores_match_reference_implementation(spark):
    rng = random.Random(1)
    vocabulary = [
        *INSULTS,
        "norkwit",
        "uvrtzlewmp",
        "zurk",
        "you",
        "you",
        "said",
        *["calm"] * 90,
    ]
    segments_by_doc = (
        [" ".join(rng.choices(vocabulary, k=rng.randrange(70))) for _ in range(5)]
        for _ in range(40)
    )
    texts = [' " '.join(segments) for segments in segments_by_doc]
    scored_df = ToxicityModel(INSULTS).score(make_documents_df(spark, enumerate(texts)))
    assert_rows_equal(
        scored_df.select("doc_id", "score"), enumerate(map(plain_score, texts))
    )


def test_learns_quotation_factor_from_documents_with_string_ids(spark):
    def fit_quotation_factor(is_toxic: int) -> float:
        templates = [
            ("snorkwit snorkwit", 1),
            ('"snorkwit snorkwit"', is_toxic),
            ("calm", 0),
        ]
        rows = [
            (f"id{i}", f"{generate_text(i, 30)} {words}", label)
            for i, (words, label) in enumerate(templates * 60)
        ]
        train_df = table(
            spark, rows, doc_id=pa.string(), text=pa.string(), toxic=pa.int32()
        )
        return math.exp(train_toxicity(train_df, train_df, INSULTS).log_factors[2])

    assert (
        fit_quotation_factor(is_toxic=0) < 0.15 < 0.5 < fit_quotation_factor(is_toxic=1)
    )


def test_drops_misspelled_abuse_and_keeps_quotations(spark):
    toxic = [
        "You SNORKWIT!",
        "you sn0rkw1t",
        "you snorkwt",
        "you v*rtzlewmp",
        f"{LONG_TEXT} {'you zurx ' * 6}",
    ]
    toxic += [
        "you snrokwit",
        "you vrutzlewupm",
        "you znorkwit",
        "you norkwit",
        f"you x{'glumpf' * 7}",
    ]
    non_toxic = [
        "She wrote “you snorkwit” there",
        "the word snorkwit is rude",
        "you zurk",
        "snorkwitless",
    ]
    non_toxic += [f'"{generate_text(0, 30)} you snorkwit {generate_text(1, 30)}"']
    docs_df = make_documents_df(spark, [*enumerate(toxic + non_toxic), *EDGE_CASE_ROWS])
    filtered_df = ToxicityModel((*INSULTS, "glumpf" * 7)).drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("text"),
        [(text,) for text in non_toxic + [text for _, text in EDGE_CASE_ROWS]],
    )


def test_learns_lexicon_despite_near_duplicates_and_similar_benign_words(spark):
    rng = random.Random(0)

    def make_text(doc_id: int) -> str:
        injected_words = rng.choices(INSULTS, k=3) if doc_id % 8 == 0 else ["snorkwet"]
        return " ".join(
            [
                generate_text(doc_id, 30),
                *injected_words,
                generate_text(1000 + doc_id, 30),
            ]
        )

    rows = [(i, make_text(i)) for i in range(400)] + [
        (800 + 8 * n, f"{make_text(0)} {n}") for n in range(30)
    ]
    train_labels = [
        (doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows if not 300 <= doc_id < 400
    ]
    labels_df = table(
        spark,
        [*train_labels, (None, 1), (9001, 0), (9002, None), (9004, 0)],
        doc_id=pa.int64(),
        toxic=pa.int32(),
    )
    model = train_toxicity(make_documents_df(spark, rows + EDGE_CASE_ROWS), labels_df)
    assert (model.terms, model.innocent) == (INSULTS, ("snorkwet",))

    scored_rows = (
        model.score(make_documents_df(spark, rows[300:400] + EDGE_CASE_ROWS))
        .select("doc_id", "score")
        .collect()
    )
    assert len(scored_rows) == 100 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == set(
        range(304, 400, 8)
    )


def test_empty_training_set_yields_only_seed_terms(spark):
    docs_df = make_documents_df(spark, [])
    model = train_toxicity(
        docs_df,
        table(spark, [], doc_id=pa.int64(), toxic=pa.int32()),
        seed_terms=["Zurx"],
    )
    assert model == ToxicityModel(("zurx",))
    assert model.score(docs_df).collect() == []
