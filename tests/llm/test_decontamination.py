import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import decontamination
from playtally.llm.automaton import UNKNOWN, AhoCorasickAutomaton
from playtally.llm.corpus import stored
from playtally.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    table,
)
from tests.support import assert_rows_equal

QUESTION = generate_text(1, 16, "abcé").split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[4:])),
    (3, "Short one"),
    (4, "?!"),
    (5, None),
    (None, "zz"),
]
LEAKED_TEXT = ", ".join(QUESTION[:11]).replace("a", "A")
ROWS = [
    (1, f"😀 begins: {LEAKED_TEXT}. The end"),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION) + " short_one short ones, short\none"),
    (4, f"{LONG_TEXT} zz"),
    (5, " ".join(QUESTION).replace("é", "É")),
    *EDGE_CASE_ROWS,
]


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text: str | None) -> tuple:
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = tokenize(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = [
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        ]
        for i in range(len(words)):
            if words[i : i + ngram_size] in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.fixture
def benchmark(spark):
    return table(spark, BENCHMARK_ITEMS, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("chunk_bytes", [2**22, 50])
def test_hits_match_brute_force_and_spans_index_original_text(
    spark, benchmark, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(decontamination, "_CHUNK_BYTES", chunk_bytes)
    actual = find_contamination(make_documents_df(spark, ROWS), benchmark).collect()
    expected = [
        (doc_id, "theirs", *brute_force_contamination(text)) for doc_id, text in ROWS
    ]
    assert_rows_equal(
        [
            (row.doc_id, row.findings, row.n_words, row.n_hit, row["items"])
            for row in actual
        ],
        expected,
    )
    assert [
        row.text[span.start : span.end]
        for row in actual
        if row.doc_id == 1
        for span in row.spans
    ] == [LEAKED_TEXT]


def test_drop_contaminated_preserves_clean_rows(spark, benchmark):
    clean_df = drop_contaminated(make_documents_df(spark, ROWS), benchmark).select(
        "doc_id", "spans"
    )
    assert_rows_equal(
        clean_df,
        [
            (doc_id, "theirs")
            for doc_id, text in ROWS
            if not brute_force_contamination(text)[1]
        ],
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), max_size=12),
    st.randoms(use_true_random=True),
)
def test_automaton_finds_all_pattern_occurrences(patterns, rng):
    symbols = [symbol for pattern in patterns for symbol in pattern]
    lengths = np.array(list(map(len, patterns)), int)
    automaton = AhoCorasickAutomaton(
        np.array(symbols, np.int32), np.cumsum(lengths) - lengths, lengths
    )
    text = rng.choices([UNKNOWN, *symbols], k=rng.randrange(400))
    matches = set()
    end_positions, final_states = automaton.scan(np.array(text, np.int32))
    while len(end_positions):
        matches.update(
            zip(
                end_positions.tolist(),
                final_states.tolist(),
                automaton.length_of(final_states).tolist(),
            )
        )
        final_states = automaton.next_shorter(final_states)
        end_positions = end_positions[final_states > 0]
        final_states = final_states[final_states > 0]
    assert matches == {
        (start + len(pattern) - 1, final_state, len(pattern))
        for pattern, final_state in zip(patterns, automaton.finals.tolist())
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }


def test_matches_one_million_ngrams_in_a_single_scan(spark):
    words_expr = (
        "transform(sequence(1, 59), at -> 'w' || pmod(xxhash64(id, at), 50000))"
    )
    items_df = spark.range(20_000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    docs_df = items_df.selectExpr(
        "item_id AS doc_id",
        "'so ' || substring_index(text, ' ', -int(9 + item_id % 3)) AS text",
    )
    result_df = find_contamination(docs_df, items_df).select("doc_id", "n_hit", "items")
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert_rows_equal(
        result_df,
        [
            (key, 9 + key % 3, [str(key)]) if key % 3 else (key, 0, [])
            for key in range(20_000)
        ],
    )
    with pytest.raises(ValueError, match="broadcast_bytes"):
        find_contamination(docs_df, items_df, broadcast_bytes=10**6)


def test_plan_has_single_udf_no_shuffle_and_pruned_columns(spark, benchmark):
    result_df = find_contamination(
        stored(make_documents_df(spark, ROWS[:3])), benchmark
    ).select("doc_id", "n_words", "n_hit")
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_question_and_answer_columns_are_matched_separately(spark):
    items_df = table(
        spark,
        [("q1", "Which one?", "The red")],
        item_id=pa.string(),
        ask=pa.string(),
        answer=pa.string(),
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, "the red"), (2, "one the")]),
        items_df,
        2,
        ("ask", "answer"),
    )
    assert_rows_equal(result_df.select("doc_id", "n_hit"), [(1, 2), (2, 0)])


def test_empty_inputs_produce_no_matches(spark, benchmark):
    assert find_contamination(make_documents_df(spark, []), benchmark).isEmpty()
    assert drop_contaminated(
        make_documents_df(spark, ROWS), benchmark.limit(0)
    ).count() == len(ROWS)
