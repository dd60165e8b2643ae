import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from playtally.llm.secrets import (
    FORMAT_RULES,
    GENERIC_RULES,
    find_secrets,
    redact_secrets,
)
from playtally.llm.trigrams import MATCH_ALL, TrigramIndexer, build_trigram_query
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_rows_equal

RULES = GENERIC_RULES + FORMAT_RULES
# All of these credentials are fake test data.
TEXTS = [
    f"😀 API_Key' = \"{'ab12' * 5}\" end",
    "passwd=short token=secret = abcdefghijklmnopq",
    f"AKIA{'X' * 13} AKIA{'X' * 14} {'f' * 15}",
    f"ghp_{'Z' * 36} xoxb-{'9Z' * 6} sk_live_{'Z' * 16} AIza{'Z' * 35} Bearer {'Z' * 20} db://me:madeup@host",
    f"eyJ{'Z' * 8}.eyJ{'Z' * 8}.{'Z' * 8} -----BEGIN TEST PRIVATE KEY-----\nZZZZ\n-----END TEST PRIVATE KEY-----",
    f"{LONG_TEXT} apikey:{'Z' * 12}",
]
PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "abc",
            "cab",
            "é",
            "[ab]",
            "[^a]",
            "[^ab]",
            "[a-c]",
            ".",
            r"\b",
            "(?=ab)",
            "(?!abc)",
        ]
    ),
    lambda children: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "({}|{})", "({})?{}", "({})+{}", "({})*{}", "(?i:{}){}"]
        ),
        children,
        children,
    ),
    max_leaves=6,
)


@settings(deadline=None, max_examples=300)
@given(
    PATTERNS,
    st.lists(
        st.lists(
            st.sampled_from(["a", "b", "B", "abc", "cab", "é", " "]), max_size=5
        ).map("".join)
    ),
)
def test_trigram_index_has_no_false_negatives(pattern, texts):
    (candidates,) = TrigramIndexer([build_trigram_query(pattern)]).candidates(
        pa.array(["", *texts])
    )
    assert {
        index
        for index, text in enumerate(texts, 1)
        if re.search(pattern, text, re.ASCII)
    } <= set(candidates)


def test_trigram_index_prunes_texts_unless_rule_has_no_trigrams():
    queries = [build_trigram_query(rule.pattern) for rule in RULES]
    assert [rule.kind for rule, query in zip(RULES, queries) if query == MATCH_ALL] == [
        "hex"
    ]
    candidates = TrigramIndexer(queries[:3]).candidates(
        pa.array(["a TOKEN", "toke", "akia", None])
    )
    assert [indices.tolist() for indices in candidates] == [[0], [2], [0, 1, 2, 3]]


def test_findings_match_full_scan_with_all_rules(spark):
    def scan(text: str) -> list[tuple]:
        spans = (
            (rule, *match.span(rule.group))
            for rule in RULES
            for match in re.finditer(rule.pattern, text, re.ASCII)
        )
        findings = [
            (rule.kind, start, end)
            for rule, start, end in spans
            if end - start >= rule.min_length
        ]
        return sorted(findings, key=lambda secret: secret[1])

    rows = [*enumerate(TEXTS), *EDGE_CASE_ROWS]
    actual = (
        find_secrets(make_documents_df(spark, rows).withColumn("secrets", lit(0)))
        .select("doc_id", "secrets")
        .collect()
    )
    expected = [(doc_id, scan(text or "")) for doc_id, text in rows]
    assert_rows_equal(
        [(doc_id, list(map(tuple, secrets))) for doc_id, secrets in actual], expected
    )
    assert {secret.kind for row in actual for secret in row.secrets} == {
        rule.kind for rule in RULES
    }
    assert expected[:3] == [
        (0, [("assign", 14, 34), ("hex", 14, 34)]),
        (1, []),
        (2, [("access", 18, 36)]),
    ]


def test_redaction_masks_overlapping_findings_once(spark):
    findings_df = find_secrets(
        make_documents_df(spark, [(1, TEXTS[0]), (2, "plain"), (3, None)])
    )
    redacted_df = findings_df.select(redact_secrets(col("text"), col("secrets")))
    assert_rows_equal(
        redacted_df, [('😀 API_Key\' = "[assign]" end',), ("plain",), (None,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []
