import hashlib
import random
from collections import Counter, defaultdict
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import bwt, queries, repeats
from playtally.llm.anchors import anchored_segments
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    deduplicate_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal

PASSAGES = st.lists(
    st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=5
)


def hash_windows(data: bytes, length: int) -> list[int]:
    return [hash(data[pos : pos + length]) for pos in range(len(data) - length + 1)]


def build_coverage_mask(data: bytes, starts: list[int], length: int) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for start in starts:
        mask[start : start + length] = True
    return mask


def find_repeated_starts(
    texts: list[bytes], length: int, across: bool = False
) -> list[list[int]]:
    hashes_by_text = [hash_windows(data, length) for data in texts]
    counts = Counter(
        window_hash
        for hashes in hashes_by_text
        for window_hash in (set(hashes) if across else hashes)
    )
    return [
        [pos for pos, window_hash in enumerate(hashes) if counts[window_hash] > 1]
        for hashes in hashes_by_text
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 12))
def test_suffix_array_and_capped_lcp_array_match_brute_force(symbols, limit):
    text = [*symbols, 0]
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])
    assert bwt.build_suffix_array(np.array(text, np.uint16)).tolist() == suffix_array
    lcp = [
        min(len(commonprefix([text[a:], text[b:]])), limit)
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert bwt.build_lcp_array(
        np.array([text[pos - 1] for pos in suffix_array], np.uint16), limit
    ).tolist() == [0, *lcp, 0]


@settings(deadline=None)
@given(PASSAGES, st.integers(1, 9))
def test_block_finds_exactly_the_repeated_windows(passages, length):
    actual = [[] for _ in passages]
    block = bwt.SuffixArrayBlock(passages, limit=9)
    for index, start, end in zip(
        *block.repeated_ranges(np.arange(len(passages)) == 1, length)
    ):
        actual[index] += range(start, end - length + 1)
    assert (
        actual
        == find_repeated_starts(passages + passages[1:2], length)[: len(passages)]
    )


@settings(deadline=None, max_examples=300)
@given(PASSAGES, st.integers(1, 9))
def test_block_finds_windows_shared_across_owners(passages, length):
    indices = np.arange(len(passages))
    owners_by_hash = defaultdict(set)
    for index, data in enumerate(passages):
        for window_hash in hash_windows(data, length):
            owners_by_hash[window_hash] |= {0, 1} if index == 2 else {index % 2}
    actual = [[] for _ in passages]
    for index, start, end in zip(
        *bwt.SuffixArrayBlock(passages, limit=9).repeated_ranges(
            indices == 2, length, indices % 2
        )
    ):
        actual[index] += range(start, end - length + 1)
    assert actual == [
        [
            pos
            for pos, h in enumerate(hash_windows(data, length))
            if len(owners_by_hash[h]) > 1
        ]
        for data in passages
    ]


@settings(deadline=None, max_examples=400)
@given(PASSAGES, st.integers(1, 5), st.integers(1, 8))
def test_segments_cover_all_windows_and_preserve_repeats(
    passages, ngram_size, ngrams_per_window
):
    length = ngram_size + ngrams_per_window - 1
    batch = pa.record_batch(
        {
            "id": range(len(passages)),
            "data": passages,
            "copied": [False] * len(passages),
        }
    )
    segments = [
        row
        for output_batch in anchored_segments([batch], length, ngrams_per_window)
        for row in output_batch.to_pylist()
    ]
    window_segments = [
        ((row["id"], pos), row)
        for row in segments
        for pos in range(row["start"], row["end"] - length + 1)
    ]
    expected_windows = [
        (index, pos)
        for index, data in enumerate(passages)
        for pos in range(len(data) - length + 1)
    ]
    assert [window for window, _ in window_segments] == expected_windows
    anchor_counts = Counter(row["anchor"] for row in segments)
    segment_by_window = dict(window_segments)
    for index, starts in enumerate(find_repeated_starts(passages, length)):
        assert all(
            segment_by_window[index, pos]["recurring"]
            or anchor_counts[segment_by_window[index, pos]["anchor"]] > 1
            for pos in starts
        )


@pytest.mark.parametrize("crowd", [128, 2])
def test_repeat_removal_matches_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "_CROWD", crowd)
    rng = random.Random(0)
    passage = generate_text(1, 300, "abcdé😀")
    other = generate_text(2, 300)
    texts = [
        generate_text(seed, 60)
        + passage[rng.randrange(200) :][:700]
        + generate_text(-seed, 60)
        for seed in range(10, 40)
    ]
    texts += [
        f"<{other[:400]}>",
        f"({other[:400]})",
        f"<{other[500:899]}>",
        f"({other[500:899]})",
    ]
    texts += (
        [other[1000:1200], other[1200:1400]] * 2
        + [generate_text(3, 200)] * 5
        + [generate_text(4, 100) * 2]
    )
    texts += ["z" * 401, "y" * 400, "xw" * 3000, f"{LONG_TEXT[-900:]}!"]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    actual = {
        row.doc_id: row
        for row in repeats.remove_repeats(make_documents_df(spark, rows)).collect()
    }
    encoded = {
        doc_id: text.encode() for doc_id, text in deduplicate_by_id(rows).items()
    }
    assert actual.keys() == encoded.keys()
    for (doc_id, data), starts in zip(
        encoded.items(), find_repeated_starts(list(encoded.values()), 400)
    ):
        removed_mask = build_coverage_mask(data, starts, 400)
        assert actual[doc_id].n_bytes == len(data)
        assert (
            actual[doc_id].kept
            == np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        )
        assert len(actual[doc_id].spans) == sum(
            is_removed for is_removed, _ in groupby(removed_mask.tolist())
        )

    cross_doc_repeats = zip(
        encoded.items(), find_repeated_starts(list(encoded.values()), 200, across=True)
    )
    expected = [
        (doc_id, int(build_coverage_mask(data, starts, 200).sum()))
        for (doc_id, data), starts in cross_doc_repeats
        if starts
    ]
    assert_rows_equal(
        repeats.shared_passages(make_documents_df(spark, rows)).select(
            "doc_id", "n_shared"
        ),
        expected,
    )


def test_single_search_with_two_window_lengths_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_CROWD", 6)
    monkeypatch.setattr(repeats, "_HOME_BYTES", 16)
    # Sampling from a few phrases yields short repeats with many continuations and long ones that cross _HOME_BYTES boundaries.
    rng = random.Random(0)
    phrases = ["".join(rng.choices("abcé", k=rng.randrange(3, 30))) for _ in range(300)]
    texts = [
        "".join(rng.choices(phrases[: rng.choice([2, 12, 300])], k=9))
        for _ in range(150)
    ]
    texts += [
        "xyz" * 30,
        "a phrase that only one text holds, but twice. " * 2,
        texts[0],
        "",
    ]
    encoded = [text.encode() for text in texts]
    expected = []
    reference_starts = find_repeated_starts(encoded, 40), find_repeated_starts(
        encoded, 18, across=True
    )
    for doc_id, (data, starts, shared_starts) in enumerate(
        zip(encoded, *reference_starts)
    ):
        retained_bytes = np.frombuffer(data, np.uint8)[
            ~build_coverage_mask(data, starts, 40)
        ].tobytes()
        expected.append(
            (
                doc_id,
                retained_bytes,
                int(build_coverage_mask(data, shared_starts, 18).sum()),
            )
        )
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    assert_rows_equal(
        repeats.remove_repeats(docs_df, 40, shared_bytes=18).select(
            "doc_id", "kept", "n_shared"
        ),
        expected,
    )
    with pytest.raises(ValueError, match="must not exceed"):
        repeats.remove_repeats(docs_df, 40, shared_bytes=41)


def test_query_matches_brute_force_on_sample_corpus(spark, data_root):
    documents = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    texts = [text.encode() for text in documents["text"]]
    expected = []
    reference_starts = find_repeated_starts(texts, 400), find_repeated_starts(
        texts, 200, across=True
    )
    for doc_id, data, starts, shared_starts in zip(
        documents["doc_id"], texts, *reference_starts
    ):
        removed_mask = build_coverage_mask(data, starts, 400)
        n_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        digest = hashlib.sha256(
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        ).hexdigest()
        n_shared = int(build_coverage_mask(data, shared_starts, 200).sum())
        expected.append(
            (
                doc_id,
                len(data),
                int(removed_mask.sum()),
                n_spans,
                digest,
                n_shared,
                n_shared > 0,
            )
        )
    assert_rows_equal(
        queries.repeat_removal(spark, str(data_root / "sf0.001")), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(make_documents_df(spark, [])).isEmpty()
