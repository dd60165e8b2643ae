import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from playtally.llm import queries, tokens
from playtally.llm.packing import assemble_sequences, pack_pieces, plan_sequences
from playtally.llm.tokens import tokenize_into_chunks, resolve_tokenizer_path
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, generate_text, table
from tests.support import assert_rows_equal

UNICODE_EDGE_CASES = ["It's  ΟΔΟΣ İ e \N{COMBINING ACUTE ACCENT}\x1c\x85x\v\f"]
UNICODE_EDGE_CASES += ["a<|endoftext|>b <|startoftext|>", "x" * 5000, "\0 1234 'll"]


def compute_sequential_loads(lengths: list[int], capacity: int) -> list[int]:
    """Pack chunks one at a time as a reference and return the sorted token counts of the sequences."""
    large = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large:
        loads.append(large.pop())
        if fitting := [length for length in large if loads[-1] + length <= capacity]:
            large.remove(fitting[-1])
            loads[-1] += fitting[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def check_contiguous_loads(placements: list[tuple[int, int, int]]) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


def build_reference_chunks(
    rows: list[tuple], tokenizer_name: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


@settings(deadline=None, max_examples=500)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_plan_matches_sequential_packing(case):
    capacity, lengths = case
    placements, ranks = [], defaultdict(list)
    for (
        length,
        first_rank,
        end_rank,
        sequence_id,
        per_sequence,
        offset,
    ) in plan_sequences(Counter(lengths), capacity):
        placements += [
            (
                sequence_id + i // per_sequence,
                offset + i % per_sequence * length,
                length,
            )
            for i in range(end_rank - first_rank)
        ]
        ranks[length] += range(first_rank, end_rank)
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    assert check_contiguous_loads(placements) == compute_sequential_loads(
        lengths, capacity
    )


def test_plan_stays_small_for_a_trillion_chunks():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(1, 10**12 // length) for length in range(1, 4097)
    }
    plan = plan_sequences(histogram, 4096)
    assert sum(step.end_rank - step.first_rank for step in plan) == sum(
        histogram.values()
    )
    assert len(plan) < 10 * 4096


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_full_text_tokenization(spark, monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 100)
    rows = [
        *enumerate(
            UNICODE_EDGE_CASES + [generate_text(seed, 30 * seed) for seed in range(20)]
        ),
        *EDGE_CASE_ROWS,
    ]
    chunks_df = tokenize_into_chunks(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(name),
        1,
        500,
        by_word=by_word,
    )
    assert_rows_equal(chunks_df, build_reference_chunks(rows, name, 500))


@pytest.fixture(scope="module")
def word_encoder() -> tokens._WordEncoder:
    return tokens._WordEncoder(
        Path(resolve_tokenizer_path(queries.TOKENIZER)).read_text(encoding="utf-8")
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text("abZéßİΣǅ霧.,' 1\n", max_size=60) | st.text(max_size=20),
        min_size=1,
        max_size=5,
    )
)
def test_word_encoder_matches_full_text_encoder(word_encoder, texts):
    assert word_encoder.ids(pa.array(texts)) == tokens._Encoder.ids(
        word_encoder, pa.array(texts)
    )


def test_by_word_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_into_chunks(
            make_documents_df(spark, []),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            1,
            8,
            by_word=True,
        )


def test_assembled_sequences_preserve_all_chunks(spark):
    rows = (
        [(seed, generate_text(seed, seed % 50)) for seed in range(200)]
        + [(None, "a hot row")] * 100
        + EDGE_CASE_ROWS[:-1]
    )
    chunks_df = tokenize_into_chunks(
        make_documents_df(spark, rows), resolve_tokenizer_path(queries.TOKENIZER), 1, 64
    )
    conflicting_df = chunks_df.withColumns(
        dict.fromkeys(("offset", "rank", "row", "serial", "odd.name"), lit("theirs"))
    )
    packed_df = pack_pieces(conflicting_df, 64)
    assert packed_df.columns == [
        *conflicting_df.drop("offset").columns,
        "sequence_id",
        "offset",
    ]

    sequences = assemble_sequences(packed_df).collect()
    expected = build_reference_chunks(rows, queries.TOKENIZER, 64)
    assert sorted(row.length for row in sequences) == compute_sequential_loads(
        [chunk[3] for chunk in expected], 64
    )
    unpacked = [
        (
            chunk.doc_id,
            chunk.piece,
            row.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)],
        )
        for row in sequences
        for chunk in row.pieces
    ]
    assert_rows_equal(
        unpacked,
        [
            (doc_id, chunk_index, token_ids)
            for doc_id, chunk_index, _, _, token_ids in expected
        ],
    )


def test_packing_rejects_invalid_lengths_and_accepts_empty_input(spark):
    columns = {"doc_id": pa.string(), "piece": pa.int32(), "length": pa.int64()}
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(
                spark,
                [("a", 0, None), ("b", 0, 0), ("c", 0, 9), ("d", 0, 8)],
                **columns,
            ),
            8,
        )
    assert pack_pieces(
        tokenize_into_chunks(
            make_documents_df(spark, []),
            resolve_tokenizer_path(queries.TOKENIZER),
            1,
            8,
        ),
        8,
    ).isEmpty()


def test_query_matches_sequential_packing_on_sample_corpus(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in build_reference_chunks(rows, queries.TOKENIZER, 4096)
    ]
    packed_rows = queries.sequence_packing(spark, sample_dir).collect()
    assert_rows_equal([row[:5] for row in packed_rows], expected)
    loads = check_contiguous_loads(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows]
    )
    assert loads == compute_sequential_loads([chunk[3] for chunk in expected], 4096)
    assert len(loads) <= 1.01 * sum(loads) / 4096 + 1
