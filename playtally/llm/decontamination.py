"""Detect benchmark contamination: corpus passages that match a benchmark's questions or answers."""

from collections.abc import Iterator, Sequence
from functools import partial
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat_ws,
    explode,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from playtally.llm.arrays import (
    build_byte_table,
    chunk_slices,
    byte_mask,
    concat_text_bytes,
    lengths_to_offsets,
    find_run_starts,
    spread,
    find_true_runs,
)
from playtally.llm.automaton import UNKNOWN, AhoCorasickAutomaton
from playtally.llm.corpus import unique_column_name, valid_text
from playtally.llm.memo import cache_per_worker

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_BYTES = build_byte_table(
    (ascii_letters + digits).encode() + bytes(range(0x80, 0x100))
)
_CHUNK_BYTES = 2**22

_SPAN_TYPE = pa.struct(
    dict.fromkeys(("start", "end", "first_word", "end_word"), pa.int64())
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    broadcast_bytes: int = 2**26,
) -> DataFrame:
    """Add each document's word count (`n_words`), matched word count (`n_hit`), and matched `items` and `spans`.

    Texts are compared as word sequences, ignoring ASCII case and punctuation. A word is matched if it is part of an
    n-gram of `window` words that also occurs in a benchmark item; shorter items must match in full. `items` holds
    the `item_id`s as sorted strings. A span is a maximal run of matched words, with `start` and `end` in code points
    of the original text. All n-grams share one automaton, so the corpus is scanned once without a shuffle.

    Null or empty texts and items have no words. An item with a null ID still matches but is not listed. Each row is
    scanned in full and independently, so duplicate rows are preserved and empty input returns no rows. An empty
    benchmark matches nothing. Existing columns with the same names as the added ones are overwritten.

    Args:
        fields: The benchmark's text columns, such as question and answer. N-grams never cross field boundaries.
        broadcast_bytes: Maximum size of the benchmark text to broadcast; a larger benchmark raises `ValueError`.
            Each worker's automaton uses about 170 bytes per 10-gram, or 25 times the size of the text.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = explode(array(*map(valid_text, fields)))
    items = benchmark.select(
        col("item_id").cast("string").alias("item"), texts.alias("text")
    ).distinct()
    size_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item", "text")))).first()[0] or 0
    )
    if size_bytes > broadcast_bytes:
        raise ValueError(
            f"The benchmark has {size_bytes} bytes; raise broadcast_bytes if the workers have the memory"
        )
    get_matcher = cache_per_worker(
        docs.sparkSession, items.toArrow(), partial(_NgramMatcher, window=window)
    )

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_for_benchmark(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            results = (
                get_matcher().findings(batch[chunk])
                for chunk in chunk_slices(batch, _CHUNK_BYTES)
            )
            yield pa.concat_arrays([pa.array([], _FINDINGS_TYPE), *results])

    findings_col = unique_column_name(docs, "findings")
    scanned = docs.withColumn(findings_col, scan_for_benchmark(valid_text("text")))
    return scanned.withColumns(
        {field.name: col(findings_col)[field.name] for field in _FINDINGS_TYPE}
    ).drop(findings_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of `docs` in which `find_contamination` finds no match, with all columns unchanged."""
    scanned = find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, window
    )
    return scanned.where("n_hit = 0").select("row.*")


class _TokenizedTexts:
    """The lowercased words of a batch of texts, with their byte offsets in the concatenated texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = concat_text_bytes(texts)
        in_word = byte_mask(self.data, _WORD_BYTES)
        self.starts, self.ends = find_true_runs(in_word)
        self.firsts = np.searchsorted(self.starts, self.offsets)
        buffers = (
            lengths_to_offsets(self.ends - self.starts),
            np.frombuffer(self.data.lower(), np.uint8)[in_word],
        )
        self.words = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *map(pa.py_buffer, buffers)]
        )

    def code_points(self, text: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in `data` to code point offsets within the texts indexed by `text`."""
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        n_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, self.offsets[text]
        )
        return positions - self.offsets[text] - n_continuations


class _NgramMatcher:
    """An Aho-Corasick automaton over the token IDs of all benchmark n-grams, with a map from n-gram to items."""

    def __init__(self, items: pa.Table, window: int) -> None:
        tokenized = _TokenizedTexts(items["text"].combine_chunks())
        encoded = tokenized.words.dictionary_encode()
        word_counts = np.diff(tokenized.firsts)
        row_idx, word_idx = spread(
            np.maximum(word_counts - window + 1, word_counts > 0)
        )
        self._vocabulary = encoded.dictionary
        self._automaton = AhoCorasickAutomaton(
            encoded.indices.to_numpy(),
            tokenized.firsts[row_idx] + word_idx,
            np.minimum(word_counts, window)[row_idx],
        )

        self._names = items["item"].drop_null().unique().sort().cast(pa.string())
        item_idx = (
            pc.index_in(items["item"], self._names).fill_null(-1).to_numpy()[row_idx]
        )
        self._finals, self._owners = _distinct_pairs(
            self._automaton.finals[item_idx >= 0], item_idx[item_idx >= 0]
        )

    def findings(self, texts: pa.Array) -> pa.StructArray:
        tokenized = _TokenizedTexts(texts)
        token_ids = (
            pc.index_in(tokenized.words, self._vocabulary).fill_null(UNKNOWN).to_numpy()
        )
        symbols = np.insert(token_ids, tokenized.firsts[1:], UNKNOWN)
        text_offsets = tokenized.firsts + np.arange(len(texts) + 1)
        last_positions, final_states = self._automaton.scan(symbols)

        start_counts = np.bincount(
            last_positions + 1 - self._automaton.length_of(final_states),
            minlength=len(symbols),
        )
        starts, ends = find_true_runs(
            np.cumsum(
                start_counts - np.bincount(last_positions + 1, minlength=len(symbols))
            )
            > 0
        )
        text_idx = np.searchsorted(text_offsets, starts, side="right") - 1
        char_offsets = tokenized.code_points(
            text_idx,
            np.stack(
                (
                    tokenized.starts[starts - text_idx],
                    tokenized.ends[ends - 1 - text_idx],
                )
            ),
        )
        spans = pa.StructArray.from_arrays(
            [
                *char_offsets,
                starts - text_offsets[text_idx],
                ends - text_offsets[text_idx],
            ],
            type=_SPAN_TYPE,
        )

        hit_counts = np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64)
        item_text_idx, item_idx = self._items(
            np.searchsorted(text_offsets, last_positions, side="right") - 1,
            final_states,
        )
        list_arrays = _group_by_text(
            item_text_idx, self._names.take(item_idx), len(texts)
        ), _group_by_text(text_idx, spans, len(texts))
        return pa.StructArray.from_arrays(
            [np.diff(tokenized.firsts), hit_counts, *list_arrays], type=_FINDINGS_TYPE
        )

    def _items(self, text: np.ndarray, final_states: np.ndarray) -> np.ndarray:
        """Return the distinct (text, item) index pairs, given the longest n-gram ending at each match position."""
        matches = [_distinct_pairs(text, final_states)]
        while matches[-1].size:
            text = matches[-1][0]
            suffix_states = self._automaton.next_shorter(matches[-1][1])
            matches.append(
                _distinct_pairs(
                    text[suffix_states > 0], suffix_states[suffix_states > 0]
                )
            )
        text, final_states = np.hstack(matches)
        lows, highs = (
            np.searchsorted(self._finals, final_states, side)
            for side in ("left", "right")
        )
        match_idx, offsets = spread(highs - lows)
        return _distinct_pairs(text[match_idx], self._owners[lows[match_idx] + offsets])


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sort and deduplicate pairs of non-negative 32-bit integers, returning an array of shape (2, n)."""
    packed = np.sort(left.astype(np.int64) << 32 | right)
    return np.stack(np.divmod(packed[find_run_starts(packed)], 2**32))


def _group_by_text(text: np.ndarray, values: pa.Array, n_texts: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(text, np.arange(n_texts + 1)).astype(np.int32), values
    )
