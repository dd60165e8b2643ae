"""Abusive language scoring: match words against a lexicon and classify each match's context, such as quotation."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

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
from playtally.llm.levenshtein import NO_MATCH, FuzzyLexicon
from playtally.llm.memo import WordCache

NUM_METRICS = 2
_CHUNK_BYTES = 2**21
_REMEMBERED_WORDS = 2**18

_LETTER_BYTES = build_byte_table(
    (ascii_lowercase + digits).encode() + bytes(range(0x80, 0x100))
)
_INNER_SYMBOL_BYTES = build_byte_table(b"@$*!")
# Maps leetspeak digits and symbols to the letters they resemble.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")

# Flags that can apply to a match. A context is a bitmask of these; CONTEXT_FLAG_MATRIX has one row of flags per context.
CONTEXT_FLAGS = ("one_edit", "two_edits", "quoted", "reported", "aimed")
CONTEXT_FLAG_MATRIX = (
    np.arange(2 ** len(CONTEXT_FLAGS))[:, None] >> np.arange(len(CONTEXT_FLAGS)) & 1
)
_CUE_WINDOW, _PASSAGE_WORDS = 5, 100
# Cue words for reported speech and second-person address, in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = (
    *(
        "said",
        "says",
        "wrote",
        "called",
        "calls",
        "quote",
        "quoted",
        "word",
        "words",
        "term",
        "slur",
        "insult",
    ),
    *("sagte", "schrieb", "nannte", "wort"),
    *("dit", "écrit", "traité", "mot"),
    *("dijo", "escribió", "llamó", "palabra"),
)
_SECOND_PERSON_WORDS = (
    "you",
    "your",
    "yourself",
    "bist",
    "dich",
    "dein",
    "tu",
    "toi",
    "vous",
    "tú",
    "eres",
    "usted",
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of consecutive texts, lowercased and with leetspeak normalized."""

    vocabulary: pa.Array
    codes: np.ndarray  # vocabulary index of each word
    text_offsets: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count
    quotes: np.ndarray  # [start, end) word indices of each quotation


def split_words(texts: pa.Array) -> Iterator[TokenizedTexts]:
    """Tokenize `texts` into words, in chunks of bounded byte size."""
    for rows in chunk_slices(texts, _CHUNK_BYTES):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts[rows]), "[“”„«»]", '"'
        )
        data, offsets = concat_text_bytes(
            pc.replace_substring_regex(normalized, r"[^\x00-\x7F\pL\pM\pN]", " ")
        )
        in_word = byte_mask(data, _LETTER_BYTES).copy()
        in_word[1:-1] |= (
            byte_mask(data, _INNER_SYMBOL_BYTES)[1:-1] & in_word[:-2] & in_word[2:]
        )
        starts, ends = find_true_runs(in_word)
        word_bytes = np.frombuffer(data.translate(_LEETSPEAK_TABLE), np.uint8)[in_word]
        words = pa.LargeStringArray.from_buffers(
            len(starts),
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(word_bytes),
        ).dictionary_encode()
        quote_spans = np.searchsorted(starts, _find_paired_quotes(data, offsets))
        yield TokenizedTexts(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(starts, offsets),
            quote_spans,
        )


def _find_paired_quotes(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of opening and closing quotes, paired within each text. An unpaired last quote is ignored."""
    quote_positions = np.flatnonzero(np.frombuffer(data, np.uint8) == ord('"'))
    text_indices = np.searchsorted(offsets, quote_positions, side="right")
    is_even = (
        np.arange(len(quote_positions)) - np.searchsorted(text_indices, text_indices)
    ) % 2 == 0
    opening_indices = np.flatnonzero(
        is_even[:-1] & (text_indices[:-1] == text_indices[1:])
    )
    return np.column_stack(
        (quote_positions[opening_indices], quote_positions[opening_indices + 1])
    )


def build_term_matcher(
    terms: Iterable[str], allowlist: Iterable[str]
) -> WordCache[int]:
    """Build a cached lookup of each word's edit distance to `terms`. Words in `allowlist` never match fuzzily."""
    lexicon = FuzzyLexicon(terms)
    allowed_words = set(allowlist)

    def compute_distances(words: list[str]) -> list[int]:
        word_distances = zip(words, lexicon.distances(words).tolist())
        return [
            NO_MATCH if distance and word in allowed_words else distance
            for word, distance in word_distances
        ]

    return WordCache(compute_distances, _REMEMBERED_WORDS)


def count_matches(
    words: TokenizedTexts, matcher: WordCache[int], weights: np.ndarray
) -> np.ndarray:
    """Count matches by (text, metric, context): per passage length over the whole text, and in the worst passage.

    Args:
        weights: The weight of a match in each context. The worst passage is the one with the highest total weight.
    """
    distances = np.array(
        matcher(words.vocabulary.to_numpy(zero_copy_only=False).tolist()), np.int8
    )[words.codes]
    match_positions = np.flatnonzero(distances < NO_MATCH)
    text_indices = (
        np.searchsorted(words.text_offsets, match_positions, side="right") - 1
    )
    contexts = _classify_match_contexts(
        words, match_positions, text_indices, distances[match_positions]
    )

    cumulative_weights = np.concatenate(([0], np.cumsum(weights[contexts])))
    passage_ends = np.searchsorted(
        match_positions,
        np.minimum(
            match_positions + _PASSAGE_WORDS, words.text_offsets[text_indices + 1]
        ),
    )
    worst_starts = np.lexsort(
        (
            (cumulative_weights[:-1] - cumulative_weights[passage_ends]).round(6),
            text_indices,
        )
    )[find_run_starts(text_indices)]
    passage_indices, match_offsets = spread(passage_ends[worst_starts] - worst_starts)

    word_counts = np.diff(words.text_offsets)
    counts = np.zeros((len(word_counts), NUM_METRICS, len(weights)))
    np.add.at(
        counts,
        (text_indices, 0, contexts),
        _PASSAGE_WORDS / np.maximum(word_counts, _PASSAGE_WORDS)[text_indices],
    )
    np.add.at(
        counts,
        (
            text_indices[worst_starts[passage_indices]],
            1,
            contexts[worst_starts[passage_indices] + match_offsets],
        ),
        1,
    )
    return counts


def _classify_match_contexts(
    words: TokenizedTexts,
    match_positions: np.ndarray,
    text_indices: np.ndarray,
    distances: np.ndarray,
) -> np.ndarray:
    """Return each match's context bitmask.

    A match is `aimed` if it is unquoted and near a second-person word. Aimed matches get no edit distance flags,
    so misspellings count the same as exact matches.
    """
    window_positions = match_positions[:, None] + np.arange(
        -_CUE_WINDOW, _CUE_WINDOW + 1
    )
    window_codes = words.codes[
        window_positions.clip(
            words.text_offsets[text_indices, None],
            words.text_offsets[text_indices + 1, None] - 1,
        )
    ]
    is_quoted = (
        np.searchsorted(words.quotes.ravel(), match_positions, side="right") % 2 == 1
    )
    is_reported = _is_in(words.vocabulary, pa.array(_REPORTED_SPEECH_WORDS))[
        window_codes
    ].any(axis=1)
    is_aimed = (
        _is_in(words.vocabulary, pa.array(_SECOND_PERSON_WORDS))[window_codes].any(
            axis=1
        )
        & ~is_quoted
    )
    flags = np.column_stack(
        (
            (distances == 1) & ~is_aimed,
            (distances == 2) & ~is_aimed,
            is_quoted,
            is_reported,
            is_aimed,
        )
    )
    return flags @ (1 << np.arange(len(CONTEXT_FLAGS)))


def _is_in(words: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(words, value_set.cast(words.type)).to_numpy(zero_copy_only=False)
