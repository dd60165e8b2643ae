"""Build a trigram index over a segment of texts and compile regular expressions into Boolean queries on it.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three UTF-8 bytes with ASCII
letters lowercased, so one index serves both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

import numpy as np
import pyarrow as pa

from playtally.llm.arrays import concat_text_bytes, find_run_starts

# Subpatterns that exceed these limits are not expanded into literals, which only makes the query less selective.
_MAX_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 6


@dataclass(frozen=True)
class TrigramQuery:
    """Boolean query that combines `terms` (trigrams and subqueries) with AND if `needs_all`, otherwise with OR."""

    needs_all: bool
    terms: tuple["bytes | Query", ...]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by this query and its subqueries."""
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that contains a match of `pattern`, compiled with `re.ASCII`.

    Returns `MATCH_ALL` if the pattern requires no specific trigram.
    """
    return _analyze_sequence(regex_syntax.parse(pattern, re.ASCII))[1]


def _and_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = (
        term
        for query in queries
        for term in (query.terms if query.needs_all else (query,))
    )
    return TrigramQuery(True, tuple(dict.fromkeys(terms)))


def _or_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = tuple(dict.fromkeys(queries))
    return (
        MATCH_ALL
        if MATCH_ALL in alternatives
        else (
            alternatives[0]
            if len(alternatives) == 1
            else TrigramQuery(False, alternatives)
        )
    )


def _analyze_literals(strings: set[bytes]) -> tuple[set[bytes], TrigramQuery]:
    queries = (
        TrigramQuery(True, tuple(text[i : i + 3] for i in range(len(text) - 2)))
        for text in sorted(strings)
    )
    return strings, _or_queries(queries)


def _analyze_sequence(
    elements: Iterable[tuple],
) -> tuple[set[bytes] | None, TrigramQuery]:
    """Return the strings a sequence of regex elements can match (None if there are too many) and its trigram query."""
    required, literals = [], {b""}
    for element in elements:
        strings, query = _analyze_element(*element)
        if strings and len(literals) * len(strings) <= _MAX_STRINGS:
            literals = {prefix + suffix for prefix in literals for suffix in strings}
        else:
            required += [_analyze_literals(literals)[1], query]
            literals = strings or {b""}
    return (
        (None, _and_queries([*required, _analyze_literals(literals)[1]]))
        if required
        else _analyze_literals(literals)
    )


def _analyze_element(
    opcode: object, value: object
) -> tuple[set[bytes] | None, TrigramQuery]:
    match opcode, value:
        case regex_syntax.LITERAL, code_point:
            return _analyze_literals({chr(code_point).encode().lower()})
        case regex_syntax.AT | regex_syntax.ASSERT | regex_syntax.ASSERT_NOT, _:
            return _analyze_literals({b""})
        case regex_syntax.IN, members if len(members) <= _MAX_CHAR_CLASS_SIZE:
            return _analyze_alternation([[member] for member in members])
        case regex_syntax.BRANCH, (_, branches):
            return _analyze_alternation(branches)
        case regex_syntax.SUBPATTERN, (_, flags, _, subpattern) if (
            not flags & re.UNICODE
        ):
            return _analyze_sequence(subpattern)
        case regex_syntax.MAX_REPEAT | regex_syntax.MIN_REPEAT, (
            min_repeats,
            max_repeats,
            subpattern,
        ):
            strings, query = _analyze_sequence(subpattern)
            if strings and (min_repeats, max_repeats) == (0, 1):
                return _analyze_literals(strings | {b""})
            return None, query if min_repeats else MATCH_ALL
    return None, MATCH_ALL


def _analyze_alternation(
    branches: Iterable[Iterable[tuple]],
) -> tuple[set[bytes] | None, TrigramQuery]:
    strings, queries = zip(*map(_analyze_sequence, branches))
    return (
        (None, _or_queries(queries))
        if None in strings
        else _analyze_literals(set().union(*strings))
    )


class TrigramIndexer:
    """Builds posting lists for the trigrams used by a set of queries and evaluates the queries against them."""

    def __init__(self, queries: Iterable[TrigramQuery]) -> None:
        self._queries = list(queries)
        self._wanted = np.zeros(2**24, np.bool_)
        self._wanted[
            [
                int.from_bytes(trigram, "little")
                for trigram in _and_queries(self._queries).trigrams()
            ]
        ] = True

    def postings(self, texts: pa.Array) -> dict[bytes, np.ndarray]:
        """Map each query trigram found in `texts` to the sorted indices of the texts that contain it."""
        data, offsets = concat_text_bytes(texts)
        codes = (
            np.ndarray(len(data), "<u4", data.lower() + bytes(3), strides=(1,))
            & 0xFFFFFF
        )
        positions = np.flatnonzero(self._wanted[codes])
        text_idx = np.searchsorted(offsets, positions, side="right") - 1
        codes, text_idx = np.divmod(
            np.unique(codes[positions].astype(np.int64) * len(texts) + text_idx),
            len(texts),
        )
        starts = find_run_starts(codes)
        return dict(
            zip(
                (code.to_bytes(3, "little") for code in codes[starts].tolist()),
                np.split(text_idx, starts[1:]),
            )
        )

    def candidates(self, texts: pa.Array) -> list[np.ndarray]:
        """Return, for each query, the sorted indices of the texts that satisfy it."""
        postings = self.postings(texts)
        all_indices = np.arange(len(texts))

        def evaluate(term: bytes | TrigramQuery) -> np.ndarray:
            if isinstance(term, bytes):
                return postings.get(term, all_indices[:0])
            if not term.needs_all:
                return reduce(np.union1d, map(evaluate, term.terms))
            remaining = all_indices
            for subterm in term.terms:
                if len(remaining):
                    remaining = np.intersect1d(
                        remaining, evaluate(subterm), assume_unique=True
                    )
            return remaining

        return [evaluate(query) for query in self._queries]
