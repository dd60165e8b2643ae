"""Weighted vocabulary for URL classification: term matching, storage and weight fitting."""

import csv
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from importlib import resources
from urllib.parse import unquote

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    try_url_decode,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from playtally.llm.corpus import valid_text
from playtally.operators.frames import bounded_sample
from playtally.sources.schema import DOUBLE, TEXT, Table
from playtally.sources.tables import create_small_df

TERMS = Table("url_vocabulary", {"term": TEXT, "strict": "boolean", "weight": DOUBLE})
HITS = pa.struct(
    {
        "strict_hits": pa.int32(),
        "soft_terms": pa.int32(),
        "soft_weight": pa.float64(),
        "terms": pa.list_(pa.string()),
    }
)

# Minimum length for a word to be learned or matched as part of a compound.
_MIN_LETTERS = 3
# Hosts needed to learn a word, hosts needed to decide whether it is strict, and the precision a strict term needs.
_MIN_HOSTS = 3
_STRICT_HOSTS = 20
_STRICT_PRECISION = 0.98
# Log odds per unit of weight, regularization strength towards the prior, and the minimum magnitude of a new weight.
_ODDS_PER_WEIGHT = 2.0
_PRIOR_STRENGTH = 1.0
_MIN_WEIGHT = 0.25
_GRADIENT_STEPS = 500


@dataclass(frozen=True)
class Vocabulary:
    """Terms used to decide whether to block a URL.

    A single `strict` term blocks a URL. `soft` terms block it if at least `min_soft_terms` distinct ones with positive
    weight match and the total weight reaches `min_soft_weight`. A negative weight counts towards allowing the URL,
    and a term with weight 0 only helps to split compounds.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0

    @classmethod
    def from_table(cls, terms: DataFrame, broadcast_rows: int = 10**6) -> "Vocabulary":
        """Load a vocabulary from a DataFrame with `term`, `strict` and `weight` columns.

        Null or empty terms are ignored, a null weight is treated as 0, and duplicate terms take the maximum `strict`
        and `weight`. Raises `ValueError` for more than `broadcast_rows` terms, because every task gets a full copy.
        """
        max_exprs = (
            F.max(col(name).cast(TERMS.columns[name])) for name in ("strict", "weight")
        )
        rows = (
            terms.where("term <> ''")
            .groupBy(lower("term"))
            .agg(*max_exprs)
            .take(broadcast_rows + 1)
        )
        if len(rows) > broadcast_rows:
            raise ValueError(f"The vocabulary has more than {broadcast_rows} terms")
        return cls._of(rows)

    @classmethod
    def starter(cls) -> "Vocabulary":
        """Load the built-in hand-weighted terms for adult, gambling, drug, piracy and spam sites and their lookalikes."""
        _, *rows = csv.reader(
            (resources.files(__package__) / "url_vocabulary.csv")
            .read_text("utf-8")
            .splitlines()
        )
        return cls._of(
            (term, strict == "true", weight) for term, strict, weight in rows
        )

    @classmethod
    def _of(cls, rows: Iterable[Sequence]) -> "Vocabulary":
        sorted_rows = sorted(rows)
        soft = {
            term: float(weight or 0)
            for term, strict, weight in sorted_rows
            if not strict
        }
        return cls(tuple(term for term, strict, _ in sorted_rows if strict), soft)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame that `from_table` can load."""
        rows = [
            *((term, True, 0.0) for term in self.strict),
            *((term, False, self.soft[term]) for term in self.soft),
        ]
        return create_small_df(spark, TERMS, rows)

    def hits(self, url: Column) -> Column:
        """Return a `HITS` struct summarizing the terms matched in `url`, using a single Aho-Corasick pass."""
        strict = {term.lower() for term in self.strict}
        soft = {
            term.lower(): weight
            for term, weight in self.soft.items()
            if term.lower() not in strict
        }

        @arrow_udf(from_arrow_type(HITS))
        def vocabulary_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = ahocorasick.Automaton()
            for term in (*strict, *soft):
                automaton.add_word(term, term)
            automaton.make_automaton()
            for urls in batches:
                yield pa.array(
                    [
                        _summarize_hits(
                            _match_whole_terms(automaton, url), strict, soft
                        )
                        for url in urls.to_pylist()
                    ],
                    HITS,
                )

        return vocabulary_hits(url)

    def rejects(self) -> Column:
        """Return a predicate on the `HITS` columns that is true if the URL should be blocked."""
        meets_soft_thresholds = (col("soft_terms") >= self.min_soft_terms) & (
            col("soft_weight") >= self.min_soft_weight
        )
        return (col("strict_hits") > 0) | meets_soft_thresholds


def fit_vocabulary(
    labelled: DataFrame, prior: Vocabulary, max_examples: int = 200_000
) -> Vocabulary:
    """Return `prior` updated with the terms and weights learned from `labelled` (`url`, boolean `blocked`).

    The weights come from a logistic regression with its decision boundary at `min_soft_weight`, regularized towards
    the prior weights. Each host counts once, regardless of how many pages it has. Rows with a null are ignored, and
    with no training examples the result equals `prior`.

    Args:
        max_examples: Maximum number of URLs to sample for training.
    """
    valid_df = labelled.select("url", col("blocked").cast("boolean")).dropna()
    sample = bounded_sample(
        valid_df, max_examples, xxhash64("url", "blocked")
    ).withColumn("url", valid_text("url"))
    sample = sample.withColumn("host", lower(regexp_extract("url", "://([^/?#]*)", 1)))
    normalized_url = lower(coalesce(try_url_decode("url"), "url"))
    word = explode(
        regexp_extract_all(normalized_url, lit(rf"\p{{L}}{{{_MIN_LETTERS},}}"), 0)
    ).alias("word")
    host_counts = sample.select("host", word).distinct().groupBy("word").count()
    frequent_words = {
        row.word for row in host_counts.where(col("count") >= _MIN_HOSTS).collect()
    }

    # A strict term that the labels contradict is demoted to a soft term with a high prior weight.
    prior_weights = {**prior.soft, **dict.fromkeys(prior.strict, prior.min_soft_weight)}
    weights = {term.lower(): weight for term, weight in prior_weights.items()}
    weights = (
        dict.fromkeys(_drop_compound_words(frequent_words | weights.keys()), 0.0)
        | weights
    )
    matched_terms = Vocabulary((), weights).hits(col("url"))["terms"].alias("terms")
    examples = sorted(
        sample.select("host", matched_terms, "blocked").distinct().collect()
    )

    strict = _select_strict_terms(examples, {term.lower() for term in prior.strict})
    soft = {
        term: weight for term, weight in sorted(weights.items()) if term not in strict
    }
    non_strict_examples = [
        example for example in examples if strict.isdisjoint(example.terms)
    ]
    return replace(
        prior,
        strict=tuple(sorted(strict)),
        soft=_fit_weights(non_strict_examples, soft, prior.min_soft_weight),
    )


def _drop_compound_words(words: set[str]) -> Iterator[str]:
    """Yield the words that are not a concatenation of two others. As terms, compounds would mask their parts."""
    lengths = [length for length in set(map(len, words)) if length >= _MIN_LETTERS]
    for word in words:
        if not any(
            word[:split] in words and word[split:] in words
            for split in lengths
            if split <= len(word) - _MIN_LETTERS
        ):
            yield word


def _select_strict_terms(examples: list[Row], prior_strict: set[str]) -> set[str]:
    occurrences = {
        (term, example.host, example.blocked)
        for example in examples
        for term in example.terms
    }
    host_counts = Counter(term for term, _, _ in occurrences)
    blocked_counts = Counter(term for term, _, is_blocked in occurrences if is_blocked)
    frequent_terms = {
        term for term, count in host_counts.items() if count >= _STRICT_HOSTS
    }
    return prior_strict - frequent_terms | {
        term
        for term in frequent_terms
        if blocked_counts[term] >= _STRICT_PRECISION * host_counts[term]
    }


def _fit_weights(
    examples: list[Row], prior: dict[str, float], threshold: float
) -> dict[str, float]:
    """Fit term weights by Nesterov gradient descent, scaling steps by per-weight curvature bounds to avoid overshoot."""
    term_to_idx = {term_idx: i for i, term_idx in enumerate(prior)}
    pages_per_host = Counter(row.host for row in examples)
    term_counts = np.array([len(row.terms) for row in examples], int)
    example_idx = np.repeat(np.arange(len(examples)), term_counts)
    term_idx = np.array(
        [term_to_idx[word] for row in examples for word in row.terms], int
    )
    sample_weights = np.array([1 / pages_per_host[row.host] for row in examples])
    labels = np.array([row.blocked for row in examples])

    curvature = (
        np.bincount(term_idx, (sample_weights * term_counts)[example_idx], len(prior))
        * _ODDS_PER_WEIGHT**2
        / 4
        + _PRIOR_STRENGTH
    )
    weights = lookahead = prior_weights = np.array(list(prior.values()), float)
    for step in range(_GRADIENT_STEPS):
        log_odds = _ODDS_PER_WEIGHT * (
            np.bincount(example_idx, lookahead[term_idx], len(examples)) - threshold
        )
        errors = (
            _ODDS_PER_WEIGHT
            * sample_weights
            * ((1 + np.tanh(log_odds / 2)) / 2 - labels)
        )
        updated = (
            lookahead
            - (
                np.bincount(term_idx, errors[example_idx], len(prior))
                + _PRIOR_STRENGTH * (lookahead - prior_weights)
            )
            / curvature
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return dict(
        zip(
            prior,
            np.where((abs(weights) < _MIN_WEIGHT) & (prior_weights == 0), 0, weights)
            .round(3)
            .tolist(),
        )
    )


def _match_whole_terms(automaton: ahocorasick.Automaton, url: str) -> list[str]:
    """Return whole-word term matches, plus the fewest terms that exactly cover each remaining compound word."""
    text, matches = f" {unquote(url).lower()} ", []
    # Maps each end position to the shortest segmentation from the start of its word, as (term count, last term).
    segmentations: dict[int, tuple[int, str]] = {}
    for last_idx, term in automaton.iter(text) if len(automaton) else ():
        start, end = last_idx + 1 - len(term), last_idx + 1
        is_word_start = not text[start - 1].isalpha()
        if is_word_start and not text[end].isalpha():
            matches.append(term)
        if len(term) < _MIN_LETTERS:
            continue
        if is_word_start:
            segmentations[end] = 1, term
        elif start in segmentations and (
            end not in segmentations
            or segmentations[start][0] + 1 < segmentations[end][0]
        ):
            segmentations[end] = segmentations[start][0] + 1, term
    for end in [
        end
        for end, (term_count, _) in segmentations.items()
        if term_count > 1 and not text[end].isalpha()
    ]:
        for _ in range(segmentations[end][0]):
            matches.append(segmentations[end][1])
            end -= len(matches[-1])
    return matches


def _summarize_hits(
    matches: list[str], strict: set[str], soft: Mapping[str, float]
) -> tuple:
    terms = sorted(set(matches))
    weights = [soft[term] for term in terms if term in soft]
    return (
        sum(term in strict for term in matches),
        sum(weight > 0 for weight in weights),
        float(sum(weights)),
        terms,
    )
