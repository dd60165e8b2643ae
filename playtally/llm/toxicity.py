"""Language-agnostic toxicity filter based on a lexicon learned from labelled documents."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    explode,
    left,
    lit,
    log1p,
    struct,
)

from playtally.llm.abuse import (
    NUM_METRICS,
    CONTEXT_FLAG_MATRIX,
    count_matches,
    split_words,
    build_term_matcher,
)
from playtally.llm.arrays import spread
from playtally.llm.corpus import sample_labelled_docs, stored, valid_text
from playtally.llm.levenshtein import NO_MATCH, FuzzyLexicon
from playtally.llm.memo import cache_per_worker
from playtally.llm.shingles import hash_shingles

THRESHOLD = 0.5

# To count as toxic, a stem needs this precision (share of its uses in toxic texts) and this log-likelihood ratio,
# which rules out chance associations.
_MIN_PRECISION = 0.7
_MIN_EVIDENCE = 12.0
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_SKETCH_SIZE = 4

# Prior means of the model parameters, and the regularization strength of each.
_PRIOR_COEFFICIENTS = (-4.0, 3.0, 2.0)
_PRIOR_LOG_FACTORS = tuple(map(log, (0.7, 0.5, 0.15, 0.4, 1.5)))
_PRIOR_STRENGTH = np.array(
    [1.0] * len(_PRIOR_COEFFICIENTS) + [4.0] * len(_PRIOR_LOG_FACTORS)
)
_NEWTON_STEPS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on weighted counts of lexicon matches.

    Attributes:
        terms: The lexicon of abusive terms.
        innocent: Allowlist of benign words that would otherwise fuzzy-match a term.
        coefficients: The intercept, and the slopes of log(1 + count) for the whole text and for its worst passage.
        log_factors: The log of the multiplier that each of the `abuse.CONTEXT_FLAGS` applies to a match's weight.
    """

    terms: tuple[str, ...]
    innocent: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS
    log_factors: tuple[float, ...] = _PRIOR_LOG_FACTORS

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `score` column, the probability that `text` is toxic.

        Text with no matches, including null or empty text, gets the lowest score. Each row is scored independently
        on its full text, without a shuffle, so duplicate rows are preserved and empty input gives empty output.
        """
        return docs.withColumn("score", self._probability(docs.sparkSession))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, with all columns unchanged."""
        return docs.filter(self._probability(docs.sparkSession) < threshold)

    def _probability(self, spark: SparkSession) -> Column:
        count_fn = self._counter(spark)
        parameters = np.array(self.coefficients + self.log_factors)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(_predict(count_fn(texts), parameters)[0])

        return toxicity(valid_text("text"))

    def _match_counts(self, spark: SparkSession) -> Column:
        count_fn = self._counter(spark)

        @arrow_udf("array<double>")
        def match_counts(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(
                    count_fn(texts).reshape(-1, NUM_METRICS * len(CONTEXT_FLAG_MATRIX))
                ),
                pa.list_(pa.float64()),
            )

        return match_counts(valid_text("text"))

    def _counter(self, spark: SparkSession) -> Callable[[pa.Array], np.ndarray]:
        get_matcher = cache_per_worker(
            spark,
            (self.terms, self.innocent),
            lambda word_lists: build_term_matcher(*word_lists),
        )
        weights = np.exp(CONTEXT_FLAG_MATRIX @ self.log_factors)

        def count_batch_matches(texts: pa.Array) -> np.ndarray:
            chunk_counts = (
                count_matches(words, get_matcher(), weights)
                for words in split_words(texts)
            )
            return np.concatenate(
                [np.empty((0, NUM_METRICS, len(weights))), *chunk_counts]
            )

        return count_batch_matches


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = (),
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train a model on the documents that have a row in `labels` (`doc_id`, `toxic` as 0 or 1).

    Ids may be of any type. Null labels and ids are ignored, and a document with conflicting labels is treated as
    toxic. Exact and near duplicates are counted once, because their ordinary words would otherwise look abusive.
    With no training examples, the lexicon contains only the seed terms.

    Args:
        seed_terms: Words that are always treated as abusive, regardless of the labels.
        max_examples: Maximum number of labelled documents to sample for training. The model keeps every term and
            allowlisted word it finds in the sample, so this also bounds its size.
    """
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("label")
    )
    sample = stored(
        sample_labelled_docs(docs, binary_labels, max_examples).withColumn(
            "text", valid_text("text")
        )
    )
    examples = sample.join(
        broadcast(stored(_drop_near_duplicates(sample))), "doc_id", "left_semi"
    )
    by_word = examples.mapInArrow(
        _count_words_by_label, "word string, toxic long, clean long"
    ).groupBy("word")
    word_counts = stored(
        by_word.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )

    terms = tuple(
        sorted(
            {
                *map(str.lower, seed_terms),
                *(row.word for row in _select_toxic_terms(word_counts).collect()),
            }
        )
    )
    near_matches = sorted(
        _find_near_matches(word_counts.filter("clean > 0"), terms).collect()
    )

    # Avoid label leakage: an example must not allowlist its own words, or the regression would underestimate how
    # often false-positive matches occur.
    untrained_model = ToxicityModel(
        terms, tuple(row.word for row in near_matches if row.clean > 1)
    )
    features = examples.select(
        "doc_id",
        "label",
        untrained_model._match_counts(docs.sparkSession).alias("matches"),
    )
    parameters = _fit(
        sorted(
            features.dropDuplicates(["doc_id"])
            .groupBy("matches", "label")
            .count()
            .collect()
        )
    )
    coefficients = parameters[: 1 + NUM_METRICS]
    log_factors = parameters[1 + NUM_METRICS :]
    return ToxicityModel(
        terms, tuple(row.word for row in near_matches), coefficients, log_factors
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Return the ids of examples whose MinHash sketch shares no hash with a lower-id example of the same label."""
    id_type = sample.schema["doc_id"].dataType.simpleString()
    sketches = sample.mapInArrow(
        _compute_minhash_sketches,
        f"doc_id {id_type}, label boolean, size long, shingle long",
    )
    first_docs = sketches.groupBy("label", "shingle").agg(
        F.min(struct("doc_id", "size")).alias("first")
    )
    return (
        first_docs.groupBy("first.doc_id", "first.size")
        .count()
        .filter("count >= size")
        .select("doc_id")
    )


def _compute_minhash_sketches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, sizes, shingles in hash_shingles(batch["text"], words=5):
            text_idx, rank = spread(sizes)
            text_idx = text_idx[rank < _SKETCH_SIZE]
            shingles = shingles[rank < _SKETCH_SIZE]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(text_idx),
                    "label": batch["label"][rows].take(text_idx),
                    "size": np.minimum(sizes, _SKETCH_SIZE)[text_idx],
                    "shingle": shingles,
                }
            )


def _count_words_by_label(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the toxic and clean texts that contain each word."""
    for batch in batches:
        labels = batch["label"].to_numpy(zero_copy_only=False)
        for words in split_words(batch["text"]):
            lengths = np.diff(words.text_offsets)
            vocab_size = len(words.vocabulary)
            text_idx, word_idx = np.divmod(
                np.unique(spread(lengths)[0] * vocab_size + words.codes),
                max(vocab_size, 1),
            )
            is_toxic = labels[text_idx]
            labels = labels[len(lengths) :]
            toxic = np.bincount(word_idx[is_toxic], minlength=vocab_size)
            clean = np.bincount(word_idx[~is_toxic], minlength=vocab_size)
            yield pa.record_batch(
                {
                    "word": words.vocabulary.cast(pa.string()),
                    "toxic": toxic,
                    "clean": clean,
                }
            )


def _select_toxic_terms(word_counts: DataFrame) -> DataFrame:
    """Select words that occur mostly in toxic texts and predict toxicity, either alone or through a shared stem.

    Stems pool the counts of inflected forms, which may be too rare to be significant individually.
    """
    toxic_total, clean_total = (
        word_counts.agg(F.sum("toxic"), F.sum("clean")).fillna(0).first()
    )
    base_rate = (toxic_total + 1) / (toxic_total + clean_total + 2)
    whole_word = concat("word", lit(" "))
    stems = array_distinct(
        array(whole_word, *(left(whole_word, lit(length)) for length in _STEM_LENGTHS))
    )
    stemmed = word_counts.withColumn("stem", explode(stems))

    precision = (col("toxic") + base_rate) / (col("toxic") + col("clean") + 1)
    log_likelihood_ratio = col("toxic") * (F.log(precision) - log(base_rate)) + col(
        "clean"
    ) * (log1p(-precision) - log(1 - base_rate))
    stem_counts = stemmed.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic_stems = stem_counts.filter(
        (precision >= max(_MIN_PRECISION, (1 + base_rate) / 2))
        & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    return (
        stemmed.filter("toxic > clean")
        .join(toxic_stems, "stem", "left_semi")
        .select("word")
        .distinct()
    )


def _find_near_matches(word_counts: DataFrame, terms: tuple[str, ...]) -> DataFrame:
    @arrow_udf("long")
    def edit_distance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = FuzzyLexicon(terms)
        return (pa.array(lexicon.distances(words.to_pylist())) for words in batches)

    return word_counts.filter(edit_distance("word").between(1, NO_MATCH - 1))


def _predict(
    counts: np.ndarray, parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's toxicity probability and the gradient of its log odds with respect to `parameters`."""
    coefficients, log_factors = np.split(parameters, [1 + NUM_METRICS])
    weighted_counts = counts * np.exp(CONTEXT_FLAG_MATRIX @ log_factors)
    totals = weighted_counts.sum(axis=2)
    features = np.column_stack((np.ones(len(counts)), np.log1p(totals)))
    context_gradients = (
        weighted_counts * (coefficients[1:] / (1 + totals))[:, :, None]
    ).sum(axis=1)
    return (1 + np.tanh(features @ coefficients / 2)) / 2, np.hstack(
        (features, context_gradients @ CONTEXT_FLAG_MATRIX)
    )


def _fit(examples: list[tuple[list[float], bool, int]]) -> tuple[float, ...]:
    """Fit MAP parameters under a Gaussian prior to (matches, label, count) rows, using damped Gauss-Newton steps."""
    counts = np.array([matches for matches, _, _ in examples]).reshape(
        -1, NUM_METRICS, len(CONTEXT_FLAG_MATRIX)
    )
    labels, sample_weights = (
        np.array([example[1:] for example in examples], float).reshape(-1, 2).T
    )
    parameters = prior = np.array(_PRIOR_COEFFICIENTS + _PRIOR_LOG_FACTORS)
    for _ in range(_NEWTON_STEPS):
        predicted, jacobian = _predict(counts, parameters)
        gradient = jacobian.T @ (
            sample_weights * (predicted - labels)
        ) + _PRIOR_STRENGTH * (parameters - prior)
        hessian = (
            jacobian.T * sample_weights * predicted * (1 - predicted)
        ) @ jacobian + np.diag(_PRIOR_STRENGTH)
        step = np.linalg.solve(hessian, gradient)
        parameters = parameters - step / max(2, 2 * np.abs(step).max())
    return tuple(parameters.tolist())
