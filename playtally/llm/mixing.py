"""Sampling a corpus so that each domain makes up a target share of its tokens.

Domain membership is soft. A document with t tokens, posteriors p and sampling rate r contributes an expected
r * t * p[d] tokens to domain d. The rates minimise the squared distance between these totals and the targets.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil, inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    signum,
    struct,
    zeroifnull,
)

from playtally.functions.columns import uniform_hash
from playtally.llm.corpus import replicate_rows, stored
from playtally.llm.domains import document_key, train_classifier
from playtally.operators.joins import HotKeys

_log = logging.getLogger(__name__)
_CHECKPOINT_INTERVAL = 12
# Text repeated more often than this adds little training value and tends to be memorised.
_RATE_WARNING_THRESHOLD = 16


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the available, target and expected token counts per domain.

    Attributes:
        rates: One row per distinct `document`, with `n_rows`, `n_tokens`, `posteriors` in target order, and `rate`.
        highest_rate: The expected number of copies of the most upsampled document.
    """

    rates: DataFrame
    highest_rate: float
    available: dict[str, float]
    wanted: dict[str, float]
    expected: dict[str, float]

    def draw(self, seed: int = 0) -> DataFrame:
        """Return `rates` with a `copies` column: the rate after unbiased stochastic rounding."""
        return self.rates.withColumn(
            "copies", floor(col("rate") + uniform_hash(lit(seed), "document"))
        )

    def apply(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Resample the fitted `docs`, emitting each row once per sampled copy with all columns unchanged.

        Rows that are heavily duplicated in `docs` or heavily upsampled are spread over many tasks to avoid skew.
        """
        copy_counts = self.draw(seed).filter("copies > 0").select("document", "copies")
        rows = docs.select(document_key().alias("document"), struct("*").alias("row"))
        sampled = HotKeys(rows, ["document"]).join(rows, copy_counts)
        return replicate_rows(sampled, ceil(self.highest_rate)).select("row.*")


def fit_mixture(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    *,
    labelled_docs: DataFrame | None = None,
    budget: float = 1.0,
    max_rate: float = inf,
    max_examples: int = 20_000,
    tolerance: float = 0.001,
    max_steps: int = 200,
) -> Mixture:
    """Fit a non-negative sampling rate for every document using projected gradient descent.

    Null and blank texts add no tokens and get rate 0. Texts are never truncated, rows with the same id and text share
    a rate but are each counted, null ids are allowed, other columns are ignored, and an empty input returns no rates.
    Infeasible targets are approximated as closely as possible; `expected` reports the resulting token counts.

    Args:
        labels: `doc_id` and `label`, the known domain of some documents.
        targets: The weight of each domain. Weights need not sum to 1.
        labelled_docs: The texts of the labelled documents. Defaults to `docs`.
        budget: The number of tokens to sample, as a multiple of the token count of `docs`.
        max_rate: The upper bound on a document's sampling rate, to keep a scarce domain from being memorised.
        max_examples: The classifier is fitted on a sample of at most this many labelled documents.
        tolerance: Stop once every domain is within this fraction of the budget of its target, or progress stalls.
    """
    if (
        budget <= 0
        or not targets
        or min(targets.values()) < 0
        or not sum(targets.values())
    ):
        raise ValueError(
            "The budget and some target must be positive, and no target may be negative"
        )
    if max_rate < budget:
        raise ValueError("No rates up to max_rate can fill the budget")
    domains = tuple(targets)
    classifier = train_classifier(
        docs if labelled_docs is None else labelled_docs, labels, domains, max_examples
    )
    rates = stored(
        classifier.memberships(docs).withColumn("rate", signum("n_tokens") * budget)
    )

    expected = _sum_domain_tokens(rates, len(domains))
    available = [tokens / budget for tokens in expected]
    target_tokens = [
        sum(expected) * weight / sum(targets.values()) for weight in targets.values()
    ]
    abs_tolerance = tolerance * sum(target_tokens)
    for step in range(1, max_steps + 1):
        if _max_abs_difference(expected, target_tokens) <= abs_tolerance:
            break
        rates = rates.withColumn(
            "rate",
            _projected_gradient_step(expected, target_tokens, available, max_rate),
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            rates = stored(rates)
        previous, expected = expected, _sum_domain_tokens(rates, len(domains))
        if _max_abs_difference(expected, previous) <= abs_tolerance / 100:
            break
    if _max_abs_difference(expected, target_tokens) > abs_tolerance:
        _log.warning(
            "The mixture yields %s tokens for the targets %s", expected, target_tokens
        )
    highest_rate = rates.agg(F.max("rate")).first()[0] or 0.0
    if highest_rate > _RATE_WARNING_THRESHOLD:
        _log.warning(
            "The targets repeat a document %.0f times; max_rate would limit that",
            highest_rate,
        )
    return Mixture(
        rates,
        highest_rate,
        *(
            dict(zip(domains, tokens))
            for tokens in (available, target_tokens, expected)
        ),
    )


def _sum_domain_tokens(rates: DataFrame, num_domains: int) -> list[float]:
    expected_tokens = col("rate") * col("n_tokens") * col("n_rows")
    totals = (
        zeroifnull(F.sum(expected_tokens * col("posteriors")[index]))
        for index in range(num_domains)
    )
    return list(rates.agg(*totals).first())


def _projected_gradient_step(
    expected: list[float],
    target_tokens: list[float],
    available: list[float],
    max_rate: float,
) -> Column:
    """Return the rate after one gradient step and projection onto [0, `max_rate`].

    Each domain's squared error is divided by its available tokens, and each document's gradient by its token count.
    Since posteriors sum to 1, the curvature is then at most 1, so a step size of 1 always reduces the error.
    """
    errors = [
        (current - target) / total if total else 0.0
        for current, target, total in zip(expected, target_tokens, available)
    ]
    gradient = sum(
        col("posteriors")[index] * error for index, error in enumerate(errors)
    )
    return least(greatest(col("rate") - gradient, lit(0.0)), lit(max_rate)) * signum(
        "n_tokens"
    )


def _max_abs_difference(left: list[float], right: list[float]) -> float:
    return max(abs(a - b) for a, b in zip(left, right))
