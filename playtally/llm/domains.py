"""Naive Bayes classifier that estimates the probability of a text belonging to each domain."""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    posexplode,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.llm.corpus import sample_labelled_docs, stored

_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """Log-likelihoods of hashed tokens, with one column per domain.

    Attributes:
        weights: Has at most `features` rows, which bounds the broadcast size.
    """

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame
    features: int

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return `n_rows`, `n_tokens` and per-domain `posteriors` for each distinct `document` (see `document_key`).

        Texts are tokenized on ASCII whitespace. Tokens are far from independent, so the log-likelihood is divided
        by the square root of the token count; plain naive Bayes would be overconfident on every text. Null or blank
        texts get the prior probabilities.
        """
        domain_indices = range(len(self.domains))
        tokens = _explode_token_features(
            docs.select(document_key().alias("document"), "text"), self.features
        )
        doc_totals = (
            tokens.join(broadcast(self.weights), "feature", "left")
            .groupBy("document.doc_id", "document.text_hash")
            .agg(
                count_if("is_first").alias("n_rows"),
                F.count("feature").alias("tokens"),
                *(F.sum(f"weight_{i}").alias(f"evidence_{i}") for i in domain_indices),
            )
        )
        damping = sqrt(greatest("tokens", lit(1)) * col("n_rows"))
        logits = [
            zeroifnull(f"evidence_{i}") / damping + self.log_priors[i]
            for i in domain_indices
        ]
        odds = transform("logits", lambda logit: exp(logit - array_max("logits")))
        scored = doc_totals.withColumn("logits", array(*logits)).withColumn(
            "odds", odds
        )
        return scored.select(
            struct("doc_id", "text_hash").alias("document"),
            "n_rows",
            expr("tokens DIV n_rows AS n_tokens"),
            transform(
                "odds", lambda x: x / sum(col("odds")[i] for i in domain_indices)
            ).alias("posteriors"),
        )


def document_key() -> Column:
    """Return a composite key of ID and text hash that distinguishes documents even with null or duplicate IDs."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: tuple[str, ...],
    max_examples: int = 20_000,
    n_features: int = 2**16,
) -> DomainClassifier:
    """Train a classifier on the documents that `labels` (`doc_id`, `label`) assigns to one of `domains`.

    Null labels and labels outside `domains` are ignored. A domain with no examples gets probability 0, unless there
    are no examples at all, in which case all domains are equally likely.

    Args:
        max_examples: Maximum number of labelled documents to sample for training.
    """
    examples = sample_labelled_docs(
        docs, labels.filter(col("label").isin(*domains)), max_examples
    )
    by_feature = _explode_token_features(
        examples.select("label", "text"), n_features
    ).groupBy("feature")

    def count_by_domain(condition: Column, name: str) -> Column:
        return array(
            *(count_if(condition & (col("label") == domain)) for domain in domains)
        ).alias(name)

    counts = stored(
        by_feature.agg(
            count_by_domain(isnotnull("feature"), "uses"),
            count_by_domain(col("is_first"), "texts"),
        )
    )
    domain_indices = range(len(domains))
    totals = (
        array(*(zeroifnull(F.sum(col(name)[i])) for i in domain_indices))
        for name in ("uses", "texts")
    )
    token_counts, doc_counts = counts.agg(*totals).first()

    # Smooth towards the pooled frequency so that rare tokens do not all favour a small domain.
    pooled_freq = sum(col("uses")[i] for i in domain_indices) / max(
        sum(token_counts), 1
    )
    weights = (
        F.log(
            _SMOOTHING
            + (1 - _SMOOTHING) * col("uses")[i] / max(token_counts[i], 1) / pooled_freq
        )
        for i in domain_indices
    )
    weights_df = counts.filter(isnotnull("feature")).select(
        "feature", *(weight.alias(f"weight_{i}") for i, weight in enumerate(weights))
    )
    log_priors = [
        (
            log(count / sum(doc_counts))
            if count
            else float("-inf") if any(doc_counts) else 0.0
        )
        for count in doc_counts
    ]
    return DomainClassifier(domains, tuple(log_priors), weights_df, n_features)


def _explode_token_features(df: DataFrame, n_features: int) -> DataFrame:
    """Explode `text` into one row per token, hashed to a `feature`.

    Every text has one row flagged `is_first`, whose `feature` may be null.
    """
    token_array = split(coalesce(col("text").cast("string"), lit("")), r"\s+")
    tokens = df.select("*", posexplode(token_array).alias("place", "token")).drop(
        "text"
    )
    feature = when(col("token") != "", pmod(xxhash64("token"), lit(n_features)))
    return tokens.withColumns({"is_first": col("place") == 0, "feature": feature}).drop(
        "place", "token"
    )
