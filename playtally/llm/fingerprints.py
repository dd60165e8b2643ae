"""I-Match fingerprints: hashes of the discriminative terms in a text.

See Chowdhury et al., "Collection statistics for fast duplicate document detection" (2002), and Kolcz et al.,
"Improved robustness of signature-based near-replica detection via lexicon randomization" (2004).
"""

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    length,
    lit,
    log,
    lower,
    lpad,
    nullif,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from playtally.functions.columns import all_not_null
from playtally.llm.corpus import deduplicate_by_id, stored
from playtally.operators.joins import HotKeys, lookup_join

# Number of times the lexicon is halved per signature. Large subsets discriminate better; small ones tolerate edits.
SUBSET_HALVINGS = (0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6, 7, 7, 8)
_MAX_BROADCAST_TERMS = 2**21


def build_lexicon(
    docs: DataFrame, min_idf: float = 1.0, max_idf: float = 8.0
) -> DataFrame:
    """Return the 64-bit `term` hashes whose inverse document frequency (IDF) is between `min_idf` and `max_idf`.

    Terms are lowercased runs of letters and digits. IDF is ln(total rows / rows containing the term) over all of
    `docs`. Terms that occur in only one row are excluded, since they can never match between two texts.
    """
    terms = docs.select(explode(_distinct_words()).alias("word")).filter("word <> ''")
    doc_freqs = terms.groupBy(xxhash64("word").alias("term")).count()
    idf = log(docs.count() / col("count"))
    return stored(
        doc_freqs.filter(idf.between(min_idf, max_idf) & (col("count") > 1)).select(
            "term"
        )
    )


def fingerprint_texts(
    docs: DataFrame,
    lexicon: DataFrame,
    halvings: Sequence[int] = SUBSET_HALVINGS,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, its `signatures`, and a `fingerprint` that joins them into one hexadecimal string.

    Each signature is a hash of the sorted distinct terms of the full text that fall in one random subset of the
    lexicon, or null if there are none. A text with no lexicon terms, such as a null or empty one, uses its text
    hash as the first signature and so matches only exact duplicates. Identical texts have identical fingerprints.

    The result has one row per distinct ID and text, including null IDs. Other columns are ignored, and empty input
    returns no rows.
    """
    texts = docs.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    words = hashed.select(
        "doc_id", "text_hash", posexplode(_distinct_words()).alias("place", "word")
    )
    terms = words.select(
        "doc_id",
        "text_hash",
        expr("place = 0 AS is_first"),
        xxhash64("word").alias("term"),
    )

    lexicon_terms = lexicon.select("term", col("term").alias("telling"))
    if lexicon.count() <= _MAX_BROADCAST_TERMS:
        joined = terms.join(broadcast(lexicon_terms), "term", "left")
    else:
        joined = HotKeys(terms, ["term"]).join(terms, lexicon_terms, "left")
    # Every text has a first word, possibly empty. Keep that row so texts with no lexicon terms are not dropped.
    by_text = joined.filter("telling IS NOT NULL OR is_first").groupBy(
        "doc_id", "text_hash"
    )
    doc_terms = by_text.agg(
        sort_array(array_distinct(collect_list("telling"))).alias("terms")
    )

    first, *rest = (
        _subset_signature(col("terms"), bitmask)
        for bitmask in subset_bitmasks(halvings, seed)
    )
    signatures = array(
        when(size("terms") == 0, col("text_hash")).otherwise(first), *rest
    )
    hex_string = array_join(
        transform("signatures", lambda signature: lpad(F.hex(signature), 16, "0")),
        ":",
        "",
    )
    return doc_terms.select("doc_id", signatures.alias("signatures")).withColumn(
        "fingerprint", lower(hex_string)
    )


def compare_revisions(docs: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute each document's fingerprint similarity to its revised text and to a peer document.

    `revisions` has `doc_id`, the revised `text`, and the `peer_id` of a document to compare with. The lexicon is
    built from `docs`. The result has one row per revision with `doc_id`, the original's `n_chars` and `fingerprint`,
    `revised_sha256`, `revised_fingerprint`, and the `signature_similarity` to the original as `near_revised` and
    `near_peer`.

    Null texts are treated as empty. Both inputs are deduplicated by ID, keeping the greatest text and dropping null
    IDs. Values that depend on a missing document or peer are null. Other columns are ignored, and an empty
    `revisions` returns no rows.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text")).fillna({"text": ""})
    revisions = deduplicate_by_id(revisions.select("doc_id", "text", "peer_id")).fillna(
        {"text": ""}
    )
    lexicon = build_lexicon(docs)
    fingerprints = stored(fingerprint_texts(docs, lexicon))
    revised = stored(fingerprint_texts(revisions, lexicon)).toDF(
        "doc_id", "revised", "revised_fingerprint"
    )

    digests = revisions.select(
        "doc_id", "peer_id", sha2("text", 256).alias("revised_sha256")
    )
    with_peers = lookup_join(
        digests,
        fingerprints.selectExpr("doc_id AS peer_id", "signatures AS peer"),
        "peer_id",
        "left",
    )
    originals = fingerprints.join(
        docs.select("doc_id", length("text").cast("long").alias("n_chars")), "doc_id"
    )

    def similarity_to(other_col: str) -> Column:
        similarity = signature_similarity(col("signatures"), col(other_col))
        return when(all_not_null("signatures", other_col), similarity).alias(
            f"near_{other_col}"
        )

    joined = with_peers.join(revised, "doc_id").join(originals, "doc_id", "left")
    output_cols = (
        "doc_id",
        "n_chars",
        "revised_sha256",
        "fingerprint",
        "revised_fingerprint",
    )
    return joined.select(*output_cols, similarity_to("revised"), similarity_to("peer"))


def signature_similarity(signatures: Column, other_signatures: Column) -> Column:
    """Return the fraction of matching signatures, ignoring positions where both are null. Identical texts score 1."""

    def is_match(left: Column, right: Column) -> Column:
        return when(left.isNotNull() | right.isNotNull(), left.eqNullSafe(right))

    comparisons = array_compact(zip_with(signatures, other_signatures, is_match))
    return coalesce(
        try_divide(size(array_remove(comparisons, False)), size(comparisons)), lit(1.0)
    )


def subset_bitmasks(halvings: Sequence[int], seed: int) -> list[int]:
    """Return a random bitmask per subset. A term is in the subset if all masked bits of its hash are zero."""
    rng = random.Random(seed)
    return [
        sum(1 << bit for bit in rng.sample(range(63), n_bits)) for n_bits in halvings
    ]


def _distinct_words() -> Column:
    return array_distinct(split(lower("text"), r"[^\p{L}\p{N}]+"))


def _subset_signature(terms: Column, bitmask: int) -> Column:
    signature = xxhash64(F.filter(terms, lambda term: term.bitwiseAND(bitmask) == 0))
    return nullif(signature, xxhash64(array()))
