"""Queries that apply the corpus operators, with production settings, to the tables in a corpus directory.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text),
`pages` (page_id, url), `conversations` (conv_id, turn, role, text) and `embeddings` (vec_id, embedding).
The tables `url_vocabulary` (term, strict, weight) and `url_labels` (url, blocked) are optional.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    element_at,
    floor,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from playtally.llm.chat import render_perspectives
from playtally.llm.corpus import read, stored
from playtally.llm.decontamination import find_contamination
from playtally.llm.jaccard import cluster_near_duplicates
from playtally.llm.mixing import Mixture, fit_mixture
from playtally.llm.packing import pack_pieces
from playtally.llm.repeats import PASSAGE_BYTES, remove_repeats
from playtally.llm.secrets import FORMAT_RULES, GENERIC_RULES, find_secrets
from playtally.llm.sharding import assign_shards, record_size
from playtally.llm.tokens import tokenize_into_chunks, resolve_tokenizer_path
from playtally.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from playtally.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from playtally.llm.url_vocabulary import TERMS, Vocabulary, fit_vocabulary
from playtally.llm.whitening import fit_whitening, is_valid_vector
from playtally.sources.tables import DataSet

NUM_SHARDS = 40
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
GRID_STEPS, LEADING_COMPONENTS = 256, 4
LOW_QUALITY = "low_quality"
# Target share of training tokens for high-quality text per language, and for low-quality text in any language.
DOMAIN_TARGETS = {"en": 0.40, "de": 0.20, "fr": 0.20, "es": 0.15, LOW_QUALITY: 0.05}
SITE_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def is_held_out() -> Column:
    """Return true for the 20% of document ids whose toxicity labels are held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the corpus labels, excluding the holdout set."""
    return train_toxicity(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").filter(~is_held_out()),
    )


def domain_mixture(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> Mixture:
    """Fit sampling rates so `docs_df` matches `DOMAIN_TARGETS`, learning domains from the labelled corpus documents."""
    corpus = read(spark, data_dir, "documents")
    domain = when(col("quality") == 1, col("lang")).when(
        col("quality") == 0, LOW_QUALITY
    )
    labels = (
        read(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .join(corpus.select("doc_id", "lang"), "doc_id")
    )
    return fit_mixture(
        docs_df,
        labels.select("doc_id", domain.alias("label")),
        DOMAIN_TARGETS,
        labelled_docs=corpus,
    )


def url_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Load the corpus vocabulary, defaulting to the starter one, and fit it to the labelled URLs if there are any."""
    corpus = DataSet(spark, data_dir)
    vocabulary = Vocabulary.starter()
    if corpus.holds(TERMS.name):
        vocabulary = Vocabulary.from_table(corpus.read(TERMS))
    return (
        fit_vocabulary(corpus.discover("url_labels"), vocabulary)
        if corpus.holds("url_labels")
        else vocabulary
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely domain, posteriors, sampling rate and copy count under the target mixture.

    Ties between domains are broken by their order in `DOMAIN_TARGETS`.
    """
    sampled_df = domain_mixture(
        spark, read(spark, data_dir, "documents"), data_dir
    ).draw()
    top_domain_index = array_position("posteriors", array_max("posteriors")).cast("int")
    return sampled_df.select(
        "document.doc_id",
        "n_tokens",
        element_at(lit(list(DOMAIN_TARGETS)), top_domain_index).alias("domain"),
        *(
            col("posteriors")[i].alias(f"p_{domain}")
            for i, domain in enumerate(DOMAIN_TARGETS)
        ),
        "rate",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict, matching rule and vocabulary hits for each page URL."""
    verdicts_df = classify_urls(
        read(spark, data_dir, "pages"), SITE_RULES, url_vocabulary(spark, data_dir)
    )
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_hits",
        "soft_terms",
        "soft_weight",
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with the corpus ordered by id and shards balanced by byte size."""
    docs_df = read(spark, data_dir, "documents")
    checksum = crc32(coalesce("text", lit("")))
    sizes_df = stored(
        docs_df.select(
            "doc_id", record_size().alias("size"), checksum.alias("text_crc32")
        )
    )
    return assign_shards(sizes_df, NUM_SHARDS, col("size")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose five-word shingle sets have a Jaccard similarity of at least 75%."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return per-document removal stats and a hash of the remaining text.

    Passages of 50 to 60 words are usually below that threshold and are kept. To support reviewing them, `n_shared`
    counts the bytes in 200-byte substrings also found in another document, and `has_duplicate` flags a nonzero count.
    """
    return remove_repeats(
        read(spark, data_dir, "documents"), shared_bytes=PASSAGE_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_shared",
        (col("n_shared") > 0).alias("has_duplicate"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    scored_df = toxicity_model(spark, data_dir).score(
        read(spark, data_dir, "documents")
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the loss mask formatted as `start:end` pairs."""
    examples_df = render_perspectives(read(spark, data_dir, "conversations"))
    n_chars = aggregate(
        "mask", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return examples_df.withColumns(
        {"n_trained_chars": n_chars, "mask": _format_spans(col("mask"), "start", "end")}
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a hash of the generic-rule findings.

    Generic rules report the whole match, so the span of an assignment starts at the key name.
    """
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    rules = (
        *(replace(rule, whole_match=True) for rule in GENERIC_RULES),
        *FORMAT_RULES,
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return find_secrets(read(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(
            _format_spans(filter_by_kind(*generic_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("secrets"), "kind", "start", "end").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a hash of the matched items."""
    return find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 4,096-token sequences and return the position of each document chunk."""
    docs_df = read(spark, data_dir, "documents")
    chunks_df = tokenize_into_chunks(
        docs_df,
        resolve_tokenizer_path(TOKENIZER),
        END_ID,
        SEQUENCE_TOKENS,
        by_word=True,
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four whitened components of each embedding.

    Embeddings are quantized to steps of 1/256, and the transform is fitted on the distinct vectors. `deviation` is
    the exact squared distance from the mean times the square of `n`, the number of fitted vectors. It is null if
    that overflows a long.
    """
    quantized = transform(
        "embedding", lambda value: floor(GRID_STEPS * value.cast("double"))
    )
    df = (
        read(spark, data_dir, "embeddings")
        .filter(is_valid_vector("embedding"))
        .select("vec_id", quantized.alias("x"))
    )
    distinct_df = stored(df.select("x").distinct())
    whitening = fit_whitening(distinct_df, "x").leading(LEADING_COMPONENTS)

    exploded_df = distinct_df.filter(size("x") == len(whitening.mean)).select(
        posexplode("x")
    )
    dim_sums = [
        dim_sum
        for _, dim_sum in sorted(
            exploded_df.groupBy("pos").agg(try_sum("col")).collect()
        )
    ]
    count = lit(whitening.count).cast("long")

    def square_scaled_diff(value: Column, dim_sum: Column) -> Column:
        diff = try_subtract(try_multiply(count, value), dim_sum)
        return try_multiply(diff, diff)

    squares = zip_with("x", lit(dim_sums).cast("array<long>"), square_scaled_diff)
    deviation = aggregate(
        squares, lit(0).cast("long"), lambda acc, square: try_add(acc, square)
    )
    whitened_df = whitening.apply(df.withColumn("deviation", deviation), "x")
    return whitened_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(whitening.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(whitening.identity_error(distinct_df, "x")).alias("identity_error"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
