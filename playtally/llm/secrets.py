"""Detect and redact credentials in text."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    concat,
    greatest,
    lit,
    substr,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from playtally.functions.columns import record
from playtally.llm.arrays import chunk_slices
from playtally.llm.corpus import valid_text
from playtally.llm.trigrams import TrigramIndexer, build_trigram_query

_SEGMENT_BYTES = 2**20
_SECRETS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for detecting one kind of secret.

    The secret is capture group `group` of each leftmost, non-overlapping match, and must have at least `min_length`
    characters. The reported span covers only the secret, or the entire match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)
# Documented formats of common keys and tokens, and passwords embedded in URLs.
FORMAT_RULES = (
    SecretPattern(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([\w+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretPattern("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretPattern("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretPattern("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretPattern("google", r"\bAIza[\w-]{35}"),
    SecretPattern("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretPattern("bearer", r"(?i)\bbearer +([\w.~+/-]{20,}=*)", 1),
    SecretPattern("url_password", r"://[^\s/:@]+:([^\s/@]+)@", 1),
)


def find_secrets(
    docs_df: DataFrame, rules: Sequence[SecretPattern] = GENERIC_RULES + FORMAT_RULES
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and exclusive `end` (in code points) of each finding in `text`.

    Findings are sorted by start, then by rule order; findings from different rules may overlap. The trigram index
    is partitioned by document: each task indexes its texts one segment at a time, intersects the posting lists a
    rule requires, and runs the regex only on the candidates. A rule with no required trigrams runs on every text.

    Null and empty texts have no findings. Each row is scanned in full and independently, without a shuffle, so
    duplicate rows are preserved and empty input returns no rows. An existing `secrets` column is replaced.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    @arrow_udf(from_arrow_type(_SECRETS))
    def scan_for_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexer = TrigramIndexer(queries)
        for texts in batches:
            findings = [[] for _ in range(len(texts))]
            for segment in chunk_slices(texts, _SEGMENT_BYTES):
                segment_texts = texts[segment].to_pylist()
                for rule, pattern, candidates in zip(
                    rules, patterns, indexer.candidates(texts[segment])
                ):
                    for index in candidates.tolist():
                        findings[segment.start + index] += _match_rule(
                            rule, pattern, segment_texts[index]
                        )
            yield pa.array(
                [sorted(secrets, key=lambda secret: secret[1]) for secrets in findings],
                _SECRETS,
            )

    return docs_df.withColumn("secrets", scan_for_secrets(valid_text("text")))


def redact_secrets(text: Column, secrets: Column) -> Column:
    """Replace each secret in `text` with its kind in brackets. Overlapping secrets are redacted as one."""

    def redact_next(acc: Column, secret: Column) -> Column:
        preceding_text = substring(text, acc["end"] + 1, secret["start"] - acc["end"])
        redacted = concat(
            acc["text"], preceding_text, lit("["), secret["kind"], lit("]")
        )
        return record(
            text=when(secret["start"] >= acc["end"], redacted).otherwise(acc["text"]),
            end=greatest(acc["end"], secret["end"]),
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["end"] + 1))

    return aggregate(
        secrets, record(text="", end=lit(0).cast("long")), redact_next, append_remainder
    )


def _match_rule(
    rule: SecretPattern, pattern: re.Pattern, text: str
) -> list[tuple[str, int, int]]:
    valid_matches = (
        match
        for match in pattern.finditer(text)
        if len(match[rule.group] or "") >= rule.min_length
    )
    return [
        (rule.kind, *match.span(0 if rule.whole_match else rule.group))
        for match in valid_matches
    ]
