"""Classify URLs by host and path rules, falling back to a weighted vocabulary when no rule matches."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    broadcast,
    coalesce,
    col,
    count_if,
    flatten,
    isnotnull,
    lit,
    regexp_extract,
    startswith,
    substring_index,
    try_divide,
    when,
)

from playtally.llm.corpus import lower_ascii, unique_column_name, valid_text
from playtally.llm.url_vocabulary import HITS, Vocabulary

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_RULES = pa.list_(
    pa.struct(
        {
            "rank": pa.int64(),
            "path": pa.string(),
            "name": pa.string(),
            "verdict": pa.string(),
        }
    )
)


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks paths starting with `path` on a host and its subdomains. Host matching ignores ASCII case."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The host and path concatenated. Rules with longer names take precedence."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Add each `url`'s `host`, `path`, matching `rule` (if any), `verdict` and vocabulary match columns.

    The longest matching rule sets the verdict, with ties going to the first one listed. If no rule matches, the
    vocabulary is used, by default `Vocabulary.starter()`. Its terms are matched case-insensitively against the full
    percent-decoded URL, and only as whole words or as parts of a compound of known terms: `onlinecasino` matches
    `casino`, but `essex` does not match `sex`. The match columns are `strict_hits`, `soft_terms` (the number of
    distinct soft terms with positive weight), `soft_weight` (the total weight of all distinct soft terms) and
    `terms` (all distinct matches).

    A URL that is null, empty or missing `://` gets an empty host and path. Each row is classified independently on
    its full URL, without a shuffle, so duplicate rows are preserved and empty input gives empty output. Existing
    columns with the same names as the added ones are overwritten.
    """
    vocabulary = vocabulary or Vocabulary.starter()
    url = valid_text("url")
    host = lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1))
    path = regexp_extract(url, _HOST_AND_PATH, 2)
    hits = vocabulary.hits(url)
    parsed = pages.withColumns(
        {"host": host, "path": path, **{field.name: hits[field.name] for field in HITS}}
    )
    vocabulary_verdict = when(vocabulary.rejects(), BLOCK).otherwise(ALLOW)
    classified = parsed.withColumns(
        {"rule": lit(None).cast("string"), "verdict": vocabulary_verdict}
    )
    return _apply_host_rules(classified, rules) if rules else classified


def evaluate_url_filter(classified: DataFrame) -> DataFrame:
    """Return one row with the `precision` and `recall` of the verdicts against the boolean label column `blocked`."""
    predicted = (col("verdict") == BLOCK) & isnotnull("blocked")
    actual = col("blocked")
    true_positives = count_if(predicted & actual)
    return classified.agg(
        try_divide(true_positives, count_if(predicted)).alias("precision"),
        try_divide(true_positives, count_if(actual)).alias("recall"),
    )


def _apply_host_rules(classified: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Set `rule` and `verdict` on the rows that match a rule.

    The rules are broadcast and joined on host suffix, with one join per distinct number of domain labels in the
    rule hosts. The cost per URL therefore does not grow with the size of the blocklist.
    """
    rules_by_label_count: dict[int, dict[str, list[tuple]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for rank, rule in enumerate(sorted(rules, key=lambda rule: -len(rule.name))):
        entry = rank, rule.path, rule.name, rule.verdict
        rules_by_label_count[rule.host.count(".") + 1][
            rule.host.encode().lower().decode()
        ].append(entry)

    suffix_col = unique_column_name(classified, "suffix")
    candidate_cols = []
    for label_count, rules_by_host in rules_by_label_count.items():
        candidate_cols.append(unique_column_name(classified, "candidates"))
        rule_table = pa.table(
            {
                suffix_col: list(rules_by_host),
                candidate_cols[-1]: pa.array(rules_by_host.values(), _RULES),
            }
        )
        join_condition = substring_index("host", ".", -label_count) == col(suffix_col)
        classified = classified.join(
            broadcast(classified.sparkSession.createDataFrame(rule_table)),
            join_condition,
            "left",
        ).drop(suffix_col)
    host_rules = flatten(array_compact(array(*candidate_cols)))
    longest_match = array_min(
        F.filter(host_rules, lambda rule: startswith("path", rule["path"]))
    )
    overrides = {
        "rule": longest_match["name"],
        "verdict": coalesce(longest_match["verdict"], "verdict"),
    }
    return classified.withColumns(overrides).drop(*candidate_cols)
