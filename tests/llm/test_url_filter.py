import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

from playtally.llm.queries import SITE_RULES, url_verdicts, url_vocabulary
from playtally.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    evaluate_url_filter,
    classify_urls,
)
from playtally.llm.url_vocabulary import Vocabulary, fit_vocabulary
from tests.llm.texts import table
from tests.support import assert_rows_equal

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "https://A.Example.COM/en/x?q#f",
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/casino", "example.com", "/EN/casino", "com/", "allow"),
    ("http://example.com?to=http://x.net/es/", "example.com", "", None, "allow"),
    ("http://É.net/fr/a\nb", "É.net", "/fr/a\nb", "net/fr/", "block"),
    ("http://internet/es/", "internet", "/es/", None, "allow"),
    ("http://casino777.test/", "casino777.test", "/", None, "block"),
    ("http://a.test/%43asino", "a.test", "/%43asino", None, "block"),
    (
        "http://essex-adulthood.test/casinos",
        "essex-adulthood.test",
        "/casinos",
        None,
        "allow",
    ),
    ("http://free-bets.test/", "free-bets.test", "/", None, "block"),
    ("http://bets.test/bets/bets", "bets.test", "/bets/bets", None, "allow"),
    ("http://free-win.test/", "free-win.test", "/", None, "allow"),
    (f"http://a.test/?{'n' * 200_000}=porn", "a.test", "/", None, "block"),
    ("http://onlinecasino.test", "onlinecasino.test", "", None, "block"),
    ("http://sport.org/track/live/win", "sport.org", "/track/live/win", None, "allow"),
    ("http://help.org/spam/track", "help.org", "/spam/track", None, "allow"),
    (
        "http://school.org/adult/sex-education",
        "school.org",
        "/adult/sex-education",
        None,
        "allow",
    ),
    (f"http://a.test/?{'free' * 50_000}", "a.test", "/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules_take_precedence_over_vocabulary(spark):
    pages_df = table(spark, CASES, url=pa.string()).withColumns(
        dict.fromkeys(("host", "verdict", "suffix"), lit(1))
    )
    assert_rows_equal(
        classify_urls(pages_df, SITE_RULES).select(
            "url", "host", "path", "rule", "verdict"
        ),
        CASES,
    )


def test_large_blocklist_prioritizes_rules_by_length_then_order(spark):
    blocklist = [UrlRule(BLOCK, f"Site{i}.test") for i in range(50_000)]
    rules = [
        *blocklist,
        UrlRule(ALLOW, "site7.test", "/a/"),
        UrlRule(BLOCK, "m.site7.test"),
    ]
    # Synthetic URLs.
    cases = [
        (f"http://{'a.' * 100_000}SITE49999.test/", "Site49999.test/", "block"),
        ("http://m.site7.test/a/b", "site7.test/a/", "allow"),
        ("http://m.site7.test/b", "m.site7.test/", "block"),
        ("http://site50000.test/", None, "allow"),
        ("http://site7.test.example/", None, "allow"),
    ]
    assert_rows_equal(
        classify_urls(table(spark, cases, url=pa.string()), rules).select(
            "url", "rule", "verdict"
        ),
        cases,
    )


def test_overlapping_terms_are_all_counted(spark):
    vocabulary = Vocabulary(strict=["A-B"], soft={"a": 0.25, "b": 1.0, "c": 2.0})
    classified_df = classify_urls(
        table(spark, [("x://a-b/a-b/cc",)], url=pa.string()), vocabulary=vocabulary
    )
    assert_rows_equal(
        classified_df.select("strict_hits", "soft_terms", "soft_weight", "terms"),
        [(2, 2, 1.25, ["a", "a-b", "b"])],
    )


def test_empty_input_or_vocabulary_blocks_nothing(spark):
    assert classify_urls(table(spark, [], url=pa.string())).isEmpty()
    assert (
        classify_urls(table(spark, CASES, url=pa.string()), (), Vocabulary([], {}))
        .filter("verdict = 'block'")
        .isEmpty()
    )


def test_terms_match_brute_force_word_segmentation(spark):
    def find_segmentations(word: str) -> list[list[str]]:
        prefixes = [term for term in known_terms if word.startswith(term)]
        return (
            [
                [term, *rest]
                for term in prefixes
                for rest in find_segmentations(word[len(term) :])
            ]
            if word
            else [[]]
        )

    rng = random.Random(0)
    known_terms = ("aab", "baa", "aabaab", "ccc")
    urls = [
        "".join(rng.choices([*known_terms, "a", "-", "7", "/"], k=12))
        for _ in range(500)
    ]
    vocabulary = Vocabulary(["ccc"], dict.fromkeys(known_terms[:3], 1.0))
    expected = []
    for url in urls:
        matched_terms = [
            term
            for word in re.findall("[a-c]+", url)
            for term in min(find_segmentations(word), key=len, default=[])
        ]
        is_blocked = "ccc" in matched_terms or len(set(matched_terms)) > 1
        expected.append(
            (
                url,
                sorted(set(matched_terms)),
                matched_terms.count("ccc"),
                BLOCK if is_blocked else ALLOW,
            )
        )
    classified_df = classify_urls(
        table(spark, zip(urls), url=pa.string()), vocabulary=vocabulary
    )
    assert_rows_equal(
        classified_df.select("url", "terms", "strict_hits", "verdict"), expected
    )


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate labelled URLs: blocked ones have a strict term or two soft terms, the rest at most one soft term."""
    rng, rows = random.Random(seed), []
    soft_terms = ["bets", "pills", "blarg", "fnord", "quux", "zork"]
    neutral_terms = ["oak", "tea", "map", "owl", "art", "casino"]
    for i in range(count):
        is_blocked = i % 3 == 0
        words = rng.sample(neutral_terms, 2)
        words += (
            ["grue"]
            if i % 12 == 0
            else rng.sample(soft_terms, 2 if is_blocked else rng.randrange(2))
        )
        rng.shuffle(words)
        host_prefix = rng.choice(["-", ""]).join(words[:2])
        rows.append((f"http://{host_prefix}{i}.test/{'/'.join(words[2:])}", is_blocked))
    return rows


def test_fitted_vocabulary_generalizes_to_holdout_urls(spark, tmp_path):
    columns = {"url": pa.string(), "blocked": pa.bool_()}
    single_host_rows = [(f"http://grue.test/oak/{page}", True) for page in range(3000)]
    train_df = table(
        spark,
        [
            *generate_labelled_urls(0, 1500),
            *single_host_rows,
            (None, True),
            ("x", None),
        ],
        **columns,
    )
    train_df.write.parquet(str(tmp_path / "url_labels.parquet"))
    Vocabulary.starter().to_table(spark).write.parquet(
        str(tmp_path / "url_vocabulary.parquet")
    )
    fitted = url_vocabulary(spark, str(tmp_path))
    assert {"grue", "porn"} <= set(fitted.strict) and {
        "oak",
        "casino",
    } <= fitted.soft.keys()

    holdout_df = table(spark, generate_labelled_urls(1, 900), **columns)
    baseline_metrics, fitted_metrics = (
        evaluate_url_filter(classify_urls(holdout_df, (), vocabulary)).first()
        for vocabulary in (None, fitted)
    )
    assert max(baseline_metrics) < 0.5 and min(fitted_metrics) > 0.97
    assert (
        fit_vocabulary(train_df.limit(0), Vocabulary.starter()) == Vocabulary.starter()
    )


def test_query_applies_site_rules_and_starter_vocabulary(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    expected = []
    blocked_host_pattern = (
        "free-bets|adult-x|casino-win|ads-track|spam-farm|cheap-pills"
    )
    for page_id, url in pages_df.select("page_id", "url").collect():
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        host_rules = [
            rule for rule in SITE_RULES if f".{host.lower()}".endswith(f".{rule.host}")
        ]
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in host_rules
            if path.startswith(rule.path)
        ]
        vocabulary_fallback = (
            0,
            None,
            BLOCK if re.search(blocked_host_pattern, host.lower()) else ALLOW,
        )
        expected.append(
            (
                page_id,
                host.lower(),
                path,
                *max(matching_rules, default=vocabulary_fallback)[1:],
            )
        )
    assert_rows_equal(
        url_verdicts(spark, sample_dir).select(
            "page_id", "host", "path", "rule", "verdict"
        ),
        expected,
    )
