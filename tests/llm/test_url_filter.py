"""Tests for URL filtering. All URLs and rules defined here are synthetic."""

from collections import Counter
from fnmatch import fnmatchcase
from itertools import product

from tests.llm.support import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, to_multiset, sample_dir
from vinledger.llm.queries import url_verdicts
from vinledger.llm.url_filter import index_rules, apply_url_rules
from vinledger.sql_texts import load_sql

RULE_SCHEMA = "host STRING, path STRING, verdict STRING"


def collect_url_verdicts(
    spark, urls: list, rules: list[tuple], *columns: str
) -> Counter:
    pages = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url STRING")
    )
    return to_multiset(
        apply_url_rules(pages, spark.createDataFrame(rules, RULE_SCHEMA)).select(
            "row.url", *columns
        )
    )


def test_parses_host_and_path_from_edge_case_urls(spark):
    long_path = "/a" * 50_000
    expected = [
        (None, "", ""),
        (None, "", ""),
        ("a.test/x", "", ""),
        ("://", "", ""),
        ("HTTP://WWW.Ä.Test:80/A/b?c/d#e", "www.Ä.test:80", "/A/b"),
        ("x://a.test?to=y://b.test/c", "a.test", ""),
        ("x://a.test/line\nbreak#/", "a.test", "/line\nbreak"),
        (f"x://a.test{long_path}", "a.test", long_path),
    ]
    assert collect_url_verdicts(
        spark, [url for url, *_ in expected], [], "host", "path"
    ) == Counter(expected)
    assert not collect_url_verdicts(spark, [], [("test", "/", "block")])


def test_indexed_rule_lookup_matches_brute_force(spark):
    rules = [
        ("test", "/", "block"),
        ("a.test", "/en/", "allow"),
        ("a.test", "/en/", "block"),
        ("a.test", "/en", "allow"),
        ("ba.test", "", "allow"),
        ("*ad*", "/x", "block"),
        ("ads.*.example", "/", "block"),
        ("example", "/*/a+b(", "block"),
        ("*", "/*.exe", "block"),
        ("ü.example", "/é", "allow"),
    ]
    hosts = "test a.test ba.test m.a.test axtest test.example ads.x.example bad.example ü.example"
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/english",
        "/EN/",
        "/x/a+b(c",
        "/x/aab(",
        "/y.exe",
        "/été",
    ]

    def match_brute_force(host: str, path: str) -> tuple:
        matches = [
            (len(host_pattern + path_prefix), verdict, host_pattern + path_prefix)
            for host_pattern, path_prefix, verdict in rules
            if fnmatchcase(f".{host}", f"*.{host_pattern}")
            and fnmatchcase(path, f"{path_prefix}*")
        ]
        _, verdict, rule = max(matches, default=(0, "allow", None))
        return f"x://{host}{path}", rule, verdict

    expected = [
        match_brute_force(*url_parts) for url_parts in product(hosts.split(), paths)
    ] * 2
    invalid_rules = [("example", "/", None), ("example", "/", "maybe")]
    actual = collect_url_verdicts(
        spark,
        [url for url, *_ in expected],
        rules * 2 + invalid_rules,
        "rule",
        "verdict",
    )
    assert actual == Counter(expected)


def test_rule_with_null_host_and_path_matches_all_urls(spark):
    actual = collect_url_verdicts(
        spark, [None, "x://a.test/b"], [(None, None, "block")], "rule", "verdict"
    )
    assert set(actual) == {(None, "*", "block"), ("x://a.test/b", "*", "block")}


def test_rules_are_indexed_by_rarest_complete_token(spark):
    token_counts = Counter({"": 9, "test": 9, "shop": 5, "/cart": 2, "/en": 7})
    tokens = spark.createDataFrame(
        [(token,) for token in token_counts.elements()], "token STRING"
    )
    patterns = [
        ("shop.test", "/cart/"),
        ("shop.test", "/cart"),
        ("test", "/en/*x/"),
        ("*a*", ""),
    ]
    rules = spark.createDataFrame(
        [(*pattern, "block") for pattern in patterns], RULE_SCHEMA
    )
    assert dict(index_rules(rules, tokens).select("rule", "token").collect()) == {
        "shop.test/cart/": "/cart",
        "shop.test/cart": "shop",
        "test/en/*x/": "/en",
        "*a*": "",
    }


def test_sample_verdicts_match_reference_sql(spark):
    expected = run_corpus_sql(load_sql("url_verdicts"), sample_dir("sf0.01"))
    assert_same_rows(url_verdicts(spark, sample_dir("sf0.01")), expected)
