"""Tests for URL classification against a plain-string reference. All URLs are synthetic."""

import re

from hypothesis import given
from hypothesis import strategies as st

from tagmill.llm import queries
from tagmill.llm.urls import TermFinder, UrlRule, classify_urls
from tests.helpers import assert_rows_equal, format_schema, collect_rows
from tests.llm.corpus import with_conflicting_columns

LONG_PATH = "/a" * 200_000 + "/casino"
# Maps each URL to its expected (host, path, rule, verdict).
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "casino.example": ("", "", None, "block"),
    "HTTP://A.Example.COM/en/x?q=/#f": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "x://m.www.example.com/en/xxx": (
        "m.www.example.com",
        "/en/xxx",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
    "://net/fr/\nx://y": ("net", "/fr/\nx://y", "net/fr/", "block"),
    "http://É.example#/": ("É.example", "", None, "allow"),
    "http://essex.example/free/alphabets": (
        "essex.example",
        "/free/alphabets",
        None,
        "allow",
    ),
    "http://free.example/free": ("free.example", "/free", None, "allow"),
    "http://free.example/?q=BETS": ("free.example", "/", None, "block"),
    "http://a.example/%63asino777": ("a.example", "/%63asino777", None, "block"),
    "http://a.example/link_farm": ("a.example", "/link_farm", None, "block"),
    f"http://a.example{LONG_PATH}": ("a.example", LONG_PATH, None, "block"),
}


def create_pages_df(spark, urls):
    return spark.createDataFrame(
        [(None, url) for url in urls], "page_id long, url string"
    )


@given(st.text("abAB-1/", max_size=20))
def test_term_finder_matches_naive_search(url):
    weights = {"a": 0.25, "ab": 0.5, "bab": 1.0, "a b": 2.0}
    normalized_url = re.sub("[^a-z]+", " ", f" {url.lower()} ")
    terms = sorted(term for term in weights if f" {term} " in normalized_url)
    assert TermFinder(weights)(url) == (terms, sum(map(weights.get, terms)))


def test_classifies_urls_by_rules_and_vocabulary(spark):
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [*CASES] * 2), "host", "verdict", "terms"
    )
    classified_df = classify_urls(pages_df, queries.URL_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert_rows_equal(
        classified_df, [(url, *expected) for url, expected in CASES.items()] * 2
    )


def test_block_rule_wins_tie_and_empty_vocabulary_blocks_nothing(spark):
    rules = [UrlRule("allow", "example"), UrlRule("block", "example")]
    classified_df = classify_urls(
        create_pages_df(spark, ["x://example/", "casino"]), rules, {}
    )
    assert_rows_equal(
        classified_df.select("rule", "verdict"),
        [("example/", "block"), (None, "allow")],
    )


def test_empty_table(spark):
    assert_rows_equal(classify_urls(create_pages_df(spark, [])), [])


def test_url_filter_applies_longest_matching_rule(spark, supplied_dir):
    def match_longest_rule(url):
        host, slash, path = re.split("[?#]", url.partition("://")[2])[0].partition("/")
        matching_rules = [
            str(rule)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}")
            and (slash + path).startswith(rule.path)
        ]
        return host, slash + path, max(matching_rules, key=len, default=None)

    urls = collect_rows(
        queries.read_table(spark, supplied_dir, "pages").select("page_id", "url")
    )
    classified_df = queries.url_filter(spark, supplied_dir)
    assert format_schema(classified_df) == (
        "page_id bigint, host string, path string, rule string, verdict string,"
        " terms array<string>, term_weight double"
    )
    expected = [(page_id, *match_longest_rule(url)) for page_id, url in urls]
    assert_rows_equal(classified_df.select("page_id", "host", "path", "rule"), expected)
