"""Test site rules and keyword matching on handwritten and random URLs, all of them synthetic."""

import random
from collections import Counter
from dataclasses import astuple

import pytest

from starcast.llm.jobs import SITE_RULES
from starcast.llm.site_rules import RULE_SCHEMA, Rule, apply_rules
from starcast.llm.url_filter import Vocabulary, classify_urls
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_native_plan,
    row_multiset,
    random_words,
    with_conflicting_columns,
)

LONG_HOST = "a." * 100_000 + "org"

RULE_MATCH_CASES = [
    (
        "https://A.Example.ORG/es/1?x#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://porn.example.org/", "porn.example.org", "/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("http://É.com/de/\nx://y", "É.com", "/de/\nx://y", "com/de/", "block"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    (f"ftp://{LONG_HOST}/", LONG_HOST, "/", "org/", "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]

KEYWORD_MATCH_CASES = [
    ("http://example.net/XXX/1", "block", 1, 0),
    ("http://example.net/%70orn2", "block", 1, 0),
    ("warez", "block", 1, 0),
    ("http://example.net/xxxl-shirts", "allow", 0, 0),
    ("http://essex.example.net/alphabet/adulthood", "allow", 0, 0),
    ("http://example.net/casino/casino?casino", "allow", 0, 1),
    ("http://casino.example.net/?q=bonus", "block", 0, 2),
    ("http://cheap-pills.example.net/", "block", 0, 2),
    ("http://example.net/cheap-free", "allow", 0, 2),
    ("http://example.net/free-adult-education", "allow", 0, 2),
    ("http://example.net/crack-free-concrete", "allow", 0, 2),
]

VERDICT_COLUMNS = [
    "url",
    "host",
    "path",
    "rule",
    "verdict",
    "n_strict",
    "n_soft",
    "soft_weight",
]


def create_pages_df(spark, urls):
    rows = [(url, "stale") for url in urls]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "url STRING, verdict STRING")
    )


def test_longest_matching_rule_takes_precedence(spark):
    result = classify_urls(
        create_pages_df(spark, [case[0] for case in RULE_MATCH_CASES]), SITE_RULES
    )
    assert row_multiset(result, "url", "host", "path", "rule", "verdict") == Counter(
        RULE_MATCH_CASES
    )
    assert_extra_columns_preserved(result)


def test_blocks_on_one_strict_or_multiple_soft_terms(spark):
    result = classify_urls(
        create_pages_df(spark, [case[0] for case in KEYWORD_MATCH_CASES])
    )
    assert row_multiset(result, "url", "verdict", "n_strict", "n_soft") == Counter(
        KEYWORD_MATCH_CASES
    )


def test_block_rule_wins_ties_and_empty_vocabulary_is_allowed(spark):
    pages_df = create_pages_df(
        spark, ["http://example.net/", "http://example.com/porn"]
    )
    result = classify_urls(
        pages_df, [Rule("block", "net"), Rule("allow", "net")], Vocabulary((), {})
    )
    assert set(row_multiset(result, "rule", "verdict")) == {
        ("net/", "block"),
        (None, "allow"),
    }


def test_empty_table(spark):
    assert classify_urls(create_pages_df(spark, [])).collect() == []


def test_rejects_unknown_rule_action():
    with pytest.raises(ValueError, match="allow or block"):
        Rule("deny", "net")


def test_rules_dataframe_matches_rules_list(spark, either_plan):
    rules_df = spark.createDataFrame(
        [astuple(rule) for rule in SITE_RULES] * 2, RULE_SCHEMA
    )
    pages_df = create_pages_df(spark, [case[0] for case in RULE_MATCH_CASES])
    result = classify_urls(pages_df, with_conflicting_columns(rules_df))
    assert row_multiset(result, "url", "host", "path", "rule", "verdict") == Counter(
        RULE_MATCH_CASES
    )
    assert result.columns == classify_urls(pages_df, SITE_RULES).columns
    assert_extra_columns_preserved(result)


def test_rules_dataframe_edge_cases(spark):
    def get_matched_rules(rows):
        rules_df = spark.createDataFrame(rows, RULE_SCHEMA)
        return set(
            row_multiset(
                classify_urls(
                    create_pages_df(spark, ["http://example.net/a"]), rules_df
                ),
                "rule",
            )
        )

    assert get_matched_rules([]) == {(None,)}
    assert get_matched_rules([("block", "net", None)]) == {("net/",)}
    with pytest.raises(ValueError, match="3 do not"):
        get_matched_rules(
            [(None, "net", "/"), ("block", None, "/"), ("deny", "net", "/")]
        )


def test_rule_matching_uses_no_python_udfs(spark):
    sites_df = spark.createDataFrame([("example.org", "/")], "host STRING, path STRING")
    assert_native_plan(apply_rules(sites_df, SITE_RULES))


@pytest.mark.parametrize("n_rules", [20, 400])
def test_random_url_verdicts_match_brute_force(spark, n_rules):
    rng = random.Random(n_rules)
    terms = rng.sample(sorted(set(random_words(rng, 40_000, "abcdef"))), 10_000)
    weights = [(term, rng.choice([None, *[0.5, 1.0, 1.5] * 3])) for term in terms]
    terms_df = spark.createDataFrame(weights, "term STRING, weight DOUBLE")

    def random_host_and_path(min_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "é", "😀"], k=rng.randint(min_labels, 4))
        )
        return host, "/"[: rng.randrange(9)] + "".join(
            rng.choices("aB/", k=rng.randrange(4))
        )

    def random_url():
        words = rng.sample(terms, 2) + random_words(rng, 2, "abcdefA")
        suffix = "".join(
            rng.choice(["-", "", "7", "%2F", "%61", "?", "é"]) + word for word in words
        )
        return "http://{}{}/{}".format(*random_host_and_path(1), suffix)

    rules = [
        Rule(rng.choice(["allow", "block"]), *random_host_and_path(2))
        for _ in range(n_rules)
    ]
    urls = [random_url() for _ in range(600)]
    expected = [
        (url, *brute_force.classify_url(url, rules, dict(weights), 2.0)) for url in urls
    ]
    result = classify_urls(
        create_pages_df(spark, urls), rules, Vocabulary.from_table(terms_df)
    )
    assert row_multiset(result, *VERDICT_COLUMNS) == Counter(expected)
    assert (
        len({(rule is None, verdict) for _, _, _, rule, verdict, *_ in expected}) == 4
    )


def test_vocabulary_from_table_normalizes_terms_and_rejects_oversized_input(spark):
    rows = [("A", 1.0), ("a", 2.0), ("b", None), ("b", 1.0), (None, 1.0), ("", None)]
    terms_df = spark.createDataFrame(rows, "term STRING, weight DOUBLE")
    assert Vocabulary.from_table(terms_df) == Vocabulary(("b",), {"a": 2.0})
    with pytest.raises(ValueError, match="max_bytes"):
        Vocabulary.from_table(terms_df, max_bytes=1)
