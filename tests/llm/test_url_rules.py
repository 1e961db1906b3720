"""Tests for URL rule mining and classification. All sites are synthetic."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tapehouse.llm.url_rules import PruningThresholds, classify_urls, mine_block_rules
from tests.comparison import assert_same_rows
from tests.llm.texts import uses_python_udf

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
SITE_RULES_SCHEMA = "host string, path string, verdict string"


def test_mined_rules_match_brute_force(spark):
    rng, blocked_by_words = random.Random(16), {}
    for _ in range(700):
        words = frozenset(rng.sample("abcdefghijklmnopqrst", rng.choice([3, 5, 7, 13])))
        blocked_by_words[words] = any(
            set(itemset) <= words for itemset in ("a", "bc", "def")
        )
    total = len(blocked_by_words)
    url_counts = Counter()
    blocked_counts = Counter()
    for words, blocked in blocked_by_words.items():
        itemsets = [
            frozenset(items)
            for size in (1, 2, 3)
            for items in combinations(words, size)
        ]
        url_counts.update(itemsets)
        blocked_counts.update(itemsets if blocked else [])
    rules = [
        rule
        for rule, count in blocked_counts.items()
        if count >= 30 and count / url_counts[rule] >= 0.97
    ]
    expected = [
        (
            [f"path:{word}" for word in sorted(rule)],
            blocked_counts[rule] / total,
            blocked_counts[rule] / url_counts[rule],
        )
        for rule in rules
        if not any(other_rule < rule for other_rule in rules)
    ]
    rows = [
        (f"x:///{'/'.join(sorted(words))}", blocked)
        for words, blocked in blocked_by_words.items()
    ]
    labelled_df = spark.createDataFrame(
        [*rows, *rows[:50], (None, True), ("x:///a", None)], LABELLED_URLS_SCHEMA
    )
    rules_df = mine_block_rules(
        labelled_df, PruningThresholds(least_urls=30, least_confidence=0.97)
    )
    assert {len(rule[0]) for rule in expected} == {1, 2, 3}
    assert_same_rows(rules_df.select("tokens", "support", "confidence"), expected)


def test_long_frequent_url_does_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"w{n}" for n in range(2_000))
    rows = [
        (f"http://{('fine', 'spam')[n % 2]}.test/{path}/{n}", n % 2 == 1)
        for n in range(40)
    ]
    rules_df = mine_block_rules(spark.createDataFrame(rows, LABELLED_URLS_SCHEMA))
    assert_same_rows(rules_df.select("tokens"), [(["host:spam"],)])


def test_longest_matching_site_rule_takes_precedence(spark):
    site_rules = [("org", "/", "allow"), ("a.org", "/es/", "block")]
    site_rules += [("a.org", "/es/", "allow"), (None, "/", "block")]
    labelled_urls = [
        (f"http://{host}.net/{n}", host == "casino")
        for host in ("casino", "ok")
        for n in range(9)
    ]
    long_path = "/x" * 50_000
    cases = [
        ("HTTP://WWW.A.Org/es/1?x#y", "www.a.org", "/es/1", "a.org/es/", "block"),
        ("http://ba.org/es/", "ba.org", "/es/", "org/", "allow"),
        ("http://a.org/ES/", "a.org", "/ES/", "org/", "allow"),
        ("http://casino.org/", "casino.org", "/", "org/", "allow"),
        ("http://a.org?to=http://a.org/es/", "a.org", "", None, "allow"),
        *[("http://É.casino.com/a\nb", "É.casino.com", "/a\nb", None, "block")] * 2,
        (f"://b.com{long_path}", "b.com", long_path, None, "allow"),
        *((url, "", "", None, "allow") for url in (None, "", "casino.org/es/")),
    ]
    urls_df = spark.createDataFrame([case[:1] for case in cases], "url string")
    classified_df = classify_urls(
        urls_df.withColumns({name: F.lit(1) for name in ("host", "row", "tokens")}),
        spark.createDataFrame(site_rules, SITE_RULES_SCHEMA),
        mine_block_rules(spark.createDataFrame(labelled_urls, LABELLED_URLS_SCHEMA)),
    )
    actual_df = classified_df.select("url", "host", "path", "rule", "verdict", "row")
    assert_same_rows(actual_df, [(*case, 1) for case in cases])
    assert not uses_python_udf(classified_df)


def test_urls_are_allowed_without_rules_or_labels(spark):
    rule_dfs = spark.createDataFrame([], SITE_RULES_SCHEMA), mine_block_rules(
        spark.createDataFrame([], LABELLED_URLS_SCHEMA)
    )
    urls_df = spark.createDataFrame([("http://a.org/",)], "url string")
    assert classify_urls(urls_df, *rule_dfs).first().verdict == "allow"
    assert classify_urls(urls_df.limit(0), *rule_dfs).collect() == []
