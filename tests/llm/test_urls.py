"""Tests for site rules (hand-written cases) and rule mining (brute-force reference)."""

from collections import Counter
from itertools import combinations, product

import pyarrow as pa

from tests.llm.corpora import table
from tests.support import collect_dicts, get_executed_plan, collect_sorted_tuples
from tidemart.llm.jobs import SITE_RULES, url_verdicts
from tidemart.llm.urls import (
    MiningConfig,
    SiteRule,
    classify_urls,
    mine_block_rules,
    build_seed_labels,
)


def make_pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string())


def labels(spark, rows):
    return table(spark, rows, url=pa.string(), blocked=pa.bool_())


def test_longest_matching_site_rule_takes_precedence(spark):
    long_path = "/es/" + "a/" * 50_000
    cases = [
        (
            "http://A.Example.com/en/1?x",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://www.example.com/en/#/y",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?u=http://b.net/es/", "example.com", "", None, "allow"),
        (f"://É.net{long_path}", "É.net", long_path, "net/es/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    empty_rules = mine_block_rules(labels(spark, []))
    classified_df = classify_urls(
        make_pages(spark, [(None, case[0]) for case in cases]), SITE_RULES, empty_rules
    )
    actual = collect_sorted_tuples(classified_df, "host", "path", "rule", "verdict")
    assert Counter(actual) == Counter(case[1:] for case in cases)

    tied_rules = [SiteRule("allow", "test"), SiteRule("block", "test")]
    assert (
        classify_urls(make_pages(spark, [(1, "x://test/")]), tied_rules, empty_rules)
        .first()
        .verdict
        == "block"
    )
    assert classify_urls(make_pages(spark, []), [], empty_rules).count() == 0


def test_mined_rules_are_minimal_high_confidence_itemsets(spark):
    examples = {}
    for host, word, lang, query_key in product(
        ("shop", "news", "bets"), ("free", "help"), ("en", "fr"), "pqrst"
    ):
        blocked = (
            host == "bets"
            or (host, word) == ("shop", "free")
            or (lang, query_key) == ("fr", "t")
        )
        tokens = {
            "host:test",
            f"host:{host}",
            f"path:{lang}",
            f"path:{word}",
            f"query:{query_key}",
        }
        examples[f"https://{host}.test/{lang}/{word}?{query_key}=1"] = (
            frozenset(tokens),
            blocked,
        )

    occurrences, support = Counter(), Counter()
    for tokens, blocked in examples.values():
        subsets = [frozenset(c) for n in range(1, 6) for c in combinations(tokens, n)]
        occurrences.update(subsets)
        support.update(subsets * blocked)
    candidates = [
        rule for rule, n in support.items() if n >= 7 and n >= 0.95 * occurrences[rule]
    ]
    expected = sorted(
        (sorted(r), support[r])
        for r in candidates
        if not any(s < r for s in candidates)
    )

    rows = [(url, blocked) for url, (_, blocked) in examples.items()]
    noise = [
        (None, True),
        ("https://news.test/", None),
        *[("https://hot.test/", True)] * 50,
    ]
    mined_rules = mine_block_rules(
        labels(spark, rows + noise), MiningConfig(min_count=7)
    )
    assert (
        collect_sorted_tuples(mined_rules, "rule", "support") == expected
        and len(expected) == 2
    )

    unseen_urls = [
        "x://shop.other/de/FREE",
        "x://shop.other/de/",
        "x://free.other/shop",
        "x://bets.ok/",
    ]
    classified_df = classify_urls(
        make_pages(spark, enumerate(unseen_urls)),
        [SiteRule("allow", "ok")],
        mined_rules,
    )
    assert collect_sorted_tuples(classified_df, "page_id", "verdict", "mined_rule") == [
        (0, "block", "host:shop path:free"),
        *((page_id, "allow", None) for page_id in (1, 2, 3)),
    ]


def test_mines_itemset_from_both_ends_of_long_shared_path(spark):
    path = "/".join(a + b for a, b in product("bcdefg", repeat=2))
    outer_segments = product(("aa", "ab"), ("za", "zb"), range(3))
    rows = [
        (f"x://test/{a}/{path}/{z}/{n}", (a, z) == ("aa", "zb"))
        for a, z, n in outer_segments
    ]
    mined_rules = mine_block_rules(labels(spark, rows))
    assert collect_sorted_tuples(mined_rules, "rule", "support", "confidence") == [
        (["path:aa", "path:zb"], 3, 1.0)
    ]


def test_seed_labels_match_whole_host_tokens_and_block_rules(spark):
    urls = ["x://a.net/es/", "x://big-casino.org/", "x://roads.org/casino", None]
    labels_df = build_seed_labels(make_pages(spark, enumerate(urls)), SITE_RULES)
    assert collect_sorted_tuples(labels_df) == list(zip(urls, [True, True, False]))


def test_classifies_sample_pages_without_python_udfs(spark, sample_data):
    classified_df = url_verdicts(spark, str(sample_data / "sf0.1"))
    rows_without_site_rule = [
        row for row in collect_dicts(classified_df) if row["rule"] is None
    ]
    assert {row["verdict"] for row in rows_without_site_rule} == {"allow", "block"}
    assert all(
        (row["verdict"] == "block") == bool(row["mined_rule"])
        for row in rows_without_site_rule
    )
    assert "Python" not in get_executed_plan(classified_df)
