"""Tests for URL filter rules and the rule index. All URLs are synthetic."""

from __future__ import annotations

import re

from pyspark.sql.functions import col, isnotnull, when

from airshed.llm import jobs, url_filter
from airshed.llm.corpus import read_corpus_table
from airshed.llm.url_filter import (
    classify_urls,
    compile_pattern_rules,
    build_rule_index,
    compile_site_rules,
)
from tests.comparison import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
)
from tests.llm.made_up import assert_matches_sql, with_conflicting_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net/",
    "https://example.net",
    "https://example.net?x=/en/",
    "HTTPS://WWW.Example.NET/en/A?b#c",
    "https://example.net/EN/",
    "https://example.net/en",
    "https://notexample.net/en/",
    "https://internet/",
    "https://example.net:8080/en/",
    "https://É.\n.example.com/de/\n",
    "https://a.com/x.net/?u=http://b.org/fr/",
    "https://a.org#/fr/",
    "https://casino.org/fr/" + "x/" * 50_000,
]


def create_pages_df(spark, urls):
    return create_df(spark, enumerate(urls, -len(urls)), "page_id long, url string")


def create_pattern_rules(spark, *rows):
    return compile_pattern_rules(
        create_df(spark, rows, "verdict string, pattern string")
    )


def test_site_rules_match_sql_definition(spark, sample_tables):
    pages_df = create_pages_df(spark, EDGE_CASE_URLS).union(
        read_corpus_table(spark, sample_tables, "pages").drop("html")
    )
    verdicts_df = jobs.url_verdicts(
        spark, {"pages": with_conflicting_columns(pages_df)}
    )
    site_verdicts_df = verdicts_df.withColumn(
        "verdict", when(isnotnull("rule"), col("verdict"))
    )
    assert_matches_sql(site_verdicts_df, "site_verdicts", pages=pages_df)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )


def test_pattern_rules_give_same_verdicts_with_and_without_broadcast(
    spark, monkeypatch
):
    expected_rule_by_url = {
        "http://ads.shop.test/": "||ads^",
        "http://m.ADS-here.test/": "||ads^",
        "http://roads.test/x.ads/": None,
        "http://a.test/my-casino?x": "^casino^",
        "http://a.test/casinos#casino": None,
        "http://a.test/casino-royale": "^casino-royale^",
        "http://a.test/get/a/b.exe": "/get/*.exe^",
        "http://a.test/get/bxexe": None,
        "http://a.test/unspammed": "spam",
        "http://a.test/?q=(a+b)": "(a+b)",
    }
    verdict_by_rule = {
        rule: "allow" if "royale" in rule else "block"
        for rule in filter(None, expected_rule_by_url.values())
    }
    rules_df = create_pattern_rules(
        spark,
        ("block", None),
        *((verdict, rule) for rule, verdict in verdict_by_rule.items()),
    )
    for broadcast_limit in (url_filter.BROADCAST_LIMIT_BYTES, 0):
        monkeypatch.setattr(url_filter, "BROADCAST_LIMIT_BYTES", broadcast_limit)
        actual_df = classify_urls(
            create_pages_df(spark, expected_rule_by_url), rules_df, "unknown"
        ).select("url", "rule", "verdict")
        expected = [
            (url, rule, verdict_by_rule.get(rule, "unknown"))
            for url, rule in expected_rule_by_url.items()
        ]
        assert_same_rows(collect_rows(actual_df), expected)


def test_indexes_each_rule_by_its_rarest_complete_token(spark):
    pages_df = create_pages_df(
        spark,
        ["http://example.net/en/", "http://example.net/de/", "http://example.net/de/"],
    )
    site_rows = [
        ("allow", "example.net", "/en/"),
        ("block", "net", "/unfinis"),
        ("block", "Rare.net", None),
    ]
    rules_df = compile_site_rules(
        create_df(spark, site_rows, "verdict string, host string, path string")
    )
    index_df = build_rule_index(
        pages_df,
        rules_df.union(
            create_pattern_rules(spark, ("block", "spam"), ("block", "x*y/de/z"))
        ),
    )
    assert dict(collect_rows(index_df.select("rule", "token"))) == {
        "example.net/en/": "en",
        "net/unfinis": "net",
        "rare.net": "rare",
        "x*y/de/z": "de",
        "spam": "",
    }


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = [
        (1, "x://a.net/"),
        (1, "x://a.net/"),
        (1, "x://a.com/"),
        (None, "x://casino.com/"),
    ]
    pages_df = create_df(spark, rows, "page_id long, url string")
    actual_df = jobs.url_verdicts(spark, {"pages": pages_df}).select(
        "page_id", "rule", "verdict"
    )
    expected = [
        (1, "net/", "block"),
        (1, "net/", "block"),
        (1, None, "allow"),
        (None, None, "block"),
    ]
    assert_same_rows(collect_rows(actual_df), expected)
    assert jobs.url_verdicts(spark, {"pages": pages_df.limit(0)}).isEmpty()
