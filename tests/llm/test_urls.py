"""Tests for URL canonicalization, site rules, and the Bloom filter applied before the exact join. All URLs are fictitious."""

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.bloom import BlockedBloomFilter, BloomSize
from shelfrank.llm.urls import SiteRule, canonical_url, filter_urls, classify_urls
from tests.llm.corpora import get_physical_plan, with_conflicting_columns
from tests.support import assert_same_rows, collect_dict, table, collect_tuples


def make_pages(spark, urls):
    return table(spark, list(enumerate(urls)), "page_id long, url string")


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTP://user:pw@WWW.Site.Test.:80/a//./b/../C/?utm_source=x&z=1&a=%7e%2f#top": "site.test/a/C?a=~%2F&z=1",
        "https://site.test:443": "site.test/",
        "https://site.test:8080/../..?": "site.test:8080/",
        "ftp://é.test/%41%zz%?u=http://other.test": "é.test/A%zz%?u=http://other.test",
        "http://site.test/" + "x/" * 50_000: "site.test" + "/x" * 50_000,
        **dict.fromkeys(["site.test/no-scheme", "", None]),
    }
    assert (
        collect_dict(
            make_pages(spark, expected).withColumn("form", canonical_url(F.col("url"))),
            "url",
            "form",
        )
        == expected
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    rules = [
        SiteRule("allow", "org"),
        SiteRule("block", "a.org", "/es/"),
        SiteRule("allow", "b.a.org", "/e"),
    ]
    expected = {
        "http://X.A.org/es/1?q#f": ("x.a.org", "/es/1", "a.org/es/", "block"),
        "http://b.a.org/es/": ("b.a.org", "/es/", "a.org/es/", "block"),
        "http://ba.org/es/": ("ba.org", "/es/", "org/", "allow"),
        "http://a.org/listed": ("a.org", "/listed", "org/", "allow"),
        "http://a.org?x=/es/": ("a.org", "", None, "allow"),
        "http://www.É.net/listed/#x": ("www.É.net", "/listed/", None, "block"),
        "http://É.net/Listed": ("É.net", "/Listed", None, "allow"),
        **dict.fromkeys(["a.org/es/", "", None], ("", "", None, "allow")),
    }
    blocklist = make_pages(
        spark,
        [
            "http://a.org/listed",
            "https://É.net/listed",
            "https://É.net/listed",
            "",
            None,
        ],
    )
    classified_df = classify_urls(
        with_conflicting_columns(make_pages(spark, expected)),
        with_conflicting_columns(blocklist),
        rules,
    )
    assert [row[1:5] for row in collect_tuples(classified_df)] == list(
        expected.values()
    )
    assert "ShuffledHashJoin" in get_physical_plan(classified_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(5000), "id", BloomSize(bits_per_key=16))
    hits = (
        bloom.probe(spark.range(105_000), "id")
        .filter("possible")
        .groupBy(F.expr("id < 5000 AS member"))
        .count()
    )
    counts = collect_dict(hits, "member", "count")
    assert counts[True] == 5000 and 0 < counts[False] < 300


def test_exact_join_eliminates_false_positives_from_saturated_bloom_filter(spark):
    rows = [(n % 50 or None, f"http://site.test/{n % 900}") for n in range(1000)]
    pages = with_conflicting_columns(table(spark, rows, "page_id long, url string"))
    is_blocklisted = F.col("url").rlike("[02468]$")
    allowed_pages = filter_urls(
        pages, pages.filter(is_blocklisted), size=BloomSize(max_bytes=64)
    )
    assert_same_rows(allowed_pages, pages.filter(~is_blocklisted))


def test_handles_empty_input_and_rejects_invalid_verdict(spark):
    single_page_df = make_pages(spark, ["http://site.test/"])
    empty_df = make_pages(spark, [])
    assert collect_tuples(classify_urls(single_page_df, empty_df), "verdict") == [
        ("allow",)
    ]
    assert classify_urls(empty_df, single_page_df).count() == 0
    with pytest.raises(ValueError, match="allow or block"):
        SiteRule("maybe", "org")
