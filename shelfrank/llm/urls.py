"""Allow or block pages by URL, using a small set of site rules and an arbitrarily large URL blocklist.

A blocked Bloom filter of the blocklist's canonical URLs is broadcast to all executors. Only pages that
might match are hash joined with the blocklist itself, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.bloom import BlockedBloomFilter, BloomSize
from shelfrank.llm.expressions import let, lower_ascii, extract_matches, text_or_empty
from shelfrank.operators.joins import join_skewed
from shelfrank.workspace import materialize

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
_ESCAPED_UNRESERVED = r"(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)$"


@dataclass(frozen=True)
class SiteRule:
    """A rule to ``allow`` or ``block`` paths with the prefix ``path`` on a lowercase host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    size: BloomSize = BloomSize(),
) -> DataFrame:
    """Return one row per page: (page_id, host, path, rule, verdict, canonical_url, listed).

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked
    when its canonical URL matches that of a ``url`` in ``blocklist``. A page whose URL is null or lacks
    ``://`` has an empty host and path and is allowed. Such URLs are ignored in the blocklist, as are
    duplicates. Duplicate pages each get a row, ids may be null, and other columns are ignored.
    """
    classified = _apply_url_rules(
        pages.select("page_id", "url"), blocklist, rules, size
    )
    return classified.select(
        "row.page_id", "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    size: BloomSize = BloomSize(),
) -> DataFrame:
    """Return the pages that ``classify_urls`` allows, with all their columns unchanged."""
    return (
        _apply_url_rules(pages, blocklist, rules, size)
        .filter(F.col("verdict") == "allow")
        .select("row.*")
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if the value is not a URL.

    Removes the scheme, credentials, ``www.``, default ports, fragment, tracking parameters, and empty and
    dot segments. Lowercases the host, sorts query parameters and decodes percent-encoded unreserved characters.
    """
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    normalized_host = F.regexp_replace(
        lower_ascii(F.substring_index(host, "@", -1)), r"^www\.|\.?(:(80|443)?)?\z", ""
    )
    query_params = F.filter(
        F.split(_normalize_escapes(query), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    sorted_query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    base_url = F.concat(
        normalized_host, F.lit("/"), let(_normalize_escapes(path), _resolve_segments)
    )
    return F.when(url.contains("://"), F.concat_ws("?", base_url, sorted_query))


def _apply_url_rules(
    pages: DataFrame, blocklist: DataFrame, rules: Sequence[SiteRule], size: BloomSize
) -> DataFrame:
    canonical = F.explode(F.array(canonical_url(F.col("url")))).alias("canonical_url")
    blocked_urls = materialize(blocklist.select(canonical).dropna().distinct())
    bloom = BlockedBloomFilter.of(blocked_urls, "canonical_url", size)
    probed = bloom.probe(
        pages.select(F.struct("*").alias("row"), canonical), "canonical_url"
    )

    lookup = blocked_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    verified = join_skewed(probed.filter("possible"), lookup, "canonical_url", "left")
    flagged = verified.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    ).fillna({"listed": False})

    host, path = (
        F.regexp_extract(text_or_empty("row.url"), _URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    flagged = flagged.withColumns({"host": lower_ascii(host), "path": path})
    blocklist_decision = _decision(
        F.lit(None).cast("string"), F.when(F.col("listed"), "block").otherwise("allow")
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    rule_decisions = (
        F.when(_matches_rule(rule), _decision(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in sorted_rules
    )
    return flagged.select(
        "*", F.inline(F.array(F.coalesce(*rule_decisions, blocklist_decision)))
    )


def _decision(rule: Column, verdict: Column) -> Column:
    return F.struct(rule.alias("rule"), verdict.alias("verdict"))


def _matches_rule(rule: SiteRule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
        "path"
    ).startswith(rule.path)


def _normalize_escapes(component: Column) -> Column:
    """Decode percent-encoded letters, digits and ``-._~``, and uppercase all other escapes."""

    def normalize_token(token: Column) -> Column:
        decoded = F.unhex(F.substring(token, 2, 2)).cast("string")
        escape = F.when(token.rlike(_ESCAPED_UNRESERVED), decoded).otherwise(
            F.upper(token)
        )
        return F.when(token.startswith("%"), escape).otherwise(token)

    tokens = extract_matches(component, "%[0-9A-Fa-f]{2}|%|[^%]+")
    return F.when(
        component.contains("%"), F.array_join(F.transform(tokens, normalize_token), "")
    ).otherwise(component)


def _resolve_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
    return F.array_join(F.when(path.contains("/.."), resolved).otherwise(segments), "/")
