"""Filter URLs with allow/block rules and propagate blocks to their aliases.

A blocked page can reappear under other URLs, through redirects or on mirrors that declare it as
their canonical URL. These links make URLs equivalent, so a block propagates to the whole connected
component. Only URLs that a rule explicitly allows are exempt. The exemption does not propagate;
otherwise any page could unblock its aliases by linking to a trusted URL.
"""

import re
from collections.abc import Iterator
from contextlib import suppress
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.llm.arrays import as_texts
from homeledger.llm.linkage import find_connected_components
from homeledger.operators.joins import lookup_join
from homeledger.sources.scratch import materialize, stage

RULES_SCHEMA = "verdict string, host string, path string"

_ALIASES_SCHEMA = pa.schema({"url": pa.string(), "target": pa.string()})
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_\w+|fbclid|gclid)=[^&]*&?"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Also match comments and scripts so that tags inside them are skipped.
_HEAD_TAG_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<script\b.*?(?:</script|\Z)|<(link|meta|base)\s([^>]*+)",
    re.I | re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_REFRESH_TARGET_PATTERN = re.compile(
    r"""\s*+[\d.]*+\s*+[;,]\s*+(?:url\s*+=\s*+)?['"]?([^'"]+)""", re.I
)


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host (first ``://`` up to ``/``, ``?`` or ``#``), or ``""``."""
    return _lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Return the path (end of the host up to ``?`` or ``#``), or ``""`` if there is no ``://``."""
    return _extract_url_part(url, 2)


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Return ``(url, target)`` for the canonical link and meta refresh in each page's ``html``."""

    def extract_alias_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aliases = [
                {"url": url, "target": target}
                for start in range(0, len(batch), 100)
                for url, html in zip(*map(as_texts, batch[start : start + 100].columns))
                for target in _extract_alias_targets(url, html)
            ]
            yield pa.RecordBatch.from_pylist(aliases, _ALIASES_SCHEMA)

    candidates = pages.filter(
        "url IS NOT NULL AND html RLIKE '(?i)canonical|http-equiv'"
    )
    return candidates.select("url", "html").mapInArrow(
        extract_alias_batches, "url string, target string"
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame, key_col: str = "page_id"
) -> DataFrame:
    """Return ``key_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_of`` per page row.

    ``rules`` follows ``RULES_SCHEMA``. A rule matches its host and all subdomains by path prefix.
    The longest rule takes precedence, with ties going to ``allow``. A null path is treated as
    empty, and rules without a host or verdict are ignored. ``aliases`` has ``url`` and ``target``
    columns, from crawled redirects, ``extract_aliases``, or both. URLs that differ only in scheme,
    default port, fragment or tracking parameters are implicit aliases.

    A row with no matching rule is blocked if any alias is, with ``alias_of`` set to the smallest
    URL blocked by a rule. Otherwise it is allowed. Null and hostless URLs have no aliases and are
    allowed. Duplicate rows and null keys are preserved, and other columns are ignored. URLs may be
    of any length, and empty input produces empty output.
    """
    links = materialize(aliases.select("url", "target").dropna())
    all_urls = pages.select("url").union(
        links.selectExpr("explode(array(url, target))")
    )
    urls = materialize(all_urls.dropna().distinct())
    rule_matches = materialize(_match_best_rules(urls, rules))
    edges = links.select(
        _normalize_url("url").alias("a"), _normalize_url("target").alias("b")
    )
    roots, roots_small = find_connected_components(edges)

    def with_component(df: DataFrame) -> DataFrame:
        nodes = df.select("url", _normalize_url("url").alias("node")).filter(
            "node IS NOT NULL"
        )
        with_roots = lookup_join(
            nodes, roots, ["node"], "left", roots_small, row_id=["url"]
        )
        return with_roots.selectExpr("url", "coalesce(root, node) AS component")

    blocked_groups = with_component(rule_matches.filter("verdict = 'block'")).groupBy(
        "component"
    )
    blocked_components = blocked_groups.agg(F.min("url").alias("alias_of"))
    propagated = lookup_join(
        with_component(urls), blocked_components, ["component"], row_id=["url"]
    )
    unmatched = propagated.join(rule_matches, "url", "left_anti")
    inherited_blocks = unmatched.selectExpr("url", "'block' AS verdict", "alias_of")
    verdicts = rule_matches.unionByName(inherited_blocks, allowMissingColumns=True)
    page_urls = pages.select(F.col(key_col).alias("id"), "url")
    return lookup_join(page_urls, verdicts, ["url"], "left", row_id=["id"]).select(
        F.col("id").alias(key_col),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        "alias_of",
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each URL that matches one.

    Join on each host suffix, then on path prefixes of the lengths that occur in that host's rules.
    The lookups per URL therefore depend on the distinct prefix lengths, not the number of rules.
    """
    valid_rules, rules_small = stage(
        rules.filter("verdict IN ('allow', 'block') AND host <> ''").select(
            "verdict",
            _lower_ascii("host").alias("suffix"),
            F.expr("coalesce(path, '') AS prefix"),
        )
    )
    prefix_lengths = valid_rules.groupBy("suffix").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    max_labels = (
        valid_rules.selectExpr("max(size(split(suffix, '[.]')))").first()[0] or 1
    )
    depths_expr = f"sequence(1, least(size(split(host, '[.]')), {max_labels}))"
    suffixes = (
        urls.select(
            "url", extract_host("url").alias("host"), extract_path("url").alias("path")
        )
        .selectExpr("*", f"explode({depths_expr}) AS labels")
        .selectExpr("url", "path", "substring_index(host, '.', -labels) AS suffix")
    )
    prefixes = (
        lookup_join(
            suffixes, prefix_lengths, ["suffix"], small=rules_small, row_id=["url"]
        )
        .selectExpr("*", "explode(lengths) AS length")
        .filter("length <= length(path)")
        .selectExpr("url", "suffix", "left(path, length) AS prefix")
    )
    return (
        lookup_join(
            prefixes,
            valid_rules,
            ["suffix", "prefix"],
            small=rules_small,
            row_id=["url"],
        )
        .withColumn("rule", F.concat("suffix", "prefix"))
        .groupBy("url")
        .agg(F.expr("min(struct(-length(rule), verdict, rule)) AS best"))
        .select("url", "best.rule", "best.verdict")
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _normalize_url(url_col: str) -> Column:
    """Strip the scheme, default port, fragment and tracking parameters; null without a host."""
    host = F.nullif(
        F.regexp_replace(extract_host(url_col), r":(?:80|443)\z", ""), F.lit("")
    )
    path = F.coalesce(F.nullif(extract_path(url_col), F.lit("")), F.lit("/"))
    query = F.rtrim(
        F.regexp_replace(_extract_url_part(url_col, 3), _TRACKING_PARAM_PATTERN, ""),
        F.lit("?&"),
    )
    return F.concat(host, path, query)


def _extract_alias_targets(url: str, html: str) -> list[str]:
    """Return a page's first canonical link and first meta refresh target as absolute URLs."""
    urls_by_tag = {}
    for tag, raw_attrs in _HEAD_TAG_PATTERN.findall(html):
        attrs = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        tag = tag.lower()
        rel_values = attrs.get("rel", "").lower().split()
        if tag == "base" or tag == "link" and "canonical" in rel_values:
            urls_by_tag.setdefault(tag, attrs.get("href"))
        elif tag == "meta" and attrs.get("http-equiv", "").lower() == "refresh":
            refresh_match = _REFRESH_TARGET_PATTERN.match(attrs.get("content", ""))
            urls_by_tag.setdefault(tag, refresh_match and refresh_match[1])
    base_url = urls_by_tag.pop("base", None) or ""
    targets = []
    for target in filter(None, urls_by_tag.values()):
        # Skip malformed URLs.
        with suppress(ValueError):
            target = re.sub(
                r"&#?\w+;", lambda entity: unescape(entity[0]), target.strip()
            )
            targets.append(urljoin(urljoin(url, base_url), target))
    return targets
