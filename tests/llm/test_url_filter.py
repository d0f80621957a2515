"""Tests for URL filter rules and alias resolution, using synthetic URLs."""

from itertools import pairwise
from random import Random

from homeledger.llm.queries import URL_RULES
from homeledger.llm.url_filter import RULES_SCHEMA, extract_aliases, classify_urls
from tests.llm.support import compute_connected_components, rows, table

BAD = "http://example.com/en/bad"
TRUSTED = "http://www.example.com/en/ok"
ALIASES_SCHEMA = "url string, target string"


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        TRUSTED: ("www.example.com", "/en/ok", "www.example.com/en/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
        "x://"
        + "a." * 50_000
        + "net/es/": ("a." * 50_000 + "net", "/es/", "net/es/", "block"),
        "ftp://tie.org/": ("tie.org", "/", "tie.org", "allow"),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, "allow")),
    }
    edge_case_rules = [("block", "TIE.org", None), ("allow", "tie.org", "")]
    edge_case_rules += [(None, "org", "/"), ("block", None, "")]
    rules_df = table(spark, URL_RULES * 2 + edge_case_rules, RULES_SCHEMA)
    pages = [*enumerate(expected), (1, TRUSTED), (None, TRUSTED)]
    empty_aliases_df = table(spark, [], ALIASES_SCHEMA)
    result_df = classify_urls(
        table(spark, pages, "page_id int, url string"), rules_df, empty_aliases_df
    )
    assert rows(result_df) == rows(
        (page_id, *expected[url], None) for page_id, url in pages
    )


def test_block_propagates_through_alias_chains_and_cycles_unless_allowlisted(
    spark, no_broadcast
):
    chain = [f"http://hop{n}.org/" for n in range(30)]
    mirrors = [f"http://mirror.org/{n}" for n in range(200)]
    links = [*pairwise([*chain, BAD, chain[20]]), *((url, chain[0]) for url in mirrors)]
    links += [(TRUSTED, BAD), ("http://free.org/a", "http://free.org/b")]
    links += [(None, BAD), ("none", BAD)]
    blocked = [chain[0], *mirrors, "https://HOP3.org:443?utm_source=x#top"]
    allowed = [TRUSTED, "http://free.org/a", "http://hop3.org/?page=2", "none", None]
    urls = [BAD, *blocked, *allowed]
    pages_df = table(spark, zip(urls, urls), "name string, url string")
    result_df = classify_urls(
        pages_df,
        table(spark, URL_RULES, RULES_SCHEMA),
        table(spark, links, ALIASES_SCHEMA),
        "name",
    )
    expected = [(url, "block", BAD) for url in blocked] + [
        (url, "allow", None) for url in allowed
    ]
    expected.append((BAD, "block", None))
    assert rows(result_df.select("name", "verdict", "alias_of")) == rows(expected)


def test_extracts_aliases_from_canonical_links_and_meta_refresh(spark):
    targets_by_html = {
        '<LINK href="../x?a=1&amp;b=2&copy=3" REL=Canonical>': "http://a.org/x?a=1&b=2&copy=3",
        "<meta http-equiv=refresh content=\"0; URL='//b.org/y'\">": "http://b.org/y",
        "<base href='http://c.org/d/'><link rel='canonical' href='z'>": "http://c.org/d/z",
    }
    ignored_link = "<link rel=canonical href=/decoy>"
    no_alias_html = [
        None,
        "",
        f"<!-- {ignored_link} -->",
        f"<script>'{ignored_link}'</script>",
        "<link rel=canonical>",
    ]
    no_alias_html += [
        "<link rel=canonical href=http://[bad>",
        "canonical" + "<link " * 100_000,
    ]
    pages = [
        ("http://a.org/p/q", html) for html in [*targets_by_html, *no_alias_html]
    ] + [(None, ignored_link)]
    aliases_df = extract_aliases(table(spark, pages, "url string, html string"))
    assert rows(aliases_df) == rows(
        ("http://a.org/p/q", target) for target in targets_by_html.values()
    )


def test_verdicts_match_reference_connected_components_on_random_pages(spark):
    rng = Random(4)
    hosts = ["example.com/en", "www.example.com/en", *["free.org"] * 10]
    urls = [f"http://{rng.choice(hosts)}/{n}" for n in range(400)]
    tags = [
        '<link rel="canonical" href="{}">',
        '<meta http-equiv="refresh" content="0; url={}">',
    ]
    links = [
        (url, rng.choice(urls), tag)
        for url in urls
        for tag in tags
        if rng.random() < 0.3
    ]
    pages = [
        (url, url, "".join(tag.format(dst) for src, dst, tag in links if src == url))
        for url in urls
    ]
    pages_df = table(spark, pages, "id string, url string, html string")
    result_df = classify_urls(
        pages_df, table(spark, URL_RULES, RULES_SCHEMA), extract_aliases(pages_df), "id"
    )

    components = compute_connected_components(urls, links)
    blocked_components = {components[url][0] for url in urls if "//example.com" in url}
    blocked = {
        url
        for url in urls
        if components[url][0] in blocked_components and "//www." not in url
    }
    assert 100 < len(blocked) < 350
    assert {row.id for row in result_df.collect() if row.verdict == "block"} == blocked
