"""Test the HTML parser on synthetic pages, many of them deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homeledger.functions.markup import class_tokens, detail_texts, index_texts
from homeledger.operators.pages import extract_fragments
from tests.support import by_hand, site
from tests.support.frames import frame

HTML_FRAGMENTS = [
    '<div class="available">',
    "<div class='flexbox-wrap'>",
    '<DIV CLASS="flexbox\tproperty-description-row">',
    "<span class=name>",
    '<span title="a > b" class="code colswidth20">',
    '<div id="box">',
    '<div class="box property-item">',
    '<ul id="pagination">',
    '<li class="page-item">',
    '<a href="/p/1?a=1&amp;b=2">',
    "<a href=/p/2/>",
    "<a>",
    "<p>",
    '<p data-state="unavailable">',
    '<b class="regular-price"/>',
    '<img class="available">',
    "<br>",
    "</div>",
    "</p>",
    "</span >",
    "</li>",
    "</a>",
    "<!-- <p class='name'>available -->",
    "<script>if (a<b) x = '</p><i class=code>'</script>",
    "<style>p > a {}</style>",
    "3",
    " ",
    "\n  ",
    "a &amp; b&nbsp;",
]


def test_extracts_detail_texts_in_document_order():
    assert detail_texts(site.detail_page("VS001", "IDR 3,750")) == {
        "title": "Villa Sun & Sea",
        "code": "VS001",
        "price_text": "IDR 3,750",
        "facts": ["Location\nCanggu", "icon\nStatus\nlease hold\n/ 25 years"],
        "desc_items": [
            *[
                "a",
                "b",
                "c",
                "Land Size\n2.5",
                "d",
                "Year Built: 2019",
                "Building Size\n180",
            ],
            "Furniture\nFull furnish",
        ],
        "room_nodes": [
            "bed",
            "",
            "Rooms",
            "Bedrooms\n3",
            "bath",
            "2",
            "",
            "pool",
            "Pool",
        ],
        "facilities": ["\npoolPool"],
    }


def test_index_parsing_ignores_cards_outside_results_and_keeps_cards_without_links():
    page = site.index_page(["/a", None, "/a"], "<a>3</a>")
    assert index_texts(page) == {"last_page_label": "3", "hrefs": ["/a", None, "/a"]}


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_matches_reference_dom_parser_on_malformed_html(html):
    assert detail_texts(html) == by_hand.extract_detail_texts(html)
    assert index_texts(html) == by_hand.extract_index_texts(html)
    expected_classes = {
        token
        for node in by_hand.parse_html(html).descendants()
        for token in node.classes
    }
    assert set(class_tokens(html)["class_tokens"]) == expected_classes


def test_truncated_page_never_leaks_markup_into_text():
    html = (
        site.detail_page("VS001", "USD 1")
        + "<!-- <b class=name> --><script>'<b>'</script>"
    )
    for length in range(len(html)):
        assert "class" not in repr(list(detail_texts(html[:length]).values()))


@pytest.mark.parametrize(
    "piece", ["<a ", "<div></b>", "<!--", '<a b="', "<script>", "</", "<"]
)
def test_parses_pathological_pages_in_linear_time(piece):
    start_time = time.perf_counter()
    detail_texts(piece * 200_000)
    assert time.perf_counter() - start_time < 5


def test_invalid_utf8_and_oversized_entities_do_not_fail_job(spark):
    html = f"<a href='&#{'9' * 5000};'><b class=name>&#{'9' * 5000};<i class=code>caf"
    captures_df = frame(
        spark, "captures", [{"capture_id": 1, "currency": "USD", "html": html}]
    )
    invalid_utf8_df = captures_df.withColumn("html", F.expr("html || string(X'C3')"))
    (row,) = extract_fragments(invalid_utf8_df).collect()
    assert (row.title, row.code) == ("\ufffdcaf\ufffd", "caf\ufffd")


def test_oversized_list_is_null_and_other_fields_are_intact(spark):
    nested_html = '<div class="flexbox-wrap"><p class="available">text'
    pages = [
        "<b class=name>" + "x" * 9_000_000,
        f"<b class=name>xy</b>{nested_html * 4_000}",
    ]
    pages.append(f"<b class=name>y</b>{nested_html * 2}")
    rows = [
        {"capture_id": n, "currency": "USD", "html": html}
        for n, html in enumerate(pages)
    ]
    fragments_df = extract_fragments(
        frame(spark, "captures", rows).coalesce(1)
    ).orderBy("capture_id")
    assert fragments_df.select(F.length("title"), "facts", "facilities").collect() == [
        (9_000_000, [], []),
        (2, [], None),
        (1, [], ["texttext", "text", "text"]),
    ]


@pytest.mark.parametrize("count", [1_500, 100_000])
def test_unextracted_markup_does_not_count_toward_size_limit(count):
    page = site.detail_page("VS001", "USD 1")
    padded_page = page + '<div class="flexbox-wrap">' + "<p>some plain text" * count
    assert detail_texts(padded_page) == detail_texts(page)


def test_stripped_whitespace_does_not_count_toward_size_limit():
    assert (
        detail_texts("<i class=colswidth20>&nbsp;&nbsp;" * 50_000)["facts"]
        == [""] * 50_000
    )


def test_list_larger_than_page_is_intact_within_size_limit():
    texts = detail_texts(
        '<div class="flexbox-wrap">' + "<p>some plain text" * 2_000 + "available"
    )
    assert texts["facilities"] == [
        "some plain text" * n + "available" for n in range(2_000, 0, -1)
    ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=20, max_size=90).map("".join))
def test_truncated_list_keeps_leading_and_short_items(html):
    full_result = detail_texts(html)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("homeledger.functions.markup.LIST_LIMIT", -len(html))
        truncated_result = detail_texts(html)
    nonempty_list_fields = [
        name for name, texts in full_result.items() if isinstance(texts, list) and texts
    ]
    assert truncated_result.get("oversized", []) == nonempty_list_fields
    for name in nonempty_list_fields:
        assert truncated_result[name][:16] == full_result[name][:16]
        short_texts = {text for text in full_result[name] if len(text) < 30}
        assert short_texts <= set(truncated_result[name]) <= set(full_result[name])
