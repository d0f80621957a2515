"""Tests comparing salvaged listings with records from the same URLs before a site redesign."""

import re

import pytest
from pyspark.sql import functions as F

from homeledger.functions import urls
from homeledger.models import salvage
from homeledger.models.salvage import FIELDS, salvaged_listings
from homeledger.operators.pages import extract_detail_texts
from homeledger.operators.records import validate_pairs, add_optional_fields
from homeledger.sources.tables import load
from tests.support.frames import (
    assert_same_rows,
    measure_shuffle_bytes,
    frame,
    read_rows,
    collect_rows,
)
from tests.support.site import SALE_URL, make_listing_url, detail_page


def make_listing_page(listing_id: int) -> str:
    page = detail_page(f"V{listing_id}", f"USD {1_000 * (listing_id + 50):,}")
    page = page.replace("Sun &amp; Sea", f"No. {listing_id}").replace(
        "\n180", f"\n{100 + listing_id}"
    )
    return page.replace("Bedrooms\n3", f"Bedrooms\n{listing_id % 5 + 1}")


def apply_redesign(page: str) -> str:
    """Swap two CSS class names, rename the rest, insert a field and remove the land size."""
    class_swaps = {"name": "code", "code": "name"}
    page = re.sub(
        'class="(.*?)"',
        lambda match: f'class="{class_swaps.get(match[1], match[1][::-1])}"',
        page,
    )
    return page.replace("<p>Land Size\n2.5</p>", "").replace(
        "<p>d", "<p>Floors\n2</p><p>d"
    )


def test_learns_redesign_from_known_listings_and_applies_it_to_new_ones(
    spark, no_broadcast
):
    html = {(1, n): make_listing_page(n) for n in range(12)}
    html |= {
        (2, n): apply_redesign(make_listing_page(n)) if n % 4 else make_listing_page(n)
        for n in (*range(12), 13)
    }
    html |= {
        (3, 0): None,
        (3, 1): "<h1>Too many requests</h1><p>Try later",
        (3, 2): "<p>x" * 3_000,
    }
    pages = [
        {
            "run_id": run_id,
            "start_url": SALE_URL,
            "url": make_listing_url(listing_id),
            "html": page,
        }
        for (run_id, listing_id), page in html.items()
    ]
    pages += [
        *pages[10:20],
        pages[0] | {"start_url": "https://homes.example/shops", "run_id": 9},
    ]
    rows = salvaged_listings(frame(spark, "relaunch_pages", pages)).collect()
    actual = {(row.run_id, row.url): row[2:] for row in rows}

    assert len(rows) == len(html)
    for run_id, n in html:
        land_size = 2.5 if run_id == 1 or n % 4 == 0 else None
        listing = f"Villa No. {n}", f"V{n}", 1_000 * (n + 50), "Canggu", "leasehold", 25
        expected = (
            (*listing, n % 5 + 1, 2, land_size, 100.0 + n)
            if run_id < 3
            else (None,) * 10
        )
        assert actual[run_id, make_listing_url(n)] == expected


def make_redesign_pages(num_listings: int, footer: str = "") -> list[dict]:
    """Build synthetic pages for one site before and after a redesign that adds one listing."""
    html = {(1, n): make_listing_page(n) for n in range(num_listings)}
    html |= {
        (2, n): apply_redesign(make_listing_page(n)) for n in range(num_listings + 1)
    }
    return [
        {
            "run_id": run_id,
            "start_url": SALE_URL,
            "url": make_listing_url(listing_id),
            "html": page + footer,
        }
        for (run_id, listing_id), page in html.items()
    ]


def test_shuffle_size_is_bounded_when_model_is_too_large_to_broadcast(
    spark, no_broadcast
):
    # Each footer line matches the bathroom count, so its features are included in the model.
    pages = make_redesign_pages(30, footer="<pre>" + "2\n" * 100 + "</pre>")
    num_lines = sum(page["html"].count("\n") for page in pages)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: salvaged_listings(frame(spark, "relaunch_pages", pages))
    )
    assert 0 < shuffle_bytes < 100 * num_lines


def test_listings_are_independent_of_bundle_size(spark, monkeypatch):
    pages = frame(spark, "relaunch_pages", make_redesign_pages(12))
    expected = collect_rows(salvaged_listings(pages))
    assert all(row["code"] for row in expected)
    monkeypatch.setattr(salvage, "_LINES_PER_BUNDLE", 1)
    monkeypatch.setattr(salvage, "_LINES_PER_TASK", 100)
    assert_same_rows(salvaged_listings(pages), expected)


@pytest.mark.parametrize("tables", ["sample", "large"])
def test_salvaged_fields_match_earliest_record_for_url(spark, folders, tables):
    pages = load(spark, folders[tables], "relaunch_pages")
    captures = pages.selectExpr(
        "*", "xxhash64(run_id, url) AS capture_id", "'USD' AS currency", "0 AS attempt"
    ).withColumnRenamed("start_url", "final_url")
    price_columns = dict.fromkeys(
        ["price_text_usd", "price_text_idr"], F.col("price_text")
    )
    pairs = extract_detail_texts(captures).withColumns(
        price_columns | {"category": urls.infer_category("final_url")}
    )
    parsed_df = add_optional_fields(validate_pairs(pairs)).select(
        "run_id", "url", "reject_reason", *FIELDS
    )
    valid_records = sorted(
        (row for row in parsed_df.collect() if not row.reject_reason), reverse=True
    )
    earliest_by_url = {row.url: row for row in valid_records}
    page_rows = read_rows(folders[tables], "relaunch_pages")
    html = {(page["run_id"], page["url"]): page["html"] for page in page_rows}

    matched_pairs, unseen_completeness = [], []
    for row in salvaged_listings(pages).collect():
        page, baseline = html[row.run_id, row.url], earliest_by_url.get(row.url)
        if page is not None and (baseline is None or baseline.run_id > row.run_id):
            unseen_completeness.append(
                None not in (row.title, row.code, row.location, row.type_of_sale)
            )
        elif (
            page
            and baseline.run_id < row.run_id
            and baseline.code
            and baseline.code in page
        ):
            matched_pairs.append((row, baseline))
    match_rates = {
        name: sum(a[name] == b[name] for a, b in matched_pairs) / len(matched_pairs)
        for name in FIELDS
    }
    assert match_rates.pop("last_price_usd") >= 0.7
    assert min(match_rates.values()) >= 0.9
    assert sum(unseen_completeness) >= 0.7 * len(unseen_completeness)
