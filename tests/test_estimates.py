"""Validate sketches against exact counts, and models against direct solutions or holdout data."""

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from statistics import median
from urllib.parse import urlsplit
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from homeledger.functions import markup
from homeledger.models import delisting, places, pricing, segments
from homeledger.models.rule_repair import (
    repair_extraction_rules,
    repair_relaunched_sites,
)
from homeledger.operators import sketches
from homeledger.operators.runs import Calendar
from homeledger.plans.summaries import count_codes
from homeledger.queries import crawl, market, models
from homeledger.queries.inputs import load_listings_with_calendar
from homeledger.schemas import CARD_KEY
from homeledger.sources.tables import load
from tests.support import site
from tests.support.frames import (
    assert_same_rows,
    frame,
    read_rows,
    collect_rows,
    write_file,
)

TENURES = ("leasehold", "freehold")


def read_priced_villas(
    folder: str, min_price: int = 1, max_price: float = math.inf
) -> list[dict]:
    return [
        row
        for row in read_rows(folder, "listing_master")
        if row["property_type"] == "villa"
        and min(row["land_size_are"] or 0, row["building_size_sqm"] or 0) > 0
        and row["payment_period_usd"] == "one time"
        and min_price <= (row["last_price_usd"] or 0) <= max_price
    ]


def test_cumulative_code_counts_need_only_stored_sketches_of_earlier_runs(
    spark, tmp_path
):
    for run_id, numbers in ((1, range(60_000)), (2, range(40_000, 90_000))):
        rows = [
            {"run_id": run_id, "location": "Ubud", "code": f"V{number}"}
            for number in numbers
        ]
        rows += [
            {"run_id": run_id, "location": "", "code": code}
            for code in ("", "", "a", "A")
        ]
        batch_path = write_file(tmp_path / f"run{run_id}", "listings", rows)
        counts = sorted(
            count_codes(spark, batch_path, str(tmp_path / "store")).collect()
        )
    assert counts[:2] == [("", 1, 3, 3), ("", 2, 3, 3)]
    assert [*counts[2][2:], *counts[3][2:]] == pytest.approx(
        [60e3, 60e3, 50e3, 90e3], rel=0.05
    )


def test_sketch_queries_approximate_exact_counts_and_ranks(spark, folders):
    listings = read_rows(folders["sample"], "listings")
    codes = defaultdict(set)
    prices = {}
    for row in listings:
        codes[row["location"], row["run_id"]].add(row["code"])
    approx_counts = market.approx_distinct_codes(spark, folders["sample"]).collect()
    assert sorted(row[:2] for row in approx_counts) == sorted(codes)
    for location, run_id, *counts in approx_counts:
        code_sets = [
            run_codes
            for (loc, run), run_codes in codes.items()
            if loc == location and run <= run_id
        ]
        cumulative_codes = set().union(*code_sets)
        assert counts == pytest.approx(
            [len(codes[location, run_id]), len(cumulative_codes)], rel=0.05
        )

    finished_run_ids = {
        row["run_id"] for row in read_rows(folders["sample"], "crawl_runs")
    }
    listings_desc = sorted(
        listings, key=lambda row: [row[name] for name in CARD_KEY], reverse=True
    )
    for row in {(row["run_id"], row["code"]): row for row in listings_desc}.values():
        if row["run_id"] in finished_run_ids and row["last_price_usd"] > 0:
            group = row["run_id"], row["property_type"], row["payment_period_usd"]
            insort(prices.setdefault(group, []), row["last_price_usd"])
    quantiles = market.approx_price_quantiles(spark, folders["sample"]).collect()
    assert {row[:3] for row in quantiles} == prices.keys()
    for row in quantiles:
        group = prices[row[:3]]
        assert row.n_listings == len(group)
        assert bisect_right(group, row.price_usd) >= (row.percent - 1) / 100 * len(
            group
        )
        assert bisect_left(group, row.price_usd) <= (row.percent + 1) / 100 * len(group)


def test_price_percentiles_are_observed_prices_within_one_percent_rank_error(spark):
    listings_df = spark.sql("""
        SELECT 1L run_id, 0L start_ord, 1 page_no, int(id) link_pos, string(id) code,
               'villa' property_type, if(id < 3, 'day', 'year') payment_period_usd,
               9223372036854775807 - id * id AS last_price_usd
        FROM range(60003)""")
    prices_by_period = defaultdict(list)
    for row in listings_df.orderBy("last_price_usd").collect():
        prices_by_period[row.payment_period_usd].append(row.last_price_usd)
    result = sketches.estimate_price_quantiles(
        listings_df, Calendar({1: site.get_run_timestamp(1)})
    ).collect()
    assert len(result) == 12
    for row in result:
        prices = prices_by_period[row.payment_period_usd]
        assert row.n_listings == len(prices) and row.price_usd in prices
        assert bisect_right(prices, row.price_usd) >= (row.percent - 1) / 100 * len(
            prices
        )
        assert bisect_left(prices, row.price_usd) <= (row.percent + 1) / 100 * len(
            prices
        )


@pytest.mark.parametrize("tables", ["odd", "large"])
def test_frequent_url_counts_are_within_error_bounds(spark, folders, tables):
    captures = read_rows(folders[tables], "captures")
    run_totals = Counter(row["run_id"] for row in captures)
    result = {
        row[:2]: row
        for row in market.approx_frequent_urls(spark, folders[tables]).collect()
    }
    for (run_id, url), exact_count in Counter(
        (row["run_id"], row["url"]) for row in captures
    ).items():
        if estimate := result.get((run_id, url)):
            assert estimate.n_run_rows == run_totals[run_id]
            assert (
                abs(estimate.n_rows - exact_count)
                <= run_totals[run_id] / 400
                <= exact_count
            )
        else:
            assert exact_count < run_totals[run_id] / 200


def test_finds_frequent_urls_when_cardinality_exceeds_sketch_capacity(spark):
    url_expr = "CASE WHEN id % 200 = 0 THEN 'hot' WHEN id % 500 = 1 THEN 'warm' ELSE string(id) END url"
    (row,) = sketches.find_frequent_urls(
        spark.range(400_000).selectExpr("1L run_id", url_expr)
    ).collect()
    assert (row.url, row.n_rows) == ("hot", pytest.approx(2_000, abs=1_000))


@pytest.mark.parametrize("tables", ["odd", "large"])
def test_price_factors_match_closed_form_ridge_solution(spark, folders, tables):
    rows = [
        row
        for row in read_priced_villas(folders[tables], 10_000, 10_000_000)
        if row["type_of_sale"] in TENURES
        and None not in (row["bedrooms"], row["lease_years"], row["location"])
    ]
    samples = [
        {
            "intercept": 1,
            "ln_building": math.log(row["building_size_sqm"]),
            "ln_land": math.log(row["land_size_are"]),
            "bedrooms": row["bedrooms"],
            "lease_years": row["lease_years"],
            "pool": row["pool"] == "yes",
            "leasehold": row["type_of_sale"] == "leasehold",
            f"location={row['location']}": 1,
        }
        for row in rows
    ]
    terms = sorted({term for sample in samples for term in sample})
    design = np.array(
        [[sample.get(term, 0) for term in terms] for sample in samples], float
    )
    penalty = np.diag([float(term != "intercept") for term in terms])
    target = np.log([row["last_price_usd"] for row in rows])
    factors = np.exp(np.linalg.solve(design.T @ design + penalty, design.T @ target))
    assert_same_rows(
        models.hedonic_price_factors(spark, folders[tables]),
        [
            {"term": t, "factor": factor, "n_rows": len(rows)}
            for t, factor in zip(terms, factors)
        ],
    )


def test_price_estimates_beat_price_per_sqm_baseline_without_target_leakage(
    spark, folders
):
    villas = [
        row
        for row in read_priced_villas(folders["large"])
        if row["type_of_sale"] in TENURES
    ]
    training_rows = [row for row in villas if row["listed"] == "Unlisted"]
    price_per_sqm = median(
        row["last_price_usd"] / row["building_size_sqm"] for row in training_rows
    )
    baseline_error = median(
        abs(row["building_size_sqm"] * price_per_sqm / row["last_price_usd"] - 1)
        for row in villas
        if row["listed"] == "Listed"
    )
    master_df = load(spark, folders["large"], "listing_master")
    estimates = collect_rows(pricing.estimate_villa_prices(master_df))
    priced_rows = [row for row in estimates if row["asking_price_usd"]]
    model_error = median(
        abs(row["estimate_usd"] / row["asking_price_usd"] - 1) for row in priced_rows
    )
    assert model_error <= 0.75 * baseline_error

    masked_df = master_df.withColumn(
        "last_price_usd", F.expr("if(listed = 'Listed', 1, last_price_usd)")
    )
    expected = [
        {name: row[name] for name in ("code", "estimate_usd")} for row in estimates
    ]
    assert_same_rows(
        pricing.estimate_villa_prices(masked_df).drop("asking_price_usd"), expected
    )


def test_price_estimates_are_finite_for_edge_case_villas(spark, folders):
    estimates = models.villa_price_estimates(spark, folders["odd"]).collect()
    assert estimates and all(0 < row.estimate_usd < math.inf for row in estimates)


def test_delisting_risk_meets_auc_and_calibration_targets_on_holdout_run(
    spark, folders
):
    listings_df, calendar = load_listings_with_calendar(spark, folders["large"])
    rows = sorted(delisting.predict_delisting_risk(listings_df, calendar).collect())
    risk, delisted = (
        np.array([row[name] for row in rows]) for name in ("risk", "delisted")
    )
    assert (1 + np.sign(risk[delisted][:, None] - risk[~delisted]).mean()) / 2 >= 0.6
    assert abs(risk.mean() - delisted.mean()) <= 0.05

    altered_df = listings_df.filter(
        f"run_id <> {calendar.finished[-1]} OR start_ord < 9"
    )
    rescored_rows = sorted(
        delisting.predict_delisting_risk(altered_df, calendar).collect()
    )
    assert [row.risk for row in rescored_rows] == pytest.approx(risk)


def test_delisting_risk_requires_three_runs_and_handles_single_class(spark):
    listings_df = frame(
        spark,
        "listings",
        [site.make_listing_record(run_id, "A", 1) for run_id in (1, 2, 3)],
    )
    calendar = Calendar(
        {run_id: site.get_run_timestamp(run_id) for run_id in (1, 2, 3)}
    )
    (row,) = delisting.predict_delisting_risk(listings_df, calendar).collect()
    assert (row.code, row.run_id, row.delisted) == (
        "A",
        2,
        False,
    ) and 0 <= row.risk < 0.5
    assert delisting.predict_delisting_risk(
        listings_df, calendar.only([1, 2])
    ).isEmpty()


def test_predicts_location_from_holdout_titles(spark, folders):
    rows = models.location_from_title(spark, folders["large"]).dropna().collect()
    assert (
        np.mean([row.predicted_location == row.known_location for row in rows]) >= 0.6
    )


def test_title_without_known_tokens_falls_back_to_most_common_location(spark):
    training_labels = {
        "Villa in Ubud": " UBUD",
        "Quiet plot": "Ubud",
        "Villa in Éze": "Éze",
        "x": "Unknown",
    }
    titles = ["near ÉZE!", "", "???", None]
    rows = [
        {"listed": "Unlisted", "title": title, "location": training_labels[title]}
        for title in training_labels
    ]
    rows += [
        {"listed": "Listed", "title": title, "location": "unknown"} for title in titles
    ]
    master_df = frame(
        spark, "listing_master", [row | {"code": str(n)} for n, row in enumerate(rows)]
    )
    predictions = sorted(places.predict_location_from_title(master_df).collect())
    assert predictions == [("4", None, "éze"), ("5", None, "ubud"), ("6", None, "ubud")]
    untrained_predictions = places.predict_location_from_title(
        master_df.filter("listed = 'Listed'")
    ).collect()
    assert [row.predicted_location for row in untrained_predictions] == [None] * 3


def test_segments_are_converged_price_ordered_and_tighter_than_price_bands(
    spark, folders
):
    villas = read_priced_villas(folders["large"], 10_000, 10_000_000)
    villas = [row for row in villas if row["listed"] == "Listed"]
    villas.sort(key=lambda row: (row["last_price_usd"], row["code"]))
    feature_columns = ("last_price_usd", "building_size_sqm", "land_size_are")
    points = np.log([[row[column] for column in feature_columns] for row in villas])
    points = (points - points.mean(0)) / points.std(0)
    result = {
        row.code: row
        for row in models.villa_segments(spark, folders["large"]).collect()
    }
    assert len(result) == len(villas)

    labels = np.array([result[row["code"]].segment - 1 for row in villas])
    centroids = np.array([points[labels == index].mean(0) for index in range(6)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(villas)), labels]
    assert [result[row["code"]].distance for row in villas] == pytest.approx(
        assigned_distances
    )
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (distances.argmin(1) == labels).mean() >= 0.95
    price_bands = np.array_split(points, 6)
    assert (assigned_distances**2).sum() <= sum(
        len(band) * band.var(0).sum() for band in price_bands
    )


@pytest.mark.parametrize(("others", "used"), [(0, 1), (2, 3), (100, 6)])
def test_segment_ids_are_consecutive_when_most_villas_are_identical(
    spark, others, used
):
    prices = [50_000] * 900 + [60_000 + 1_000 * step for step in range(others)]
    rows = [
        site.make_listing_record(1, f"V{number}", price)
        for number, price in enumerate(prices)
    ]
    segments_df = segments.segment_villas(frame(spark, "listing_master", rows))
    segment_sizes = Counter(row.segment for row in segments_df.collect())
    assert sorted(segment_sizes) == list(range(1, used + 1))
    assert segment_sizes[1] >= 900


def test_repairs_extraction_rules_after_redesign(spark, tmp_path):
    def render_redesigned_page(code: str, price_text: str) -> str:
        html = site.detail_page(code, price_text).replace(
            'class="code"', 'class="ref-no"'
        )
        return html.replace("<p>a</p>", "<p>new</p><p>a</p>").replace(
            "Year Built: 2019", "Old"
        )

    prices = {f"V{number}": 1_000 * number for number in range(1, 6)}
    site.Crawler().crawl(1, prices).crawl(2, prices, page=render_redesigned_page).write(
        tmp_path
    )
    repairs_df = models.repair_extraction_rules(spark, str(tmp_path))
    proposal_columns = ["new_selector", "new_item", "new_line", "n_lost", "n_recovered"]
    assert sorted(
        repairs_df.select(
            "field", "verdict", *proposal_columns, "old_selector"
        ).collect()
    ) == [
        ("building_size_sqm", "moved", ".flexbox p", 7, 1, 5, 5, ".flexbox p"),
        ("code", "moved", ".ref-no", 0, 0, 5, 5, ".code"),
        ("land_size_are", "moved", ".flexbox p", 4, 1, 5, 5, ".flexbox p"),
        ("year_built", "gone", None, None, None, 5, 0, ".flexbox p"),
    ]


def test_fixed_pages_need_no_repairs_and_error_pages_are_reported_separately(
    spark, tmp_path
):
    def render_legacy_page(code: str, price_text: str) -> str:
        return site.detail_page(code, price_text).replace(
            'class="code"', 'class="retired"'
        )

    prices = {f"V{number}": 1_000 * number for number in range(1, 6)}
    crawler = site.Crawler().crawl(1, prices, page=render_legacy_page).crawl(2, prices)
    crawler.crawl(3, {"V1": 1_000}, page=lambda code, price: "<h1>Busy</h1>").write(
        tmp_path
    )
    repairs_df = models.repair_extraction_rules(spark, str(tmp_path))
    assert repairs_df.select("field", "verdict", "n_lost").collect() == [
        (None, "error_page", 1)
    ]


def test_repairs_only_redesigned_site_despite_unrelated_failures(spark, folders):
    redesign_expr = """if(run_id = 131 AND startswith(url, 'https://homes1.'),
        replace(replace(html, 'colswidth20', 'fact'), 'regular-price', 'asking'), html)"""
    captures_df = load(spark, folders["sample"], "captures").withColumn(
        "html", F.expr(redesign_expr)
    )
    repairs_df = repair_extraction_rules(
        crawl.listing_links(spark, folders["sample"]), captures_df
    )
    moved_df = repairs_df.filter("verdict = 'moved'").select(
        "host", "field", "new_selector", "new_item"
    )
    assert sorted(moved_df.distinct().collect()) == [
        ("homes1.example", "lease_years", ".fact", 1),
        ("homes1.example", "location", ".fact", 0),
        ("homes1.example", "price", ".asking", 0),
        ("homes1.example", "type_of_sale", ".fact", 1),
    ]


def test_relaunch_pages_are_deduplicated_and_require_category_and_body(
    spark, no_broadcast
):
    def make_captures(code: str, start_url: str) -> list[dict]:
        original_html = site.detail_page(code, "USD 1,000")
        bodies = [
            original_html,
            original_html.replace('class="code"', 'class="ref-no"'),
            None,
        ]
        page = {"start_url": start_url, "url": site.make_listing_url(code)}
        return [
            page | {"run_id": run_id, "html": html}
            for run_id, html in enumerate(bodies)
        ]

    pages = [
        page
        for code in ("V1", "V2", "V3")
        for page in make_captures(code, site.SALE_URL)
    ]
    pages += pages + make_captures("V4", "https://homes.example/news")
    repairs_df = repair_relaunched_sites(
        frame(spark, "relaunch_pages", pages).repartition(5)
    )
    proposals_df = repairs_df.select(
        "field", "verdict", "new_selector", "n_lost", "n_recovered"
    )
    assert proposals_df.collect() == [("code", "moved", ".ref-no", 3, 3)]


def test_old_selector_identifies_renamed_css_class(spark):
    pages = []
    for code in ("V1", "V2", "V3"):
        original_html = site.detail_page(code, "USD 1,000")
        bodies = [
            original_html,
            original_html.replace("property-description-row", "specification"),
        ]
        page = {"start_url": site.SALE_URL, "url": site.make_listing_url(code)}
        pages += [
            page | {"run_id": run_id, "html": html}
            for run_id, html in enumerate(bodies)
        ]
    repairs_df = repair_relaunched_sites(frame(spark, "relaunch_pages", pages))
    selector_changes = repairs_df.select(
        "verdict", "old_selector", "new_selector"
    ).collect()
    assert (
        selector_changes == [("moved", ".property-description-row p", ".flexbox p")] * 3
    )


def test_repairs_recover_codes_and_titles_for_holdout_urls(spark, folders):
    def apply_rule(html: str, rule) -> str | None:
        slots = {
            slot["selector"]: slot["items"] for slot in markup.text_slots(html)["slots"]
        }
        try:
            return (
                slots[rule.new_selector][rule.new_item]
                .strip()
                .split("\n")[rule.new_line]
            )
        except LookupError:
            return None

    training_df = load(spark, folders["large"], "relaunch_pages").filter(
        "crc32(url) % 3 > 0"
    )
    moved_rules = (
        repair_relaunched_sites(training_df).filter("verdict = 'moved'").collect()
    )
    rules = {(rule.host, rule.field): rule for rule in moved_rules}
    holdout_pages = defaultdict(dict)
    for page in read_rows(folders["large"], "relaunch_pages"):
        if page["html"] and crc32(page["url"].encode()) % 3 == 0:
            holdout_pages[page["url"]][page["run_id"]] = page["html"]
    recovered = []
    for url, html_by_run in holdout_pages.items():
        first_html = html_by_run[min(html_by_run)]
        last_html = html_by_run[max(html_by_run)]
        old_texts = markup.detail_texts(first_html)
        new_texts = markup.detail_texts(last_html)
        for field in ("code", "title"):
            rule = rules.get((urlsplit(url).hostname, field))
            if rule and old_texts[field] and new_texts[field] is None:
                recovered.append(apply_rule(last_html, rule) == old_texts[field])
    assert len(recovered) >= 50
    assert sum(recovered) >= 0.8 * len(recovered)
