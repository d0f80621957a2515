"""Builders for the pages and crawl data of a fake property site."""

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

from homeledger.plans.scrape import CrawlPaths
from tests.support.frames import write_folder

SALE_URL = "https://homes.example/villas-for-sale"
RENT_URL = "https://homes.example/villas-for-rent"
LAND_URL = "https://homes.example/land"


def get_run_timestamp(run_id: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=run_id - 1)


def announcement(run_id: int, days_late: int = 0) -> dict:
    announced_at = get_run_timestamp(run_id) + timedelta(days=days_late, minutes=5)
    return {
        "run_id": run_id,
        "run_ts": get_run_timestamp(run_id),
        "announced_at": announced_at,
    }


def make_listing_url(code: str) -> str:
    return f"https://homes.example/p/{code}"


def make_listing_record(
    run_id: int, code: str, price: int, link_pos: int = 0, **overrides
) -> dict:
    """Build the ``listings`` row expected from parsing ``detail_page``."""
    return {
        "run_id": run_id,
        "start_ord": 0,
        "page_no": 1,
        "link_pos": link_pos,
        "title": "Villa Sun & Sea",
        "code": code,
        "listed": "Listed",
        "last_price_usd": price,
        "payment_period_usd": "one time",
        "last_price_idr": price * 15_000,
        "payment_period_idr": "one time",
        "location": "Canggu",
        "type_of_sale": "leasehold",
        "lease_years": 25,
        "url": make_listing_url(code),
        "property_type": "villa",
        "year_built": "2019",
        "bedrooms": 3,
        "bathrooms": 2,
        "land_size_are": 2.5,
        "building_size_sqm": 180.0,
        "pool": "yes",
        "furnished": "Fully Furnished",
    } | overrides


def detail_page(code: str, price_text: str) -> str:
    return f"""<h1 class="name"> Villa Sun &amp; Sea </h1><span class="code">{code}</span>
<div class="regular-price">{price_text}</div>
<div class="colswidth20">Location
Canggu</div>
<div class="colswidth20">icon
Status
lease hold
/ 25 years</div>
<div class="available"><i>bed</i> <b>Rooms</b><span>Bedrooms
3</span><i>bath</i><span>2</span></div>
<div class="property-description-row flexbox"><p>a</p><p>b</p><p>c</p><p>Land Size
2.5</p></div>
<div class="property-description-row flexbox"><p>d</p><p>Year Built: 2019</p><p>Building Size
180</p><p>Furniture
Full furnish</p></div>
<div class="flexbox-wrap"><p class="available">
<i>pool</i>Pool</p><p>Garage</p></div>"""


def index_page(links: list[str | None], last_page: object) -> str:
    anchors = [
        "<span>soon</span>" if url is None else f'<a href="{url}">see</a>'
        for url in links
    ]
    cards = "".join(
        f'<div class="box property-item">{anchor}</div>\n' for anchor in anchors
    )
    items = "".join(
        f'<li class="page-item">{i}</li>' for i in ("Prev", 1, last_page, "Next")
    )
    return (
        '<div class="box property-item"><a href="/outside">ad</a></div>'
        f'<div id="box">{cards}<div class="box"><a href="/promo">promo</a></div></div>'
        f'<ul id="pagination">{items}</ul>'
    )


class Crawler:
    """Fake crawler that records captures and run announcements for the villas-for-sale category."""

    def __init__(self):
        self.captures = []
        self.runs = []
        self._ids = count()

    def fetch(
        self, run_id: int, url: str, html: str | None, currency=None, **overrides
    ) -> None:
        run_ts = get_run_timestamp(run_id)
        capture = {
            "capture_id": next(self._ids),
            "run_id": run_id,
            "url": url,
            "currency": currency,
            "attempt": 0,
            "final_url": None if html is None else url,
            "html": html,
            "fetched_at": run_ts,
            "stored_at": run_ts,
        }
        self.captures.append(capture | overrides)

    def crawl(
        self,
        run_id: int,
        prices: dict[str, int],
        last_page=2,
        announced=True,
        page=detail_page,
    ) -> "Crawler":
        """Simulate crawling one index page of listings. A ``last_page`` above 2 leaves a gap."""
        index_html = index_page([make_listing_url(code) for code in prices], last_page)
        self.fetch(run_id, SALE_URL, index_html)
        self.fetch(run_id, f"{SALE_URL}?page=1", index_html)
        for code, price in prices.items():
            self.fetch(
                run_id, make_listing_url(code), page(code, f"USD {price:,}"), "USD"
            )
            self.fetch(
                run_id,
                make_listing_url(code),
                page(code, f"IDR {price * 15_000:,}"),
                "IDR",
            )
        if announced:
            self.runs.append(announcement(run_id))
        return self

    def write(self, folder: Path) -> CrawlPaths:
        start_urls = [{"start_ord": 0, "start_url": SALE_URL}]
        write_folder(
            folder, start_urls=start_urls, captures=self.captures, crawl_runs=self.runs
        )
        return CrawlPaths.in_folder(str(folder))
