"""Small synthetic tables of edge-case rows. Many values are intentionally malformed."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from homeledger.schemas import HEADERS, MASTER_COLUMNS
from tests.support import by_hand, site
from tests.support.frames import write_folder

LONG_MAX = 2**63 - 1
START_URLS = [
    site.SALE_URL,
    site.RENT_URL,
    site.LAND_URL,
    site.SALE_URL,
    "https://Island.example/villas-for-rent?sort=new",
    "https://island.example/plots",
    "https://homes.example/shops",
    "homes.example/land?page=1",
]
CODES = [
    "",
    "007",
    "7",
    "7 ",
    "a",
    "A",
    "é",
    "\U0001f3e0",
    "\uff5e",
    "Code",
    "Unlisted",
]
CODES += [f"V{number}" for number in range(70)]
URLS = [site.make_listing_url(f"V{number}") for number in range(45)] + [
    "/p/relative",
    "ftp://x/y",
    "",
]
LOCATIONS = ["Ubud"] * 8 + [
    "ubud",
    "  Ubud",
    "Unknown",
    "",
    "Éze",
    "Canggu - Berawa",
    "-",
    "Canggu",
]
PERIODS = ["one time"] * 8 + [
    "month",
    "Month",
    " are",
    " are ",
    "year",
    "day",
    "on request",
    "",
]
PRICES = [0, 1, 900, 1_000, 1_100, 90_000, 100_000, 101_000, 110_000, 200_000]
PRICES += [LONG_MAX - 1, LONG_MAX]
SIZES = [
    None,
    0.0,
    -1.0,
    2.5,
    2.5,
    2.5,
    2.5,
    2.5,
    0.005,
    100.5,
    1e-5,
    0.1 + 0.2,
    1.5e7,
    2e23,
]
TITLE_WORDS = ["Villa", "VILLA", "sea", "Ubud", "3", "٣", "café"]
TITLE_WORDS += ["a,b", '"x"', "new\n", "r\r\n", "\\"]
PRICE_TEXTS = [
    "USD 250,000",
    "IDR 3.500.000",
    "USD 2,000 / month",
    "USD 5,000 / are / year",
    "USD 700 /",
    "USD 2,000\n/\u00a0month",
    "USD 2,000 / month\nnegotiable",
    "USD 90,000\nUSD 9,000 / are",
    "9223372036854775807",
    "9223372036854775808 / day",
    "USD ٣٠٠",
    "",
]
# (old, new) substring replacements applied to a valid detail page.
PAGE_EDITS = [
    ('class="name"', 'class="site-name"'),
    ('class="code"', "title='a > b' CLASS=code"),
    ('class="code"', 'class="post-code"'),
    ('class="regular-price"', ""),
    (
        "<h1",
        "<!-- <b class='code'>no</b> --><script>'<b class=\"name\"></p>'</script><h1",
    ),
    ("Canggu", "Canggu - Berawa"),
    ("Canggu", "  canggu&nbsp;"),
    ("Canggu", "-"),
    ("lease hold", "free hold"),
    ("lease hold", " lease hold"),
    ("25 years", "25.5 years"),
    ("25 years", "+30\u2003"),
    ("<i>bath</i>", "<img src=bath.svg>"),
    ("<i>bath</i>", "<!-- bath -->"),
    ("<span>2</span>", "<span>2147483648</span>"),
    ("\n2.5", "\n2d"),
    ("\n2.5", "\n.5e1"),
    ("\n180", "\n1e999"),
    ("<p>Year Built: 2019</p>", ""),
    ("Built: ", "Built "),
    ("Full furnish", "partly  éQUIPÉ un-set"),
    ("\nFull furnish", ""),
    ('<p class="available">', '<p class="unavailable">'),
    ("<p>b</p>", "<p>b</span>"),
]


def write(folder: Path, seed: int = 1) -> str:
    """Write a folder of edge-case tables that satisfy their key and nullability constraints."""
    rng = Random(seed)
    master = [
        _generate_master_row(rng, code)
        for code in CODES + [f"M{n}" for n in range(320)]
    ]
    runs = [site.announcement(run_id) for run_id in (1, 2, 4, 5, 6, 7, 9, 70)]
    return write_folder(
        folder,
        start_urls=[
            {"start_ord": n, "start_url": url} for n, url in enumerate(START_URLS)
        ],
        crawl_runs=_add_duplicates(rng, [*runs, site.announcement(8, days_late=3)]),
        captures=_add_duplicates(rng, _captures(rng)),
        links=_add_duplicates(rng, _generate_links(rng)),
        fragments=_fragments(rng),
        listings=_add_duplicates(rng, _generate_listings(rng)),
        listing_master=master,
        sheet_rows=_generate_sheet_rows(rng, master[:90]),
        master_backups=_generate_backups(rng, master[:40]),
        price_texts=_fragments(rng),
    )


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _choose_skewed(rng: Random, values: list):
    """Pick a random value, skewed so that one hot key gets about a third of the draws."""
    return values[12] if rng.random() < 1 / 3 else rng.choice(values)


def _generate_detail_page(rng: Random) -> str:
    html = site.detail_page(rng.choice(CODES), rng.choice(PRICE_TEXTS))
    html = html.replace(
        "<p>d</p>", rng.choice(["<p>d</p>", *["<p>Building\n120</p>"] * 3])
    )
    for old, new in rng.sample(PAGE_EDITS, rng.choice([0, 1, 1, 2, 3])):
        html = html.replace(old, new)
    return (
        html[: html.rfind("<", 0, rng.randrange(1, 900))]
        if rng.random() < 0.08
        else html
    )


def _fetches(rng: Random, url: str) -> list[dict]:
    attempts = rng.choices([0, 0, 0, 1, 1, 2, 20, 21, -1], k=rng.randrange(4))
    return [
        {
            "url": url,
            "currency": (
                currency if rng.random() < 0.9 else rng.choice(["usd", "", "IDR"])
            ),
            "attempt": attempt,
            "final_url": (
                url if rng.random() < 0.5 else rng.choice([*URLS, None, f"{url}/"])
            ),
        }
        for attempt in attempts
        for currency in ("USD", "IDR")
    ]


def _captures(rng: Random) -> list[dict]:
    crawler = site.Crawler()
    for run_id, complete in (
        (5, True),
        (6, False),
        (7, True),
        (8, True),
        (9, True),
        (10, False),
    ):
        for start_url in dict.fromkeys(START_URLS):
            last_page = rng.choice([3, 3, 3, 1, -2] if complete else [3, 4, "…", 2**31])
            crawler.fetch(run_id, start_url, rng.choice([None, "", "<p>Busy"]))
            crawler.fetch(
                run_id,
                start_url,
                site.index_page([], f" <a>{last_page}</a>"),
                attempt=1,
            )
            for page_no in (1, 2, 2, 3):
                links = [
                    _choose_skewed(rng, URLS if complete else [*URLS, *[None] * 9])
                    for _ in range(5)
                ]
                html = (
                    site.index_page(links, 9)
                    if complete or rng.random() < 0.7
                    else None
                )
                attempt = rng.choice([0, 1, 20, 25])
                crawler.fetch(
                    run_id, f"{start_url}?page={page_no}", html, attempt=attempt
                )
        for fetch in (fetch for url in URLS for fetch in _fetches(rng, url)):
            html = (
                _generate_detail_page(rng)
                if rng.random() < 0.9
                else rng.choice([None, ""])
            )
            crawler.fetch(run_id, html=html, **fetch)
    # The fetch timestamps span a daylight saving time gap in the test time zone.
    fetched_at = datetime(2024, 3, 10, 1, 30)
    for capture in rng.sample(crawler.captures, len(crawler.captures)):
        fetched_at += timedelta(
            microseconds=rng.choice([0, 1, 10**6, 3 * 10**7, 6 * 10**7])
        )
        delay = timedelta(seconds=rng.choice([1, 600, 600.000001]))
        capture.update(fetched_at=fetched_at, stored_at=fetched_at + delay)
    return crawler.captures


def _cards(run_ids: list[int], cards_per_page: int) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "start_ord": start_ord,
            "page_no": page_no,
            "link_pos": link_pos,
        }
        for run_id in run_ids
        for start_ord in range(len(START_URLS))
        for page_no in (1, 2)
        for link_pos in range(cards_per_page)
    ]


def _generate_links(rng: Random) -> list[dict]:
    return [
        card
        | {"start_url": START_URLS[card["start_ord"]], "url": _choose_skewed(rng, URLS)}
        for card in _cards([3, 4, 5], 6)
    ]


def _fragments(rng: Random) -> list[dict]:
    rows = []
    for run_id in (3, 4, 5):
        for fetch in (fetch for url in URLS for fetch in _fetches(rng, url)):
            texts = by_hand.extract_detail_texts(_generate_detail_page(rng))
            texts = {
                name: None if rng.random() < 0.02 else text
                for name, text in texts.items()
            }
            rows.append(
                fetch | texts | {"run_id": run_id, "start_url": rng.choice(START_URLS)}
            )
    rng.shuffle(rows)
    return [row | {"fragment_id": index} for index, row in enumerate(rows)]


def _generate_record(rng: Random, code: str) -> dict:
    price = rng.choice(PRICES)
    period = rng.choice(PERIODS)
    return site.make_listing_record(0, code, price) | {
        "title": " ".join(rng.sample(TITLE_WORDS, rng.choice([0, 1, 7, 9, 10, 11]))),
        "listed": rng.choice(["Listed", "Listed", "Listed", "Unlisted"]),
        "last_price_idr": min(price * rng.choice([15_000] * 6 + [0, 13_000]), LONG_MAX),
        "payment_period_usd": period,
        "payment_period_idr": period if rng.random() < 0.9 else "year",
        "location": rng.choice(LOCATIONS),
        "type_of_sale": rng.choice(["leasehold", "leasehold", "freehold", "Leasehold"]),
        "lease_years": rng.choice([0, 9, 10, 25, -1, 99]),
        "url": rng.choice(URLS) if rng.random() < 0.3 else site.make_listing_url(code),
        "property_type": rng.choice(["villa", "villa", "villa", "land"]),
        "year_built": rng.choice(["2019", "Unknown", None]),
        "bedrooms": rng.choice([3, 3, 3, 0]),
        "land_size_are": rng.choice(SIZES),
        "building_size_sqm": rng.choice(SIZES),
        "pool": rng.choice(["yes", "no", "No", None]),
    }


def _generate_listings(rng: Random) -> list[dict]:
    latest_by_code = {code: _generate_record(rng, code) for code in CODES}
    rows = []
    for card in _cards([1, 2, 3, 4, 6, 7, 8], 8):
        if (
            card["run_id"] == 4
            and card["start_ord"] < 6
            and card["link_pos"] >= card["start_ord"]
        ):
            continue
        code = _choose_skewed(rng, CODES)
        changed_columns = rng.sample(
            ["listed", "last_price_usd", "location", "url", "pool", "code"], 2
        )
        new_record = _generate_record(rng, code)
        latest_by_code[code] = latest_by_code[code] | {
            name: new_record[name] for name in changed_columns
        }
        rows.append(latest_by_code[code] | card)
    return rows


def _generate_master_row(rng: Random, code: str) -> dict:
    scrape_dates = [
        datetime(2023, 12, 1, 23, 59, 59),
        datetime(2023, 12, 2),
        datetime(2024, 3, 10, 2, 30),
    ]
    row = _generate_record(rng, code) | {
        "first_scrape_date": rng.choice(scrape_dates),
        "last_scrape_date": rng.choice(
            [*scrape_dates, datetime(2024, 4, 1, 0, 0, 0, 500_000)]
        ),
        "original_price_usd": rng.choice(PRICES),
        "original_price_idr": rng.choice(PRICES),
    }
    return {
        name: None if rng.random() < 0.04 else row[name] for name in MASTER_COLUMNS
    } | {"code": code}


def _generate_sheet_rows(rng: Random, master: list[dict]) -> list[dict]:
    edits = [
        None,
        "",
        " ",
        "Unlisted",
        " Unlisted",
        "1,250",
        " +7.0 ",
        "7.00",
        "1e3",
        "nan",
        "\t7",
    ]
    edits += [
        "2147483648",
        "2024-02-30 00:00:00",
        " 2024-02-29 23:59:59",
        "2024-01-01 24:00:00",
    ]
    rows = [by_hand.as_cells(row) for row in rng.choices(master, k=130)]
    for row in rows:
        row.update({name: rng.choice(edits) for name in row if rng.random() < 0.1})
    rows += [HEADERS, HEADERS, {}]
    rng.shuffle(rows)
    return [row | {"row_no": 3 * index} for index, row in enumerate(rows)]


def _generate_backups(rng: Random, master: list[dict]) -> list[dict]:
    backup_times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 4, 1, 9),
        datetime(2024, 4, 1, 23, 30),
    ]
    backup_times += [datetime(2024, 5, 15), datetime(2024, 5, 15, 0, 0, 0, 1)]
    rows = []
    for copied_at in backup_times:
        for row in rng.sample(master, 30):
            new_row = _generate_master_row(rng, row["code"])
            updates = {name: new_row[name] for name in rng.sample(MASTER_COLUMNS, 3)}
            rows.append(row | updates | {"copied_at": copied_at})
    return rows
