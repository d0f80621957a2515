"""Test the field parsing rules on synthetic inputs, some of them deliberately malformed."""

import struct
from datetime import datetime
from random import Random

import pytest

from homeledger.functions import fields
from homeledger.functions.prices import PRICE_RULES
from homeledger.operators.price_recovery import with_parsed_amount
from homeledger.operators.sheet import to_sheet_cells
from tests.support import by_hand
from tests.support.frames import frame, collect_rows

PRICE_ON_REQUEST = (0, "on request")
ONE_TIME = "one time"

# Maps each price text to its expected result under the sale, rent and land rules.
PRICE_CASES = {
    "USD 250,000": [(250000, ONE_TIME), PRICE_ON_REQUEST, (250000, ONE_TIME)],
    "IDR 3.500.000.000": [PRICE_ON_REQUEST, PRICE_ON_REQUEST, PRICE_ON_REQUEST],
    "USD 1,250.50": [PRICE_ON_REQUEST, PRICE_ON_REQUEST, PRICE_ON_REQUEST],
    "Price on request": [PRICE_ON_REQUEST, PRICE_ON_REQUEST, PRICE_ON_REQUEST],
    "USD 0": [(0, ONE_TIME), PRICE_ON_REQUEST, (0, ONE_TIME)],
    "USD 2,000 / month": [(2000, ONE_TIME), (2000, "month"), (2000, " month")],
    "USD 250,000 / 25 years": [
        (25000025, ONE_TIME),
        (250000, "25 years"),
        (250000, " 25 years"),
    ],
    "USD 5,000 / are / year": [(5000, ONE_TIME), (5000, "are"), (5000, " are ")],
    "USD 700 /": [(700, ONE_TIME), (700, ""), (700, "")],
    "USD 2,000\n/ month": [(2000, ONE_TIME), (2000, "month"), (2000, ONE_TIME)],
    "USD 2,000 / month\nUSD 20,000 / year": [
        (200020000, ONE_TIME),
        (2000, "year"),
        (2000, " month"),
    ],
    "USD 2,000 / month\nnegotiable": [
        (2000, ONE_TIME),
        PRICE_ON_REQUEST,
        (2000, " month"),
    ],
    "USD 90,000\nUSD 9,000 / are": [
        (900009000, ONE_TIME),
        (900009000, "are"),
        (90000, ONE_TIME),
    ],
    "9,223,372,036,854,775,808 / day": [
        PRICE_ON_REQUEST,
        PRICE_ON_REQUEST,
        PRICE_ON_REQUEST,
    ],
    "": [PRICE_ON_REQUEST, PRICE_ON_REQUEST, PRICE_ON_REQUEST],
}
TENURE_CASES = {
    "lease hold\n/ 25 years": ("leasehold", 25),
    "lease hold\n/  30 yrs / renewable": ("leasehold", 30),
    "free hold": ("freehold", 0),
    "Lease hold\n/ 25 years": ("Leasehold", 0),
    "freehold": ("freeholdhold", 0),
    " lease hold\n/ 25 years": ("hold", 0),
    "lease hold\n/ 25.5 years": ("leasehold", None),
    "lease hold\n/ ٢٥ years": ("leasehold", None),
    "lease hold": ("leasehold", None),
}
FURNISHING_CASES = {
    "\n YES": "Furnished",
    "\nFully": "Fully Furnished",
    "\nun-furnish": "Unfurnished",
    "\nSemi Frunished": "Semi Furnished",
    "\nUN-FURNISHED": "Un-furnished",
    "\npartly  éQUIPÉ": "Partly  Équipé",
    "\n": "",
    "": "Unknown",
}
NUMBER_CASES = {"2.5": 2.5, " -.5e1 ": -5.0, "3.": 3.0}
NUMBER_CASES |= dict.fromkeys(
    ["2,5", "2d", "nan", "inf", "1_0", "1e999", "0x1p1", ".", "", "٣"]
)


def apply_rules(spark, column: str, values: list, *rules) -> list[tuple]:
    fragments_df = frame(spark, "fragments", [{column: value} for value in values])
    return [tuple(row) for row in fragments_df.select(*rules).collect()]


@pytest.mark.parametrize(("index", "category"), [(0, "sale"), (1, "rent"), (2, "land")])
def test_parses_prices_by_category(spark, index, category):
    price = PRICE_RULES[category]("price_text").or_on_request()
    assert apply_rules(spark, "price_text", list(PRICE_CASES), *price) == [
        p[index] for p in PRICE_CASES.values()
    ]


def test_parses_leading_amount_across_number_formats(spark):
    texts = [
        "IDR 1.250.000",
        "approx. USD 1,250,000.50",
        "1250000 / 25 years",
        "１,２５０,０００",
        "ask",
    ]
    rows = [
        {"price_text": text, "currency": "IDR" if "IDR" in text else "USD"}
        for text in texts
    ]
    parsed_df = with_parsed_amount(frame(spark, "price_texts", rows), "amount")
    amounts = parsed_df.select("amount").collect()
    assert amounts == [(1_250_000,), (1_250_001,), (1_250_000,), (1_250_000,), (None,)]


def test_extracts_tenure(spark):
    facts = [["a", f"icon\nStatus\n{text}"] for text in TENURE_CASES] + [
        ["a", "Status"],
        [],
        None,
    ]
    expected = [*TENURE_CASES.values(), *[(None, None)] * 3]
    assert (
        apply_rules(spark, "facts", facts, *fields.extract_tenure().values())
        == expected
    )


def test_extracts_location(spark):
    facts = [
        ["Place\n  Ubud"],
        ["Ubud"],
        ["Place\nCanggu - Berawa"],
        ["Place\n"],
        [],
        None,
    ]
    expected = ["  Ubud", "Ubud", "Unknown", "", None, None]
    assert apply_rules(spark, "facts", facts, fields.location()) == list(zip(expected))


def test_extracts_furnishing(spark):
    items = [[""] * 6 + [f"Furniture{text}"] for text in FURNISHING_CASES]
    assert apply_rules(spark, "desc_items", items, fields.extract_furnishing()) == list(
        zip(FURNISHING_CASES.values())
    )


def test_size_parsing_accepts_only_finite_ascii_decimals(spark):
    items = [["", "", "", f"Land\n{text}"] for text in NUMBER_CASES]
    assert apply_rules(spark, "desc_items", items, fields.extract_land_size()) == list(
        zip(NUMBER_CASES.values())
    )


def test_building_size_index_shifts_with_year_built_for_sales_and_has_fallback_for_rentals(
    spark,
):
    tails = [
        ["x", "Year Built: 2019", "B\n180"],
        ["B\n120", "B\n180"],
        ["x", "B\n180"],
        ["B\n120"],
    ]
    sale_rules = fields.extract_sale_attributes()
    rent_rules = fields.extract_rent_sizes()
    rules = [
        sale_rules["year_built"],
        sale_rules["building_size_sqm"],
        rent_rules["building_size_sqm"],
    ]
    assert apply_rules(
        spark, "desc_items", [[""] * 4 + tail for tail in tails], *rules
    ) == [
        ("2019", 180.0, None),
        ("Unknown", 180.0, 120.0),
        ("Unknown", 180.0, 180.0),
        ("Unknown", None, 120.0),
    ]


def test_formats_sizes_as_shortest_plain_decimal(spark):
    rng = Random(3)
    random_doubles = [
        struct.unpack("d", struct.pack("Q", rng.getrandbits(62)))[0] for _ in range(300)
    ]
    sizes = [
        0.0,
        -0.0,
        180.0,
        1e7,
        1e-4,
        -1.5e-7,
        0.1 + 0.2,
        2e23,
        5e-324,
        1.7976931348623157e308,
    ]
    sizes += random_doubles + [rng.uniform(0, 3000) for _ in range(3000)]
    master_df = frame(
        spark, "listing_master", [{"land_size_are": size} for size in sizes]
    )
    assert collect_rows(to_sheet_cells(master_df)) == [
        by_hand.as_cells(row) for row in collect_rows(master_df)
    ]


def test_formats_timestamp_in_dst_gap_without_shifting(spark):
    master_df = frame(
        spark, "listing_master", [{"first_scrape_date": datetime(2024, 3, 10, 2, 30)}]
    )
    assert to_sheet_cells(master_df).first().first_scrape_date == "2024-03-10 02:30:00"
