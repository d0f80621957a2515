"""Tests for free-text price parsing and recovery against hand-written expected amounts."""

from homeledger.operators.price_recovery import (
    parse_agent_prices,
    find_misparsed_prices,
    with_recovered_prices,
    with_parsed_amount,
)
from tests.support.frames import frame
from tests.support.site import SALE_URL

AMOUNT_CASES = {
    "USD 1 250 000": 1_250_000,
    "25 years lease USD 250,000": 250_000,
    "USD 1.5 million": 1_500_000,
    "EUR 22,500 | usd 123.000,99": 123_001,
    "Price in USD: USD147\N{NARROW NO-BREAK SPACE}000 / month": 147_000,
    "USD 1 430 000 26 years": 1_430_000,
    "from USD 46,3K.": 46_300,
    "USD 188000 monthly": 188_000,
    "USD ３４７,０００\nUSD 27,000 deposit": 347_000,
    "٢٥٠٠٠٠ / are": 250_000,
    "USD 9,223,372,036,854,775,807.49": 2**63 - 1,
    "USD 9,223,372,036,854,775,807.5": None,
    **dict.fromkeys(
        ["USD 11 - 177,000", "USD 1 to 2 million", "USD 1,25,000", "USD 1.250.50"]
    ),
    **dict.fromkeys(
        ["USD 1.250 million", "USD 99999999999 billion", "USD 5 juta", "IDR 5,000"]
    ),
    **dict.fromkeys(["USD on request, call 13", "25 years lease", "", None]),
}


def pages(spark, price_texts):
    base_row = {"start_url": SALE_URL, "currency": "USD"}
    rows = [
        base_row | {"fragment_id": i, "price_text": text}
        for i, text in enumerate(price_texts)
    ]
    return frame(spark, "fragments", rows)


def test_cautious_parsing_returns_correct_amount_or_null(spark):
    parsed_df = with_parsed_amount(pages(spark, AMOUNT_CASES), "amount", cautious=True)
    assert dict(parsed_df.select("price_text", "amount").collect()) == AMOUNT_CASES


def test_reports_only_misparsed_prices(spark):
    misparsed_df = find_misparsed_prices(pages(spark, list(AMOUNT_CASES)[:3]))
    assert misparsed_df.select("price", "recovered_price", "fault").collect() == [
        (25_250_000, 250_000, "glued_digits"),
        (0, 1_500_000, "magnitude"),
    ]


def test_default_parsing_returns_null_only_for_ranges_and_malformed_numbers(spark):
    expected_amounts = {
        "USD 1,250.50": 1_251,
        "usd\N{IDEOGRAPHIC SPACE} २.५  Mio": 2_500_000,
        "USD 𝟐𝟓k": 25_000,
        "USD 1.250 million": 1_250_000_000,
        "USD 250 m2": 250,
        "USD 1 2345": 1,
        "25 years lease": 25,
        **dict.fromkeys(
            ["USD 5k-6k", "USD 5  - 6", "USD 1,250,5", " 7", "USD " + "9" * 60]
        ),
    }
    parsed_df = with_parsed_amount(pages(spark, expected_amounts), "amount")
    assert dict(parsed_df.select("price_text", "amount").collect()) == expected_amounts


def test_price_recovery_requires_valid_payment_period_for_category(spark):
    records = spark.sql("""
        VALUES ('sale', 'USD 3.500.000', 0L, 'on request'), ('rent', 'USD 2.000', 0L, 'on request'),
               ('land', 'USD 5k / are', 5L, ' are'), ('sale', 'call 12 - 13', 1213L, 'one time')
        AS t(category, price_text_usd, last_price_usd, payment_period_usd)
    """).selectExpr(
        "*",
        "'' AS price_text_idr",
        "0L AS last_price_idr",
        "'on request' AS payment_period_idr",
    )
    recovered_df = with_recovered_prices(records)
    assert recovered_df.select(
        "last_price_usd", "payment_period_usd", "recovered"
    ).collect() == [
        (3_500_000, "one time", True),
        (0, "on request", False),
        (5_000, " are", True),
        (1_213, "one time", False),
    ]


def test_agent_prices_use_first_text_of_earliest_and_latest_runs(spark):
    price_texts = [(2, "USD 3k"), (1, None), (2, "USD 4k"), (1, "USD 5k")]
    rows = [
        {
            "fragment_id": i,
            "run_id": run_id,
            "url": "a",
            "currency": "USD",
            "price_text": text,
        }
        for i, (run_id, text) in enumerate(price_texts)
    ]
    rows.append(rows[0] | {"url": "b", "currency": "usd"})
    assert sorted(parse_agent_prices(frame(spark, "price_texts", rows)).collect()) == [
        ("a", 0, 3_000, None, None),
        ("b", None, None, None, None),
    ]
