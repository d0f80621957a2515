"""Parse free-text prices to report or correct the ones that the field rules misparse."""

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.functions import urls
from homeledger.functions.prices import Price, parse_price_by_category
from homeledger.schemas import CURRENCIES

MAGNITUDES = {
    **dict.fromkeys(["k", "thousand"], 10**3),
    **dict.fromkeys(["m", "mio", "million"], 10**6),
    "billion": 10**9,
}

# Captures the number, an optional magnitude suffix and the remaining text.
_PRICE_PATTERN = (
    r"(?s)\A(\d++(?:[.,]\d++| \d{3}(?!\d))*+)"
    rf" *+(?:({'|'.join(MAGNITUDES)})(?![\p{{L}}\p{{N}}_]))?+ *+(.*)"
)
# The decimal separator is followed by one or two digits and must differ from the thousands separator.
_NUMBER_PATTERN = r"\A([0-9]{1,3}([., ])[0-9]{3}(?:\2[0-9]{3})*+|[0-9]++)(?:(?!\2)[.,]([0-9]{1,2}))?\z"
_RANGE_PATTERN = r"\A- *+\d"
# Suffixes that indicate a non-price value, an unsupported magnitude,
# or a range in another notation.
_AMBIGUOUS_SUFFIX_PATTERN = (
    r"\A(?:(?:to|years?|bn?|rb|ribu|jt|juta|miliar)(?!\p{L})|[-–][a-z ]{0,5}\d)"
)


def with_parsed_amount(
    prices: DataFrame,
    output_col: str,
    text_col: str = "price_text",
    currency: str | None = None,
    cautious: bool = False,
) -> DataFrame:
    """Parse the amount in ``currency`` (default: the row's) from ``text_col`` into ``output_col``.

    Uses the first number after the currency code, falling back to the number at the start of the
    text. Matching is case-insensitive and supports Unicode digits and spaces. Thousands separators
    may be commas, dots or spaces, and a ``MAGNITUDES`` suffix may follow. Rounding is exact and
    half-up. Ranges, invalid digit grouping and 64-bit overflow yield null.

    With ``cautious``, ambiguous values such as ``1.250 million`` or ``5 juta`` also yield null.
    """

    def extract_after_currency(code: str) -> Column:
        return F.regexp_substr("_text", F.lit(rf"(?s){code.lower()} *+\d.*")).substr(
            4, 2**31 - 1
        )

    currency_cases = [
        F.when(F.col("currency") == code, extract_after_currency(code))
        for code in CURRENCIES
    ]
    amount_text = (
        extract_after_currency(currency) if currency else F.coalesce(*currency_cases)
    )
    regex_groups = {"_number": 1, "_word": 2, "_rest": 3}
    integer_part, separator, decimals = (
        F.regexp_extract("_number", _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    multiplier = F.coalesce(
        *[F.when(F.col("_word") == word, n) for word, n in MAGNITUDES.items()]
    )
    base_amount = F.concat(
        F.translate(integer_part, "., ", ""), F.lit("."), decimals
    ).try_cast("decimal(21, 2)")
    amount = F.round(base_amount * F.coalesce(multiplier, F.lit(1))).try_cast("bigint")
    is_valid = (integer_part != "") & ~F.col("_rest").rlike(_RANGE_PATTERN)
    if cautious:
        is_ambiguous = multiplier.isNotNull() & (separator != "") & (decimals == "")
        is_valid &= ~is_ambiguous & ~F.col("_rest").rlike(_AMBIGUOUS_SUFFIX_PATTERN)
    return (
        prices.withColumn(
            "_text", F.lower(F.translate(text_col, *_build_unicode_translation()))
        )
        .withColumn("_quote", F.coalesce(F.ltrim(amount_text), "_text"))
        .withColumns(
            {
                name: F.regexp_extract("_quote", _PRICE_PATTERN, n)
                for name, n in regex_groups.items()
            }
        )
        .select(*prices.columns, F.when(is_valid, amount).alias(output_col))
    )


def with_recovered_prices(records: DataFrame) -> DataFrame:
    """Replace prices with amounts reparsed from the raw text, flagging changes in ``recovered``.

    Requires ``category``, ``price_text_usd`` and ``price_text_idr``. The category's rule still sets
    the payment period; without a period there is no price. Unparseable text changes nothing.
    """
    updates, is_changed = {}, F.lit(False)
    for currency in CURRENCIES:
        amount_col, text_col, price_col, period_col = (
            f"{column}_{currency.lower()}"
            for column in ("written", "price_text", "last_price", "payment_period")
        )
        records = with_parsed_amount(records, amount_col, text_col, currency)
        parsed_price = Price(
            F.col(amount_col), parse_price_by_category(text_col).period
        ).or_on_request()
        for column, value in zip((price_col, period_col), parsed_price):
            updates[column] = F.when(F.isnull(amount_col), F.col(column)).otherwise(
                value
            )
        is_changed |= updates[price_col] != F.col(price_col)
    return records.withColumns(updates | {"recovered": is_changed}).drop(
        "written_usd", "written_idr"
    )


def parse_agent_prices(price_texts: DataFrame) -> DataFrame:
    """Parse the first and latest run's price per URL and currency, using 0 if unparseable.

    The lowest ``fragment_id`` breaks ties within a run. A currency with no text has null prices.
    Only the four texts selected for each URL are parsed.
    """
    run_orders = {"original": F.col("run_id"), "last": F.bitwise_not("run_id")}
    text_aggs = [
        F.min_by(
            F.struct(F.lit(label).alias("end"), "price_text"),
            F.struct(run_order, "fragment_id"),
        )
        for label, run_order in run_orders.items()
    ]
    selected = price_texts.groupBy("url", "currency").agg(
        F.array(*text_aggs).alias("ends")
    )
    amounts = with_parsed_amount(
        selected.select("url", "currency", F.inline("ends")), "amount"
    )
    price_aggs = [
        F.expr(
            f"max(coalesce(amount, 0)) FILTER (WHERE currency = '{currency}' AND end = '{label}')"
        ).alias(f"{label}_price_{currency.lower()}")
        for currency in CURRENCIES
        for label in run_orders
    ]
    return amounts.groupBy("url").agg(*price_aggs)


def find_misparsed_prices(fragments: DataFrame) -> DataFrame:
    """Return the pages whose price the field rules misparse, with the recovered amount."""
    pages = fragments.withColumn("category", urls.infer_category()).filter(
        "category IS NOT NULL"
    )
    error_type = F.expr(f"""
        CASE WHEN price_text RLIKE r'[\\p{{Nd}}&&[^0-9]]' THEN 'wide_digits'
             WHEN lower(price_text) RLIKE r'[0-9] ?({"|".join(MAGNITUDES)})\\b' THEN 'magnitude'
             WHEN amount IS NULL AND contains(price_text, '.') THEN 'dot'
             WHEN amount = recovered_price THEN 'no_period'
             ELSE 'glued_digits'
        END""")
    # Use explode instead of a filter: predicate pushdown would re-evaluate both parsers' regexes.
    error_if_misparsed = F.explode(
        F.expr("if(price <> recovered_price, array(fault), NULL)")
    )
    return (
        with_parsed_amount(pages, "recovered_price", cautious=True)
        .withColumns(parse_price_by_category("price_text")._asdict())
        .withColumn(
            "price", Price(F.col("amount"), F.col("period")).or_on_request().amount
        )
        .withColumn("fault", error_type)
        .withColumn("fault", error_if_misparsed)
        .select("fragment_id", "url", "currency", "price", "recovered_price", "fault")
    )


@cache
def _build_unicode_translation() -> tuple[str, str]:
    """Build the ``translate`` arguments that map Unicode decimal digits and spaces to ASCII."""
    # All Unicode decimal digits and spaces are in the first two planes.
    non_ascii = [
        c
        for c in map(chr, range(128, 0x20000))
        if unicodedata.category(c) in ("Nd", "Zs")
    ]
    return "".join(non_ascii), "".join(
        str(unicodedata.decimal(char, " ")) for char in non_ascii
    )
