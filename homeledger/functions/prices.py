"""Parse price strings into an amount and a payment period. Each category has its own format."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeledger.functions.text import before, field, integer, get_line, strip
from homeledger.functions.values import select_by_category

ONE_TIME = "one time"
ON_REQUEST = "on request"


class Price(NamedTuple):
    """An amount and its payment period or unit. Each is null if it cannot be parsed."""

    amount: Column
    period: Column

    def or_on_request(self) -> "Price":
        """Fall back to amount 0 and period ``on request`` if either field is null."""
        is_complete = self.amount.isNotNull() & self.period.isNotNull()
        return Price(
            F.when(is_complete, self.amount).otherwise(0),
            F.when(is_complete, self.period).otherwise(ON_REQUEST),
        )


def amount(text: Column | str) -> Column:
    """Parse all digits as one bigint. A dot could mark decimals or thousands, so it yields null."""
    return integer(F.regexp_replace(text, "[^0-9.]+", ""), "bigint")


def sale_price(text: Column | str) -> Price:
    """Parse a one-time price such as ``USD 250,000``, using the whole text as the amount."""
    return Price(amount(text), F.lit(ONE_TIME))


def rent_price(text: Column | str) -> Price:
    """``USD 2,000 / month``: the period is on the second line where there is one."""
    period_line = F.coalesce(get_line(text, 1), text)
    return Price(amount(before(text, "/")), strip(field(period_line, "/", 1)))


def land_price(text: Column | str) -> Price:
    """Parse a unit price (``USD 5,000 / are``) or total price from the untrimmed first line."""
    first_line = before(text, "\n")
    return Price(
        amount(before(first_line, "/")),
        F.coalesce(field(first_line, "/", 1), F.lit(ONE_TIME)),
    )


PRICE_RULES = {"sale": sale_price, "rent": rent_price, "land": land_price}


def parse_price_by_category(text: Column | str) -> Price:
    """Parse the price using the rule for each row's ``category``."""
    prices = {category: rule(text) for category, rule in PRICE_RULES.items()}
    return Price(
        select_by_category(
            None, **{category: price.amount for category, price in prices.items()}
        ),
        select_by_category(
            None, **{category: price.period for category, price in prices.items()}
        ),
    )
