"""Convert between typed master values and spreadsheet cells, independent of session time zone."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, TimestampNTZType

from homeledger.functions.text import before, decimal, integer

# Placeholder for null values in every column of the published sheet.
MISSING = "Unlisted"

_DATETIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as ``data_type``, returning null if it is invalid."""
    if data_type == StringType():
        return cell
    text = F.trim(cell)
    if data_type == TimestampNTZType():
        return F.regexp_substr(text, F.lit(_DATETIME_PATTERN)).try_cast(data_type)
    if data_type == DoubleType():
        return decimal(text)
    return integer(F.regexp_replace(text, r"\.0\z", ""), data_type)


def has_value(cell: Column) -> Column:
    """Check that a cell is not null, empty or the ``MISSING`` placeholder."""
    return cell.isNotNull() & ~cell.isin("", MISSING)


def format_cell(value: Column, data_type: DataType) -> Column:
    """Format a ``data_type`` value as cell text, replacing null with ``MISSING``."""
    if data_type == TimestampNTZType():
        text = before(value.cast("string"), ".")
    elif data_type == DoubleType():
        text = format_plain_decimal(value)
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(MISSING))


def format_plain_decimal(number: Column) -> Column:
    """Format a double as the shortest round-trip string with a decimal place and no exponent.

    A string cast is enough for typical values. For others it uses scientific notation or, before
    Java 19, excess digits, so they are formatted at increasing precision until one round-trips.
    """
    text = number.cast("string")
    magnitude = F.abs(number)
    # A double is accurate to 15 significant digits unless it is subnormal.
    min_precision = F.when(magnitude < sys.float_info.min, 0).otherwise(14)
    candidates = F.transform(
        F.sequence(min_precision, F.lit(16)),
        lambda precision: F.printf(F.format_string("%%.%de", precision), magnitude),
    )
    lossless = F.filter(
        candidates, lambda candidate: candidate.cast("double") == magnitude
    )
    shortest = F.get(
        F.transform(F.slice(lossless, 1, 1), _expand_scientific_notation), 0
    )
    sign = F.when(number < 0, "-").otherwise("")
    can_use_cast = ~text.contains("E") & (F.length(text) <= 16)
    return F.when(number.isNull() | can_use_cast, text).otherwise(
        F.concat(sign, shortest)
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert scientific notation to a plain decimal, e.g. ``1.50e+03`` to ``1500.0``."""
    exponent = F.substring_index(scientific, "e", -1).cast("int")
    leading_zeros = F.repeat(F.lit("0"), -exponent)
    digits = F.concat(leading_zeros, F.regexp_replace(scientific, r"\.|0*e.*", ""))
    integer_width = F.greatest(exponent + 1, F.lit(1))
    padded = F.rpad(digits, F.greatest(F.length(digits), integer_width + 1), "0")
    return F.overlay(padded, F.lit("."), integer_width + 1, 0)
