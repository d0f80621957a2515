"""String splitting and numeric parsing expressions. Missing or malformed input yields null."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(_WHITESPACE))


def field(text: Column | str, separator: str, index: int) -> Column:
    """Return the field at 0-based ``index``. Unlike ``split_part``, a missing field yields null."""
    return F.get(F.split(text, re.escape(separator), index + 2), index)


def get_line(text: Column | str, index: int) -> Column:
    """Return the line at 0-based ``index``."""
    return field(text, "\n", index)


def before(text: Column | str, separator: str) -> Column:
    """Return the substring before the first separator, or the whole text if there is none."""
    return F.substring_index(text, separator, 1)


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a manually entered label for comparison."""
    return F.lower(F.trim(text))


def words(text: Column | str) -> Column:
    """Return the distinct lowercase alphanumeric tokens in the text."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    )


def integer(text: Column | str, kind: DataType | str = "int") -> Column:
    """Parse an optionally signed ASCII integer as type ``kind``, returning null on overflow."""
    return F.regexp_substr(text, F.lit(_INTEGER_PATTERN)).try_cast(kind)


def decimal(text: Column | str) -> Column:
    """Parse a finite ASCII decimal. A plain cast would also accept ``2d``, ``nan`` and ``1e999``."""
    number = F.regexp_substr(text, F.lit(_DECIMAL_PATTERN)).try_cast("double")
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return F.nanvl(number % float("inf"), F.lit(None))
