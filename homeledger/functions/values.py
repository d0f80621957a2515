"""Column expression helpers for typed values."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_time(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` would interpret it in the system time zone."""
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def get_changed_columns(
    columns: Iterable[str], previous_col: str = "earlier"
) -> Column:
    """Return the sorted names of ``columns`` that differ from the ``previous_col`` struct."""
    diff_exprs = ", ".join(
        f"if({name} <=> {previous_col}.{name}, NULL, '{name}')"
        for name in sorted(columns)
    )
    return F.expr(f"array_compact(array({diff_exprs}))")


def select_by_category(default: object, **overrides: object) -> Column:
    """Return the override for each row's ``category``, falling back to ``default``."""
    value = F.lit(default)
    for category, override in overrides.items():
        value = F.when(F.expr(f"category = '{category}'"), override).otherwise(value)
    return value
