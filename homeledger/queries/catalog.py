"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from homeledger.queries import (
    crawl,
    fields,
    history,
    jobs,
    market,
    models,
    quality,
    records,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            fields,
            crawl,
            records,
            history,
            quality,
            market,
            models,
            jobs,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }
