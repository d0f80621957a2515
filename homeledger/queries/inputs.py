"""Input helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators.runs import Calendar
from homeledger.sources.tables import load, table_path


def load_listings_with_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Calendar]:
    """Load the parsed listing records and their run calendar."""
    listings = load(spark, data_dir, "listings")
    return listings, Calendar.of(listings, load(spark, data_dir, "crawl_runs"))


def get_run_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths to the parsed listing records and the run manifest."""
    return table_path(data_dir, "listings"), table_path(data_dir, "crawl_runs")
