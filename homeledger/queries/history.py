"""Queries on the change history of listings and the master."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators import backups, history, identity
from homeledger.plans.summaries import write_history
from homeledger.queries.inputs import load_listings_with_calendar, get_run_paths
from homeledger.sources.scratch import create_scratch_folder
from homeledger.sources.tables import load


def listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each listing with its validity period."""
    return write_history(
        spark, *get_run_paths(data_dir), create_scratch_folder(spark, "store")
    )


def run_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new, repriced, delisted and relisted listings in each run."""
    return history.build_change_feed(*load_listings_with_calendar(spark, data_dir))


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's continuous periods on the market."""
    return history.build_listing_spells(*load_listings_with_calendar(spark, data_dir))


def backup_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each master backup against the previous one."""
    return backups.diff(load(spark, data_dir, "master_backups"))


def backup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the backups for dropped codes, modified origin columns and dates that moved backwards."""
    return backups.audit(load(spark, data_dir, "master_backups"))


def property_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each code to a property identity that is stable across code and URL changes."""
    return identity.resolve_property_identities(load(spark, data_dir, "listings"))


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirected listing URL to its final target and flag redirect loops."""
    return identity.resolve_redirect_chains(load(spark, data_dir, "captures"))
