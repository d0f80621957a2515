"""Guard the merge against mass delisting when a category collapses (suddenly loses most records).

Such a run has no coverage gap, so a regular merge would delist the whole category. A code's status
depends only on the runs after each sighting, so any number of runs is still merged in one pass.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.operators.joins import lookup_join
from homeledger.operators.merge import MergeAnnotations
from homeledger.operators.runs import Calendar


def build_delisting_guard(
    master: DataFrame,
    listings: DataFrame,
    calendar: Calendar,
    pending: Calendar,
    collapses: DataFrame,
) -> MergeAnnotations:
    """Build merge annotations that exempt a code from delisting while its category is collapsed.

    ``pending`` holds the runs to merge and is a suffix of ``calendar``. Earlier runs are already
    merged and only determine a code's ``start_ord``, taken from its latest sighting. ``collapses``
    has ``run_id`` and ``start_ord``. Two columns are added to the master: ``n_spared`` counts the
    runs in which the code was exempt, and ``delisted_run_id`` is the latest run in which its
    absence changed it to ``Unlisted``.
    """
    n_runs = len(calendar.finished)
    n_merged = len(calendar.finished) - len(pending.finished)
    # Treat each listed master row as a sighting in the last merged run.
    listed = master.filter("listed = 'Listed'")
    states = (
        calendar.sightings(listings, "start_ord", "listed")
        .selectExpr("code", "run_no", "false AS in_master", "listed", "start_ord")
        .union(listed.selectExpr("code", str(n_merged - 1), "true", "listed", "NULL"))
    )
    code_window = Window.partitionBy("code").orderBy("run_no", "in_master")
    absences = states.withColumns(
        {
            "start_ord": F.last("start_ord", ignorenulls=True).over(code_window),
            "missed": F.lead("run_no", default=n_runs).over(code_window)
            - F.col("run_no")
            - 1,
        }
    ).filter(
        f"listed = 'Listed' AND missed > 0 AND (in_master OR run_no >= {n_merged})"
    )

    streaks = _count_collapse_streaks(calendar.attach(collapses))
    delisting_run_id = F.get(
        F.lit(calendar.finished), F.expr("int(run_no + spared + 1)")
    )
    outcomes = (
        lookup_join(absences, streaks, ["start_ord", "run_no"], "left", row_id=["code"])
        .withColumn("spared", F.expr("least(coalesce(streak, 0), missed)"))
        .groupBy("code")
        .agg(
            F.sum("spared").cast("int").alias("n_spared"),
            F.max(F.when(F.expr("spared < missed"), delisting_run_id)).alias(
                "delisted_run_id"
            ),
            F.expr(
                f"bool_or(run_no + spared = {n_runs - 1} AND spared = missed) AS still_spared"
            ),
        )
    )
    outcomes = outcomes.withColumn(
        "delisted_run_id", F.col("delisted_run_id").cast("bigint")
    )
    return MergeAnnotations(
        outcomes, {"n_spared": 0, "delisted_run_id": None}, spared="still_spared"
    )


def _count_collapse_streaks(collapses: DataFrame) -> DataFrame:
    """Count the consecutive collapses that directly follow a run, per category, omitting zeros."""
    latest_first = F.desc("run_no")
    rank = F.row_number().over(Window.partitionBy("start_ord").orderBy(latest_first))
    streak = F.row_number().over(
        Window.partitionBy("start_ord", "stretch").orderBy(latest_first)
    )
    streaks = collapses.withColumn("stretch", F.col("run_no") + rank).withColumn(
        "streak", streak
    )
    return streaks.selectExpr("start_ord", "run_no - 1 AS run_no", "streak")
