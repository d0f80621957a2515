"""The calendar of crawl runs, which determines the runs that jobs process.

There is one run per crawl regardless of crawl size, so the run list is the only data that jobs
keep on the driver. Its size is still checked against a limit.
"""

from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, TimestampNTZType

from homeledger.operators.grouping import first_per_key
from homeledger.schemas import CRAWL_ORDER, struct
from homeledger.sources.tables import literal_table

# Config key limiting the number of runs and backups. The default covers over ten years of hourly crawls.
CALENDAR_LIMIT_KEY = "spark.homeledger.maxCalendarEntries"
_DEFAULT_LIMIT = "100000"

_CALENDAR_SCHEMA = struct(
    run_id=LongType(),
    run_no=IntegerType(),
    run_ts=TimestampNTZType(),
    next_run_id=LongType(),
    next_run_ts=TimestampNTZType(),
)


def collect_calendar_entries(df: DataFrame) -> list[Row]:
    """Collect and sort a table with one row per run or backup, raising if it exceeds the limit."""
    limit = int(df.sparkSession.conf.get(CALENDAR_LIMIT_KEY, _DEFAULT_LIMIT))
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"{df.columns[0]} has more than {limit} values; see {CALENDAR_LIMIT_KEY}"
        )
    return sorted(rows)


def list_run_ids(df: DataFrame) -> list[int]:
    """Return the distinct run IDs in ``df``, including unfinished runs."""
    return [
        row.run_id for row in collect_calendar_entries(df.select("run_id").distinct())
    ]


def in_runs(run_ids: list[int]) -> Column:
    """Return a ``run_id`` predicate that is pushed down to the scan to skip other runs."""
    return F.col("run_id").isin(run_ids)


@dataclass(frozen=True)
class Calendar:
    """The timestamps of a table's finished runs and the IDs of its unfinished runs."""

    times: dict[int, datetime]
    unfinished: list[int] = field(default_factory=list)

    @classmethod
    def of(cls, df: DataFrame, crawl_runs: DataFrame) -> "Calendar":
        """Build the calendar for ``df``. A run is finished once it is in the ``crawl_runs`` manifest."""
        run_refs = df.selectExpr("run_id", "true AS present").unionByName(
            crawl_runs.select("run_id", "run_ts"), allowMissingColumns=True
        )
        runs = run_refs.groupBy("run_id").agg(
            F.max("run_ts"), F.max("present").alias("present")
        )
        entries = collect_calendar_entries(runs.filter("present"))
        return cls(
            {run_id: run_ts for run_id, run_ts, _ in entries if run_ts is not None},
            [run_id for run_id, run_ts, _ in entries if run_ts is None],
        )

    @classmethod
    def announced(cls, crawl_runs: DataFrame) -> "Calendar":
        """Build a calendar of all runs in the manifest, which is small enough for one single-task job."""
        runs = (
            crawl_runs.coalesce(1)
            .groupBy("run_id")
            .agg(F.max("run_ts").alias("run_ts"))
        )
        return cls(dict(collect_calendar_entries(runs.dropna())))

    def among(self, run_ids: Collection[int]) -> "Calendar":
        """Return a calendar for ``run_ids``, marking runs with no known timestamp as unfinished."""
        times = {
            run_id: self.times[run_id] for run_id in run_ids if run_id in self.times
        }
        return Calendar(times, sorted(set(run_ids).difference(times)))

    @property
    def finished(self) -> list[int]:
        return sorted(self.times)

    def only(self, run_ids: list[int]) -> "Calendar":
        return Calendar({run_id: self.times[run_id] for run_id in run_ids})

    def attach(self, df: DataFrame) -> DataFrame:
        """Keep rows from finished runs, adding the zero-based run number, timestamp and next run."""
        run_ids = self.finished
        rows = [
            (
                run_id,
                run_no,
                self.times[run_id],
                next_run_id,
                self.times.get(next_run_id),
            )
            for run_no, (run_id, next_run_id) in enumerate(
                zip(run_ids, [*run_ids[1:], None])
            )
        ]
        return df.join(
            F.broadcast(literal_table(df.sparkSession, rows, _CALENDAR_SCHEMA)),
            "run_id",
        )

    def sightings(self, listings: DataFrame, *columns: str) -> DataFrame:
        """Return the first record per code and finished run, with the calendar columns added.

        Each code has at most one row per run, so windows partitioned by code stay small even for
        a promoted listing that appears on every index page.
        """
        finished = listings.filter(in_runs(self.finished))
        return self.attach(
            first_per_key(finished, ["run_id", "code"], CRAWL_ORDER, columns)
        )
