"""Compare, audit and restore from timestamped backups of the master table.

A code has at most one row per backup, so the number of backups bounds each window partition.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, TimestampNTZType

from homeledger.functions.values import get_changed_columns, local_time
from homeledger.operators.runs import collect_calendar_entries
from homeledger.schemas import MASTER_COLUMNS, ORIGIN_COLUMNS, struct
from homeledger.sources.tables import literal_table

_BACKUP_CALENDAR_SCHEMA = struct(
    copy_no=IntegerType(),
    previous_copied_at=TimestampNTZType(),
    copied_at=TimestampNTZType(),
    next_copied_at=TimestampNTZType(),
)


def list_backup_times(backups: DataFrame) -> list[datetime]:
    """Return the backup timestamps, oldest first."""
    return [
        row.copied_at
        for row in collect_calendar_entries(backups.select("copied_at").distinct())
    ]


def get_backup_at(backups: DataFrame, copied_at: datetime) -> DataFrame:
    """Return the backup taken at ``copied_at``, with the master schema."""
    return backups.filter(F.col("copied_at") == local_time(copied_at)).select(
        MASTER_COLUMNS
    )


def to_snapshot(master: DataFrame, backup_date: Column) -> DataFrame:
    """Add the backup date and label that identify a master snapshot in the archive."""
    label = F.concat(F.lit("Backup "), backup_date.cast("string"))
    return master.select(
        backup_date.alias("backup_date"), label.alias("label"), *MASTER_COLUMNS
    )


def restore(backups: DataFrame) -> DataFrame:
    """Return each code's latest row, with the earliest non-null value of each origin column."""
    value_columns = [
        name for name in MASTER_COLUMNS if name not in ("code", *ORIGIN_COLUMNS)
    ]
    origins = [
        F.min_by(name, F.when(F.isnotnull(name), F.col("copied_at"))).alias(name)
        for name in ORIGIN_COLUMNS
    ]
    return (
        backups.groupBy("code")
        .agg(
            F.max_by(F.struct("copied_at", *value_columns), "copied_at").alias(
                "latest"
            ),
            *origins,
        )
        .select("*", "latest.*")
        .select(*MASTER_COLUMNS, F.col("copied_at").alias("restored_from"))
    )


def diff(backups: DataFrame) -> DataFrame:
    """Return the codes added, removed or changed in each backup relative to the previous one."""
    value_columns = [name for name in MASTER_COLUMNS if name != "code"]
    with_adjacent = _with_adjacent_backups(
        backups,
        _build_backup_calendar(backups, list_backup_times(backups)),
        value_columns,
    )
    compared = with_adjacent.withColumns(
        {
            "kept": F.expr("earlier.copy_no <=> copy_no - 1"),
            "changed": get_changed_columns(value_columns),
        }
    )
    changes = """stack(3,
        'added', copy_no > 0 AND NOT kept, copied_at, previous_copied_at, slice(changed, 1, 0),
        'changed', kept AND size(changed) > 0, copied_at, previous_copied_at, changed,
        'removed', NOT next_no <=> copy_no + 1, next_copied_at, copied_at, slice(changed, 1, 0)
    ) AS (change, happened, copied_at, previous_copied_at, changed_columns)"""
    return (
        compared.selectExpr("code", changes)
        .filter("happened AND copied_at IS NOT NULL")
        .select("copied_at", "code", "previous_copied_at", "change", "changed_columns")
    )


def audit(backups: DataFrame) -> DataFrame:
    """Return one row per backup, code and violated merge invariant."""
    backup_times = list_backup_times(backups)
    calendar = _build_backup_calendar(backups, backup_times)
    rules = {
        "origin_changed": " OR ".join(
            f"earlier.{name} IS NOT NULL AND NOT earlier.{name} <=> {name}"
            for name in ORIGIN_COLUMNS
        ),
        "date_went_back": "last_scrape_date < earlier.last_scrape_date",
        "dates_inverted": "first_scrape_date > last_scrape_date",
        "bad_status": "listed IS NULL OR listed NOT IN ('Listed', 'Unlisted')",
    }
    violations = [
        F.when(F.expr(condition), F.struct("copy_no", F.lit(rule).alias("rule")))
        for rule, condition in rules.items()
    ]
    lost_code_violations = F.expr(
        f"""transform(
        sequence(copy_no, coalesce(next_no, {len(backup_times)}) - 1),
        later -> if(later > copy_no, struct(later AS copy_no, 'code_lost' AS rule), NULL))"""
    )
    return (
        _with_adjacent_backups(backups, calendar, [*ORIGIN_COLUMNS, "last_scrape_date"])
        .select(
            "code",
            F.inline(
                F.array_compact(F.concat(F.array(*violations), lost_code_violations))
            ),
        )
        .join(calendar, "copy_no")
        .select("copied_at", "code", "rule")
    )


def compare_versions(versions: list[DataFrame]) -> DataFrame:
    """Count the rows and the added and removed codes in each successive master version."""
    all_versions = reduce(
        DataFrame.unionByName,
        (
            v.selectExpr("code", "listed", f"{n} AS source")
            for n, v in enumerate(versions, 1)
        ),
    )
    # Each row counts towards its own version and serves as the baseline for the next one.
    code_stats = (
        all_versions.selectExpr("*", "explode(array(source, source + 1)) AS version")
        .groupBy("version", "code")
        .agg(
            F.expr("count_if(source = version) AS rows"),
            F.expr("count_if(source = version AND listed = 'Listed') AS listed"),
            F.expr("bool_or(source < version) AS known"),
        )
    )
    counts = code_stats.groupBy("version").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("listed").alias("n_listed"),
        F.expr("count_if(NOT known)").alias("n_added"),
        F.expr("count_if(rows = 0)").alias("n_removed"),
    )
    version_numbers = zip(range(1, len(versions) + 1))
    return (
        literal_table(
            all_versions.sparkSession, version_numbers, struct(version=IntegerType())
        )
        .join(counts, "version", "left")
        .fillna(0)
        .withColumn("is_current", F.col("version") == len(versions))
    )


def _build_backup_calendar(
    backups: DataFrame, backup_times: list[datetime]
) -> DataFrame:
    rows = zip(
        range(len(backup_times)),
        [None, *backup_times],
        backup_times,
        [*backup_times[1:], None],
    )
    return F.broadcast(
        literal_table(backups.sparkSession, rows, _BACKUP_CALENDAR_SCHEMA)
    )


def _with_adjacent_backups(
    backups: DataFrame, calendar: DataFrame, columns: list[str]
) -> DataFrame:
    """Add the code's previous row (``earlier``) and the number of the next backup containing it."""
    code_window = Window.partitionBy("code").orderBy("copy_no")
    return backups.join(calendar, "copied_at").withColumns(
        {
            "earlier": F.lag(F.struct("copy_no", *columns)).over(code_window),
            "next_no": F.lead("copy_no").over(code_window),
        }
    )
