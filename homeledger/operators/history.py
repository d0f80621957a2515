"""Change history of each listing across runs, which the master does not retain.

Everything is derived from sightings, with at most one per code and run. Window partitions are
therefore bounded by the number of runs, and absences are inferred from adjacent sightings instead
of from a cross join of codes and runs.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from homeledger.operators.grouping import first_per_key
from homeledger.operators.runs import Calendar
from homeledger.schemas import CARD_KEY, CRAWL_ORDER, RECORD_FIELDS

_TRACKED_COLUMNS = [
    "listed",
    "last_price_usd",
    "payment_period_usd",
    "title",
    "location",
    "url",
]
_MARKET_KEY = ["location", "property_type"]
_IS_LISTED = "listed = 'Listed'"


def dedupe_by_code(listings: DataFrame) -> DataFrame:
    """Keep the first record per run and code, and count the distinct cards with that code."""
    keys = ["run_id", "code"]
    # Count separately to keep the wide rows out of the shuffle that deduplicates cards.
    card_counts = listings.groupBy(*keys).agg(
        F.count_distinct(*CRAWL_ORDER).alias("n_cards")
    )
    deduped = first_per_key(listings, keys, CRAWL_ORDER).join(card_counts, keys)
    return deduped.select(*CARD_KEY, *RECORD_FIELDS, "n_cards")


def build_listing_versions(listings: DataFrame, calendar: Calendar) -> DataFrame:
    """Build an SCD Type 2 history: one row per code and version of its tracked columns."""
    sightings = calendar.sightings(listings, *_TRACKED_COLUMNS).withColumn(
        "after", _lead_columns()
    )
    attribute_cols = ", ".join(_TRACKED_COLUMNS[1:])
    absent_next_run = "next_run_id IS NOT NULL AND NOT after.run_no <=> run_no + 1"
    states = sightings.selectExpr(
        "code",
        f"""stack(2,
            run_no, run_ts, listed, {attribute_cols},
            if({absent_next_run}, run_no + 1, NULL), next_run_ts, 'Unlisted', {attribute_cols}
        ) AS (run_no, valid_from, listed, {attribute_cols})""",
    ).filter("run_no IS NOT NULL")
    state = F.struct(*_TRACKED_COLUMNS)
    is_unchanged = F.lag(state).over(_window_by_code()).eqNullSafe(state)
    changes = states.withColumn("unchanged", is_unchanged).filter("NOT unchanged")
    return changes.select(
        "code",
        F.row_number().over(_window_by_code()).alias("version_no"),
        "valid_from",
        F.lead("valid_from").over(_window_by_code()).alias("valid_to"),
        *_TRACKED_COLUMNS,
    )


def build_change_feed(listings: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each run's change events for new, repriced, delisted and relisted codes."""
    sightings = (
        calendar.sightings(listings, "listed", "last_price_usd")
        .selectExpr("*", f"{_IS_LISTED} AS live", "last_price_usd AS price")
        .withColumns(
            {
                "before": _lag_columns("live", "price"),
                "after": _lead_columns("live", "price"),
            }
        )
        .selectExpr(
            "*",
            "before.live AND before.run_no = run_no - 1 AS was_live",
            "if(after.run_no = run_no + 1, after, NULL) AS next",
        )
    )
    events_expr = """stack(4,
        'new', before IS NULL, run_id, before.price, price,
        'repriced', price <> before.price, run_id, before.price, price,
        'relisted', live AND NOT was_live, run_id, before.price, price,
        'delisted', live AND next.live IS NOT TRUE, next_run_id, price, next.price
    ) AS (change, happened, run_id, old_price_usd, new_price_usd)"""
    return (
        sightings.selectExpr("code", events_expr)
        .filter("happened AND run_id IS NOT NULL")
        .select("run_id", "code", "change", "old_price_usd", "new_price_usd")
    )


def build_listing_spells(listings: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row per code and spell (a sequence of consecutive runs in which it was listed)."""
    listed = calendar.sightings(listings, "listed", "last_price_usd").filter(_IS_LISTED)
    runs_missed = F.col("run_no") - F.row_number().over(_window_by_code())
    spells = (
        listed.withColumn("runs_missed", runs_missed)
        .groupBy("code", "runs_missed")
        .agg(
            F.min("run_no").alias("run_no"),
            F.min_by("run_ts", "run_no").alias("first_ts"),
            F.max_by("run_ts", "run_no").alias("last_ts"),
            F.count("*").cast("int").alias("n_runs"),
            F.min_by("last_price_usd", "run_no").alias("first_price_usd"),
            F.max_by("last_price_usd", "run_no").alias("last_price_usd"),
            F.bool_or(F.isnull("next_run_id")).alias("is_open"),
        )
    )
    return spells.select(
        "code",
        F.row_number().over(_window_by_code()).alias("spell_no"),
        "first_ts",
        "last_ts",
        "n_runs",
        "first_price_usd",
        "last_price_usd",
        (F.col("runs_missed") - F.lag("runs_missed").over(_window_by_code())).alias(
            "runs_away"
        ),
        "is_open",
    )


def compute_inventory_flow(listings: DataFrame, calendar: Calendar) -> DataFrame:
    """Count active listings, inflow and outflow per run, location and property type."""
    is_retained = _is_unchanged_from_previous_run(_MARKET_KEY)
    inventory = (
        calendar.sightings(listings, "listed", *_MARKET_KEY)
        .filter(_IS_LISTED)
        .withColumn("before", _lag_columns(*_MARKET_KEY))
        .groupBy("run_id", "next_run_id", *_MARKET_KEY)
        .agg(F.count("*").alias("live"), F.count_if(is_retained).alias("stayed"))
    )
    # Count a run's whole inventory as outflow in the next run, then subtract the retained listings.
    flows_expr = """stack(2,
        run_id, live, live - stayed, -stayed,
        next_run_id, 0L, 0L, live
    ) AS (run_id, n_live, n_entered, n_left)"""
    return (
        inventory.selectExpr(*_MARKET_KEY, flows_expr)
        .filter("run_id IS NOT NULL")
        .groupBy("run_id", *_MARKET_KEY)
        .agg(*[F.sum(name).alias(name) for name in ("n_live", "n_entered", "n_left")])
    )


def compute_asking_price_index(listings: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute a chained Jevons price index per location and property type.

    Only listings seen in consecutive runs contribute. Price ratios below 0.5 or above 2 are
    treated as parsing errors and excluded.
    """
    match_cols = [*_MARKET_KEY, "payment_period_usd"]
    chain_links = (
        calendar.sightings(listings, "listed", "last_price_usd", *match_cols)
        .filter(f"{_IS_LISTED} AND last_price_usd > 0")
        .withColumn("before", _lag_columns("last_price_usd", *match_cols))
        .filter(_is_unchanged_from_previous_run(match_cols))
        .withColumn("ratio", F.expr("last_price_usd / before.last_price_usd"))
        .filter("ratio BETWEEN 0.5 AND 2")
        .groupBy(*_MARKET_KEY, "run_id")
        .agg(F.count("*").alias("n_matches"), F.avg(F.ln("ratio")).alias("ln_link"))
    )
    market_window = Window.partitionBy(*_MARKET_KEY).orderBy("run_id")
    return chain_links.withColumns(
        {
            "link": F.exp("ln_link"),
            "price_index": 100 * F.exp(F.sum("ln_link").over(market_window)),
        }
    ).drop("ln_link")


def _window_by_code() -> WindowSpec:
    return Window.partitionBy("code").orderBy("run_no")


def _lag_columns(*columns: str) -> Column:
    """Return ``run_no`` and ``columns`` of the code's previous row, from any earlier run."""
    return F.lag(F.struct("run_no", *columns)).over(_window_by_code())


def _lead_columns(*columns: str) -> Column:
    """Return ``run_no`` and ``columns`` of the code's next row, from any later run."""
    return F.lead(F.struct("run_no", *columns)).over(_window_by_code())


def _is_unchanged_from_previous_run(columns: list[str]) -> Column:
    is_unchanged = " AND ".join(f"before.{name} = {name}" for name in columns)
    return F.expr(f"before.run_no = run_no - 1 AND {is_unchanged}")
