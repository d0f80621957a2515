"""Convert between the typed master table and spreadsheet rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from homeledger.functions.cells import has_value, parse_cell, format_cell
from homeledger.operators.grouping import first_per_key
from homeledger.operators.numbering import number_rows
from homeledger.schemas import FIRST_SHEET_ROW, HEADERS, MASTER_COLUMNS, MASTER_TYPES

_NON_STRING_TYPES = {
    name: dtype for name, dtype in MASTER_TYPES.items() if dtype != StringType()
}


def sort_newest_first(master: DataFrame) -> DataFrame:
    """Sort the master table by descending first scrape date and add the sheet's ``row_no``."""
    order_by = [F.desc_nulls_last("first_scrape_date"), F.asc("code")]
    return number_rows(master.select(MASTER_COLUMNS), order_by, FIRST_SHEET_ROW)


def to_sheet_cells(master: DataFrame) -> DataFrame:
    """Format each master column as the string displayed in the sheet."""
    return master.withColumns(
        {name: format_cell(F.col(name), dtype) for name, dtype in MASTER_TYPES.items()}
    )


def import_cells(cells: DataFrame) -> DataFrame:
    """Parse the first row per code. Unparseable cells become null and are listed in ``unreadable``."""
    deduped = first_per_key(cells.filter(_skip_reason().isNull()), ["code"], ["row_no"])
    parsed = deduped.withColumn("cells", F.struct(*_NON_STRING_TYPES)).withColumns(
        {
            name: parse_cell(F.col(name), dtype)
            for name, dtype in _NON_STRING_TYPES.items()
        }
    )
    unparsed_cells = [
        F.expr(
            f"struct('{name}' AS column, if({name} IS NULL, cells.{name}, NULL) AS cell)"
        )
        for name in _NON_STRING_TYPES
    ]
    parse_errors = F.filter(
        F.array(*unparsed_cells), lambda entry: has_value(entry["cell"])
    )
    return parsed.select("row_no", *MASTER_COLUMNS, parse_errors.alias("unreadable"))


def find_import_problems(cells: DataFrame, imported: DataFrame) -> DataFrame:
    """Return an import's skipped rows and unparseable cells, with their row numbers."""
    problem = F.coalesce(_skip_reason(), F.lit("repeated_code")).alias("problem")
    skipped_rows = cells.join(imported.select("row_no"), "row_no", "left_anti").select(
        "row_no", "code", problem, F.to_json(F.struct(*MASTER_COLUMNS)).alias("row")
    )
    parse_errors = imported.selectExpr(
        "row_no", "code", "'unreadable_cell' AS problem", "inline(unreadable)"
    )
    return parse_errors.unionByName(skipped_rows, allowMissingColumns=True)


def _skip_reason() -> Column:
    is_header = (F.col("title") == HEADERS["title"]) & (
        F.col("code") == HEADERS["code"]
    )
    return F.when(F.isnull("code"), "no_code").when(is_header, "header")
