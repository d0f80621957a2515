"""Read and write the master as a spreadsheet: CSV files with the published headers."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.schemas import FIRST_SHEET_ROW, HEADERS, TABLE_SCHEMAS
from homeledger.sources.csv_rows import read_csv_rows
from homeledger.sources.files import Location
from homeledger.sources.scratch import materialize
from homeledger.sources.tables import literal_table, read_table
from homeledger.sources.versioned import Version, VersionedTable

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class SheetTable(VersionedTable):
    """The published sheet. Each version is a folder of CSV part files ordered by name."""

    def _write(self, df: DataFrame, folder: str) -> None:
        df.select(*HEADERS).toDF(*HEADERS.values()).write.csv(folder, **_WRITE_OPTIONS)

    def _read(self, version: Version) -> DataFrame:
        return read_csv_sheet(self.spark, version.folder)


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered rows from a published sheet, CSV files or a ``.parquet`` table of cells."""
    if path.rstrip("/").endswith(".parquet"):
        _require_columns(
            spark.read.parquet(path).columns, TABLE_SCHEMAS["sheet_rows"].names, path
        )
        return read_table(spark, "sheet_rows", path)
    published = find_published_sheet(spark, path)
    return published.read() if published else read_csv_sheet(spark, path)


def find_published_sheet(spark: SparkSession, path: str) -> SheetTable | None:
    """Return the sheet published at ``path``, or ``None`` if there is none."""
    sheet = SheetTable(spark, path)
    return sheet if not Location(spark, path).is_file() and sheet.current() else None


def read_csv_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV sheet, matching columns by header in any order and adding sheet row numbers.

    Blank or missing cells become empty strings, quoted or not, and line breaks within cells are
    preserved. Large files are read in parallel.
    """
    headers, rows = read_csv_rows(spark, path)
    if rows is None:
        return literal_table(spark, [], TABLE_SCHEMAS["sheet_rows"])
    _require_columns(headers, list(HEADERS.values()), path)
    cell_exprs = [
        f"coalesce(get(cells, {headers.index(header)}), '') AS {name}"
        for name, header in HEADERS.items()
    ]
    return materialize(
        rows.selectExpr(f"number + {FIRST_SHEET_ROW} AS row_no", *cell_exprs)
    )


def _require_columns(columns: list[str], required: list[str], path: str) -> None:
    missing = [name for name in required if name not in columns]
    if missing:
        raise ValueError(f"The sheet at {path} lacks the columns {', '.join(missing)}")
