"""Jobs that import the master from a spreadsheet and export it to one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.sheet import (
    to_sheet_cells,
    import_cells,
    find_import_problems,
    sort_newest_first,
)
from homeledger.schemas import MASTER_COLUMNS
from homeledger.sources.master import read_master
from homeledger.sources.scratch import materialize
from homeledger.sources.sheets import SheetTable, read_sheet
from homeledger.sources.store import Store


def import_sheet(spark: SparkSession, sheet_path: str, store_path: str) -> DataFrame:
    """Publish a sheet as the typed master, and quarantine the rejected rows and cells.

    The result also includes each code's row number and its count of unparseable cells.
    """
    cells = read_sheet(spark, sheet_path)
    imported = materialize(import_cells(cells))
    store = Store(spark, store_path)
    store.whole("sheet_quarantine").publish(find_import_problems(cells, imported))
    store.master.publish(imported.select(MASTER_COLUMNS))
    return imported.select(
        "row_no", *MASTER_COLUMNS, F.size("unreadable").alias("bad_cells")
    )


def export_sheet(spark: SparkSession, master_path: str, sheet_path: str) -> DataFrame:
    """Publish a master as a CSV sheet, with the newest listings first and no empty cells."""
    rows = to_sheet_cells(sort_newest_first(read_master(spark, master_path)))
    SheetTable(spark, sheet_path).publish(rows)
    return rows
