"""Parallel reader for multiline CSV, which Spark would otherwise read with one task per file.

A task can split its file block into lines, but cannot tell whether the block starts inside a quoted
cell. Each block therefore tracks quote parity for both cases. One summary row per block then
determines which case applies and how many rows precede the block. A quote in the middle of a cell
is literal text and does not affect parity.
"""

import re
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from homeledger.schemas import struct
from homeledger.session import get_shuffle_partitions
from homeledger.sources.scratch import materialize
from homeledger.sources.tables import literal_table

_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf',(?:"({_QUOTED_PATTERN})")?+([^,]*+)'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_PATTERN}\z'
)

_BLOCK_KEY = ["file", "block"]
_BLOCK_STARTS_SCHEMA = struct(
    file=StringType(),
    block=LongType(),
    quoted=IntegerType(),
    own=LongType(),
    earlier=LongType(),
)


def read_csv_rows(spark: SparkSession, path: str) -> tuple[list[str], DataFrame | None]:
    """Return the CSV headers and a DataFrame of each data row's 0-based ``number`` and ``cells``.

    Rows are numbered in file name order, and all files must have the same headers. Blank lines
    between rows are skipped. The DataFrame is ``None`` if the input has no header row.
    """
    first = (
        spark.read.text(path, lineSep="\n").filter("value NOT IN ('', '\\r')").first()
    )
    if first is None:
        return [], None
    line_sep = (
        "\r"
        if re.match(r'(?:[^"\r]++|"[^"]*+")*+\r.', first.value, re.DOTALL)
        else "\n"
    )
    lines = materialize(_track_quote_state(spark.read.text(path, lineSep=line_sep)))
    last_lines = lines.groupBy(_BLOCK_KEY).agg(
        F.max_by(F.struct("ends_quoted", "rows_begun"), "place").alias("last")
    )
    starts = literal_table(
        spark, _compute_block_starts(sorted(last_lines.collect())), _BLOCK_STARTS_SCHEMA
    )
    # Safe to broadcast: one row per scan task, no more than Spark already holds for scheduling.
    numbered = lines.join(F.broadcast(starts), _BLOCK_KEY).selectExpr(
        "file",
        "struct(block, place, value) AS line",
        "own + rows_begun[quoted] - 1 AS row_in_file",
        "earlier + row_in_file - 1 AS number",
        "starts_quoted[quoted] + ends_quoted[quoted] > 0 AS in_parts",
    )
    headers = (
        _rows(numbered.filter("row_in_file = 0"), line_sep)
        .select("cells")
        .distinct()
        .take(2)
    )
    if len(headers) > 1:
        raise ValueError(f"The files at {path} have different headers")
    return headers[0].cells, _rows(numbered.filter("row_in_file > 0"), line_sep)


def _track_quote_state(text_df: DataFrame) -> DataFrame:
    """Compute each line's quote state for a block starting unquoted (index 0) or quoted (index 1).

    A line preserves the state, toggles it, or resets it to a fixed value. The state after a line
    is therefore the last reset value (or the block's initial state) plus later toggles, modulo 2.
    """
    metadata = text_df.metadataColumn("_metadata")
    lines = text_df.select(
        metadata.file_path.alias("file"),
        metadata.file_block_start.alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
        _has_unclosed_quote(F.col("value")).alias("opens"),
        _has_unclosed_quote(F.concat(F.lit('"'), "value")).alias("stays_open"),
    )
    window = Window.partitionBy(_BLOCK_KEY).orderBy("place")
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_reset = F.last(
        F.expr("if(opens = stays_open, opens + flips, NULL)"), True
    ).over(running)
    ends = "array(int((coalesce(settled, 0) + flips) % 2), int((coalesce(settled, 1) + flips) % 2))"
    begins = [
        f"starts_quoted[{state}] = 0 AND value NOT IN ('', '\\r')" for state in (0, 1)
    ]
    return (
        lines.repartition(get_shuffle_partitions(text_df.sparkSession), *_BLOCK_KEY)
        .withColumn("flips", F.count_if(F.expr("opens > stays_open")).over(running))
        .withColumn("settled", last_reset)
        .withColumn("ends_quoted", F.expr(ends))
        .withColumn(
            "starts_quoted",
            F.coalesce(F.lag("ends_quoted").over(window), F.lit([0, 1])),
        )
        .withColumn(
            "rows_begun",
            F.array(*[F.count_if(F.expr(b)).over(running) for b in begins]),
        )
        .select(
            *_BLOCK_KEY, "place", "value", "starts_quoted", "ends_quoted", "rows_begun"
        )
    )


def _has_unclosed_quote(line: Column) -> Column:
    return line.rlike(_UNCLOSED_QUOTE_PATTERN).cast("int")


def _compute_block_starts(last_lines: list[Row]) -> list[tuple]:
    """Return each block's initial quote state, its row offset in the file and the file's offset."""
    starts, file_offset = [], 0
    for file, blocks in groupby(last_lines, lambda block: block.file):
        quoted = row_offset = 0
        for _, block, last in blocks:
            starts.append((file, block, quoted, row_offset, file_offset))
            quoted, row_offset = (
                last.ends_quoted[quoted],
                row_offset + last.rows_begun[quoted],
            )
        if quoted:
            raise ValueError(f"{file} ends inside a quoted cell")
        file_offset += max(row_offset - 1, 0)
    return starts


def _rows(lines: DataFrame, line_sep: str) -> DataFrame:
    """Assemble lines into rows and split them into cells. Only multiline rows are shuffled."""
    single_line = lines.filter("NOT in_parts AND line.value NOT IN ('', '\\r')")
    ordered = F.sort_array(F.collect_list("line"))["value"]
    joined = (
        lines.filter("in_parts")
        .groupBy("file", "number")
        .agg(F.array_join(ordered, line_sep))
    )
    rows = single_line.selectExpr("file", "number", "line.value AS row").union(joined)
    text = F.concat(F.lit(","), F.rtrim("row", F.lit("\r")))
    quoted, bare = (
        F.regexp_extract_all(text, F.lit(_CELL_PATTERN), group) for group in (1, 2)
    )
    return rows.select(
        "number", F.zip_with(quoted, bare, _unescape_cell).alias("cells")
    )


def _unescape_cell(quoted: Column, bare: Column) -> Column:
    return F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), bare)
