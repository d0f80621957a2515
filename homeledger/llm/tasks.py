"""Helpers for processing DataFrame rows in Python in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homeledger.session import get_shuffle_partitions

# Intermediate NumPy arrays use roughly 30 times as much memory as the input text.
SLICE_BYTES = 1 << 20
_ROWS_PER_BATCH = 5_000
_SAMPLE_HASH_RANGE = 1 << 52


def quoted(name: str) -> str:
    """Quote a column name so that ``select`` accepts it even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def map_column(
    frame: DataFrame,
    column: str,
    compute: Callable[[pa.Array], Sequence],
    added_ddl: str,
    keep_columns: Sequence[str],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``keep_columns`` followed by the row-wise output of ``compute``, with schema ``added_ddl``.

    ``compute`` receives ``column`` in slices of about ``slice_size`` bytes or list elements; values
    are never split. An added column replaces a kept column of the same name.
    """
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_columns = [
        name for name in keep_columns if name.lower() not in added_schema.names
    ]
    source = frame.select(*map(quoted, [*passthrough_columns, column]))
    source = source.toDF(
        *[f"_{index}" for index in range(len(passthrough_columns) + 1)]
    )
    schema = StructType(source.schema.fields[:-1] + added_schema.fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in _iter_slice_bounds(batch.columns[-1], slice_size):
                *passthrough_arrays, values = batch[start:stop].columns
                yield pa.record_batch(
                    [*passthrough_arrays, *compute(values)], schema.names
                )

    return source.mapInArrow(process_batches, schema).toDF(
        *passthrough_columns, *added_schema.names
    )


def map_groups(
    frame: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``compute`` per integer key, like ``applyInArrow`` but without a round trip per small group."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return coalesce_batches(
            map(compute, _iter_groups(batches, key)), _ROWS_PER_BATCH
        )

    partitioned = frame.repartition(get_shuffle_partitions(frame.sparkSession), key)
    return partitioned.sortWithinPartitions(key).mapInArrow(process_batches, schema)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each has at least ``min_rows`` rows. The last may be smaller."""
    buffer, n_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def bounded_sample(frame: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows for model fitting, selected and ordered by a hash of ``key``."""
    sample_hash = F.pmod(F.xxhash64(key), F.lit(_SAMPLE_HASH_RANGE))
    # Without this pre-filter, every task would send ``max_rows`` rows to the global limit.
    fraction = min((2 * max_rows + 50) / max(frame.count(), 1), 1)
    return (
        frame.filter(sample_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def _iter_slice_bounds(values: pa.Array, slice_size: int) -> Iterator[tuple[int, int]]:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // slice_size
    )
    return pairwise([*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)])


def _iter_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffer, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        for start, stop in pairwise(
            [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        ):
            if buffer and keys[start] != current_key:
                yield pa.concat_batches(buffer) if buffer[1:] else buffer[0]
                buffer = []
            buffer.append(batch[start:stop])
            current_key = keys[start]
    if buffer:
        yield pa.concat_batches(buffer)
