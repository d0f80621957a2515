"""Per-task Arrow batch transforms. Pickled by value, so it imports nothing from this package."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa

# Approximate per-task buffer limits for copied rows and extracted text, on top of the input batch.
_PIECE_BYTES = 500_000
_BATCH_CHARACTERS = 500_000


def deduplicate_captures(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by ``keys``, keeping the row with the lowest ``capture_id``.

    Rows are yielded in small chunks to avoid copying an entire batch of pages at once.
    """
    for batch in batches:
        row_indices = _get_first_row_indices(batch, keys)
        chunk_size = max(1, len(batch) * _PIECE_BYTES // max(1, batch.nbytes))
        for start in range(0, len(row_indices), chunk_size):
            yield batch.take(row_indices[start : start + chunk_size])


def _get_first_row_indices(batch: pa.RecordBatch, keys: list[str]) -> pa.Array:
    key_table = pa.table(batch.select(list({*keys, "capture_id"})))
    key_table = key_table.append_column("row", pa.array(range(len(batch)), pa.int32()))
    groups = key_table.sort_by("capture_id").group_by(keys, use_threads=False)
    return groups.aggregate([("row", "first")])["row_first"].combine_chunks()


def replace_html_with_text(
    batches: Iterator[pa.RecordBatch],
    reader: Callable[..., dict],
    texts: pa.StructType,
    arguments: Sequence[str] = (),
) -> Iterator[pa.RecordBatch]:
    """Replace the ``html`` column with the fields of the ``texts`` schema, extracted by ``reader``.

    ``reader`` is called with each row's HTML, followed by its values in the ``arguments`` columns.
    """
    for batch in batches:
        passthrough = batch.drop_columns("html")
        column_names = passthrough.schema.names + [field.name for field in texts]
        arg_columns = [passthrough[name].to_pylist() for name in arguments]
        rows = zip(batch["html"].cast(pa.large_binary()), *arg_columns)
        buffer, buffered_chars = [], 0
        for end, (html, *reader_args) in enumerate(rows, 1):
            # A truncated page may end in the middle of a multibyte character.
            buffer.append(reader(html.as_py().decode(errors="replace"), *reader_args))
            buffered_chars += _count_characters(buffer[-1])
            if buffered_chars >= _BATCH_CHARACTERS or end == len(batch):
                columns = (
                    passthrough[end - len(buffer) : end].columns
                    + pa.array(buffer, texts).flatten()
                )
                yield pa.record_batch(columns, column_names)
                buffer, buffered_chars = [], 0


def _count_characters(texts: dict | list) -> int:
    size = len(texts)
    for value in texts.values() if isinstance(texts, dict) else texts:
        if isinstance(value, str):
            size += len(value)
        elif isinstance(value, (dict, list)):
            size += _count_characters(value)
    return size
