"""Tests for Python worker memory usage during page processing, using synthetic pages."""

import tracemalloc

import pyarrow as pa

from homeledger.functions.batches import deduplicate_captures, replace_html_with_text
from homeledger.functions.markup import detail_texts


def test_deduplicates_across_batch_without_full_copy():
    ids = range(10_000, 0, -1)
    html = [f"<p>{capture_id:02000}" for capture_id in ids]
    batch = pa.record_batch(
        {"capture_id": ids, "url": [n % 9_000 for n in ids], "html": html}
    )
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    deduplicated_rows = []
    for output_batch in deduplicate_captures(iter([batch[:0], batch]), ["url"]):
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        deduplicated_rows += [
            (row["capture_id"], row["html"]) for row in output_batch.to_pylist()
        ]
    assert sorted(deduplicated_rows) == sorted(zip(ids, html))[:9_000]
    assert peak_bytes < batch.nbytes / 10


def test_memory_stays_bounded_with_many_unique_tags():
    tracemalloc.start()
    try:
        for page_no in range(500):
            photos = "".join(
                f'<img src="/photo/{page_no}-{photo_no}.jpg">'
                for photo_no in range(100)
            )
            assert (
                detail_texts(f'{photos}<b class="code">V{page_no}</b>')["code"]
                == f"V{page_no}"
            )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8_000_000


def test_text_much_larger_than_source_html_is_emitted_in_small_batches():
    html = '<div class="colswidth20">' * 50 + "x" * 1_000
    batch = pa.record_batch({"capture_id": range(200), "html": [html] * 200})
    text_schema = pa.struct([("facts", pa.list_(pa.string()))])
    output_batches = list(
        replace_html_with_text(iter([batch]), detail_texts, text_schema)
    )
    expected = [
        {"capture_id": capture_id, "facts": ["x" * 1_000] * 50}
        for capture_id in range(200)
    ]
    assert pa.Table.from_batches(output_batches).to_pylist() == expected
    assert max(output_batch.nbytes for output_batch in output_batches) < 1_000_000
