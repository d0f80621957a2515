"""Integration tests for the corpus queries and the five-stage pipeline."""

import inspect
import struct
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from homeledger.llm import queries, statements
from homeledger.llm.tables import load
from homeledger.sources.scratch import materialize
from homeledger.sources.tables import table_path
from tests.llm.support import (
    TABLE_SCHEMAS,
    replace_words,
    generate_words,
    rows,
    write_corpus,
)
from tests.llm.test_bpe import TOKENIZER_DIR
from tests.support.frames import assert_same_rows, read_rows

QUERIES = {
    name: function
    for name, function in vars(queries).items()
    if inspect.getmodule(function) is queries and "data_dir" in function.__annotations__
}
SQL_QUERY_NAMES = [name.lower() for name in vars(statements) if name.isupper()]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(TOKENIZER_DIR / queries.VOCABULARY_FILE))


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, folders, name):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(table_path(folders["sample"], table)).create_view(
                table
            )
        expected = pa.table(connection.sql(getattr(statements, name.upper())))
    assert_same_rows(QUERIES[name](spark, folders["sample"]), expected.to_pylist())


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, write_corpus(tmp_path)).collect() == []


def test_token_digests_match_reference_tokenizer(spark, folders, tokenizer):
    expected = []
    for doc in read_rows(folders["sample"], "documents"):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        packed, decoded = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        digests = [sha256(content).hexdigest() for content in (packed, decoded)]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert rows(queries.token_round_trip(spark, folders["sample"])) == rows(expected)


def test_quality_prediction_accuracy_on_held_out_labels(spark, folders):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(folders["sample"], "labels")
    }
    actual = queries.quality_scores(spark, folders["sample"]).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in actual
    )
    held_out_rows = [row for row in actual if row.held_out and row.doc_id in labels]
    assert sum(
        row.predicted == labels[row.doc_id] for row in held_out_rows
    ) >= 0.95 * len(held_out_rows)


def test_personal_data_reports_pii_counts_and_spans(spark, tmp_path):
    # The email address and card number are synthetic.
    data_dir = write_corpus(
        tmp_path, documents=[(1, "a@b.example paid with card 4111111111111112")]
    )
    digest = sha256(b"email:0:11").hexdigest()
    assert rows(queries.personal_data(spark, data_dir)) == [
        (1, 1, 0, 0, 0, digest, "email:0:11,card:27:43")
    ]


def test_each_pipeline_stage_applies_its_transformation(spark, tmp_path, tokenizer):
    # The spam, benchmark contamination and email address are synthetic.
    benchmark_item = generate_words("item", 20)
    words_by_id = {id_: generate_words(id_, 150) for id_ in range(20)}
    words_by_id |= {id_: ["BUY!!"] * id_ for id_ in range(20, 28)}
    words_by_id |= {
        30: words_by_id[1],
        31: replace_words(words_by_id[2], [70]),
        32: generate_words(32, 80) + replace_words(benchmark_item, [9]),
    }
    texts = {id_: " ".join(words) for id_, words in words_by_id.items()}
    texts[3] += " someone@mail.example"
    data_dir = write_corpus(
        tmp_path,
        documents=[(id_, text, "en", None, len(text)) for id_, text in texts.items()],
        labels=[(id_, int(id_ < 20)) for id_ in range(10, 25)],
        benchmark=[(1, " ".join(benchmark_item))],
    )
    docs_df = load(spark, data_dir, "documents")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            {row.doc_id for row in docs_df.collect()}
            - {row.doc_id for row in result_df.collect()}
        )
        docs_df = result_df
    assert dropped_ids == [set(range(20, 28)), {30, 31}, {32}, set()]

    texts[3] = texts[3].replace("someone@mail.example", "[EMAIL]")
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).select(
        "doc_id", "token_ids"
    )
    assert rows(tokens_df) == rows(
        (id_, tokenizer.encode(texts[id_]).ids) for id_ in range(20)
    )
