"""Tests for each pipeline stage on edge-case rows and for the full pipeline on empty input."""

import pytest

import corpus_pipeline
from tests.llm.support import create_documents_df, generate_words, rows, write_corpus

BENCHMARK_ITEM = generate_words("item", 20)
DOCUMENTS = [
    *[
        (1, None),
        (2, ""),
        (3, generate_words("long", 30_000)),
        (None, generate_words("no id", 40)),
    ],
    *[(id_, generate_words("copied", 60)) for id_ in (4, 4, 5)],
    (6, generate_words("leak", 50) + BENCHMARK_ITEM),
]
RETAINED_IDS_BY_STAGE = {
    "quality": [1, 2, 3, 4, 4, 5, 6],
    "near_duplicates": [1, 2, 3, 4, 6],
    "decontamination": [1, 2, 3, 4, 4, 5],
    "personal_data": [1, 2, 3, 4, 4, 5, 6, None],
    "tokens": [1, 2, 3, 4, 4, 5, 6, None],
}


@pytest.mark.parametrize("name", RETAINED_IDS_BY_STAGE)
def test_stage_retains_expected_rows(spark, tmp_path, name):
    data_dir = write_corpus(
        tmp_path,
        labels=[(None, 0), (3, None), (4, 1), (4, 1)],
        benchmark=[(None, None), (1, ""), *[(2, " ".join(BENCHMARK_ITEM))] * 2],
    )
    docs_df = create_documents_df(spark, DOCUMENTS).selectExpr(
        "*", "map(1, 2) AS `a.b`", "1 AS `c``d`"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert rows((row.doc_id,) for row in result_df.collect()) == rows(
        (id_,) for id_ in RETAINED_IDS_BY_STAGE[name]
    )
    if name == "tokens":
        assert result_df.columns == ["doc_id", "n_tokens", "token_ids"]
    else:
        assert result_df.dtypes == docs_df.dtypes


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert tokens_df.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids"]
    assert tokens_df.collect() == []
