import os
from random import Random

import pytest
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from homeledger.llm import sentence_pieces
from homeledger.llm.piece_model import PieceModel
from homeledger.llm.queries import PIECE_MODEL_FILE
from tests.llm.support import create_documents_df, generate_words, rows, table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two spaces first",
    "ends with a space ",
    "a literal ▁ mark▁▁",
    "<s> and </s> and <unk> and <0x41>",
    "tabs\tand\r\nline ends\n\n\x00",
    "naïve Ωμέγα 漢字 한글 🙂‍↔️ \U0010ffff �",
    *(" " * length + "x" for length in (13, 14, 15, 16, 17, 31, 33, 47)),
    *(char * length for char in "a-=." for length in (3, 7, 255, 256, 257, 1001)),
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(path) -> PieceModel:
    return PieceModel.read(path)


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def assert_same_as_library(spark, model, library, texts, begin=False, end=False):
    docs_df = create_documents_df(spark, enumerate(texts))
    encoded_df = sentence_pieces.encode(
        docs_df, model, add_begin=begin, add_end=end, with_decoded=True
    )
    encoded_by_id = {row.doc_id: row for row in encoded_df.collect()}
    assert len(encoded_by_id) == len(texts)
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=begin, add_eos=end)
        assert encoded_by_id[doc_id][1:] == (len(ids), ids, library.decode(ids)), repr(
            text
        )[:80]


def with_normalizer_flag(path: str, output_dir, field_number: int, value: bool) -> str:
    """Copy the model file with a normalizer flag overridden (protobuf keeps the last value)."""
    output_path = output_dir / "changed.model"
    with open(path, "rb") as original:
        output_path.write_bytes(
            original.read() + bytes([3 << 3 | 2, 2, field_number << 3, value])
        )
    return str(output_path)


def with_pieces(path: str, output_dir, texts: list[str], kind: int) -> str:
    """Copy the model file and append short pieces of the given type."""
    pieces = [
        bytes([1 << 3 | 2, len(raw), *raw, 3 << 3, kind])
        for raw in map(str.encode, texts)
    ]
    output_path = output_dir / "extended.model"
    with open(path, "rb") as original:
        serialized_pieces = b"".join(
            bytes([1 << 3 | 2, len(piece), *piece]) for piece in pieces
        )
        output_path.write_bytes(original.read() + serialized_pieces)
    return str(output_path)


@pytest.mark.parametrize("begin, end", [(False, False), (False, True), (True, True)])
def test_encode_matches_sentencepiece_on_edge_cases(spark, model, library, begin, end):
    assert_same_as_library(spark, model, library, EDGE_CASE_TEXTS, begin, end)


def test_encode_matches_sentencepiece_on_random_texts(spark, model, library):
    rng = Random(1)
    pieces = [library.id_to_piece(id_) for id_ in range(model.size)]
    alphabets = [pieces, pieces[259:900], "ab ", " \n-", "eréй汉🙂 "]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(80)))
        for _ in range(3000)
    ]
    assert_same_as_library(spark, model, library, texts)


def test_encodes_very_long_texts_and_words_without_truncation(spark, model, library):
    rng = Random(2)
    texts = [
        " ".join(generate_words("long", 200_000)),
        " " * 300_001,
        "x" + "a" * 300_000,
        "the" * 50_000,
        "".join(rng.choices(["an", "er", "ing", "th", "e", "s"], k=8_000)),
        "".join(rng.choices("-=", weights=(30, 1), k=20_000)),
    ]
    assert_same_as_library(spark, model, library, texts)


def test_encodes_invalid_utf8_as_replacement_characters(spark, model, library):
    # Synthetic text with deliberately invalid UTF-8 sequences.
    invalid_utf8 = b"ab\xe2\x96 c\xff\xf0\x9f"
    docs_df = table(spark, [(1, invalid_utf8)], "doc_id bigint, text binary")
    encoded_df = sentence_pieces.encode(
        docs_df.selectExpr("doc_id", "string(text) AS text"), model
    )
    assert encoded_df.first().token_ids == library.encode(invalid_utf8)


def test_decode_matches_sentencepiece_on_random_ids(spark, model, library):
    rng = Random(3)
    id_pools = [range(model.size), range(300), [0, 1, 2, 28705, 259, 229, 153, 132]]
    id_sequences = [
        rng.choices(rng.choice(id_pools), k=rng.randrange(12)) for _ in range(3000)
    ]
    tokens_df = table(
        spark, enumerate(id_sequences), "doc_id bigint, token_ids array<int>"
    )
    expected = [
        (doc_id, library.decode(ids)) for doc_id, ids in enumerate(id_sequences)
    ]
    assert rows(sentence_pieces.decode(tokens_df, model)) == rows(expected)


def test_decode_skips_null_ids_and_rejects_out_of_range_ids(spark, model, library):
    schema = "doc_id bigint, token_ids array<int>"
    tokens_df = table(spark, [(1, None), (2, [None, 272, None]), (None, [])], schema)
    expected = [(1, ""), (2, library.decode([272])), (None, "")]
    assert rows(sentence_pieces.decode(tokens_df, model)) == rows(expected)
    with pytest.raises(PythonException, match="must lie between"):
        sentence_pieces.decode(
            table(spark, [(1, [model.size])], schema), model
        ).collect()


def test_encode_handles_duplicate_rows_column_collisions_and_empty_input(spark, model):
    docs_df = create_documents_df(spark, [(1, "the"), (1, "the"), (None, None)])
    encoded_df = sentence_pieces.encode(
        docs_df, model, keep=["doc_id", "token_ids", "count"]
    )
    assert encoded_df.columns == ["doc_id", "count", "n_tokens", "token_ids"]
    assert rows(encoded_df) == rows(
        [(1, "extra", 1, [272])] * 2 + [(None, "extra", 0, [])]
    )
    assert (
        sentence_pieces.encode(
            create_documents_df(spark, []), model, with_decoded=True
        ).count()
        == 0
    )


def test_encode_matches_sentencepiece_without_dummy_prefix(spark, path, tmp_path):
    modified_path = with_normalizer_flag(path, tmp_path, 3, False)
    library = SentencePieceProcessor(model_file=modified_path)
    assert_same_as_library(
        spark, PieceModel.read(modified_path), library, EDGE_CASE_TEXTS
    )


def test_encode_matches_sentencepiece_with_user_defined_pieces(spark, path, tmp_path):
    # Synthetic chat turn markers.
    markers = ["<turn>", "<turn>user", "user<", "▁[tool]", "\n\n", ".*?"]
    markers += ["\U0010fffd", "e\U0010fffdr"]
    modified_path = with_pieces(path, tmp_path, markers, kind=4)
    model = PieceModel.read(modified_path)
    library = SentencePieceProcessor(model_file=modified_path)
    rng = Random(4)
    fragments = [*markers, "[tool]", "<tu", "rn>", "the", "us", "er", *" \ner"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, "a" * 700 + "<turn>" + "a" * 700]
    assert_same_as_library(spark, model, library, texts, end=True)


def test_read_rejects_unsupported_models(path, tmp_path):
    with pytest.raises(ValueError, match="squeezes spaces"):
        PieceModel.read(with_normalizer_flag(path, tmp_path, 4, True))
    with pytest.raises(ValueError, match="unused pieces"):
        PieceModel.read(with_pieces(path, tmp_path, ["thethe"], kind=5))
