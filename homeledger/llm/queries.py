"""Run each corpus operator with production settings, given a Spark session and a data directory.

Texts, token ids and spans are reported as digests, so that two runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homeledger.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    jaccard_join,
    licenses,
    pii,
    quality,
    sentence_pieces,
    substring_dedup,
    url_filter,
    web_archives,
)
from homeledger.llm.piece_model import PieceModel
from homeledger.llm.tables import load
from homeledger.sources.scratch import create_scratch_folder
from homeledger.sources.tables import literal_table

VOCABULARY_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def is_held_out() -> Column:
    """Return a predicate selecting the 25% of documents whose labels are held out for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "labels").filter(~is_held_out())


def load_bpe_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production BPE vocabulary, by default from ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary(os.path.join(directory, VOCABULARY_FILE))


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the production SentencePiece model, by default from ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return PieceModel.read(os.path.join(directory, PIECE_MODEL_FILE))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with a 13-word overlap with a benchmark item, within a two-word tolerance."""
    docs, benchmark = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.compute_contamination(docs, benchmark)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = load(spark, data_dir, "documents")
    return bpe.encode(
        docs, load_bpe_vocabulary(), packed=True, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count at 0.8 Jaccard similarity on word 5-grams."""
    return jaccard_join.cluster_near_duplicates(load(spark, data_dir, "documents"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and return each page's record metadata."""
    archive_dir = create_scratch_folder(spark, "archives")
    archives = web_archives.write_archives(load(spark, data_dir, "pages"), archive_dir)
    records = web_archives.read_records(web_archives.read_index(archives))
    return web_archives.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = load(spark, data_dir, "documents")
    return quality.score_documents(docs, load_training_labels(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.expr("int(accepted) AS predicted"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and component within its label at 0.98 cosine similarity."""
    return embedding_dedup.cluster_embeddings(
        load(spark, data_dir, "embeddings"), threshold=0.98
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate substrings of 35+ words, and hash the rest."""
    deduplicated_df = substring_dedup.remove_duplicate_substrings(
        load(spark, data_dir, "documents"), window=35
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[ \t-\r](?:[ \t-\r]++|(?<! ))", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of rule-based PII per document, plus all rule and model spans."""

    def serialize_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = load(spark, data_dir, "documents")
    spans_df = pii.detect_pii(docs, pii.train_model(docs))
    return spans_df.selectExpr(
        "*", "filter(spans, s -> s.by_rule) AS ruled"
    ).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(ruled, s -> s.kind = '{k}'))) AS n_{k}"
            for k in pii.RULE_KINDS
        ],
        f"sha2({serialize_spans_sql('ruled')}, 256) AS base_sha256",
        f"{serialize_spans_sql('spans')} AS spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` block each page's URL or any of its aliases."""
    pages = load(spark, data_dir, "pages")
    rules = literal_table(spark, URL_RULES, StructType.fromDDL(url_filter.RULES_SCHEMA))
    return url_filter.classify_urls(pages, rules, url_filter.extract_aliases(pages))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences and the permissions they grant."""
    return licenses.scan_licenses(load(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = load(spark, data_dir, "documents")
    return sentence_pieces.encode(
        docs, load_piece_model(), add_end=True, with_decoded=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
