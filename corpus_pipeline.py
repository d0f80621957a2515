"""Pipeline that cleans raw documents and tokenizes them for training.

Each stage consumes the output of the previous one. All but the last preserve their input columns,
regardless of column names. Only ``doc_id`` and ``text`` are required, texts are never truncated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.llm import bpe, decontamination, jaccard_join, pii, quality
from homeledger.llm.queries import load_training_labels, load_bpe_vocabulary
from homeledger.llm.tables import load
from homeledger.sources.scratch import materialize

# Columns passed through alongside the token ids, if present in the input.
_METADATA_COLUMNS = ["doc_id", "lang", "source"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents and rows with a null id.

    Null text is ranked as empty text. Duplicate rows and tied documents are kept or dropped
    together. With fewer than two distinct training labels, no document is rejected for quality.
    """
    return quality.drop_low_quality(docs, load_training_labels(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster.

    Identical rows are deduplicated and rows with a null id are dropped. Null and empty texts never
    match another document.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, and rows with a null id.

    Null and empty texts count as uncontaminated. Rows sharing an id are kept or dropped together.
    """
    return decontamination.decontaminate(docs, load(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if it is an int or bigint column.

    All rows are preserved, including duplicates and rows with a null id. Null text stays null.
    """
    redacted_df = pii.redact(docs, pii.train_model(docs))
    if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
        return redacted_df
    return redacted_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids, preserving all rows. Null or empty text yields no tokens."""
    metadata_columns = [name for name in _METADATA_COLUMNS if name in docs.columns]
    return bpe.encode(docs, load_bpe_vocabulary(), metadata_columns)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each to Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
