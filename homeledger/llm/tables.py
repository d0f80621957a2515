"""Load corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.sources.tables import table_path

# Required columns for each table. Any additional columns are also loaded.
REQUIRED_COLUMNS = {
    "documents": ["doc_id", "text"],
    "benchmark": ["item_id", "text"],
    "labels": ["doc_id", "quality"],
    "embeddings": ["vec_id", "embedding", "label"],
    "pages": ["page_id", "url", "html"],
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    if missing := [
        column for column in REQUIRED_COLUMNS[name] if column not in df.columns
    ]:
        raise ValueError(f"The table {name} lacks the columns {', '.join(missing)}")
    return df
