"""Helpers for building small synthetic test corpora."""

from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homeledger.sources.tables import literal_table, table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id node root size seed at tokens chunk shard variant spans score grade sha1 payload
              original host rule verdict count token_ids fingerprint ids _0 _word _salt
              n_chars""".split()


def generate_words(seed: object, length: int) -> list[str]:
    """Generate random words, deterministic for a given seed."""
    rng, letters = Random(str(seed)), "aeioubdklmnrst"
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(length)]


def replace_words(
    words: list[str], positions: Iterable[int], replacement: str = "edit"
) -> list[str]:
    positions = set(positions)
    return [replacement if i in positions else word for i, word in enumerate(words)]


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame with extra columns to expose column name collisions in operators."""
    df = literal_table(spark, rows, StructType.fromDDL(schema_ddl))
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, where text may be a list of words."""
    documents = [
        (id_, " ".join(text) if isinstance(text, list) else text) for id_, text in rows
    ]
    return table(spark, documents, "doc_id bigint, text string")


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema_ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    collected = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, collected), key=repr)


def compute_connected_components(ids: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node ID to (smallest ID in its connected component, node degree)."""
    neighbours, roots = defaultdict(set), {}
    for a, b, *_ in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return {node: (root, len(neighbours[node])) for node, root in roots.items()}
