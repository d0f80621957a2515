"""A lookup join that handles skewed keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.session import get_shuffle_partitions
from homeledger.sources.scratch import materialize, stage

ROWS_PER_TASK = 50_000
# A key outside the 10,000 most frequent holds under 0.01% of the rows, so it is not salted.
_MAX_SKEWED_KEYS = 10_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
    *,
    row_id: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to ``lookup`` with a null-safe inner or left join.

    The lookup is staged to measure its size, unless the caller has already measured its source
    table and passes the result as ``small``. A small lookup is broadcast to avoid shuffling the
    facts. Otherwise each key with more than ``rows_per_task`` fact rows is salted, and only the
    lookup rows for those keys are replicated. The salt is a hash of ``row_id``, the columns that
    distinguish fact rows within a key. If the keys are unique, pass an empty ``row_id`` to skip
    salting.
    """
    if small is None:
        lookup, small = stage(lookup)
    if small:
        return _null_safe_join(facts, F.broadcast(lookup), keys, how)
    if not row_id:
        return _null_safe_join(facts, lookup.hint("merge"), keys, how)

    key_hash = F.xxhash64(*keys).alias("_key_hash")
    max_salts = F.lit(get_shuffle_partitions(facts.sparkSession))
    skewed_keys = materialize(
        facts.groupBy(key_hash)
        .count()
        .filter(F.col("count") > rows_per_task)
        .orderBy(F.desc("count"))
        .limit(_MAX_SKEWED_KEYS)
        .withColumn(
            "_pieces", F.least(F.ceil(F.col("count") / rows_per_task), max_salts)
        )
        .drop("count")
    )

    def add_salt_count(df: DataFrame) -> DataFrame:
        with_counts = df.select("*", key_hash).join(
            F.broadcast(skewed_keys), "_key_hash", "left"
        )
        return with_counts.fillna({"_pieces": 1})

    row_salt = F.pmod(F.xxhash64(*row_id), "_pieces")
    all_salts = F.explode(F.expr("sequence(0, _pieces - 1)"))
    salted = add_salt_count(facts).withColumn("_salt", row_salt).drop("_pieces")
    replicated = add_salt_count(lookup).withColumn("_salt", all_salts).drop("_pieces")
    # Put the hash first so the sort-merge join rarely has to compare long, similar URLs.
    joined = _null_safe_join(
        salted, replicated.hint("merge"), ["_key_hash", "_salt", *keys], how
    )
    return joined.drop("_key_hash", "_salt")


def _null_safe_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return facts.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
