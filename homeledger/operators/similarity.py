"""Exact set-similarity join that avoids an all-pairs comparison within each block.

Implements prefix filtering from Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008): with words sorted by ascending frequency, two similar sets must share a word in
their prefixes, so only rare words generate candidate pairs. If that word is still frequent, the
sets must also share a second one, as in Wang et al., "Can We Beat the Prefix Filtering?" (2012).
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.operators.graphs import find_connected_components
from homeledger.operators.joins import lookup_join
from homeledger.session import get_shuffle_partitions
from homeledger.sources.scratch import StagedTable, stage

# These joins fan out, so skewed keys are split at a much lower row count than in a plain lookup.
_ROWS_PER_TASK = 200
# Words that occur in more than this many sets of a block get two-word signatures.
_FREQUENT_WORD_THRESHOLD = 30
# Larger sets would generate too many word pairs, so they are indexed by single words.
_MAX_PAIRED_SET_SIZE = 20
_SIGNATURE_KEY = ["block", "first", "second"]


def find_similar_pairs(
    df: DataFrame, block_cols: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return ``(id_a, id_b, similarity)`` for same-block pairs that meet the Jaccard threshold.

    ``df`` must have ``id``, non-null ``block_cols`` and an array of distinct ``words``. Identical
    word sets are deduplicated for the comparison and expanded back into item pairs at the end.
    """
    (members, is_small), word_sets = _dedupe_word_sets(df, block_cols)
    exact_matches = word_sets.filter("copies > 1").selectExpr(
        "set_id", "set_id AS other_set", "1D AS similarity"
    )
    matches = _find_similar_sets(word_sets, threshold).unionByName(exact_matches)

    left_df = _fan_out_join(members.select("id", "set_id"), "id", matches, ["set_id"])
    right_df = members.selectExpr("set_id AS other_set", "id AS other_id")
    return (
        _fan_out_join(left_df, "id", right_df, ["other_set"], is_small)
        .filter("set_id <> other_set OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS id_a",
            "greatest(id, other_id) AS id_b",
            "similarity",
        )
    )


def find_similar_groups(
    df: DataFrame, block_cols: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return ``(id, group_id, group_size)`` for the connected components of ``find_similar_pairs``.

    ``group_id`` is the smallest id in the group. Exact duplicates are never expanded into pairs,
    so the cost stays linear in the number of duplicates.
    """
    (members, _), word_sets = _dedupe_word_sets(df, block_cols)
    edges = _find_similar_sets(word_sets, threshold).selectExpr(
        "set_id AS a", "other_set AS b"
    )
    components, is_small = find_connected_components(edges)
    item_roots = lookup_join(
        members.selectExpr("id", "set_id AS node"),
        components,
        ["node"],
        "left",
        is_small,
        row_id=["id"],
    ).selectExpr("id", "coalesce(root, node) AS root")
    groups = item_roots.groupBy("root").agg(
        F.min("id").alias("group_id"), F.count("*").alias("n")
    )
    grouped_items = lookup_join(
        item_roots, groups.filter("n > 1"), ["root"], row_id=["id"]
    )
    return grouped_items.selectExpr("id", "group_id", "n AS group_size")


def _dedupe_word_sets(
    df: DataFrame, block_cols: Sequence[str]
) -> tuple[StagedTable, DataFrame]:
    """Return the items with their ``set_id``, and the distinct sets with a ``copies`` count."""
    members = stage(
        df.filter("size(words) > 0")
        .select(
            "id",
            _hash_columns(*block_cols).alias("block"),
            F.sort_array("words").alias("words"),
        )
        .withColumn("set_id", _hash_columns("block", "words"))
    )
    word_sets = members.frame.groupBy("set_id", "block", "words").agg(
        F.count("*").alias("copies")
    )
    return members, word_sets


def _find_similar_sets(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each pair of distinct, similar sets once; ``set_id`` is the one with more copies."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    signatures, is_small = stage(
        _build_prefix_signatures(_rank_words(word_sets), threshold)
    )
    inverted_index = signatures.filter("indexed").selectExpr(*_SIGNATURE_KEY, "a AS b")
    scaled_min_overlap = f"(a.length + b.length) * {numerator}"
    shares_earlier_word = (
        "arrays_overlap(slice(a.words, 1, a.skipped), slice(b.words, 1, b.skipped))"
    )
    return (
        _fan_out_join(signatures, "a.set_id", inverted_index, _SIGNATURE_KEY, is_small)
        .filter("a.length > b.length OR a.length = b.length AND a.set_id > b.set_id")
        .filter(
            f"least(a.most, b.most) * {numerator + denominator} >= {scaled_min_overlap} AND NOT {shares_earlier_word}"
        )
        .withColumn("common", F.array_intersect("a.words", "b.words"))
        .filter(f"size(common) * {numerator + denominator} >= {scaled_min_overlap}")
        .filter("second IS NULL OR second = get(common, 1)")
        .selectExpr(
            "if(a.copies >= b.copies, a.set_id, b.set_id) AS set_id",
            "if(a.copies >= b.copies, b.set_id, a.set_id) AS other_set",
            "size(common) / (a.length + b.length - size(common)) AS similarity",
        )
    )


def _rank_words(word_sets: DataFrame) -> DataFrame:
    """Return each set's ``length`` and the words it shares within its block, rarest first."""
    tokens = word_sets.selectExpr(
        "*", "size(words) AS length", "explode(words) AS word"
    ).drop("words")
    # Counting by hash is safe because a collision only overestimates a word's frequency.
    tokens = tokens.withColumn("token", F.xxhash64("block", "word"))
    shared_tokens = tokens.groupBy("token").count().filter("count > 1")
    return (
        lookup_join(tokens, shared_tokens, ["token"], row_id=["set_id"])
        .groupBy("set_id", "block", "copies", "length")
        .agg(F.sort_array(F.collect_list(F.struct("count", "word"))).alias("ranked"))
        .withColumn("words", F.col("ranked.word"))
    )


def _build_prefix_signatures(ranked_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build signatures from the first one or two words that a set could share with a similar set.

    ``most`` is the upper bound on the overlap for that signature. A signature is ``indexed`` if it
    can also match a set of equal or greater length, which requires a larger overlap.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    is_frequent = f"first.count > {_FREQUENT_WORD_THRESHOLD}"
    probes_by_pairs = f"{is_frequent} AND length * {numerator} <= {_MAX_PAIRED_SET_SIZE * denominator}"
    needs_two_words = f"2 * length * {numerator} > {numerator + denominator}"
    indexed_by_pairs = (
        f"{is_frequent} AND length <= {_MAX_PAIRED_SET_SIZE} AND {needs_two_words}"
    )
    second_words = (
        f"array(NULL) || slice(words, skipped + 2, if({probes_by_pairs}, length, 0))"
    )
    return (
        ranked_sets.selectExpr("*", "posexplode(ranked) AS (skipped, first)")
        .filter(f"(size(words) - skipped) * {denominator} >= length * {numerator}")
        .selectExpr("*", f"posexplode({second_words}) AS (step, second)")
        .withColumn("most", F.expr("size(words) - skipped - greatest(step - 1, 0)"))
        .filter(f"most * {denominator} >= length * {numerator}")
        .selectExpr(
            "block",
            "first.word AS first",
            "second",
            f"""most * {numerator + denominator} >= 2 * length * {numerator}
                AND (step > 0) = ({indexed_by_pairs}) AS indexed""",
            "struct(length, set_id, copies, skipped, most, words) AS a",
        )
    )


def _fan_out_join(
    left_df: DataFrame,
    id_col: str,
    right_df: DataFrame,
    join_keys: list[str],
    is_small: bool | None = None,
) -> DataFrame:
    """Repartition before a high fan-out join so that even a small input is spread across tasks."""
    repartitioned = left_df.repartition(
        get_shuffle_partitions(left_df.sparkSession), id_col
    )
    return lookup_join(
        repartitioned,
        right_df,
        join_keys,
        small=is_small,
        row_id=[id_col],
        rows_per_task=_ROWS_PER_TASK,
    )


def _hash_columns(*columns: str) -> Column:
    """Return a 128-bit hash of the values in ``columns``."""
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)), 1, 16)
