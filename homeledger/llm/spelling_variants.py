"""Map rare spelling variants to frequent spellings using a reduced-alphabet similarity join.

Letters are hashed to a few symbols, which makes it feasible to enumerate all of a word's neighbors
at edit distance 1 in any script. The neighbors are joined to the reduced vocabulary, and each match
is verified against the original strings. See Boytsov, "Indexing Methods for Approximate Dictionary
Searching" (2011).

In a large vocabulary, thousands of words collide after reduction. The join key therefore includes
``frame``, a hash of the original prefix and suffix around the edited segment (``stretch``).
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.operators.bloom import BloomFilter
from homeledger.operators.graphs import find_path_ends
from homeledger.operators.joins import lookup_join
from homeledger.sources.scratch import materialize, stage

LATIN_LETTERS = r"[A-Za-z\xC0-\xFF]"
REDUCED_ALPHABET_SIZE = 4
BUCKET_SIZE = 64


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``.

    Only A to Z are lowercased. Texts are never truncated. Null and empty texts yield no words,
    duplicate rows yield duplicate words, and other columns are ignored.
    """
    matches = F.regexp_extract_all("text", F.lit(f"{letters}{{{min_length},}}"), 0)
    words = docs.select("doc_id", F.explode(matches).alias("word"))
    lowercased = F.translate("word", ascii_uppercase, ascii_lowercase)
    # translate is slow, and most words have no uppercase letters, so only call it when needed.
    word = F.when(F.col("word").rlike("[A-Z]"), lowercased).otherwise(F.col("word"))
    return words.withColumn("word", word)


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Return the row count ``n`` of each ``word`` that meets ``min_length`` and ``min_count``."""
    word_counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return word_counts.filter(
        (F.col("n") >= min_count) & (F.length("word") >= min_length)
    )


def group_variants(
    vocabulary: DataFrame,
    ratio: int = 10,
    symbols: int = REDUCED_ALPHABET_SIZE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Compute ``form``, ``root``, ``n_near`` and ``form_n`` for each ``word`` with count ``n``.

    Words are neighbors if they differ by one inserted, deleted or substituted code point. ``form``
    is the most frequent neighbor (the lexicographically smallest on a tie) if it is at least
    ``ratio`` times as frequent as the word, otherwise null. ``root`` is the end of the ``form``
    chain, or the word itself if it has no form.

    Words may have any length, and counts for duplicate words are summed. Null and empty words, rows
    without a positive count and other columns are ignored. Empty input produces empty output.
    ``symbols`` and ``bucket_size`` only affect performance.
    """
    if ratio < 2:
        raise ValueError(
            "The ratio must be at least 2, or forms could lead in a circle"
        )
    grouped = vocabulary.filter("word <> '' AND n > 0").groupBy("word")
    words = materialize(grouped.agg(F.sum("n").alias("n")))
    candidate = F.expr(
        f"if(near_n DIV {ratio} >= n, struct(-near_n AS fewer, near), NULL)"
    )
    word_forms = materialize(
        find_near_words(words, symbols, bucket_size)
        .unionByName(words, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(F.count("near").alias("n_near"), F.min(candidate).alias("best"))
        .selectExpr("word", "best.near AS form", "n", "n_near", "-best.fewer AS form_n")
    )
    roots = find_path_ends(
        word_forms.filter("form IS NOT NULL").selectExpr("word AS node", "form AS next")
    )
    return word_forms.join(
        roots.selectExpr("node AS word", "end"), "word", "left"
    ).selectExpr("word", "form", "coalesce(end, word) AS root", "n", "n_near", "form_n")


def find_near_words(
    words: DataFrame,
    symbols: int = REDUCED_ALPHABET_SIZE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return one row per word and neighbor (``near``, with count ``near_n``) at edit distance 1.

    ``words`` must be materialized and contain distinct words with counts ``n``.

    Words are bucketed by frame and reduced segment. Buckets with more than ``bucket_size`` words
    are split further by the edit position (``place``) and the unedited letters. This limits the
    join fan-out per probe to ``bucket_size`` or the original alphabet size, whichever is larger.
    """
    segments = materialize(
        _reduce_alphabet(_filter_shared_frames(_split_word_segments(words)), symbols)
    )
    bucketed = segments.filter("change = 0").withColumn(
        "bucket", F.xxhash64("frame", "reduced")
    )
    bucket_flags = bucketed.groupBy("bucket").agg(
        (F.count("*") > bucket_size).alias("crowded")
    )
    skewed_buckets, is_small = stage(bucket_flags.filter("crowded"))

    def add_join_key(
        df: DataFrame, position_range: str, gap_pos: str, removed_pos: str
    ) -> DataFrame:
        remainder = f"if({removed_pos} = 0, stretch, overlay(stretch, '', place, 1))"
        return (
            lookup_join(
                df, skewed_buckets, ["bucket"], "left", is_small, row_id=["word"]
            )
            .withColumn(
                "place",
                F.expr(f"explode(if(crowded, sequence({position_range}), array(0)))"),
            )
            .withColumn(
                "key",
                F.expr(
                    f"if(crowded, xxhash64(bucket, {gap_pos}, {remainder}), bucket)"
                ),
            )
        )

    index = add_join_key(bucketed, "0, width", "place", "place")
    neighbors = BloomFilter(bucketed.select("bucket")).passed(
        _generate_neighbor_buckets(segments, symbols)
    )
    probes = add_join_key(
        neighbors, "1, places", "if(change < 0, 0, place)", "if(change > 0, 0, place)"
    )
    probes = materialize(probes.select("key", "word", "n", "start", "width", "place"))
    entries = index.selectExpr("key", "word AS near", "n AS near_n")
    return _verify_matches(lookup_join(probes, entries, ["key"], row_id=["word"]))


def _split_word_segments(words: DataFrame) -> DataFrame:
    """Split each word into segments once per length ``change``, based on its length after the edit.

    A segment is about half of a typical word. Its ``width`` grows with the square root of the word
    length, which keeps the cost for very long words well below quadratic.
    """
    return (
        words.selectExpr("word", "n", "explode(array(-1, 0, 1)) AS change")
        .selectExpr("*", "length(word) + change AS size")
        .filter("size > 0")
        .selectExpr("*", "int(ceil(sqrt(2 * size))) AS step")
        .selectExpr("*", "explode(sequence(0, size - 1, step)) AS start")
        .selectExpr(
            "word", "n", "change", "start", "least(step, size - start) AS width"
        )
        .selectExpr(
            "*",
            "substr(word, start + 1, width - change) AS stretch",
            "xxhash64(left(word, start), width, substr(word, start + width - change + 1)) AS frame",
        )
    )


def _filter_shared_frames(segments: DataFrame) -> DataFrame:
    """Drop most segments whose frame no other word shares, since they cannot match."""
    frames = segments.groupBy("frame").agg(
        F.expr("count(*) > 1 AND any(change = 0) AS shared")
    )
    return BloomFilter(frames.filter("shared").select("frame")).passed(segments)


def _reduce_alphabet(segments: DataFrame, symbols: int) -> DataFrame:
    letters = "regexp_extract_all(stretch, '(?s).', 0)"
    hashed = f"transform({letters}, letter -> char(48 + pmod(hash(letter), {symbols})))"
    return segments.withColumn("reduced", F.expr(f"array_join({hashed}, '')"))


def _generate_neighbor_buckets(segments: DataFrame, symbols: int) -> DataFrame:
    """Generate the ``bucket`` of each distinct reduced word one insertion, deletion or substitution away.

    The reduced word itself is included, because different letters can hash to the same symbol.
    """
    alphabet = F.array(*[F.lit(chr(48 + symbol)) for symbol in range(symbols)])
    replacements = F.when(F.col("change") < 0, F.array(F.lit(""))).otherwise(alphabet)
    return (
        segments.withColumn("places", F.expr("greatest(width, width - change)"))
        .withColumn("at", F.expr("explode(sequence(1, places))"))
        .withColumn("symbol", F.explode(replacements))
        .withColumn(
            "edited", F.expr("overlay(reduced, symbol, at, if(change > 0, 0, 1))")
        )
        .filter(
            "substr(edited, at, 1) <> substr(reduced, at, 1) OR change = 0 AND at = 1"
        )
        .withColumn("bucket", F.xxhash64("frame", "edited"))
    )


def _verify_matches(matches: DataFrame) -> DataFrame:
    """Keep the candidate matches whose original strings are at edit distance 1.

    A doubled letter makes the edit position ambiguous, so only the first difference counts.
    """
    with_bounds = matches.selectExpr(
        "*", "start + width AS stop", "length(near) - start - width AS after"
    )
    segment_pair = "substr(word, start + 1, length(word) - start - after), substr(near, start + 1, width)"
    return (
        with_bounds.filter(f"levenshtein({segment_pair}, 1) = 1")
        .filter(
            "left(word, start) = left(near, start) AND right(word, after) = right(near, after)"
        )
        .filter("after = 0 OR left(word, stop) <> left(near, stop)")
        .filter(
            "place = 0 OR substr(word, start + place, 1) <> substr(near, start + place, 1)"
        )
        .select("word", "n", "near", "near_n")
    )
