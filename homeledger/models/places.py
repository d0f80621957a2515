"""Predict a listing's location from its title.

A title names its location in one word, if at all, so the model is a decision list: each word maps
to its most frequent location, and the title's most reliable word determines the prediction. The
rules stay in a distributed table, so neither vocabulary size nor location count is limited.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.functions.text import normalize_label, words
from homeledger.operators.joins import lookup_join

# Pseudocount added to each word's total to down-weight rare words.
_SMOOTHING = 4
# Pseudocount for a location's own name, so that rare locations can still be predicted.
_NAME_MATCH_WEIGHT = 5


def predict_location_from_title(master: DataFrame) -> DataFrame:
    """Predict the location of each active listing, using delisted rows as training data."""
    location = normalize_label("location")
    known_location = F.when(~location.isin("", "unknown"), location).alias(
        "known_location"
    )
    # Append an empty token to every title as a fallback to the most frequent location overall.
    word = F.explode(F.array_append(words("title"), "")).alias("word")
    tokens = master.filter("title IS NOT NULL").select(
        "code", "listed", known_location, word
    )
    word_location_counts = (
        tokens.filter("listed = 'Unlisted' AND known_location IS NOT NULL")
        .groupBy("word", F.col("known_location").alias("place"))
        .count()
        .selectExpr(
            "place",
            f"stack(2, word, count, if(word = '', place, NULL), {_NAME_MATCH_WEIGHT}L) AS (word, hits)",
        )
        .filter("word IS NOT NULL")
        .groupBy("word", "place")
        .agg(F.sum("hits").alias("hits"))
    )
    rules = word_location_counts.groupBy("word").agg(
        F.expr("min_by(place, struct(-hits, place))").alias("place"),
        F.expr(f"max(hits) / (sum(hits) + {_SMOOTHING})").alias("reliability"),
    )
    return (
        lookup_join(
            tokens.filter("listed = 'Listed'"), rules, ["word"], "left", row_id=["code"]
        )
        .groupBy("code", "known_location")
        .agg(
            F.expr("max_by(place, struct(reliability, place))").alias(
                "predicted_location"
            )
        )
    )
