"""Filter rows by key with a Bloom filter to avoid shuffling wide rows that cannot match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has 2**20 to 2**23 64-bit words regardless of key count, so it can always be broadcast.
_WORD_BITS = range(20, 24)
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3


class BloomFilter:
    """A blocked Bloom filter over ``keys``, built and probed with native Spark expressions.

    It has no false negatives. The false positive rate is about 1% within its capacity: four million
    keys, or ``expected_keys`` up to thirty million. The rate rises beyond that, so the filter must
    be followed by an exact join.
    """

    def __init__(self, keys: DataFrame, expected_keys: int = 0):
        self._fields = keys.schema.fields
        sufficient_bits = (
            bits for bits in _WORD_BITS if expected_keys <= _KEYS_PER_WORD << bits
        )
        self._word_bits = next(sufficient_bits, _WORD_BITS[-1])
        word_index, mask = _address(F.xxhash64(*keys.columns), self._word_bits)
        self._words = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key may be in the filter."""
        return self._test(df, "left_semi")

    def failed(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is definitely not in the filter."""
        return self._test(df, "left_anti")

    def _test(self, df: DataFrame, how: str) -> DataFrame:
        key_columns = [F.col(field.name).cast(field.dataType) for field in self._fields]
        word_index, mask = _address(F.xxhash64(*key_columns), self._word_bits)
        might_contain = (word_index == self._words["_word"]) & (
            mask.bitwiseAND(self._words["_bits"]) == mask
        )
        return df.join(F.broadcast(self._words), might_contain, how)


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join against ``keys``, shuffling only rows that may match. Both sides are read twice."""
    bloom_filter = BloomFilter(keys)
    false_positives = bloom_filter.passed(df).join(keys, keys.columns, "left_anti")
    return bloom_filter.failed(df).unionByName(false_positives)


def _address(key_hash: Column, word_bits: int) -> tuple[Column, Column]:
    """Return a key's word index (from the hash's high bits) and bit mask (from its low bits)."""
    mask = F.lit(0).cast("bigint")
    for index in range(_BITS_PER_KEY):
        bit_position = F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
        )
    return F.shiftrightunsigned(key_hash, 64 - word_bits), mask
