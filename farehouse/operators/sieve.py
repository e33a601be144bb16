"""A Bloom filter for pre-filtering a large table by a set of keys without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.sql import quote_identifiers
from farehouse.sources.scratch import materialize

KEYS_PER_WORD = 4
# Only non-zero words are stored, so small key sets get a near-zero false positive rate at no extra cost.
MIN_WORDS = 2**16
# Caps the broadcast size. Exceeding the filter's capacity only raises the false positive rate.
MAX_WORDS = 2**21


class KeyBloomFilter:
    """A Bloom filter of distinct keys, stored as a table of 64-bit words. Each key sets three bits of one word.

    ``passing`` and ``others`` split a DataFrame whose key columns have the same names and types. There are no false
    negatives, and null is treated as a regular key value. False positives must be removed with an exact join.
    """

    def __init__(self, keys_df: DataFrame, on: Sequence[str]):
        num_words = min(max(keys_df.count() // KEYS_PER_WORD, MIN_WORDS), MAX_WORDS)
        hash_expr = f"xxhash64({quote_identifiers(on)})"
        self._place = f"pmod({hash_expr}, {num_words})"
        self._bits = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
        bitmasks_df = keys_df.selectExpr(
            f"{self._place} AS sieve_place", f"{self._bits} AS bits"
        )
        self._words = materialize(
            bitmasks_df.groupBy("sieve_place").agg(F.expr("bit_or(bits) AS sieve_word"))
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the key set."""
        return self._sift(df, True)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that the filter rules out, whose key is definitely not in the key set."""
        return self._sift(df, False)

    def _sift(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        joined_df = df.join(
            F.broadcast(self._words), F.expr(f"{self._place} = sieve_place"), "left"
        )
        might_contain = F.expr(f"(({self._bits}) & ~coalesce(sieve_word, 0L)) = 0")
        return joined_df.filter(might_contain == keep_matches).drop(
            *self._words.columns
        )
