"""Filter wide rows by a list of IDs while shuffling as few rows as possible."""

import uuid
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from feedsync.llm import frames

# Maximum Bloom filter size, in rows of two longs. The false positive rate is about 1 in 2,000
# with one million IDs and 1 in 16 with ten million.
FILTER_WORDS = 1_000_000
_BITS_PER_ID = 3


class IdFilter:
    """Filter rows by whether their ``key`` is in a materialized, single-column table of IDs.

    A small ID list is broadcast. For a larger one, only a Bloom filter is broadcast, and only rows
    that pass it are shuffled for the join. Results are exact either way; null keys never match.
    """

    def __init__(self, ids: DataFrame):
        self._name = f"_{uuid.uuid4().hex}"
        self._ids = ids.toDF(self._name)
        self._short = ids.count() <= frames.MAX_BROADCAST_ROWS

    def listed(self, df: DataFrame, key: str) -> DataFrame:
        candidates = self.likely(df, key)
        return (
            candidates
            if self._short
            else candidates.join(self._ids, self._same_id(key), "left_semi")
        )

    def unlisted(self, df: DataFrame, key: str) -> DataFrame:
        true_negatives = self._screened(df, key, "left_anti")
        if self._short:
            return true_negatives
        false_positives = self.likely(df, key).join(
            self._ids, self._same_id(key), "left_anti"
        )
        return true_negatives.union(false_positives)

    def likely(self, df: DataFrame, key: str) -> DataFrame:
        """Prefilter for an exact join without a shuffle, keeping all matches and any false positives."""
        return self._screened(df, key, "left_semi")

    def _same_id(self, key: str) -> Column:
        return col(key) == col(self._name)

    def _screened(self, df: DataFrame, key: str, how: str) -> DataFrame:
        if self._short:
            return df.join(broadcast(self._ids), self._same_id(key), how)
        word_index, mask = _bloom_word_and_mask(key)
        filter_index, filter_bits = map(col, self._filter.columns)
        might_contain = (word_index == filter_index) & (
            mask.bitwiseAND(filter_bits) == mask
        )
        return df.join(broadcast(self._filter), might_contain, how)

    @cached_property
    def _filter(self) -> DataFrame:
        word_index, mask = _bloom_word_and_mask(self._name)
        bloom_df = self._ids.groupBy(word_index).agg(bit_or(mask))
        return bloom_df.toDF(f"{self._name}_word", f"{self._name}_bits")


def _bloom_word_and_mask(key: str) -> tuple[Column, Column]:
    """Return an ID's Bloom filter word index and bit mask, so one lookup tests all of its bits."""
    hashes = [xxhash64(lit(n), col(key).cast("long")) for n in range(_BITS_PER_ID + 1)]
    bit_positions = [pmod(hash_value, lit(64)).cast("int") for hash_value in hashes[1:]]
    masks = [
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    ]
    return pmod(hashes[0], lit(FILTER_WORDS)), reduce(
        lambda a, b: a.bitwiseOR(b), masks
    )
