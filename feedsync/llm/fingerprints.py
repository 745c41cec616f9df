"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) using Spark built-in functions.

Standard MinHash treats a text as a set. Order MinHash distinguishes repeated k-mers by occurrence
number, and each signature slot hashes its smallest k-mers in text order. Reordering or repeating
passages therefore changes the fingerprint, just as it changes the edit distance.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from feedsync.llm.frames import search_sorted, binary_search_steps, let
from feedsync.operators.reshape import with_column_no_pushdown

# Matches a word in any script that precedes Thai in Unicode, or any other single non-whitespace
# character, to handle scripts written without spaces.
_SYMBOL = r"[!-\u0DFF]+|\S"

# Keys pack a hash into the high 32 bits and a position into the low 32, so one sort orders by both.
_PLACE, _HASH = 2**32 - 1, -(2**32)


def add_fingerprints(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    k: int = 2,
    tuple_size: int = 2,
    slots: int = 64,
) -> DataFrame:
    """Add a fingerprint of ``slots`` integers, each a hash of ``tuple_size`` k-mers of ``k`` words.

    Slot ``i`` ranks the occurrence-numbered k-mers by their hash minus ``i / slots`` of the hash
    range, with wraparound. Each ranking is a random permutation, but all share a single sort.

    Texts are never truncated, and no shuffle is needed. Identical texts get identical fingerprints;
    null, empty and blank texts get an empty one. Duplicate rows are preserved, empty input yields
    empty output, and an existing column called ``name`` is replaced.
    """
    input_cols = set(docs.columns)

    def add_temp_column(array: Column) -> Column:
        """Add the array as a column. Each is referenced twice, so Spark computes it once per row."""
        nonlocal docs
        docs = docs.withColumn(temp_col := f"_{uuid.uuid4().hex}", array)
        return col(temp_col)

    words = add_temp_column(
        regexp_extract_all(coalesce(text, lit("")), lit(_SYMBOL), 0)
    )
    keys = add_temp_column(_kmer_keys(words, k))
    steps = add_temp_column(binary_search_steps(keys))
    ring = add_temp_column(
        sort_array(_rehash_repeated_kmers(add_temp_column(sort_array(keys)), steps))
    )

    def hash_tuple(start: Column) -> Column:
        positions = [
            ring[(start + n) % size(ring)].bitwiseAND(_PLACE) for n in range(tuple_size)
        ]
        sorted_positions = sort_array(F.array(*positions))
        return F.hash(
            transform(sorted_positions, lambda pos: keys[pos].bitwiseAND(_HASH))
        )

    offsets = lit([-(2**63) + slot * (2**64 // slots) for slot in range(slots)])
    hashes = transform(
        offsets, lambda offset: let(search_sorted(ring, offset, steps), hash_tuple)
    )
    fingerprint = when(size(ring) > 0, hashes).otherwise(F.array())
    return with_column_no_pushdown(docs, name, fingerprint).drop(
        *set(docs.columns) - input_cols
    )


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching slots in two fingerprints, or 1 if both are empty."""
    n_matches = size(array_remove(zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False))
    return coalesce(try_divide(n_matches, greatest(size(a), size(b))), lit(1.0))


def _pack_key(hash_value: Column, pos: Column) -> Column:
    return hash_value.bitwiseAND(_HASH).bitwiseOR(pos)


def _kmer_keys(words: Column, k: int) -> Column:
    """Return the packed key of the k-mer ending at each word. The first ``k - 1`` are shorter."""

    def build_key(word: Column, pos: Column) -> Column:
        return _pack_key(
            xxhash64(word, *(get(words, pos - lag) for lag in range(1, k))), pos
        )

    return transform(words, build_key)


def _rehash_repeated_kmers(sorted_keys: Column, steps: Column) -> Column:
    """Rehash each repeated k-mer with its occurrence number, leaving first occurrences as is."""

    def rehash(key: Column, index: Column) -> Column:
        kmer_hash = key.bitwiseAND(_HASH)
        occurrence = index - search_sorted(sorted_keys, kmer_hash, steps)
        rehashed_key = _pack_key(
            xxhash64(kmer_hash, occurrence), key.bitwiseAND(_PLACE)
        )
        return when(get(sorted_keys, index - 1) >= kmer_hash, rehashed_key).otherwise(
            key
        )

    return transform(sorted_keys, rehash)
