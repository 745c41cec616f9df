"""Generate unique ids for new rows without a global counter."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

# Ids are allocated from this many interleaved sequences, so no single task numbers all new rows.
_SEQUENCES = 4096


def find_free_id_range_start(
    ids_df: DataFrame, new_df: DataFrame, max_id: int | None = None
) -> int:
    """Return the start of an unused id range large enough for ``new_df``.

    ``ids_df`` has one column of existing ids. The range starts after the maximum id or, if that
    would overflow, at the highest unused block below it. Pass ``max_id`` to avoid a scan.
    """
    ids_df = ids_df.toDF("id")
    if max_id is None:
        max_id = ids_df.agg(F.max("id")).first()[0] or 0
    if max_id < 2**62:
        return max_id + 1
    bits = (new_df.count() * _SEQUENCES).bit_length()
    if max_id + 2**bits < 2**63:
        return max_id + 1
    used_blocks = ids_df.select(shiftright("id", bits).alias("stretch")).distinct()
    candidates = used_blocks.filter(col("stretch") > -(2 ** (63 - bits))).select(
        col("stretch") - 1
    )
    return (
        candidates.subtract(used_blocks)
        .toDF("stretch")
        .agg(F.max("stretch"))
        .first()[0]
        << bits
    )


def generate_id(key_col: str, first_id: int) -> Column:
    """Generate unique ids deterministically from unique keys, so task retries reproduce them."""
    sequence_id = pmod(xxhash64(key_col), lit(_SEQUENCES))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(sequence_id).orderBy(key_col))
        .cast("long")
    )
    return (row_number - 1) * _SEQUENCES + sequence_id + first_id
