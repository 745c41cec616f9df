"""Mix sources to target weights by upsampling or downsampling their documents."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    explode,
    explode_outer,
    floor,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedsync.llm.frames import broadcast_if_small
from feedsync.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Resample the corpus according to ``plan_mix``, adding a one-based ``copy`` index."""
    return repeat_rows(plan_mix(docs, weights, **options))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    draws: int = 16,
) -> DataFrame:
    """Add per-row ``size`` and ``copies``, and per-source ``source_size``, ``target`` and ``rate``.

    A total of ``budget`` times the corpus size is allocated to sources by weight. Each target is
    capped at ``max_repeats`` times the source size, and the excess is redistributed by weight.
    ``weights`` is either a mapping from source to weight (0 if missing) or a list assigned
    round-robin to sources in code point order. ``size`` defaults to the word count; pass a column
    to use another measure, such as token counts.

    Each row gets floor(rate) copies, plus one with probability equal to the rate's fractional part.
    Sampling hashes ``doc_id``, so it is deterministic. Each source tries ``draws`` seeds and uses
    the one closest to its target, which matters for sources with few documents.

    Null sources form one group, sorted last. Null and empty texts have size 0, and a source of size
    0 has rate 0. Texts are never truncated. Duplicate rows are all counted, and rows with the same
    ID, including null, share a random draw. Empty input gives empty output. Existing columns with
    the output names are overwritten.
    """
    docs_with_size = docs.withColumn(
        "size", word_count() if size is None else coalesce(size, lit(0))
    )
    sizes_df = materialize(
        docs_with_size.select("doc_id", col("source").cast("string"), "size")
    )
    rates_df = compute_sampling_rates(sizes_df, weights, budget, max_repeats)

    sampled_sizes = [
        F.sum(col("size") * _sample_copy_count(seed, lit(draw)))
        for draw in range(draws)
    ]
    abs_errors = array(
        *(F.abs(sampled_size - col("target")) for sampled_size in sampled_sizes)
    )
    best_draw = (array_position(abs_errors, array_min(abs_errors)) - 1).cast("int")
    draw = f"_{uuid.uuid4().hex}"
    best_draws_df = (
        _join_sources(sizes_df, rates_df)
        .groupBy(*rates_df.columns)
        .agg(best_draw.alias(draw))
    )
    return (
        _join_sources(docs_with_size, best_draws_df)
        .withColumn("copies", _sample_copy_count(seed, col(draw)))
        .drop(draw)
    )


def repeat_rows(plan_df: DataFrame, keep_unused: bool = False) -> DataFrame:
    """Repeat each row ``copies`` times. ``keep_unused`` keeps zero-copy rows with a null ``copy``."""
    copy_indices = when(col("copies") > 0, sequence(lit(1), "copies"))
    return plan_df.withColumn(
        "copy", (explode_outer if keep_unused else explode)(copy_indices)
    )


def compute_sampling_rates(
    sizes_df: DataFrame, weights: Weights, budget: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Compute ``source_size``, ``target`` and ``rate`` for each ``source``.

    The windows are unpartitioned but contain only one row per source.
    """
    size = col("source_size")
    weight = col("weight")
    sources_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = sources_df.withColumn("weight", _source_weight(weights))
    cap = size * float(max_repeats)

    # Water-filling: sources reach their caps in this order. "offer" is the allocation per unit weight
    # if only the preceding sources are capped. Each is a lower bound, and the maximum is exact.
    cap_order = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    preceding_window = cap_order.rowsBetween(Window.unboundedPreceding, -1)
    full_window = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_remaining(total: Column, used: Column) -> Column:
        return F.sum(total).over(full_window) - coalesce(
            F.sum(used).over(preceding_window), lit(0)
        )

    candidate_allocation = when(
        weight > 0,
        try_divide(get_remaining(size * budget, cap), get_remaining(weight, weight)),
    )
    unit_allocation = coalesce(F.max("offer").over(full_window), lit(0.0))
    target = least(cap, unit_allocation * weight)
    targets_df = sources_df.withColumn("offer", candidate_allocation).withColumn(
        "target", target
    )
    rate = least(coalesce(try_divide("target", size), lit(0.0)), lit(max_repeats))
    return targets_df.select("source", "source_size", "target", rate.alias("rate"))


def _source_weight(weights: Weights) -> Column:
    source = col("source")
    if isinstance(weights, Mapping):
        weight_by_source = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(weight_by_source)), lit(list(weight_by_source.values()))
        )
        mapped_weight = coalesce(
            weight_map.cast("map<string, double>")[source], lit(0.0)
        )
        return when(source.isNull(), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
    source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _sample_copy_count(seed: int, draw: Column) -> Column:
    uniform = shiftrightunsigned(xxhash64(lit(seed), draw, "doc_id"), 11) / 2**53
    return floor("rate") + (uniform < col("rate") % 1).cast("long")


def _join_sources(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Left-join per-source columns onto each row. In a shuffle join, Spark splits skewed partitions."""
    struct_col = f"_{uuid.uuid4().hex}"
    added_cols = sources_df.drop("source").columns
    lookup_df = broadcast_if_small(
        materialize(sources_df.select(struct("*").alias(struct_col)))
    )
    joined_df = df.join(
        lookup_df, col("source").eqNullSafe(col(struct_col)["source"]), "left"
    )
    return joined_df.withColumns(
        {column: col(struct_col)[column] for column in added_cols}
    ).drop(struct_col)
