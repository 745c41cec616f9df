"""Run NumPy kernels inside Spark tasks on slices of bounded size."""

import ctypes
import os
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

# A kernel uses tens of bytes of memory per byte of its input slice.
SLICE_SIZE = 2**21


def sanitize_text(col_name: str = "text") -> Column:
    """Prepare text for kernels, replacing null with "" and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield whole-row slices of about ``slice_size`` bytes or elements, plus at most one row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    starts = np.unique((np.cumsum(sizes) - sizes) // slice_size, return_index=True)[1]
    return (values[start:stop] for start, stop in pairwise([*starts, len(values)]))


def with_kernel_columns(
    df: DataFrame,
    input_col: Column,
    output_schema: str,
    kernel: Callable[[pa.Array], Sequence],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``output_schema`` by applying ``kernel`` to slices of ``input_col``.

    The kernel returns one array per output column. Only ``input_col`` is sent to Python, and no
    shuffle is needed.
    """
    _add_package_to_worker_path(df)
    schema = StructType.fromDDL(output_schema)
    names = schema.names

    @arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch, slice_size):
                yield pa.StructArray.from_arrays(list(kernel(values)), names)
        _release_memory()

    # Kernels are deterministic, but marking the UDF nondeterministic stops Spark from evaluating
    # it twice when a filter references its output.
    temp_col = f"_{uuid.uuid4().hex}"
    result_df = df.withColumn(temp_col, compute.asNondeterministic()(input_col))
    return result_df.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def map_batches(
    df: DataFrame,
    schema: str | StructType,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Wrap ``mapInArrow`` for kernels that import this package."""
    _add_package_to_worker_path(df)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernel(batches)
        _release_memory()

    return df.mapInArrow(apply_kernel, schema)


def group_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator]:
    """Group consecutive rows by their integer ``keys``, yielding one batch iterator per group."""

    def split_by_key() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key] for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield key_values[start].tolist(), batch[start:stop]

    return (
        map(itemgetter(1), group) for _, group in groupby(split_by_key(), itemgetter(0))
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    kernel: Callable[[pa.RecordBatch], Sequence],
) -> DataFrame:
    """Apply ``kernel`` to each group. The caller must bound the group size.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """
    names = StructType.fromDDL(schema).names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in group_batches(batches, keys):
            columns = kernel(pa.concat_batches(list(group)))
            if len(columns[0]):
                yield pa.record_batch(list(columns), names)

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), schema, apply_kernel
    )


def _release_memory() -> None:
    """Release freed memory to the OS, since Spark's idle Python workers would otherwise hold it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _add_package_to_worker_path(df: DataFrame) -> None:
    """Add this package to the workers' PYTHONPATH in local mode. Clusters use ``--py-files``."""
    sc = df.sparkSession.sparkContext
    if sc.master.partition("[")[0] == "local":
        existing_paths = filter(
            None, sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        )
        paths = dict.fromkeys(
            [*existing_paths, str(Path(__file__).resolve().parents[2])]
        )
        sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
