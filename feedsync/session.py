"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These can only be set at session startup. A load runs many short queries over wide tables, so
# without them Spark spends longer describing and recompiling plans than executing them.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# These defaults apply unless the cluster or the caller has already set a value.
_DEFAULT_CONFIG = {
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A page can be a megabyte, so the default batch of 4,096 rows would not fit in task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    # Sketches are small, so a task can hold thousands before falling back to sort aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}


def build_session(config_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the project defaults and any ``config_overrides``."""
    builder = SparkSession.builder.appName("feedsync")
    spark = builder.config(
        map={**_STARTUP_CONFIG, **(config_overrides or {})}
    ).getOrCreate()
    for key, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def use_default_config(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to the config keys that are not already set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = _get_local_folder()
    return shared_dir.rstrip("/")


@cache
def _get_local_folder() -> str:
    return tempfile.mkdtemp(prefix="feedsync-")


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_folder(spark)}/feedsync-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back, so it survives executor loss.

    Unlike ``checkpoint()``, Parquet gives the optimizer accurate size statistics and supports
    column pruning. A checkpoint inherits the upstream plan's size estimate, which grows across
    iterative joins until query planning stalls.
    """
    path = f"{get_shared_folder(df.sparkSession)}/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(*actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so a small write does not leave the cluster idle.

    Returns their results. If one fails, the others still finish before its error is raised.
    """
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
    return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Lost cache blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
