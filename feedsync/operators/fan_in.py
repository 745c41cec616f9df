"""Intermediate aggregation stage for when every task emits a sizeable partial result per group.

A single sketch or top-N list is small, but merging a million of them overloads the group's final
reducer. Aggregating by ``task_group`` first spreads that work across many tasks.
"""

from pyspark.sql import Column
from pyspark.sql.functions import spark_partition_id

_TASK_GROUPS = 512


def task_group() -> Column:
    """Return a bucket id that is constant per task, so each task still emits one partial result."""
    return (spark_partition_id() % _TASK_GROUPS).alias("_task_group")
