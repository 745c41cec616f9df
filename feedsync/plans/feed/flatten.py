"""Flatten raw notices into dotted paths and values, including fields outside the fixed schema."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    inline,
    lit,
    posexplode,
    replace,
    when,
)

from feedsync.operators.json_values import (
    INEXACT_NUMBER,
    json_kind,
    json_leaves,
    quote_numbers,
)
from feedsync.sources.pages import parse_pages
from feedsync.sources.tables import read_table


def flatten_notices(pages: DataFrame) -> DataFrame:
    """Return one row per notice and leaf value at any depth. Arrays report only their length."""
    marker = f"number-{uuid.uuid4().hex}:"
    leaves = (
        parse_pages(
            pages.withColumn("body", quote_numbers(col("body"), INEXACT_NUMBER, marker))
        )
        .select("page_id", posexplode("notices").alias("pos", "notice"))
        .select("page_id", "pos", inline(json_leaves(col("notice"))))
        .withColumn("kind", json_kind("value"))
        .withColumn("text", when(col("kind") != "array", col("value").cast("string")))
    )
    return leaves.select(
        "page_id",
        "pos",
        col("key").alias("field_path"),
        when(col("text").startswith(marker), "number")
        .otherwise(col("kind"))
        .alias("kind"),
        replace("text", lit(marker)).alias("field_value"),
        array_size(col("value").try_cast("array<variant>")).alias("elements"),
    )


def flatten_page_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw notices of any shape, so that fields outside the schema can be queried too."""
    return flatten_notices(read_table(spark, data_dir, "feed_pages"))
