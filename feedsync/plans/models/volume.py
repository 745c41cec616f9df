"""Forecast daily volume per notice type as the historical median for the same day of the week.

Volume has strong weekly seasonality. Unlike the mean, the median is robust to the fiscal year-end
spike and to days that were never fetched. A day of the week with no history falls back to the other
business days or the other weekend day. With no weekend history, the weekend forecast is zero.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    median,
    when,
)

from feedsync.functions.notices import is_selected
from feedsync.operators.calendar import build_date_spine
from feedsync.schemas import RANKED_PTYPES, REQUEST_LIMIT, SLICE_KEY
from feedsync.sources.tables import read_table


def forecast_volumes(notices: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast the last ``horizon_days`` from the earlier days, alongside the ``actual`` counts."""
    selected = notices.filter(is_selected())
    slices = build_date_spine(selected).withColumn("ptype", explode(lit(RANKED_PTYPES)))
    counts = selected.groupBy(*SLICE_KEY).agg(count("*").alias("actual"))
    # From here on, the grain is one row per notice type and calendar day.
    age = datediff(F.max("posted_day").over(Window.partitionBy("ptype")), "posted_day")
    volumes = slices.join(counts, SLICE_KEY, "left").fillna(0).withColumn("age", age)

    history = when(col("age") >= horizon_days, col("actual"))
    weekday = F.weekday("posted_day")
    medians = [
        median(history).over(Window.partitionBy("ptype", k))
        for k in (weekday, weekday < 5)
    ]
    overall_median = median(history).over(Window.partitionBy("ptype"))
    forecast = coalesce(*medians, when(weekday < 5, overall_median), lit(0.0))
    request_count = greatest(ceil(col("forecast") / REQUEST_LIMIT), lit(1))
    return (
        volumes.withColumn("forecast", forecast)
        .filter(col("age") < horizon_days)
        .select(
            *SLICE_KEY, "actual", "forecast", request_count.alias("requests_planned")
        )
    )


def forecast_slice_volume(
    spark: SparkSession, data_dir: str, horizon_days: int = 14
) -> DataFrame:
    """Forecast two weeks of notices per type, and the feed requests needed to fetch them."""
    return forecast_volumes(read_table(spark, data_dir, "notices"), horizon_days)
