"""Parse and validate notice posting and closing dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, when

from feedsync.functions.dates import parse_feed_date
from feedsync.sources.tables import read_table


def validate_notice_dates(notices: DataFrame) -> DataFrame:
    """Return each notice's parsed dates, days open and first failed check (``problem``)."""
    parsed = notices.withColumns(
        {
            "posted_on": parse_feed_date(col("posted_date")),
            "archive_on": parse_feed_date(col("archive_date")),
        }
    )
    open_days = datediff("archive_on", "posted_day")
    validation_error = (
        when(col("posted_on").isNull(), "posted_unreadable")
        .when(col("posted_on") != col("posted_day"), "posted_mismatch")
        .when(
            col("archive_date").isNull() | (col("archive_date") == ""),
            "archive_missing",
        )
        .when(col("archive_on").isNull(), "archive_unreadable")
        .when(open_days < 0, "closes_before_posting")
    )
    return parsed.select(
        "landing_id",
        "posted_on",
        "archive_on",
        open_days.alias("open_days"),
        validation_error.alias("problem"),
    )


def parse_notice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's date strings and flag invalid dates."""
    return validate_notice_dates(read_table(spark, data_dir, "notices"))
