"""Data fixes for CRM opportunities that the daily load does not apply."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from feedsync.functions.notices import closing_day, is_active, has_solicitation_number
from feedsync.operators.dedup import keep_last
from feedsync.operators.joins import lookup_join
from feedsync.plans.load.crm import Crm
from feedsync.schemas import MAPPED_FIELDS
from feedsync.session import materialize, resolve_output_folder
from feedsync.sources.tables import read_table

# Placeholder strings that legacy loads wrote for nulls, and their title-cased forms in name fields.
_PLACEHOLDERS = ["nan", "None"]
_NAME_PLACEHOLDERS = ["Nan", "None"]
_NAME_FIELDS = ["primary_first_name", "primary_last_name"]


def _is_placeholder(field: str) -> Column:
    if field not in _NAME_FIELDS:
        return col(field).isin(_PLACEHOLDERS)
    # "Nan" is also a real first name, so require the same placeholder in both name fields.
    first_name, last_name = map(col, _NAME_FIELDS)
    return (first_name == last_name) & first_name.isin(_NAME_PLACEHOLDERS)


def restore_nulls(opportunities: DataFrame) -> DataFrame:
    """Replace placeholders with nulls, counting each record's replacements in ``repaired``."""
    conditions = {field: _is_placeholder(field) for field in MAPPED_FIELDS}
    cleaned_cols = {
        field: when(cond, None).otherwise(col(field))
        for field, cond in conditions.items()
    }
    repaired_count = sum(when(cond, 1).otherwise(0) for cond in conditions.values())
    return opportunities.withColumns({**cleaned_cols, "repaired": repaired_count})


def close_opportunities(
    opportunities: DataFrame, notices: DataFrame, run_date: date
) -> DataFrame:
    """Set ``active`` to "No" on withdrawn or expired records, and add the ``reason``.

    A record is withdrawn if its solicitation's latest notice is inactive and the record is no newer
    than that notice. Otherwise, it is expired if its closing day is before ``run_date``.
    """
    order_by = ["posted_day", "fetched_at", "landing_id"]
    keyed_notices = notices.filter(has_solicitation_number()).select(
        "solicitation_number", "active", *order_by
    )
    # Materialize the withdrawals to avoid rescanning the archive each time the result is used.
    withdrawals = materialize(
        keep_last(keyed_notices, ["solicitation_number"], order_by)
        .filter(col("active") == "No")
        .select("solicitation_number", col("posted_day").alias("withdrawn_on"))
    )
    is_withdrawn = coalesce("posted_day", "withdrawn_on") <= col("withdrawn_on")
    reason = when(is_withdrawn, "withdrawn").when(closing_day() < run_date, "expired")
    return (
        lookup_join(opportunities, withdrawals, ["solicitation_number"])
        .select(*opportunities.columns, when(is_active(), reason).alias("reason"))
        .withColumn(
            "active", when(col("reason").isNull(), col("active")).otherwise("No")
        )
    )


def repair_legacy_nulls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the placeholder strings written by legacy loads back to nulls."""
    table = Crm.at(
        spark, resolve_output_folder(spark, output_dir), data_dir
    ).opportunities
    repaired = restore_nulls(table.read())
    table.write(repaired.drop("repaired"))
    return repaired.select("record_id", *MAPPED_FIELDS, "repaired")


def expire_archived_opportunities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = date(2020, 12, 22),
) -> DataFrame:
    """Close expired or withdrawn records, since the daily load only sends active ones."""
    table = Crm.at(
        spark, resolve_output_folder(spark, output_dir), data_dir
    ).opportunities
    updated = close_opportunities(
        table.read(), read_table(spark, data_dir, "notices"), run_date
    )
    table.write(updated.drop("reason"))
    return updated.select("record_id", "solicitation_number", "reason", "active")
