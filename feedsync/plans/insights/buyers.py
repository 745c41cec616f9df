"""Buyer analytics: outreach audiences, opportunity portfolios and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lit,
    min_by,
    struct,
    weekday,
    when,
)

from feedsync.functions.notices import (
    closing_day,
    industry,
    is_active,
    has_solicitation_number,
    lead_email,
)
from feedsync.operators.dedup import descending, keep_last
from feedsync.plans.load.crm import link_contacts
from feedsync.schemas import EARLY_PTYPES
from feedsync.session import resolve_output_folder
from feedsync.sinks.daily import DayPartitionedTable
from feedsync.sources.tables import read_table, read_tables


def find_early_stage_buyers(
    notices: DataFrame, contacts: DataFrame, campaign_date: date
) -> DataFrame:
    """Return leads for procurements whose latest pre-campaign notice is early-stage and open."""
    order_cols = ["posted_day", "landing_id"]
    closing_date = closing_day()
    is_open = closing_date.isNull() | (closing_date >= campaign_date)
    lead = lead_email().alias("lead_email")
    details = struct(lead, "title", "department", closing_date.alias("ends"))
    # Any notice can be a procurement's latest, but only qualifying ones need their details shuffled.
    prior_notices = notices.filter(
        has_solicitation_number() & (col("posted_day") < campaign_date)
    ).select(
        "solicitation_number",
        *order_cols,
        when(col("ptype").isin(EARLY_PTYPES) & is_active() & is_open, details).alias(
            "details"
        ),
    )
    qualifying = (
        keep_last(prior_notices, ["solicitation_number"], order_cols)
        .select("solicitation_number", *order_cols, "details.*")
        .filter(col("lead_email").isNotNull())
    )
    leads = keep_last(
        qualifying,
        ["lead_email"],
        order_cols,
        count("*").alias("open_solicitations"),
        F.min("ends").alias("next_closing"),
    )
    return link_contacts(leads, contacts, "lead_email").select(
        "lead_email",
        "open_solicitations",
        col("solicitation_number").alias("newest_number"),
        col("title").alias("newest_title"),
        "department",
        "next_closing",
        "contact_id",
    )


def write_audience(audience: DataFrame, folder: str, campaign_date: date) -> DataFrame:
    """Overwrite the audience partition for ``campaign_date`` and return the stored rows."""
    table = DayPartitionedTable(
        audience.sparkSession, f"{folder}/audiences", day="campaign_date"
    )
    table.replace(
        audience.withColumn("campaign_date", lit(campaign_date)), [campaign_date]
    )
    return table.read(audience.schema, [campaign_date])


def build_portfolios(contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Return every contact with a summary of its linked opportunity records."""
    per_industry = (
        opportunities.filter(col("contact_id").isNotNull())
        .groupBy("contact_id", industry().alias("industry"))
        .agg(
            count("*").alias("records"),
            count_if(is_active()).alias("active"),
            F.min("posted_day").alias("first_day"),
            F.max(struct("posted_day", "record_id", "title")).alias("latest"),
        )
    )
    industry_sort_key = struct(descending("records"), "industry")
    summaries = per_industry.groupBy("contact_id").agg(
        F.sum("records").alias("opportunities"),
        F.sum("active").alias("active_opportunities"),
        F.min("first_day").alias("first_day"),
        F.max("latest")["posted_day"].alias("last_day"),
        count("industry").alias("industries"),
        min_by("industry", when(col("industry").isNotNull(), industry_sort_key)).alias(
            "top_industry"
        ),
        F.max("latest")["title"].alias("latest_title"),
    )
    return (
        contacts.select("contact_id", "email_address")
        .join(summaries, "contact_id", "left")
        .fillna(0, ["opportunities", "active_opportunities", "industries"])
    )


def build_weekly_cohorts(notices: DataFrame) -> DataFrame:
    """Group leads into cohorts by first-seen week and compute each cohort's weekly retention."""
    week_start = date_sub("posted_day", weekday("posted_day"))
    active_weeks = notices.select(
        lead_email().alias("lead"), week_start.alias("week")
    ).distinct()
    first_week = F.min("week").over(Window.partitionBy("lead"))
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_counts = (
        active_weeks.dropna()
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("leads"))
    )
    cohort_size = F.max("leads").over(Window.partitionBy("cohort_week"))
    return cohort_counts.withColumns(
        {"cohort_size": cohort_size, "retention": col("leads") / cohort_size}
    )


def outreach_audience(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    campaign_date: date = date(2020, 12, 8),
) -> DataFrame:
    """Write a campaign's audience: buyers with early-stage procurements that are still open."""
    tables = read_tables(spark, data_dir, "notices", "crm_contacts")
    audience = find_early_stage_buyers(*tables, campaign_date)
    return write_audience(
        audience, resolve_output_folder(spark, output_dir), campaign_date
    )


def contact_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each contact's opportunities, for targeting by activity and industry."""
    return build_portfolios(
        *read_tables(spark, data_dir, "crm_contacts", "crm_opportunities")
    )


def contact_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new buyers per week and how many of them post again in later weeks."""
    return build_weekly_cohorts(read_table(spark, data_dir, "notices"))
