"""Vendor insights: award history, and the open procurements that each vendor could bid on."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    struct,
    try_variant_get,
    when,
)

from feedsync.functions.notices import (
    closing_day,
    industry,
    is_active,
    has_solicitation_number,
)
from feedsync.functions.text import is_full_match
from feedsync.operators.dedup import keep_last
from feedsync.operators.joins import lookup_join
from feedsync.operators.json_values import json_kind
from feedsync.operators.reshape import union_by_name
from feedsync.plans.load.crm import OPPORTUNITY_UPSERT
from feedsync.schemas import AWARD_PTYPE, EARLY_PTYPES, SOLICITING_PTYPES
from feedsync.session import materialize, resolve_output_folder, run_concurrently
from feedsync.sinks.daily import DayPartitionedTable
from feedsync.sources.pages import (
    bad_pages,
    decode_pages,
    decode_and_materialize,
    page_notices,
)
from feedsync.sources.tables import read_tables

_FIELDS = ["solicitation_number", "title", "department", "naics_code"]
_DECODED_COLUMNS = [*_FIELDS, "ui_link", "award"]


def extract_awards(notices: DataFrame) -> DataFrame:
    """Extract awards from ``page_notices`` output, keeping the latest fetch per day and link."""

    def get_award_field(path: str, json_type: str) -> Column:
        value = try_variant_get("award", f"$.{path}", "variant")
        return when(json_kind(value) == json_type, value)

    amount_str = get_award_field("amount", "string").cast("string")
    amount = coalesce(
        get_award_field("amount", "number").cast("double"),
        when(is_full_match(amount_str, r"[0-9]++(?:\.[0-9]++)?"), amount_str).cast(
            "double"
        ),
    )
    awards = notices.filter(json_kind("award") == "object").withColumns(
        {
            "vendor_name": get_award_field("awardee.name", "string").cast("string"),
            "vendor_city": get_award_field("awardee.place.city", "string").cast(
                "string"
            ),
            "amount": amount,
            "on_its_own": when(col("ui_link").isNull(), struct("page_id", "pos")),
        }
    )
    dedup_keys = ["posted_day", "ui_link", "on_its_own"]
    order_by = ["fetched_at", "page_id", "pos"]
    return keep_last(awards.drop("award"), dedup_keys, order_by).select(
        "page_id", "pos", "posted_day", *_FIELDS, "vendor_name", "vendor_city", "amount"
    )


def find_open_procurements(
    notices: DataFrame, awards: DataFrame, campaign_date: date
) -> DataFrame:
    """Return the latest notice of each unawarded solicitation, if it is still open for offers."""
    order_by = ["posted_day", "landing_id"]
    accepts_offers = col("ptype").isin(EARLY_PTYPES + SOLICITING_PTYPES) & is_active()
    is_open = coalesce(closing_day() >= campaign_date, lit(True))
    details = struct("title", "department", "naics_code")
    solicitation_notices = notices.filter(has_solicitation_number()).select(
        "solicitation_number",
        *order_by,
        "ptype",
        when(accepts_offers & is_open & industry().isNotNull(), details).alias(
            "details"
        ),
    )
    is_awarded = bool_or(col("ptype") == AWARD_PTYPE).alias("awarded")
    return (
        keep_last(solicitation_notices, ["solicitation_number"], order_by, is_awarded)
        .filter(~col("awarded") & col("details").isNotNull())
        .select("solicitation_number", "posted_day", "details.*")
        .join(
            awards.select("solicitation_number").distinct(),
            "solicitation_number",
            "left_anti",
        )
    )


def rank_vendor_matches(
    awards: DataFrame, candidates: DataFrame, top: int
) -> DataFrame:
    """Return each vendor's ``top`` candidates, ranked by its department and industry award counts.

    Within an industry and department, rank depends only on recency and solicitation number. Vendors
    are therefore joined only to the ``top`` latest candidates per industry and per
    (industry, department), never to all candidates.
    """
    recency_order = [desc("posted_day"), "solicitation_number"]

    def keep_top_n(df: DataFrame, group_cols: list[str], order_by: list) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return df.withColumn("match_rank", rank).filter(col("match_rank") <= top)

    def count_and_match(
        group_cols: list[str], count_col: str
    ) -> tuple[DataFrame, DataFrame]:
        counts = (
            awards.groupBy("vendor_name", *group_cols)
            .agg(count("*").alias(count_col))
            .dropna()
        )
        return counts, lookup_join(
            counts,
            keep_top_n(candidates, group_cols, recency_order),
            group_cols,
            "inner",
        )

    industry_counts, industry_matches = count_and_match(
        ["naics_code"], "industry_awards"
    )
    _, department_matches = count_and_match(
        ["naics_code", "department"], "department_awards"
    )
    department_matches = lookup_join(
        department_matches, industry_counts, ["vendor_name", "naics_code"]
    )
    matches = (
        union_by_name([industry_matches, department_matches])
        .groupBy("vendor_name", *candidates.columns, "industry_awards")
        .agg(coalesce(F.max("department_awards"), lit(0)).alias("department_awards"))
    )
    rank_order = [desc("department_awards"), desc("industry_awards"), *recency_order]
    ranked = keep_top_n(matches, ["vendor_name"], rank_order)
    return ranked.select("vendor_name", "match_rank", *matches.columns[1:])


def build_awards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the awards table (vendor, procurement and amount), linked to CRM records."""
    folder = resolve_output_folder(spark, output_dir)
    pages, opportunities = read_tables(
        spark, data_dir, "feed_pages", "crm_opportunities"
    )
    decoded = decode_and_materialize(
        pages.filter(col("ptype") == AWARD_PTYPE), _DECODED_COLUMNS
    )
    awards = extract_awards(decoded.notices)
    keyed = awards.select("*", OPPORTUNITY_UPSERT.match_key())
    linked = lookup_join(
        keyed, OPPORTUNITY_UPSERT.first_matches(opportunities), ["match_key"]
    )
    linked = linked.select(*awards.columns, col("first_match").alias("record_id"))
    table = DayPartitionedTable(spark, f"{folder}/awards")
    quarantine = DayPartitionedTable(spark, f"{folder}/bad_award_pages")
    run_concurrently(
        lambda: table.replace(linked, days=decoded.pages),
        lambda: quarantine.replace(bad_pages(decoded.pages), days=decoded.pages),
    )
    return table.read(linked.schema)


def match_vendors_to_opportunities(
    spark: SparkSession,
    data_dir: str,
    campaign_date: date = date(2020, 12, 22),
    top: int = 10,
) -> DataFrame:
    """Find the open procurements that best match each vendor's past awards."""
    tables = read_tables(spark, data_dir, "feed_pages", "notices")
    pages, notices = (
        table.filter(col("posted_day") < campaign_date) for table in tables
    )
    decoded = decode_pages(pages.filter(col("ptype") == AWARD_PTYPE), _DECODED_COLUMNS)
    awards = materialize(extract_awards(page_notices(decoded)))
    candidates = materialize(find_open_procurements(notices, awards, campaign_date))
    return rank_vendor_matches(awards, candidates, top)
