"""Registry of all jobs. Each takes ``(spark, data_dir)`` and returns a result DataFrame."""

from feedsync.plans.crm.duplicates import (
    contact_identity_clusters,
    duplicate_opportunity_records,
    merge_duplicate_contacts,
)
from feedsync.plans.crm.history import contact_history
from feedsync.plans.crm.links import relink_opportunities, suggest_contact_links
from feedsync.plans.crm.reconcile import reconcile_feed_with_crm
from feedsync.plans.crm.repair import expire_archived_opportunities, repair_legacy_nulls
from feedsync.plans.feed.addresses import recover_office_addresses
from feedsync.plans.feed.archive import archive_feed_pages
from feedsync.plans.feed.compaction import compact_refetched_notices
from feedsync.plans.feed.dates import parse_notice_dates
from feedsync.plans.feed.entries import clean_points_of_contact
from feedsync.plans.feed.flatten import flatten_page_notices
from feedsync.plans.feed.gate import gate_daily_loads
from feedsync.plans.feed.history import union_feed_history
from feedsync.plans.feed.ingest import ingest_feed_pages
from feedsync.plans.feed.search import cap_per_slice, select_posted_window
from feedsync.plans.insights.agencies import (
    agency_rollup,
    busy_day_trend,
    open_solicitations_per_day,
    top_industries_per_agency,
)
from feedsync.plans.insights.buyers import (
    contact_cohorts,
    contact_portfolio,
    outreach_audience,
)
from feedsync.plans.insights.estimates import (
    approx_busiest_contacts,
    approx_contact_reach,
    approx_open_day_quantiles,
    approx_rolling_contacts,
)
from feedsync.plans.insights.names import parse_contact_names
from feedsync.plans.insights.procurements import (
    match_numberless_notices,
    notice_amendments,
    solicitation_lifecycle,
    stage_transitions,
)
from feedsync.plans.insights.teams import contact_teams
from feedsync.plans.insights.vendors import build_awards, match_vendors_to_opportunities
from feedsync.plans.load.backfill import backfill_sync
from feedsync.plans.load.conform import conform_opportunity_sources
from feedsync.plans.load.contacts import build_contacts
from feedsync.plans.load.definitions import (
    bind_opportunity_fields,
    contact_import_definition,
    opportunity_import_definition,
    scan_field_catalog,
)
from feedsync.plans.load.export import (
    export_contact_payloads,
    export_opportunity_payloads,
    export_page_contacts,
    export_page_opportunities,
)
from feedsync.plans.load.export_changes import (
    export_changed_contacts,
    export_changed_opportunities,
)
from feedsync.plans.load.imports import (
    contact_change_preview,
    import_change_preview,
    import_contacts,
    import_opportunities,
)
from feedsync.plans.load.opportunities import (
    build_opportunities,
    legacy_opportunities,
    own_contact_opportunities,
)
from feedsync.plans.load.suppression import suppress_opted_out_contacts
from feedsync.plans.load.sync import daily_sync
from feedsync.plans.models.industry import predict_industry_code
from feedsync.plans.models.leads import score_early_leads
from feedsync.plans.models.segments import segment_contacts
from feedsync.plans.models.volume import forecast_slice_volume
from feedsync.plans.quality.completeness import field_completeness
from feedsync.plans.quality.coverage import (
    missed_slices,
    request_windows,
    slice_overflow,
)
from feedsync.plans.quality.emails import (
    email_case_collisions,
    recover_email_addresses,
    unloaded_secondary_contacts,
)
from feedsync.plans.quality.funnel import (
    join_fanout_audit,
    load_funnel_counts,
    rejected_notices,
)
from feedsync.plans.quality.pages import schema_drift_report, validate_feed_pages
from feedsync.streaming.aggregates import (
    stream_agency_activity,
    stream_new_contacts,
    stream_solicitation_status,
)
from feedsync.streaming.ingest import stream_ingest_pages, stream_unique_notices
from feedsync.streaming.sync import stream_sync_contacts, stream_sync_opportunities
from feedsync.streaming.uploads import stream_link_uploads

__all__ = [name for name in dir() if not name.startswith("_")]
