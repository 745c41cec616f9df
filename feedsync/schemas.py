"""Feed and CRM schemas, with mappings between column names, JSON names and payload keys."""

from collections.abc import Iterable

# The notice types to load, in daily processing order: sources sought,
# pre-solicitation, solicitation, combined, special notice, justification, award.
RANKED_PTYPES = ["r", "p", "o", "k", "s", "u", "a"]
EARLY_PTYPES = ["r", "p"]
SOLICITING_PTYPES = ["o", "k"]
AWARD_PTYPE = "a"

# A slice is the scope of one feed request; a response contains at most REQUEST_LIMIT notices.
SLICE_KEY = ["posted_day", "ptype"]
REQUEST_LIMIT = 1000

# Join key between notices and contacts. Notices with the same key share their contacts.
PAIRING_KEY = [*SLICE_KEY, "solicitation_number"]

# Default ID of the CRM custom object that stores opportunities. Jobs can override it.
OPPORTUNITY_OBJECT_ID = "58"

TOP_LEVEL_FIELDS = [
    "title",
    "solicitation_number",
    "department",
    "sub_tier",
    "office",
    "posted_date",
    "notice_type",
    "base_type",
    "archive_type",
    "archive_date",
    "naics_code",
    "classification_code",
    "active",
    "ui_link",
]
AGENCY_LEVELS = ["department", "sub_tier", "office"]
ADDRESS_PARTS = ["zipcode", "city", "state"]
ADDRESS_FIELDS = [f"office_{part}" for part in ADDRESS_PARTS]
NOTICE_FIELDS = TOP_LEVEL_FIELDS + ADDRESS_FIELDS

# An entry is one element of a notice's point_of_contact array.
ENTRY_FIELDS = ["type", "email", "phone", "title", "full_name"]
ROLES = ["primary", "secondary"]
ROLE_FIELDS = ["email", "phone", "title", "first_name", "last_name"]
PRIMARY_FIELDS = [f"primary_{name}" for name in ROLE_FIELDS]
SECONDARY_FIELDS = [f"secondary_{name}" for name in ROLE_FIELDS]

# Secondary contacts are sent with an opportunity, but the CRM has no fields for them.
MAPPED_FIELDS = NOTICE_FIELDS + PRIMARY_FIELDS
OPPORTUNITY_FIELDS = MAPPED_FIELDS + SECONDARY_FIELDS

# Maps each contact column to its (bulk-import payload key, target CRM field).
CONTACT_MAPPING = {
    "email_address": ("EmailAddress", "C_EmailAddress"),
    "business_phone": ("BusinessPhone", "C_BusPhone"),
    "title": ("Title", "C_Title"),
    "first_name": ("FirstName", "C_FirstName"),
    "last_name": ("LastName", "C_LastName"),
    "zip_or_postal_code": ("ZiporPostalCode", "C_Zip_Postal"),
    "city": ("City", "C_City"),
    "state_or_province": ("StateorProvince", "C_State_Prov"),
    "department": ("department", "C_Company"),
    "sub_tier": ("subTier", "C_Agency_Bureau1"),
}
CONTACT_FIELDS = list(CONTACT_MAPPING)


def _to_camel_case(name: str) -> str:
    head, *words = name.split("_")
    return head + "".join(word.capitalize() for word in words)


def to_json_name(column: str) -> str:
    """Map a notice or opportunity column to its name in the feed and the CRM field catalog."""
    prefix, _, rest = column.partition("_")
    if column in ADDRESS_FIELDS:
        return f"officeAddress.{rest}"
    if prefix in ROLES:
        return f"{prefix}_{_to_camel_case(rest)}"
    return "type" if column == "notice_type" else _to_camel_case(column)


def _to_payload_key(column: str) -> str:
    parent, _, child = to_json_name(column).partition(".")
    return parent + child.capitalize()


CONTACT_PAYLOAD_KEYS = {column: key for column, (key, _) in CONTACT_MAPPING.items()}
OPPORTUNITY_PAYLOAD_KEYS = {
    column: _to_payload_key(column) for column in OPPORTUNITY_FIELDS
}
MAPPED_JSON_NAMES = [to_json_name(column) for column in MAPPED_FIELDS]


def build_string_ddl(names: Iterable[str]) -> str:
    """Build a DDL field list that declares each name as a string."""
    return ", ".join(f"{name} string" for name in names)


RECORD_IDS = {"crm_contacts": "contact_id", "crm_opportunities": "record_id"}

TABLE_SCHEMAS = {
    "notices": (
        "landing_id bigint, posted_day date, ptype string, fetched_at timestamp_ntz, "
        f"{build_string_ddl(TOP_LEVEL_FIELDS)}, office_address struct<{build_string_ddl(ADDRESS_PARTS)}>, "
        f"point_of_contact array<struct<{build_string_ddl(ENTRY_FIELDS)}>>"
    ),
    "feed_pages": (
        "page_id bigint, posted_day date, ptype string, fetched_at timestamp_ntz, "
        "http_status int, body string"
    ),
    "contact_uploads": (
        "upload_id bigint, posted_day date, queued_at timestamp_ntz, "
        + build_string_ddl(CONTACT_FIELDS)
    ),
    "opportunity_uploads": (
        "upload_id bigint, posted_day date, queued_at timestamp_ntz, "
        + build_string_ddl(OPPORTUNITY_FIELDS)
    ),
    "crm_contacts": f"contact_id bigint, posted_day date, {build_string_ddl(CONTACT_FIELDS)}",
    "crm_opportunities": (
        f"record_id bigint, contact_id bigint, posted_day date, {build_string_ddl(MAPPED_FIELDS)}"
    ),
    "object_descriptions": "object_id string, body string",
    "mail_feedback": "feedback_id bigint, event_day date, email_address string, reason string",
}
