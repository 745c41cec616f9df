"""Tests for parsing free-text contact names. All names are synthetic."""

import re
import unicodedata

from feedsync import jobs
from feedsync.plans.insights.names import build_greeting_names
from tests.compare import assert_same_rows, run_reference_query
from tests.rows import make_entry, make_dataframe, make_notice

PERSON_NAME_CASES = {
    "Ann Lee": (None, "Ann", None, "Lee", None),
    "  ann \tlee ": (None, "Ann", None, "Lee", None),
    "LEE, ANN M.": (None, "Ann", "M.", "Lee", None),
    "Lee Jr., Dr. Bob": ("Dr.", "Bob", None, "Lee", "Jr."),
    "Lt. Col. Bob Lee, III": ("Lt. Col.", "Bob", None, "Lee", "III"),
    "Ann Lee (buyer)": (None, "Ann", None, "Lee", None),
    "Ann Lee, Contracting Officer": (None, "Ann", None, "Lee", None),
    "Ann Lee (100) 555-0100 ann@x.example": (None, "Ann", None, "Lee", None),
    "Please send questions to:\nAnn Lee": (None, "Ann", None, "Lee", None),
    "Ann Lee\n" + "Send the form. " * 500: (None, "Ann", None, "Lee", None),
    "CY VAN DER BERG": (None, "Cy", None, "van der Berg", None),
    "Van Tran": (None, "Van", None, "Tran", None),
    "DEE MCDONALD-O'NEIL": (None, "Dee", None, "McDonald-O'Neil", None),
    "Eve DeLuca": (None, "Eve", None, "DeLuca", None),
    "зоя петрова": (None, "Зоя", None, "Петрова", None),
    "noe\u0308l d’arcy": (None, "Noe\u0308l", None, "D’Arcy", None),
    "BOB LEE JR, PHD": (None, "Bob", None, "Lee", "Jr., PhD"),
    "Ms. Wu": ("Ms.", None, None, "Wu", None),
    "Nan Lee": (None, "Nan", None, "Lee", None),
    "Maria de los Angeles de la Cruz": (
        None,
        "Maria",
        "de los Angeles",
        "de la Cruz",
        None,
    ),
    "Ann Lee, Director": (None, "Ann", None, "Lee", None),
    "Ann Lee, USAF": (None, "Ann", None, "Lee", None),
    "Ann Lee, Program Manager": (None, "Ann", None, "Lee", None),
    "Ann Lee Contract Specialist": (None, "Ann", None, "Lee", None),
    "Wu, Fay Senior Project Engineer": (None, "Fay", None, "Wu", None),
    "Garcia Lopez, Maria": (None, "Maria", None, "Garcia Lopez", None),
    "Lisa See": (None, "Lisa", None, "See", None),
    "Tom Via": (None, "Tom", None, "Via", None),
}
NON_PERSON_CASES = {
    "Questions go to the supply desk": "instruction",
    "See attachment 3": "instruction",
    "Offers arrive by post only": "instruction",
    "Contracting Office": "mailbox",
    "Contract Specialist": "mailbox",
    "Cedar Branch": "mailbox",
    "Accounts Payable": "mailbox",
    "No Reply": "mailbox",
    "bids@x.example": "mailbox",
    "N/A": "missing",
    " - ": "missing",
    "": "missing",
    None: "missing",
}


def parse_greeting_names(spark, *entries):
    return build_greeting_names(
        make_dataframe(spark, "notices", [make_notice(1, "S-1", *entries)])
    ).collect()


def test_parses_person_names_and_classifies_non_person_values(spark):
    rows = parse_greeting_names(
        spark,
        *[make_entry(None, text) for text in [*PERSON_NAME_CASES, *NON_PERSON_CASES]],
    )
    assert {row.full_name: row[3:] for row in rows} == {
        **{text: ("person", *parts) for text, parts in PERSON_NAME_CASES.items()},
        **{text: (kind, *[None] * 5) for text, kind in NON_PERSON_CASES.items()},
    }


def test_ambiguous_name_is_classified_as_person_when_email_matches(spark):
    expected = {
        ("ann.branch@x.example", "Ann Branch"): ("person", "Ann", "Branch"),
        ("bbureau2@x.example", "Bob Bureau"): ("person", "Bob", "Bureau"),
        ("ann.lee@x.example", "Ann Lee, Northwind"): ("person", "Ann", "Lee"),
        ("north@x.example", "North Branch"): ("mailbox", None, None),
        ("supply.branch@x.example", "Supply Branch"): ("mailbox", None, None),
    }
    rows = parse_greeting_names(spark, *[make_entry(*key) for key in expected])
    assert {
        row[:2]: (row.kind, row.given_name, row.family_name) for row in rows
    } == expected


def test_single_token_name_is_resolved_by_email_then_other_contacts(spark):
    expected = {
        ("bob.lee@x.example", "Lee"): (None, "Lee"),
        ("lee.park@x.example", "Lee"): ("Lee", None),
        ("b17@x.example", "LEE"): (None, "Lee"),
        ("b18@x.example", "Ann"): ("Ann", None),
        ("b19@x.example", "Zed"): ("Zed", None),
    }
    rows = parse_greeting_names(
        spark, make_entry(None, "Ann Lee"), *[make_entry(*key) for key in expected]
    )
    assert {
        row[:2]: (row.given_name, row.family_name) for row in rows if row.email_key
    } == expected


def test_entry_counts_match_reference_query(spark, data_dir):
    counts_query = "SELECT lower(trim(email, ' ')), full_name, count(*) FROM archive_entries GROUP BY ALL"
    names_df = jobs.parse_contact_names(spark, data_dir)
    assert_same_rows(
        names_df.select("email_key", "full_name", "entries"),
        run_reference_query(data_dir, counts_query),
    )


def test_parsed_full_names_match_emails_not_used_for_parsing(spark, sample_dir):
    def normalize_name(name):
        return re.sub("[^a-z]", "", unicodedata.normalize("NFKD", name.lower()))

    names_df = jobs.parse_contact_names(spark, sample_dir)
    match_flags = [
        email_match[1] in normalize_name(row.given_name)
        and email_match[2] in normalize_name(row.family_name)
        for row in names_df.dropna(
            subset=["email_key", "given_name", "family_name"]
        ).collect()
        if (email_match := re.match(r"([a-z]+)\.([a-z]+)@", row.email_key))
    ]
    assert len(match_flags) > 500 and sum(match_flags) / len(match_flags) > 0.85
