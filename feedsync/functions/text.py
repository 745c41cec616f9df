"""Column expressions for parsing names and email addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    contains,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    substring_index,
    transform,
    when,
)

_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_CASE_IGNORABLE = r"[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}'‘’.:·]"

_LOCAL_PART_CHAR = r"[\p{L}0-9._%+'-]"
_DOMAIN_LABEL = r"[A-Za-z0-9-]++"
_EMAIL_PATTERN = rf"{_LOCAL_PART_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++"


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def title_case(text: Column) -> Column:
    """Title-case each run of cased letters, e.g. O'Neil, 3Rd, Mcdonald.

    ``initcap`` only starts a word after a space, so a temporary space is inserted before each run.
    That would make a Greek sigma before an apostrophe look word-final, so it is lowercased first.
    """
    sigma_lowered = regexp_replace(
        text, f"Σ(?<={_CASED}Σ)(?={_CASE_IGNORABLE}+{_CASED})", "σ"
    )
    capitalised = initcap(regexp_replace(sigma_lowered, f"{_CASED}+", " $0"))
    title_cased = regexp_replace(capitalised, f" (?=ʼ?{_CASED})", "")
    # Fast path: most names are already title-cased, and checking is much cheaper than converting.
    return when(is_full_match(text, "[A-Z][a-z]*+"), text).otherwise(title_cased)


def first_name(full_name: Column | str) -> Column:
    """Return the title-cased text before the first space. The input is not trimmed."""
    return title_case(substring_index(full_name, " ", 1))


def last_name(full_name: Column | str) -> Column:
    """The text after the last space, untrimmed, in title case."""
    return title_case(substring_index(full_name, " ", -1))


def is_valid_email(email: Column | str) -> Column:
    """Check whether the email contains "@", the only validation the load applies. Never null."""
    return coalesce(contains(email, lit("@")), lit(False))


def is_single_email(text: Column | str) -> Column:
    return is_full_match(text, _EMAIL_PATTERN)


def extract_emails(text: Column) -> Column:
    """Extract distinct lowercased emails, treating " at " as "@" if the text contains no "@"."""
    normalized = when(text.contains("@"), text).otherwise(
        regexp_replace(text, "(?i) at ", "@")
    )
    # Anchoring at a token boundary or the end of the previous match keeps the search linear.
    matches = regexp_extract_all(
        normalized, lit(rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_EMAIL_PATTERN}"), 0
    )
    return array_distinct(transform(matches, lower))


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, in order. Null text yields an empty array."""
    lowercased = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowercased, lit(r"[\p{L}\p{N}]+"), 0)
