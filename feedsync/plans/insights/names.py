"""Parse contact names for use in greetings.

The load uses a name's first and last word, which makes "Lt." a first name and "Jr." a last name.
This job handles honorifics and suffixes, and separates people from mailboxes and instructions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    count,
    get,
    initcap,
    left,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    stack,
    substr,
    substring_index,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)

from feedsync.functions.text import is_full_match, title_case, words
from feedsync.operators.joins import lookup_join
from feedsync.plans.feed.entries import explode_contact_entries
from feedsync.session import materialize
from feedsync.sources.tables import read_table

# Honorifics (titles and ranks), suffixes (generational and professional), and family name
# particles.
_HONORIFICS = (
    "1lt 2lt adm capt cdr col cpl cpt dr ens gen lcdr lt ltc ltjg maj miss mr mrs ms msgt mx prof "
    "sfc sgt ssg ssgt tsgt"
).split()
_SUFFIXES = "2nd 3rd 4th CPA CPCM Esq. II III IV Jr. MBA PhD PMP Sr.".split()
_PARTICLES = "da das de del della den der di dos du la las los ten ter van von".split()

# Keywords that indicate an instruction. Leading words need a following word; the rest can end it.
_INSTRUCTION_LEADING_WORDS = (
    "and are for is must not of please refer see send submit the via with".split()
)
_INSTRUCTION_REFERENCE_WORDS = (
    "above attached attachment below contact email questions".split()
)
_INSTRUCTION_WORDS = _INSTRUCTION_LEADING_WORDS + _INSTRUCTION_REFERENCE_WORDS

# Keywords that indicate a shared mailbox or role: job titles, org units and business functions.
_JOB_TITLES = (
    "administrator advisor agent analyst assistant buyer chief clerk coordinator director engineer "
    "lead manager officer president representative specialist supervisor technician webmaster"
).split()
_ORG_UNITS = (
    "agency branch bureau center department desk division helpdesk inbox mailbox office team unit"
).split()
_BUSINESS_FUNCTIONS = (
    "accounting accounts acquisition acquisitions admin bids billing business contract contracting "
    "contracts customer deputy finance info invoices logistics marketing noreply operations orders "
    "payable payroll procurement program project purchasing quotes receivable reply sales senior "
    "service services supply support technical"
).split()
_MAILBOX_WORDS = _JOB_TITLES + _ORG_UNITS + _BUSINESS_FUNCTIONS

# Placeholder values that are treated as a missing name.
_PLACEHOLDER_PATTERN = r"(?i)\W*+(?:n/?a|nan|none|null|tbd|unknown)\W*+"

_NORMALIZED_SUFFIXES = [suffix.lower().rstrip(".") for suffix in _SUFFIXES]
_HONORIFIC_PATTERN = (
    rf"(?i)(?<=^|, )(?:(?:{'|'.join(_HONORIFICS)})(?:\. ?| ))++(?=\p{{L}})"
)
_SUFFIX_PATTERN = rf"(?i)(?:,? (?:{'|'.join(_NORMALIZED_SUFFIXES)})\b\.?)++(?=,|$)"
_FAMILY_NAME_PATTERN = rf"(?i) ((?:(?:{'|'.join(_PARTICLES)}) )*\S+)$"
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}'’.・-]*+"
_PERSON_NAME_PATTERN = rf"{_WORD_PATTERN}(?:,? {_WORD_PATTERN})*+"
# An uppercase letter, followed later by three consecutive lowercase words that are not particles.
_PROSE_PATTERN = (
    rf"^\P{{Lu}}*+\p{{Lu}}.*?(?: (?!(?:{'|'.join(_PARTICLES)}) )\p{{Ll}}++\b){{3}}"
)


def _split_clauses(text: Column) -> Column:
    """Split text into trimmed clauses, removing parentheticals, quotes, emails and phone numbers."""
    normalized = regexp_replace(text, r"\h++", " ")
    cleaned = regexp_replace(
        normalized, r'\([^()]*+\)|"[^"]*+"|(?<!\S)[^\s@]*+@\S*+|\+?\d[\d .-]{5,}+', " "
    )
    return transform(
        split(cleaned, r"[\v;:|/]| - "),
        lambda clause: btrim(
            regexp_replace(regexp_replace(clause, " ++", " "), " ?, ?", ", "), lit(" ,")
        ),
    )


def _strip_honorifics_and_suffixes(passage: Column) -> Column:
    return regexp_replace(
        regexp_replace(passage, _HONORIFIC_PATTERN, ""), _SUFFIX_PATTERN, ""
    )


def _build_keyword_pattern(keywords: list[str]) -> str:
    return rf"(?iU:\b(?:{'|'.join(keywords)})\b)"


def _contains_keyword(text: Column, keywords: list[str]) -> Column:
    return text.rlike(_build_keyword_pattern(keywords))


def _extract_local_part_letters() -> Column:
    return regexp_replace(coalesce("email_key", lit("")), r"(?s)@.*|\P{L}", "")


def _name_matches_email(name: Column) -> Column:
    """Check whether the email's local part is the first name or initial plus the last name."""
    tokens = words(name)
    given = get(tokens, 0)
    family = try_element_at(tokens, lit(-1))
    candidates = concat(given, family), concat(left(given, lit(1)), family)
    return (size(tokens) > 1) & _extract_local_part_letters().isin(*candidates)


def _strip_roles(passages: Column) -> Column:
    """Strip the job title or employer that follows a name.

    Text after a comma is removed if it has a role keyword, is an acronym after a mixed-case name,
    or follows a name that matches the email. Without a comma, a trailing sequence of role keywords
    is removed if it ends in a job title.
    """
    role = _build_keyword_pattern(_MAILBOX_WORDS)
    not_suffix = rf"(?!{_build_keyword_pattern(_NORMALIZED_SUFFIXES)})"
    patterns = [
        rf"^(\S++(?: (?!{role})\S++)++)(?: {role})*? {_build_keyword_pattern(_JOB_TITLES)}$",
        rf"^(.*?), [^,]*{role}.*",
        rf"^([^, ]++ [^,]*+(?<=\p{{Ll}})), {not_suffix}\p{{Lu}}{{2,}}+\b.*",
    ]

    def strip_by_pattern(passage: Column) -> Column:
        for pattern in patterns:
            passage = regexp_replace(passage, pattern, "$1")
        return rtrim(passage, lit(","))

    def strip_by_email_match(passage: Column) -> Column:
        matches_email = passage.contains(",") & _name_matches_email(
            substring_index(passage, ",", 1)
        )
        return when(
            matches_email, regexp_replace(passage, f", {not_suffix}.*", "")
        ).otherwise(passage)

    return transform(transform(passages, strip_by_pattern), strip_by_email_match)


def _is_person_name(passage: Column) -> Column:
    """Check whether the passage is a person's name.

    One instruction or mailbox keyword is allowed if the name matches the email, or if the keyword
    is an instruction leading word with nothing after it.
    """
    name = _strip_honorifics_and_suffixes(passage)
    keyword_count = regexp_count(
        passage, lit(_build_keyword_pattern(_INSTRUCTION_WORDS + _MAILBOX_WORDS))
    )
    allows_keyword = _name_matches_email(name) | name.rlike(
        f" {_build_keyword_pattern(_INSTRUCTION_LEADING_WORDS)}$"
    )
    passes_keyword_check = (keyword_count == 0) | (
        allows_keyword & (keyword_count == 1)
    )
    return (
        passes_keyword_check
        & is_full_match(name, _PERSON_NAME_PATTERN)
        & ~name.rlike(_PROSE_PATTERN)
    )


def _capitalize_word(word: Column) -> Column:
    """Capitalize a word. Unlike in ``title_case``, a combining accent is not a word boundary."""
    return replace(initcap(regexp_replace(word, r"[^\p{L}\p{M}]", "$0 ")), lit(" "))


def _normalize_suffixes(text: Column) -> Column:
    suffix_lookup = map_from_arrays(lit(_NORMALIZED_SUFFIXES), lit(_SUFFIXES))
    canonical_suffixes = transform(words(text), lambda suffix: suffix_lookup[suffix])
    return nullif(array_join(canonical_suffixes, ", "), lit(""))


def _proper_case(name_part: Column, is_mixed_case: Column) -> Column:
    """Convert a name part to proper case, preserving words that were entered in mixed case."""

    def normalize_case(word: Column) -> Column:
        capitalized = _capitalize_word(word)
        mc_capitalized = concat(lit("Mc"), _capitalize_word(substr(word, lit(3))))
        return (
            when(is_mixed_case & (word != lower(word)) & (word != upper(word)), word)
            .when(lower(word).isin(_PARTICLES) & (word != name_part), lower(word))
            .when(capitalized.startswith("Mc"), mc_capitalized)
            .otherwise(capitalized)
        )

    return when(
        name_part != "",
        array_join(transform(split(name_part, " "), normalize_case), " "),
    )


def _classify_and_split_names(contacts: DataFrame) -> DataFrame:
    """Add the ``kind`` and name parts of each ``full_name``. A single word is a given name."""
    text = col("full_name")
    passage = col("passage")
    name = col("name")
    is_missing = (
        text.isNull()
        | ~text.rlike(r"\p{L}")
        | is_full_match(text, _PLACEHOLDER_PATTERN)
    )
    person_names = F.filter(_strip_roles(_split_clauses(text)), _is_person_name)
    is_family_first = name.contains(",")
    name_parts = (
        contacts.withColumn("passage", when(~is_missing, get(person_names, 0)))
        .withColumn("name", _strip_honorifics_and_suffixes(passage))
        .withColumns(
            {
                "as_typed": (name != lower(name)) & (name != upper(name)),
                "family": when(
                    is_family_first, substring_index(name, ",", 1)
                ).otherwise(regexp_extract(name, _FAMILY_NAME_PATTERN, 1)),
                "givens": when(
                    is_family_first, regexp_extract(name, ", ([^,]+)", 1)
                ).otherwise(regexp_replace(name, _FAMILY_NAME_PATTERN, "")),
            }
        )
    )
    without_local_parts = regexp_replace(text, r"(?<!\S)\S*@", "")
    kind = (
        when(is_missing, "missing")
        .when(passage.isNotNull(), "person")
        .when(_contains_keyword(without_local_parts, _INSTRUCTION_WORDS), "instruction")
        .when(_contains_keyword(text, _MAILBOX_WORDS) | text.contains("@"), "mailbox")
        .otherwise("instruction")
    )

    def extract_affix(pattern: str) -> Column:
        return nullif(btrim(regexp_extract(passage, pattern, 0), lit(" ,")), lit(""))

    is_mixed_case = col("as_typed")
    return name_parts.select(
        *contacts.columns,
        kind.alias("kind"),
        title_case(extract_affix(_HONORIFIC_PATTERN)).alias("honorific"),
        _proper_case(substring_index("givens", " ", 1), is_mixed_case).alias(
            "given_name"
        ),
        _proper_case(regexp_extract("givens", " (.+)", 1), is_mixed_case).alias(
            "middle_names"
        ),
        _proper_case(col("family"), is_mixed_case).alias("family_name"),
        _normalize_suffixes(extract_affix(_SUFFIX_PATTERN)).alias("suffix"),
    )


def build_greeting_names(notices: DataFrame) -> DataFrame:
    """Return one row per lowercased email and raw name, with its ``kind`` and any name parts.

    ``kind`` is "person", "mailbox", "instruction" or "missing". A matching email is evidence that
    the text is a person's name. A single-word name is a family name if it has an honorific or ends
    the email's local part. If the email is inconclusive, a majority vote over the other contacts'
    names decides whether it is a given or family name.
    """
    contacts = (
        explode_contact_entries(notices, [])
        .groupBy(lower(trim("email")).alias("email_key"), "full_name")
        .agg(count("*").alias("entries"))
    )
    parsed = materialize(_classify_and_split_names(contacts))

    votes = stack(lit(2), "family_name", lit(1), "given_name", lit(-1))
    name_usage = (
        parsed.filter(col("family_name").isNotNull())
        .select(votes.alias("lone_word", "vote"))
        .groupBy("lone_word")
        .agg((F.sum("vote") > 0).alias("mostly_family"))
    )
    word = col("lone_word")
    local_part_tokens = words(substring_index("email_key", "@", 1))
    position = when(
        size(local_part_tokens) > 1, array_position(local_part_tokens, lower(word))
    )
    is_family_name = word.isNotNull() & (
        col("honorific").isNotNull()
        | when(position > 0, position > 1).otherwise(col("mostly_family"))
    )
    single_word_name = when(col("family_name").isNull(), col("given_name"))
    return (
        lookup_join(
            parsed.withColumn("lone_word", single_word_name), name_usage, ["lone_word"]
        )
        .withColumns(
            {
                "given_name": when(is_family_name, None).otherwise(col("given_name")),
                "family_name": when(is_family_name, word).otherwise(col("family_name")),
            }
        )
        .select(parsed.columns)
    )


def parse_contact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse contact names into given and family names, and flag entries that are not people."""
    return build_greeting_names(read_table(spark, data_dir, "notices"))
