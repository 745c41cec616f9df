"""Test license template matching against regular expressions. All texts are synthetic."""

import random
import re

import pytest

from feedsync.errors import InputError
from feedsync.llm import queries, statements
from feedsync.llm.licenses import compile_template, scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    write_documents,
    query_documents,
)

MARKUP_AND_PATTERNS = {
    "a b a": "a b a ",
    "a <<beginOptional>> b <<beginOptional>> c <<endOptional>><<endOptional>> a": "a (b (c )?)?a ",
    '<<beginOptional>>c<<endOptional>> b <<var;name="x";match=".+">> c c': r"(c )?b (\w ){1,3}c c ",
    'b <<var;name="x";match=".*">> <<var;name="y";match="a a|c">> b': r"b (\w ){0,3}(a a|c) b ",
}


def test_automata_match_equivalent_regular_expressions(spark):
    rng = random.Random(0)
    texts = [
        "".join(f"{word} " for word in rng.choices("abc", k=n % 25)) for n in range(300)
    ]
    templates = [(pattern, markup) for markup, pattern in MARKUP_AND_PATTERNS.items()]
    scanned_df = scan_licenses(
        make_documents(spark, texts), templates, max_free_words=3
    )
    for text, matches in zip(texts, collect_column(scanned_df, "matches")):
        expected = {
            (pattern, first, last)
            for pattern in MARKUP_AND_PATTERNS.values()
            for last in range(len(text) // 2)
            for first in range(last + 1)
            if re.fullmatch(pattern, text[2 * first : 2 * last + 2])
        }
        actual = [
            (match["label"], match["first_word"], match["last_word"])
            for match in matches
        ]
        assert set(actual) <= expected
        assert sorted(match[::2] for match in actual) == sorted(
            {match[::2] for match in expected}
        )


def test_notices_require_only_mandatory_wording(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of"
    expected = {
        f"# {grant}\n# the files, to deal in the Software without restriction": {
            "mit-grant"
        },
        f"{grant} the Widget files, to deal in the Software with restriction": set(),
        "GNU General Public License, v2": {"gpl", "gpl-2.0"},
        "gnu general public license as published by the Free Software Foundation; version 3": {
            "gpl",
            "gpl-3.0",
        },
        "GNU General Public License as published by us, version 3": {"gpl"},
        "GNU Lesser General Public License, version 2.1": {"lgpl-2.1"},
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc"},
        "Copyright 2020 Example Inc. All rights reserved.": {"all-rights-reserved"},
        "submit license": set(),
    }
    matches_per_doc = collect_column(
        scan_licenses(make_documents(spark, list(expected))), "matches"
    )
    assert [
        {match["label"] for match in matches} for matches in matches_per_doc
    ] == list(expected.values())


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>a<<endOptional>>",
        "a <<beginOptional>>",
        "a <<endOptional>>",
        'a <<var;match="b+">>',
    ],
)
def test_rejects_invalid_template(markup):
    with pytest.raises(InputError):
        compile_template(markup)


def test_detected_license_names_match_reference_sql(spark, tmp_path, sample_dir):
    texts = ["the MIT", "License", "CC-BY cc_by\ncc by", "mit licenseé MİT license"]
    texts.append("x " * 10**5 + "cc by")
    for data_dir in (
        sample_dir,
        write_documents(make_documents(spark, EDGE_CASE_TEXTS + texts), tmp_path),
    ):
        rows = queries.license_findings(spark, data_dir).collect()
        assert_same_rows(
            [row[:6] for row in rows],
            query_documents(data_dir, statements.LICENSE_NAMES_SQL),
        )
        for row in rows:
            assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
            assert (0 < row.score < 1) == bool(row.labels)
