"""Test operators and pipeline stages with empty input and conflicting column names."""

import random

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from feedsync.llm.fingerprints import add_fingerprints
from feedsync.llm.language import identify_languages, train_language_model
from feedsync.llm.licenses import scan_licenses
from feedsync.llm.mixing import mix_sources
from feedsync.llm.near_duplicates import find_near_duplicate_groups
from feedsync.llm.pieces import round_trip_pieces
from feedsync.llm.quality import score_quality, train_quality_model
from feedsync.llm.queries import BYTE_BPE, PIECE_BPE, resolve_tokenizer_path
from feedsync.llm.token_counts import count_tokens
from feedsync.llm.token_files import read_token_files, write_token_files
from feedsync.session import resolve_output_folder
from tests.compare import override_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    generate_edge_case_texts,
)

CONFLICTING_COLUMNS = (
    "id size Score keep ids decoded copy copies rate target source_size weight spans lang_pred "
    "n_tokens n_words matches fingerprint votes row shard block component kept count start a.b"
).split()


def round_trip_token_files(docs):
    output_dir = resolve_output_folder(docs.sparkSession)
    write_token_files(docs, output_dir, resolve_tokenizer_path(BYTE_BPE), 0)
    return read_token_files(docs.sparkSession, output_dir)


OPERATORS = {
    "counts": lambda docs: count_tokens(docs, resolve_tokenizer_path(BYTE_BPE)),
    "languages": lambda docs: identify_languages(docs, train_language_model(docs)),
    "fingerprints": add_fingerprints,
    "token files": round_trip_token_files,
    "licenses": scan_licenses,
    "duplicates": find_near_duplicate_groups,
    "mix": lambda docs: mix_sources(docs, (1, 2)),
    "quality": lambda docs: score_quality(docs, train_quality_model(docs)),
    "pieces": lambda docs: round_trip_pieces(docs, resolve_tokenizer_path(PIECE_BPE)),
}


@pytest.fixture
def docs(spark):
    first, second, third = (
        generate_prose(random.Random(seed), 40) for seed in range(3)
    )
    return make_documents(
        spark,
        [first, first, second, third, None, ""],
        doc_id=[1, 1, None, 3, 4, 5],
        lang=["xx", "xx", None, "xx", None, "xx"],
        source=["a", "a", None, None, "a", None],
    )


def with_conflicting_columns(docs):
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_overwrites_output_columns_and_preserves_others(docs, name):
    baseline_df, conflicting_df = (
        OPERATORS[name](df) for df in (docs, with_conflicting_columns(docs))
    )
    rows = [row.asDict() for row in conflicting_df.collect()]
    output_values = [
        [row.pop(column) for column in baseline_df.columns] for row in rows
    ]
    assert sorted(map(repr, output_values)) == sorted(
        repr(list(row)) for row in baseline_df.collect()
    )
    assert output_values and {value for row in rows for value in row.values()} <= {
        "mine"
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(spark, name):
    assert OPERATORS[name](make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("name", sorted(OPERATORS.keys() - {"fingerprints", "mix"}))
def test_result_is_independent_of_arrow_batch_size(spark, name):
    def collect_rows() -> list[str]:
        return sorted(map(repr, OPERATORS[name](docs).drop("text").collect()))

    docs = make_documents(spark, EDGE_CASE_TEXTS[:7] + generate_edge_case_texts(120))
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        unbatched_rows = collect_rows()
    assert unbatched_rows == collect_rows()


@pytest.mark.parametrize(("name", "stage"), STAGES[:-1])
def test_stage_preserves_input_schema(spark, docs, name, stage):
    input_df = with_conflicting_columns(docs)
    result_df = stage(spark, input_df, "")
    assert result_df.dtypes == input_df.dtypes
    assert set() < set(result_df.collect()) <= set(input_df.collect())


def test_final_stage_encodes_every_row(spark, docs):
    rows = STAGES[-1][1](spark, with_conflicting_columns(docs), "").collect()
    assert len(rows) == 6 and all(
        row.lossless and row.n_tokens == len(row.ids) for row in rows
    )
