"""Tests for reading token files back with Spark and NumPy. All texts are synthetic."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedsync.errors import InputError
from feedsync.llm import queries
from feedsync.llm.queries import BYTE_BPE, resolve_tokenizer_path
from feedsync.llm.token_files import read_token_files, write_token_files
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    sample,
    generate_edge_case_texts,
)


@pytest.fixture(scope="module")
def expected_rows():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))

    def generate_rows(doc_ids, texts, end_id=0):
        start = 0
        for _, doc_id, text in sorted(
            (i is not None, i, t or "") for i, t in zip(doc_ids, texts)
        ):
            token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
            yield doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes()
            start += len(token_ids)

    return generate_rows


def write(docs_df, output_dir, end_id=0, **options):
    return write_token_files(
        docs_df, str(output_dir), resolve_tokenizer_path(BYTE_BPE), end_id, **options
    )


def test_edge_case_documents_round_trip_in_doc_id_order(spark, tmp_path, expected_rows):
    texts = EDGE_CASE_TEXTS + generate_edge_case_texts(2000)
    output_dir = tmp_path / "a folder"
    doc_ids = [None, None, 5, 5, 7, 7, -(2**63), 2**63 - 1, 2**63 - 2]
    doc_ids += random.Random(0).sample(
        range(-(10**17), 10**17), len(texts) - len(doc_ids)
    )
    manifest_df = write(
        make_documents(spark, texts, doc_id=doc_ids), output_dir, docs_per_shard=200
    )
    assert manifest_df.count() > 8 and manifest_df.filter("n_docs > 400").isEmpty()
    assert_same_rows(
        read_token_files(spark, str(output_dir)), expected_rows(doc_ids, texts)
    )


@pytest.mark.parametrize(("end_id", "dtype"), [(0, "<u2"), (70_000, "<u4")])
def test_shards_can_be_memory_mapped(spark, tmp_path, expected_rows, end_id, dtype):
    texts, actual = generate_edge_case_texts(50), []
    for shard in write(make_documents(spark, texts), tmp_path, end_id).collect():
        token_ids, offsets, doc_ids = (
            np.memmap(tmp_path / f"{shard.name}.{suffix}", file_dtype, "r")
            for suffix, file_dtype in (("bin", dtype), ("idx", "<u8"), ("doc", "<i8"))
        )
        for doc_id, start, end in zip(doc_ids, offsets, offsets[1:]):
            token_bytes = token_ids[start:end].astype("<u4").tobytes()
            actual.append((doc_id, shard.base + start, end - start, token_bytes))
    assert_same_rows(actual, expected_rows(range(50), texts, end_id))


def test_read_ignores_files_from_failed_task_attempts(
    spark, tmp_path, expected_rows, lost_tasks
):
    texts = generate_edge_case_texts(50)
    with lost_tasks():
        manifest_df = write(make_documents(spark, texts), tmp_path / "out")
    # Simulate a partial file left by a task that failed mid-write.
    (tmp_path / "out" / "shard-000000-dead.bin").write_bytes(b"cut off")
    assert len(list(tmp_path.glob("out/*.bin"))) > manifest_df.count()
    assert_same_rows(
        read_token_files(spark, f"{tmp_path}/out"), expected_rows(range(50), texts)
    )


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(spark, tmp_path):
    assert write(make_documents(spark, []), tmp_path).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(InputError, match="already holds"):
        write(make_documents(spark, ["more"]), tmp_path)


def test_token_file_index_matches_reference_on_sample_corpus(
    spark, sample_dir, expected_rows
):
    docs = sample(sample_dir)
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in expected_rows(docs.doc_id, docs.text)
    ]
    assert_same_rows(queries.token_file_index(spark, sample_dir), expected)
