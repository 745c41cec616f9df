"""Test SentencePiece encoding and decoding against the reference library. All texts are synthetic."""

import hashlib
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from feedsync.errors import InputError
from feedsync.llm import queries
from feedsync.llm.pieces import SentencePieceModel, decode_pieces, encode_pieces
from feedsync.llm.queries import PIECE_BPE, resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    sample,
    generate_edge_case_texts,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_BPE))


def test_edge_case_encoding_and_decoding_match_library(spark, library):
    runs = [
        fragment * count
        for fragment in (" ", "a", "=", "th")
        for count in (*range(1, 40), 1023, 1025)
    ]
    texts = EDGE_CASE_TEXTS + runs + generate_edge_case_texts(2000)
    model_path = resolve_tokenizer_path(PIECE_BPE)
    round_trip_df = decode_pieces(
        encode_pieces(make_documents(spark, texts), model_path), model_path
    )
    expected = [library.encode(text or "") for text in texts]
    assert collect_column(round_trip_df, "ids") == expected
    assert collect_column(round_trip_df, "decoded") == [
        (text or "").replace("▁", " ") for text in texts
    ]


def test_decoding_arbitrary_ids_matches_library(spark, library):
    rng = random.Random(0)
    byte_and_control_ids = [
        0,
        1,
        2,
        28705,
        3 + 0xE2,
        3 + 0x96,
        3 + 0x81,
        3 + 0x20,
        3 + 0xFF,
    ]
    id_sequences = [
        [
            rng.choice([*byte_and_control_ids, rng.randrange(32_000)])
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(3000)
    ]
    ids_df = spark.createDataFrame(
        enumerate([*id_sequences, None, [None]]), "doc_id long, ids array<int>"
    )
    decoded = collect_column(
        decode_pieces(ids_df, resolve_tokenizer_path(PIECE_BPE)), "decoded"
    )
    assert decoded == [*map(library.decode, id_sequences), "", ""]


def test_rejects_non_bpe_model():
    bpe_type = b"\x18\x02\x20\x80\xfa\x01"
    unigram_type = b"\x18\x01\x20\x80\xfa\x01"
    model_bytes = (
        Path(resolve_tokenizer_path(PIECE_BPE))
        .read_bytes()
        .replace(bpe_type, unigram_type)
    )
    with pytest.raises(InputError, match="BPE model type"):
        SentencePieceModel(model_bytes)


def test_sample_corpus_digests_match_library(spark, sample_dir, library):
    def compute_digests(doc_id, text):
        ids = library.encode(text)
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    docs = sample(sample_dir)
    assert_same_rows(
        queries.piece_digests(spark, sample_dir),
        map(compute_digests, docs.doc_id, docs.text),
    )
