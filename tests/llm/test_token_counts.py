"""Test token counting and the underlying transducers. All texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedsync.errors import InputError
from feedsync.llm import queries, ragged, token_counts
from feedsync.llm.queries import BYTE_BPE, resolve_tokenizer_path
from feedsync.llm.token_counts import TokenCounter, count_tokens, read_byte_bpe
from feedsync.llm.transducers import TransducerScan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    sample,
    generate_edge_case_texts,
)


@pytest.fixture(scope="module")
def library_counts():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    return lambda texts: [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts
    ]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_byte_bpe(resolve_tokenizer_path(BYTE_BPE)))


def test_chunked_scan_matches_sequential_scan_when_states_never_converge():
    rng = np.random.default_rng(0)
    transitions = np.column_stack([rng.permutation(7) for _ in range(3)])
    emissions = rng.integers(-2, 5, (7, 3))
    bounds = ragged.sizes_to_bounds([0, 1, 63, 64, 128, 0, 3000, 129])
    symbols = rng.integers(0, 3, bounds[-1])
    expected = []
    for position, symbol in enumerate(symbols):
        state = 0 if position in bounds else state
        expected.append(emissions[state, symbol])
        state = transitions[state, symbol]
    scan = TransducerScan(
        lambda *pairs: (transitions[pairs], emissions[pairs]), symbols, bounds
    )
    assert scan.outputs().tolist() == expected
    assert scan.totals().tolist() == [
        sum(segment) for segment in np.split(expected, bounds[1:-1])
    ]


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.text(), min_size=1))
def test_arbitrary_unicode_counts_match_library(counter, library_counts, texts):
    assert counter.count(pa.array(texts)).tolist() == library_counts(texts)


def test_counts_are_unchanged_after_transition_cache_eviction(
    counter, library_counts, monkeypatch
):
    monkeypatch.setattr(token_counts, "_MAX_TRANSITIONS", 10)
    for seed in range(3):
        texts = generate_edge_case_texts(30, seed)
        assert counter.count(pa.array(texts)).tolist() == library_counts(texts)


def test_edge_case_counts_match_library(spark, library_counts):
    texts = EDGE_CASE_TEXTS + generate_edge_case_texts(2000)
    counts_df = count_tokens(
        make_documents(spark, texts), resolve_tokenizer_path(BYTE_BPE)
    )
    assert collect_column(counts_df, "n_tokens") == library_counts(texts)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(InputError, match="byte-level"):
        read_byte_bpe(resolve_tokenizer_path("word_bpe_49k.json"))


def test_sample_corpus_counts_match_library(spark, sample_dir, library_counts):
    result = (
        queries.token_counts(spark, sample_dir)
        .toPandas()
        .merge(sample(sample_dir), how="outer")
    )
    assert result.n_tokens.tolist() == library_counts(result.text)
    assert result.n_bytes.tolist() == [len(text.encode()) for text in result.text]
    assert (result.over_limit == (result.n_tokens > 512)).all()
