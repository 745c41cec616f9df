"""Test near-duplicate detection against an all-pairs comparison. All texts are synthetic."""

import random

import numpy as np
import pytest

from feedsync.llm import queries, statements
from feedsync.llm.kernels import map_groups
from feedsync.llm.minhash import MinHasher
from feedsync.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from feedsync.session import materialize
from tests.compare import assert_same_rows, override_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    write_documents,
    query_documents,
)


def make_word_sequence(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def make_borderline_texts() -> list[str]:
    """Build pairs at the threshold, a chain, a partly connected cluster and texts with a shared prefix."""
    rng = random.Random(0)

    def replace_words(words: list[str], n_edits: int) -> str:
        positions = rng.sample(range(len(words)), n_edits)
        return " ".join(
            f"e{rng.randrange(3)}" if n in positions else w for n, w in enumerate(words)
        )

    texts = [
        make_word_sequence("t", 0, 104),
        make_word_sequence("t", 0, 89),
        make_word_sequence("u", 0, 104),
        make_word_sequence("u", 0, 88),
    ]
    texts += ["One two", "one\x0bTWO ", "É", "é", "a b c d", "a b c d a", "a\xa0b"]
    texts += [make_word_sequence("c", 7 * step, 7 * step + 104) for step in range(40)]
    texts += [
        replace_words(make_word_sequence("f", 0, 110).split(), rng.choice([1, 2, 2, 3]))
        for _ in range(120)
    ]
    texts += [
        f"{make_word_sequence('p', 0, 60)} {make_word_sequence(f'{n}-', 0, rng.randint(3, 25))}"
        for n in range(80)
    ]
    texts += [make_word_sequence("copy", 0, 30)] * 100 + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return texts


def make_edited_copies(count: int) -> list[str]:
    """Build a text and copies with up to five words replaced or deleted, giving matches and near misses."""
    rng = random.Random(0)
    words = make_word_sequence("f", 0, 150).split()
    texts = [" ".join(words)]
    for copy_id in range(1, count):
        positions = rng.sample(range(len(words)), rng.randint(1, 5))
        edits = {
            position: rng.choice([f"e{copy_id}", f"e{copy_id}", ""])
            for position in positions
        }
        texts.append(
            " ".join(edits.get(position, word) for position, word in enumerate(words))
        )
    rng.shuffle(texts)
    return texts


@pytest.fixture
def tile_rows(monkeypatch) -> dict[str, int]:
    """Record the tile stage's input (``sent``) and output (``made``) row counts for the last search."""
    counts = {}

    def map_groups_with_counts(df, keys, fields, kernel):
        if keys != ["tile"]:
            return map_groups(df, keys, fields, kernel)
        input_df = materialize(df)
        output_df = materialize(map_groups(input_df, keys, fields, kernel))
        counts.update(sent=input_df.count(), made=output_df.count())
        return output_df

    monkeypatch.setattr(
        "feedsync.llm.near_duplicates.map_groups", map_groups_with_counts
    )
    return counts


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize(("size", "common"), [(3, 2), (100, 0), (100, 67), (1000, 920)])
def test_minhash_estimates_are_unbiased_with_bounded_variance(bits, size, common):
    hasher = MinHasher(80, bits)
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(200):
        shingles = rng.integers(0, 2**64, 2 * size - common, np.uint64)
        minima = np.stack(
            [hasher.minima(shingles[:size]), hasher.minima(shingles[-size:])]
        )
        signatures, _ = hasher.sketch(minima)
        estimates.append(hasher.estimates(signatures[:1], signatures[1:]).item())
    similarity = common / (2 * size - common)
    collision_prob = 2.0**-bits
    match_prob = collision_prob + (1 - collision_prob) * similarity
    assert signatures.nbytes == 2 * 256 * bits // 8
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.015)
    assert np.std(estimates) < 1.2 * np.sqrt(match_prob * (1 - match_prob) / 256) / (
        1 - collision_prob
    )


@pytest.mark.parametrize("block_size", [8, 512])
def test_groups_match_reference_sql_across_block_sizes(spark, tmp_path, block_size):
    docs = make_documents(spark, make_borderline_texts())
    assert_same_rows(
        find_near_duplicate_groups(docs, 85, block_size=block_size),
        query_documents(
            write_documents(docs, tmp_path), statements.DUPLICATE_GROUPS_SQL
        ),
    )


def test_large_group_with_near_misses_emits_fewer_tile_rows_than_documents(
    spark, tmp_path, tile_rows
):
    docs = make_documents(spark, make_edited_copies(300))
    assert_same_rows(
        find_near_duplicate_groups(docs, 85, block_size=16),
        query_documents(
            write_documents(docs, tmp_path), statements.DUPLICATE_GROUPS_SQL
        ),
    )
    assert tile_rows["made"] < 300


def test_skips_pairwise_comparison_for_texts_with_too_many_unique_shingles(
    spark, tile_rows
):
    texts = [
        f"{make_word_sequence('p', 0, 104)} {make_word_sequence(f'{n}-', 0, 9)}"
        for n in range(300)
    ]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), 85, block_size=16
    )
    assert groups_df.filter("kept").count() == 300
    assert tile_rows["sent"] == 0


def test_finds_pairs_at_exact_threshold_across_blocks(spark, tile_rows):
    # Jaccard similarity is 170/200 within each pair and 160/210 between texts of different pairs.
    texts = [
        f"{make_word_sequence('p', 0, 164)} {make_word_sequence(f'pair{n // 2}-', 0, 10)} {make_word_sequence(f'{n}-', 0, 15)}"
        for n in range(100)
    ]
    docs = make_documents(spark, texts, doc_id=list(range(100)))
    groups_df = find_near_duplicate_groups(docs, 85, block_size=4).select(
        "doc_id", "component_id"
    )
    assert_same_rows(groups_df, [(n, n - n % 2) for n in range(100)])
    assert tile_rows["made"] > 0


def test_matches_all_texts_sharing_an_id_across_blocks(spark):
    chain = [make_word_sequence("c", 7 * step, 7 * step + 104) for step in range(40)]
    texts = (
        chain + chain + [make_word_sequence(f"{n}-", 0, 10 + 9 * n) for n in range(40)]
    )
    docs = make_documents(spark, texts, doc_id=[*range(40)] * 3)
    groups_df = find_near_duplicate_groups(docs, 85, block_size=2)
    assert_same_rows(groups_df.select("component_id"), [(0,)] * 120)


def test_keeps_one_row_per_group_and_all_rows_without_words_or_id(spark):
    long_text = make_word_sequence("w", 0, 30_000)
    other_text = make_word_sequence("x", 0, 30_000)
    rows = [
        (3, long_text),
        (2, f"{long_text} end"),
        (2, f"{long_text} end"),
        (4, f"{long_text} {other_text}"),
    ]
    rows += [(5, None), (6, ""), (None, long_text), (None, long_text)]
    ids, texts = map(list, zip(*rows))
    deduplicated_df = drop_near_duplicates(make_documents(spark, texts, doc_id=ids))
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(2,), (4,), (5,), (6,), (None,), (None,)]
    )


def test_sample_corpus_matches_reference_sql_with_broadcast_disabled(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("feedsync.llm.frames.MAX_BROADCAST_ROWS", -1)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        groups_df = queries.duplicate_groups(spark, sample_dir)
        assert_same_rows(
            groups_df, query_documents(sample_dir, statements.DUPLICATE_GROUPS_SQL)
        )
