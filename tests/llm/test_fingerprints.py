"""Test Order MinHash against a reference implementation. All texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, size
from xxhash import xxh64_intdigest

from feedsync.llm.fingerprints import add_fingerprints, fingerprint_similarity
from tests.compare import explain_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, make_documents


def chained_hash(*values: bytes) -> int:
    """Compute Spark's xxhash64 with the lower 32 bits cleared."""
    state = 42
    for value in values:
        state = xxh64_intdigest(value, state)
    return state >> 32 << 32


def reference_tuples(text: str, slots: int = 64) -> list[list[int]]:
    words = text.encode().split()
    kmer_counts = Counter()
    indexed_kmers = []
    for position in range(len(words)):
        kmer = chained_hash(*reversed(words[max(position - 1, 0) : position + 1]))
        occurrence_hash = chained_hash(
            kmer.to_bytes(8, "little"), kmer_counts[kmer].to_bytes(4, "little")
        )
        indexed_kmers.append(
            (position, kmer, (occurrence_hash if kmer_counts[kmer] else kmer) ^ 2**63)
        )
        kmer_counts[kmer] += 1

    def select_min_kmers(offset: int) -> list[int]:
        selected = sorted(
            indexed_kmers, key=lambda entry: (entry[2] - offset) % 2**64
        )[:2]
        return [kmer for _, kmer, _ in sorted(selected)]

    return [select_min_kmers(slot * 2**64 // slots) for slot in range(slots)]


def compute_similarities(spark, pairs, **kwargs) -> list[float]:
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], ["doc_id", "a", "b"]
    )
    partial_df = add_fingerprints(pairs_df, "a", "a", **kwargs)
    fingerprints_df = add_fingerprints(partial_df, "b", "b", **kwargs)
    return collect_column(
        fingerprints_df.withColumn("near", fingerprint_similarity(col("a"), col("b"))),
        "near",
    )


def test_similarity_matches_reference_implementation(spark):
    rng = random.Random(0)

    def generate_text() -> str:
        return " ".join(rng.choices("abc", k=rng.choice([1, 2, 3, 10, 200])))

    pairs = [(generate_text(), generate_text()) for _ in range(60)]
    expected = [
        sum(x == y for x, y in zip(*map(reference_tuples, pair))) / 64 for pair in pairs
    ]
    assert compute_similarities(spark, pairs) == expected and len(set(expected)) > 5


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = [f"w{n}" for n in range(2000)]
    variants = [
        words,
        words[:1900] + [f"x{n}" for n in range(100)],
        words[1000:] + words[:1000],
        words * 2,
        [f"x{n}" for n in range(2000)],
    ]
    similarities = compute_similarities(
        spark, [(" ".join(words), " ".join(v)) for v in variants], slots=512
    )
    assert similarities == pytest.approx([1, (19 / 21) ** 2, 0.5, 0.25, 0], abs=0.07)


def test_handles_edge_case_texts(spark):
    docs = add_fingerprints(make_documents(spark, EDGE_CASE_TEXTS))
    fingerprints = dict(zip(EDGE_CASE_TEXTS, collect_column(docs, "fingerprint")))
    assert all(
        len(fingerprint) == (64 if (text or "").strip() else 0)
        for text, fingerprint in fingerprints.items()
    )
    long_text = "word " * 50_000
    cjk_text = "".join(map(chr, range(0x4E00, 0x4F00)))
    pairs = [("", None), ("", "x"), ("x", "x")]
    pairs += [(long_text + "a b " * 9_000, long_text), (cjk_text, cjk_text[9:])]
    *exact_scores, truncated_score, shifted_score = compute_similarities(spark, pairs)
    assert exact_scores == [1, 0, 1] and 0.3 < truncated_score < 0.8 < shifted_score


def test_plan_has_no_python_udfs_shuffles_or_duplicate_array_expressions(
    spark, sample_dir
):
    fingerprints_df = add_fingerprints(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = explain_plan(fingerprints_df.filter(size("fingerprint") > 0))
    assert "Python" not in plan and "Exchange" not in plan
    assert (plan.count("regexp_extract_all"), plan.count("sort_array(")) == (1, 3)
