"""Test source mixing against a reference that redistributes excess budget. All texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from feedsync.llm import queries
from feedsync.llm.mixing import mix_sources, plan_mix, compute_sampling_rates
from tests.compare import assert_same_rows, to_multiset
from tests.llm.corpus import make_documents, sample


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                budget_per_weight * weights.pop(source), 3 * sizes[source]
            )
    return targets


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_iterative_redistribution(spark, seed):
    rng = random.Random(seed)
    sources = [None, "", "B", "a", "é", "😀", "～", "s10", "s2"]
    sizes = {source: rng.choice([0, 5, 5, 300, 900, 10**5]) for source in sources}
    sizes_df = spark.createDataFrame(sizes.items(), "source string, size long")
    targets = {
        row.source: row.target
        for row in compute_sampling_rates(sizes_df, (1, 2, 3)).collect()
    }
    assert targets == pytest.approx(reference_targets(sizes))


def test_copy_count_is_floor_or_ceiling_of_sampling_rate(spark):
    sources = ["big"] * 4000 + ["small"] * 1000 + [None] * 500 + ["unlisted"] * 500
    docs = make_documents(spark, ["two words"] * 6000, source=sources)
    mixed_rows = mix_sources(
        docs, {"big": 2, "small": 2.5, None: 1.5}, draws=1
    ).collect()
    rows_per_source = Counter(row.source for row in mixed_rows)
    assert rows_per_source == pytest.approx(
        {"big": 2000, "small": 2500, None: 1500}, rel=0.05
    )
    rows_per_doc = Counter((row.source, row.doc_id) for row in mixed_rows)
    copy_counts = {(source, n) for (source, _), n in rows_per_doc.items()}
    assert copy_counts == {("big", 1), ("small", 2), ("small", 3), (None, 3)}


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = make_documents(spark, ["x"] * 300, source=["a", "b"] * 150)
    baseline, repartitioned, reseeded = (
        to_multiset(mix_sources(df, (1, 2), seed=seed).select("doc_id", "copy"))
        for df, seed in [(docs, 0), (docs.repartition(5), 0), (docs, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_handles_edge_case_rows(spark):
    texts = [None, "", "a\x0bb\xa0c", "a\x0bb\xa0c", "w " * 100_000]
    docs = make_documents(
        spark, texts, doc_id=[1, 2, 3, 3, None], source=["empty"] * 2 + [None] * 3
    )
    assert_same_rows(
        plan_mix(docs, (1,)).select("doc_id", "size", "target", "copies"),
        [
            (1, 0, 0, 0),
            (2, 0, 0, 0),
            *[(3, 2, 100_004, 1)] * 2,
            (None, 100_000, 100_004, 1),
        ],
    )


def test_accepts_token_counts_as_sizes(spark):
    docs = make_documents(spark, ["x"] * 2, source=["a", "b"]).withColumn(
        "n", col("doc_id") * 20 + 10
    )
    plan_df = plan_mix(docs, (1,), size=col("n"), budget=1.5)
    assert_same_rows(
        plan_df.select("source", "target", "copies"), [("a", 30, 3), ("b", 30, 1)]
    )


def test_sample_corpus_mix_matches_reference_targets(spark, sample_dir):
    result = (
        queries.source_mix(spark, sample_dir)
        .toPandas()
        .merge(sample(sample_dir), how="outer")
    )
    assert result["size"].tolist() == [
        len(text.encode().split()) for text in result.text
    ]
    assert (result.taken <= 3 * result["size"]).all()
    by_source = result.groupby("source")
    targets = reference_targets(by_source["size"].sum().to_dict())
    assert by_source.target.first().to_dict() == pytest.approx(targets)
    assert by_source.taken.sum().to_dict() == pytest.approx(targets, rel=0.1)
