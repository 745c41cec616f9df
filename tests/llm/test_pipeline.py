"""Test the corpus pipeline end to end. All texts, including the corrupted ones, are synthetic."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, filter_by_language, run
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    collect_column,
    make_documents,
    write_documents,
    generate_prose,
)


def test_applies_every_stage_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    def read_stage_ids(stage: str) -> list[int]:
        (stage_dir,) = (tmp_path / "out" / stage).iterdir()
        return sorted(
            row.doc_id for row in spark.read.parquet(str(stage_dir)).collect()
        )

    def fail_stage(*_):
        raise OSError("stopped")

    clean = [generate_prose(random.Random(seed), 200) for seed in range(60)]
    non_alphabetic = [None, "", "1234 5678"]
    corrupted = [
        " ".join(f"{word.upper()}!!" for word in text.split()) for text in clean[:10]
    ]
    duplicates = [clean[0], f"{clean[1]} And more.", clean[2].lower()]
    texts = clean + duplicates + corrupted + non_alphabetic
    sources = ["big" if n % 3 else "small" for n in range(len(texts))]
    docs = make_documents(spark, texts, source=sources)
    data_dir = write_documents(docs, tmp_path)
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            corpus_pipeline, "STAGES", [*STAGES[:3], ("source_mix", fail_stage)]
        )
        run(spark, data_dir, output_dir)
    rows = run(spark, data_dir, output_dir).collect()

    assert read_stage_ids("language_id") == list(range(73))
    assert read_stage_ids("quality_classifier") == list(range(63))
    assert read_stage_ids("near_dedup") == list(range(60))
    mixed_ids = read_stage_ids("source_mix")
    assert [n for n in mixed_ids if n % 3 == 0] == sorted([*range(0, 60, 3)] * 2)
    assert sum(n % 3 > 0 for n in mixed_ids) == pytest.approx(20, abs=2)
    assert sorted(row.doc_id for row in rows) == mixed_ids and all(
        row.lossless for row in rows
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        run(spark, write_documents(make_documents(spark, []), tmp_path)).collect() == []
    )


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    docs = make_documents(spark, ["words", "123", None], lang=[None] * 3)
    assert collect_column(filter_by_language(spark, docs, ""), "text") == ["words"]


def test_preserves_long_text_despite_task_failures(spark, tmp_path, lost_tasks):
    long_text = generate_prose(random.Random(0), 150_000)
    data_dir = write_documents(make_documents(spark, [long_text, long_text]), tmp_path)
    with lost_tasks():
        result_df = run(spark, data_dir)
    assert_same_rows(result_df.select("doc_id", "lossless"), [(0, True)])
