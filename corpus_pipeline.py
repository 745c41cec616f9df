"""Build a training corpus from raw documents: filter, deduplicate, resample and tokenize.

    spark-submit --py-files feedsync.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the output of the previous one. All stages except the last preserve their input
columns, regardless of column names. Every stage accepts an empty table.
"""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, struct

from feedsync.llm.language import identify_languages, train_language_model
from feedsync.llm.mixing import mix_sources
from feedsync.llm.near_duplicates import drop_near_duplicates
from feedsync.llm.pieces import round_trip_pieces
from feedsync.llm.quality import score_quality, train_quality_model
from feedsync.llm.queries import PIECE_BPE, SOURCE_WEIGHTS, resolve_tokenizer_path
from feedsync.session import build_session, resolve_output_folder
from feedsync.sinks.versioned import VersionedTable
from feedsync.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.4


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, no script seen in training, or a low language score.

    The model is trained on rows with a ``lang`` label. If there are none, only documents whose
    text is null or has no letters are dropped. Duplicate rows are preserved.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_confident = col("score") >= MIN_LANGUAGE_SCORE
    return _apply_preserving_columns(
        docs, lambda df: identify_languages(df, model).filter(is_confident)
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality texts using the classifier. Duplicate rows are preserved."""
    model = train_quality_model(docs)
    return _apply_preserving_columns(
        docs, lambda df: score_quality(df, model).filter("keep")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID. Rows with no words or ID are kept."""
    return drop_near_duplicates(docs)


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, by its weight. Copies keep their ID."""
    return _apply_preserving_columns(docs, lambda df: mix_sources(df, SOURCE_WEIGHTS))


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``ids`` (empty for null text) and flag lossless round trips."""
    encoded_df = round_trip_pieces(docs, resolve_tokenizer_path(PIECE_BPE))
    lossless = col("decoded") == coalesce("text", lit(""))
    n_tokens = size("ids").cast("long")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        n_tokens.alias("n_tokens"),
        "ids",
        lossless.alias("lossless"),
    )


STAGES = [
    ("language_id", filter_by_language),
    ("quality_classifier", filter_by_quality),
    ("near_dedup", deduplicate_documents),
    ("source_mix", resample_sources),
    ("sentencepiece", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output as Parquet.

    Reusing the ``output_dir`` of an interrupted run resumes after its last completed stage.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = VersionedTable(spark, f"{output_root}/{name}")
        docs = (
            table.read() if table.exists() else table.write(stage(spark, docs, sf_dir))
        )
    return docs


def _apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that filters or replicates rows, without overwriting any input column."""
    packed_df = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    return operator(packed_df).select("row.*")


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
