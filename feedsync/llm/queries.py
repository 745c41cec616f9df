"""Queries that run each operator on a full table with production settings and return flat reports."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from feedsync.llm.kernels import sanitize_text
from feedsync.llm.language import identify_languages, train_language_model
from feedsync.llm.license_templates import NAME_TEMPLATES
from feedsync.llm.licenses import scan_licenses
from feedsync.llm.mixing import plan_mix, repeat_rows, word_count
from feedsync.llm.near_duplicates import find_near_duplicate_groups
from feedsync.llm.neighbours import find_nearest_neighbours
from feedsync.llm.pieces import round_trip_pieces
from feedsync.llm.quality import score_quality, train_quality_model
from feedsync.llm.token_counts import count_tokens
from feedsync.llm.token_files import read_token_files, write_token_files
from feedsync.session import materialize, resolve_output_folder
from feedsync.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those too long for a context window."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_BPE, tokenizer_dir),
    )
    n_bytes = octet_length(sanitize_text()).cast("long")
    over_limit = col("n_tokens") > max_tokens
    return counts_df.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs_df = _read_documents(spark, data_dir).withColumn("held_out", held_out)
    labelled_df = identify_languages(
        docs_df, train_language_model(docs_df.filter("NOT held_out"))
    )
    n_spans = size("spans").alias("n_spans")
    return labelled_df.select("doc_id", "held_out", "lang_pred", "score", n_spans)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    token_files_dir = f"{resolve_output_folder(spark, output_dir)}/token_files"
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE, tokenizer_dir)
    write_token_files(
        _read_documents(spark, data_dir), token_files_dir, tokenizer_path, end_id=0
    )
    tokens_df = read_token_files(spark, token_files_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a common license and which license notices it contains.

    ``score`` increases from 0 towards 1 with the number of fixed words in the longest match.
    """

    def join_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    matches, base = col("matches"), col("base")
    name_matches = F.filter(
        matches, lambda match: match["label"].isin(*dict(NAME_TEMPLATES))
    )
    max_fixed_words = coalesce(array_max(matches["fixed_words"]), lit(0))
    return (
        scan_licenses(_read_documents(spark, data_dir))
        .withColumn("base", name_matches)
        .select(
            "doc_id",
            "n_words",
            size(base).cast("long").alias("n_base"),
            array_min(base["first_word"]).alias("first_word"),
            array_max(base["first_word"]).alias("last_word"),
            join_labels(base).alias("base_labels"),
            join_labels(matches).alias("labels"),
            (max_fixed_words / (max_fixed_words + 2)).alias("score"),
        )
    )


def duplicate_groups(
    spark: SparkSession, data_dir: str, similarity_pct: int = 85
) -> DataFrame:
    """Group near-duplicate documents and mark the first of each group as the one to keep."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir), similarity_pct)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the sources by weight and report how many words each document contributes."""
    sizes_df = _read_documents(spark, data_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    plan_df = plan_mix(materialize(sizes_df), SOURCE_WEIGHTS, size=col("size"))
    last_copies_df = repeat_rows(plan_df, keep_unused=True).filter(
        "copy IS NULL OR copy = copies"
    )
    sampled_words = col("size") * coalesce("copy", lit(0))
    return last_copies_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained only on the corpus itself."""
    docs_df = _read_documents(spark, data_dir)
    return score_quality(docs_df, train_quality_model(docs_df)).select(
        "doc_id", "score", "keep"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_stride: int = 20, k: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose ID is divisible by ``query_stride``."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors_df, vectors_df.filter(col("vec_id") % query_stride == 0), k
    )


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece, and return digests of both results."""
    round_trip_df = round_trip_pieces(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(PIECE_BPE, tokenizer_dir),
    )
    return round_trip_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
