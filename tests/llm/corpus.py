"""Helpers for building and querying small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Fragments that tokenizers and word splitters tend to handle inconsistently.
_EDGE_CASE_FRAGMENTS = [
    *"'st \n\t\r\x00\x1c\x85\xa0 ́﻿aé1٣!-▁�😀日",
    "  ",
    "--",
    "'s",
    "'re",
    "ll",
]
_EDGE_CASE_FRAGMENTS += ["the", "ing", "İ", "<s>", "<|endoftext|>", "<|end"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "same",
    "same",
    "Plain words, and it's 2024!",
    "a" * 20_001,
    " " * 5_000 + "x",
    "-" * 3_003,
    "ab" * 4_000,
    "long text " * 30_000,
]


def generate_edge_case_texts(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.choice([1, 2, 3, 8, 300])))
        for _ in range(count)
    ]


def generate_prose(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne tu ra si"
) -> str:
    """Generate sentences of random words built from ``syllables``."""
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 11]) for start in range(0, n_words, 11))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_documents(spark: SparkSession, texts: list, **columns: list) -> DataFrame:
    """Build documents with IDs from 0, one language and one source, unless overridden by ``columns``."""
    defaults = {
        "doc_id": range(len(texts)),
        "lang": ["xx"] * len(texts),
        "source": ["s"] * len(texts),
    }
    schema = pa.schema(
        {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
    )
    return spark.createDataFrame(
        pa.table(defaults | columns | {"text": texts}, schema)
    ).coalesce(2)


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    table = df.select("doc_id", column).toArrow().sort_by("doc_id")
    return table[column].to_pylist()


def sample(data_dir: str, table: str = "documents") -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def write_documents(docs: DataFrame, output_dir: Path) -> str:
    docs.write.parquet(f"{output_dir}/documents.parquet")
    return str(output_dir)


def query_documents(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the documents in ``data_dir`` and return its rows."""
    path = Path(data_dir) / "documents.parquet"
    with duckdb.connect() as connection:
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view("documents")
        return connection.sql(sql).fetchall()
