"""Shared column expressions and settings for the text operators."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

# Matches a word in lowercased text: a run of a-z, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z in ``text``, using the much faster ``lower`` for pure ASCII input."""
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(WORD), 0)


def index_sequence(count: Column) -> Column:
    """Return 0 to ``count - 1``, or null if ``count <= 0``, where ``sequence`` would descend."""
    return when(count > 0, sequence(lit(0), count - 1))


def sample_by_hash(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Sample up to ``size`` rows with the lowest 64-bit hashes, regardless of partitioning.

    Filters on a hash threshold first; otherwise every task would send ``size`` rows to be merged.
    """
    fraction = min((2 * size + 100) / max(df.count(), 1), 1.0)
    return (
        df.filter(hash_col <= (fraction - 0.5) * 2.0**64).orderBy(hash_col).limit(size)
    )


def hash128(*cols: Column | str) -> Column:
    """Return a 128-bit hash. 64 bits would collide on the lines or vectors of a large corpus."""
    return struct(xxhash64(*cols).alias("low"), xxhash64(lit(1), *cols).alias("high"))
