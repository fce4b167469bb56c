"""Queries that run each operator on a full table and return one row of metrics per input row.

Texts, ids and spans are reported as digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from chaincrew.llm import bpe
from chaincrew.llm.corpus import read_corpus_table, resolve_tokenizer_path
from chaincrew.llm.decontamination import find_contamination
from chaincrew.llm.embedding_dedup import cluster_embeddings
from chaincrew.llm.licenses import scan_licenses
from chaincrew.llm.line_dedup import drop_repeated_lines
from chaincrew.llm.pii import find_pii
from chaincrew.llm.pii_spans import BASE_KINDS
from chaincrew.llm.quality import MIN_SCORE, QualityClassifier
from chaincrew.llm.simhash import cluster_by_simhash
from chaincrew.llm.token_counts import count_tokens
from chaincrew.llm.token_files import read_token_files, write_token_files
from chaincrew.sources.workspace import new_folder_path

CONTEXT_TOKENS = 2048
END_ID = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"

# Equivalent of `repeated_lines` as a single DuckDB statement; not designed to scale.
REPEATED_LINES_SQL = (files(__package__) / "sql" / "repeated_lines.sql").read_text(
    encoding="utf-8"
)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those that exceed a 2,048-token context."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    counts = count_tokens(_read_documents(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and cluster within its label, at cosine similarity >= 0.93."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(RANKS_FILE, tokenizer_dir)
    return bpe.round_trip(
        _read_documents(spark, data_dir), ranks_path, packed=True
    ).select(
        "doc_id",
        _count_packed_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's well-formed PII by kind, and list all spans to redact."""
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return _size_as_long(
            F.filter(base_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    def format_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return find_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = _read_documents(spark, data_dir)
    return (
        QualityClassifier.fit(docs, training_labels(spark, data_dir))
        .scores(docs)
        .select(
            "doc_id",
            _is_held_out().alias("held_out"),
            "score",
            (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
        )
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the 25% held out for measuring accuracy."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a digest of the remaining text."""
    return drop_repeated_lines(
        _read_documents(spark, data_dir), min_docs=2, min_chars=10
    ).select("doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256"))


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to binary files, then read them back and summarize each document."""
    out_dir = out_dir or new_folder_path(spark, "token-ids")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(_read_documents(spark, data_dir), out_dir, tokenizer_path, END_ID)
    return read_token_files(spark, out_dir, packed=True).select(
        "doc_id",
        "start",
        _count_packed_ids("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate MIT, Apache and GPL mentions in each document, and list all stated license terms."""
    base_findings = F.filter("findings", lambda finding: finding["source"] == "base")

    def format_labels(findings: Column) -> Column:
        return array_join(sort_array(array_distinct(findings["label"])), ",")

    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _size_as_long(base_findings).alias("n_base"),
        array_min(base_findings["word"]).alias("first_word"),
        array_max(base_findings["word"]).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(col("findings")).alias("labels"),
        "score",
        "expression",
        "terms",
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its cluster at Hamming distance <= 4."""
    clusters = cluster_by_simhash(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_as_long("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _size_as_long("near_item_ids").alias("n_near_items"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _size_as_long(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def _count_packed_ids(ids_col: str) -> Column:
    return (length(ids_col) / 4).cast("long")
