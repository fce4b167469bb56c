"""A five-stage pipeline that turns raw documents into token ids for training.

Each stage consumes the previous stage's full output. Results are written to Parquet and read back,
so losing an executor recomputes at most one stage. All stages but the last preserve their input
columns, whatever their names. Texts are processed in full, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from chaincrew.llm import bpe
from chaincrew.llm.corpus import read_corpus_table, resolve_tokenizer_path
from chaincrew.llm.decontamination import without_contaminated
from chaincrew.llm.line_dedup import with_deduplicated_lines
from chaincrew.llm.quality import QualityClassifier
from chaincrew.llm.queries import RANKS_FILE, training_labels
from chaincrew.llm.simhash import without_near_duplicates
from chaincrew.sources.files import FileSystem
from chaincrew.sources.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null, empty and blank texts are dropped. Rows with a null or duplicate id are classified by
    their text alone.
    """
    return QualityClassifier.fit(docs, training_labels(spark, sf_dir)).accepted(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each only in the first document containing it.

    No rows are dropped. Text that is null or has all its lines removed becomes an empty string.
    ``n_chars`` is recomputed if present.
    """
    deduplicated = with_deduplicated_lines(docs, min_docs=2, min_chars=10)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster.

    Texts without words form one cluster. Rows with a null id are kept, as are all rows that share
    a retained id.
    """
    return without_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item.

    Null and empty texts are kept. Rows with a null or duplicate id are checked by their text alone.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return without_contaminated(docs, benchmark, window_words=10)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each ``doc_id`` with its BPE ``ids``, token count and SHA-256 of the decoded text.

    Produces one row per input row. Null and empty texts have no tokens.
    """
    return bpe.round_trip(docs, resolve_tokenizer_path(RANKS_FILE)).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output.

    Stage outputs are deleted when the application exits. Use `run_into` to keep them.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_into(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Like `run`, but save each stage's output in ``out_dir`` under the stage's name.

    Outputs are written atomically, and stages with existing output are skipped. An interrupted
    run therefore resumes where it stopped, and a changed corpus requires a new ``out_dir``.
    """
    file_system = FileSystem(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table_path = f"{out_dir}/{name}"
        if not file_system.exists(table_path):
            with file_system.staging_folder(out_dir) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir)
                file_system.move_into_place(staging_dir, table_path)
        docs = spark.read.parquet(table_path)
    return docs
