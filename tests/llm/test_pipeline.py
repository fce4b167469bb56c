import os
from random import Random

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from chaincrew.llm.quality import QualityClassifier
from chaincrew.sources.files import FileSystem
from chaincrew.sources.workspace import materialize
from tests.interruptions import Stopped, crash_before_call
from tests.llm.samples import to_multiset, create_docs_df, generate_prose
from tests.llm.test_bpe import encode_reference
from tests.llm.test_decontamination import create_benchmark_df
from tests.llm.test_quality import create_labels_df, generate_mixed_quality_docs

MIXED_QUALITY_DOCS = list(generate_mixed_quality_docs(300))
BENCHMARK_TEXT = generate_prose(Random(6), 25)


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in MIXED_QUALITY_DOCS]
    create_labels_df(spark, labels).write.parquet(str(tmp_path / "labels.parquet"))
    create_benchmark_df(spark, [(1, BENCHMARK_TEXT)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_applies_every_stage_and_retains_clean_docs(spark, folder):
    rng = Random(7)
    clean_docs = dict(MIXED_QUALITY_DOCS[::2])
    unique_text = generate_prose(rng, 100)
    injected_docs = [
        (1000, f"{unique_text}\n{clean_docs[0]}"),
        (1001, clean_docs[2].replace(" ", "  ", 1)),
        (1002, f"{generate_prose(rng, 60)} {BENCHMARK_TEXT} {generate_prose(rng, 60)}"),
    ]
    create_docs_df(spark, MIXED_QUALITY_DOCS + injected_docs).write.parquet(
        f"{folder}/documents.parquet"
    )
    expected = [
        (doc_id, encode_reference(text))
        for doc_id, text in (clean_docs | {1000: unique_text}).items()
    ]
    assert to_multiset(
        corpus_pipeline.run(spark, folder).select("doc_id", "ids")
    ) == to_multiset(expected)


def test_resumes_after_crash_without_rerunning_completed_stages(spark, folder, out_dir):
    create_docs_df(spark, MIXED_QUALITY_DOCS).write.parquet(
        f"{folder}/documents.parquet"
    )
    with crash_before_call(FileSystem, "move_into_place", 2), pytest.raises(Stopped):
        corpus_pipeline.run_into(spark, folder, out_dir)
    assert os.listdir(out_dir) == ["quality_classifier"]

    with crash_before_call(QualityClassifier, "fit", 1):
        result_df = corpus_pipeline.run_into(spark, folder, out_dir)
    expected = [
        (doc_id, encode_reference(text)) for doc_id, text in MIXED_QUALITY_DOCS[::2]
    ]
    assert to_multiset(result_df.select("doc_id", "ids")) == to_multiset(expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_docs_and_preserves_schema(
    spark, folder, docs, name, stage
):
    contaminated_docs = [(None, BENCHMARK_TEXT), (8, BENCHMARK_TEXT)] if docs else []
    input_df = create_docs_df(spark, docs + contaminated_docs).withColumn(
        "n_chars", length("text").cast("long")
    )
    result_df = materialize(stage(spark, input_df, folder), name)
    if name == "byte_level_bpe":
        assert result_df.count() == input_df.count()
        return
    assert result_df.dtypes == input_df.dtypes
    assert result_df.filter(col("n_chars") != length("text")).isEmpty()
    if name == "benchmark_decontamination":
        assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(docs)
    if name == "simhash_near_dedup":
        blank_or_null_id_df = result_df.filter("doc_id IS NULL OR doc_id IN (1, 2, 3)")
        assert blank_or_null_id_df.count() == (4 if docs else 0)
