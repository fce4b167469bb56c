"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from chaincrew.llm.corpus import text_or_empty, extract_words
from chaincrew.llm.positional_index import PositionalIndex
from chaincrew.operators.skew import join_summary
from chaincrew.sources.workspace import materialize


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 2
) -> DataFrame:
    """Index ``docs`` and return the result of `measure_contamination`."""
    return measure_contamination(
        PositionalIndex.build(docs), benchmark, window_words, slop
    )


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Filter out documents that contain any window of a benchmark item, keeping all columns."""
    phrases, _ = _build_benchmark_windows(benchmark, window_words)
    contaminated = (
        PositionalIndex.build(docs).search(phrases).select("doc.*").distinct()
    )
    contaminated = materialize(contaminated, "contaminated")
    text_hash_matches = xxhash64(docs["text"]) == contaminated["text_hash"]
    return docs.join(
        contaminated,
        text_hash_matches & docs["doc_id"].eqNullSafe(contaminated["doc_id"]),
        "left_anti",
    )


def measure_contamination(
    index: PositionalIndex, benchmark: DataFrame, window_words: int = 10, slop: int = 2
) -> DataFrame:
    """Match each indexed document against a benchmark with ``item_id`` and ``text`` columns.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by an exact window match),
    ``contaminated`` (``n_hit > 0``), ``item_ids`` (items with an exact match) and
    ``near_item_ids`` (items with a window that matches with at most ``slop`` inserted words).
    Both arrays contain distinct ids as sorted strings.

    Null and empty texts have no words in either input. An item with a null id counts towards
    ``n_hit`` but is not listed. Each document row produces one result row, even if its id is null
    or duplicated. Other columns are ignored. An empty index gives an empty result, and an empty
    benchmark gives no matches.
    """
    phrases, phrase_items = _build_benchmark_windows(benchmark, window_words)
    matches = materialize(index.search(phrases, slop), "window-matches")
    is_exact = col("n_between") == 0
    matched_positions = matches.filter(is_exact).select(
        "doc", explode(sequence("start", col("end") - 1)).alias("position")
    )
    matched_items = (
        matches.select("doc", "phrase_id", is_exact.alias("is_exact"))
        .distinct()
        .join(phrase_items, "phrase_id")
        .drop("phrase_id")
    )
    match_summary = (
        matched_positions.unionByName(matched_items, allowMissingColumns=True)
        .distinct()
        .groupBy("doc")
        .agg(
            count("position").alias("n_hit"),
            collect_set(when(col("is_exact"), col("item_id"))).alias("item_ids"),
            collect_set("item_id").alias("near_item_ids"),
        )
    )
    array_cols = ("item_ids", "near_item_ids")
    return join_summary(index.documents(), match_summary, ["doc"], "left").select(
        "doc.doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        (zeroifnull("n_hit") > 0).alias("contaminated"),
        *(sort_array(coalesce(name, array())).alias(name) for name in array_cols),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct windows as phrases with ids, and the phrase-to-item mapping."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    n_windows = greatest(size("words") - window_words + 1, lit(1))
    windows = (
        benchmark.select(
            col("item_id").cast("string"), extract_words(text_or_empty()).alias("words")
        )
        .filter(size("words") > 0)
        .withColumn("first", explode(sequence(lit(1), n_windows)))
        .select("item_id", F.slice("words", "first", window_words).alias("terms"))
    )
    distinct_windows = windows.select("terms").distinct()
    windows_with_ids = distinct_windows.withColumn(
        "phrase_id", monotonically_increasing_id()
    )
    phrases = materialize(windows_with_ids, "windows")
    phrase_items = (
        windows.join(phrases, "terms").select("phrase_id", "item_id").distinct()
    )
    return phrases, materialize(phrase_items, "window-items")
