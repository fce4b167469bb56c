"""A positional inverted index with phrase search, in pure Spark SQL.

The index is sharded by document: each file holds the postings for a subset of documents. Building
it therefore needs no shuffle, and the posting lists of frequent terms are spread across all files.
A search starts from each phrase's rarest term, intersects its postings with those of the second
rarest at the expected offset, and looks up the other terms only in the remaining documents.

Posting lists are fetched by joining on the term, which does not require sorted files. Postings are
written unsorted because sorting would force each task to buffer one row per input word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_first,
    col,
    collect_set,
    explode,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chaincrew.llm.corpus import select_id_and_text, extract_words
from chaincrew.operators.membership import filter_possible_matches
from chaincrew.sources.files import FileSystem
from chaincrew.sources.workspace import materialize, new_folder_path

# Sentinel term appended to each document. Its position equals the document's word count.
END_TERM = ""
POSITION_BLOCK_BITS = 5

# Large dictionaries let Parquet store each term and each document's key once per row group.
_FILE_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": 16 << 20}
_CANDIDATE_KEY = ["phrase_id", "doc", "origin"]


@dataclass(frozen=True)
class PositionalIndex:
    """An index of stored postings with columns ``term``, ``position`` and ``doc``.

    ``position`` is a zero-based word offset. ``doc`` is a struct of ``doc_id`` and a hash of the
    text, which distinguishes texts that share an id and makes joins null-safe.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PositionalIndex:
        """Index every word in ``docs``. Without ``path``, the index is deleted on application exit."""
        spark = docs.sparkSession
        index_path = path or new_folder_path(spark, "postings")
        terms = array_append(extract_words(col("text")), END_TERM)
        (
            select_id_and_text(docs)
            .withColumn("text_hash", xxhash64("text"))
            .select("doc_id", "text_hash", posexplode(terms).alias("position", "term"))
            .write.options(**_FILE_OPTIONS)
            .parquet(index_path)
        )
        if path is None:
            FileSystem(spark, index_path).discard_on_exit(index_path)
        return cls.open(spark, index_path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        doc = struct("doc_id", "text_hash").alias("doc")
        return cls(spark.read.parquet(path).select("term", "position", doc))

    def documents(self) -> DataFrame:
        """Return ``doc`` and ``n_words`` for every indexed row."""
        end_postings = self.postings.filter(col("term") == END_TERM)
        return end_postings.select("doc", col("position").cast("long").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Search for phrases, each given as a unique ``phrase_id`` and an array of ``terms``.

        A match contains the terms in order, with at most ``slop`` intervening words. Returns
        ``phrase_id``, ``doc``, ``start``, ``end`` (exclusive) and ``n_between`` for the shortest
        match at each start position. ``n_between`` is 0 for exact matches.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        terms = self._by_rarity(phrases)
        return _match_phrases(
            self._terms_around(self._candidates(terms, slop), terms, slop), slop
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return each term with its ``offset`` in the phrase and its ``rarity`` rank (1 is rarest)."""
        terms = phrases.select(
            "phrase_id",
            size("terms").alias("n_terms"),
            posexplode("terms").alias("offset", "term"),
        )
        frequencies = (
            filter_possible_matches(self.postings, terms, "term")
            .groupBy("term")
            .count()
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        ranked_terms = terms.join(frequencies, "term", "left").select(
            *terms.columns, row_number().over(rarity_window).alias("rarity")
        )
        return materialize(ranked_terms, "phrase-terms")

    def _candidates(self, terms: DataFrame, slop: int) -> DataFrame:
        """Find candidate start positions by intersecting the postings of the two rarest terms."""
        rarest = terms.filter(col("rarity") == 1)
        second_rarest = terms.filter(col("rarity") == least(lit(2), "n_terms"))
        anchors = (
            filter_possible_matches(self.postings, rarest, "term")
            .join(rarest, "term")
            .select(
                "phrase_id", "doc", (col("position") - col("offset")).alias("origin")
            )
        )
        postings = filter_possible_matches(self.postings, second_rarest, "term")
        candidates = _join_postings_within_slop(
            anchors.join(second_rarest, "phrase_id"), postings, slop, "left_semi"
        )
        return materialize(
            candidates.select(*_CANDIDATE_KEY).distinct(), "phrase-candidates"
        )

    def _terms_around(
        self, candidates: DataFrame, terms: DataFrame, slop: int
    ) -> DataFrame:
        candidate_postings = filter_possible_matches(
            self.postings, candidates, "doc.text_hash"
        )
        postings = filter_possible_matches(candidate_postings, terms, "term")
        return _join_postings_within_slop(
            candidates.join(terms, "phrase_id"), postings, slop, "inner"
        )


def _join_postings_within_slop(
    expected_terms: DataFrame, postings: DataFrame, slop: int, how: str
) -> DataFrame:
    """Join each term to its postings within ``slop`` words of ``origin + offset``.

    The join key includes a position block to avoid quadratic cost on texts that repeat one word.
    """
    expected_position = col("origin") + col("offset")
    first_block, last_block = (
        shiftright(expected_position + delta, POSITION_BLOCK_BITS)
        for delta in (-slop, slop)
    )
    join_keys = ["term", "block", "doc"]
    block_postings = postings.withColumn(
        "block", shiftright("position", POSITION_BLOCK_BITS)
    )
    block_postings = block_postings.select(
        "position", *(col(name).alias(f"found_{name}") for name in join_keys)
    )
    conditions = [col(name) == col(f"found_{name}") for name in join_keys]
    return expected_terms.withColumn(
        "block", explode(sequence(first_block, last_block))
    ).join(
        block_postings,
        [*conditions, F.abs(col("position") - expected_position) <= slop],
        how,
    )


def _match_phrases(term_matches: DataFrame, slop: int) -> DataFrame:
    """Match greedily from each occurrence of the first term, taking the earliest next term."""

    def advance_match(acc: Column, posting: Column) -> Column:
        is_next_term = (posting["offset"] == acc["offset"] + 1) & (
            posting["position"] > acc["position"]
        )
        return when(is_next_term, posting).otherwise(acc)

    start = col("first.position")
    end = col("last.position") + 1
    return (
        term_matches.groupBy(*_CANDIDATE_KEY, "n_terms")
        .agg(sort_array(collect_set(struct("offset", "position"))).alias("found"))
        .withColumn(
            "first", explode(F.filter("found", lambda posting: posting["offset"] == 0))
        )
        .withColumn("last", aggregate("found", "first", advance_match))
        .filter(col("last.offset") == col("n_terms") - 1)
        .groupBy("phrase_id", "doc", start.alias("start"))
        .agg(
            F.min(end).alias("end"),
            F.min(end - start - col("n_terms")).alias("n_between"),
        )
        .filter(col("n_between") <= slop)
    )
