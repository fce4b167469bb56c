"""Cross-document line deduplication in pure Spark SQL, for boilerplate such as menus and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from chaincrew.llm.corpus import ascii_lower, text_or_empty, hash128
from chaincrew.operators.skew import join_summary
from chaincrew.sources.workspace import materialize

ASCII_WHITESPACE = " \t\n\v\f\r"


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 2, min_chars: int = 10
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A normalized line with
    at least ``min_chars`` code points that appears in at least ``min_docs`` documents is removed
    from all of them except the one with the smallest id. Other lines keep their content and order.

    Null or empty text counts as one empty line, and text with every line removed becomes empty.
    Rows that share an id count as one document, but each produces its own output row. Rows with a
    null id do not count toward ``min_docs``, but lines duplicated across other documents are still
    removed from them. Other columns are ignored, and empty input produces empty output.
    """
    deduplicated = _deduplicate_lines(
        docs.select("doc_id", "text"), min_docs, min_chars
    )
    return deduplicated.select("row.doc_id", "text", "n_lines", "n_dropped")


def with_deduplicated_lines(
    docs: DataFrame, min_docs: int = 2, min_chars: int = 10
) -> DataFrame:
    """Deduplicate ``text`` as in `drop_repeated_lines`, keeping all rows and columns of ``docs``."""
    deduplicated = _deduplicate_lines(docs, min_docs, min_chars)
    return deduplicated.withColumn(
        "row", col("row").withField("text", col("text"))
    ).select("row.*")


def _deduplicate_lines(docs: DataFrame, min_docs: int, min_chars: int) -> DataFrame:
    """Drop duplicate lines, shuffling only hashes and positions per line and full text at most once."""
    lines = col("lines")
    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), dropped_positions)
    return (
        docs.select(struct("*").alias("row"), _text_key())
        .join(_find_positions_to_drop(docs, min_docs, min_chars), "text_key", "left")
        .withColumn("lines", split(coalesce("row.text", lit("")), "\n"))
        .select(
            "row",
            array_join(transform(kept_positions, lambda pos: lines[pos]), "\n").alias(
                "text"
            ),
            size(lines).cast("long").alias("n_lines"),
            size(dropped_positions).cast("long").alias("n_dropped"),
        )
    )


def _find_positions_to_drop(
    docs: DataFrame, min_docs: int, min_chars: int
) -> DataFrame:
    """Return the positions of the duplicate lines to drop from each text.

    Partial aggregation and a skew-aware join handle hot keys, such as a line that appears in a
    third of all documents.
    """
    doc_id = col("text_key.doc_id")
    trimmed_line = btrim("line", lit(ASCII_WHITESPACE))
    line_hashes = materialize(
        docs.select(_text_key(), text_or_empty().alias("text"))
        .select("text_key", posexplode(split("text", "\n")).alias("position", "line"))
        .filter(length(trimmed_line) >= min_chars)
        .select("text_key", "position", ascii_lower(trimmed_line).alias("key"))
        .select("text_key", "position", hash128("key").alias("hash"))
        .select("text_key", "position", "hash.*"),
        "line-hashes",
    )
    duplicate_hashes = (
        line_hashes.groupBy("low", "high")
        .agg(count_distinct(doc_id).alias("n_docs"), F.min(doc_id).alias("owner"))
        .filter(col("n_docs") >= min_docs)
    )
    return (
        join_summary(line_hashes, duplicate_hashes, ["low", "high"])
        .filter(~doc_id.eqNullSafe(col("owner")))
        .groupBy("text_key")
        .agg(collect_set("position").alias("dropped"))
    )


def _text_key() -> Column:
    """Build a join key that distinguishes texts sharing an id. The struct makes it null-safe."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "text_key"
    )
