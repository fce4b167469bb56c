"""Bloom-style filters that rule out rows with no match in another table, without shuffling them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
    zeroifnull,
)

BITMAP_WORDS = 1 << 20


def flag_possible_matches(
    rows: DataFrame, lookup: DataFrame, flag_column: str, *key: str
) -> DataFrame:
    """Add ``flag_column``, true for rows whose ``key`` may be in ``lookup`` (no false negatives).

    The lookup keys are hashed into a bitmap capped at ``BITMAP_WORDS`` words, so it is always safe
    to broadcast. More keys only produce more false positives, which a subsequent join removes.
    """
    key_hash = xxhash64(*key)
    word_index = shiftright(key_hash, 6).bitwiseAND(BITMAP_WORDS - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return (
        rows.join(broadcast(bitmap), word_index == col("_word"), "left")
        .withColumn(flag_column, zeroifnull("_bits").bitwiseAND(bit_mask) != 0)
        .drop(*bitmap.columns)
    )


def filter_possible_matches(rows: DataFrame, lookup: DataFrame, *key: str) -> DataFrame:
    """Keep only the rows flagged by `flag_possible_matches`."""
    return (
        flag_possible_matches(rows, lookup, "_flag", *key).filter("_flag").drop("_flag")
    )
