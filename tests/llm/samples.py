"""Small test inputs and helpers for the corpus operators. All text is synthetic."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterable
from random import Random
from types import ModuleType

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Docs = list[tuple[int | None, str | None]]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "ids",
        "n_tokens",
        "spans",
        "lines",
        "line",
        "row",
        "position",
        "term",
        "doc",
    ),
    *(
        "node",
        "fingerprint",
        "component_id",
        "text_key",
        "text_hash",
        "dropped",
        "low",
        "start",
    ),
    *("content", "copies", "digest", "quality", "n_lines", "kept", "dotted.name"),
)

_EDGE_CASE_FRAGMENTS = (
    *(
        "the",
        "It",
        "WORD",
        "naïve",
        "é",
        "é",
        "́",
        "İ",
        "ΟΔΟΣ",
        "漢字",
        "😀",
        "▁",
        "½",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
    ),
    *(
        "'s",
        "'ll",
        "'",
        "l",
        "re",
        ".",
        ",",
        "!!",
        "<",
        "|>",
        "<|endoftext|>",
        "12",
        "3",
        "\x00",
    ),
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_edge_case_text(rng: Random, n_fragments: int) -> str:
    return "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=n_fragments))


def generate_prose(rng: Random, n_words: int) -> str:
    syllables = (
        "an",
        "ble",
        "er",
        "ha",
        "in",
        "or",
        "re",
        "st",
        "th",
        "tion",
        "ou",
        "wh",
    )
    words = (
        (
            rng.choice(("the", "of", "and", "to"))
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )
        for _ in range(n_words)
    )
    return " ".join(word + rng.choices(("", ",", "."), (12, 1, 1))[0] for word in words)


def make_edge_case_docs() -> Docs:
    """Build docs with nulls, blanks, very long text, duplicate rows and IDs, and unusual Unicode."""
    rng = Random(1)
    duplicate_row = (7, "A row that comes twice.\nWith a second line.")
    return [
        *(
            (1, None),
            (2, ""),
            (3, " \n\t "),
            (None, "A text that has no id."),
            (None, None),
        ),
        *(
            (-5, "x"),
            (2**62, "Straße"),
            duplicate_row,
            duplicate_row,
            (8, "One id,"),
            (8, "two texts."),
        ),
        (9, "\n".join(generate_prose(rng, 200) for _ in range(100))),
        *(
            (100 + i, generate_edge_case_text(rng, rng.randint(1, 80)))
            for i in range(60)
        ),
    ]


def create_docs_df(spark: SparkSession, docs: Docs) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(docs, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(2).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count rows for order-insensitive comparison, converting lists to hashable tuples."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in collected_rows
    )


def capture_return_values(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType, function_name: str
) -> list:
    """Patch a module's function and return a list that records each subsequent return value."""
    original = getattr(module, function_name)
    results = []

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, function_name, spy)
    return results


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        src_component, dst_component = (
            components.setdefault(node, {node}) for node in (src, dst)
        )
        if src_component is not dst_component:
            src_component |= dst_component
            components.update(dict.fromkeys(dst_component, src_component))
    return {node: min(component) for node, component in components.items()}
