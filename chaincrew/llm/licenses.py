"""License detection: one Aho-Corasick pass per document finds notice phrases and SPDX tags.

The automaton runs over lowercased words, so matching ignores punctuation and line breaks within a
phrase. SPDX expressions and notices joined by "or" are then parsed and evaluated.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache
from itertools import islice, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from chaincrew.llm.arrays import slice_text_batches
from chaincrew.llm.corpus import WORD, select_id_and_text
from chaincrew.llm.license_expressions import (
    PRECEDENCE,
    EvaluatedExpression,
    evaluate_expression,
)

# Phrases that indicate a license, mapped to the license family.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICE_PHRASES = {
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache licence": "apache",
    "apache software license": "apache",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "open database license": "odbl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
SPDX_TAG_PHRASE = "spdx license identifier"

# Confidence that a document declares a license, given a single finding from each source.
CONFIDENCE_BY_SOURCE = {"tag": 0.99, "base": 0.8, "notice": 0.7}
MAX_WORDS_BETWEEN_ALTERNATIVES = 8

_FINDING_TYPE = pa.struct(
    {"source": pa.string(), "label": pa.string(), "word": pa.int64()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "findings": pa.list_(_FINDING_TYPE),
        "expression": pa.string(),
        "terms": pa.string(),
        "score": pa.float64(),
    }
)
_WORD_RE = re.compile(WORD.encode())
# Lowercases A-Z and maps every non-word byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_RE.match(bytes([byte])) else 0x20
    for byte in bytes(range(256)).lower()
)
_TAG_SEPARATOR_RE = re.compile(rb"""["']?[ \t]*[:=]?[ \t]*["']?""")
_TAG_TOKEN_RE = re.compile(rb"[ \t]*([()]|[a-z0-9]+(?:[.-][a-z0-9]+)*\+?)")


class Finding(NamedTuple):
    """A phrase match spanning word offsets ``word`` (inclusive) to ``end_word`` (exclusive)."""

    word: int
    end_word: int
    source: str
    label: str


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licenses declared in each document.

    The output columns are ``doc_id``, ``n_words``, and:
    - ``findings``: each match's ``source`` (base, notice or tag), license family (``label``) and
      zero-based start offset (``word``). A tag yields one finding per family, or none if malformed;
    - ``expression``: the distinct license expressions, joined by AND. Tags override notices, and
      "all rights reserved" applies only if no other license is found;
    - ``terms``: the least restrictive terms that satisfy the expression, e.g. permissive or copyleft;
    - ``score``: confidence from 0 to 1 that the document declares any license terms.

    Documents without findings, including those with null or empty text, get a null expression, null
    terms and a score of 0. Null ids and duplicate rows are scanned like any other row. Other columns
    are ignored, and empty input produces empty output.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            results = pa.RecordBatch.from_pylist(
                list(map(_scan_text, texts)), _RESULT_SCHEMA
            )
            yield results.set_column(0, "doc_id", batch["doc_id"])

    return select_id_and_text(docs).mapInArrow(
        scan_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


def _scan_text(text: bytes) -> dict:
    words = text.translate(_NORMALIZATION_TABLE).split()
    matches = sorted(
        _find_phrases(words), key=lambda finding: (finding.word, -finding.end_word)
    )
    notices = [finding for finding in matches if finding.source != "tag"]
    tags = dict(
        _evaluate_tags(
            text, [finding for finding in matches if finding.source == "tag"]
        )
    )
    findings = notices + [
        tag._replace(label=family) for tag in tags for family in tags[tag].families
    ]
    conjunction = _build_conjunction(
        list(tags.values()) or _evaluate_notices(notices, words)
    )
    evidence = sorted({(finding.source, finding.label) for finding in findings})
    return {
        "n_words": len(words),
        "findings": [finding._asdict() for finding in sorted(findings)],
        "score": 1.0
        - math.prod(1 - CONFIDENCE_BY_SOURCE[source] for source, _ in evidence),
        **conjunction,
    }


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    phrases_by_source = {
        "base": BASE_PHRASES,
        "notice": NOTICE_PHRASES,
        "tag": {SPDX_TAG_PHRASE: ""},
    }
    for source, phrases in phrases_by_source.items():
        for phrase, label in phrases.items():
            automaton.add_word(f" {phrase} ", (len(phrase.split()), source, label))
    automaton.make_automaton()
    return automaton


def _find_phrases(words: list[bytes]) -> Iterator[Finding]:
    padded_text = b" ".join([b"", *words, b""]).decode("latin-1")
    end_word = prev_match_end = 0
    for match_end, (n_words, source, label) in _build_automaton().iter(padded_text):
        end_word += padded_text.count(" ", prev_match_end, match_end)
        prev_match_end = match_end
        yield Finding(end_word - n_words, end_word, source, label)


def _evaluate_tags(
    text: bytes, tags: list[Finding]
) -> Iterator[tuple[Finding, EvaluatedExpression]]:
    lower_text = text.lower() if tags else b""
    word_matches = _WORD_RE.finditer(lower_text)
    n_consumed = 0
    for tag in tags:
        last_word = next(islice(word_matches, tag.end_word - n_consumed - 1, None))
        n_consumed = tag.end_word
        start = _TAG_SEPARATOR_RE.match(lower_text, last_word.end()).end()
        try:
            yield tag, evaluate_expression(_tokenize_tag(lower_text, start))
        except ValueError:
            continue


def _tokenize_tag(lower_text: bytes, offset: int) -> Iterator[str]:
    """Yield SPDX tokens from ``offset``, stopping at prose or the end of the line or comment."""
    is_complete, depth = False, 0
    while match := _TAG_TOKEN_RE.match(lower_text, offset):
        token, offset = match[1].decode(), match.end()
        if is_complete and token not in PRECEDENCE:
            return
        depth += (token == "(") - (token == ")")
        is_complete = depth == 0 and token not in PRECEDENCE
        yield token


def _evaluate_notices(
    notices: list[Finding], words: list[bytes]
) -> list[EvaluatedExpression]:
    """Evaluate notices, treating those joined by "or" as alternatives and skipping nested matches."""
    outermost = []
    for finding in [
        finding for finding in notices if finding.label != "proprietary"
    ] or notices:
        if not outermost or finding.end_word > outermost[-1].end_word:
            outermost.append(finding)
    or_groups = [{finding.label} for finding in outermost[:1]]
    for previous, current in pairwise(outermost):
        words_between = words[previous.end_word : current.word]
        if (
            len(words_between) > MAX_WORDS_BETWEEN_ALTERNATIVES
            or b"or" not in words_between
        ):
            or_groups.append(set())
        or_groups[-1].add(current.label)
    return [
        evaluate_expression(" or ".join(sorted(group)).split()) for group in or_groups
    ]


def _build_conjunction(expressions: list[EvaluatedExpression]) -> dict:
    distinct = sorted(set(expressions), key=lambda expr: expr.expression)
    if not distinct:
        return {}
    operands = [
        (
            f"({expr.expression})"
            if expr.operator == "or" and len(distinct) > 1
            else expr.expression
        )
        for expr in distinct
    ]
    terms = max(expr.terms for expr in distinct)
    return {"expression": " AND ".join(operands), "terms": terms.name.lower()}
