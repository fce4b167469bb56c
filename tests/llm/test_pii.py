"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pyarrow.compute as pc

from chaincrew.llm import queries
from chaincrew.llm.pii import PiiModel, find_pii
from chaincrew.llm.pii_examples import generate_examples
from chaincrew.llm.pii_spans import (
    PREFILTER_PATTERN,
    find_base_spans,
    find_candidate_spans,
    features,
    in_reading_order,
)
from tests.llm.samples import to_multiset, create_docs_df

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_pii_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_patterns():
    fragments = (
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        ".",
        "1",
        "25",
        "0255",
        "256",
        "1.2.3",
        "4242",
        " ",
        "-",
    )
    fragments += ("+", "+1", "(", ")", "0000", "é", "٣")
    rng = Random(0)
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 24)))
        assert sorted(
            find_base_spans(text), key=in_reading_order
        ) == find_reference_pii_spans(text)


def test_scans_long_character_runs_in_linear_time():
    runs = [
        "a" * 400_000 + "@",
        "7" * 400_000,
        "0" * 9000 + ".1.1.1",
        "+1" + " " * 400_000,
    ]
    assert [span.kind for span in find_base_spans("\n".join(runs))] == ["ip"]
    assert len(list(find_candidate_spans("\n".join(runs)))) < 5


def test_model_is_accurate_and_calibrated_on_held_out_examples():
    texts, true_spans = zip(*generate_examples(800, seed=99))
    model = PiiModel.default()
    predicted_spans = model.select(texts)
    true_positives = sum(
        len({*predicted} & {*expected})
        for predicted, expected in zip(predicted_spans, true_spans)
    )
    assert true_positives > 0.97 * max(
        sum(map(len, predicted_spans)), sum(map(len, true_spans))
    )
    feature_rows = [
        features(text, span) for text in texts for span in find_candidate_spans(text)
    ]
    assert (
        abs(model.chances(np.array(feature_rows)).sum() / sum(map(len, true_spans)) - 1)
        < 0.05
    )


def test_redaction_uses_context_and_always_includes_base_spans(spark):
    redactions = {
        "😀 Mail ann@example.org now": "😀 Mail [EMAIL] now",
        "or ann [at] example [dot] org today": "or [EMAIL] today",
        "Call (202) 555-0143, please": "Call [PHONE], please",
        "phone: 2025550143 thanks": "phone: [PHONE] thanks",
        "order 2025550143 shipped": "order 2025550143 shipped",
        "her ssn is 900-12-3456.": "her ssn is [SSN].",
        "at +1 (202) 555-0143 4242424242424242 ok": "at [PHONE] [CARD] ok",
        "version 10.0.0.1 is well formed": "version [IP] is well formed",
        "on 2021-03-04 it cost 1 200 000 in all": "on 2021-03-04 it cost 1 200 000 in all",
    }
    result_df = find_pii(create_docs_df(spark, list(enumerate(redactions)))).orderBy(
        "doc_id"
    )
    assert [row.redacted for row in result_df.collect()] == list(redactions.values())


def test_prefilter_matches_every_text_with_candidate_spans():
    at_variants = (
        "@",
        " at ",
        " At ",
        "[at]",
        " (AT) ",
        "{at} ",
        " <aT>",
        " ",
        ":",
        "::",
    )
    dot_variants = (
        ".",
        " dot ",
        " Dot ",
        "[dot]",
        " (DOT) ",
        "{dot} ",
        " <dOt>",
        " ",
        ":",
        "::",
    )
    words = (
        "ann",
        "org",
        "bücher",
        "例",
        "a-b",
        "_",
        "٣",
        "beef",
        "CAFE",
        "2025550143",
    )
    texts = map("".join, product(words, at_variants, words, dot_variants, words))
    candidate_texts = [
        text
        for text in texts
        if any(find_candidate_spans(text)) or find_base_spans(text)
    ]
    assert len(candidate_texts) > 10_000
    assert pc.match_substring_regex(candidate_texts, PREFILTER_PATTERN).false_count == 0


def test_unrelated_digit_does_not_change_detected_spans(spark):
    addresses = (
        "ann at example [dot] org",
        "ann at example Dot org",
        "dead:beef::cafe",
    )
    texts = [
        f"contact {address} {'and so on ' * 5}{suffix}"
        for address in addresses
        for suffix in "x7"
    ]
    results = (
        find_pii(create_docs_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.spans for row in results[::2]] == [row.spans for row in results[1::2]]
    assert results[0].redacted.startswith("contact [EMAIL] and")


def test_does_not_redact_edge_case_docs_without_pii(spark, docs):
    assert to_multiset(find_pii(create_docs_df(spark, docs))) == to_multiset(
        (doc_id, [], text or "") for doc_id, text in docs
    )


def test_fits_model_on_annotated_docs(spark):
    rows = [*generate_examples(500), (None, None), ("no spans: 12", None)]
    schema = "text string, spans array<struct<kind string, start long, end long>>"
    model = PiiModel.fit(spark.createDataFrame(rows, schema), max_candidates=2500)
    assert model.select(["call (202) 555-0143 now"]) == [[("phone", 5, 19)]]


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample_docs):
    rows_by_doc_id = {
        row.doc_id: row for row in queries.pii_spans(spark, sample_dir).collect()
    }
    for doc_id, text in sample_docs:
        base_spans, row = find_reference_pii_spans(text), rows_by_doc_id[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert (
        sum(bool(row.spans) and not any(row[1:5]) for row in rows_by_doc_id.values())
        <= len(rows_by_doc_id) / 200
    )
