"""Tests for license detection. All license notices are synthetic."""

import pytest

from chaincrew.llm import queries
from chaincrew.llm.license_expressions import (
    LicenseCategory,
    evaluate_expression,
    to_postfix,
)
from chaincrew.llm.licenses import scan_licenses
from tests.llm.samples import to_multiset, create_docs_df, split_words

BASE_LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
LICENSE_STATEMENT_CASES = {
    "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-3.0+ */": (
        "(mit OR apache-2.0) AND gpl-3.0+",
        "copyleft",
    ),
    "é SPDX-License-Identifier: GPL-2.0 WITH Classpath-exception-2.0 applies.\nor not": (
        "gpl-2.0 WITH classpath-exception-2.0",
        "weak_copyleft",
    ),
    "SPDX-License-Identifier: MIT OR ISC\nSPDX-License-Identifier: LicenseRef-Own": (
        "licenseref-own AND (mit OR isc)",
        "unknown",
    ),
    "SPDX-License-Identifier: (MIT OR\nSPDX-License-Identifier:": (None, None),
    "Under the MIT\nlicense or the General Public License.": (
        "gpl OR mit",
        "permissive",
    ),
    "The GNU Lesser General Public License applies.": ("lgpl", "weak_copyleft"),
    "All rights reserved. Licensed under CC BY-NC 4.0.": ("cc-by-nc", "restricted"),
    "All rights reserved.": ("proprietary", "proprietary"),
    "MIT license MIT_license apache... LICENSE": ("apache AND mit", "permissive"),
    "Submit license fees; émit license; mit licenses": (None, None),
}


def compute_reference_license_stats(text):
    words = split_words(text)
    matches = [
        (start, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(labels)


def test_license_expression_operator_precedence():
    assert (
        to_postfix("a or b and c with d or e".split())
        == "a b c d with and or e or".split()
    )
    assert (
        evaluate_expression("mit or gpl-2.0 and cc-by-nc-4.0".split()).terms
        is LicenseCategory.PERMISSIVE
    )
    assert (
        evaluate_expression("( mit or gpl-2.0 ) and cc-by-nc-4.0".split()).terms
        is LicenseCategory.RESTRICTED
    )


@pytest.mark.parametrize(
    "malformed",
    ["", "mit or", "and mit", "mit isc", "( mit", "mit )", "( )", "( a or b ) with c"],
)
def test_rejects_malformed_expressions(malformed):
    with pytest.raises(ValueError):
        evaluate_expression(malformed.split())


def test_evaluates_spdx_tags_and_notices(spark):
    results = (
        scan_licenses(create_docs_df(spark, list(enumerate(LICENSE_STATEMENT_CASES))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.expression, row.terms) for row in results] == list(
        LICENSE_STATEMENT_CASES.values()
    )
    assert [finding.label for finding in results[0].findings] == [
        "apache",
        "gpl",
        "mit",
    ]
    assert all((0.5 < row.score <= 1) == bool(row.expression) for row in results)


def test_edge_case_docs_have_no_findings(spark, docs):
    expected = (
        (doc_id, len(split_words(text)), [], None, None, 0.0) for doc_id, text in docs
    )
    assert to_multiset(scan_licenses(create_docs_df(spark, docs))) == to_multiset(
        expected
    )


def test_base_phrases_match_brute_force(spark, sample_docs, tmp_path):
    docs = [*sample_docs, *enumerate(LICENSE_STATEMENT_CASES, 10**9), (-1, None)]
    create_docs_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    results = queries.license_notices(spark, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in results) == to_multiset(
        (doc_id, *compute_reference_license_stats(text)) for doc_id, text in docs
    )
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in results
    )
