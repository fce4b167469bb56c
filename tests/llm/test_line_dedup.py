from collections import defaultdict

import duckdb
import pytest

from chaincrew.llm import queries
from chaincrew.llm.line_dedup import drop_repeated_lines, with_deduplicated_lines
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    ascii_lower,
    to_multiset,
    create_docs_df,
    make_edge_case_docs,
)

DOCS_WITH_SHARED_LINES = [
    (
        21,
        "Subscribe to our letter\nninechars\nSubscribe to our letter\nÉCOLE DE LA VIE\n",
    ),
    (
        22,
        " \tSUBSCRIBE to our letter\r\nninechars\nécole de la vie\nten chars!\nown line of 22",
    ),
    (23, "ten chars!\nsubscribe to our letter\n\xa0ten chars!\n\nten chars!\n漢字漢字"),
    (23, "another text of 23\nÉcole de la vie\n漢字漢字"),
    (24, "subscribe to our letter"),
    (25, "only here, but twice\nonly here, but twice"),
    (None, "subscribe to our letter\nown line of 22"),
]


def brute_force_line_dedup(docs, min_docs=2):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= 10 and doc_id is not None:
                doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in docs:
        lines = [
            (line, doc_ids_by_line[normalize(line)])
            for line in (text or "").split("\n")
        ]
        retained_lines = [
            line
            for line, doc_ids in lines
            if len(doc_ids) < min_docs or doc_id == min(doc_ids)
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("docs", "min_docs"),
    [
        (make_edge_case_docs() + DOCS_WITH_SHARED_LINES, 2),
        (DOCS_WITH_SHARED_LINES, 3),
        ([], 2),
    ],
)
def test_keeps_duplicate_lines_only_in_doc_with_lowest_id(
    spark_at_scale, docs, min_docs
):
    deduped_df = drop_repeated_lines(create_docs_df(spark_at_scale, docs), min_docs)
    assert to_multiset(deduped_df) == to_multiset(
        brute_force_line_dedup(docs, min_docs)
    )


def test_preserves_extra_columns(spark):
    extra_values = ["extra"] * len(CONFLICTING_COLUMN_NAMES)
    deduped_df = with_deduplicated_lines(create_docs_df(spark, DOCS_WITH_SHARED_LINES))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert to_multiset(deduped_df) == to_multiset(
        (*row[:2], *extra_values)
        for row in brute_force_line_dedup(DOCS_WITH_SHARED_LINES)
    )


def test_deduplicates_doc_with_many_lines(spark):
    lines = [f"this is line {i}" for i in range(60_000)]
    docs = [(1, "\n".join(lines[::2])), (2, "\n".join(lines))]
    deduped_df = with_deduplicated_lines(create_docs_df(spark, docs)).filter(
        "doc_id = 2"
    )
    assert deduped_df.first().text.split("\n") == lines[1::2]


def test_query_matches_sql_on_sample_data_without_python_udfs(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    result_df = queries.repeated_lines(spark, sample_dir)
    assert to_multiset(result_df) == to_multiset(
        connection.sql(queries.REPEATED_LINES_SQL).fetchall()
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
