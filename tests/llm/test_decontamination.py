from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from chaincrew.llm import queries
from chaincrew.llm.decontamination import find_contamination
from chaincrew.llm.positional_index import END_TERM, PositionalIndex
from tests.comparing import capture_executed_plans
from tests.llm.samples import (
    to_multiset,
    create_docs_df,
    make_edge_case_docs,
    with_conflicting_columns,
    split_words,
)

NUMBER_WORDS_TEXT = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    *(
        (10, NUMBER_WORDS_TEXT),
        (9, NUMBER_WORDS_TEXT.upper()),
        (9, NUMBER_WORDS_TEXT),
        (3, "Straße, 漢字!"),
        (4, "twice"),
    ),
    *(
        (5, None),
        (6, "?!"),
        (None, "two texts"),
        (7, "la " * 11),
        (8, "never seen anywhere"),
    ),
]
CONTAMINATED_DOCS = [
    (31, f"Before. {NUMBER_WORDS_TEXT.title().replace(' ', ', ')} after"),
    (31, "one two three four five six seven eight nine"),
    (32, "two three four five six and also seven eight nine ten eleven"),
    (33, "STRASSE 漢字 sTRAße-漢字 straße 漢字x"),
    (34, "la " * 3000),
    (None, NUMBER_WORDS_TEXT),
]


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def find_shortest_match_end(doc_words, start, phrase, slop):
    """Return the exclusive end of the shortest in-order phrase match at ``start``, or None."""
    remaining_terms = list(phrase)
    for end, word in enumerate(
        doc_words[start : start + len(phrase) + slop], start + 1
    ):
        if word == remaining_terms[0] and not (remaining_terms := remaining_terms[1:]):
            return end if doc_words[start] == phrase[0] else None
    return None


def brute_force_contamination(docs, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for offset in range(
            max(len(item_words := split_words(text)) - 9, 1) if split_words(text) else 0
        ):
            item_ids_by_ngram[tuple(item_words[offset : offset + 10])].add(str(item_id))
    for doc_id, text in docs:
        doc_words, hit_positions, exact_ids, near_ids = (
            split_words(text),
            set(),
            set(),
            set(),
        )
        for ngram in filter(set(doc_words).issuperset, item_ids_by_ngram):
            for start in (i for i, word in enumerate(doc_words) if word == ngram[0]):
                if end := find_shortest_match_end(doc_words, start, ngram, slop=2):
                    near_ids |= item_ids_by_ngram[ngram] - {"None"}
                if end == start + len(ngram):
                    hit_positions.update(range(start, end))
                    exact_ids |= item_ids_by_ngram[ngram] - {"None"}
        yield doc_id, len(doc_words), len(hit_positions), bool(hit_positions), sorted(
            exact_ids
        ), sorted(near_ids)


@pytest.mark.parametrize(
    ("docs", "items"),
    [
        (make_edge_case_docs() + CONTAMINATED_DOCS, BENCHMARK_ITEMS),
        (CONTAMINATED_DOCS, []),
        ([], BENCHMARK_ITEMS),
    ],
)
def test_contamination_matches_brute_force(spark_at_scale, docs, items):
    spark = spark_at_scale
    result_df = find_contamination(
        create_docs_df(spark, docs), create_benchmark_df(spark, items)
    )
    assert to_multiset(result_df) == to_multiset(brute_force_contamination(docs, items))


def test_persisted_index_supports_proximity_search(spark, out_dir):
    rng = Random(4)
    docs = [(doc_id, " ".join(rng.choices("aaabbcd", k=90))) for doc_id in range(12)]
    phrases = [
        (phrase_id, rng.choices("abcd", k=1 + phrase_id % 5)) for phrase_id in range(20)
    ]
    PositionalIndex.build(create_docs_df(spark, docs), out_dir)
    phrases_df = spark.createDataFrame(phrases, "phrase_id long, terms array<string>")
    matches_df = PositionalIndex.open(spark, out_dir).search(phrases_df, slop=3)
    assert to_multiset(
        matches_df.select("phrase_id", "doc.doc_id", "start", "end", "n_between")
    ) == to_multiset(
        (phrase_id, doc_id, start, end, end - start - len(phrase))
        for phrase_id, phrase in phrases
        for doc_id, text in docs
        for start in range(90)
        if (end := find_shortest_match_end(text.split(), start, phrase, slop=3))
    )


def test_indexes_every_word_without_sort_or_shuffle(spark, out_dir):
    docs = make_edge_case_docs() + CONTAMINATED_DOCS
    docs_df = create_docs_df(spark, docs)
    (plan,) = capture_executed_plans(
        spark, lambda: PositionalIndex.build(docs_df, out_dir)
    )
    assert "Generate" in plan and "Sort" not in plan
    assert "Exchange" not in plan.partition("Generate")[0]
    postings_df = PositionalIndex.open(spark, out_dir).postings
    assert to_multiset(
        postings_df.select("doc.doc_id", "position", "term")
    ) == to_multiset(
        (doc_id, position, term)
        for doc_id, text in docs
        for position, term in enumerate([*split_words(text), END_TERM])
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_docs):
    benchmark_df = spark.read.parquet(f"{sample_dir}/benchmark.parquet").select(
        "item_id", "text"
    )
    assert to_multiset(
        queries.benchmark_contamination(spark, sample_dir)
    ) == to_multiset(
        (
            *id_and_counts,
            len(exact_ids),
            sha256(",".join(exact_ids).encode()).hexdigest(),
            is_contaminated,
            len(near_ids),
        )
        for *id_and_counts, is_contaminated, exact_ids, near_ids in brute_force_contamination(
            sample_docs, benchmark_df.collect()
        )
    )
