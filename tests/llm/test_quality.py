import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chaincrew.llm import queries, word_vectors
from chaincrew.llm.calibration import fit_temperature, sigmoid
from chaincrew.llm.network import fit_mlp
from chaincrew.llm.quality import QualityClassifier
from chaincrew.llm.word_vectors import (
    train_word_vectors,
    pool_word_vectors,
    hash_tokens_to_slots,
)
from tests.llm.samples import (
    to_multiset,
    create_docs_df,
    generate_prose,
    with_conflicting_columns,
)


def create_labels_df(spark, rows):
    labels_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, mark int")
    )
    return labels_df.drop("quality").withColumnRenamed("mark", "quality")


def generate_mixed_quality_docs(count):
    """Yield clean prose for even doc ids and deliberately corrupted prose for odd ones."""
    rng = Random(5)
    corruptions = (
        lambda words: "!! ".join(words).upper(),
        lambda words: " | ".join(words),
        lambda words: " ".join(
            word for word in words[:4] for _ in range(len(words) // 4)
        ),
    )
    for doc_id in range(count):
        text = generate_prose(rng, rng.randint(40, 200))
        yield doc_id, rng.choice(corruptions)(text.split()) if doc_id % 2 else text


def test_word_vectors_depend_on_context_and_not_on_partitioning(spark):
    docs_df = create_docs_df(
        spark, list(enumerate(["the cat sat", "the dog sat", "a mat is", None] * 3))
    )
    vectors = train_word_vectors(docs_df)
    cat, dog, mat = vectors[hash_tokens_to_slots(pa.array(["cat dog mat"]))[0]]
    assert cat @ dog == pytest.approx(1) and cat @ mat < 0.6
    assert np.array_equal(vectors, train_word_vectors(docs_df.repartition(5)))


@pytest.mark.parametrize("length", [15, 16, 30, 31, 300])
def test_token_hash_depends_on_every_byte(length):
    words = ["a" * i + "b" + "a" * (length - i - 1) for i in range(length)] + [
        "a" * length
    ]
    slots = hash_tokens_to_slots(pa.array(words))[0].tolist()
    assert len(set(slots)) > 0.95 * len(words)
    assert slots == [hash_tokens_to_slots(pa.array([word]))[0].item() for word in words]


def test_only_scripts_without_spaces_are_tokenized_by_character():
    thai = "ภาษาไทยเขียนโดยไม่เว้นวรรค"
    tokens_by_text = {
        "今天天气很好。": list("今天天气很好。"),
        "abcひらがなdef": ["abc", *"ひらがな", "def"],
        thai: list(thai),
        "": [],
        "größer предложение": ["größer", "предложение"],
        "продолжение": ["продолжение"],
    }
    slots, offsets = hash_tokens_to_slots(pa.array(list(tokens_by_text)))
    assert np.diff(offsets).tolist() == list(map(len, tokens_by_text.values()))
    assert np.array_equal(
        slots, hash_tokens_to_slots(pa.array(map(" ".join, tokens_by_text.values())))[0]
    )


def test_more_slot_bits_resolve_hash_collisions(spark):
    words = np.array([f"word{i}" for i in range(1000)])
    slots = hash_tokens_to_slots(pa.array(words))[0]
    word_a, word_b = words[slots == np.bincount(slots).argmax()][:2].tolist()
    corpus_df = create_docs_df(spark, [(0, f"the {word_a} sat"), (1, f"a {word_b} is")])
    vectors = QualityClassifier.fit(
        corpus_df, create_labels_df(spark, []), slot_bits=15
    ).vectors.value
    pooled = pool_word_vectors(pa.array([word_a, word_b]), vectors)[
        :, : word_vectors.DIMENSIONS
    ]
    assert len(vectors) == 4 * 2**15
    assert (
        np.allclose(np.linalg.norm(pooled, axis=1), 1) and pooled[0] @ pooled[1] < 0.6
    )


def test_pooling_is_independent_of_batch_size(monkeypatch):
    vectors = np.random.default_rng(0).normal(
        size=(word_vectors.N_SLOTS, word_vectors.DIMENSIONS)
    )
    texts = pa.array([generate_prose(Random(0), 500), "", "one", "two words"])
    expected = pool_word_vectors(texts, vectors)
    monkeypatch.setattr(word_vectors, "TOKENS_AT_ONCE", 7)
    assert (
        np.allclose(pool_word_vectors(texts, vectors), expected, atol=1e-5)
        and not expected[1].any()
    )


def test_mlp_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12_000, 2))
    true_probs = sigmoid(np.abs(features) @ [3, -3])
    labels = (rng.random(len(features)) < true_probs).astype(int)
    predicted_probs = fit_mlp(features[:8000], labels[:8000]).probabilities(
        features[8000:]
    )
    assert np.abs(predicted_probs - true_probs[8000:]).mean() < 0.03


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(scale=2, size=20_000)
    labels = rng.random(len(log_odds)) < sigmoid(log_odds)
    assert fit_temperature(3 * log_odds, labels) == pytest.approx(3, rel=0.1)


def test_classifier_rejects_unlabeled_low_quality_docs_and_scores_edge_cases(
    spark, docs
):
    corpus_df = create_docs_df(spark, list(generate_mixed_quality_docs(500)))
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(300)]
    labels += [(0, 1), (1, 1), (400, None), (401, 7), (None, 1), (9999, 0)]
    classifier = QualityClassifier.fit(
        corpus_df, create_labels_df(spark, labels), max_examples=250
    )
    accepted_ids = {
        row.doc_id
        for row in classifier.accepted(corpus_df.filter("doc_id >= 300")).collect()
    }
    assert len(accepted_ids ^ set(range(300, 500, 2))) <= 4

    scores = classifier.scores(create_docs_df(spark, docs)).collect()
    assert to_multiset(row[:1] for row in scores) == to_multiset(
        doc[:1] for doc in docs
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert len({round(row.score, 9) for row in scores if row.doc_id in (1, 2, 3)}) <= 1


@pytest.mark.parametrize(
    ("count", "labels", "score"), [(0, [], 0.5), (4, [(0, 1), (2, 1)], 0.75)]
)
def test_classifier_falls_back_to_prior_when_a_class_is_missing(
    spark, count, labels, score
):
    corpus_df = create_docs_df(spark, list(generate_mixed_quality_docs(count)))
    classifier = QualityClassifier.fit(corpus_df, create_labels_df(spark, labels))
    assert classifier.scores(
        create_docs_df(spark, [(1, "text")])
    ).first().score == pytest.approx(score)


def test_held_out_labels_are_predicted_without_leakage(spark, sample_dir, tmp_path):
    labels = [
        row[:2] for row in spark.read.parquet(f"{sample_dir}/labels.parquet").collect()
    ]
    held_out = {
        doc_id: label
        for doc_id, label in labels
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    scores = queries.quality_scores(spark, sample_dir).orderBy("doc_id").collect()
    held_out_rows = [row for row in scores if row.doc_id in held_out]
    assert all(row.held_out for row in held_out_rows)
    assert (
        np.mean([row.predicted == held_out[row.doc_id] for row in held_out_rows])
        >= 0.95
    )

    corrupted_labels = [
        (doc_id, 0 if doc_id in held_out else label) for doc_id, label in labels
    ]
    create_labels_df(spark, corrupted_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert (
        queries.quality_scores(spark, str(tmp_path)).orderBy("doc_id").collect()
        == scores
    )
