from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from chaincrew.llm import queries, simhash
from chaincrew.llm.bit_slices import find_pairs_within_radius
from chaincrew.llm.components import connected_components
from chaincrew.llm.simhash import (
    fingerprint,
    cluster_fingerprints,
    cluster_by_simhash,
    build_table_masks,
)
from tests.llm.samples import (
    ascii_lower,
    to_multiset,
    create_docs_df,
    generate_prose,
    capture_return_values,
    find_connected_components,
)


def compute_reference_fingerprint(text):
    words = ascii_lower(text).encode().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def brute_force_simhash_groups(docs):
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in docs
    ]
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    groups = find_connected_components(
        (a, b)
        for (a, bits_a), (b, bits_b) in combinations(rows_with_id, 2)
        if (bits_a ^ bits_b).bit_count() <= 4
    )
    return [(doc_id, bits, groups.get(doc_id, doc_id)) for doc_id, bits in fingerprints]


def collect_unsigned_groups(groups_df):
    return to_multiset(
        (doc_id, bits % 2**64, group) for doc_id, bits, group in groups_df.collect()
    )


@pytest.mark.parametrize("radius", [0, 1, 4, 7, 8, 20])
def test_bit_sliced_search_finds_exactly_the_pairs_within_radius(radius):
    rng = np.random.default_rng(radius)
    bit_flips = rng.random((300, 64)) < (radius + 1) / 110
    fingerprints = np.packbits(bit_flips, axis=1).view(np.uint64).ravel() ^ np.uint64(
        0xF0F0_1234_ABCD_9876
    )
    starts = rng.integers(0, 150, 300)
    ends = rng.integers(100, 301, 300)
    batches = find_pairs_within_radius(fingerprints, starts, ends, radius)
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    expected = [
        (i, j) for i, j in np.argwhere(distances <= radius) if starts[i] <= j < ends[i]
    ]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected != []


@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**9, 10**11, 10**18])
def test_fingerprints_within_radius_share_a_bucket_at_any_corpus_size(n_fingerprints):
    masks = build_table_masks(n_fingerprints, 4, 4096)
    rng = Random(0)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_tied_bits_are_zero_and_long_texts_count_every_shingle():
    common_bits = xxh64_intdigest("a b c d", 42) & xxh64_intdigest("b c d e", 42)
    assert fingerprint(b"A  b\nc d\te", 4) == common_bits
    long_text = "same " * 70_000 + generate_prose(Random(0), 75_000)
    assert fingerprint(long_text.encode(), 4) == compute_reference_fingerprint(
        long_text
    )


def test_groups_match_brute_force(spark, docs):
    assert collect_unsigned_groups(
        cluster_by_simhash(create_docs_df(spark, docs))
    ) == to_multiset(brute_force_simhash_groups(docs))


def test_clustering_handles_transitive_matches_and_skewed_buckets(spark_at_scale):
    rng, docs = Random(3), []
    words = generate_prose(rng, 300).split()
    for doc_id in rng.sample(range(1000), 300):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        docs.append((doc_id, " ".join(words)))
    docs += [(1000 + i, docs[0][1]) for i in range(150)]
    expected = brute_force_simhash_groups(docs)
    assert 1 < len({group for _, _, group in expected}) < 150
    assert collect_unsigned_groups(
        cluster_by_simhash(create_docs_df(spark_at_scale, docs), block_rows=4)
    ) == to_multiset(expected)


def generate_near_duplicate_fingerprints(seed, size, noise):
    """Generate near-duplicate fingerprints; bits with weights closer to zero flip more often."""
    rng = np.random.default_rng(seed)
    bit_weights = rng.normal(size=64) + noise * rng.normal(size=(size, 64))
    return np.packbits(bit_weights > 0, axis=1).view(np.int64).ravel()


def assert_groups_match_brute_force(spark, fingerprints, radius, block_rows):
    within_radius = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    )
    groups = np.arange(len(fingerprints), dtype=np.int16)
    while (
        groups
        != (
            next_groups := np.where(within_radius, groups, len(fingerprints)).min(
                axis=1
            )
        )
    ).any():
        groups = next_groups
    fingerprints_df = spark.createDataFrame(
        enumerate(fingerprints.tolist()), "doc_id long, fingerprint long"
    )
    actual_df = cluster_fingerprints(fingerprints_df.coalesce(2), radius, block_rows)
    assert to_multiset(actual_df) == to_multiset(
        zip(range(len(fingerprints)), fingerprints.tolist(), groups.tolist())
    )


def test_dense_clusters_sharing_buckets_keep_outliers_and_do_not_merge(spark_at_scale):
    inverted_first_mask = ~build_table_masks(0, 4, 16)[0]
    fingerprints = np.concatenate(
        [
            generate_near_duplicate_fingerprints(0, 900, 0.25),
            generate_near_duplicate_fingerprints(0, 300, 0.25) ^ inverted_first_mask,
        ]
    )
    assert_groups_match_brute_force(
        spark_at_scale, fingerprints, radius=4, block_rows=16
    )


def test_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    tiles = capture_return_values(monkeypatch, simhash, "_tiles")
    fingerprints = np.unique(generate_near_duplicate_fingerprints(1, 6000, 0.12))
    assert_groups_match_brute_force(spark, fingerprints, radius=4, block_rows=32)
    assert len(fingerprints) > 50 * 32
    assert tiles[0].count() < 2 * len(fingerprints) * len(
        build_table_masks(len(fingerprints), 4, 32)
    )


def test_connected_components_handles_path_and_star_graphs_across_partitions(
    spark_at_scale,
):
    shuffled_nodes = Random(0).sample(range(1000, 1200), 200)
    edges = [(node, node + 1) for node in range(-20, 100)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(9000, leaf) for leaf in range(5000, 5200)] + [(7, 7), (8, 7), (400, 400)]
    actual_df = connected_components(
        spark_at_scale.createDataFrame(edges, "node long, parent long")
    )
    assert to_multiset(actual_df) == to_multiset(
        pair for pair in find_connected_components(edges).items() if len({*pair}) > 1
    )


def test_connected_components_deduplicates_root_edges_across_partitions(spark_at_scale):
    edges = [(node, parent) for node in range(1, 60) for parent in (0, node - 1)]
    actual_df = connected_components(
        spark_at_scale.createDataFrame(edges, "node long, parent long")
    )
    assert to_multiset(actual_df) == to_multiset((node, 0) for node in range(1, 60))


def test_simhash_query_matches_brute_force_on_sample_data(
    spark, sample_dir, sample_docs
):
    expected = (
        (doc_id, f"{bits:016x}", group)
        for doc_id, bits, group in brute_force_simhash_groups(sample_docs)
    )
    assert to_multiset(
        queries.simhash_near_duplicates(spark, sample_dir)
    ) == to_multiset(expected)
