from collections import Counter, defaultdict

import numpy as np
import pytest

from chaincrew.llm import binary_codes, embedding_dedup, queries
from chaincrew.llm.embedding_dedup import (
    SearchConfig,
    _assign_cells,
    cluster_embeddings,
)
from tests.llm.samples import (
    to_multiset,
    capture_return_values,
    find_connected_components,
    with_conflicting_columns,
)

EDGE_CASE_VECTORS = [
    *((1, [1.0, 0.0], 1), (2, [2.0, 0.1], 1), (3, [1.0, 0.0], 2), (4, [-1.0, 0.0], 1)),
    *(
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, None, 1),
        (8, None, 1),
        (9, [], 1),
    ),
    *(
        (10, [0.0, -0.0], 1),
        (11, [0.0, -0.0], 1),
        (12, [1.0, None], 1),
        (None, [1.0, 0.0], 1),
    ),
    *(
        (13, [1.0, float("nan")], 1),
        (14, [float("inf"), 0.0], 1),
        (15, [1.0, 0.0, 0.0], 1),
    ),
    *(
        (16, [3e38, 1e37], 1),
        (17, [1e-44, 0.0], 1),
        (18, [0.0, 1.0], 1),
        (18, [0.0, 1.0], 1),
    ),
    *((19, [0.0, 2.0], 1), (19, [5.0], 1), (20, [7.0], 1)),
]
SMALL_CELL_OPTIONS = {"cell_rows": 40, "block_rows": 60}


def create_vectors_df(spark, rows):
    schema = "vec_id long, embedding array<float>, label int"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def brute_force_embedding_dedup(rows):
    groups = defaultdict(list)
    n_links = Counter()
    links = []
    for row_index, (vec_id, embedding, label) in enumerate(rows):
        vector = np.array(embedding or [], np.float32).astype(float)
        if None not in (vec_id, label) and np.isfinite(vector).all() and vector.any():
            groups[label, len(vector)].append(
                (row_index, vector / np.linalg.norm(vector))
            )
    for members in groups.values():
        row_indices, unit_vectors = map(np.array, zip(*members))
        for left, right in row_indices[
            np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.93, 1))
        ]:
            n_links.update((left, right))
            links.append((rows[left][0], rows[right][0]))
    component_ids = find_connected_components(links)
    for row_index, (vec_id, _, _) in enumerate(rows):
        component_id = component_ids.get(vec_id, vec_id)
        yield vec_id, n_links[row_index], component_id, component_id == vec_id


def generate_clustered_vectors(dimensions):
    """Generate pairs above and below the threshold, a dense cluster and many exact duplicates."""
    rng = np.random.default_rng(dimensions)
    centers = rng.normal(size=(120, dimensions))
    near_threshold = centers.repeat(4, axis=0) + 0.27 * rng.normal(
        size=(480, dimensions)
    )
    dense_cluster = centers[0] + 0.1 * rng.normal(size=(200, dimensions))
    vectors = np.vstack(
        [near_threshold, dense_cluster, np.tile(dense_cluster[0], (200, 1))]
    )
    ids = rng.permutation(len(vectors)).tolist()
    return [(ids[i], vector.tolist(), int(i < 100)) for i, vector in enumerate(vectors)]


def test_cosine_estimates_are_unbiased_and_lower_bounds_hold():
    stored = np.eye(64)[:1]
    query = np.array([[0.93, (1 - 0.93**2) ** 0.5, *[0] * 62]])
    estimates, lower_bounds = [], []
    for seed in range(600):
        codes, factors = binary_codes.quantize_vectors(
            binary_codes.rotate(stored, seed)
        )
        rotated_query = binary_codes.rotate(query, seed)
        estimates.append(
            (
                rotated_query @ binary_codes.build_cosine_estimators(codes, factors).T
            ).item()
        )
        lower_bounds.append(
            binary_codes.compute_lower_bounds(factors, 64, 0.93, sigmas=2).item()
        )
    assert np.mean(estimates) == pytest.approx(0.93, abs=0.005)
    assert 0.005 < np.mean(np.less(estimates, lower_bounds)) < 0.05


@pytest.mark.parametrize("rows", [EDGE_CASE_VECTORS, []], ids=["odd rows", "no rows"])
def test_edge_case_vectors_match_brute_force(spark, rows):
    assert to_multiset(
        cluster_embeddings(create_vectors_df(spark, rows))
    ) == to_multiset(brute_force_embedding_dedup(rows))


@pytest.mark.parametrize("dimensions", [6, 64])
def test_partitioned_search_finds_each_link_exactly_once(spark_at_scale, dimensions):
    rows = generate_clustered_vectors(dimensions)
    clusters_df = cluster_embeddings(
        create_vectors_df(spark_at_scale, rows),
        search=SearchConfig(**SMALL_CELL_OPTIONS),
    )
    assert to_multiset(clusters_df) == to_multiset(brute_force_embedding_dedup(rows))


def generate_near_duplicate_vectors(cluster_size, noise_scale, n_others):
    """Generate near-duplicates of one vector, repeating every tenth, plus unrelated vectors."""
    rng = np.random.default_rng(cluster_size)
    near_duplicates = rng.normal(size=64) + noise_scale * rng.normal(
        size=(cluster_size, 64)
    )
    vectors = rng.permutation(
        np.vstack(
            [near_duplicates, near_duplicates[::10], rng.normal(size=(n_others, 64))]
        )
    )
    return [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]


@pytest.mark.parametrize("n_others", [0, 40])
def test_skips_pairwise_comparison_within_dense_cluster(spark, monkeypatch, n_others):
    tile_dfs = capture_return_values(monkeypatch, embedding_dedup, "_tiles")
    rows = generate_near_duplicate_vectors(600, 0.1, n_others)
    clusters_df = cluster_embeddings(
        create_vectors_df(spark, rows), search=SearchConfig(**SMALL_CELL_OPTIONS)
    )
    assert to_multiset(clusters_df) == to_multiset(brute_force_embedding_dedup(rows))
    assert tile_dfs[0].count() <= (5 * len(rows) if n_others else 0)


def test_counts_each_link_once_when_dense_cluster_extends_beyond_core(
    spark, monkeypatch
):
    cell_size_dfs = capture_return_values(monkeypatch, embedding_dedup, "_cell_sizes")
    rows = generate_near_duplicate_vectors(500, 0.2, 100)
    clusters_df = cluster_embeddings(
        create_vectors_df(spark, rows), search=SearchConfig(**SMALL_CELL_OPTIONS)
    )
    assert to_multiset(clusters_df) == to_multiset(brute_force_embedding_dedup(rows))
    assert cell_size_dfs[0].filter("core_blocks > 1 AND residents > 1").count() == 1


@pytest.mark.parametrize(
    ("dimensions", "search", "least_recall", "most_visits"),
    [
        (64, SearchConfig(border_sigmas=4.5), 0.999, 20),
        (256, SearchConfig(border_sigmas=4.5), 0.999, 20),
        (64, SearchConfig(), 1, 100),
        (64, SearchConfig(border_sigmas=float("inf")), 1, 100),
    ],
)
def test_finds_pairs_at_threshold_with_few_cell_probes(
    dimensions, search, least_recall, most_visits
):
    rng = np.random.default_rng(0)
    pivots, base_vectors, directions = (
        binary_codes.normalize_vectors(rng.normal(size=(count, dimensions)))
        for count in (300, 5000, 5000)
    )
    directions = binary_codes.normalize_vectors(
        directions
        - base_vectors * (directions * base_vectors).sum(axis=1, keepdims=True)
    )
    (left_cells, left_probes), (right_cells, right_probes) = (
        _assign_cells(unit_vectors, pivots, 0.93, search)
        for unit_vectors in (
            base_vectors,
            0.93 * base_vectors + (1 - 0.93**2) ** 0.5 * directions,
        )
    )
    assignments = zip(
        left_cells, right_probes.to_pylist(), right_cells, left_probes.to_pylist()
    )
    assert (
        np.mean(
            [
                cell_a in probes_b or cell_b in probes_a
                for cell_a, probes_b, cell_b, probes_a in assignments
            ]
        )
        >= least_recall
    )
    assert len(left_probes.flatten()) / len(base_vectors) < most_visits


def test_recall_is_high_for_low_rank_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 8)) @ rng.normal(size=(8, 64))
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    clusters_df = cluster_embeddings(
        create_vectors_df(spark, rows), search=SearchConfig(cell_rows=100)
    )
    total_links = sum(row.n_links for row in clusters_df.collect())
    assert (
        0.97
        <= total_links / sum(row[1] for row in brute_force_embedding_dedup(rows))
        <= 1
    )


@pytest.mark.parametrize("dimensions", [64, 384, 768])
def test_pair_perpendicular_to_cell_boundary_probes_both_cells(dimensions):
    angles = np.pi / 4 + np.array([-0.5, 0.5]) * np.arccos(0.93)
    pivots = np.eye(2, dimensions)
    pair = np.column_stack([np.cos(angles), np.sin(angles)]) @ pivots
    primary_cells, probed_cells = _assign_cells(pair, pivots, 0.93, SearchConfig())
    assert primary_cells.tolist() == [0, 1] and probed_cells.to_pylist() == [
        [0, 1],
        [0, 1],
    ]


def test_default_search_finds_all_links_when_label_spans_multiple_cells(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6200, 8)) @ rng.normal(size=(8, 384))
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    cell_size_dfs = capture_return_values(monkeypatch, embedding_dedup, "_cell_sizes")
    actual = cluster_embeddings(create_vectors_df(spark, rows)).collect()
    expected = list(brute_force_embedding_dedup(rows))
    assert cell_size_dfs[0].count() > 1
    assert sum(row.n_links for row in actual) == sum(row[1] for row in expected)
    assert to_multiset(actual) == to_multiset(expected)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    embeddings_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    expected = brute_force_embedding_dedup(
        embeddings_df.select("vec_id", "embedding", "label").collect()
    )
    assert to_multiset(
        queries.embedding_near_duplicates(spark, sample_dir)
    ) == to_multiset(expected)
