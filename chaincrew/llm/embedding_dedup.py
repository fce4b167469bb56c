"""Find near-duplicate embeddings, using binary codes to select pairs for exact cosine comparison.

Exact duplicates are merged first. Each label's vectors are then partitioned into cells around
sampled pivots. A vector is a resident of its nearest pivot's cell (its home cell) and also probes
cells with a nearby boundary. Large cells are split into tiles. Each tile emits a neighbor count and
one edge per vector rather than all matching pairs.

A dense cluster of near-duplicates gets a single pivot at its centroid. Vectors within half the
threshold angle of a pivot form the cell's core and all match each other. A core larger than one
block is therefore counted instead of compared pairwise, and the tiles only compare it with vectors
outside the core.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    isnotnull,
    pmod,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from chaincrew.llm import binary_codes
from chaincrew.llm.arrays import (
    list_array,
    unpack_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from chaincrew.llm.components import (
    connected_components,
    find_component_min_nodes,
    union_components,
)
from chaincrew.llm.corpus import index_sequence, sample_by_hash, hash128
from chaincrew.operators.skew import join_summary
from chaincrew.sources.workspace import materialize

DOT_PRODUCTS_PER_BATCH = 1 << 20
ROUNDING_TOLERANCE = 1e-7

_CONTENT_HASH_KEY = ["low", "high"]
_GROUP_KEY = ["label", "dimensions"]
_CELL_KEY = [*_GROUP_KEY, "cell"]


@dataclass(frozen=True)
class SearchConfig:
    """Similarity search settings. Only ``sigmas`` and ``border_sigmas`` affect the result.

    Attributes:
        sigmas: Width of the binary codes' confidence bounds, in standard errors. At 6, fewer than
            one in a billion pairs exactly at the threshold are missed.
        border_sigmas: If two matching vectors are in different cells, one is within half their
            distance of the boundary. By default every cell within that margin is probed, which
            misses no pairs but may cover nearly every cell. A finite value narrows the margin to
            this many standard deviations along a random direction. That lowers recall, especially
            when the vectors have low intrinsic dimensionality.
        cell_rows: Number of distinct vectors per sampled pivot of a label.
        block_rows: Approximate maximum number of residents, and of probes, in a tile.
        pivot_values: Maximum total number of vector components in the pivot sample.
            If this allows too few cells, tiling splits the oversized ones.
    """

    sigmas: float = 6.0
    border_sigmas: float = float("inf")
    cell_rows: int = 2048
    block_rows: int = 4096
    pivot_values: int = 1 << 23
    seed: int = 0


def cluster_embeddings(
    vectors: DataFrame, min_cosine: float = 0.93, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster near-duplicate rows given ``vec_id``, ``embedding`` and ``label`` columns.

    Rows match if their labels are equal and their double-precision cosine similarity is at least
    ``min_cosine``. Returns ``vec_id``, ``n_links`` (number of other rows matched directly),
    ``component_id`` (smallest id in the connected component) and ``kept`` (whether that is the
    row's own id).

    A row has no matches if its id, label or vector is null, or if the vector is empty, zero or
    contains a null or non-finite value. A row with a null id is kept, with a null component.
    Vectors of different dimensions never match. Duplicate rows match each other, and rows with the
    same id share a component. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    rows = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), "label", "embedding"
    )
    rows = rows.withColumn(
        "content", when(_is_valid_vector(), hash128("label", "embedding"))
    )
    valid_vectors = rows.filter(col("content").isNotNull()).select("*", "content.*")
    distinct_vectors = materialize(
        valid_vectors.groupBy(*_CONTENT_HASH_KEY, "label", "embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        .withColumn("dimensions", size("embedding")),
        "distinct-vectors",
    )
    edges = materialize(
        _find_edges(
            _index_vectors(distinct_vectors, min_cosine, search), min_cosine, search
        ),
        "links",
    )

    vector_hashes = materialize(rows.select("vec_id", "content.*"), "vector-contents")
    duplicates = distinct_vectors.filter(col("copies") > 1).select(
        *_CONTENT_HASH_KEY, "node", "copies"
    )
    duplicate_edges = vector_hashes.join(duplicates, _CONTENT_HASH_KEY).select(
        "vec_id", "node"
    )
    components = connected_components(
        edges.select("node", "parent").union(duplicate_edges)
    )
    neighbor_counts = (
        edges.select(*_CONTENT_HASH_KEY, "n_links")
        .union(duplicates.select(*_CONTENT_HASH_KEY, col("copies") - 1))
        .groupBy(*_CONTENT_HASH_KEY)
        .agg(F.sum("n_links").alias("n_links"))
    )
    component_id = coalesce("component_id", "vec_id")
    return (
        join_summary(vector_hashes, neighbor_counts, _CONTENT_HASH_KEY, "left")
        .join(components, col("vec_id") == col("node"), "left")
        .select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return isnotnull("vec_id") & isnotnull("label") & is_finite & is_nonzero


def _index_vectors(
    distinct_vectors: DataFrame, min_cosine: float, search: SearchConfig
) -> DataFrame:
    """Materialize each vector with its binary code, correction factor and cell assignments."""
    distinct_vectors = distinct_vectors.withColumn("group", xxhash64(*_GROUP_KEY))
    samples = _sample_pivots(distinct_vectors, search)
    broadcast_pivots = distinct_vectors.sparkSession.sparkContext.broadcast(
        {group: _merge_pivots(sample, min_cosine) for group, sample in samples.items()}
    )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pivots, group_rows in (
            pair
            for rows in batches
            for pair in _iter_batches_with_pivots(rows, broadcast_pivots.value)
        ):
            for rows in pa.table(group_rows).to_batches(
                max(DOT_PRODUCTS_PER_BATCH // len(pivots), 1)
            ):
                unit_vectors = _extract_unit_vectors(rows)
                codes, factors = binary_codes.quantize_vectors(
                    binary_codes.rotate(unit_vectors, search.seed)
                )
                home_cells, probed_cells = _assign_cells(
                    unit_vectors, pivots, min_cosine, search
                )
                in_core = _is_in_core(unit_vectors, pivots[home_cells], min_cosine)
                index_columns = [
                    pa.array(list(map(bytes, codes))),
                    factors,
                    home_cells,
                    in_core,
                    probed_cells,
                ]
                names = [
                    *rows.column_names,
                    "code",
                    "factor",
                    "home",
                    "in_core",
                    "cells",
                ]
                yield pa.record_batch([*rows.columns, *index_columns], names)

    assignment_schema = "home long, in_core boolean, cells array<long>"
    schema = f"{distinct_vectors.schema.toDDL()}, code binary, factor float, {assignment_schema}"
    return materialize(
        distinct_vectors.mapInArrow(index_batches, schema), "vector-codes"
    )


def _sample_pivots(
    distinct_vectors: DataFrame, search: SearchConfig
) -> dict[int, np.ndarray]:
    """Return unit-length pivots by group. Hash sampling represents each label proportionally."""
    n_vectors, max_dimensions = distinct_vectors.agg(
        count("*"), F.max("dimensions")
    ).first()
    sample_size = min(
        n_vectors // search.cell_rows, search.pivot_values // (max_dimensions or 1)
    )
    if not sample_size:
        return {}
    sample = (
        sample_by_hash(distinct_vectors, col("high"), sample_size)
        .select("group", "embedding")
        .toArrow()
    )
    rows = pa.concat_batches(sample.to_batches())
    return {
        group: _extract_unit_vectors(group_rows)
        for group, group_rows in _split_by_key(rows, rows["group"].to_numpy())
    }


def _merge_pivots(pivots: np.ndarray, min_cosine: float) -> np.ndarray:
    """Group pivots by the first pivot they match and return each group's normalized centroid."""
    batch_size = max(DOT_PRODUCTS_PER_BATCH // len(pivots), 1)
    sums = np.zeros_like(pivots)
    for batch in np.split(pivots, range(batch_size, len(pivots), batch_size)):
        np.add.at(
            sums,
            (batch @ pivots.T >= min_cosine - ROUNDING_TOLERANCE).argmax(axis=1),
            batch,
        )
    return binary_codes.normalize_vectors(sums[sums.any(axis=1)])


def _is_in_core(
    unit_vectors: np.ndarray, nearest_pivots: np.ndarray, min_cosine: float
) -> np.ndarray:
    half_angle_cosine = ((1 + min_cosine) / 2) ** 0.5
    return (
        np.einsum("ij,ij->i", unit_vectors, nearest_pivots)
        >= half_angle_cosine + ROUNDING_TOLERANCE
    )


def _iter_batches_with_pivots(
    rows: pa.RecordBatch, pivots: dict[int, np.ndarray]
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield ``(pivots, rows)`` by dimension and group. Groups without pivots get one cell each."""
    for dimensions, same_dim_rows in _split_by_key(rows, rows["dimensions"].to_numpy()):
        groups = [
            group if group in pivots else 0
            for group in same_dim_rows["group"].to_pylist()
        ]
        for group, group_rows in _split_by_key(same_dim_rows, np.array(groups)):
            yield pivots.get(group, np.eye(1, dimensions)), group_rows


def _assign_cells(
    unit_vectors: np.ndarray,
    pivots: np.ndarray,
    min_cosine: float,
    search: SearchConfig,
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each vector's home cell and the cells to probe: those whose bisector with it is near.

    A matching pivot's cell is always probed, since the direction to that pivot is not random.
    """
    similarities = unit_vectors @ pivots.T
    home_cells = similarities.argmax(axis=1)
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[home_cells] @ pivots.T, 0))
    margin = (
        min(1, search.border_sigmas / unit_vectors.shape[1] ** 0.5)
        * (2 - 2 * min_cosine) ** 0.5
        / 2
    )
    thresholds = np.minimum(
        similarities.max(axis=1, keepdims=True) - margin * pivot_distances, min_cosine
    )
    is_probed = similarities >= thresholds - ROUNDING_TOLERANCE
    return home_cells, list_array(
        np.nonzero(is_probed)[1], lengths_to_offsets(is_probed.sum(axis=1))
    )


def _find_edges(
    indexed_vectors: DataFrame, min_cosine: float, search: SearchConfig
) -> DataFrame:
    """Return each vector's neighbor count and one connected node, per tile or core."""
    cell_sizes = materialize(
        _cell_sizes(indexed_vectors, search.block_rows), "cell-sizes"
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(pa.concat_batches(tile.to_batches()), min_cosine, search)

    core_edges = (
        indexed_vectors.withColumn("cell", col("home"))
        .join(cell_sizes, _CELL_KEY)
        .filter(_is_in_separate_core())
        .select(
            *_CONTENT_HASH_KEY, "node", "core_node", col("core_copies") - col("copies")
        )
    )
    return (
        _tiles(indexed_vectors, cell_sizes)
        .groupBy(*_CELL_KEY, "residents", "probes")
        .applyInArrow(
            compare, "low long, high long, node long, parent long, n_links long"
        )
        .union(core_edges)
    )


def _cell_sizes(indexed_vectors: DataFrame, block_rows: int) -> DataFrame:
    """Count the blocks for each cell's oversized core and its remaining residents and probes."""
    is_home_cell = col("cell") == col("home")
    in_core = is_home_cell & col("in_core")
    n_oversized_core_rows = when(
        count_if(in_core) > block_rows, count_if(in_core)
    ).otherwise(0)
    return (
        indexed_vectors.withColumn("cell", explode("cells"))
        .groupBy(*_CELL_KEY)
        .agg(
            ceil((count_if(is_home_cell) - n_oversized_core_rows) / block_rows).alias(
                "residents"
            ),
            ceil((count("*") - n_oversized_core_rows) / block_rows).alias("probes"),
            ceil(n_oversized_core_rows / block_rows).alias("core_blocks"),
            F.sum(when(in_core, col("copies"))).alias("core_copies"),
            F.min(when(in_core, col("node"))).alias("core_node"),
        )
        .filter(col("residents") + col("core_blocks") > 0)
    )


def _is_in_separate_core() -> Column:
    return (col("cell") == col("home")) & col("in_core") & (col("core_blocks") > 0)


def _tiles(indexed_vectors: DataFrame, cell_sizes: DataFrame) -> DataFrame:
    """Pair every resident block with every probe block in a cell. Residents are also probes.

    The blocks of an oversized core are numbered last and are not paired with each other.
    """
    residents = indexed_vectors.withColumn("cell", col("home"))
    probes = indexed_vectors.withColumn("cell", explode("cells")).drop(
        "code", "factor", "cells"
    )
    in_separate_core = _is_in_separate_core()
    core_blocks = col("core_blocks")

    def assign_tiles(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        core_block = col(block_col) + pmod("low", core_blocks)
        n_other_blocks = col(other_block_col) + when(in_separate_core, 0).otherwise(
            core_blocks
        )
        return (
            df.join(cell_sizes, _CELL_KEY)
            .withColumn(
                block_col,
                when(in_separate_core, core_block).otherwise(pmod("low", block_col)),
            )
            .withColumn(other_block_col, explode(index_sequence(n_other_blocks)))
            .drop("in_core", "core_blocks", "core_copies", "core_node")
        )

    return assign_tiles(residents, "residents", "probes").unionByName(
        assign_tiles(probes, "probes", "residents"), allowMissingColumns=True
    )


def _compare_tile(
    tile: pa.RecordBatch, min_cosine: float, search: SearchConfig
) -> pa.Table:
    copies = tile["copies"].to_numpy()
    neighbor_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in _find_similar_pairs(tile, min_cosine, search):
        np.add.at(neighbor_counts, left, copies[right])
        np.add.at(neighbor_counts, right, copies[left])
        roots = union_components(roots, left, right)
    parents = find_component_min_nodes(tile["node"].to_numpy(), roots)
    edges = tile.select([*_CONTENT_HASH_KEY, "node"]).append_column(
        "parent", pa.array(parents)
    )
    return pa.table(
        edges.append_column("n_links", pa.array(neighbor_counts)).filter(
            neighbor_counts > 0
        )
    )


def _find_similar_pairs(
    tile: pa.RecordBatch, min_cosine: float, search: SearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of matching probe-resident pairs that no other tile emits."""
    is_resident = tile["code"].is_valid().to_numpy(zero_copy_only=False)
    resident_idx = np.flatnonzero(is_resident)
    probe_idx = np.flatnonzero(~is_resident)
    if not len(resident_idx):
        return
    unit_vectors = _extract_unit_vectors(tile)
    residents = tile.take(resident_idx)
    factors = residents["factor"].to_numpy()
    codes = get_bytes_and_offsets(residents["code"])[0].reshape(len(residents), -1)
    estimators = binary_codes.build_cosine_estimators(codes, factors)
    lower_bounds = binary_codes.compute_lower_bounds(
        factors, estimators.shape[1], min_cosine, search.sigmas
    )
    batch_size = max(DOT_PRODUCTS_PER_BATCH // len(resident_idx), 1)
    for probe_batch in (
        probe_idx[start : start + batch_size]
        for start in range(0, len(probe_idx), batch_size)
    ):
        is_candidate = (
            binary_codes.rotate(unit_vectors[probe_batch], search.seed) @ estimators.T
            >= lower_bounds
        )
        is_candidate &= _is_canonical_pair(tile.take(probe_batch), residents)
        candidate_rows = np.flatnonzero(is_candidate.any(axis=1))
        candidate_cols = np.flatnonzero(is_candidate.any(axis=0))
        cosines = (
            unit_vectors[probe_batch[candidate_rows]]
            @ unit_vectors[resident_idx[candidate_cols]].T
        )
        match_rows, match_cols = np.nonzero(
            is_candidate[np.ix_(candidate_rows, candidate_cols)]
            & (cosines >= min_cosine)
        )
        yield probe_batch[candidate_rows[match_rows]], resident_idx[
            candidate_cols[match_cols]
        ]


def _is_canonical_pair(probes: pa.RecordBatch, residents: pa.RecordBatch) -> np.ndarray:
    """Return a mask that deduplicates, by hash order, pairs that probe each other's home cell."""
    home_cells, probe_home_idx = np.unique(
        probes["home"].to_numpy(), return_inverse=True
    )
    probed_cells, offsets = unpack_list_array(residents["cells"])
    resident_idx = np.repeat(np.arange(len(residents)), np.diff(offsets))
    is_home_cell = np.isin(probed_cells, home_cells)
    is_probed = np.zeros((len(home_cells), len(residents)), bool)
    is_probed[
        home_cells.searchsorted(probed_cells[is_home_cell]), resident_idx[is_home_cell]
    ] = True
    probe_low, probe_high = (
        probes[name].to_numpy()[:, None] for name in _CONTENT_HASH_KEY
    )
    resident_low, resident_high = (
        residents[name].to_numpy() for name in _CONTENT_HASH_KEY
    )
    return (
        ~is_probed[probe_home_idx]
        | (probe_low < resident_low)
        | (probe_low == resident_low) & (probe_high < resident_high)
    )


def _split_by_key(
    rows: pa.RecordBatch, keys: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    return ((key, rows.filter(keys == key)) for key in np.unique(keys).tolist())


def _extract_unit_vectors(rows: pa.RecordBatch) -> np.ndarray:
    return binary_codes.normalize_vectors(
        rows["embedding"].flatten().to_numpy().reshape(len(rows), -1)
    )
