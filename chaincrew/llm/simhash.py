"""SimHash near-duplicate detection with full recall within a Hamming radius.

Identical fingerprints are deduplicated first. The 64 bits are then split into bands. Two
fingerprints within radius r differ in at most r bands, so they share a bucket in at least one of
the tables keyed by all but r bands (Manku et al., 2007). Buckets are compared using bit slicing,
large ones in tiles, and each tile emits only enough edges to keep its components connected.

Near-duplicates skew bucket sizes, but few of their edges are needed to connect them. Rows in an
oversized bucket are therefore first compared only with their neighbors in sort order. The largest
resulting component is the bucket's core. The tiles cover every pair except those within the core,
which cannot change the clustering (as in Afforest; Sutton et al., 2018).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from chaincrew.llm.arrays import find_group_starts, slice_text_batches, rebatch_by_group
from chaincrew.llm.bit_slices import unpack_bits, find_pairs_within_radius
from chaincrew.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_component_min_nodes,
    union_components,
)
from chaincrew.llm.corpus import select_id_and_text, index_sequence
from chaincrew.sources.workspace import materialize

HASH_SEED = 42
SHINGLES_PER_BATCH = 65_535
BLOCK_ROWS = 4096
MAX_TABLES = 256
SORTED_NEIGHBORS = 64

_BUCKET_KEY = ["table", "key"]
_TILE_KEY = [*_BUCKET_KEY, "low_block", "high_block"]


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Texts without words, including
    nulls, have fingerprint 0 and are matched like any other. Rows that share an id are treated as
    one document, so they share a component. A row with a null id matches nothing and has a null
    component. Other columns are ignored, and empty input produces empty output. A task compares two
    blocks of about ``block_rows`` rows at a time; this setting does not affect the result.
    """
    return cluster_fingerprints(
        fingerprints(docs, shingle_words), max_distance, block_rows
    )


def cluster_fingerprints(
    doc_fingerprints: DataFrame, max_distance: int = 4, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cluster precomputed `fingerprints` as in `cluster_by_simhash`, without rereading the texts."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    doc_fingerprints = materialize(
        doc_fingerprints.select("doc_id", "fingerprint"), "fingerprints"
    )
    docs_with_id = doc_fingerprints.filter(col("doc_id").isNotNull())
    distinct_fingerprints = materialize(
        docs_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-fingerprints",
    )
    near_edges = _find_near_duplicate_edges(
        distinct_fingerprints, max_distance, block_rows
    )
    exact_edges = docs_with_id.join(distinct_fingerprints, "fingerprint").select(
        "doc_id", "node"
    )
    components = connected_components(
        near_edges.union(exact_edges.filter("doc_id != node"))
    )
    return doc_fingerprints.join(
        components, col("doc_id") == col("node"), "left"
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Drop near-duplicates found by `cluster_by_simhash`, preserving all columns.

    A row is kept if its id is null or the smallest in its cluster.
    """
    clusters = cluster_by_simhash(docs, shingle_words, max_distance)
    duplicate_ids = clusters.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and the `fingerprint` of every row, as a signed long."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in slice_text_batches(batches):
            texts = rows["text"].cast(pa.large_binary()).to_pylist()
            simhashes = np.array(
                [fingerprint(text, shingle_words) for text in texts], np.uint64
            )
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "fingerprint": simhashes.view(np.int64)}
            )

    return select_id_and_text(docs).mapInArrow(
        compute_fingerprints, "doc_id long, fingerprint long"
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in the XXH64 of more than half of the shingles.

    Repeated shingles count each time. Words are split on ASCII whitespace, and only A-Z is
    lowercased. A text shorter than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += unpack_bits(hash_batch).sum(axis=0, dtype=np.uint16)
        n_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"), "little"
    )


def build_table_masks(n_fingerprints: int, radius: int, block_rows: int) -> list[int]:
    """Return each table's key bitmask. More bands give longer keys and thus smaller buckets."""
    masks = []
    for n_bands in range(radius + 1, 65):
        bands = [
            sum(1 << bit for bit in range(first_bit, 64, n_bands))
            for first_bit in range(n_bands)
        ]
        candidate_masks = [
            sum(key_bands) for key_bands in combinations(bands, n_bands - radius)
        ]
        if len(candidate_masks) > MAX_TABLES:
            break
        masks = candidate_masks
        if n_fingerprints >> min(mask.bit_count() for mask in masks) <= block_rows // 2:
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, radius: int, block_rows: int
) -> DataFrame:
    """Return enough edges to connect all nodes whose fingerprints are within ``radius``."""
    bucketed = _assign_buckets(
        distinct_fingerprints,
        build_table_masks(distinct_fingerprints.count(), radius, block_rows),
    )
    bucket_sizes = bucketed.groupBy(*_BUCKET_KEY).count()
    skewed_buckets = materialize(
        bucket_sizes.filter(col("count") > block_rows), "oversized-buckets"
    )
    single_tile_cols = dict.fromkeys(["low_block", "high_block", "block"], lit(0))
    if skewed_buckets.isEmpty():
        return _compare_tiles(bucketed.withColumns(single_tile_cols), radius)
    skewed_rows = materialize(
        bucketed.join(skewed_buckets, _BUCKET_KEY, "left_semi"), "crowded-buckets"
    )
    components = _find_neighbor_components(skewed_rows, radius)
    non_skewed_rows = bucketed.join(
        skewed_buckets, _BUCKET_KEY, "left_anti"
    ).withColumns(single_tile_cols)
    return _compare_tiles(
        non_skewed_rows.unionByName(_tiles(skewed_rows, components, block_rows)), radius
    ).union(components)


def _assign_buckets(distinct_fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    keys = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    return distinct_fingerprints.select(
        "node", "fingerprint", posexplode(keys).alias(*_BUCKET_KEY)
    )


def _find_neighbor_components(skewed_rows: DataFrame, radius: int) -> DataFrame:
    """Find connected components using only the edges between neighbors in sort order.

    Correctness does not depend on where the partition boundaries fall.
    """

    def find_neighbor_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            starts = np.arange(len(rows)) + 1
            yield _find_edges_in_ranges(
                rows, starts, np.minimum(starts + SORTED_NEIGHBORS, len(rows)), radius
            )

    sort_cols = [*_BUCKET_KEY, "fingerprint"]
    sorted_rows = skewed_rows.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return connected_components(
        sorted_rows.mapInArrow(find_neighbor_edges, EDGE_SCHEMA)
    )


def _tiles(skewed_rows: DataFrame, components: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each bucket into blocks and build a tile for each pair of blocks.

    Core blocks are numbered last, and core-to-core pairs are skipped.
    """
    labeled_rows = skewed_rows.join(components, "node", "left").select(
        *skewed_rows.columns, coalesce("component_id", "node").alias("component")
    )
    labeled_rows = materialize(labeled_rows, "crowded-components")
    bucket_cores = (
        labeled_rows.groupBy(*_BUCKET_KEY, "component")
        .count()
        .groupBy(*_BUCKET_KEY)
        .agg(
            max_by("component", "count").alias("core"),
            ceil(F.max("count") / block_rows).cast("int").alias("n_core"),
            ceil((F.sum("count") - F.max("count")) / block_rows)
            .cast("int")
            .alias("n_outer"),
        )
    )
    in_core = col("component") == col("core")
    row_hash = F.hash("fingerprint")
    n_core = col("n_core")
    n_outer = col("n_outer")
    block = when(in_core, n_outer + pmod(row_hash, n_core)).otherwise(
        pmod(row_hash, n_outer)
    )
    n_paired_blocks = when(in_core, n_outer).otherwise(n_outer + n_core)
    return (
        labeled_rows.join(materialize(bucket_cores, "bucket-cores"), _BUCKET_KEY)
        .withColumn("block", block)
        .withColumn("partner", explode(index_sequence(n_paired_blocks)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .select(*_TILE_KEY, "block", "node", "fingerprint")
    )


def _compare_tiles(tiles: DataFrame, radius: int) -> DataFrame:
    return (
        tiles.repartition(*_TILE_KEY)
        .sortWithinPartitions(xxhash64(*_TILE_KEY), *_TILE_KEY, "block")
        .mapInArrow(partial(_find_edges_in_tiles, radius=radius), EDGE_SCHEMA)
    )


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare all row pairs in a single-block tile, or only cross-block pairs in a two-block tile."""
    for rows in rebatch_by_group(batches, _TILE_KEY):
        is_single_block = rows["low_block"].to_numpy() == rows["high_block"].to_numpy()
        next_block_starts = _find_group_ends(rows, [*_TILE_KEY, "block"])
        starts = np.where(is_single_block, np.arange(len(rows)) + 1, next_block_starts)
        yield _find_edges_in_ranges(
            rows, starts, _find_group_ends(rows, _TILE_KEY), radius
        )


def _find_edges_in_ranges(
    rows: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Compare each row with its candidate range; emit an edge to its component's smallest node."""
    simhashes = rows["fingerprint"].to_numpy().view(np.uint64)
    roots = np.arange(len(rows))
    for left, right in find_pairs_within_radius(simhashes, starts, ends, radius):
        roots = union_components(roots, left, right)
    nodes = rows["node"].to_numpy()
    parents = find_component_min_nodes(nodes, roots)
    return pa.record_batch({"node": nodes, "parent": parents}).filter(nodes != parents)


def _find_group_ends(rows: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    bounds = np.append(find_group_starts(rows, keys), len(rows))
    return np.repeat(bounds[1:], np.diff(bounds))
