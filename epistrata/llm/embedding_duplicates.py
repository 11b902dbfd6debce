"""Near-duplicate detection for embeddings using multi-probe lattice LSH (Jégou et al., 2008).

Each hash table randomly projects a unit vector onto a few eight-dimensional subspaces and quantizes each projection
to the nearest E8 lattice point. These points identify the vector's primary cell. The nearest adjacent cells are also
probed. Within a cell, vectors for which it is the primary cell are compared with all members by exact cosine
similarity.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistrata.llm import arrays
from epistrata.llm.frames import (
    join_skewed_aggregate,
    prepare_workers,
    with_derived_columns,
)
from epistrata.llm.linking import (
    BLOCK_ROWS,
    block_fraction,
    components,
    collect_members,
    flatten_members,
    assign_tiles,
    find_local_roots,
)
from epistrata.sources.scratch import materialize, materialized

# The 240 shortest vectors of E8: the offsets from a lattice point to those whose Voronoi cells share a facet with its own.
E8_ROOTS = np.array(
    [step for step in itertools.product((-1, 0, 1), repeat=8) if step.count(0) == 6]
    + [step for step in itertools.product((-0.5, 0.5), repeat=8) if sum(step) % 2 == 0]
)

_HASH_BATCH_SIZE = 256


@dataclass(frozen=True)
class LatticeLSHConfig:
    """Minimum cosine similarity for a link, and LSH parameters for candidate generation.

    Projections are scaled so that a pair at the threshold differs by ``spread`` in a typical coordinate. With the
    defaults, such a pair collides in at least one table with probability above 99.9%. Larger datasets need more
    ``spaces`` to reduce collisions between unrelated vectors, which in turn requires more ``tables``.
    """

    threshold: float = 0.98
    tables: int = 8
    spaces: int = 3
    probes: int = 4
    spread: float = 0.085
    seed: int = 0

    def cells(self, vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return each unit vector's cell keys per hash table, with the primary cell first.

        Vectors with different scopes or dimensions never share a key.
        """
        num_vectors, dim = vectors.shape
        shape = (self.tables, self.spaces, 8)
        rng = np.random.default_rng([self.seed, dim])
        scale = self.spread / math.sqrt(max(2 - 2 * self.threshold, 1e-12))
        projected = (vectors @ rng.normal(0, scale, (dim, math.prod(shape)))).reshape(
            num_vectors, *shape
        )
        projected += rng.uniform(0, 2, shape)
        lattice_points = nearest_e8(projected)
        probe_scores = (
            (projected - lattice_points).reshape(-1, 8) @ E8_ROOTS.T
        ).reshape(num_vectors, self.tables, -1)
        probe_indices = np.argpartition(-probe_scores, self.probes, axis=2)[
            :, :, : self.probes
        ]

        # Before mixing, a key is linear in the coordinates, so moving to an adjacent cell adds a constant.
        coefficients = rng.integers(-(2**63), 2**63, shape)
        key_deltas = (coefficients @ (2 * E8_ROOTS.T).astype(np.int64)).reshape(
            1, self.tables, -1
        )
        keys = ((2 * lattice_points).astype(np.int64) * coefficients).sum(
            axis=(2, 3)
        ) + rng.integers(2**63, size=self.tables)
        keys = (keys + scopes[:, None])[:, :, None]
        keys = np.concatenate(
            (keys, keys + np.take_along_axis(key_deltas, probe_indices, axis=2)), axis=2
        )
        return arrays.mix64(keys.view(np.uint64)).view(np.int64)


def find_embedding_duplicates(
    vectors: DataFrame,
    lattice: LatticeLSHConfig = LatticeLSHConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link and cluster the near-duplicates in ``vectors`` (vec_id, embedding, label) within each label.

    Adds or replaces n_links (number of other directly linked rows), component_id (smallest vec_id in the connected
    component) and kept (whether vec_id equals component_id). Cosine similarity is computed in double precision, and
    no pair below the threshold is linked. Identical vectors are compared once, large cells are split into tiles of
    ``block_rows``, and links are counted without materializing an edge list.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null or non-finite
    value. Vectors of different dimensions are never linked. Duplicate rows are linked to each other. A null id never
    identifies a component, and its row is kept only if the component has no other ids. Empty input gives an empty
    result.
    """
    prepare_workers(vectors.sparkSession)
    # Pack the results into a struct named after an output column to avoid name collisions with retained columns.
    clusters_df = _linked_vectors(vectors, lattice, block_rows).select(
        F.struct("*").alias("n_links")
    )
    join_condition = (F.col("label") == F.col("n_links.label")) & (
        F.col("embedding") == F.col("n_links.embedding")
    )

    def build_output_columns(cluster: Column) -> dict[str, Column]:
        component_id = F.coalesce(
            cluster["component_id"], F.col("vec_id").cast("bigint")
        )
        link_count = F.coalesce(cluster["links"], F.lit(0))
        return {
            "n_links": link_count,
            "component_id": component_id,
            "kept": F.col("vec_id").eqNullSafe(component_id),
        }

    return with_derived_columns(
        vectors.drop("n_links").join(clusters_df, join_condition, "left"),
        F.col("n_links"),
        build_output_columns,
    )


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each point along the last axis (Conway and Sloane, 1982).

    E8 consists of the integer points with an even sum, plus those points shifted by 0.5 in every coordinate.
    """
    integer_points = _nearest_even_sum(points)
    half_integer_points = _nearest_even_sum(points - 0.5) + 0.5
    is_integer_closer = np.square(points - integer_points).sum(axis=-1) <= np.square(
        points - half_integer_points
    ).sum(axis=-1)
    return np.where(is_integer_closer[..., None], integer_points, half_integer_points)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1)[..., None]
    return rounded + rounded.sum(
        axis=-1, keepdims=True
    ) % 2 * is_max_error * np.copysign(1, errors)


@materialized
def _linked_vectors(
    vectors: DataFrame, lattice: LatticeLSHConfig, block_rows: int
) -> DataFrame:
    """Return the link count and component_id of each distinct valid (label, embedding) pair."""
    nodes_df = materialize(_add_lsh_hashes(vectors, lattice), "distinct-vectors")
    block_share = block_fraction(F.size("embedding") * 8, block_rows)
    probes_df = nodes_df.select(
        "node", block_share, F.posexplode("cells").alias("place", "group")
    )
    probes_df = probes_df.select(
        "group",
        "node",
        "share",
        (F.col("place") % (lattice.probes + 1) == 0).alias("active"),
    )
    assignments_df = assign_tiles(probes_df).join(nodes_df, "node")
    tiles_df = collect_members(
        assignments_df,
        ["group", "left", "right"],
        "node",
        "block",
        "copies",
        "embedding",
        "cells",
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_compare_tiles(batch, lattice) for batch in batches)

    matches_df = materialize(
        tiles_df.mapInArrow(
            compare_batches, "node bigint, root bigint, partners bigint"
        ),
        "vector-links",
    )
    match_counts_df = matches_df.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    nodes_df = nodes_df.join(components(matches_df), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_ids_df = nodes_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    link_count = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
    clustered_df = join_skewed_aggregate(
        nodes_df.join(match_counts_df, "node", "left"), component_ids_df, "root"
    )
    return clustered_df.select(
        "label", "embedding", link_count.alias("links"), "component_id"
    )


def _add_lsh_hashes(vectors: DataFrame, lattice: LatticeLSHConfig) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def compute_cell_keys(embeddings: pa.Array, scopes: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        keys = np.empty((len(embeddings), lattice.tables, lattice.probes + 1), np.int64)
        for dim in np.unique(dims):
            row_indices = np.flatnonzero(dims == dim)
            for batch_indices in np.array_split(
                row_indices, math.ceil(len(row_indices) / _HASH_BATCH_SIZE)
            ):
                keys[batch_indices] = lattice.cells(
                    _l2_normalize(embeddings.take(batch_indices)),
                    scopes.to_numpy()[batch_indices],
                )
        return pa.FixedSizeListArray.from_arrays(
            keys.ravel(), math.prod(keys.shape[1:])
        ).cast(pa.list_(pa.int64()))

    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = vectors.filter(
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    distinct_df = valid_df.groupBy("label", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").cast("bigint").alias("first_id")
    )
    hashed_df = distinct_df.withColumn(
        "cells", compute_cell_keys("embedding", F.xxhash64("label"))
    )
    return hashed_df.withColumn("node", F.monotonically_increasing_id())


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    vectors = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare_tiles(tiles: pa.RecordBatch, lattice: LatticeLSHConfig) -> pa.RecordBatch:
    """Return each linked tile member with its local component root and the number of matches counted in that tile."""
    members, offsets = flatten_members(tiles)
    nodes, blocks, copies = (
        members.field(name).to_numpy() for name in ("node", "block", "copies")
    )
    cells = (
        members.field("cells")
        .flatten()
        .to_numpy()
        .reshape(len(nodes), lattice.tables, lattice.probes + 1)
    )
    roots = nodes.copy()
    match_counts = np.zeros(len(nodes), np.int64)
    for tile, start, end in zip(
        tiles.drop_columns("members").to_pylist(),
        offsets.tolist(),
        offsets[1:].tolist(),
    ):
        tile_slice = slice(start, end)
        vectors = _l2_normalize(members.field("embedding")[tile_slice])
        is_similar = np.triu(vectors @ vectors.T >= lattice.threshold, 1)
        if tile["left"] != tile["right"]:
            is_similar &= blocks[tile_slice, None] != blocks[tile_slice]
        left_indices, right_indices = _deduplicate_candidate_pairs(
            tile["group"], cells[tile_slice], *np.nonzero(is_similar)
        )
        if len(left_indices):
            adjacency = np.zeros_like(is_similar)
            adjacency[left_indices, right_indices] = adjacency[
                right_indices, left_indices
            ] = True
            match_counts[tile_slice] = adjacency @ copies[tile_slice]
            roots[tile_slice] = nodes[tile_slice][
                find_local_roots(
                    np.arange(end - start),
                    lambda node, candidates: candidates[adjacency[node, candidates]],
                )
            ]
    return pa.record_batch(
        {"node": nodes, "root": roots, "partners": match_counts}
    ).filter(pa.array(match_counts > 0))


def _deduplicate_candidate_pairs(
    cell: int, cells: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs assigned to ``cell``, so that each pair is counted only once.

    A pair is assigned to the first hash table in which it collides and, if it collides in both primary cells there,
    to the one with the smaller key.
    """
    cell_table = np.flatnonzero((cells[0] == cell).any(axis=1))[0]
    for table in range(cell_table + 1):
        if not len(left_indices):
            break
        left_cells = cells[left_indices, table]
        right_cells = cells[right_indices, table]
        in_left_primary = (right_cells == left_cells[:, :1]).any(axis=1)
        in_right_primary = (left_cells == right_cells[:, :1]).any(axis=1)
        keep_mask = ~(in_left_primary | in_right_primary)
        if table == cell_table:
            use_left_primary = in_left_primary & (
                ~in_right_primary | (left_cells[:, 0] <= right_cells[:, 0])
            )
            keep_mask = ~keep_mask & (
                np.where(use_left_primary, left_cells[:, 0], right_cells[:, 0]) == cell
            )
        left_indices = left_indices[keep_mask]
        right_indices = right_indices[keep_mask]
    return left_indices, right_indices
