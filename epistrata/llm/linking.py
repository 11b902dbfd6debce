"""Pairwise matching within groups of any size using bounded-size tasks, and connected components of the matches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistrata.llm.frames import join_skewed_aggregate
from epistrata.sources.scratch import materialize, materialized

BLOCK_ROWS = 512
BLOCK_BYTES = 2 * 2**20
# The tile count is quadratic in a group's active blocks. Above this limit, it is cheaper to split the group first.
MAX_GROUP_BLOCKS = 8

# Takes the index of a tile member and an array of candidate indices, and returns the candidates that match it.
NeighbourFinder = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[pa.Array], NeighbourFinder]


def block_fraction(size_bytes: Column, block_rows: int) -> Column:
    """Return the fraction of a block that a member of ``size_bytes`` occupies."""
    return F.least(
        F.greatest(size_bytes / BLOCK_BYTES, F.lit(1 / block_rows)), F.lit(1.0)
    ).alias("share")


def assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member (group, node, share, active) to the tiles (group, left, right) in which it is compared.

    A group's active and passive members are hash-partitioned into separate blocks. A tile is a pair of blocks of which
    at least one is active, or a single active block. Every pair with an active member therefore shares a tile, and
    tiles stay small regardless of group size. Groups without such a pair get no tiles.
    """
    is_active = F.col("active")
    block_counts = members.groupBy("group").agg(
        F.count("*").alias("members"),
        F.ceil(F.sum(F.when(is_active, F.col("share")).otherwise(0))).alias("actives"),
        F.ceil(F.sum(F.when(~is_active, F.col("share")).otherwise(0))).alias(
            "passives"
        ),
    )
    active_blocks, passive_blocks, block, other_block = map(
        F.col, ("actives", "passives", "block", "other")
    )
    node_hash = F.xxhash64("node")
    assigned = join_skewed_aggregate(
        members, block_counts.filter("members > 1 AND actives > 0"), "group"
    ).withColumn(
        "block",
        F.when(is_active, F.pmod(node_hash, active_blocks)).otherwise(
            active_blocks + F.pmod(node_hash, passive_blocks)
        ),
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_active, active_blocks + passive_blocks).otherwise(active_blocks) - 1,
    )
    return assigned.withColumn("other", F.explode(paired_blocks)).select(
        *members.columns,
        block,
        F.least(block, other_block).alias("left"),
        F.greatest(block, other_block).alias("right")
    )


def collect_members(df: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    """Group by ``keys`` and collect ``columns`` into the struct array ``members``. Each group must be small."""
    return (
        df.repartition(*keys)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct(*columns)).alias("members"))
    )


def flatten_members(batch: pa.RecordBatch) -> tuple[pa.StructArray, np.ndarray]:
    """Return the flattened members of a ``collect_members`` batch and the offsets that delimit its rows."""
    offsets = batch["members"].offsets.to_numpy()
    return batch["members"].flatten(), offsets - offsets[0]


def find_local_roots(
    unvisited: np.ndarray, find_neighbours: NeighbourFinder
) -> np.ndarray:
    """Return each tile member's root: the member of its connected component that comes first in ``unvisited``.

    Visited members are no longer candidates, so a tile of duplicates needs only one comparison per member.
    """
    roots = np.full(len(unvisited), -1)
    while len(unvisited):
        root, unvisited = unvisited[0], unvisited[1:]
        roots[root] = root
        stack = [root]
        while stack and len(unvisited):
            neighbours = find_neighbours(stack.pop(), unvisited)
            if len(neighbours):
                roots[neighbours] = root
                stack.extend(neighbours)
                unvisited = unvisited[roots[unvisited] < 0]
    return roots


def spanning_links(
    members: DataFrame,
    matcher: Matcher,
    block_rows: int = BLOCK_ROWS,
    untangle: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (node, root) with the same connectivity as all matching pairs within each group.

    ``members`` has the columns group, node and payload, which ``matcher`` compares. A group larger than one block gets
    a leader, which is replicated to each of its blocks. Members connected to the leader need not be compared with each
    other, so a huge group of near duplicates takes linear work. The remaining members are then compared with the whole
    group, tile by tile. If there are too many of them and ``untangle`` is given, it is called instead with the group's
    members, including the leader column, and returns their edges.
    """
    members = materialize(
        members.select("*", block_fraction(F.octet_length("payload"), block_rows)),
        "members",
    )
    group_stats = members.groupBy("group").agg(
        F.ceil(F.sum("share")).alias("blocks"),
        F.min_by("node", F.xxhash64("group", "node")).alias("leader"),
    )
    large_groups = materialize(group_stats.filter("blocks > 1"), "large-groups")
    members = members.join(large_groups, "group", "left").withColumn(
        "leads", F.col("node").eqNullSafe(F.col("leader"))
    )

    hashed_block = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))
    blocks = F.when(
        F.col("leads"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array(hashed_block))
    links = _find_edges_in_tiles(
        members.withColumn("block", F.explode(blocks)), ["group", "block"], matcher
    )
    if large_groups.isEmpty():
        return links.drop("group")

    links = materialize(links, "block-links")
    linked_to_leader = (
        links.join(large_groups, "group")
        .filter("root = leader")
        .select("group", "node", F.lit(False).alias("active"))
    )
    large_group_members = members.filter("blocks > 1").join(
        linked_to_leader, ["group", "node"], "left"
    )
    large_group_members = materialize(
        large_group_members.withColumn("active", F.coalesce("active", ~F.col("leads"))),
        "crowded",
    )
    active_loads = (
        large_group_members.filter("active")
        .groupBy("group")
        .agg(F.sum("share").alias("load"))
    )
    oversized_groups = materialize(
        active_loads.filter(F.col("load") > MAX_GROUP_BLOCKS), "tangled"
    )
    links = links.drop("group")
    if untangle and not oversized_groups.isEmpty():
        links = links.union(
            untangle(large_group_members.join(oversized_groups, "group", "left_semi"))
        )
        large_group_members = large_group_members.join(
            oversized_groups, "group", "left_anti"
        )
    return links.union(
        _find_edges_in_tiles(
            assign_tiles(large_group_members), ["group", "left", "right"], matcher
        ).drop("group")
    )


@materialized
def components(links: DataFrame) -> DataFrame:
    """Compute the connected components of the edges ``links`` (node, root).

    Returns (node, root) for every non-root node, where root is the smallest node in its component.

    Each iteration hooks a node and all its smaller neighbours to the smallest of them, then pointer-jumps to that
    node's smallest neighbour, until the graph is a star forest. The edge count never grows, and the edges of a
    high-degree node are aggregated rather than collected.
    """
    node = F.col("node")
    root = F.col("root")
    min_neighbour = F.col("least")
    links = links.select(
        F.greatest(node, root).alias("node"), F.least(node, root).alias("root")
    )
    links = materialize(links.filter(node != root).distinct(), "links")
    while not _is_star_forest(links):
        min_neighbour_df = materialize(
            links.groupBy("node").agg(F.min("root").alias("least")), "least-neighbours"
        )
        hooked = links.join(min_neighbour_df, "node").select(
            F.when(root == min_neighbour, node).otherwise(root).alias("node"),
            min_neighbour,
        )
        jumped = hooked.join(min_neighbour_df.toDF("least", "root"), "least", "left")
        links = materialize(
            jumped.select(
                node, F.coalesce(root, min_neighbour).alias("root")
            ).distinct(),
            "links",
        )
    return links


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down"))
    endpoints = endpoints.union(links.select("root", F.lit(0), F.lit(1)))
    return (
        endpoints.groupBy("node")
        .agg((F.sum("up") + F.max("down")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _find_edges_in_tiles(
    tiled_df: DataFrame, tile_keys: list[str], matcher: Matcher
) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, offsets = flatten_members(batch)
            nodes = members.field("node").to_numpy()
            payloads = members.field("payload")
            is_follower = ~members.field("leads").to_numpy(zero_copy_only=False)
            roots = np.empty_like(nodes)
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                leader_first = is_follower[start:end].argsort(kind="stable")
                roots[start:end] = nodes[
                    start + find_local_roots(leader_first, matcher(payloads[start:end]))
                ]
            groups = np.repeat(batch["group"].to_numpy(), np.diff(offsets))
            yield pa.record_batch(
                {"group": groups, "node": nodes, "root": roots}
            ).filter(pa.array(nodes != roots))

    return collect_members(tiled_df, tile_keys, "node", "leads", "payload").mapInArrow(
        find_edges, "group bigint, node bigint, root bigint"
    )
