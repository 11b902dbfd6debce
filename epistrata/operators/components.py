"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistrata.operators.shaping import explode_rows
from epistrata.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` with an edge (a, b) to another node, labelled by a member's id.

    Each iteration maps every node to the node with the lowest hash among itself and its neighbours, and follows
    that mapping for two hops. The graph shrinks by a constant factor in expectation, so even a long path takes a
    logarithmic number of iterations.

    Node ids must be bigints. ``edges`` is read several times; materialize it first if it is expensive to compute.
    """
    edges = edges.filter("a != b")
    mappings = [_choose_contraction_targets(edges, seed=0)]
    while not (
        edges := materialize(_contract_edges(edges, mappings[-1]), "edges")
    ).isEmpty():
        mappings.append(_choose_contraction_targets(edges, seed=len(mappings)))

    components = mappings.pop()
    for mapping in reversed(mappings):
        target_labels = components.toDF("target", "final")
        components = mapping.join(target_labels, "target", "left").select(
            "node", F.coalesce("final", "target")
        )
    return components.toDF("node", "component")


def _choose_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    # The hash of a bigint is one-to-one, so there are no ties.
    min_hash_node = F.when(
        F.xxhash64(F.lit(seed), a) < F.xxhash64(F.lit(seed), b), a
    ).otherwise(b)
    candidates = edges.select(
        min_hash_node.alias("offer"), explode_rows([{"node": a}, {"node": b}])
    )
    next_hops = candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64(F.lit(seed), "offer")).alias("next")
    )
    return next_hops.join(next_hops.toDF("next", "target"), "next").select(
        "node", "target"
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped = (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
    )
    return mapped.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()
