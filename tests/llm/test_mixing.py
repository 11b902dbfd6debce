from collections import Counter

import pytest

from epistrata.llm.mixing import cyclic_weights, mix_sources, explode_mix
from tests.llm.corpus import (
    conflicting_columns,
    create_documents_df,
    edge_case_rows,
    generate_text,
    split,
    values,
)


def redistribute_targets(sizes, weights, budget):
    capped = set()
    while True:
        remaining_budget = budget - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: (
                3 * sizes[s]
                if s in capped
                else remaining_budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_every_mix_prefix_follows_capped_targets_regardless_of_partitioning(spark):
    sources = ["Z"] * 6 + ["a"] * 40 + ["b"] * 300 + ["é"] * 120 + [None] * 90
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 20), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = create_documents_df(spark, rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split(text))
    weights = cyclic_weights(docs, (5, 2, 1))
    assert dict(weights.collect()) == {"Z": 5, "a": 2, "b": 1, "é": 5, None: 2}
    targets = redistribute_targets(sizes, dict(weights.collect()), sizes.total())
    assert targets["Z"] == 3 * sizes["Z"]

    mix = mix_sources(docs, weights)
    for row in mix.collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
        assert abs(len(row.positions) - row.target / row.source_size) < 1.1
    cumulative_sizes = Counter()
    for sample in explode_mix(mix).orderBy("position").collect():
        assert sample.position == cumulative_sizes.total()
        cumulative_sizes[sample.source] += sample.size
        assert all(
            abs(
                cumulative_sizes[s]
                - targets[s] * cumulative_sizes.total() / sizes.total()
            )
            < 2 * 24
            for s in targets
        )
    assert sizes.total() - 24 < cumulative_sizes.total() <= sizes.total()
    repartitioned_mix = mix_sources(docs.repartition(7), weights)
    assert values(repartitioned_mix, "doc_id", "positions") == values(
        mix, "doc_id", "positions"
    )


def test_handles_edge_case_rows_with_budget_above_epoch_cap(spark):
    docs = create_documents_df(
        spark,
        edge_case_rows(),
        **conflicting_columns("size", "target", "weight", "tokens"),
    )
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", 0.0), ("c", 2.0), (None, 1.0)],
        "source string, weight double",
    )
    mix = mix_sources(docs, weights, budget=10**9)
    expected = [
        (i, len(split(t)), 0 if s in ("b", "é") else 3 * len(split(t)), "extra")
        for i, t, s in edge_case_rows()
    ]
    assert values(mix, "doc_id", "size", "taken", "weight") == sorted(
        expected, key=repr
    )


def test_handles_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert mix_sources(docs, cyclic_weights(docs, (5, 2, 1))).isEmpty()
