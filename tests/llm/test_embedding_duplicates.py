import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from epistrata.llm.embedding_duplicates import (
    E8_ROOTS,
    LatticeLSHConfig,
    find_embedding_duplicates,
    nearest_e8,
)
from epistrata.llm.queries_sql import EMBEDDING_COMPONENTS_SQL
from tests.llm.corpus import query_duckdb, values

SCHEMA = "vec_id bigint, embedding array<float>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_e8(points)
    assert len(E8_ROOTS) == 240 and (np.square(E8_ROOTS).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        (nearest - nearest[:, :1]) % 1 == 0
    ).all()
    assert ((points - nearest) @ E8_ROOTS.T <= 1 + 1e-9).all()


def test_lsh_collision_rate_is_high_at_threshold_and_low_for_unrelated_pairs():
    anchors, unrelated = l2_normalize(
        np.random.default_rng(1).normal(size=(2, 1500, 64))
    )
    orthogonal = l2_normalize(
        unrelated - anchors * (anchors * unrelated).sum(axis=1, keepdims=True)
    )

    def compute_collision_rate(candidates):
        anchor_cells, candidate_cells = (
            LatticeLSHConfig().cells(vectors, np.zeros(len(vectors), np.int64))
            for vectors in (anchors, candidates)
        )
        return (
            (
                (anchor_cells == candidate_cells[..., :1])
                | (candidate_cells == anchor_cells[..., :1])
            )
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        compute_collision_rate(0.98 * anchors + math.sqrt(1 - 0.98**2) * orthogonal)
        > 0.998
    )
    assert compute_collision_rate(unrelated) < 0.002


@pytest.mark.parametrize("block_rows", [8, 512])
def test_links_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    centroids = l2_normalize(rng.normal(size=(30, 32)))[[0] * 90 + list(range(30)) * 3]
    vectors = (centroids + rng.normal(0, 0.025, centroids.shape)) * rng.uniform(
        0.1, 9, (len(centroids), 1)
    )
    vectors = np.concatenate((vectors, vectors[:20], vectors[:4]))
    embeddings = spark.createDataFrame(
        [(n, vector.tolist(), n % 2) for n, vector in enumerate(vectors)], SCHEMA
    )
    expected = query_duckdb(EMBEDDING_COMPONENTS_SQL, embeddings=embeddings)
    assert (
        values(
            find_embedding_duplicates(embeddings, block_rows=block_rows),
            *RESULT_COLUMNS
        )
        == expected
    )
    assert len({num_links for _, num_links, _, _ in expected}) > 20


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(120, [1.0, 2.0], None), (121, [1.0, 2.0], None)]
    singletons = rows + [
        (122, [1.0, 2.0], 2),
        (123, [1.0, 2.0, 0.0], 1),
        (124, [1.0] * 5000, 1),
    ]
    duplicates = [
        (5, [1.0, 2.0], 1),
        (5, [1.0, 2.0], 1),
        (None, [1e-30, 2e-30], 1),
        (9, [1e38, 2e38], 1),
    ]
    extra_columns = {
        name: F.lit("extra") for name in ("n_links", "kept", "node", "links", "copies")
    }
    result = find_embedding_duplicates(
        spark.createDataFrame(singletons + duplicates, SCHEMA).withColumns(
            extra_columns
        )
    )
    expected = [(n, 0, n, True, "extra") for n, _, _ in singletons] + [
        (n, 3, 5, n == 5, "extra") for n, _, _ in duplicates
    ]
    assert values(result, *RESULT_COLUMNS, "links") == sorted(expected, key=repr)


def test_handles_empty_input(spark):
    assert find_embedding_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
