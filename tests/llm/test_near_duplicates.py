import random
from collections import Counter

import pyarrow as pa
import pytest

from epistrata.llm.linking import components
from epistrata.llm.near_duplicates import (
    Shingles,
    drop_near_duplicates,
    cluster_near_duplicates,
    compute_minhash_signatures,
)
from tests.llm.corpus import (
    conflicting_columns,
    create_documents_df,
    connected_component_ids,
    edge_case_rows,
    generate_text,
    split,
    values,
)


def shingles(text):
    words = split(text)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def probability_jaccard(x, y):
    weights = Counter((x[shingle], y[shingle]) for shingle in x | y)
    shared = {pair: count for pair, count in weights.items() if all(pair)}
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weights.items())
        for (a, b), n in shared.items()
    )


def perturb_text(text, seed, num_changes):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"changed{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("changes", "repeats"), [(0, 0), (3, 0), (12, 0), (0, 6), (5, 3)]
)
def test_minhash_collision_rate_approximates_probability_jaccard(changes, repeats):
    text = generate_text(1, 120)
    pair = [text, perturb_text(text, 2, changes) + f" {text[:150]}" * repeats]
    expected = probability_jaccard(*map(shingles, pair))
    hashed_shingles = Shingles.of(pa.array(pair), 5)
    original_signature, perturbed_signature = compute_minhash_signatures(
        hashed_shingles, 4000
    )
    assert (
        hashed_shingles.similarity(0, 1)
        == pytest.approx(expected)
        == hashed_shingles.similarity(1, 0)
    )
    assert (original_signature == perturbed_signature).mean() == pytest.approx(
        expected, abs=0.03
    )
    assert (
        compute_minhash_signatures(Shingles.of(pa.array([None, "x", text]), 5), 4000)[2]
        == original_signature
    ).all()


@pytest.mark.parametrize("block_rows", [2, 12, 512])
def test_clusters_match_brute_force(spark, block_rows):
    """Small block sizes force oversized groups to be tiled, and the smallest forces them to be split."""
    base = generate_text(1, 150)
    passage = generate_text(2, 100)
    chain = [generate_text(3, 150)]
    for step in range(12):
        chain.append(perturb_text(chain[-1], step, 2))
    # Variants connected only through their original, a chain of incremental edits, and texts that only share a passage.
    texts = [
        *(perturb_text(base, seed, 3) for seed in range(30)),
        base,
        base.replace(" ", "\n"),
        *chain,
        chain[3],
    ]
    texts += [f"{passage} {generate_text(seed, 16)}" for seed in range(50, 70)] + [
        generate_text(seed, 80) for seed in range(70, 80)
    ]
    # One pair exactly at the similarity threshold and one just below it.
    texts += [
        generate_text(90, 84),
        generate_text(90, 104),
        generate_text(91, 83),
        generate_text(91, 104),
    ]
    random.Random(0).shuffle(texts)
    shingle_counts = list(map(shingles, texts))
    cluster_ids = connected_component_ids(
        len(texts),
        lambda i, j: probability_jaccard(shingle_counts[i], shingle_counts[j])
        >= 0.8 - 1e-12,
    )

    clusters = cluster_near_duplicates(
        create_documents_df(spark, texts), block_rows=block_rows
    )
    expected = [
        (doc_id, cluster_id, cluster_ids.count(cluster_id), doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]
    assert values(clusters, "doc_id", "class_id", "class_size", "kept") == sorted(
        expected, key=repr
    )


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = create_documents_df(
        spark, edge_case_rows(), **conflicting_columns("kept", "class_id", "repeat")
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (*edge_case_rows()[index], "extra", "extra")
        for index in (0, 3, 4, 5, 8, 9, 10, 11)
    ]
    assert values(deduplicated, "doc_id", "text", "source", "kept", "_row") == sorted(
        expected, key=repr
    )


def test_handles_empty_input(spark):
    assert (
        cluster_near_duplicates(
            create_documents_df(spark, [], **conflicting_columns("kept"))
        ).collect()
        == []
    )


def test_connected_components_of_long_shuffled_path(spark):
    path = random.Random(0).sample(range(-50, 50), 100)
    edges = spark.createDataFrame(
        [*zip(path, path[1:]), (70, 71), (72, 72)], "node bigint, root bigint"
    )
    assert dict(components(edges).collect()) == dict.fromkeys(range(-49, 50), -50) | {
        71: 70
    }
