"""Near-duplicate detection using ProbMinHash (Ertl, 2020), LSH banding and exact verification.

Each text is represented by its word shingles, weighted by frequency. Two texts match if their probability Jaccard
similarity (Moulton and Jiang, 2018) reaches a threshold; without repeated shingles that is the usual Jaccard index.

1. Compute a signature for every text, and collapse exact duplicates into one node.
2. Treat nodes that share a band and most of their signature as candidates, and group them by connected component.
3. Shuffle each candidate's text once, to its group, and verify matches with the exact similarity.

Huge groups of texts that only share boilerplate are split by prefix filtering on their rarest shingles, which loses
no matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistrata.llm import arrays
from epistrata.llm.frames import (
    ROW,
    join_annotations,
    join_skewed_aggregate,
    transform_preserving_columns,
    hint_shuffle_hash,
    prepare_workers,
    row_key,
)
from epistrata.llm.linking import (
    BLOCK_ROWS,
    NeighbourFinder,
    components,
    spanning_links,
)
from epistrata.sources.scratch import materialize, materialized

_REGISTER_DTYPE = np.dtype("<u2")
_SHINGLE_BITS = np.uint64(48)
_SIGNATURE_BATCH_BYTES = 2**19
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate for a pair exactly at the threshold is about 1 in 10,000: it may share
    no band, or its signature agreement may be more than ``deviations`` standard deviations below the expected value.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    deviations: float = 4.0

    @property
    def registers(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        expected = self.registers * self.threshold
        return math.floor(
            expected - self.deviations * math.sqrt(expected * (1 - self.threshold))
        )


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles and their counts for a batch of texts, sorted by text and then by hash."""

    hashes: np.ndarray
    weights: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Shingles":
        word_hashes, word_counts = arrays.hash_text_words(texts)
        text_indices, positions = arrays.segment_indices(word_counts)
        is_complete = positions >= np.repeat(
            np.minimum(word_counts, shingle_words) - 1, word_counts
        )
        ngram_hashes = arrays.hash_ngrams(word_hashes, positions, shingle_words) >> (
            np.uint64(64) - _SHINGLE_BITS
        )
        keys, weights = np.unique(
            (text_indices.astype(np.uint64) << _SHINGLE_BITS | ngram_hashes)[
                is_complete
            ],
            return_counts=True,
        )
        text_indices = (keys >> _SHINGLE_BITS).astype(np.int64)
        hashes = keys & ((np.uint64(1) << _SHINGLE_BITS) - np.uint64(1))
        return cls(
            hashes,
            weights.astype(float),
            text_indices,
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        )

    def masses(self) -> np.ndarray:
        """Return each shingle's weight as a fraction of its text's total weight."""
        return self.weights / np.bincount(self.owners, self.weights)[self.owners]

    def similarity(self, x_index: int, y_index: int) -> float:
        """Return the probability Jaccard similarity of the texts at two indices.

        This is the sum, over shared shingles i, of 1 / (the sum over all shingles j of max(x_j / x_i, y_j / y_i)).
        """
        x_slice, y_slice = (
            slice(self.offsets[index], self.offsets[index + 1])
            for index in (x_index, y_index)
        )
        _, x_shared, y_shared = np.intersect1d(
            self.hashes[x_slice], self.hashes[y_slice], True, return_indices=True
        )
        x = self.weights[x_slice][x_shared]
        y = self.weights[y_slice][y_shared]
        order = np.argsort(y / x)
        x, y = x[order], y[order]
        x_sums = self.weights[x_slice].sum() - x.sum() + np.cumsum(x)
        y_sums = self.weights[y_slice].sum() - np.cumsum(y)
        return float(np.sum(1 / (x_sums / x + y_sums / y)))


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Annotate ``docs`` (doc_id, text) with their near-duplicate clusters, the connected components of all matches.

    Adds or replaces the columns class_id (the cluster's smallest doc_id), class_size (its row count) and kept (true
    for the representative document, which supplies the cluster's id). No task compares more than about twice
    ``block_rows`` texts, and the full list of pairs is never materialized.

    Words are compared without normalisation. A text shorter than a shingle counts as one shingle, and long texts are
    not truncated. Null, empty and blank texts form one cluster. Null ids sort last, and ties are broken by a hash of
    the text. Rows with the same id and text get the same result. Empty input gives an empty result.
    """
    return join_annotations(docs, _classes(docs, similarity, block_rows))


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``cluster_near_duplicates`` cluster, leaving its columns unchanged."""

    def deduplicate(texts: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(ROW).orderBy(ROW))
        representatives = hint_shuffle_hash(
            _classes(texts, similarity, BLOCK_ROWS).filter("kept")
        )
        return (
            texts.select("*", row_key())
            .join(representatives, ROW)
            .withColumn("repeat", row_number)
            .filter("repeat = 1")
        )

    return transform_preserving_columns(docs, ["doc_id", "text"], deduplicate)


def compute_minhash_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute each text's ProbMinHash signature. A register holds the low hash bits of the first shingle to arrive.

    Each shingle arrives at random registers following a Poisson process with its weight as the rate and its hash as
    the seed. A shingle is dropped once its time passes every register's earliest arrival, so most shingles of a long
    text need only one draw. The probability that two texts agree on a register equals their similarity.
    """
    min_times = np.full((len(shingles.offsets) - 1) * num_registers, np.inf)
    signatures = np.zeros(len(min_times), _REGISTER_DTYPE)
    hashes = shingles.hashes
    weights = shingles.weights
    text_indices = shingles.owners
    last_times, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        draw_indices = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 3, dtype=np.uint64
        )
        random_bits = arrays.mix64(draw_indices[:, None] * arrays.GOLDEN_GAMMA + hashes)
        uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40
        times = last_times - np.cumsum(np.log(uniform), axis=0) / weights
        slots = text_indices * num_registers + (
            (random_bits.view(np.int64) & (2**24 - 1)) * num_registers >> 24
        )
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        first_arrivals = np.flatnonzero(times == min_times[slots])
        signatures[slots.ravel()[first_arrivals]] = hashes[first_arrivals % len(hashes)]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_registers).max(axis=1)[text_indices]
        )
        hashes = hashes[active]
        weights = weights[active]
        text_indices = text_indices[active]
        last_times = times[-1][active]
        num_draws += len(draw_indices)
    return signatures.reshape(-1, num_registers)


@materialized
def _classes(docs: DataFrame, similarity: MinHashConfig, block_rows: int) -> DataFrame:
    prepare_workers(docs.sparkSession)
    fingerprints = materialize(_fingerprint_documents(docs, similarity), "signatures")
    sort_key = F.struct(F.isnull(f"{ROW}.doc_id").alias("unnamed"), ROW)
    nodes = fingerprints.groupBy("digest", "signature").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("rows")
    )
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-texts"
    )

    buckets = _build_lsh_buckets(nodes, similarity).join(
        nodes.select("node", F.col("signature").alias("payload")), "node"
    )
    candidate_components = components(
        spanning_links(
            buckets,
            partial(_build_signature_matcher, similarity),
            block_rows,
            _all_candidates,
        )
    )
    candidates = materialize(
        _star_edges_to_groups(candidate_components)
        .join(nodes, "node")
        .select("group", "node", f"first.{ROW}"),
        "candidates",
    )
    texts = docs.select(row_key(), F.col("text").alias("payload")).join(
        hint_shuffle_hash(candidates), ROW
    )
    texts = texts.dropDuplicates([ROW]).drop(ROW)
    verify = partial(
        spanning_links,
        matcher=partial(_build_jaccard_matcher, similarity),
        block_rows=block_rows,
    )
    verified_components = components(
        verify(
            texts,
            untangle=lambda members: verify(
                _regroup_by_prefix_filter(members, similarity)
            ),
        )
    )

    nodes = nodes.join(verified_components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    clusters = nodes.groupBy("root").agg(
        F.min("first")[ROW].alias("head"), F.sum("rows").alias("class_size")
    )
    assignments = fingerprints.distinct().join(
        join_skewed_aggregate(nodes, clusters, "root"), ["digest", "signature"]
    )
    is_representative = F.col(ROW) == F.col("head")
    return assignments.select(
        ROW,
        F.col("head.doc_id").alias("class_id"),
        "class_size",
        is_representative.alias("kept"),
    )


def _fingerprint_documents(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    @F.arrow_udf("binary")
    def signature_udf(texts: pa.Array) -> pa.Array:
        shingle_batches = (
            Shingles.of(texts[batch_slice], similarity.shingle_words)
            for batch_slice in arrays.text_batch_slices(texts, _SIGNATURE_BATCH_BYTES)
        )
        signatures = (
            signature
            for shingles in shingle_batches
            for signature in compute_minhash_signatures(shingles, similarity.registers)
        )
        return pa.array([signature.tobytes() for signature in signatures], pa.binary())

    digest = F.xxhash64(F.when(F.col("text").rlike(r"\S"), F.col("text")))
    return docs.select(
        row_key(), digest.alias("digest"), signature_udf("text").alias("signature")
    )


def _build_lsh_buckets(nodes: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Bucket nodes that share a band. A bucket's id is a hash of its members, which deduplicates it across bands."""
    band_bytes = similarity.band_rows * _REGISTER_DTYPE.itemsize
    band_keys = [
        F.xxhash64(F.lit(n), F.substring("signature", n * band_bytes + 1, band_bytes))
        for n in range(similarity.bands)
    ]
    bands = nodes.select("node", F.explode(F.array(*band_keys)).alias("band"))
    buckets = bands.groupBy("band").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("group")
    )
    return (
        join_skewed_aggregate(bands, buckets.filter("members > 1"), "band")
        .select("group", "node")
        .distinct()
    )


def _star_edges_to_groups(star_edges: DataFrame) -> DataFrame:
    return star_edges.union(star_edges.select("root", "root").distinct()).toDF(
        "node", "group"
    )


def _all_candidates(bucket: DataFrame) -> DataFrame:
    return bucket.select("node", "leader")


def _regroup_by_prefix_filter(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Split texts into smaller groups by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006), losing no matches.

    If two texts match, their shared shingles make up at least ``threshold`` of each text's weight. With shingles
    sorted rarest first, at most ``1 - threshold`` of either text's weight can therefore precede the first shared one.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in arrays.text_batch_slices(
                batch["payload"], _SIGNATURE_BATCH_BYTES
            ):
                batch_shingles = Shingles.of(
                    batch["payload"][batch_slice], similarity.shingle_words
                )
                columns = [
                    batch["node"][batch_slice].take(batch_shingles.owners),
                    batch_shingles.hashes.view(np.int64),
                    batch_shingles.masses(),
                ]
                yield pa.record_batch(columns, ["node", "shingle", "mass"])

    shingles = texts.select("node", "payload").mapInArrow(
        explode_shingles, "node bigint, shingle bigint, mass double"
    )
    shingles = materialize(shingles, "shingles")
    preceding_mass = F.sum("mass").over(
        Window.partitionBy("node").orderBy("count", "shingle")
    ) - F.col("mass")
    ranked = join_skewed_aggregate(
        shingles, shingles.groupBy("shingle").count(), "shingle"
    ).withColumn("passed", preceding_mass)
    prefixes = ranked.filter(
        (F.col("count") > 1) & (F.col("passed") <= 1 - similarity.threshold + 1e-9)
    )
    prefixes = materialize(prefixes.select("node", "shingle"), "rarest-shingles")
    links = join_skewed_aggregate(
        prefixes,
        prefixes.groupBy("shingle").agg(F.min("node").alias("root")),
        "shingle",
    )
    return texts.select("node", "payload").join(
        _star_edges_to_groups(components(links)), "node"
    )


def _build_signature_matcher(
    similarity: MinHashConfig, payloads: pa.Array
) -> NeighbourFinder:
    signatures = (
        arrays.to_byte_buffer(payloads)[0]
        .view(_REGISTER_DTYPE)
        .reshape(len(payloads), -1)
    )
    min_agreement = similarity.least_agreement
    return lambda index, candidates: candidates[
        (signatures[candidates] == signatures[index]).sum(axis=1) >= min_agreement
    ]


def _build_jaccard_matcher(
    similarity: MinHashConfig, texts: pa.Array
) -> NeighbourFinder:
    shingles = Shingles.of(texts, similarity.shingle_words)
    can_match = _jaccard_upper_bounds(shingles) >= similarity.threshold - 1e-3

    def find_neighbours(index: int, candidates: np.ndarray) -> np.ndarray:
        candidates = candidates[can_match[index, candidates]]
        return candidates[
            [
                shingles.similarity(index, candidate) >= similarity.threshold - 1e-12
                for candidate in candidates
            ]
        ]

    return find_neighbours


def _jaccard_upper_bounds(shingles: Shingles) -> np.ndarray:
    """Return an upper bound on the similarity of every pair of texts in a tile.

    If shared shingles make up fractions a and b of two texts' weights, the similarity is at most 1 / (1/a + 1/b - 1).
    Matrix products give these fractions for all pairs. The bound is exact for texts without repeated shingles.
    """
    num_texts = len(shingles.offsets) - 1
    _, shingle_ids, doc_freqs = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    rows = shingles.owners[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    masses = shingles.masses()[is_shared]
    shared_mass = np.zeros((num_texts, num_texts), np.float32)
    num_columns = np.count_nonzero(doc_freqs > 1)
    chunk_size = _MATRIX_CELLS // num_texts
    for start in range(0, num_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        matrix = np.zeros((num_texts, min(chunk_size, num_columns - start)), np.float32)
        matrix[rows[in_chunk], columns[in_chunk] - start] = masses[in_chunk]
        shared_mass += matrix @ np.sign(matrix).T
    mass_product = shared_mass * shared_mass.T
    return mass_product / np.maximum(shared_mass + shared_mass.T - mass_product, 1e-9)
