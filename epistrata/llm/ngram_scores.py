"""Score documents with stupid backoff (Brants et al., 2007) by joining their n-grams to count tables.

Documents are grouped into chunks, and each chunk is exploded into n-grams. For each n-gram order, the chunks' distinct
n-grams and counts are hash-partitioned. Each partition aggregates its part of the count table and joins it to each
chunk's n-grams. The totals are shuffled back to their chunks, where word scores are summed per document.

N-grams are pre-aggregated within each chunk, so frequent words do not create hot keys. Rows sent from one chunk to one
partition are packed into a pair of binary columns, since individual rows would take several times the corpus size.

If every chunk of a large corpus wrote to every partition, those blocks would shrink to single rows, and the partition
with the most frequent word would receive a block from every chunk. Tree aggregation avoids this: groups of chunks sum
their counts over wide hash ranges, each later level merges groups over narrower ranges, and totals propagate back down.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from epistrata.llm import arrays
from epistrata.llm.frames import prepare_workers
from epistrata.sources.scratch import materialize, materialized

# Packed rows can be megabytes each, so have Parquet check the row group size after every row.
_WIDE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
}
_CHUNKS_SCHEMA = "doc_ids array<bigint>, sizes array<bigint>, counted array<boolean>, vocabulary binary, words binary"
_BLOCKS_SCHEMA = "partition int, sender bigint, grams binary, counts binary"
_TOTALS_SCHEMA = "partition int, sender bigint, totals binary"


def compute_backoff_scores(
    docs: DataFrame,
    order: int = 3,
    penalty: float = 0.4,
    counted: Column | None = None,
    chunk_bytes: int = 4 * 2**20,
    partition_words: int = 2**20,
    fan_out: int = 1024,
) -> DataFrame:
    """Score each text in ``docs`` (doc_id, text) against the n-gram counts of all other documents.

    Only rows where ``counted`` is true (all by default) contribute counts; pass a condition to score a corpus against
    a trusted subset. A document's own n-grams are excluded from its score, since it would otherwise never back off.

    A word's score is count(n-gram) / count(context) for the longest n-gram of up to ``order`` words that ends with it
    and occurs in another document, multiplied by ``penalty`` for each context word dropped. An unseen word backs off
    once more, to a count of 1. Words are not normalized and are compared by 64-bit hash.

    Each task exchanges counts with at most about ``fan_out`` others. Neither this nor the size settings affect results.

    Returns one row per input row: doc_id, n_words, n_backoffs, log10_score (summed over words) and perplexity. Other
    columns are ignored. Null and empty texts score 0 and have null perplexity; long texts are not truncated. IDs may be
    null or duplicated, and duplicate rows are treated as separate documents. Empty input returns an empty result.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    prepare_workers(docs.sparkSession)
    counted = F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))
    texts = docs.select(
        F.col("doc_id").cast("bigint"), "text", counted.alias("counted")
    )
    scores = _scores(texts, order, penalty, chunk_bytes, partition_words, fan_out)
    return scores.withColumn(
        "perplexity", F.pow(F.lit(10), -F.try_divide("log10_score", "n_words"))
    )


@dataclass(frozen=True)
class _Words:
    """Per-word arrays for a chunk: hash, document index, position in the document, and whether it is counted."""

    hashes: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    counted: np.ndarray

    @classmethod
    def of(cls, chunks: pa.RecordBatch | pa.Table, row: int) -> "_Words":
        vocabulary = _decompress_blocks(chunks["vocabulary"][row : row + 1], np.uint64)[
            0
        ]
        doc_indices, positions = arrays.segment_indices(
            chunks["sizes"][row].values.to_numpy()
        )
        counted = chunks["counted"][row].values.to_numpy(zero_copy_only=False)[
            doc_indices
        ]
        return cls(
            vocabulary[_decompress_blocks(chunks["words"][row : row + 1], np.int32)[0]],
            doc_indices,
            positions,
            counted,
        )

    def grams(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each n-gram's last word and the n-gram hashes."""
        ends = np.flatnonzero(self.places >= ngram_size - 1)
        return ends, arrays.hash_ngrams(self.hashes, self.places, ngram_size)[ends]

    def counts_elsewhere(self, ngram_size: int, totals: np.ndarray) -> np.ndarray:
        """Count occurrences in other documents of the n-gram ending at each word. ``totals`` must be in hash order."""
        ends, ngrams = self.grams(ngram_size)
        ngram_ids = np.unique(ngrams, return_inverse=True)[1]
        # Sorting by n-gram, then position, makes each document's occurrences contiguous.
        ngram_ids, ends = np.divmod(
            np.sort(ngram_ids * len(self.hashes) + ends), max(len(self.hashes), 1)
        )
        run_starts = np.flatnonzero(
            np.diff(ngram_ids, prepend=-1) | np.diff(self.owners[ends], prepend=-1)
        )
        in_doc_counts = np.diff(run_starts, append=len(ends))
        counts = np.zeros(len(self.hashes))
        counts[ends] = (
            totals[ngram_ids]
            - np.repeat(in_doc_counts, in_doc_counts) * self.counted[ends]
        )
        return counts


@dataclass(frozen=True)
class _Level:
    """An aggregation tree level, with one partition per hash range (``ranges``) and sender group (``teams``)."""

    ranges: int
    teams: int
    ways: int
    count_type: type

    @classmethod
    def first(cls, partitions: int, fan_out: int) -> "_Level":
        depth = max(math.ceil(math.log(partitions, fan_out)), 1)
        branching_factor = math.ceil(partitions ** (1 / depth))
        return cls(
            branching_factor,
            branching_factor ** (depth - 1),
            branching_factor,
            np.int32,
        )

    @property
    def partitions(self) -> int:
        return self.ranges * self.teams

    def above(self) -> "_Level":
        return _Level(
            self.ranges * self.ways, self.teams // self.ways, self.ways, np.int64
        )

    def blocks(
        self, sender: int, ngrams: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Split a sender's sorted distinct n-grams and their counts into one block per target partition."""
        group_id = int(arrays.mix64(np.array([sender], np.uint64))[0]) % self.teams
        range_ids = (
            (ngrams >> np.uint64(32)) * np.uint64(self.ranges) >> np.uint64(32)
        ).astype(np.int32)
        offsets = np.flatnonzero(np.diff(range_ids, prepend=-1, append=self.ranges))
        keys = {
            "partition": range_ids[offsets[:-1]] * self.teams + group_id,
            "sender": np.full(len(offsets) - 1, sender),
        }
        compressed = {
            "grams": _compress_blocks(ngrams, offsets),
            "counts": _compress_blocks(counts.astype(self.count_type), offsets),
        }
        return pa.record_batch(keys | compressed)


@dataclass(frozen=True)
class _Partition:
    """A partition's input blocks, their sorted distinct n-grams (``grams``), and each entry's index into ``grams``."""

    blocks: pa.Table
    edges: np.ndarray
    grams: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, blocks: pa.Table) -> "_Partition":
        ngrams, offsets = _decompress_blocks(blocks["grams"], np.uint64)
        return cls(blocks, offsets, *np.unique(ngrams, return_inverse=True))

    def count_table(self, level: _Level) -> np.ndarray:
        return np.bincount(
            self.rows, _decompress_blocks(self.blocks["counts"], level.count_type)[0]
        ).astype(np.int64)

    def joined_to(self, count_table: np.ndarray) -> pa.Table:
        totals = _compress_blocks(count_table[self.rows], self.edges)
        return self.blocks.select(["partition", "sender"]).append_column(
            "totals", totals
        )


@materialized
def _scores(
    texts: DataFrame,
    order: int,
    penalty: float,
    chunk_bytes: int,
    partition_words: int,
    fan_out: int,
) -> DataFrame:
    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _encode_chunk(batch[row_slice])
            for batch in batches
            for row_slice in arrays.text_batch_slices(batch["text"], chunk_bytes)
        )

    chunks = texts.mapInArrow(encode_chunks, _CHUNKS_SCHEMA).withColumn(
        "chunk", F.monotonically_increasing_id()
    )
    chunks = materialize(chunks, "chunks", **_WIDE_ROW_WRITE_OPTIONS)
    doc_lengths = chunks.select(F.inline(F.arrays_zip("sizes", "counted")))
    total_words, counted_words = doc_lengths.agg(
        F.sum("sizes"), F.sum(F.when(F.col("counted"), F.col("sizes")))
    ).first()
    partitions = math.ceil((total_words or 1) / partition_words)
    level = _Level.first(partitions, fan_out)
    counts_by_order = [
        materialize(
            _join_corpus_counts(chunks, n + 1, level),
            "counts",
            **_WIDE_ROW_WRITE_OPTIONS
        )
        for n in range(order)
    ]

    def score_group(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        return _score_chunk(
            chunk, totals.sort_by("partition"), order, penalty, counted_words or 0
        )

    cogroup_inputs = (chunks, reduce(DataFrame.union, counts_by_order))
    grouped_chunks, grouped_counts = (
        df.repartition(partitions, "chunk").groupBy("chunk") for df in cogroup_inputs
    )
    cogrouped = grouped_chunks.cogroup(grouped_counts)
    return cogrouped.applyInArrow(
        score_group,
        "doc_id bigint, n_words bigint, n_backoffs bigint, log10_score double",
    )


def _encode_chunk(docs: pa.RecordBatch) -> pa.RecordBatch:
    hashes, doc_lengths = arrays.hash_text_words(docs["text"])
    encoded = pa.array(hashes).dictionary_encode()
    list_columns = {
        "doc_ids": docs["doc_id"],
        "sizes": pa.array(doc_lengths),
        "counted": docs["counted"],
    }
    binary_columns = {"vocabulary": encoded.dictionary, "words": encoded.indices}
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(docs)], values)
            for name, values in list_columns.items()
        }
        | {
            name: _compress_blocks(values.to_numpy(), [0, len(values)])
            for name, values in binary_columns.items()
        }
    )


def _join_corpus_counts(chunks: DataFrame, ngram_size: int, level: _Level) -> DataFrame:
    """Return corpus-wide ``totals`` for each chunk's n-grams in hash order, with one row per chunk and partition."""

    def count_chunk_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chunk_id in enumerate(batch["chunk"].to_pylist()):
                words = _Words.of(batch, row)
                ends, ngrams = words.grams(ngram_size)
                distinct_ngrams, counts = np.unique(ngrams, return_counts=True)
                np.subtract.at(
                    counts,
                    np.searchsorted(
                        distinct_ngrams, np.sort(ngrams[~words.counted[ends]])
                    ),
                    1,
                )
                yield level.blocks(chunk_id, distinct_ngrams, counts)

    joined = _aggregate_block_counts(
        chunks.drop("doc_ids").mapInArrow(count_chunk_ngrams, _BLOCKS_SCHEMA), level
    )
    return joined.withColumnRenamed("sender", "chunk").withColumn(
        "size", F.lit(ngram_size)
    )


def _aggregate_block_counts(blocks: DataFrame, level: _Level) -> DataFrame:
    """Join each block to the corpus-wide counts, recursing up the aggregation tree while counts are still partial."""

    def group_by_partition(df: DataFrame) -> GroupedData:
        return df.repartitionById(level.partitions, "partition").groupBy("partition")

    def aggregate_and_join(partition_blocks: pa.Table) -> pa.Table:
        partition = _Partition.of(partition_blocks)
        return partition.joined_to(partition.count_table(level))

    def aggregate_partial_counts(partition_blocks: pa.Table) -> pa.Table:
        partition = _Partition.of(partition_blocks)
        partition_id = partition_blocks["partition"][0].as_py()
        return pa.table(
            level.above().blocks(
                partition_id, partition.grams, partition.count_table(level)
            )
        )

    def join_totals(partition_blocks: pa.Table, parent_totals: pa.Table) -> pa.Table:
        return _Partition.of(partition_blocks).joined_to(
            _decompress_blocks(parent_totals.sort_by("partition")["totals"])[0]
        )

    if level.teams == 1:
        return group_by_partition(blocks).applyInArrow(
            aggregate_and_join, _TOTALS_SCHEMA
        )
    blocks = materialize(blocks, "blocks", **_WIDE_ROW_WRITE_OPTIONS)
    totals = _aggregate_block_counts(
        group_by_partition(blocks).applyInArrow(
            aggregate_partial_counts, _BLOCKS_SCHEMA
        ),
        level.above(),
    )
    inputs_by_key = {
        "partition": blocks,
        "sender": materialize(totals, "totals", **_WIDE_ROW_WRITE_OPTIONS),
    }
    grouped_blocks, grouped_totals = (
        df.withColumn("asker", F.col(join_key).cast("bigint"))
        .repartition(level.partitions, "asker")
        .groupBy("asker")
        for join_key, df in inputs_by_key.items()
    )
    return grouped_blocks.cogroup(grouped_totals).applyInArrow(
        join_totals, _TOTALS_SCHEMA
    )


def _score_chunk(
    chunk: pa.Table, totals: pa.Table, order: int, penalty: float, corpus_words: int
) -> pa.Table:
    words = _Words.of(chunk, 0)
    doc_lengths = chunk["sizes"][0].values.to_numpy()
    context_counts = np.maximum(
        corpus_words - doc_lengths[words.owners] * words.counted, 1
    ).astype(float)
    ratios, backoffs = 1 / context_counts, np.zeros(len(context_counts))
    for ngram_size in range(1, order + 1):
        counts = words.counts_elsewhere(
            ngram_size,
            _decompress_blocks(
                totals["totals"].filter(pc.equal(totals["size"], ngram_size))
            )[0],
        )
        seen = counts > 0
        np.divide(counts, np.maximum(context_counts, counts), out=ratios, where=seen)
        backoffs = np.where(seen, 0, backoffs + (words.places >= ngram_size - 1))
        context_counts = np.roll(counts, 1)
    backoffs, log_scores = (
        np.bincount(words.owners, values, len(doc_lengths))
        for values in (backoffs, np.log10(ratios))
    )
    return pa.table(
        {
            "doc_id": chunk["doc_ids"][0].values,
            "n_words": doc_lengths,
            "n_backoffs": backoffs.astype(np.int64),
            "log10_score": log_scores + backoffs * math.log10(penalty),
        }
    )


def _compress_blocks(values: np.ndarray, offsets: Sequence[int]) -> pa.Array:
    """Byte-shuffle and compress integer blocks, so the high bytes of small or sorted values compress well."""
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array(
        [
            compressor.compress(byte_planes[:, start:end].tobytes())
            for start, end in pairwise(offsets)
        ],
        pa.binary(),
    )


def _decompress_blocks(
    blocks: pa.Array | pa.ChunkedArray, dtype: type = np.int64
) -> tuple[np.ndarray, np.ndarray]:
    itemsize = np.dtype(dtype).itemsize
    decompressor = zstandard.ZstdDecompressor()
    buffers = [
        np.frombuffer(decompressor.decompress(block), np.uint8)
        for block in blocks.to_pylist()
    ]
    byte_planes = np.hstack(
        [
            np.zeros((itemsize, 0), np.uint8),
            *(buffer.reshape(itemsize, -1) for buffer in buffers),
        ]
    )
    return np.column_stack(byte_planes).view(dtype).ravel(), arrays.sizes_to_offsets(
        [len(buffer) // itemsize for buffer in buffers]
    )
