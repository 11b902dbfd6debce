"""Pack documents into fixed-length sequences using best-fit decreasing (Ding et al., ICML 2024)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from epistrata.llm.arrays import (
    from_byte_buffer,
    segment_indices,
    sizes_to_offsets,
    text_batch_slices,
)
from epistrata.llm.byte_pairs import (
    ENCODE_BATCH_BYTES,
    TOKEN_ID_DTYPE,
    Encoder,
    encoder_for,
    broadcast_vocabulary,
)
from epistrata.llm.frames import ROW, prepare_workers, row_key

_INTEGER_COLUMNS = (
    "doc_id",
    "copy",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECES_SCHEMA = pa.schema(
    {name: pa.int64() for name in _INTEGER_COLUMNS} | {"ids": pa.binary()}
)


def pack_documents(
    docs: DataFrame,
    window: int = 2048,
    end_id: int = 1,
    tokenizer_path: str | None = None,
    shard_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), append ``end_id`` to each, and pack them into sequences of ``window`` tokens.

    Only documents longer than the window are split, into full windows plus a remainder. Pieces are assigned longest
    first to the best-fitting open sequence. Documents are hash-partitioned into shards of about ``shard_bytes`` of
    text, which are packed in parallel; each shard has thousands of pieces, enough to keep padding negligible.

    Returns one row per piece: doc_id, copy, start (token offset in the document), length, doc_tokens, sequence_id,
    offset (in the sequence, contiguous from 0) and ids (little-endian unsigned 32-bit integers). Other columns of
    ``docs`` are ignored. The result does not depend on how ``docs`` is partitioned.

    A null or empty text becomes the single token ``end_id``. IDs may be null or duplicated. Rows with the same ID and
    text are all packed, and ``copy`` numbers them from 0. Ties in length are broken by copy, then ID. Empty input
    returns an empty result.
    """
    prepare_workers(docs.sparkSession)
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    total_bytes = docs.agg(
        F.count("*") + F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    ).first()[0]
    n_shards = max(math.ceil(total_bytes / shard_bytes), 1)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _ShardPacker(
            encoder_for(vocabulary.value), window, end_id, pool_bytes=4 * shard_bytes
        ).pack(batches)

    keyed_docs = docs.select(row_key(), "text").withColumn(
        "shard", F.pmod(F.xxhash64(ROW), F.lit(n_shards)).cast("int")
    )
    return (
        keyed_docs.repartitionById(n_shards, "shard")
        .sortWithinPartitions(ROW)
        .mapInArrow(pack_shard, from_arrow_schema(_PIECES_SCHEMA))
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into rows of sequence_id, doc_ids, lengths and padded ids."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(
        token_ids,
        window * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", "parts.doc_id", "parts.length", padded_ids
    ).toDF("sequence_id", "doc_ids", "lengths", "ids")


class CapacitySegmentTree:
    """A range-maximum segment tree that indexes open sequences by remaining capacity."""

    def __init__(self, window: int):
        self._width = 1 << window.bit_length()
        self._greatest = [0] * (2 * self._width)
        self._sequences: dict[int, list[int]] = {}

    def add(self, sequence_id: int, capacity: int) -> None:
        self._sequences.setdefault(capacity, []).append(sequence_id)
        self._set(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fitting sequence for ``length`` tokens and return its ID and capacity, or None if none fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._width:
            node = 2 * node + (self._greatest[2 * node] < length)
        capacity = node - self._width
        if len(self._sequences[capacity]) == 1:
            self._set(capacity, 0)
        return self._sequences[capacity].pop(), capacity

    def _set(self, capacity: int, value: int) -> None:
        node = self._width + capacity
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            value = max(value, self._greatest[node ^ 1])
            node = node // 2


def pack_best_fit(lengths: list[int], window: int) -> np.ndarray:
    """Apply best-fit bin packing in input order and return each piece's sequence ID and offset."""
    capacity_tree = CapacitySegmentTree(window)
    assignments = []
    n_sequences = 0
    for length in lengths:
        sequence_id, capacity = capacity_tree.take_tightest(length) or (
            n_sequences,
            window,
        )
        n_sequences += sequence_id == n_sequences
        assignments.append((sequence_id, window - capacity))
        if capacity > length:
            capacity_tree.add(sequence_id, capacity - length)
    return np.array(assignments, np.int64).reshape(-1, 2)


@dataclass
class _ShardPacker:
    """Packs one shard of pre-sorted rows, flushing buffered pieces whenever they reach ``pool_bytes``."""

    encoder: Encoder
    window: int
    end_id: int
    pool_bytes: int
    sequences: int = 0
    last_row: dict | None = None
    last_copy: int = 0

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, shard_id = [], 0
        for batch in batches:
            for row_slice in text_batch_slices(batch["text"], ENCODE_BATCH_BYTES):
                shard_id = batch["shard"][0].as_py()
                buffer.append(self._pieces(batch[row_slice]))
                if sum(pieces.nbytes for pieces in buffer) >= self.pool_bytes:
                    yield from self._placed(pa.concat_tables(buffer), shard_id)
                    buffer = []
        if buffer:
            yield from self._placed(pa.concat_tables(buffer), shard_id)

    def _pieces(self, docs: pa.RecordBatch) -> pa.Table:
        token_ids, offsets = self.encoder.atoms(docs["text"]).ids()
        token_ids = np.insert(token_ids, offsets[1:], self.end_id)
        doc_lengths = np.diff(offsets) + 1
        doc_indices, piece_indices = segment_indices(-(-doc_lengths // self.window))
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * self.window, self.window
        )
        pieces = from_byte_buffer(
            token_ids.view(np.uint8),
            sizes_to_offsets(piece_lengths) * TOKEN_ID_DTYPE.itemsize,
            pa.large_binary(),
        )
        return pa.table(
            {
                "doc_id": docs[ROW].field("doc_id").take(doc_indices),
                "copy": np.array(
                    [self._copy_number(key) for key in docs[ROW].to_pylist()]
                )[doc_indices],
                "start": piece_indices * self.window,
                "length": piece_lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": pieces.cast(pa.binary()),
            }
        )

    def _copy_number(self, key: dict) -> int:
        self.last_row, self.last_copy = key, (
            self.last_copy + 1 if key == self.last_row else 0
        )
        return self.last_copy

    def _placed(self, pieces: pa.Table, shard_id: int) -> list[pa.RecordBatch]:
        lengths = pieces["length"].to_numpy()
        sort_order = np.lexsort((pieces["copy"].to_numpy(), -lengths))
        sequence_ids, offsets = pack_best_fit(
            lengths[sort_order].tolist(), self.window
        )[np.argsort(sort_order)].T
        pieces = pieces.append_column(
            "sequence_id", pa.array((shard_id << 32) + self.sequences + sequence_ids)
        )
        self.sequences += int(sequence_ids.max()) + 1
        return (
            pieces.append_column("offset", pa.array(offsets))
            .select(_PIECES_SCHEMA.names)
            .to_batches()
        )
