"""Byte-level BPE tokenization that encodes each distinct segment (a run of pre-tokens) only once."""

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from epistrata.llm import arrays
from epistrata.llm.arrays import from_byte_buffer, to_byte_buffer, sizes_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ENCODE_BATCH_BYTES = 2**20
TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 24 * 2**20
_TOKENIZE_BATCH_SIZE = 2**17

_ENDS_WORD = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MAY_BE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


@dataclass(frozen=True)
class TextSegments:
    """Texts split into dictionary-encoded segments at pre-token boundaries.

    A text's token ids are the concatenation of its segments' token ids.
    """

    kinds: np.ndarray
    offsets: np.ndarray
    kind_texts: pa.Array
    kind_ids: pa.Array

    def chars(self) -> np.ndarray:
        return pc.utf8_length(self.kind_texts).to_numpy()[self.kinds]

    def tokens(self) -> np.ndarray:
        return (pc.binary_length(self.kind_ids).to_numpy() // TOKEN_ID_DTYPE.itemsize)[
            self.kinds
        ]

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        data, offsets = to_byte_buffer(self.kind_ids.take(self.kinds))
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[self.offsets] // TOKEN_ID_DTYPE.itemsize,
        )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, using a bounded segment cache."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_supported = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if not is_supported or self._tokenizer.normalizer is not None:
            raise ValueError(
                "The tokenizer must be byte-level BPE without a normaliser or an added leading space."
            )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = _TokenCache()
        # Vocabulary tokens represent each byte as one character; added tokens are plain text.
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)

    def atoms(self, texts: pa.Array) -> TextSegments:
        data, offsets = to_byte_buffer(texts)
        split_points = _find_safe_split_points(data, offsets)
        segments = from_byte_buffer(
            data, split_points, pa.large_string()
        ).dictionary_encode()
        token_ids = self._cache.ids_of(segments.dictionary, self._encode)
        return TextSegments(
            segments.indices.to_numpy(),
            np.searchsorted(split_points, offsets),
            segments.dictionary,
            token_ids,
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each segment.

        The tokenizer is faster on continuous text, so segments are concatenated wherever it would split them again.
        """
        segments = texts.to_numpy(zero_copy_only=False).tolist()
        runs = [[]]
        for previous, segment in zip([" ", *segments], segments):
            if segment[0] not in " \n" or previous[-1].isspace():
                runs.append([])
            runs[-1].append(segment)
        (encoding,) = self._tokenizer.encode_batch_fast(
            [list(map("".join, runs))], True, add_special_tokens=False
        )
        token_ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        offsets = (
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[token_ids]), to_byte_buffer(texts)[1]
            )
            * TOKEN_ID_DTYPE.itemsize
        )
        return from_byte_buffer(token_ids.view(np.uint8), offsets, pa.large_binary())


class _TokenCache:
    """Hash-indexed cache of segments and their token ids, stored in flat arrays.

    Frequent segments tend to appear early, so a full cache does not evict entries.
    """

    def __init__(self):
        self._atoms = pa.array([""])
        self._ids = pa.array([b""])
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def ids_of(
        self, segments: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        data, offsets = to_byte_buffer(segments)
        hashes = arrays.hash_byte_ranges(data, offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        is_hit = np.asarray(
            pc.equal(self._atoms.take(self._places[slots]), segments.take(order))
        )
        misses = segments.take(order[~is_hit]).cast(pa.string())
        encoded = [
            encode(misses[batch_slice]).cast(pa.binary())
            for batch_slice in arrays.text_batch_slices(misses, _TOKENIZE_BATCH_SIZE)
        ]
        token_ids = pa.concat_arrays(
            [self._ids.take(self._places[slots[is_hit]]), *encoded]
        )
        if (
            sum(array.nbytes for array in (self._atoms, self._ids, misses, *encoded))
            <= _CACHE_BYTES
        ):
            self._hashes = np.insert(
                self._hashes, slots[~is_hit], hashes[order[~is_hit]]
            )
            self._places = np.insert(
                self._places, slots[~is_hit], len(self._atoms) + np.arange(len(misses))
            )
            self._atoms, self._ids = pa.concat_arrays(
                [self._atoms, misses]
            ), pa.concat_arrays([self._ids, *encoded])
        return token_ids.take(
            np.argsort(np.concatenate((order[is_hit], order[~is_hit])))
        )


def broadcast_vocabulary(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a ``tokenizers`` file to the executors. Defaults to the 50k vocabulary in ``$TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
        encoding="utf-8",
    ) as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this Python worker's encoder, whose cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets where whitespace begins, and before a period or comma following an ASCII letter or digit.

    Whether an offset is a split point depends only on the characters immediately before and after it.
    """
    is_whitespace = arrays.is_space(data)
    space_starts = np.flatnonzero(is_whitespace[1:] & (data[:-1] > 0x20)) + 1
    spaces_after_multibyte = space_starts[data[space_starts - 1] >= 0x80]
    punctuation_offsets = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[space_starts] = True
    is_split_point[spaces_after_multibyte] = ~_MAY_BE_SPACE[
        data[spaces_after_multibyte - 2]
    ]
    is_split_point[punctuation_offsets] = _ENDS_WORD[data[punctuation_offsets - 1]]
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)
