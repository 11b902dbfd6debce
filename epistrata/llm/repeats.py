"""Exact substring deduplication (Lee et al., ACL 2022) using suffix arrays built in parallel.

A *window* is a substring of the minimum repeat length. Its *anchor* is the minimum hash of its n-grams (a minimizer),
so equal windows have equal anchors. Consecutive windows with the same anchor form a *segment*. Segments are grouped by
anchor. Matching windows always fall in the same group, so each batch of groups can use an independent suffix array.

Initially only hashes are shuffled. Segments whose anchor occurs once are pruned, and identical segments are
deduplicated before suffix sorting. Oversized groups are split again using longer n-grams, up to the full window.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from epistrata.llm import arrays
from epistrata.llm.frames import (
    ROW,
    ROW_KEY_TYPE,
    join_annotations,
    evaluate_once,
    join_skewed_aggregate,
    hint_shuffle_hash,
    prepare_workers,
    row_key,
    with_derived_columns,
)
from epistrata.llm.linking import collect_members, flatten_members
from epistrata.llm.suffix_array import find_repeated_starts
from epistrata.sources.scratch import materialize, materialized

MIN_REPEAT_BYTES = 32

_SEGMENT_WINDOWS = 1024
_HASH_BATCH_SIZE = 2**15
_SORT_BATCH_SIZE = 2**20
_SPLIT_BATCH_SIZE = 2**18
_WORD_HASH_BYTES = 8
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "spans": _SPANS_TYPE,
        "word_spans": _SPANS_TYPE,
        "kept": pa.binary(),
        "text": pa.string(),
    }
)


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    group_segments: int = 8192,
    words: int | None = None,
    cut_words: bool = True,
) -> DataFrame:
    """Remove every repeated substring of at least ``length`` UTF-8 bytes from ``docs`` (doc_id, text).

    All occurrences are removed, including the first. They may overlap or share a document, but never span documents.
    ``group_segments`` caps the number of segments per group passed to a suffix array; it does not affect the result.

    If ``words`` is set, repeated sequences of that many words are also removed, regardless of their byte length or
    the whitespace between them. This runs a second search over 64-bit word hashes, and adds or replaces word_spans,
    the merged byte ranges of those sequences. If ``cut_words`` is false, they are reported but not removed.

    Adds or replaces n_bytes (input size), n_removed, spans (merged removed ranges, as start and end), kept_bytes
    (the exact remaining bytes) and text (the remaining bytes decoded, dropping partially removed characters).

    Null texts are treated as empty and stay null. Texts shorter than ``length`` have no byte-level repeats, and long
    texts are searched in full. IDs may be null or duplicated, and duplicate rows count as repeats of each other.
    Empty input produces an empty result.
    """
    if length < MIN_REPEAT_BYTES:
        raise ValueError(f"A repeat must have at least {MIN_REPEAT_BYTES} bytes.")
    if words is not None and words * _WORD_HASH_BYTES < MIN_REPEAT_BYTES:
        raise ValueError(
            f"A repeat must have at least {MIN_REPEAT_BYTES // _WORD_HASH_BYTES} words."
        )
    prepare_workers(docs.sparkSession)

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_batch_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = [
            _remove_spans(text, spans, cut_words) if spans.is_valid else None
            for text, spans in zip(texts, span_lists)
        ]
        return pa.array(rows, _REMOVAL_RESULT_TYPE)

    def build_output_columns(result: Column) -> dict[str, Column]:
        input_bytes = F.coalesce("text", F.lit("")).cast("binary")
        kept_bytes = F.coalesce(result["kept"], input_bytes)
        return {
            "n_bytes": F.length(input_bytes).cast("bigint"),
            "n_removed": (F.length(input_bytes) - F.length(kept_bytes)).cast("bigint"),
            "spans": F.coalesce(result["spans"], F.array()),
            "kept_bytes": kept_bytes,
            "text": F.coalesce(result["text"], "text"),
        } | (
            {}
            if words is None
            else {"word_spans": F.coalesce(result["word_spans"], F.array())}
        )

    repeats = _repeated_spans(docs, length, group_segments)
    if words is not None:
        repeats = repeats.union(
            _repeated_spans(docs, words * _WORD_HASH_BYTES, group_segments, hashed=True)
        )
        repeats = repeats.groupBy(ROW).agg(
            F.flatten(F.collect_list("spans")).alias("spans")
        )
    annotated = join_annotations(docs, repeats)
    # Nondeterministic, so a downstream filter doesn't duplicate the UDF and start a second Python worker per task.
    remove_udf = remove_batch_spans.asNondeterministic()
    return with_derived_columns(
        annotated,
        remove_udf(F.when(F.col("spans").isNotNull(), F.col("text")), "spans"),
        build_output_columns,
    )


@materialized
def _repeated_spans(
    docs: DataFrame, length: int, group_segments: int, hashed: bool = False
) -> DataFrame:
    """Find repeated spans in each document's bytes or, if ``hashed``, in its concatenated word hashes.

    ``texts`` holds whole documents in the first iteration, then segments of oversized groups, each at offset ``base``.
    """
    texts = docs.select(
        row_key(),
        F.lit(0).cast("bigint").alias("base"),
        F.col("text").cast("binary").alias("bytes"),
    )
    span_dfs, gram = [], length // 4
    shared = _shared_segments(texts, length, gram, hash_words=hashed)
    if hashed:
        texts = texts.withColumn(
            "bytes", F.arrow_udf(_encode_word_hashes, "binary")("bytes")
        )
    while True:
        span_dfs.append(shared.where("copied").select(ROW, "start", "end"))
        needs_split = (F.col("variants") > group_segments) & F.lit(gram < length)
        candidates = materialize(
            _join_segment_bytes(shared.where("compared"), texts), "segment-bytes"
        )
        span_dfs.append(
            _find_repeats_in_segments(candidates.where(~needs_split), length)
        )
        texts = candidates.where(needs_split).select(
            ROW, F.col("start").alias("base"), "bytes"
        )
        if texts.isEmpty():
            break
        gram = length - (length - gram) // 8
        shared = _shared_segments(texts, length, gram)
    span = F.struct("start", "end", F.lit(hashed).alias("hashed"))
    return (
        reduce(DataFrame.union, span_dfs)
        .groupBy(ROW)
        .agg(F.collect_set(span).alias("spans"))
    )


def _encode_word_hashes(texts: pa.Array) -> pa.Array:
    chunks = []
    texts = texts.cast(pa.binary()).view(pa.string())
    for batch_slice in arrays.text_batch_slices(texts, _SPLIT_BATCH_SIZE):
        hashes, word_counts = arrays.hash_text_words(texts[batch_slice])
        offsets = arrays.sizes_to_offsets(word_counts) * _WORD_HASH_BYTES
        chunks.append(
            arrays.from_byte_buffer(hashes.view(np.uint8), offsets, pa.large_binary())
        )
    return (
        pa.chunked_array(chunks, pa.large_binary()).combine_chunks().cast(pa.binary())
    )


@materialized
def _shared_segments(
    texts: DataFrame, length: int, gram: int, hash_words: bool = False
) -> DataFrame:
    """Find segments that are exact duplicates (``copied``) or must be ``compared`` with their anchor's ``variants``.

    With ``hash_words``, hashing and segmentation run in the same worker, so each task needs only one Python process.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if hash_words:
                batch = batch.drop_columns("bytes").append_column(
                    "bytes", _encode_word_hashes(batch["bytes"])
                )
            # Longer n-grams produce shorter segments, so process fewer bytes per batch.
            for batch_slice in arrays.text_batch_slices(
                batch["bytes"], 2**15 * (length - gram + 1)
            ):
                yield _split_into_segments(batch[batch_slice], length, gram)

    schema = f"{ROW} {ROW_KEY_TYPE}, base bigint, start bigint, end bigint, anchor bigint, digest bigint, recurs boolean"
    segments = materialize(
        texts.mapInArrow(split_batches, schema).withColumn(
            "id", F.monotonically_increasing_id()
        ),
        "segments",
    )
    recurs = F.bool_or("recurs").alias("recurs")
    variants = segments.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min("id").alias("first"), recurs
    )
    anchors = variants.groupBy("anchor").agg(
        F.count("*").alias("variants"), F.min("copies").alias("fewest"), recurs
    )
    shared = join_skewed_aggregate(
        variants, anchors.where("variants > 1 OR fewest > 1 OR recurs"), "anchor"
    ).drop("recurs")
    return (
        join_skewed_aggregate(segments, shared, ["anchor", "digest"])
        .withColumns(
            {
                "copied": F.expr("copies > 1"),
                "compared": F.expr("id = first AND fewest = 1"),
            }
        )
        .select(ROW, "base", "start", "end", "anchor", "variants", "copied", "compared")
    )


def _split_into_segments(
    texts: pa.RecordBatch, length: int, gram: int
) -> pa.RecordBatch:
    data, offsets = arrays.to_byte_buffer(texts["bytes"])
    run_starts, anchors, recurrences = _find_anchor_runs(data, length, gram)
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate((run_starts, offsets, start_limits)))
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    window_counts = np.where(
        boundaries[:-1] < start_limits[text_indices], np.diff(boundaries), 0
    )
    run_indices, local_indices = arrays.segment_indices(
        -(-window_counts // _SEGMENT_WINDOWS)
    )
    starts = boundaries[run_indices] + local_indices * _SEGMENT_WINDOWS
    text_indices = text_indices[run_indices]
    ends = (
        np.minimum(starts + _SEGMENT_WINDOWS, boundaries[run_indices + 1]) + length - 1
    )

    raw = data.tobytes()
    shifts = texts["base"].to_numpy()[text_indices] - offsets[text_indices]
    digests = [
        xxhash.xxh3_64_intdigest(raw[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return pa.record_batch(
        {
            ROW: texts[ROW].take(text_indices),
            "base": texts["base"].take(text_indices),
            "start": starts + shifts,
            "end": ends + shifts,
            "anchor": anchors[np.searchsorted(run_starts, starts, "right") - 1].view(
                np.int64
            ),
            "digest": np.array(digests, np.uint64).view(np.int64),
            "recurs": np.searchsorted(recurrences, starts, "right")
            < np.searchsorted(recurrences, ends - length, "right"),
        }
    )


def _find_anchor_runs(
    data: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and anchor of each run, and the windows whose last n-gram repeats the previous window's anchor.

    Both the n-gram hashes and their sliding minimum are computed by doubling the covered width at each step.
    """
    run_starts, anchors, recurrences = (
        [np.zeros(0, dtype)] for dtype in (np.int64, np.uint64, np.int64)
    )
    multipliers = arrays.mix64(np.arange(1, gram + 1, dtype=np.uint64)) | np.uint64(1)
    for offset in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        hashes = (
            arrays.sliding_uint64(data[offset : offset + _HASH_BATCH_SIZE + length])[
                :-8
            ]
            * arrays.GOLDEN_GAMMA
        )
        width = 8
        while step := min(width, gram - width):
            hashes = hashes[:-step] * multipliers[width] + hashes[step:]
            width = width + step
        min_hashes = hashes
        while step := min(width - gram + 1, length - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        change_indices = np.flatnonzero(
            np.append(offset == 0, min_hashes[1:] != min_hashes[:-1])
        )
        run_starts.append(offset + change_indices)
        anchors.append(min_hashes[change_indices])
        recurrences.append(
            offset + 1 + np.flatnonzero(hashes[length - gram + 1 :] == min_hashes[:-1])
        )
    return (
        np.concatenate(run_starts),
        np.concatenate(anchors),
        np.concatenate(recurrences),
    )


def _join_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    join_keys = [ROW, "base"]
    segments_by_text = hint_shuffle_hash(
        collect_members(segments, join_keys, "start", "end", "anchor", "variants")
    )

    def add_bytes(text: Column, segment: Column) -> Column:
        start = segment["start"] - F.col("base") + 1
        size = segment["end"] - segment["start"]
        return segment.withField(
            "bytes", F.substring(text, start.cast("int"), size.cast("int"))
        )

    # Every access to a binary column copies the whole value, so read each text once for all of its segments.
    with_bytes = evaluate_once(
        F.col("bytes"),
        lambda text: F.transform("members", lambda segment: add_bytes(text, segment)),
    )
    return (
        texts.join(segments_by_text, join_keys)
        .dropDuplicates(join_keys)
        .select(ROW, F.inline(with_bytes))
    )


def _find_repeats_in_segments(segments: DataFrame, length: int) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, group_offsets = flatten_members(batch)
            group_sizes = np.diff(
                arrays.to_byte_buffer(members.field("bytes"))[1][group_offsets]
            )
            for batch_slice in arrays.batch_slices(group_sizes, _SORT_BATCH_SIZE):
                chunk = members[
                    group_offsets[batch_slice.start] : group_offsets[batch_slice.stop]
                ]
                data, offsets = arrays.to_byte_buffer(chunk.field("bytes"))
                starts, window_counts = arrays.find_true_runs(
                    find_repeated_starts(data, offsets, length)
                )
                member_indices = np.searchsorted(offsets, starts, "right") - 1
                starts += (
                    chunk.field("start").to_numpy()[member_indices]
                    - offsets[member_indices]
                )
                ends = starts + window_counts + length - 1
                yield pa.record_batch(
                    {
                        ROW: chunk.field(ROW).take(member_indices),
                        "start": starts,
                        "end": ends,
                    }
                )

    anchor_groups = collect_members(segments, ["anchor"], ROW, "start", "bytes")
    return anchor_groups.mapInArrow(
        search_batches, f"{ROW} {ROW_KEY_TYPE}, start bigint, end bigint"
    )


def _remove_spans(text: pa.Scalar, spans: pa.ListScalar, cut_words: bool) -> dict:
    starts, ends, hashed = _to_byte_spans(text, spans.values)
    word_spans = list(zip(*_merge_intervals(starts[hashed], ends[hashed])))
    should_remove = ~hashed | cut_words
    starts, ends = _merge_intervals(starts[should_remove], ends[should_remove])
    data = text.as_buffer().to_pybytes()
    parts = [data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])]
    decoded = "".join(part.decode(errors="ignore") for part in parts)
    return {
        "spans": list(zip(starts, ends)),
        "word_spans": word_spans,
        "kept": b"".join(parts),
        "text": decoded,
    }


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[list[int], list[int]]:
    if not len(starts):
        return [], []
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )


def _to_byte_spans(
    text: pa.Scalar, spans: pa.StructArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's start byte, end byte and hashed flag. Hashed spans map to the words they fully cover."""
    starts, ends, hashed = (
        np.array(spans.field(name)) for name in ("start", "end", "hashed")
    )
    if hashed.any():
        word_starts, word_lengths = arrays.find_true_runs(
            ~arrays.is_space(np.frombuffer(text.as_buffer(), np.uint8))
        )
        starts[hashed] = word_starts[-(-starts[hashed] // _WORD_HASH_BYTES)]
        ends[hashed] = (word_starts + word_lengths)[
            ends[hashed] // _WORD_HASH_BYTES - 1
        ]
    return starts, ends, hashed
