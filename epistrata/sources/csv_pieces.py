"""Parse CSV lines into numbered records within the tasks that read them.

Quoted fields may contain line breaks, and in multiline mode Spark's CSV reader assigns a whole file to one task. Files
are therefore read as plain text, which Spark divides into input splits of bounded size (the ``piece`` column). For
files with multiple splits, a first pass determines whether each split starts inside quotes and how many records
precede it. Only records that span a split boundary are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistrata.functions.csv_text import field_count, keeps_quote_open, opens_quote
from epistrata.sources.code import ship_package

_FRAGMENT_SCHEMA = "file_name string, piece string, line_no bigint, line string, starts_open boolean, ends_open boolean"


@dataclass(frozen=True)
class ParserState:
    """Parser state before a line: whether a quote is open, and the count of complete records including the header."""

    open: bool = False
    records: int = 0


@dataclass(frozen=True)
class Cuts:
    """Boundaries in multi-split files: each split's initial parser state, and which splits start or end mid-record."""

    starts: dict[str, ParserState] = field(default_factory=dict)
    crossed: set[str] = field(default_factory=set)

    @classmethod
    def of(cls, lines: DataFrame) -> "Cuts":
        """Compute boundaries from ``lines`` (file_name, piece, is_split, line). Split ids must sort by file position."""
        ship_package(lines.sparkSession)
        schema = "file_name string, piece string, ends array<struct<open: boolean, records: bigint>>"
        # Safe to collect: one small row per input split, and Spark already keeps the list of splits in memory.
        summaries = (
            _with_quote_flags(lines.filter("is_split"))
            .drop("line")
            .mapInArrow(_summarize_splits, schema)
            .collect()
        )
        boundaries = cls()
        for _, file_summaries in groupby(sorted(summaries), itemgetter("file_name")):
            start_state = ParserState()
            for _, split_id, end_states in file_summaries:
                boundaries.starts[split_id], end_state = (
                    start_state,
                    end_states[start_state.open],
                )
                if start_state.open or end_state.open:
                    boundaries.crossed.add(split_id)
                start_state = ParserState(
                    end_state.open, start_state.records + end_state.records
                )
        return boundaries


def parse_numbered_records(
    lines: DataFrame, boundaries: Cuts, text_of: Column
) -> DataFrame:
    """Return the non-empty records as file_name, line_no (0 for the header), line_text and field_count.

    line_text and field_count are null for a record with an unclosed quote at end of file. line_text is populated only
    where line_no satisfies ``text_of``, so a file can be validated without collecting the text between stray quotes.
    """
    ship_package(lines.sparkSession)

    def build_fragments(df: DataFrame) -> DataFrame:
        return _with_quote_flags(df).mapInArrow(
            lambda batches: _assemble_fragments(batches, boundaries.starts),
            _FRAGMENT_SCHEMA,
        )

    line = F.col("line")
    starts_open = F.col("starts_open")
    ends_open = F.col("ends_open")
    key = ("file_name", "line_no")
    has_partial_record = F.col("piece").isin(sorted(boundaries.crossed))
    records = (
        build_fragments(lines)
        .filter(~(has_partial_record & (starts_open | ends_open)))
        .withColumn("line", F.when(~ends_open, line))
    )
    records = records.select(
        *key,
        F.when(text_of, line).alias("line"),
        field_count(line).alias("field_count"),
    )
    if boundaries.crossed:
        balanced_line = F.concat(
            F.when(starts_open, '"').otherwise(""),
            line,
            F.when(ends_open, '"').otherwise(""),
        )
        text = F.array_join(
            F.sort_array(F.collect_list(F.when(text_of, F.struct("piece", line))))[
                "line"
            ],
            "\n",
        )
        num_fields = F.sum(field_count(balanced_line) - 1) + 1
        is_complete = ~F.bool_and(ends_open)
        fragments = build_fragments(lines.filter(has_partial_record)).filter(
            starts_open | ends_open
        )
        records = records.union(
            fragments.groupBy(*key).agg(
                F.when(is_complete & text_of, text), F.when(is_complete, num_fields)
            )
        )
    line_text = F.expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    return records.select(*key, line_text.alias("line_text"), "field_count")


def _with_quote_flags(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    flags = {
        "opens": opens_quote(line),
        "stays_open": keeps_quote_open(line),
        "has_text": ~line.isin("", "\r"),
    }
    return lines.select("file_name", "piece", line).withColumns(flags)


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's final parser state for both initial states: outside quotes and inside quotes."""
    for (file_name, split_id), split_batches in _group_by_split(batches):
        end_states = [ParserState(False), ParserState(True)]
        for lines in split_batches:
            end_states = [_scan_quote_state(lines, state)[-1] for state in end_states]
        yield pa.record_batch(
            {
                "file_name": [file_name],
                "piece": [split_id],
                "ends": [list(map(vars, end_states))],
            }
        )


def _assemble_fragments(
    batches: Iterator[pa.RecordBatch], start_states: dict[str, ParserState]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each record's lines into one fragment per split."""
    for (_, split_id), split_batches in _group_by_split(batches):
        start_state = state = start_states.get(split_id, ParserState())
        buffered = []
        for lines in split_batches:
            in_quotes, _, state = _scan_quote_state(lines, state)
            if flush_end := np.flatnonzero(~in_quotes).max(initial=-1) + 1:
                yield _concat_record_lines(
                    pa.concat_batches([*buffered, lines[:flush_end]]), start_state
                )
                start_state = ParserState(False, state.records)
                buffered = []
            if flush_end < len(lines):
                buffered.append(lines[flush_end:])
        if buffered:
            yield _concat_record_lines(pa.concat_batches(buffered), start_state)


def _concat_record_lines(
    lines: pa.RecordBatch, start_state: ParserState
) -> pa.RecordBatch:
    in_quotes, ends_record, _ = _scan_quote_state(lines, start_state)
    end_indices = np.append(np.flatnonzero(~in_quotes[:-1]), len(lines) - 1)
    fragments = {
        "file_name": lines["file_name"][: len(end_indices)],
        "piece": lines["piece"][: len(end_indices)],
        "line_no": start_state.records
        + np.cumsum(ends_record[end_indices])
        - ends_record[end_indices],
        "line": pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, end_indices + 1), lines["line"]), "\n"
        ),
        "starts_open": (end_indices == end_indices[0]) & start_state.open,
        "ends_open": in_quotes[end_indices],
    }
    return pa.record_batch(fragments).filter(
        pa.array((ends_record | in_quotes)[end_indices])
    )


def _scan_quote_state(
    lines: pa.RecordBatch, start_state: ParserState
) -> tuple[np.ndarray, np.ndarray, ParserState]:
    """Return per-line flags for ending inside quotes and for ending a record, plus the final parser state.

    A line where ``opens`` equals ``stays_open`` sets the quote state regardless of earlier lines. After it, only
    lines that toggle the state matter.
    """
    opens, stays_open, has_text = (
        np.asarray(lines[name]) for name in ("opens", "stays_open", "has_text")
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset_index = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(lines)), -1)
    )
    in_quotes = (
        np.append(opens ^ toggle_parity, start_state.open)[last_reset_index]
        ^ toggle_parity
    )
    ends_record = has_text & ~in_quotes
    return (
        in_quotes,
        ends_record,
        ParserState(bool(in_quotes[-1]), start_state.records + int(ends_record.sum())),
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, str], Iterator[pa.RecordBatch]]]:
    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["piece"]).run_ends.to_pylist()
            yield from (
                batch[start:end] for start, end in zip([0, *run_ends], run_ends)
            )

    return groupby(
        slice_batches(),
        lambda lines: (lines["file_name"][0].as_py(), lines["piece"][0].as_py()),
    )
