from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epistrata.llm import queries
from epistrata.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from tests.llm.corpus import (
    conflicting_columns,
    create_documents_df,
    edge_case_rows,
    generate_text,
    token_ids,
    values,
)


@given(
    st.integers(1, 20).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_assigns_each_piece_to_best_fit_sequence(case):
    window, lengths = case
    remaining_capacity = {}
    for length, (sequence, offset) in zip(
        lengths, pack_best_fit(lengths, window).tolist(), strict=True
    ):
        best_fit_capacity = min(
            (
                capacity
                for capacity in remaining_capacity.values()
                if capacity >= length
            ),
            default=window,
        )
        assert (
            remaining_capacity.get(sequence, window)
            == best_fit_capacity
            == window - offset
        )
        remaining_capacity[sequence] = best_fit_capacity - length


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = edge_case_rows() + [
        (n, generate_text(n, n % 40), "a") for n in range(20, 200)
    ]
    docs = create_documents_df(
        spark, rows, **conflicting_columns("shard", "length", "ids")
    )
    pieces = pack_documents(docs, window=64, shard_bytes=40_000)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, window=64, pad_id=7).collect()
    }
    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(
        pieces.collect(), key=lambda piece: (piece.offset, piece.start)
    ):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and piece.start % 64 == 0
        )
        assert piece.length == min(64, piece.doc_tokens - piece.start)
        sequence_lengths[piece.sequence_id] += piece.length
        sequence_tokens = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        tokens_by_doc[piece.doc_id, piece.doc_tokens, piece.copy] += sequence_tokens[
            piece.offset : piece.offset + piece.length
        ].tolist()
    restored = Counter((key[0], *tokens) for key, tokens in tokens_by_doc.items())
    assert restored == Counter(
        (doc_id, *token_ids(text), 1) for doc_id, text, _ in rows
    )
    for sequence_id, length in sequence_lengths.items():
        assert np.frombuffer(sequences[sequence_id].ids, "<u4")[length:].tolist() == [
            7
        ] * (64 - length)
    assert values(
        pack_documents(docs.repartition(5), window=64, shard_bytes=40_000), "*"
    ) == values(pieces, "*")


def test_sample_data_padding_is_under_one_percent(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir)
    num_tokens, num_sequences = pieces.agg(
        F.sum("length"), F.countDistinct("sequence_id")
    ).first()
    assert num_tokens > 0.99 * 2048 * num_sequences


def test_handles_empty_input(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []
