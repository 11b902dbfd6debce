import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epistrata.llm import token_counts
from epistrata.llm.byte_pairs import Encoder, encoder_for
from epistrata.llm.token_counts import EDITS_TYPE, count_tokens
from tests.llm.corpus import (
    conflicting_columns,
    create_documents_df,
    edge_case_rows,
    token_ids,
    values,
    vocabulary,
)

TEXT_FRAGMENTS = [
    "a",
    "the",
    "'s",
    "'",
    "1",
    " ",
    " ",
    "\n",
    "\t",
    ".",
    ",",
    "é",
    " ",
    " ",
    "\x85",
    "\x1c",
    "🙂",
]
TEXTS = st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=40).map(
    "".join
)
EDIT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "replacement": pa.string()}
)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS | st.none(), min_size=1, max_size=4))
def test_encoder_ids_match_reference_tokenizer(texts):
    ids, offsets = encoder_for(vocabulary()).atoms(pa.array(texts, pa.string())).ids()
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(token_ids, texts))


@settings(deadline=None, max_examples=200)
@given(TEXTS, st.data())
def test_token_tree_counts_stay_exact_across_edit_batches(text, data):
    tree = pa.nulls(1)
    for _ in range(4):
        offsets = sorted(data.draw(st.lists(st.integers(0, len(text)), max_size=6)))
        edits = [
            (start, end, data.draw(TEXTS))
            for start, end in zip(offsets[::2], offsets[1::2])
        ]
        edits_array = pa.array([edits], pa.list_(EDIT_TYPE))
        result = token_counts._recount_tokens(
            encoder_for(vocabulary()), pa.array([text]), tree, edits_array, leaf_chars=4
        )
        assert result[0]["before"].as_py() == len(token_ids(text))
        for start, end, replacement in reversed(edits):
            text = text[:start] + replacement + text[end:]
        tree = result.field("tree")
        assert result[0]["edited"].as_py() == (text if edits else None)
        assert (tree[0]["chars"][1].as_py(), tree[0]["tokens"][1].as_py()) == (
            len(text),
            len(token_ids(text)),
        )


def test_persisted_trees_update_incrementally_for_edge_case_rows(spark, tmp_path):
    count_tokens(
        create_documents_df(
            spark, edge_case_rows(), **conflicting_columns("n_tokens", "token_tree")
        )
    ).write.parquet(str(tmp_path / "t"))
    counts_df = spark.read.parquet(str(tmp_path / "t"))
    assert values(counts_df, "text", "n_tokens") == sorted(
        ((t, len(token_ids(t))) for _, t, _ in edge_case_rows()), key=repr
    )

    # Cover edits that are unsorted, overlapping, out of bounds at either end, null or missing a field.
    edits = '[{"start": 999999, "replacement": "!"}, {"start": 1, "end": 4}, {"end": 3, "replacement": "?"}, null, '
    edits += '{"start": -5, "end": 2, "replacement": "New "}]'
    edited_df = count_tokens(
        counts_df, F.from_json(F.lit(edits), EDITS_TYPE), F.col("token_tree")
    )
    expected_texts = [f"New {(text or '')[4:]}!" for _, text, _ in edge_case_rows()]
    assert values(edited_df, "text", "n_tokens") == sorted(
        ((text, len(token_ids(text))) for text in expected_texts), key=repr
    )
    assert edited_df.agg(F.max("n_chars_reencoded")).first()[0] < 600


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(create_documents_df(spark, [])).collect() == []


def test_encoder_rejects_unsupported_tokenizer_config():
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(json.dumps(json.loads(vocabulary()) | {"normalizer": {"type": "NFC"}}))
