"""Synthetic documents and brute-force reference implementations for testing the corpus operators."""

import os
import random
import re
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from tokenizers import Tokenizer

from epistrata.llm.byte_pairs import DEFAULT_VOCABULARY

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "pé", "ra", "sü", "ti", "vo", "za", "ño"]


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows():
    """Return rows covering nulls in each column, empty, blank and very long texts, and duplicate rows, IDs and texts."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \n\t", None),
        (None, generate_text(4, 90), "b"),
        (5, generate_text(5, 30_000), "b"),
        (6, generate_text(6, 90), None),
        (6, generate_text(6, 90), None),
        (7, generate_text(7, 90), "a"),
        (7, generate_text(8, 90), "é"),
        (-9, generate_text(7, 90), "c"),
        (10, "one", "c"),
        (11, "日本語　のテキスト 🙂\x00   x", "c"),
    ]


def create_documents_df(spark, rows, **extra_columns):
    """Create a DataFrame from (doc_id, text, source) tuples or auto-numbered texts, plus constant extra columns."""
    rows = [
        row if isinstance(row, tuple) else (index, row, "a")
        for index, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name, value in extra_columns.items():
        table = table.append_column(name, pa.array([value] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def conflicting_columns(*names):
    """Return extra columns with the given names, plus some that may collide with the operators' internal columns."""
    return dict.fromkeys([*names, "_row", "node", "start", "with.dot"], "extra")


def values(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def query_duckdb(sql, **tables):
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return sorted(connection.sql(sql).fetchall(), key=repr)


def connected_component_ids(num_nodes, has_edge):
    """Return the smallest node index in each node's connected component, with edges defined by ``has_edge``."""
    labels = list(range(num_nodes))
    for i in range(num_nodes):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


@cache
def vocabulary():
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY).read_text()


@cache
def _tokenizer():
    return Tokenizer.from_str(vocabulary())


def token_ids(text):
    return _tokenizer().encode(text or "", add_special_tokens=False).ids
