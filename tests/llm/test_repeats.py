import random
import re
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epistrata.llm.arrays import to_byte_buffer
from epistrata.llm.queries import repeated_passages
from epistrata.llm.repeats import remove_repeats
from epistrata.llm.suffix_array import find_repeated_starts, build_suffix_array
from tests.llm.corpus import (
    conflicting_columns,
    create_documents_df,
    edge_case_rows,
    generate_text,
    values,
)


def flag_repeat_starts(texts, length):
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    return [
        [counts[text[start : start + length]] > 1 for start in range(len(text))]
        for text in texts
    ]


def expected_removals(rows, length):
    texts = [(text or "").encode() for _, text, _ in rows]
    removals = []
    for (doc_id, _, _), text, starts in zip(
        rows, texts, flag_repeat_starts(texts, length)
    ):
        removal_mask = np.convolve([*starts, 0], np.ones(length))[: len(text)] > 0
        span_count = sum(removed for removed, _ in groupby(removal_mask.tolist()))
        removals.append(
            (
                doc_id,
                len(text),
                int(removal_mask.sum()),
                span_count,
                np.frombuffer(text, np.uint8)[~removal_mask].tobytes(),
            )
        )
    return sorted(removals, key=repr)


def collect_removals(df):
    return values(
        df.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept_bytes"),
        "*",
    )


@settings(max_examples=500)
@given(
    st.integers(0, 4).flatmap(
        lambda max_symbol: st.lists(st.integers(0, max_symbol), max_size=60)
    ),
    st.integers(1, 4),
)
def test_suffix_array_is_sorted_lexicographically(symbols, repeats):
    symbols = symbols * repeats
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("seed", range(60))
def test_sparse_suffix_array_repeats_match_brute_force(seed):
    rng = random.Random(seed)
    length = rng.choice([32, 45, 100])
    sizes = rng.choices([1, 2, 7, 30, 90], k=8)
    parts = [
        bytes(rng.choices(b"ab\0c", k=size)) * rng.choice([1, 1, 20]) for size in sizes
    ]
    texts = [
        b"".join(
            part[rng.randrange(3) :] for part in rng.choices(parts, k=rng.randrange(5))
        )
        for _ in range(6)
    ]
    actual = find_repeated_starts(*to_byte_buffer(pa.array(texts)), length)
    assert actual.tolist() == [
        flag for flags in flag_repeat_starts(texts, length) for flag in flags
    ]


def test_copies_with_truncated_prefixes_do_not_cause_false_matches():
    rng = random.Random(0)
    passages = [bytes(rng.choices(b"ab", k=60)) for _ in range(100)]
    texts = passages + [passage[10:] for passage in passages]
    actual = find_repeated_starts(*to_byte_buffer(pa.array(texts)), 32)
    assert actual.tolist() == [
        flag for flags in flag_repeat_starts(texts, 32) for flag in flags
    ]


@pytest.mark.parametrize("group_segments", [2, 8192])
def test_removal_is_exact_with_and_without_splitting_oversized_groups(
    spark, group_segments
):
    passage = generate_text(1, 150)
    at_threshold = "".join(random.Random(1).choices("abcdef", k=400))
    short = generate_text(2, 99)[:300]
    texts = [
        f"{generate_text(seed, seed)} {passage[seed:]} {generate_text(-seed, 40)}"
        for seed in range(10, 25)
    ]
    texts += [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{at_threshold[1:]}6",
        short,
        short,
        "z" * 400,
        "y" * 401,
        "xo" * 3000 + "!",
    ]
    texts += [
        f"{generate_text(30, 80)} and {generate_text(30, 80)}",
        generate_text(31, 90),
        generate_text(31, 90),
        generate_text(31, 200),
        generate_text(32, 9000),
    ]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    assert collect_removals(
        remove_repeats(create_documents_df(spark, rows), group_segments=group_segments)
    ) == expected_removals(rows, 400)


def test_handles_edge_case_rows_and_split_multibyte_characters(spark):
    # The two accented letters share their first UTF-8 byte, so that byte is part of the repeat.
    rows = [
        *edge_case_rows(),
        (20, f"<{generate_text(20, 80)}é>", "a"),
        (21, f"[{generate_text(20, 80)}è]", "a"),
    ]
    deduplicated_df = remove_repeats(
        create_documents_df(
            spark, rows, **conflicting_columns("spans", "n_bytes", "bytes")
        )
    )
    assert collect_removals(deduplicated_df) == expected_removals(rows, 400)
    texts = dict(values(deduplicated_df, "doc_id", "text"))
    assert [texts[doc_id] for doc_id in (1, 2, 6, 10, 20, 21)] == [
        None,
        "",
        "",
        "one",
        "<>",
        "[]",
    ]


@pytest.mark.parametrize("group_segments", [2, 8192])
def test_removes_both_word_level_and_byte_level_repeats(spark, group_segments):
    rng = random.Random(3)
    passage = rng.choices(["a", "é", "to", "the"], k=70)
    long_word = "".join(rng.choices("abcdef", k=400))
    whitespace_variants = [
        rng.choice([" ", "\n", " \t"]).join(passage[n:]) for n in range(12, 24)
    ]
    extra_texts = [
        f"{generate_text(n, n)} {part} {generate_text(50 + n, n % 2)}"
        for n, part in enumerate(whitespace_variants)
    ]
    extra_texts += [
        "x " * 51,
        "y " * 52,
        f"1{long_word} {whitespace_variants[0]}",
        f"2{long_word}3",
    ]
    rows = edge_case_rows() + [
        (100 + n, text, "a") for n, text in enumerate(extra_texts)
    ]

    texts = [(text or "").encode() for _, text, _ in rows]
    expected = []
    byte_flags = flag_repeat_starts(texts, 400)
    word_flags = flag_repeat_starts([tuple(text.split()) for text in texts], 51)
    for (doc_id, _, _), text, byte_starts, word_starts in zip(
        rows, texts, byte_flags, word_flags
    ):
        keep_mask = np.ones(len(text), bool)
        words = list(re.finditer(rb"\S+", text))
        for start in np.flatnonzero(byte_starts):
            keep_mask[start : start + 400] = False
        for start in np.flatnonzero(word_starts):
            keep_mask[words[start].start() : words[start + 50].end()] = False
        expected.append((doc_id, np.frombuffer(text, np.uint8)[keep_mask].tobytes()))
    deduplicated_df = remove_repeats(
        create_documents_df(spark, rows), group_segments=group_segments, words=51
    )
    assert values(deduplicated_df, "doc_id", "kept_bytes") == sorted(expected, key=repr)


def test_report_counts_repeats_over_50_words_but_removes_only_400_byte_repeats(
    spark, tmp_path
):
    short, fifty_words = (
        " ".join(f"{stem}{n}" for n in range(count))
        for stem, count in (("é", 51), ("w", 50))
    )
    long = generate_text(1, 90)
    long_word = "".join(random.Random(1).choices("abcdef", k=400))
    whitespace_variant = short.replace(" ", " \n")
    assert len(whitespace_variant.encode()) < 400 < len(long.encode())
    passages_by_text = {
        f"a {short} b": [short],
        f"c {whitespace_variant} d": [whitespace_variant],
        f"e {long} f {short} g": [long, short],
        f"h {long} i": [long],
        f"1{long_word} {short}": [short],
        f"2{long_word}3": [],
        f"j {fifty_words} k": [],
        f"l {fifty_words} m": [],
        generate_text(2, 200): [],
        "": [],
        None: [],
    }
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(passages_by_text)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    passage_stats = [
        (len("".join(passages).encode()), len(passages))
        for passages in passages_by_text.values()
    ]
    expected = [
        (doc_id, *sizes, sha256(kept_bytes).hexdigest(), *passage_stats[doc_id])
        for doc_id, *sizes, kept_bytes in expected_removals(rows, 400)
    ]
    report = repeated_passages(spark, str(tmp_path))
    assert values(report, "*") == expected
    assert (
        report.columns
        == "doc_id n_bytes n_removed n_spans kept_sha256 n_passage_bytes n_passages".split()
    )


@pytest.mark.parametrize(
    "texts",
    [[generate_text(1, 90), generate_text(1, 90), " \n", "", None], [None]],
    ids=["last", "alone"],
)
def test_handles_batch_ending_in_blank_or_null_texts(spark, texts):
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    single_batch_df = (
        create_documents_df(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert collect_removals(
        remove_repeats(single_batch_df, words=51)
    ) == expected_removals(rows, 400)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
