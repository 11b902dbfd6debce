import random
import re
import textwrap
from itertools import pairwise

import pytest

from epistrata.llm import queries
from epistrata.llm.license_texts import TEMPLATES, LICENSE_TEXTS
from epistrata.llm.licenses import SENTENCE_END_PATTERN, scan_licenses
from tests.llm.corpus import (
    conflicting_columns,
    create_documents_df,
    edge_case_rows,
    generate_text,
    values,
)


def dice(left, right):
    left, right = (
        set(pairwise(re.findall(r"[^\W_]+", text.lower()))) for text in (left, right)
    )
    return 2 * len(left & right) / (len(left) + len(right))


def embedded(wording):
    return f"{generate_text(1, 200)}.\n{wording}\n{generate_text(2, 200)}"


def format_as_comment(wording, comment_prefix):
    paragraphs = [
        textwrap.fill(paragraph, 70)
        for paragraph in re.split(r"(?<=[.:])\n", wording.strip())
    ]
    return textwrap.indent(
        "\n\n".join(paragraphs), f"{comment_prefix} ", lambda line: True
    )


def brute_force_license_match(text, templates, threshold):
    """Return the expected (license, dice, licenses) for a text by comparing every passage with every template."""
    tokenize = re.compile(r"[^\W_]+").findall
    sentences = list(
        filter(None, map(tokenize, re.split(SENTENCE_END_PATTERN, text.lower())))
    )
    template_bigrams = [
        (name, set(pairwise(tokenize(wording.lower())))) for name, wording in templates
    ]
    best_matches = {}
    for last in range(len(sentences)):
        for first in range(last + 1):
            passage = set(
                pairwise(
                    word for words in sentences[first : last + 1] for word in words
                )
            )
            for name, template in template_bigrams:
                overlap = len(passage & template)
                total = len(passage) + len(template)
                if 2 * overlap / total >= threshold:
                    best_matches[name] = max(
                        best_matches.get(name, ()),
                        (3 * overlap - total, 2 * overlap / total, name, first, last),
                    )
    matches = best_matches.values()
    names = [
        match[2]
        for match in matches
        if not any(
            other > match and other[3] <= match[4] and other[4] >= match[3]
            for other in matches
        )
    ]
    _, score, name, *_ = max(matches, default=(None, None, None))
    return name, score, sorted(names)


def scan_and_verify(spark, texts, templates=TEMPLATES, threshold=0.8):
    rows = (
        scan_licenses(create_documents_df(spark, texts), templates, threshold)
        .orderBy("doc_id")
        .collect()
    )
    result = [(row.license, row.dice, row.licenses) for row in rows]
    assert result == [
        brute_force_license_match(text, templates, threshold) for text in texts
    ]
    return result


def test_distinguishes_similar_templates_embedded_in_longer_text(spark):
    result = scan_licenses(
        create_documents_df(spark, [embedded(wording) for _, wording in TEMPLATES])
    )
    expected = [
        (doc_id, name, 1.0, [name]) for doc_id, (name, _) in enumerate(TEMPLATES)
    ]
    assert values(result, "doc_id", "license", "dice", "licenses") == sorted(
        expected, key=repr
    )


def test_modified_license_scores_match_best_template_score(spark):
    variants = [
        textwrap.indent(textwrap.fill(LICENSE_TEXTS["Apache-2.0"].upper(), 50), " * "),
        LICENSE_TEXTS["MIT"].replace("Software", "Program"),
        LICENSE_TEXTS["BSD-3-Clause"].replace(
            "the copyright holder nor", "Example Widgets nor"
        ),
        "The work is licensed under CC BY-SA 4.0",
    ]
    best_matches = [
        max((dice(variant, template), name) for name, template in TEMPLATES)
        for variant in variants
    ]
    non_matches = [
        LICENSE_TEXTS["MIT"][:300],
        "the license of the software is under the table",
    ]
    multi_license_text = (
        f"All rights reserved.\n{LICENSE_TEXTS['BSD-2-Clause']}{LICENSE_TEXTS['MIT']}"
    )
    result = scan_licenses(
        create_documents_df(
            spark, list(map(embedded, [*variants, *non_matches, multi_license_text]))
        )
    )
    result = values(result, "doc_id", "dice", "licenses")
    assert result[:4] == [
        (doc_id, pytest.approx(score), [name])
        for doc_id, (score, name) in enumerate(best_matches)
    ]
    assert result[4:6] == [(4, None, []), (5, None, [])]
    assert result[6] == (
        6,
        1,
        ["BSD-2-Clause", "LicenseRef-all-rights-reserved", "MIT"],
    )


def test_matches_header_across_blank_comment_lines(spark):
    headers = [
        (name, prefix) for name in ("MIT", "GPL-3.0") for prefix in ("#", " *", "//")
    ]
    result = scan_and_verify(
        spark,
        [
            embedded(format_as_comment(LICENSE_TEXTS[name], prefix))
            for name, prefix in headers
        ],
    )
    assert result == [(name, 1.0, [name]) for name, _ in headers]


def test_matches_license_across_unrelated_lines(spark):
    # Synthetic cases: a license interrupted by one line, by many copies of that line, and by a prefix on every line.
    head, warranty = LICENSE_TEXTS["MIT"].split("THE SOFTWARE IS")
    texts = [
        head + f"{generate_text(3, 8)}\n" * copies + f"THE SOFTWARE IS{warranty}"
        for copies in (1, 60)
    ]
    texts.append(textwrap.indent(LICENSE_TEXTS["MIT"], f"{generate_text(4, 25)} "))
    assert [
        name for name, _, _ in scan_and_verify(spark, list(map(embedded, texts)))
    ] == ["MIT"] * 3


def test_matches_license_with_missing_or_reworded_opening(spark):
    # Synthetic cases: one license with its opening removed, and one with it reworded after a license-like line.
    clauses = LICENSE_TEXTS["BSD-2-Clause"][
        LICENSE_TEXTS["BSD-2-Clause"].index("1. Redistributions") :
    ]
    reworded = LICENSE_TEXTS["MIT"].replace(
        "Permission is hereby granted", "Leave be now given"
    )
    result = scan_and_verify(
        spark, [embedded(clauses), embedded(f"All rights reserved.{reworded}")]
    )
    assert result == [
        (
            "BSD-2-Clause",
            dice(clauses, LICENSE_TEXTS["BSD-2-Clause"]),
            ["BSD-2-Clause"],
        ),
        (
            "MIT",
            dice(reworded, LICENSE_TEXTS["MIT"]),
            ["LicenseRef-all-rights-reserved", "MIT"],
        ),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_scan_has_no_false_negatives(spark, threshold):
    # Embed synthetic templates in texts with noise, repetition and random sentence breaks.
    rng = random.Random(7)
    templates = [
        (f"L{size % 4}", " ".join(rng.choices("abcdefg", k=size)))
        for size in (2, 3, 5, 8, 13, 20)
    ]
    parts = [wording for _, wording in templates] + list("abcxyz") + ["x y x y x y x y"]
    texts = [
        "".join(
            word + rng.choice([" ", " ", " ", ". ", "\n", "\n#\n"])
            for word in words
            if rng.random() < 0.9
        )
        for words in (
            " ".join(rng.choices(parts, k=rng.randint(1, 8))).split()
            for _ in range(200)
        )
    ]
    assert {
        bool(name) for name, _, _ in scan_and_verify(spark, texts, templates, threshold)
    } == {True, False}


def test_matches_template_with_thousands_of_words(spark):
    # A synthetic template as long as the full text of a copyleft license.
    clauses = [f"{generate_text(100 + index, 200)}." for index in range(30)]
    wording = " ".join(clauses)
    truncated = " ".join(clauses[:-3])
    result = scan_licenses(
        create_documents_df(spark, [embedded(truncated), embedded(clauses[0])]),
        [("Long", wording)],
    )
    expected = [(0, "Long", pytest.approx(dice(truncated, wording))), (1, None, None)]
    assert values(result, "doc_id", "license", "dice") == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (doc_id, text and f"{text}\nReleased under the ISC License", source)
        for doc_id, text, source in edge_case_rows()
    ]
    result = scan_licenses(
        create_documents_df(
            spark,
            rows + edge_case_rows(),
            **conflicting_columns("license", "licenses", "words"),
        )
    )
    expected = [(n, ["ISC"] if text else []) for n, text, _ in rows] + [
        (n, []) for n, _, _ in edge_case_rows()
    ]
    assert values(result, "doc_id", "licenses") == sorted(expected, key=repr)


def test_detects_license_notices_in_sample_data(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    result = queries.document_licenses(spark, sample_dir).filter(
        "licenses like '%MIT%'"
    )
    assert values(result, "doc_id") == values(
        docs.filter("text like '%Released under the MIT License.%'"), "doc_id"
    )


def test_handles_empty_input(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
