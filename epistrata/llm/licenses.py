"""Licence detection by the Dice coefficient of word bigrams, using only native Spark expressions.

A licence is usually a small part of its document, so templates are compared with passages: runs of consecutive
sentences or lines. Two bounds prune the search without losing matches. To reach a coefficient t against a template
with b distinct bigrams, a passage must share at least b * t / (2 - t) of them, and can contain at most
b * (2 - t) / t distinct bigrams.
"""

import json
import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistrata.llm.frames import ROW, join_annotations, evaluate_once, row_key
from epistrata.llm.license_texts import TEMPLATES
from epistrata.sources.scratch import materialized

SENTENCE_END_PATTERN = r"[.!?;]\s+|\n\s*"

_MATCH_TYPE = (
    "struct<explained: int, dice: double, license: string, first: int, last: int>"
)
_RECENT_BIGRAMS_TYPE = "array<struct<bigram: string, first: int, shared: boolean>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Annotate ``docs`` (doc_id, text) with the licences whose ``templates`` (identifier, text) match a passage.

    Texts are normalised to lower-case alphanumeric tokens. Where matches overlap, the one that explains more of the
    text is kept. Adds or replaces the columns licenses (all detected licences, sorted), license (the one that explains
    the most text) and dice (its coefficient). Each text is scanned in the task that reads it, and the scan outputs
    only its matches.

    If nothing matches, as with null and empty texts, licenses is empty and the other columns are null. Long texts are
    not truncated. Ties go to the greater identifier. Ids may be null or duplicated, and duplicate rows get the same
    result. Empty input gives an empty result.
    """
    wordings = [
        (license_id, re.findall(r"[^\W_]+", text.lower()))
        for license_id, text in templates
    ]
    annotated = join_annotations(docs, _findings(docs, wordings, threshold))
    return annotated.withColumn("licenses", F.coalesce("licenses", F.array()))


@materialized
def _findings(
    docs: DataFrame, wordings: list[tuple[str, list[str]]], threshold: float
) -> DataFrame:
    scored = _find_candidate_templates(docs, wordings, threshold).select(
        ROW, "license", _evaluation_barrier(_best_match(threshold), "match")
    )
    best_matches = (
        scored.filter(F.isnotnull("match"))
        .groupBy(ROW, "license")
        .agg(F.max("match").alias("match"))
    )
    matches = F.col("matches")

    def has_no_better_overlap(match: Column) -> Column:
        return ~F.exists(
            matches,
            lambda other: (other > match)
            & (other["first"] <= match["last"])
            & (other["last"] >= match["first"]),
        )

    return (
        best_matches.groupBy(ROW)
        .agg(F.collect_list("match").alias("matches"))
        .select(
            ROW,
            F.array_max(matches)["license"].alias("license"),
            F.array_max(matches)["dice"].alias("dice"),
            F.sort_array(F.filter(matches, has_no_better_overlap)["license"]).alias(
                "licenses"
            ),
        )
    )


def _find_candidate_templates(
    docs: DataFrame, wordings: list[tuple[str, list[str]]], threshold: float
) -> DataFrame:
    """Pair each text's ``sentences`` with every licence ``template`` that shares enough bigrams with the whole text."""
    templates = [
        {"license": license_id, "template": sorted(set(map(" ".join, pairwise(words))))}
        for license_id, words in wordings
        if len(words) > 1
    ]
    template_array = F.from_json(
        F.lit(json.dumps(templates)),
        "array<struct<license: string, template: array<string>>>",
    )
    words_sql = _sql_list({word for _, words in wordings for word in words})
    bigrams_sql = _sql_list(
        {bigram for entry in templates for bigram in entry["template"]}
    )
    bigram_lambda = f"(word, at) -> CASE WHEN word IN ({words_sql}) THEN concat(word, ' ', get(words, at + 1)) END"
    known_bigrams = F.expr(
        f"array_distinct(filter(transform(words, {bigram_lambda}), bigram -> bigram IN ({bigrams_sql})))"
    )

    def is_candidate(entry: Column) -> Column:
        template = entry["template"]
        shared_count = F.size(F.array_intersect(template, "known"))
        # The first check is implied by the second, but short-circuits the intersection for most texts.
        return _can_reach_threshold(
            F.size("known"), template, threshold
        ) & _can_reach_threshold(shared_count, template, threshold)

    return (
        docs.select(
            "doc_id",
            "text",
            _evaluation_barrier(_extract_words(F.lower("text")), "words"),
        )
        .select("doc_id", "text", _evaluation_barrier(known_bigrams, "known"))
        .select(
            "doc_id",
            "text",
            _evaluation_barrier(F.filter(template_array, is_candidate), "templates"),
        )
        .filter(F.size("templates") > 0)
        .select(
            row_key(),
            "templates",
            _evaluation_barrier(_split_sentences(F.lower("text")), "sentences"),
        )
        .select(ROW, "sentences", F.inline("templates"))
    )


def _split_sentences(text: Column) -> Column:
    """Split ``text`` into sentence structs, dropping sentences without words.

    Each struct holds the sentence's index (``number``), its distinct bigrams (``own``) and the bigram that spans the
    boundary with the previous sentence (``bridge``).
    """
    tokenised = F.filter(
        F.transform(F.split(text, SENTENCE_END_PATTERN), _extract_words),
        lambda words: F.size(words) > 0,
    )

    def to_struct(sentences: Column, words: Column, index: Column) -> Column:
        boundary_bigram = F.concat(
            F.element_at(F.get(sentences, index - 1), -1), F.lit(" "), words[0]
        )
        return F.struct(
            index.alias("number"),
            _distinct_bigrams(words).alias("own"),
            boundary_bigram.alias("bridge"),
        )

    return evaluate_once(
        tokenised,
        lambda sentences: F.transform(
            sentences, lambda words, i: to_struct(sentences, words, i)
        ),
    )


def _best_match(threshold: float) -> Column:
    """Return the best match for ``template`` among all passages of ``sentences``, or null, in a single pass.

    The accumulator holds the most recent distinct bigrams, newest first, each with the sentence in which its latest
    occurrence starts. Every passage ending at the current sentence is a prefix of that list, even if lines repeat.
    The list is truncated one bigram past the size bound, so a truncated passage cannot match.
    """
    template = F.col("template")
    max_bigrams = (F.ceil(F.size(template) * ((2 - threshold) / threshold)) + 1).cast(
        "int"
    )

    def build_entries(bigrams: Column, start_index: Column) -> Column:
        return F.transform(
            bigrams,
            lambda x: _named_struct(
                bigram=x, first=start_index, shared=F.array_contains(template, x)
            ),
        )

    def merge_sentence(acc: Column, sentence: Column) -> Column:
        index = sentence["number"]
        bigrams = sentence["own"]
        boundary_bigram = sentence["bridge"]
        boundary_bigrams = F.filter(
            F.array(boundary_bigram),
            lambda x: x.isNotNull() & ~F.array_contains(bigrams, x),
        )
        older_entries = F.filter(
            acc["recent"],
            lambda x: ~(
                F.array_contains(bigrams, x["bigram"])
                | boundary_bigram.eqNullSafe(x["bigram"])
            ),
        )

        def update_best(recent: Column) -> Column:
            can_match = _can_reach_threshold(
                F.size(F.filter(recent, lambda x: x["shared"])), template, threshold
            )
            match = F.when(can_match, _best_match_ending_at(recent, index, threshold))
            return _named_struct(recent=recent, best=F.greatest(acc["best"], match))

        return evaluate_once(
            F.slice(
                F.concat(
                    build_entries(bigrams, index),
                    build_entries(boundary_bigrams, index - 1),
                    older_entries,
                ),
                1,
                max_bigrams,
            ),
            update_best,
        )

    initial = _named_struct(
        recent=F.array().cast(_RECENT_BIGRAMS_TYPE), best=F.lit(None).cast(_MATCH_TYPE)
    )
    return F.aggregate("sentences", initial, merge_sentence, lambda acc: acc["best"])


def _best_match_ending_at(
    recent: Column, end_index: Column, threshold: float
) -> Column:
    """Return the best match among the passages ending at sentence ``end_index``, or null."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        size = acc["size"] + 1
        shared_count = acc["shared"] + entry["shared"].cast("int")
        start_index = entry["first"]
        total_size = size + F.size("template")
        dice = 2 * shared_count / total_size
        starts_sentence = ~F.get(recent, size)["first"].eqNullSafe(start_index)
        candidate = _named_struct(
            explained=3 * shared_count - total_size,
            dice=dice,
            license=F.col("license"),
            first=start_index,
            last=end_index,
        )
        match = F.when(starts_sentence & (dice >= threshold), candidate)
        return _named_struct(
            size=size, shared=shared_count, best=F.greatest(acc["best"], match)
        )

    initial = _named_struct(
        size=F.lit(0), shared=F.lit(0), best=F.lit(None).cast(_MATCH_TYPE)
    )
    return F.aggregate(recent, initial, merge_entry, lambda acc: acc["best"])


def _can_reach_threshold(
    shared_count: Column, template: Column, threshold: float
) -> Column:
    """Check whether a passage with ``shared_count`` of the template's bigrams, and no others, would match it."""
    return 2 * shared_count / (shared_count + F.size(template)) >= threshold


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)


def _distinct_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words) - 1)
    return F.array_distinct(
        F.transform(next_words, lambda word, i: F.concat_ws(" ", F.get(words, i), word))
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _evaluation_barrier(value: Column, name: str) -> Column:
    """Wrap ``value`` in a generator so that downstream filters and lambdas do not re-evaluate it."""
    return F.explode(F.array(value)).alias(name)


def _sql_list(values: set[str]) -> str:
    """Format ``values`` as literals for a SQL IN clause. Normalised words need no escaping."""
    return ", ".join(f"'{value}'" for value in sorted(values))
