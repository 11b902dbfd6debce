"""A short-circuiting cascade of quality rules, built entirely from native Spark expressions.

A text is rejected by the first rule it fails, and later rules are not evaluated. For independent rules, the cheapest
order is by descending rejection rate per unit cost; both are measured on a sample of the input corpus. Rule order
affects the run time and which rule is reported, but never which rows are kept.
"""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistrata.llm.frames import (
    WORD_PATTERN,
    evaluate_once,
    with_derived_columns,
    split_words,
)
from epistrata.sources.scratch import staged

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 8
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_CLOCK_RESOLUTION = 1e-3


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a text when ``fails`` is true. A null result passes."""

    name: str
    fails: Column


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate on a sample, and its cost in seconds above the baseline scan time."""

    rule: QualityRule
    rejection: float
    seconds: float


def compute_text_statistics(
    text: Column, tokens: Column | None = None
) -> dict[str, Column]:
    """Return count expressions for ``text``, all 0 for null. Pass ``tokens`` to reuse already split words.

    The counts are words, characters in words, symbols, non-blank lines that duplicate an earlier line, and words
    covered by n-grams of length ``REPEAT_NGRAM_SIZE`` that occur more than once.
    """
    text, tokens = F.coalesce(text, F.lit("")), (
        split_words(text) if tokens is None else tokens
    )
    counts = (
        F.size(tokens),
        F.length(F.array_join(tokens, "")),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        evaluate_once(
            _lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        ),
        evaluate_once(
            F.transform(tokens, lambda word: F.xxhash64(word)), _count_repeated_words
        ),
    )
    return {
        name: count.cast("bigint") for name, count in zip(STATISTIC_COLUMNS, counts)
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace the columns from ``compute_text_statistics`` on ``docs``."""
    return with_derived_columns(
        docs,
        split_words("text"),
        lambda tokens: compute_text_statistics(F.col("text"), tokens),
    )


def base_rules(stats: Mapping[str, Column]) -> list[QualityRule]:
    """Return rules that reject texts too short or too repetitive to train on."""
    return [
        QualityRule("too_few_words", stats["n_words"] < 20),
        QualityRule(
            "repeated_phrases", 100 * stats["n_repeat_words"] > 30 * stats["n_words"]
        ),
    ]


def standard_rules(stats: Mapping[str, Column] | None = None) -> list[QualityRule]:
    """Return the base rules plus rules adapted from Rae et al. (2021), for any space-delimited language.

    By default each rule computes the text statistics it needs. Pass ``stats`` to reuse existing columns.
    """
    text = F.col("text")
    stats = stats or compute_text_statistics(text)
    n_words = stats["n_words"]
    word_length_out_of_range = evaluate_once(
        F.try_divide(stats["word_chars"], n_words), lambda mean: ~mean.between(2, 15)
    )
    n_non_alpha_words = F.regexp_count(text, F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)"))
    return [
        *base_rules(stats),
        QualityRule("word_length", word_length_out_of_range),
        QualityRule("symbols", 10 * stats["n_symbols"] > n_words),
        QualityRule("repeated_lines", 2 * stats["n_dup_lines"] > F.size(_lines(text))),
        QualityRule("words_without_letters", 5 * n_non_alpha_words > n_words),
        QualityRule(
            "capitals",
            ~text.rlike(r"\p{Ll}") & text.rlike(r"\p{Lu}") & ~text.rlike(r"\p{Lo}"),
        ),
    ]


def estimate_rules(
    sample: DataFrame, rules: Sequence[QualityRule]
) -> list[RuleEstimate]:
    """Profile each rule on a small ``sample`` and return estimates by descending rejection rate per unit cost."""
    with staged(sample.repartition(1), "rule-sample") as staged_sample:

        def profile_predicate(predicate: Column) -> tuple[float, float]:
            start_time = time.perf_counter()
            rejection_rate = (
                staged_sample.coalesce(1)
                .agg(F.try_divide(F.count_if(predicate), F.count("*")))
                .collect()[0][0]
            )
            return rejection_rate or 0.0, time.perf_counter() - start_time

        scan_seconds = min(profile_predicate(F.isnull("text"))[1] for _ in range(2))
        measurements = [(rule, *profile_predicate(rule.fails)) for rule in rules]
    estimates = [
        RuleEstimate(rule, rate, max(seconds - scan_seconds, _CLOCK_RESOLUTION))
        for rule, rate, seconds in measurements
    ]
    return sorted(
        estimates, key=lambda estimate: -estimate.rejection / estimate.seconds
    )


def apply_rules(docs: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Add or replace the columns rejected_by (the name of the first failed rule) and kept on ``docs``."""
    # COALESCE short-circuits at the first non-null value, so Spark skips the remaining rules.
    first_failed_rule = F.coalesce(
        *(F.when(rule.fails, rule.name) for rule in rules), F.lit(None).cast("string")
    )
    return with_derived_columns(
        docs,
        first_failed_rule,
        lambda name: {"rejected_by": name, "kept": name.isNull()},
    )


def run_quality_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] | None = None,
    keep_statistics: bool = False,
    sample_rows: int = 500,
) -> DataFrame:
    """Add rejected_by and kept to ``docs`` (text), applying ``rules`` (default: standard rules) in the cheapest order.

    With ``keep_statistics``, the text statistics are also added to every row, so rules can reuse them. Existing columns
    with these names are replaced. Sampling only determines rule order: every rule applies to every text in full.

    Null and empty texts have no words, so the standard rules reject them. Tied rules keep their input order. Rows are
    evaluated independently, so only the sample is shuffled, IDs and duplicates have no effect, and empty input returns
    an empty result.
    """
    prepare = with_statistics if keep_statistics else lambda df: df
    if rules is None:
        rules = standard_rules(
            {name: F.col(name) for name in STATISTIC_COLUMNS}
            if keep_statistics
            else None
        )
    sample = docs.sample(min(sample_rows / max(docs.count(), 1), 1.0), seed=0)
    return apply_rules(
        prepare(docs),
        [estimate.rule for estimate in estimate_rules(prepare(sample), rules)],
    )


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_repeated_words(hashes: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(hashes) - REPEAT_NGRAM_SIZE + 1)
    ngram_hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(hashes, start, REPEAT_NGRAM_SIZE))
    )

    def compute_duplicate_coverage(ngrams: Column) -> Column:
        ordered = F.sort_array(
            F.transform(
                ngrams,
                lambda ngram, position: F.struct(
                    ngram.alias("window"), position.alias("at")
                ),
            )
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams),
            evaluate_once(
                evaluate_once(ordered, _repeated_starts), _count_covered_words
            ),
        )

    return F.coalesce(
        F.when(
            F.size(hashes) > REPEAT_NGRAM_SIZE,
            evaluate_once(ngram_hashes, compute_duplicate_coverage),
        ),
        F.lit(0),
    )


def _repeated_starts(ordered: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        return (F.get(ordered, index - 1)["window"] == entry["window"]) | (
            F.get(ordered, index + 1)["window"] == entry["window"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(REPEAT_NGRAM_SIZE)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
