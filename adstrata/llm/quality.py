"""Filter out low-quality documents with cost-ordered rules, using only native Spark expressions."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from adstrata.llm.batches import text_or_empty
from adstrata.llm.frames import bind

WINDOW_WORDS = 8

_WORD = r"[^\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _count_characters(text: Column, character_class: str) -> Column:
    return length(regexp_replace(text, f"[^{character_class}]+", ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))


def _count_duplicate_lines(text: Column) -> Column:
    return bind(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of ``WINDOW_WORDS`` words.

    Most texts have no duplicate n-gram hashes and short-circuit to zero. For the rest, n-grams are
    built as strings and sorted so that duplicates are adjacent.
    """
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_words, next_words = (
                get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_non_overlapping(start: Column, index: Column) -> Column:
            return least(get(duplicate_starts, index + 1) - start, lit(WINDOW_WORDS))

        return aggregate(
            transform(duplicate_starts, count_non_overlapping),
            lit(0),
            lambda acc, n: acc + n,
        )

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    sorted_ngrams = sort_array(transform(starts, build_ngram_struct))
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(size(array_distinct(hashes)) > size(words) - WINDOW_WORDS, 0)
        .otherwise(
            bind(bind(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )
    )


# Text metrics available to rules. Words are separated by ASCII whitespace.
METRICS: Mapping[str, Callable[[Column], Column]] = {
    "n_chars": length,
    "n_words": lambda text: size(_words(text)),
    "word_chars": lambda text: length(regexp_replace(text, r"[\x20\x09-\x0D]+", "")),
    "n_symbols": lambda text: _count_characters(text, "#*$%&|<>"),
    "n_digits": lambda text: _count_characters(text, "0-9"),
    "n_capitals": lambda text: _count_characters(text, r"\p{Lu}"),
    "n_lines": lambda text: size(_non_blank_lines(text)),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": lambda text: bind(_words(text), _count_repeated_words),
}


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document if the ``rejects`` predicate is true for the metrics in ``measures``."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]

    def condition(self, precomputed: Sequence[str] = ()) -> Column:
        """Build the rejection predicate, reusing existing columns for ``precomputed`` metrics."""
        values = (
            col(name) if name in precomputed else _compute_metric(name)
            for name in self.measures
        )
        return self.rejects(*values)


def max_percent_rule(
    name: str, numerator: str, denominator: str, max_percent: int
) -> QualityRule:
    """Build a rule that rejects texts in which one metric exceeds a percentage of another."""

    def exceeds_threshold(count_col: Column, total_col: Column) -> Column:
        return bind(
            count_col,
            lambda count: (count > 0) & (100 * count > max_percent * total_col),
        )

    return QualityRule(name, (numerator, denominator), exceeds_threshold)


TOO_SHORT = QualityRule("too_short", ("n_words",), lambda words: words < 20)
REPETITIVE = max_percent_rule("repetitive", "n_repeat_words", "n_words", 30)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    max_percent_rule("duplicate_lines", "n_dup_lines", "n_lines", 50),
    max_percent_rule("symbols", "n_symbols", "n_words", 25),
    max_percent_rule("digits", "n_digits", "n_chars", 40),
    max_percent_rule("shouting", "n_capitals", "n_chars", 40),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and cost in seconds per document, measured on a sample."""

    rule: QualityRule
    rejected: float
    seconds: float


def estimate_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 2000
) -> list[RuleEstimate]:
    """Benchmark each rule separately on a cached random sample of about ``sample_rows`` documents.

    The runtime of a baseline job that only scans the sample is subtracted. Each rule's cost is
    floored at 5% of the baseline, since smaller differences are noise.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select("text").sample(fraction, seed=0).repartition(4).persist()

    def time_filter(condition: Column) -> tuple[int, float]:
        start_time = time.perf_counter()
        return sample.filter(condition).count(), time.perf_counter() - start_time

    try:
        n_rows = max(sample.count(), 1)
        _, baseline = time_filter(octet_length("text") > 0)
        measurements = [time_filter(rule.condition()) for rule in rules]
    finally:
        sample.unpersist()
    return [
        RuleEstimate(
            rule, n_rejected / n_rows, max(seconds - baseline, baseline / 20) / n_rows
        )
        for rule, (n_rejected, seconds) in zip(rules, measurements)
    ]


def rank_rules(estimates: Sequence[RuleEstimate]) -> list[QualityRule]:
    """Sort rules by rejections per second, descending, breaking ties by lower cost."""
    ranked = sorted(
        estimates,
        key=lambda estimate: (-estimate.rejected / estimate.seconds, estimate.seconds),
    )
    return [estimate.rule for estimate in ranked]


def first_rejection(
    rules: Sequence[QualityRule], precomputed: Sequence[str] = ()
) -> Column:
    """Return the name of the first failing rule, or null. Later rules aren't evaluated."""
    rejection_reasons = (when(rule.condition(precomputed), rule.name) for rule in rules)
    return coalesce(*rejection_reasons, lit(None).cast("string"))


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the metrics named in ``report`` to every document.

    Rule order depends on measured runtimes. It can change which of several failed rules is
    reported in ``rejected_by``, but never affects ``kept``.

    Only the sample is shuffled, and rows are evaluated independently, so duplicate rows, null ids
    and empty input need no special handling. Null text is treated as empty, which is too short.
    """
    ranked_rules = rank_rules(estimate_rules(docs, rules))
    return (
        docs.withColumns({name: _compute_metric(name) for name in report})
        .withColumn("rejected_by", first_rejection(ranked_rules, report))
        .withColumn("kept", col("rejected_by").isNull())
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the documents that ``evaluate_quality`` marks as kept, unchanged."""
    return docs.filter(
        first_rejection(rank_rules(estimate_rules(docs, rules))).isNull()
    )


def _compute_metric(name: str) -> Column:
    return METRICS[name](text_or_empty()).cast("long")
