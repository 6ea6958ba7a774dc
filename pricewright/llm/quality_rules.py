"""Heuristic quality filters, recorded as a failure bitmask per document. Uses no Python UDFs.

Metrics are computed once and stored with one bit per failed rule, so policy changes and rule
ablations never rescan the text. Most thresholds follow
Rae et al. (2021), "Scaling Language Models: Methods, Analysis & Insights from Training Gopher".
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    col,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pricewright.llm.documents import (
    WHITESPACE,
    WORD_PATTERN,
    expand_struct,
    bind_once,
    text_or_empty,
)
from pricewright.sources.files import save_table

# Failure condition per rule. Order determines the bit, so append new rules to keep stored masks valid.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_words": "n_words > 100000",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "repeated_line_text": "100 * dup_line_chars > 20 * line_chars",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "shouting": "100 * n_capitals > 50 * word_chars",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A named set of rules, all of which a document must pass."""

    version: str
    rules: frozenset[str]

    def __post_init__(self) -> None:
        if unknown_rules := sorted(self.rules - RULES.keys()):
            raise ValueError(
                f"policy {self.version} names unknown rules: {', '.join(unknown_rules)}"
            )

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in self.rules)

    def keeps(self) -> Column:
        """Return a predicate that is true for metrics rows that pass this policy."""
        return col("failure_bits").bitwiseAND(self.mask) == 0


MINIMAL_POLICY = QualityPolicy(
    "minimal-1", frozenset({"few_words", "repeated_phrases"})
)
# Line deduplication handles repeated lines, and being long is no reason to reject a document.
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    frozenset(RULES) - {"many_words", "repeated_lines", "repeated_line_text"},
)
STRICT_POLICY = QualityPolicy("strict-1", frozenset(RULES))
POLICIES = (MINIMAL_POLICY, STANDARD_POLICY, STRICT_POLICY)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add ``failure_bits`` and every metric used by the rules to ``docs``.

    Words are delimited by ASCII whitespace, and blank lines are ignored. Null or empty text has
    all metrics at 0 and fails only ``few_words``. Each row is evaluated in full and independently,
    so ids may be null or duplicated. Other columns are preserved unless an output column has the
    same name, and empty input produces empty output.
    """
    text = text_or_empty()
    split_text = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: _strip_whitespace(line) != "").alias(
            "lines"
        ),
    )
    metrics = expand_struct(
        docs,
        bind_once(
            split_text, lambda parts: _text_metrics(text, parts.words, parts.lines)
        ),
    )
    failure_bits = (
        when(expr(RULES[rule]), bit).otherwise(0) for rule, bit in RULE_BITS.items()
    )
    return metrics.withColumn(
        "failure_bits", reduce(operator.add, failure_bits).cast("long")
    )


def save_quality_metrics(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write the quality metrics of ``docs``, without ``text``, and return the written table."""
    return save_table(compute_quality_metrics(docs).drop("text"), output_dir)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept``, the ``policy`` version and that policy's ``failed_rules`` to ``metrics``."""
    failed_rules = [
        when(col("failure_bits").bitwiseAND(bit) != 0, rule)
        for rule, bit in RULE_BITS.items()
        if rule in policy.rules
    ]
    result_columns = {
        "kept": policy.keeps(),
        "policy": lit(policy.version),
        "failed_rules": array_compact(array(*failed_rules).cast("array<string>")),
    }
    return metrics.withColumns(result_columns)


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Report what each rule of each policy rejects and what disabling it would recover.

    ``n_kept`` documents pass the policy, and ``n_failed`` fail the rule. Of the latter,
    ``n_regained`` (with ``words_regained`` words) fail no other rule of the policy.
    ``implied_bits`` is the bitmask of the policy's other rules that always fail when this one does.
    Empty input produces no rows.
    """
    policy_rules = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule).alias("rule"),
            lit(RULE_BITS[rule]).alias("bit"),
            col("failure_bits").bitwiseAND(policy.mask).alias("failed"),
        )
        for policy in policies
        for rule in sorted(policy.rules)
    ]
    counts_by_mask = metrics.groupBy("failure_bits").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    return (
        counts_by_mask.select("n_docs", "n_words", inline(array(*policy_rules)))
        .groupBy("policy", "rule")
        .agg(
            expr("sum(IF(failed = 0, n_docs, 0)) AS n_kept"),
            expr("sum(IF((failed & bit) != 0, n_docs, 0)) AS n_failed"),
            expr("sum(IF(failed = bit, n_docs, 0)) AS n_regained"),
            expr("sum(IF(failed = bit, n_words, 0)) AS words_regained"),
            expr(
                "bit_and(failed & ~bit) FILTER (WHERE (failed & bit) != 0) AS implied_bits"
            ),
        )
    )


def _text_metrics(text: Column, words: Column, lines: Column) -> Column:
    distinct_lines = array_distinct(lines)
    metrics = {
        "n_words": size(words),
        "word_chars": _count_chars(words),
        "n_symbols": _count_matching_chars(text, "[#*$%&|<>]+"),
        "n_dup_lines": size(lines) - size(distinct_lines),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": size(lines),
        "line_chars": _count_chars(lines),
        "dup_line_chars": _count_chars(lines) - _count_chars(distinct_lines),
        "n_letterless_words": size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))),
        "n_bullet_lines": size(F.filter(lines, _is_bullet)),
        "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        "n_capitals": _count_matching_chars(text, r"\p{Lu}+"),
    }
    return struct(
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def _count_repeated_ngram_words(words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent, so this takes O(n log n) per row.
    """

    def build_ngram(word: Column, start: Column) -> Column:
        phrase = concat_ws(" ", word, *(words[start + i] for i in range(1, ngram_size)))
        return struct(phrase.alias("phrase"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(ngrams, i - 1)
            next_ngram = get(ngrams, i + 1)
            return (ngram.phrase == prev_ngram.phrase) | (
                ngram.phrase == next_ngram.phrase
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(ngram_size))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    start_words = F.slice(words, 1, greatest(size(words) - (ngram_size - 1), lit(0)))
    return bind_once(
        bind_once(
            sort_array(transform(start_words, build_ngram)), find_duplicate_starts
        ),
        count_covered_words,
    )


def _strip_whitespace(line: Column) -> Column:
    return btrim(line, lit(WHITESPACE))


def _is_bullet(line: Column) -> Column:
    return left(_strip_whitespace(line), lit(1)).isin("-", "*", "•", "‣", "◦")


def _ends_with_ellipsis(line: Column) -> Column:
    return _strip_whitespace(line).endswith("...") | _strip_whitespace(line).endswith(
        "…"
    )


def _count_chars(strings: Column) -> Column:
    return length(array_join(strings, ""))


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return _count_chars(regexp_extract_all(text, lit(pattern), 0))
