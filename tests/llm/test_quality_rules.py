"""Tests for quality metrics against a reference, and policies and ablations on saved metrics."""

from __future__ import annotations

from collections import Counter

import pytest

from pricewright.llm import quality_rules
from pricewright.llm.quality_rules import (
    MINIMAL_POLICY,
    RULE_BITS,
    STANDARD_POLICY,
    STRICT_POLICY,
    QualityPolicy,
)
from tests.llm.corpus import (
    make_docs_df,
    collect_in_input_order,
    numbered,
    make_edge_case_docs,
    generate_text,
    split_on_whitespace,
)

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# For each rule, a text that fails it.
FAILING_TEXTS = {
    "few_words": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(2, 30)} {generate_text(2, 30)}",
    "many_words": generate_text(3, 100_001),
    "short_words": " ".join(a + b for a in "abcdefgh" for b in "abcdefgh"),
    "long_words": generate_text(4, 60).replace(" ", "abcdefghij "),
    "many_symbols": generate_text(5, 60).replace(" ", "# "),
    "repeated_lines": "a\n" * 3 + generate_text(6, 60),
    "repeated_line_text": "\n".join(generate_text(n, 15) for n in (7, 8, 9, 7)),
    "few_letters": f"{generate_text(10, 50)} {' '.join(map(str, range(1000, 1020)))}",
    "bullet_lines": "\n".join(f" • {generate_text(n, 20)}" for n in range(4)),
    "ellipsis_lines": "\n".join(f"{generate_text(n, 20)}... " for n in range(4)),
    "shouting": generate_text(11, 60).upper(),
}


def reference_measurements(text: str | None) -> tuple[int, ...]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        k + offset
        for k, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    docs = make_docs_df(
        spark,
        enumerate([*FAILING_TEXTS.values(), generate_text(1, 50), None, "NO NO NO NO"]),
    )
    return quality_rules.save_quality_metrics(
        docs, str(tmp_path_factory.mktemp("ledger"))
    )


def test_metrics_match_reference(spark):
    docs = [
        *make_edge_case_docs(),
        (40, "a b c x a b c A b c"),
        (41, "x\n \n \nx\nx\r\n<$> 100%|"),
    ]
    rows = collect_in_input_order(
        quality_rules.compute_quality_metrics(numbered(spark, docs, "n_words"))
    )
    actual = [tuple(row[name] for name in MEASUREMENTS) for row in rows]
    assert actual == [reference_measurements(text) for _, text in docs]


def test_each_rule_flags_its_failing_text_and_passes_clean_text(ledger):
    assert "text" not in ledger.columns
    *failing, clean, null, _ = sorted(
        quality_rules.apply_policy(ledger, STRICT_POLICY).collect()
    )
    assert [row.failed_rules for row in failing] == [[rule] for rule in FAILING_TEXTS]
    assert [row.failure_bits for row in failing] == list(RULE_BITS.values())
    assert (clean.kept, clean.policy, null.failed_rules) == (
        True,
        "strict-1",
        ["few_words"],
    )


def test_ablations_match_applying_policy_without_rule(ledger):
    docs = ledger.collect()
    report = {
        (row.policy, row.rule): row
        for row in quality_rules.compute_rule_ablations(ledger).collect()
    }
    for policy in (MINIMAL_POLICY, STANDARD_POLICY, STRICT_POLICY):
        passing_docs = {doc for doc in docs if not doc.failure_bits & policy.mask}
        for rule in policy.rules:
            ablated, row = (
                QualityPolicy("", policy.rules - {rule}),
                report[policy.version, rule],
            )
            regained = {
                doc for doc in docs if not doc.failure_bits & ablated.mask
            } - passing_docs
            assert (row.n_kept, row.n_regained) == (len(passing_docs), len(regained))
            assert row.words_regained == sum(doc.n_words for doc in regained)
            assert row.n_failed == sum(
                bool(doc.failure_bits & RULE_BITS[rule]) for doc in docs
            )


def test_unknown_rule_raises():
    with pytest.raises(ValueError, match="rudeness"):
        QualityPolicy("mine", frozenset({"rudeness"}))


def test_empty_input_and_plan_has_no_python_udfs_or_shuffle(spark, capsys):
    assert (
        quality_rules.compute_rule_ablations(
            quality_rules.compute_quality_metrics(make_docs_df(spark, []))
        ).count()
        == 0
    )
    docs = spark.range(2).selectExpr("id AS doc_id", "string(id) AS text")
    quality_rules.apply_policy(quality_rules.compute_quality_metrics(docs)).where(
        "kept"
    ).explain()
    plan = capsys.readouterr().out
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas", "Exchange"))
