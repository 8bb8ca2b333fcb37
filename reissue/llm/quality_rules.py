"""Heuristic quality rules, with results stored in a ledger table as one failure bitmask per document.

The texts are scanned once to compute measurements and evaluate every rule. A policy is just a mask over the failure
bits, so changing it or running a rule ablation never rescans the texts. Most thresholds follow Rae et al. (2021)
and Penedo et al. (2024).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reissue.llm.documents import apply_text_udf
from reissue.llm.measurements import MEASUREMENTS, measure_texts
from reissue.llm.ragged import make_struct_array


@dataclass(frozen=True)
class Rule:
    """``fails_if`` is a SQL predicate over the measurements. Never reuse a ``bit``: stored ledgers depend on it."""

    bit: int
    name: str
    fails_if: str


@dataclass(frozen=True)
class Policy:
    """A versioned set of ``rules``, all of which a document must pass to be kept."""

    version: int
    rules: tuple[Rule, ...]

    def failures(self) -> Column:
        """Return the ledger's ``failure_bits`` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(
            sum({1 << rule.bit for rule in self.rules})
        )

    def keeps(self) -> Column:
        return self.failures() == 0


RULES = (
    TOO_SHORT := Rule(0, "too_short", "n_words < 50"),
    REPETITIVE := Rule(1, "repetitive", "100 * n_repeat_words > 50 * n_words"),
    SYMBOLS := Rule(2, "symbols", "100 * n_symbols > 10 * n_words"),
    SHOUTING := Rule(3, "shouting", "100 * n_capitals > 50 * n_letters"),
    FEW_LETTERS := Rule(4, "few_letters", "100 * n_letters < 60 * word_chars"),
    WORD_LENGTH := Rule(
        5, "word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    DUPLICATE_LINES := Rule(6, "duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
    UNPUNCTUATED := Rule(7, "unpunctuated", "100 * n_ended_lines < 12 * n_lines"),
    TOO_LONG := Rule(8, "too_long", "n_words > 100000"),
)

BASE_POLICY = Policy(1, (TOO_SHORT, REPETITIVE))
STANDARD_POLICY = Policy(
    2, (*BASE_POLICY.rules, SYMBOLS, SHOUTING, FEW_LETTERS, WORD_LENGTH)
)
STRICT_POLICY = Policy(
    3, (*STANDARD_POLICY.rules, DUPLICATE_LINES, UNPUNCTUATED, TOO_LONG)
)


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, all ``MEASUREMENTS`` of its full text, and its ``failure_bits``.

    Null or blank text has all-zero measurements and fails only ``too_short``. Duplicate rows and rows with a null
    ``doc_id`` are measured normally. A value equal to a threshold passes. Empty input produces an empty ledger.
    """
    if len({rule.bit for rule in rules} & set(range(63))) < len(rules):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    measurements = apply_text_udf(
        lambda texts: make_struct_array(**measure_texts(texts)),
        ", ".join(f"{name} long" for name in MEASUREMENTS),
    )
    failure_bits = sum(
        (F.shiftleft(F.expr(rule.fails_if).cast("long"), rule.bit) for rule in rules),
        F.lit(0).cast("long"),
    )
    return (
        docs.select("doc_id", measurements.alias("found"))
        .select("doc_id", "found.*")
        .withColumn("failure_bits", failure_bits)
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add a ``kept`` flag, the ``policy_version`` and the names of each document's ``failed_rules``."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": F.lit(policy.version),
            "failed_rules": _decode_rule_names("failure_bits", policy),
        }
    )


def ablate(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """For each policy rule with any failures, report the effect of removing it and its overlap with other rules.

    ``n_failing`` counts the documents that fail ``rule``. ``n_regained`` and ``words_regained`` count the documents
    that fail only that rule, and their words. ``always_with`` lists the other rules failed by all of the failing
    documents, and ``sometimes_with`` those failed by at least one.
    """
    rules = F.array(
        *(
            F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.bit).alias("bit"))
            for rule in policy.rules
        )
    )
    other_failures = F.col("bits").bitwiseXOR(F.expr("shiftleft(1L, bit)"))
    return (
        ledger.groupBy(policy.failures().alias("bits"))
        .agg(F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words"))
        .select("*", F.inline(rules))
        .filter("getbit(bits, bit) = 1")
        .groupBy("rule")
        .agg(
            F.sum("n_documents").alias("n_failing"),
            F.sum(F.when(other_failures == 0, F.col("n_documents")).otherwise(0)).alias(
                "n_regained"
            ),
            F.sum(F.when(other_failures == 0, F.col("n_words")).otherwise(0)).alias(
                "words_regained"
            ),
            F.bit_and(other_failures).alias("always_with"),
            F.bit_or(other_failures).alias("sometimes_with"),
        )
        .withColumns(
            {
                name: _decode_rule_names(name, policy)
                for name in ("always_with", "sometimes_with")
            }
        )
    )


def compare_policies(ledger: DataFrame, before: Policy, after: Policy) -> DataFrame:
    """Return ``n_documents`` and ``n_words`` grouped by the ``kept_before`` and ``kept_after`` flags."""
    grouped = ledger.groupBy(
        before.keeps().alias("kept_before"), after.keeps().alias("kept_after")
    )
    return grouped.agg(
        F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def _decode_rule_names(bits_col: str, policy: Policy) -> Column:
    return F.array_compact(
        F.array(
            *(
                F.when(F.getbit(bits_col, F.lit(rule.bit)) == 1, rule.name)
                for rule in policy.rules
            )
        )
    )
