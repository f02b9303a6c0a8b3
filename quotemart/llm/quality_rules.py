"""Heuristic quality rules, kept as a ledger of failure bits.

The texts are read once. The ledger stores each document's measurements and one bit for every rule that it fails.
A policy is a versioned set of rules and thus a mask, so applying another policy, or asking what a rule costs,
is bitwise arithmetic on the ledger and never touches the texts again.
"""

import functools
import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm.expressions import with_fields
from quotemart.llm.texts import WHITESPACE, mark_repeated_ngrams, map_texts, hash_words
from quotemart.storage.scratch import materialize

_SYMBOLS = b"#*$%&|<>"
_UPPER_CASE = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
# In UTF-8, every code point has exactly one byte that is not among these.
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_PHRASE_WORDS = 3


class TextMetrics(NamedTuple):
    """Counts over a whole text, whose words are the runs of anything but ASCII white space."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_upper_case: int
    n_digits: int


# When each rule fails. Its bit is its place here, so new rules go to the end and stored ledgers stay valid.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "mostly_upper_case": "100 * n_upper_case > 40 * word_chars",
    "mostly_digits": "100 * n_digits > 40 * word_chars",
    "mostly_repeated_lines": "100 * n_dup_lines > 50 * n_lines",
}
RULE_BITS = {name: 1 << place for place, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A document is kept if it fails none of the ``rules``."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def rejects(self) -> Column:
        """The policy's verdict on a row of the ledger."""
        return F.col("failure_bits").bitwiseAND(self.mask) != 0


BASE_POLICY = Policy("1", ("too_few_words", "repeated_phrases"))
_JUNK_RULES = (*BASE_POLICY.rules, "many_symbols", "odd_word_length")
POLICIES = (
    BASE_POLICY,
    Policy("2", (*_JUNK_RULES, "repeated_lines")),
    Policy(
        "3",
        (*_JUNK_RULES, "mostly_upper_case", "mostly_digits", "mostly_repeated_lines"),
    ),
)
CURRENT_POLICY = POLICIES[-1]


def measure(text: bytes) -> TextMetrics:
    """Measure a text.

    ``word_chars`` counts code points. Only lines with a word count, and ``n_dup_lines`` those equal to an earlier
    one. ``n_repeat_words`` counts the words in any run of three that occurs twice or more, the first time included.
    """

    def occurrences(members: bytes) -> int:
        return len(text) - len(text.translate(None, members))

    words = hash_words(text.split())
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextMetrics(
        n_words=len(words),
        word_chars=len(text) - occurrences(WHITESPACE + _CONTINUATION_BYTES),
        n_symbols=occurrences(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=int(mark_repeated_ngrams(words, _PHRASE_WORDS).sum()),
        n_lines=len(lines),
        n_upper_case=occurrences(_UPPER_CASE),
        n_digits=occurrences(_DIGITS),
    )


def build_quality_metrics(docs: DataFrame) -> DataFrame:
    """A stored row per row of ``docs``: ``doc_id``, the measurements, and the ``failure_bits`` of all rules.

    A null text has no words, and so fails for too few. Every row is measured by itself, whatever its id, and other
    columns are ignored. Write the result somewhere to keep the ledger beyond the application.
    """
    result_type = (
        f"struct<{', '.join(f'{name}: bigint' for name in TextMetrics._fields)}>"
    )
    measured = with_fields(
        docs.select("doc_id", "text"), map_texts(F.col("text"), result_type, measure)
    ).drop("text")
    bits = (
        F.when(F.expr(RULES[name]), bit).otherwise(0).cast("bigint")
        for name, bit in RULE_BITS.items()
    )
    return materialize(
        measured.withColumn(
            "failure_bits", functools.reduce(lambda a, b: a.bitwiseOR(b), bits)
        )
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept``, the ``policy_version``, and the ``failed_rules`` of that policy, separated by commas."""
    names = (
        F.when(F.col("failure_bits").bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    )
    return ledger.withColumns(
        {
            "kept": ~policy.rejects(),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *names),
        }
    )


def compute_ablations(
    ledger: DataFrame, policies: Iterable[Policy] = (CURRENT_POLICY,)
) -> DataFrame:
    """One row per policy and rule: what the policy keeps with that rule and without it. None for an empty ledger.

    The ledger is first reduced to one row for each combination of failures that occurs.
    """
    combinations = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    cases = [
        F.struct(*map(F.lit, (policy.version, policy.mask, name, bit))).cast(
            "struct<policy_version: string, mask: bigint, rule: string, bit: bigint>"
        )
        for policy in policies
        for name, bit in RULE_BITS.items()
    ]
    bits = F.col("failure_bits")
    mask = F.col("mask")
    bit = F.col("bit")

    def passing(rules: Column, amount: str) -> Column:
        return F.sum(F.when(bits.bitwiseAND(rules) == 0, F.col(amount)).otherwise(0))

    with_rule = mask.bitwiseOR(bit)
    without_rule = mask.bitwiseAND(F.bitwise_not(bit))
    return (
        combinations.select("*", F.inline(F.array(*cases)))
        .groupBy(
            "policy_version", "rule", (mask.bitwiseAND(bit) != 0).alias("in_policy")
        )
        .agg(
            (F.sum("documents") - passing(bit, "documents")).alias("failing"),
            passing(with_rule, "documents").alias("kept_with"),
            passing(without_rule, "documents").alias("kept_without"),
            (passing(without_rule, "words") - passing(with_rule, "words")).alias(
                "words_at_stake"
            ),
        )
    )
