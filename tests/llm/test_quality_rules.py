"""Tests that quality metrics match their SQL definition and ablations match applying the modified policies."""

import random

import pytest

from quotemart.definitions import get_query_sql
from quotemart.llm import queries
from quotemart.llm.quality_rules import (
    POLICIES,
    RULE_BITS,
    compute_ablations,
    apply_policy,
    build_quality_metrics,
    measure,
)
from quotemart.llm.tables import read_corpus
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    run_sql_on_dataframes,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def corpus_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Write the sample documents plus synthetic ones that fail the rarely triggered rules."""
    output_dir = tmp_path_factory.mktemp("corpus")
    filler = generate_text(random.Random(1), 30_000)
    low_quality_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(map(str, range(1000, 1100))),
        f"{filler}\nmenu\nmenu\nmenu",
        filler + filler[:900],
    ]
    docs = read_corpus(spark, sample_dir, "documents").union(
        table(spark, "documents", enumerate(low_quality_texts, -100))
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    return str(output_dir)


def test_rule_verdicts_match_sql_definition(spark, corpus_dir):
    expected = run_sql_on_dataframes(
        get_query_sql(queries.rule_verdicts),
        documents=read_corpus(spark, corpus_dir, "documents"),
    )
    assert_same_rows(queries.rule_verdicts(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("text", "covered"),
    [("a a a", 0), ("a a a a", 4), ("a b c x a b c", 6), ("a b c A b c", 0)],
)
def test_repeated_word_count_includes_first_occurrence_and_overlaps(text, covered):
    assert measure(text.encode()).n_repeat_words == covered


def test_ablations_match_brute_force_counts(spark, corpus_dir):
    metrics = collect_sorted_rows(
        queries.rule_verdicts(spark, corpus_dir), "failure_bits", "n_words"
    )

    def get_passing_word_counts(rules: set[str]) -> list[int]:
        return [
            n_words
            for failure_bits, n_words in metrics
            if not any(failure_bits & RULE_BITS[rule] for rule in rules)
        ]

    expected = []
    for policy in POLICIES:
        for rule in RULE_BITS:
            with_rule = get_passing_word_counts({*policy.rules, rule})
            without_rule = get_passing_word_counts(set(policy.rules) - {rule})
            counts = (
                len(metrics) - len(get_passing_word_counts({rule})),
                len(with_rule),
                len(without_rule),
                sum(without_rule) - sum(with_rule),
            )
            expected.append((policy.version, rule, rule in policy.rules, *counts))
    assert collect_sorted_rows(queries.rule_ablations(spark, corpus_dir)) == sorted(
        expected
    )
    assert all(failure_count for _, _, _, failure_count, *_ in expected)


def test_policy_uses_only_precomputed_metrics_and_handles_edge_cases(spark):
    docs = with_conflicting_columns(
        table(spark, "documents", [(None, None), (1, "x"), (1, "x")])
    )
    verdicts_df = apply_policy(build_quality_metrics(docs), POLICIES[0])
    assert collect_sorted_rows(verdicts_df, "doc_id", "kept", "failed_rules") == [
        (doc_id, False, "too_few_words") for doc_id in (None, 1, 1)
    ]
    assert "Python" not in get_query_plan(verdicts_df)
    assert compute_ablations(build_quality_metrics(docs.limit(0))).isEmpty()
