"""Test that mixing matches earliest-deadline-first scheduling, with every source less than one block off its share."""

import itertools
import math
from collections import Counter
from fractions import Fraction
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from quotemart.llm import mixing, pfair
from quotemart.llm.mixing import (
    Mixture,
    build_balanced_mixture,
    build_mixed_corpus,
    schedule_documents,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import get_query_plan, collect_sorted_rows


def corpus(spark, counts: dict):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return table(
        spark,
        "documents",
        [(n, "", "en", source, 1 + n % 9) for n, source in enumerate(sources)],
    )


def earliest_deadline_first(weights: dict):
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    block_counts = Counter()
    for slot in itertools.count():
        released = [
            source
            for source in shares
            if math.floor(block_counts[source] / shares[source]) <= slot
        ]
        source = min(
            released,
            key=lambda source: math.ceil((block_counts[source] + 1) / shares[source]),
        )
        yield slot, source, block_counts[source]
        block_counts[source] += 1
        assert all(
            abs(block_counts[source] - share * (slot + 1)) < 1
            for source, share in shares.items()
        )


@pytest.mark.usefixtures("as_if_large")
def test_stream_is_fair_and_ends_when_a_source_is_exhausted(spark):
    weights = {"hot": 17, None: 1, "b": 1, "c": 1, "d": 3}
    docs = corpus(
        spark, {"hot": 900, None: 200, "b": 40, "c": 200, "d": 200, "unwanted": 7}
    )
    scheduled = (
        schedule_documents(
            with_conflicting_columns(docs), Mixture(weights, block_size=2)
        )
        .toArrow()
        .to_pylist()
    )
    stream = sorted(
        (row for row in scheduled if row["selected"]), key=lambda row: row["position"]
    )

    expected = itertools.takewhile(
        lambda step: step[1:] != ("b", 20), earliest_deadline_first(weights)
    )
    assert [(row["slot"], row["source"], row["block"]) for row in stream[::2]] == list(
        expected
    )
    assert [row["position"] for row in stream] == list(range(len(stream)))
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in stream)
    assert sorted(row["doc_id"] for row in scheduled) == list(range(1547))
    assert {
        (row["slot"], row["selected"])
        for row in scheduled
        if row["source"] == "unwanted"
    } == {(None, False)}


def test_weights_can_apply_to_document_sizes(spark):
    docs = corpus(spark, {"a": 600, "b": 600})
    scheduled = schedule_documents(
        docs, Mixture({"a": 3, "b": 1}, block_size=50, slots=40), F.col("n_chars")
    )
    chars_by_source = (
        scheduled.filter("selected")
        .join(docs.drop("source"), "doc_id")
        .groupBy("source")
        .sum("n_chars")
    )
    assert collect_sorted_rows(chars_by_source) == [
        ("a", pytest.approx(1500, abs=9)),
        ("b", pytest.approx(500, abs=9)),
    ]
    assert "Python" not in get_query_plan(scheduled)


def test_balanced_mixture_keeps_small_sources_and_downsamples_large_ones(spark):
    docs = corpus(spark, {"hot": 699, "middle": 200, "small": 100, None: 1})
    mixture = build_balanced_mixture(docs, budget=0.6, block_size=1)
    assert mixture == Mixture(
        {None: 1, "hot": 299, "middle": 200, "small": 100}, 1, 600
    )
    sources = [row.source for row in build_mixed_corpus(docs, mixture).collect()]
    assert sources == [
        source
        for _, source, _ in itertools.islice(
            earliest_deadline_first(mixture.weights), 600
        )
    ]


def test_unlisted_sources_share_one_weight(spark):
    docs = corpus(
        spark, {"hot": 300, None: 1, **{f"site {number}": 2 for number in range(50)}}
    )
    stream = build_mixed_corpus(docs, Mixture({"hot": 5}, others=2)).collect()
    expected = itertools.takewhile(
        lambda step: step[1:] != (False, 101),
        earliest_deadline_first({True: 5, False: 2}),
    )
    assert [row.source == "hot" for row in stream] == [
        is_hot for _, is_hot, _ in expected
    ]


@pytest.mark.parametrize("site_documents", [1, 3])
def test_long_tail_mixture_meets_budget_without_empty_slots(spark, site_documents):
    sites = {
        f"site {number}": site_documents for number in range(900 // site_documents)
    }
    docs = corpus(spark, {"hot": 2000, "middle": 1100, **sites})
    with patch.object(mixing, "MAX_SOURCES", 100):
        mixture = build_balanced_mixture(docs, budget=0.5, block_size=2)
    weights = {
        "hot": 275,
        "middle": 275,
        **dict.fromkeys(sites, math.ceil(site_documents / 2)),
    }
    assert mixture == Mixture(weights, block_size=2, slots=sum(weights.values()))
    stream = schedule_documents(docs, mixture).filter("selected").collect()
    assert {row.slot for row in stream} == set(range(mixture.slots))
    assert len({row.position for row in stream}) == 2000
    docs_per_slot = Counter(row.slot for row in stream)
    assert {row.position for row in stream} == {
        2 * slot + n for slot, count in docs_per_slot.items() for n in range(count)
    }
    assert Counter(row.source for row in stream) == {"hot": 550, "middle": 550, **sites}


@pytest.mark.parametrize("site_documents", [8, 48])
def test_many_sources_keep_individual_shares_at_any_size(spark, site_documents):
    sites = {f"site {number}": site_documents for number in range(400)}
    docs = corpus(spark, {"hot": 100 * site_documents, **sites})
    stream = (
        schedule_documents(docs, build_balanced_mixture(docs))
        .filter("selected")
        .collect()
    )
    assert Counter(row.source for row in stream) == {"hot": site_documents, **sites}
    assert {row.target_share for row in stream} == {1 / 401}
    assert sorted(row.position for row in stream) == list(range(401 * site_documents))
    assert all(
        401 * row.block
        == row.release
        <= row.slot
        < row.deadline
        == 401 * (row.block + 1)
        for row in stream
    )


def test_small_source_is_fully_selected_in_large_corpus(spark):
    docs = corpus(spark, {"hot": 21_932, "small": 68})
    counts_by_source = (
        schedule_documents(docs, build_balanced_mixture(docs))
        .filter("selected")
        .groupBy("source")
        .count()
    )
    assert collect_sorted_rows(counts_by_source) == [("hot", 17_532), ("small", 68)]


@pytest.mark.parametrize("supplies", [{"only": 101}, {"a": 110, "b": 90}])
def test_drops_only_documents_exceeding_equal_share(spark, supplies):
    docs = corpus(spark, supplies)
    stream = build_mixed_corpus(docs, build_balanced_mixture(docs)).collect()
    assert Counter(row.source for row in stream) == dict.fromkeys(
        supplies, min(supplies.values())
    )


def test_segmented_schedule_matches_single_pass(spark):
    sizes = [700, 331, 331, 90, 57, 57, 57, *range(1, 25), *[1, 2, 3] * 9]
    docs = corpus(
        spark,
        {
            None: 5,
            "": 6,
            **{f"site {number}": size for number, size in enumerate(sizes)},
        },
    )
    mixture = build_balanced_mixture(docs, budget=1, block_size=1)
    with patch.object(pfair, "_SEGMENT_SLOTS", 7):
        scheduled = collect_sorted_rows(
            schedule_documents(docs, mixture).filter("selected"),
            "slot",
            "source",
            "block",
        )
    assert scheduled == list(
        itertools.islice(earliest_deadline_first(mixture.weights), sum(sizes) + 11)
    )


def test_preserves_rows_with_null_and_duplicate_ids(spark):
    docs = with_conflicting_columns(
        table(spark, "documents", [(None,), (1, "x", "en", "a")] * 2)
    )
    assert collect_sorted_rows(
        build_mixed_corpus(docs, build_balanced_mixture(docs, budget=1))
    ) == collect_sorted_rows(docs)


def test_no_documents(spark):
    docs = corpus(spark, {})
    assert schedule_documents(docs, build_balanced_mixture(docs)).isEmpty()


@pytest.mark.parametrize("weights", [{"a": 0}, {"a": 1.5}, {"a": 10**6}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mixture(weights)
