"""Test connected components of near-duplicate texts against a brute-force pairwise comparison."""

import itertools
import random
from unittest.mock import patch

import numpy as np
import pytest

from quotemart.llm import minhash, queries
from quotemart.llm.minhash import (
    MinMaxHash,
    drop_near_duplicates,
    compute_min_max_signature,
    find_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows


def brute_force_dedup(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {}
    for doc_id, text in sorted(texts.items()):
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    def is_similar(left: int, right: int) -> bool:
        overlap = len(shingles[left] & shingles[right])
        return overlap > 0 and 4 * overlap >= 3 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        )

    roots = find_connected_components(
        shingles,
        (pair for pair in itertools.combinations(shingles, 2) if is_similar(*pair)),
    )
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_sample_documents_match_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    assert collect_sorted_rows(
        queries.text_duplicates(spark, sample_dir)
    ) == brute_force_dedup(texts)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_buckets_with_false_positives_match_brute_force(spark):
    rng = random.Random(1)
    base = generate_text(rng, 150)
    template = generate_text(rng, 80)
    long_text = generate_text(rng, 6000)
    texts = [apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(120)] + [
        base.upper()
    ] * 100
    texts += [
        f"{template} {generate_text(rng, rng.randint(5, 40))}" for _ in range(120)
    ]
    texts += itertools.accumulate(
        range(30),
        lambda text, _: apply_random_edits(rng, text, 2),
        initial=generate_text(rng, 100),
    )
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        long_text[:20_000],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    with patch.object(minhash, "_TILE_SHINGLES", 20_000):
        assert collect_sorted_rows(
            find_near_duplicates(documents(spark, texts))
        ) == brute_force_dedup(dict(enumerate(texts)))


def test_texts_sharing_only_boilerplate_skip_tiled_comparison(spark):
    rng = random.Random(2)
    template = generate_text(rng, 84)
    docs = documents(
        spark, [f"{template} {generate_text(rng, 20)}" for _ in range(200)]
    )
    with patch.object(
        minhash, "_confirmed_links", wraps=minhash._confirmed_links
    ) as confirmed_links_spy:
        assert find_near_duplicates(docs).filter("kept").count() == 200
    assert confirmed_links_spy.call_count == 1


def test_threshold_boundary_short_texts_and_null_or_duplicate_ids(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A\tb c  d e f g h"),
        (3, "a b c d e f"),
        (4, "É x"),
        (5, "é x"),
        (6, "x É"),
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        (8, " TWICE "),
        (None, "twice"),
        (9, None),
        (9, None),
    ]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated, "doc_id")] == [
        None,
        1,
        3,
        4,
        5,
        6,
        7,
        9,
    ]


def test_no_documents(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    rng = np.random.default_rng(3)
    multipliers, offsets = rng.integers(2**32, size=(2, 4000), dtype=np.uint32)
    shingles = MinMaxHash().shingles(generate_text(random.Random(3), 5004).encode())
    first, second = (
        compute_min_max_signature(subset, multipliers | 1, offsets)
        for subset in (shingles[:4000], shingles[1000:])
    )
    assert (first == second).reshape(2, -1).mean(axis=1) == pytest.approx(
        [0.6, 0.6], abs=0.025
    )
