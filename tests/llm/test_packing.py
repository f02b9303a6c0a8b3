"""Test that token ids match the reference tokenizer and all pieces are packed with no overlap and little waste."""

import itertools
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotemart.llm import queries
from quotemart.llm.linear_grouping import plan_bins
from quotemart.llm.packing import assemble_sequences, pack_pieces
from quotemart.llm.tokens import TOKEN_ID_DTYPE, tokenize_into_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows


def get_tokenizer_path(name: str = queries.TOKENIZER_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_reference_token_ids(
    texts: list, name: str = queries.TOKENIZER_NAME
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [
        np.array([*encoding.ids, 1], TOKEN_ID_DTYPE).tobytes() for encoding in encodings
    ]


def count_sequences(packed, capacity: int) -> int:
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_bins(counts: dict[int, int], capacity: int, num_groups: int = 64) -> int:
    plan = plan_bins(counts, capacity, num_groups)
    packed_counts = Counter()
    for pattern, num_bins in plan.items():
        assert 0 < sum(length * num_items for length, num_items in pattern) <= capacity
        for length, num_items in pattern:
            packed_counts[length] += num_items * num_bins
    assert packed_counts == counts
    return sum(plan.values())


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    parts = [*map(chr, range(0x460))]
    parts += [
        " ",
        "'s",
        "'LL",
        "It",
        "42",
        "..",
        "<|endoftext|>",
        "e\u0301",
        "語",
        "\u3000",
    ] * 60
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=40)) for _ in range(1500)),
    ]
    texts += [f"a{character}b {character} {character}." for character in parts[:0x460]]
    pieces = tokenize_into_pieces(
        documents(spark, texts), get_tokenizer_path(name), end_id=1, max_tokens=10**6
    )
    assert [
        ids for _, ids in collect_sorted_rows(pieces, "doc_id", "ids")
    ] == encode_reference_token_ids(texts, name)


def test_bin_plan_covers_random_histograms_exactly():
    rng = random.Random(2)
    for capacity in [1, 2, 3, 7, 8, 9, 16, 100, 513] * 8:
        lengths = rng.choices(range(1, capacity + 1), k=rng.randint(0, 40))
        counts = {length: rng.choice([1, 2, 5, 999, 10**11]) for length in lengths}
        count_bins(counts, capacity, rng.choice([1, 5, 24]))


def test_bin_plan_beats_best_fit_decreasing_on_its_worst_case():
    # On this input, best-fit decreasing uses 11 bins for every 9 in the optimal packing.
    assert (
        count_bins({510: 6000, 270: 6000, 260: 6000, 230: 12_000}, 1000) <= 9000 * 1.01
    )


def test_bin_plan_is_near_optimal_for_billions_of_documents():
    lengths = (
        np.random.default_rng(3).lognormal(6.3, 1, 200_000).astype(int).clip(1, 4096)
    )
    counts = {
        length: count * 10**5 for length, count in Counter(lengths.tolist()).items()
    }
    assert count_bins(counts, 4096) <= 1.002 * lengths.sum() * 10**5 / 4096


@pytest.mark.usefixtures("as_if_large")
def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(300)),
        *["same length"] * 200,
    ]
    texts += ["a " * count for count in (62, 63, 64, 127)]
    packed = pack_pieces(
        tokenize_into_pieces(
            with_conflicting_columns(documents(spark, texts)),
            get_tokenizer_path(),
            1,
            64,
        ),
        64,
    )
    restored = defaultdict(dict)
    for row in assemble_sequences(packed).collect():
        bounds = itertools.pairwise([*row.offsets, row.n_tokens])
        for doc_id, piece, (start, end) in zip(
            row.doc_ids, row.pieces, bounds, strict=True
        ):
            restored[doc_id][piece] = row.ids[4 * start : 4 * end]
    expected = encode_reference_token_ids(texts)
    for doc_id, ids in enumerate(expected):
        assert restored[doc_id] == dict(
            enumerate(ids[start : start + 256] for start in range(0, len(ids), 256))
        )
    assert count_sequences(packed, 64) <= 1.01 * sum(map(len, expected)) / 256


def test_sample_documents_match_reference_and_pack_efficiently(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    packed = queries.packed_pieces(spark, sample_dir).toArrow()
    expected = [
        (
            doc["doc_id"],
            start // 4,
            len(ids[start : start + 16_384]) // 4,
            zlib.crc32(ids[start : start + 16_384]),
        )
        for doc, ids in zip(
            docs, encode_reference_token_ids([doc["text"] for doc in docs]), strict=True
        )
        for start in range(0, len(ids), 16_384)
    ]
    assert collect_sorted_rows(
        packed, "doc_id", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert (
        count_sequences(packed, 4096)
        <= math.ceil(sum(row[2] for row in expected) / 4096) + 2
    )


def test_duplicate_pieces_with_null_ids_and_empty_input(spark):
    null_int = F.lit(None).cast("int")
    pieces = spark.range(7).select(
        null_int.alias("doc_id"), null_int.alias("piece"), F.lit(3).alias("length")
    )
    assert count_sequences(pack_pieces(with_conflicting_columns(pieces), 10), 10) == 3
    assert pack_pieces(pieces.limit(0), 10).isEmpty()
    with pytest.raises(ValueError, match="lengths"):
        pack_pieces(pieces, 2)


def test_each_sequence_range_preserves_mixture_of_long_and_short_sources(spark):
    is_book = F.col("id") < 1000
    length = F.when(is_book, 90 + F.col("id") % 11).otherwise(20 + F.col("id") % 31)
    pieces = spark.range(9000).select(
        "id", is_book.alias("is_book"), length.alias("length")
    )
    packed = pack_pieces(pieces, 100, order=["id"])
    book_share = F.sum(F.col("is_book").cast("int") * F.col("length")) / F.sum("length")
    shares_by_range = (
        packed.filter("sequence_id < 3600")
        .groupBy(F.floor(F.col("sequence_id") / 200))
        .agg(book_share)
    )
    overall_share = packed.agg(book_share).first()[0]
    assert [share for _, share in shares_by_range.collect()] == [
        pytest.approx(overall_share, abs=0.03)
    ] * 18
