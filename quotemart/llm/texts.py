"""Text processing helpers that run inside Spark tasks. Words are split on ASCII whitespace."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

WHITESPACE = b" \t\n\v\f\r"
_BYTES_PER_CHUNK = 2 * 1024**2
# The odd 64-bit integer nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

TextFunction = Callable[[bytes], object]
ChunkFunction = Callable[[pa.Array], pa.Array]


def map_texts(text: Column, result_type: str, func: TextFunction) -> Column:
    """Apply ``func`` to each text's UTF-8 bytes in an Arrow UDF. Null texts are treated as empty."""
    return map_texts_with_setup(text, result_type, lambda: func)


def map_texts_with_setup(
    text: Column, result_type: str, func_factory: Callable[[], TextFunction]
) -> Column:
    """Like ``map_texts``, but build the function once per task by calling ``func_factory``."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def make_chunk_func() -> ChunkFunction:
        func = func_factory()
        return lambda chunk: pa.array(
            [func(value.as_py()) for value in chunk], arrow_type
        )

    return map_text_chunks(
        F.coalesce(text.cast("binary"), F.lit(b"")), result_type, make_chunk_func
    )


def map_text_chunks(
    text: Column, result_type: str, func_factory: Callable[[], ChunkFunction]
) -> Column:
    """Apply a function, built once per task by ``func_factory``, to non-null texts in chunks of a few megabytes.

    Spark's Arrow batches can be many times larger, and a worker retains its peak memory allocation.
    """

    @F.arrow_udf(result_type)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch).to_numpy()) // _BYTES_PER_CHUNK
            )
            for start, end in itertools.pairwise(
                [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
            ):
                yield func(batch[start:end])
                pa.default_memory_pool().release_unused()

    return process_chunks(text)


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each word n-gram."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(n):
        hashes = (hashes ^ word_hashes[offset : offset + count]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def mark_repeated_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a boolean mask of the words covered by an n-gram that occurs more than once in the text."""
    ngram_hashes = hash_ngrams(word_hashes, n)
    order = ngram_hashes.argsort()
    sorted_hashes = ngram_hashes[order]
    duplicate_indices = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    starts = order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    covered = np.zeros(len(word_hashes), bool)
    for offset in range(n):
        covered[starts + offset] = True
    return covered
