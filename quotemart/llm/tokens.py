"""Tokenize documents, storing token ids as binary values of little-endian unsigned 32-bit integers."""

import json
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotemart.llm.expressions import quotient
from quotemart.llm.texts import map_text_chunks

TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHE_ENTRIES = 300_000

# Normalization and pre-tokenization steps that a lowercasing word tokenizer runs before applying its vocabulary.
_PART_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PART_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Visible Latin and Cyrillic characters, for which the normalizers above only apply lowercasing.
_PLAIN_WORD_PATTERN = "^[!-~¡-ɏЀ-џ]*$"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Return one row per document piece: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    Each text is encoded without adding special tokens, then ``end_id`` is appended; null texts are treated as empty.
    Only documents over ``max_tokens`` are split, into full pieces and a remainder. Rows are processed independently,
    regardless of id, and other columns are ignored. The tokenizer file is read on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_class = (
        _WordEncoder
        if _supports_word_level_encoding(json.loads(tokenizer_json))
        else _TextEncoder
    )

    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    text_ids = map_text_chunks(
        text, "binary", lambda: encoder_class(tokenizer_json).encode
    )
    ids = F.concat(text_ids, F.lit(np.array(end_id, TOKEN_ID_DTYPE).tobytes()))
    start = F.col("start")
    num_tokens = quotient(F.octet_length("ids"), TOKEN_ID_DTYPE.itemsize)
    starts = F.sequence(F.lit(0), num_tokens - 1, F.lit(max_tokens))
    pieces = docs.select("doc_id", ids.alias("ids")).select(
        "*", F.posexplode_outer(starts).alias("piece", "start")
    )
    length = F.least(num_tokens - start, F.lit(max_tokens))
    piece_ids = F.substring(
        "ids",
        (start * TOKEN_ID_DTYPE.itemsize + 1).cast("int"),
        (length * TOKEN_ID_DTYPE.itemsize).cast("int"),
    )
    return pieces.select(
        "doc_id", "piece", start, length.alias("length"), piece_ids.alias("ids")
    )


def _supports_word_level_encoding(config: dict) -> bool:
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_SPLITTERS}
        and not config["model"].get("dropout")
        and not any(
            token["normalized"] or len(token["content"].split()) != 1
            for token in config["added_tokens"]
        )
    )


def _serialize_token_ids(id_lists: list[list[int]]) -> pa.Array:
    lists = pa.array(id_lists, pa.list_(pa.uint32()))
    offsets = lists.offsets.to_numpy() * TOKEN_ID_DTYPE.itemsize
    ids = lists.values.to_numpy().astype(TOKEN_ID_DTYPE)
    return pa.Array.from_buffers(
        pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )


class _TokenCache:
    """Caches token ids for the first strings seen, without eviction, since frequent strings appear early."""

    def __init__(self):
        self._strings = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def joined_ids(
        self, texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Split each text on whitespace and concatenate the token ids. Each distinct cache miss is encoded once."""
        split = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = split.values.dictionary_encode()
        # Look up the large cache in the chunk's smaller dictionary to keep the hash table small.
        dict_indices = (
            pc.index_in(self._strings, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._strings) + np.arange(len(misses))
        ids = (
            pa.concat_arrays([self._ids, encode(misses)]) if len(misses) else self._ids
        )
        if len(self._strings) < _MAX_CACHE_ENTRIES:
            self._strings, self._ids = pa.concat_arrays([self._strings, misses]), ids
        return pc.binary_join(
            pa.ListArray.from_arrays(
                split.offsets, ids.take(cache_indices).take(dict_encoded.indices)
            ),
            b"",
        )


class _TextEncoder:
    """Encodes whole texts directly with the tokenizer."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        return _serialize_token_ids(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
        )


class _WordEncoder(_TextEncoder):
    """Produces the same ids as ``_TextEncoder`` several times faster by caching them per word and pre-token."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._words = _TokenCache()
        self._parts = _TokenCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._words.joined_ids(texts, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        needs_fallback = pc.invert(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
        for token in self._tokenizer.get_added_tokens_decoder().values():
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(words, token.content)
            )
        word_lines = "\n".join(
            pc.if_else(needs_fallback, "", words).to_pylist()
        ).lower()
        pre_tokenized = " ".join(
            regex.findall(_PART_PATTERN + r"|\n", word_lines)
        ).split("\n")
        ids = self._parts.joined_ids(pa.array(pre_tokenized), self._encode_parts)
        return pc.replace_with_mask(
            ids, needs_fallback, super().encode(words.filter(needs_fallback))
        )

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        to_byte_level = self._tokenizer.pre_tokenizer[1].pre_tokenize_str
        byte_level_parts = (
            part if part.isascii() else to_byte_level(part)[0][0]
            for part in parts.to_pylist()
        )
        return _serialize_token_ids(
            [[token.id for token in tokenize(part)] for part in byte_level_parts]
        )
