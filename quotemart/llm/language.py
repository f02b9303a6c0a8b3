"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary, which consists only of sample text in that language. A text is
compressed with every dictionary and assigned the language with the smallest output. The prediction is rejected if
the second-smallest output is too close, as happens with unknown languages, mixed languages and short ambiguous texts.
"""

from collections.abc import Mapping

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.llm.expressions import with_fields
from quotemart.llm.texts import WHITESPACE, TextFunction, map_texts_with_setup
from quotemart.operators.ordering import top_per_group

UNDETERMINED = "und"
# Together with the sample size, this bounds the size of the model sent to every task.
MAX_LANGUAGES = 256
# Texts are compressed in segments of this size, since a long text would match itself more than the dictionary.
_SEGMENT_BYTES = 2048
_LEVEL, _SHORTEST_MATCH = 6, 4
# Random variation in a text's compressed sizes, as a multiple of the square root of the size in bytes.
_CHANCE_BYTES = 0.5

_WHITESPACE_TO_SPACE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
_ASCII_NOISE = bytes(
    code for code in range(128) if not chr(code).isalpha() and code not in WHITESPACE
)


def train_dictionaries(
    docs: DataFrame, sample_documents: int = 800, excerpt_chars: int = 400
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from up to ``sample_documents`` excerpts of ``excerpt_chars`` characters.

    Excerpts are sampled by a hash of their letters, so the sample is deduplicated and independent of partitioning.
    Rows with a null language or no letters are ignored. Languages are returned in descending order of document
    count.
    """
    valid_docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # The middle of a text is the part least likely to be boilerplate.
    excerpt_start = F.greatest((F.length("text") - excerpt_chars) / 2, F.lit(1)).cast(
        "int"
    )
    excerpts = valid_docs.select(
        "lang", F.substring("text", excerpt_start, excerpt_chars).alias("excerpt")
    )
    hashed = excerpts.withColumn(
        "lot",
        F.xxhash64(F.regexp_replace(F.lower("excerpt"), r"\P{L}+", "")) / 2.0**64 + 0.5,
    )
    counts = hashed.groupBy("lang").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("lot").alias("lots")
    )
    languages = counts.orderBy(F.desc("rows"), "lang").take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"at most {MAX_LANGUAGES} languages can be learned")
    # Pre-filter in the scan to about twice the sample size, regardless of the number of documents and tasks.
    names = F.lit([row.lang for row in languages]).cast("array<string>")
    sample_rates = F.map_from_arrays(
        names, F.lit([(2 * sample_documents + 20) / row.lots for row in languages])
    )
    candidates = hashed.filter(F.col("lot") <= sample_rates[F.col("lang")])
    deduped = candidates.groupBy("lang", "lot").agg(
        F.min("excerpt").cast("binary").alias("excerpt")
    )
    sample_df = top_per_group(deduped, ["lang"], ["lot"], sample_documents)
    samples_by_language = {row.lang: {} for row in languages}
    for row in sorted(sample_df.collect()):
        samples_by_language[row.lang][
            _normalize_text(bytes(row.excerpt).decode(errors="ignore"))
        ] = None
    return {
        language: b" ".join(texts)
        for language, texts in samples_by_language.items()
        if texts
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``margin`` and ``rejected`` columns, based only on the full ``text``.

    ``margin`` is the relative reduction from the second-smallest compressed size to the smallest, and the text is
    ``rejected`` if it is below ``min_margin``. ``lang_pred`` holds the best match even then, with ties broken by
    dictionary order. ``score`` is a confidence from 0 to 1 that increases with the bytes saved. With a single
    dictionary, ``score`` and ``margin`` are both 1.

    Null texts and texts without letters are labelled ``und``, scored 0 and rejected, as are all texts if there are
    no dictionaries. Rows are classified independently, and existing columns with these four names are replaced.
    """
    result_type = (
        "struct<lang_pred: string, score: double, margin: double, rejected: boolean>"
    )
    prediction = map_texts_with_setup(
        F.col("text"), result_type, lambda: _build_classifier(dictionaries, min_margin)
    )
    return with_fields(docs, prediction)


def _normalize_text(text: str) -> bytes:
    """Lowercase and strip ASCII digits and punctuation, which say little about the language and break up matches."""
    return text.lower().encode().translate(_WHITESPACE_TO_SPACE, _ASCII_NOISE)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL,
        source_size=_SEGMENT_BYTES,
        dict_size=len(content),
        min_match=_SHORTEST_MATCH,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _build_classifier(
    dictionaries: Mapping[str, bytes], min_margin: float
) -> TextFunction:
    languages = list(dictionaries)
    compressors = [_build_compressor(content) for content in dictionaries.values()]

    def classify(data: bytes) -> tuple[str, float, float, bool]:
        text = data.decode(errors="ignore")
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0, True
        normalized = _normalize_text(f" {text} ")
        segments = [
            normalized[start : start + _SEGMENT_BYTES]
            for start in range(0, len(normalized), _SEGMENT_BYTES)
        ]
        sizes = np.array(
            [
                sum(len(compressor.compress(segment)) for segment in segments)
                for compressor in compressors
            ]
        )
        min_size, *other_sizes = sorted(sizes.tolist())
        margin = 1 - min_size / other_sizes[0] if other_sizes else 1.0
        score = 1 / np.exp((min_size - sizes) / (_CHANCE_BYTES * min_size**0.5)).sum()
        return languages[sizes.argmin()], score, margin, margin < min_margin

    return classify
