"""Passage splitting and extraction of fixed-size, language-agnostic feature vectors."""

import string

import numpy as np

from quotemart.llm.texts import mark_repeated_ngrams, hash_words

PASSAGE_WORDS = 64

# Bytes that match none of these classes fall into a final catch-all class.
_BYTE_CLASSES = (
    b" \t\v\f\r",
    b"\n",
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    bytes(range(128, 256)),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
)
_NUM_WHITESPACE_CLASSES = 2
_NUM_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, class_bytes in enumerate(_BYTE_CLASSES)
            if byte in class_bytes
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_NUM_WORD_LENGTH_BINS = 12
_NUM_REPETITION_FEATURES = 3

NUM_FEATURES = _NUM_CLASSES**2 + _NUM_WORD_LENGTH_BINS + _NUM_REPETITION_FEATURES + 1


def extract_passage_features(text: bytes) -> np.ndarray:
    """Return one row of ``NUM_FEATURES`` values in [0, 1] per passage, or one row of zeros if the text has no words.

    The full text is split evenly into passages of at most ``PASSAGE_WORDS`` words. Features are the square roots of:
    byte-class bigram frequencies; word length frequencies; the fractions of words that repeat the previous word,
    another word in the passage or a trigram in the text; and the word count relative to a full passage.
    """
    word_hashes = hash_words(text.split())
    if not len(word_hashes):
        return np.zeros((1, NUM_FEATURES), np.float32)
    num_passages = -(-len(word_hashes) // PASSAGE_WORDS)
    word_passage_ids = np.arange(len(word_hashes)) * num_passages // len(word_hashes)
    word_counts = np.bincount(word_passage_ids)

    classes = np.frombuffer(
        b" ".join([b"", text, b""]).translate(_BYTE_TO_CLASS), np.uint8
    )
    in_word = classes >= _NUM_WHITESPACE_CLASSES
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    bigrams = classes[:-1] * _NUM_CLASSES + classes[1:]
    byte_counts = np.diff(
        starts[word_counts.cumsum()[:-1]], prepend=0, append=len(bigrams)
    )
    bigram_passage_ids = np.repeat(np.arange(num_passages), byte_counts)

    salted_hashes = word_hashes + word_passage_ids.astype(np.uint64)
    repetition_masks = (
        np.concatenate([[False], word_hashes[1:] == word_hashes[:-1]]),
        mark_repeated_ngrams(salted_hashes, 1),
        mark_repeated_ngrams(word_hashes, 3),
    )
    ratios = [
        _compute_histograms(bigram_passage_ids, bigrams, num_passages, _NUM_CLASSES**2)
        / byte_counts[:, None],
        _compute_histograms(
            word_passage_ids,
            np.minimum(ends - starts, _NUM_WORD_LENGTH_BINS) - 1,
            num_passages,
            _NUM_WORD_LENGTH_BINS,
        )
        / word_counts[:, None],
        *(
            np.bincount(word_passage_ids, mask) / word_counts
            for mask in repetition_masks
        ),
        word_counts / PASSAGE_WORDS,
    ]
    return np.sqrt(np.column_stack(ratios), dtype=np.float32)


def _compute_histograms(
    passage_ids: np.ndarray, values: np.ndarray, num_passages: int, num_bins: int
) -> np.ndarray:
    return np.bincount(
        passage_ids * num_bins + values, minlength=num_passages * num_bins
    ).reshape(num_passages, num_bins)
