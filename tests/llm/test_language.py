"""Test language identification on held-out documents and rejection of ambiguous texts."""

import random

import pytest

from quotemart.llm import queries
from quotemart.llm.language import identify_language, train_dictionaries
from quotemart.llm.tables import read_corpus
from tests.llm.support import documents, generate_text, table, with_conflicting_columns
from tests.support import collect_sorted_rows

SYLLABLES = {
    "north": "ka lo mi nu pe ra",
    "south": "sch ung eit ber gen",
    "east": "да ры жи ко ле му",
}


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 80, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 40)
    ]
    rows += [
        rows[0],
        (None, rows[0][1], "north"),
        (900, None, "mute"),
        (901, "123", "mute"),
        (902, "kalo", None),
    ]
    return with_conflicting_columns(table(spark, "documents", rows))


def test_held_out_accuracy(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "documents"), "doc_id"
    )
    held_out = collect_sorted_rows(
        predictions.filter("held_out"), "lang", "lang_pred", "rejected", "score"
    )
    assert (
        sum(lang == lang_pred for lang, lang_pred, *_ in held_out)
        >= 0.98 * len(held_out)
        > 0
    )
    assert sum(rejected for *_, rejected, _ in held_out) <= 0.02 * len(held_out)
    assert all(0 <= score <= 1 for *_, score in held_out)


def test_training_sample_is_bounded_and_independent_of_partitioning(training):
    dictionaries = train_dictionaries(training, sample_documents=5)
    assert list(dictionaries) == ["north", "east", "south"]
    assert max(len(content.decode()) for content in dictionaries.values()) <= 5 * 401
    assert dictionaries == train_dictionaries(
        training.repartition(5), sample_documents=5
    )


def test_duplicates_do_not_count_towards_sample_size(spark):
    rng = random.Random(3)
    texts = [generate_text(rng, 120) for _ in range(60)]

    def train_on_texts(texts: list[str]) -> bytes:
        docs = table(
            spark,
            "documents",
            [(doc_id, text, "north") for doc_id, text in enumerate(texts)],
        )
        return train_dictionaries(docs, sample_documents=20)["north"]

    with_duplicates = train_on_texts(texts + texts[:1] * 2000)
    assert len(with_duplicates) == 20 * 401 - 1
    assert with_duplicates == train_on_texts(texts)


def test_scores_full_text_and_rejects_low_margin_predictions(spark, training):
    rng = random.Random(2)
    north, south = (
        generate_text(rng, num_words, SYLLABLES[lang])
        for lang, num_words in (("north", 2000), ("south", 30_000))
    )
    cases = [
        (f"{north} {south}", "south", False),
        (north.upper().replace(" ", "!! "), "north", False),
        (generate_text(rng, 30, SYLLABLES["east"]), "east", False),
        (generate_text(rng, 200, "山 川 田 木"), "north", True),
        *((text, "und", True) for text in (None, "", " 12 + 3 ½ 😀")),
    ]
    docs = with_conflicting_columns(documents(spark, [text for text, *_ in cases]))
    predictions = identify_language(docs.union(docs), train_dictionaries(training))
    expected = [(doc_id, *prediction) for doc_id, (_, *prediction) in enumerate(cases)]
    assert collect_sorted_rows(
        predictions, "doc_id", "lang_pred", "rejected"
    ) == sorted(expected * 2)
    assert dict(predictions.dtypes)["score"] == "double"


def test_zero_or_one_language(spark):
    docs = documents(spark, ["kalo"])
    assert train_dictionaries(docs.limit(0)) == {}
    assert identify_language(docs.limit(0), {}).isEmpty()
    assert collect_sorted_rows(
        identify_language(docs, {}), "lang_pred", "score", "rejected"
    ) == [("und", 0.0, True)]
    assert collect_sorted_rows(
        identify_language(docs, {"only": b"x"}), "lang_pred", "score", "rejected"
    ) == [("only", 1.0, False)]
