"""Test that each corpus pipeline stage reads the previous output and its filtering carries into the packed sequences."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

SYLLABLES = {"north": "ka lo mi nu pe ra ti vu", "south": "sch ung eit ber gen ach"}


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    languages = [*SYLLABLES] * 100
    sources = ["hot"] * 160 + ["rare"] * 40
    clean = [
        (n, generate_text(rng, 120, SYLLABLES[lang]), lang, sources[n])
        for n, lang in enumerate(languages)
    ]
    # The low-quality documents are synthetic.
    low_quality = [
        (
            200 + n,
            generate_text(rng, 120, SYLLABLES["north"]).replace(" ", "$$$ "),
            "north",
            "hot",
        )
        for n in range(40)
    ]
    duplicates = [
        (300 + n, text + " kalo" * (n % 2), lang, source)
        for n, text, lang, source in clean[:20]
    ]
    non_alphabetic = [(400 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS[:4])] + [
        (None,)
    ]
    labels = [(row[0], int(row[0] < 200)) for row in (clean + low_quality)[::3]]
    table(spark, "labels", labels).write.parquet(f"{tmp_path}/labels.parquet")

    docs = with_conflicting_columns(
        table(
            spark,
            "documents",
            clean + low_quality + duplicates + non_alphabetic + clean[:2],
        )
    )
    columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert docs.columns == columns
            ids_by_stage.append(
                Counter(row.doc_id for row in docs.select("doc_id").collect())
            )

    expected = (
        clean + low_quality + duplicates + clean[:2],
        clean + duplicates + clean[:2],
        clean,
    )
    assert ids_by_stage[:3] == [Counter(row[0] for row in rows) for rows in expected]
    assert Counter(doc_id < 160 for doc_id in ids_by_stage[3].elements()) == {
        True: 120,
        False: 40,
    }
    assert (
        Counter(doc_id for row in docs.collect() for doc_id in row.doc_ids)
        == ids_by_stage[3]
    )


def test_no_documents(spark, tmp_path):
    for name in ("documents", "labels"):
        table(spark, name, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
