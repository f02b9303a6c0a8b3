"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. Every
stage except the last returns a subset of its input documents with the same columns. See each operator's docstring
for how it handles nulls, duplicate rows and empty input. An empty corpus produces an empty result.
"""

import argparse
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.llm.expressions import unwrap, wrapped
from quotemart.llm.language import identify_language, train_dictionaries
from quotemart.llm.minhash import drop_near_duplicates
from quotemart.llm.mixing import build_balanced_mixture, build_mixed_corpus
from quotemart.llm.packing import assemble_sequences, pack_pieces
from quotemart.llm.quality_classifier import train_quality_classifier, score_quality
from quotemart.llm.queries import SEQUENCE_TOKENS, sequence_pieces
from quotemart.llm.tables import read_corpus
from quotemart.operators.skew import repartition_small_input
from quotemart.session import cluster_session
from quotemart.storage.scratch import materialize_result


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no clear match in compression-based language identification."""
    identified = identify_language(
        _select_text_and_row_struct(docs), train_dictionaries(docs)
    )
    return unwrap(identified.filter(~F.col("rejected")))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop low-quality ones. Keep all if there are no labels."""
    weights = train_quality_classifier(docs, read_corpus(spark, sf_dir, "labels"))
    return unwrap(
        score_quality(_select_text_and_row_struct(docs), weights).filter(
            F.col("predicted") == 1
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources as evenly as possible while keeping 80% of documents, dropping only each source's excess."""
    return build_mixed_corpus(docs, build_balanced_mixture(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per sequence with its token ids and ``doc_ids``."""
    return assemble_sequences(pack_pieces(sequence_pieces(docs), SEQUENCE_TOKENS))


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``documents`` through all stages. Each result is stored as Parquet in ``spark.checkpoint.dir``.

    Only the last one is left there, until the application ends.
    """
    *filter_stages, final_stage = (stage for _, stage in PIPELINE_STAGES)

    def run_stages() -> DataFrame:
        docs = read_corpus(spark, sf_dir, "documents")
        for stage in filter_stages:
            docs = materialize_result(functools.partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_result(run_stages)


def main() -> None:
    """Run the pipeline under ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--out", required=True, help="a new folder for the sequences, as Parquet"
    )
    args = parser.parse_args()
    run(cluster_session(), args.data).write.parquet(args.out)


def _select_text_and_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, avoiding name collisions with columns a classifier adds."""
    return repartition_small_input(docs).select("text", wrapped())


if __name__ == "__main__":
    main()
