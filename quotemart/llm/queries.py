"""Corpus queries with production settings, each exposed as a function of ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.llm import quality_rules
from quotemart.llm.embedding_dedup import find_near_duplicate_vectors
from quotemart.llm.language import identify_language, train_dictionaries
from quotemart.llm.minhash import find_near_duplicates
from quotemart.llm.mixing import build_balanced_mixture, schedule_documents
from quotemart.llm.packing import pack_pieces
from quotemart.llm.quality_classifier import train_quality_classifier, score_quality
from quotemart.llm.sharding import assign_shards
from quotemart.llm.tables import read_corpus
from quotemart.llm.tokens import tokenize_into_pieces
from quotemart.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules
from quotemart.operators.skew import repartition_small_input

NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8
SEQUENCE_TOKENS = 4096
TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of similar byte size, keeping identical texts in the same shard."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("text_hash"),
    )
    sharded = assign_shards(
        records, F.col("text_hash"), F.col("size"), F.col("doc_id"), NUM_SHARDS
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its duplicate group, and whether to keep it."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries trained on two thirds of the documents."""
    docs = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    predictions = identify_language(
        repartition_small_input(docs),
        train_dictionaries(docs.filter(~F.col("held_out"))),
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents in a stream covering at least 80% of the corpus, balancing sources as far as possible."""
    docs = read_corpus(spark, data_dir, "documents")
    return schedule_documents(docs, build_balanced_mixture(docs))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences, returning each piece's position and token id checksum."""
    pieces = sequence_pieces(read_corpus(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a neural network trained on a sample from 80% of the labels."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    weights = train_quality_classifier(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(repartition_small_input(docs), weights)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "n_passages",
        "key_passage",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bitmask, and verdicts under the base and current policies."""
    metrics = quality_rules.build_quality_metrics(
        repartition_small_input(read_corpus(spark, data_dir, "documents"))
    )
    return quality_rules.apply_policy(
        metrics.withColumn("base_failed", quality_rules.BASE_POLICY.rejects())
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents each quality policy version keeps with and without each rule."""
    metrics = quality_rules.build_quality_metrics(
        repartition_small_input(read_corpus(spark, data_dir, "documents"))
    )
    return quality_rules.compute_ablations(metrics, quality_rules.POLICIES)


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents and flag the one to keep in each group."""
    return find_near_duplicates(
        repartition_small_input(read_corpus(spark, data_dir, "documents"))
    )


def sequence_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return tokenize_into_pieces(
        repartition_small_input(docs),
        tokenizer_path,
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
