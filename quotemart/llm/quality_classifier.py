"""Document quality scoring with attention pooling over passages.

Labels are document-level and do not identify which passages are low quality. The network learns which passages to
attend to, so one bad passage can fail a long document that would pass under mean pooling.
"""

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.llm.attention import Weights, fit, forward
from quotemart.llm.expressions import with_fields
from quotemart.llm.passages import NUM_FEATURES, extract_passage_features
from quotemart.llm.texts import map_texts
from quotemart.storage.scratch import materialize, scratch_scope


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 8000,
    sample_bytes: int = 24 * 1024**2,
    seed: int = 0,
) -> Weights:
    """Train on ``labels.quality`` using up to ``sample_documents`` full texts, totalling at most ``sample_bytes``.

    Documents are sampled by a hash of their id. Labels other than 0 or 1 and labels with no matching document are
    ignored. If an id has multiple labels or texts, the minimum of each is used. With no labels, the resulting model
    scores every text 0.5.
    """
    sort_keys = [F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    with scratch_scope():
        sampled_labels = (
            valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(*sort_keys)
            .limit(sample_documents)
        )
        texts = docs.select("doc_id", "text").join(
            F.broadcast(materialize(sampled_labels)), "doc_id"
        )
        texts = materialize(
            texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
        )
        selected_ids, remaining_bytes = [], sample_bytes
        for doc_id, size in (
            texts.select("doc_id", F.zeroifnull(F.octet_length("text")))
            .orderBy(*sort_keys)
            .collect()
        ):
            if size <= remaining_bytes:
                selected_ids.append((doc_id,))
                remaining_bytes -= size
        ids = docs.sparkSession.createDataFrame(
            selected_ids, texts.select("doc_id").schema
        )
        features = map_texts(
            F.col("text"),
            "array<float>",
            lambda text: extract_passage_features(text).ravel(),
        )
        sample = (
            texts.join(F.broadcast(ids), "doc_id")
            .select("doc_id", "quality", features.alias("bag"))
            .toArrow()
        )
    order = pc.sort_indices(sample["doc_id"]).to_numpy()
    bags = [bag.values.to_numpy().reshape(-1, NUM_FEATURES) for bag in sample["bag"]]
    return fit(
        [bags[index] for index in order],
        sample["quality"].to_numpy()[order],
        NUM_FEATURES,
        seed,
    )


def score_quality(
    docs: DataFrame, weights: Weights, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, ``predicted``, ``n_passages`` and ``key_passage``, computed only from the full ``text``.

    ``score`` is the probability of label 1, and ``predicted`` is 1 if it is at least ``threshold``. ``key_passage`` is
    the zero-based index of the passage with the highest attention weight. A null or empty text is scored as one empty
    passage. Rows are scored independently, and existing columns with these four names are overwritten.
    """

    def score_text(text: bytes) -> tuple[float, int, int, int]:
        features = extract_passage_features(text)
        activations = forward(weights, features, [len(features)])
        score = activations.probabilities.item()
        return (
            score,
            int(score >= threshold),
            len(features),
            activations.attention.argmax(),
        )

    result_type = (
        "struct<score: double, predicted: int, n_passages: bigint, key_passage: bigint>"
    )
    return with_fields(docs, map_texts(F.col("text"), result_type, score_text))
