"""Near-duplicate detection with min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard similarity, and
the same holds for the maximum. Keeping both gives two signature values per permutation. LSH banding assigns similar
texts to the same buckets, and candidate pairs are linked only after verification against their full shingle sets.

A skewed bucket may hold a third of the corpus, so its pairs are never enumerated. Each of the following steps
preserves the connected components that an all-pairs comparison would produce:

1. Deduplicate texts with identical shingle sets by linking them to the first, which becomes their representative.
2. Compare each text with the first text in its bucket. This resolves the typical single-component bucket.
3. In the remaining buckets, count the shingles each text shares with other components to prune texts that only
   have boilerplate in common.
4. Compare the remaining candidates in tiles, skipping pairs that are already in the bucket's largest component.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from quotemart.llm.expressions import unwrap, with_fields, wrapped
from quotemart.llm.linking import (
    LINK_SCHEMA,
    compare_in_tiles,
    build_exemption_mask,
    mark_exact_duplicates,
    build_spanning_forest,
    with_components,
)
from quotemart.llm.texts import (
    TextFunction,
    map_texts,
    map_texts_with_setup,
    hash_ngrams,
    hash_words,
)
from quotemart.operators.components import connected_components
from quotemart.operators.joins import join_lookup
from quotemart.storage.scratch import materialize, materialize_result

# Approximate number of shingles per tile. A fixed overhead per text also bounds the number of texts in a tile.
_TILE_SHINGLES, _SHINGLES_PER_TEXT = 400_000, 400
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinMaxHash:
    """Config for matching texts whose ``shingle_words``-word shingles reach ``min_percent`` Jaccard similarity.

    A pair with similarity s shares no bucket with probability (1 - s ** band_size) ** bands. With the defaults, this
    false negative rate is 2 in a million at the threshold and 5 in a billion at 80%.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_size: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or self.bands % 2
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"sizes must be positive, bands even and the percentage from 1 to 100: {self}"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. ASCII is lowercased, and a short text yields one shingle."""
        word_hashes = hash_words(text.lower().split())
        hashes = np.sort(
            hash_ngrams(
                word_hashes, max(min(self.shingle_words, len(word_hashes)), 1)
            ).view(np.int64)
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def find_near_duplicates(
    docs: DataFrame, scheme: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts that are null or
    have no words produce no shingles and are never linked. Rows with a null id are never linked and get a null
    component. Rows that share an id are treated as one document with multiple texts. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")

    def compute() -> DataFrame:
        sketch_type = "struct<size: bigint, digest: string, buckets: array<bigint>>"
        sketch = map_texts_with_setup(
            F.col("text"), sketch_type, lambda: _build_sketcher(scheme)
        )
        sketches = materialize(with_fields(texts, sketch).drop("text"))
        components = _build_components(
            sketches.filter((F.col("size") > 0) & F.col("id").isNotNull()),
            texts,
            scheme,
        )
        assignments = with_components(sketches.select("id", "size"), components)
        return assignments.withColumnsRenamed({"id": "doc_id", "size": "n_shingles"})

    return materialize_result(compute)


def drop_near_duplicates(
    docs: DataFrame, scheme: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as kept, with all their columns.

    Rows are also deduplicated on id and text. All rows with a null id are retained.
    """
    doc_counts = find_near_duplicates(docs, scheme).groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(
        doc_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    rows = docs.select("doc_id", wrapped())
    unique_rows = join_lookup(
        rows, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_rows = join_lookup(
        rows, duplicate_ids.filter("kept").select("doc_id"), ["doc_id"], "left_semi"
    )
    return unwrap(unique_rows).union(
        unwrap(repeated_rows).dropDuplicates(["doc_id", "text"])
    )


def compute_min_max_signature(
    shingles: np.ndarray, multipliers: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the set's minimum under each permutation of the 32-bit integers, followed by its maximum under each."""
    values = shingles.astype(np.uint32)
    batch_mins, batch_maxes = [], []
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = np.multiply.outer(
            multipliers, values[start : start + _SHINGLE_BATCH_SIZE]
        )
        permuted += offsets[:, None]
        batch_mins.append(permuted.min(axis=1))
        batch_maxes.append(permuted.max(axis=1))
    return np.concatenate(
        [np.minimum.reduce(batch_mins), np.maximum.reduce(batch_maxes)]
    )


def _build_sketcher(scheme: MinMaxHash) -> TextFunction:
    rng = np.random.default_rng(scheme.seed)
    multipliers, offsets = rng.integers(
        2**32, size=(2, scheme.bands * scheme.band_size // 2), dtype=np.uint32
    )
    multipliers |= 1
    band_multipliers = rng.integers(
        2**64, size=(scheme.bands, scheme.band_size), dtype=np.uint64
    )

    def compute_sketch(text: bytes) -> tuple:
        shingles = scheme.shingles(text)
        if not len(shingles):
            return 0, None, None
        bands = compute_min_max_signature(shingles, multipliers, offsets).reshape(
            band_multipliers.shape
        )
        return (
            len(shingles),
            xxh3_128_hexdigest(shingles),
            (bands * band_multipliers).sum(axis=1).view(np.int64),
        )

    return compute_sketch


def _build_components(
    sketches: DataFrame, texts: DataFrame, scheme: MinMaxHash
) -> DataFrame:
    marked = mark_exact_duplicates(sketches, ["digest"])
    is_duplicate = F.col("id") != F.col("original")
    collisions = _find_bucket_collisions(marked.filter(~is_duplicate))

    is_leader = F.col("id") == F.col("leader")
    leader_groups = collisions.select(
        F.col("leader").alias("group"),
        "id",
        "size",
        build_exemption_mask(is_leader, ~is_leader),
    )
    leader_groups = materialize(leader_groups.distinct())
    candidates = join_lookup(
        texts, leader_groups.select("id"), ["id"], "left_semi"
    ).distinct()
    shingles = map_texts(F.col("text"), "array<bigint>", scheme.shingles)
    sets = materialize(candidates.select("id", shingles.alias("shingles")))

    links = _confirmed_links(leader_groups, sets, scheme).union(
        marked.filter(is_duplicate).select("id", "original")
    )
    components = connected_components(links, "node", "root")
    unresolved = _filter_multi_component_buckets(
        with_components(collisions.filter(~is_leader), components)
    )
    if unresolved.isEmpty():
        return components
    remaining_candidates = _filter_by_min_overlap(unresolved, sets, scheme)
    if remaining_candidates.filter(~F.col("needs_smaller")).isEmpty():
        return components
    exemption_mask = build_exemption_mask(
        F.col("component_id") == F.col("group"), F.col("needs_smaller")
    )
    new_links = _confirmed_links(
        remaining_candidates.select("group", "id", "size", exemption_mask), sets, scheme
    )
    return connected_components(new_links.union(components), "node", "root")


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return a row per text and ``bucket`` for buckets with multiple ids, with the smallest id as ``leader``."""
    entries = sketches.select("id", "size", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    shared_buckets = materialize(
        buckets.filter(F.col("leader") != F.col("last")).drop("last")
    )
    return materialize(join_lookup(entries, shared_buckets, ["bucket"]))


def _filter_multi_component_buckets(entries: DataFrame) -> DataFrame:
    """Return the texts in buckets that span multiple components.

    Buckets with the same largest component are merged into one ``group`` to avoid shuffling a text once per band.
    """
    largest_component = F.min_by(
        "component_id", F.struct(-F.col("count"), "component_id")
    )
    per_bucket = entries.groupBy("bucket", "component_id").count().groupBy("bucket")
    mixed_buckets = per_bucket.agg(
        largest_component.alias("group"), F.count("*").alias("components")
    ).filter("components > 1")
    members = join_lookup(
        entries, materialize(mixed_buckets.drop("components")), ["bucket"]
    )
    return materialize(members.select("group", "id", "size", "component_id").distinct())


def _filter_by_min_overlap(
    members: DataFrame, sets: DataFrame, scheme: MinMaxHash
) -> DataFrame:
    """Keep members that share enough shingles with other components to possibly match a text in one of them.

    At threshold t, a link requires an overlap of t / (1 + t) of the combined set sizes. That is at least t of either
    size and at least 2t / (1 + t) of the smaller. A text below the latter bound can only match a smaller text and is
    flagged ``needs_smaller``, so two flagged texts are never linked.
    """
    size = F.col("size")
    shared_count = F.col("shared")
    min_percent = scheme.min_percent
    with_counts = members.join(
        _count_shared_shingles(members.select("id", "component_id").distinct(), sets),
        "id",
    )
    candidates = with_counts.filter(100 * shared_count >= min_percent * size)
    return materialize(
        candidates.withColumn(
            "needs_smaller", (100 + min_percent) * shared_count < 2 * min_percent * size
        )
    )


def _count_shared_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Count each text's shingles that also occur in another component, as ``shared``."""
    postings = (
        sets.join(materialize(members), "id")
        .withColumn("shingle", F.explode("shingles"))
        .drop("shingles")
    )
    spans_components = F.min("component_id") != F.max("component_id")
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(spans_components.alias("crosses"))
        .filter("crosses")
        .drop("crosses")
    )
    return (
        join_lookup(postings, shared_shingles, ["shingle"], "left_semi")
        .groupBy("id")
        .agg(F.count("*").alias("shared"))
    )


def _confirmed_links(
    members: DataFrame, sets: DataFrame, scheme: MinMaxHash
) -> DataFrame:
    def compare_tiles(left: pa.Table, right: pa.Table) -> pa.Table:
        overlaps = _count_pairwise_overlaps(left, right)
        size_sums = np.add.outer(
            *(
                pc.list_value_length(tile["shingles"]).to_numpy()
                for tile in (left, right)
            )
        )
        left_indices, right_indices = np.nonzero(
            100 * overlaps >= scheme.min_percent * (size_sums - overlaps)
        )
        return build_spanning_forest(
            left["id"].to_numpy()[left_indices], right["id"].to_numpy()[right_indices]
        )

    weighted = members.withColumn("weight", F.col("size") + _SHINGLES_PER_TEXT)
    return compare_in_tiles(weighted, sets, _TILE_SHINGLES, compare_tiles, LINK_SCHEMA)


def _count_pairwise_overlaps(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Count shared shingles per left-right pair by multiplying incidence matrices. Self-pairs may be undercounted."""
    (left_values, left_rows), (right_values, right_rows) = _build_postings(
        left
    ), _build_postings(right)
    if left is right:
        shared_shingles = np.unique(
            left_values[1:][left_values[1:] == left_values[:-1]]
        )
    else:
        shared_shingles = np.intersect1d(left_values, right_values)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_shingles), _SHINGLE_BATCH_SIZE):
        shingles = shared_shingles[start : start + _SHINGLE_BATCH_SIZE]
        left_matrix = _build_incidence_matrix(
            left_values, left_rows, len(left), shingles
        )
        right_matrix = _build_incidence_matrix(
            right_values, right_rows, len(right), shingles
        )
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlaps


def _build_postings(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's shingles in ascending order, along with the row index of each."""
    values = pc.list_flatten(tile["shingles"]).to_numpy()
    order = values.argsort()
    return values[order], pc.list_parent_indices(tile["shingles"]).to_numpy()[order]


def _build_incidence_matrix(
    values: np.ndarray, rows: np.ndarray, row_count: int, shingles: np.ndarray
) -> np.ndarray:
    batch_range = slice(
        values.searchsorted(shingles[0]),
        values.searchsorted(shingles[-1], side="right"),
    )
    columns = shingles.searchsorted(values[batch_range])
    is_match = shingles[columns] == values[batch_range]
    matrix = np.zeros((row_count, len(shingles)), np.float32)
    matrix[rows[batch_range][is_match], columns[is_match]] = 1
    return matrix
