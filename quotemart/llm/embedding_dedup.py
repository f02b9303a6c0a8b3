"""Near-duplicate embedding detection using random-projection LSH and sorted neighbourhoods (after Charikar, 2002).

In each pass, a vector's sort key is the concatenated sign bits of its random projections. Similar vectors tend to
share a long key prefix, so the vectors are sorted by key and compared only within a sliding window. Pairs from all
passes that meet the cosine threshold are combined into connected components.

The passes use int8-quantized vectors along with their angular quantization error, which is enough to classify nearly
every pair exactly. The few pairs within the quantization error of the threshold are verified on the full vectors.

When a prefix bucket is larger than the window, as in a dense cluster, all of its pairs are compared in tiles. The
probability of missing a pair therefore depends only on its angle, not on the local density. The vectors are not
mean-centred, since that would widen the angles from which the number of passes is derived.

A component that spans whole windows is only partly visible in each, and pushes its neighbours out of each other's
windows. Its near misses are therefore compared with all of its members and with one another. Exact link counts are
computed afterwards for each component.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm.expressions import with_fields
from quotemart.llm.linking import (
    LINK_SCHEMA,
    compare_in_tiles,
    build_exemption_mask,
    find_local_roots,
    mark_exact_duplicates,
    build_spanning_forest,
    with_components,
)
from quotemart.llm.neighbours import compare_neighbours
from quotemart.operators.components import connected_components
from quotemart.operators.joins import join_lookup, salted_join
from quotemart.operators.latest import first_per_key
from quotemart.storage.scratch import materialize, materialize_result

_KEY_BITS = 64
_TILE_VECTORS = 1024
# Safety margin on the angle bounds used to skip exact comparisons. It far exceeds any floating-point error.
_ANGLE_MARGIN = 1e-6
# Blocking key: only vectors that match on these columns are compared.
_VECTOR_SPACE_KEY = ("label", "dimensions")
_DIGEST_COLUMNS = ("digest_0", "digest_1")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    window: int = 192,
    miss_rate: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding, label)`` row.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at least
    ``min_cosine``. Enough passes are run that a pair exactly at the threshold is missed with probability at most
    ``miss_rate``. Each connected component is identified by its smallest id, and that vector is kept.

    A vector has no links if it is null, is all zeros, contains a null or non-finite value, or has a null label. A
    row with a null id has no links and a null component. Rows with the same id all get the result of their first
    valid vector in sort order. Other columns are ignored.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1 and window >= 1):
        raise ValueError(
            "min_cosine and miss_rate must lie between 0 and 1, and window must be at least 1"
        )
    df = embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"),
        "label",
        F.col("embedding").alias("vector"),
    )

    def compute() -> DataFrame:
        vectors = _get_valid_vectors(df)
        marked = mark_exact_duplicates(vectors, _DIGEST_COLUMNS)
        originals = marked.filter(F.col("id") == F.col("original"))
        max_space_size = (
            originals.groupBy(*_VECTOR_SPACE_KEY).count().agg(F.max("count")).first()[0]
            or 0
        )
        num_passes = compute_required_passes(
            max_space_size, min_cosine, window, miss_rate
        )
        sketches = materialize(
            with_fields(
                originals, _build_sketch(F.col("vector"), num_passes, seed)
            ).drop("vector")
        )
        candidates = materialize_result(
            lambda: _find_candidate_pairs(sketches, min_cosine, window)
        )
        components = _build_components(candidates, vectors, min_cosine, window)
        buckets = materialize_result(
            lambda: _find_oversized_buckets(
                sketches, _compute_prefix_bits(max_space_size, window), window
            )
        )
        components = _merge_components_in_buckets(
            components, buckets, vectors, min_cosine
        )
        members = originals.select("id", "copies").join(
            _get_component_members(components), "id"
        )
        link_counts = _count_links(members, vectors, min_cosine)

        # An exact duplicate inherits its original's component and links, and also links to the other duplicates.
        by_original = marked.select(
            F.col("id").alias("vec_id"), F.col("original").alias("id"), "copies"
        )
        with_counts = with_components(
            join_lookup(by_original, link_counts, ["id"], "left"), components
        )
        n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
        linked = materialize(
            with_counts.select("vec_id", n_links, "component_id").filter("n_links > 0")
        )
        return (
            join_lookup(
                df.select(F.col("id").alias("vec_id")), linked, ["vec_id"], "left"
            )
            .withColumns(
                {
                    "n_links": F.zeroifnull("n_links"),
                    "component_id": F.coalesce("component_id", "vec_id"),
                }
            )
            .withColumn("kept", F.equal_null("vec_id", "component_id"))
        )

    return materialize_result(compute)


def compute_required_passes(
    num_vectors: int, min_cosine: float, window: int, miss_rate: float
) -> int:
    """Return the passes needed for a pair at ``min_cosine`` to share a prefix with probability ``1 - miss_rate``."""
    collision_probability = (
        1 - math.acos(min_cosine) / math.pi
    ) ** _compute_prefix_bits(num_vectors, window)
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_probability))


def _compute_prefix_bits(num_vectors: int, window: int) -> int:
    """Return the prefix length at which a bucket of uniformly distributed vectors fills at most half a window."""
    return math.ceil(max(math.log2(max(num_vectors, 1) / window), 0)) + 1


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    """Materialize one valid vector per id, with a content digest. Only vectors with duplicate ids are shuffled."""
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_df = df.dropna().filter(
        is_finite & F.exists(vector, lambda value: value != 0)
    )
    duplicate_ids = materialize(
        df.groupBy("id").count().filter("count > 1").select("id")
    )
    unique_df = join_lookup(valid_df, duplicate_ids, ["id"], "left_anti")
    deduped_df = first_per_key(
        join_lookup(valid_df, duplicate_ids, ["id"], "left_semi"),
        ["id"],
        [],
        ["label", "vector"],
    )
    digest = {
        name: F.xxhash64(F.lit(salt), "label", vector)
        for salt, name in enumerate(_DIGEST_COLUMNS)
    }
    return materialize(
        unique_df.unionByName(deduped_df).withColumns(
            {"dimensions": F.size(vector), **digest}
        )
    )


def _find_candidate_pairs(
    sketches: DataFrame, min_cosine: float, window: int
) -> DataFrame:
    """Return ``(node, root, kind)`` for candidate pairs at most ``window`` positions apart in any pass.

    ``linked`` pairs connect all vectors that are guaranteed to be similar. Pairs that remain disconnected within a
    block but may be similar are ``undecided``. A ``near_miss`` pairs a vector with its nearest disconnected
    neighbour, if their angle is within twice the threshold angle.
    """
    entries = sketches.select(
        "id",
        *_VECTOR_SPACE_KEY,
        "code",
        "error",
        F.posexplode("keys").alias("pass", "key"),
    )

    def compare(block: pa.Table) -> pa.Table:
        return _find_block_candidates(block, math.acos(min_cosine), window)

    return compare_neighbours(
        entries,
        ["pass", *_VECTOR_SPACE_KEY],
        ["key", "id"],
        window,
        compare,
        f"{LINK_SCHEMA}, kind string",
    )


def _find_block_candidates(block: pa.Table, max_angle: float, window: int) -> pa.Table:
    """Return the candidate pairs in one block of sketches, using ``max_angle`` as the threshold."""
    ids = block["id"].to_numpy()
    positions = block["position"].to_numpy()
    indices = np.arange(len(block))
    unit_vectors = _dequantize(
        np.frombuffer(b"".join(block["code"].to_numpy()), np.int8).reshape(
            len(block), -1
        )
    )
    max_error = 2 * pc.max(block["error"]).as_py() + _ANGLE_MARGIN
    cosines = unit_vectors @ unit_vectors.T
    left, right = np.nonzero(cosines >= math.cos(max_angle + max(max_angle, max_error)))
    in_window = np.abs(positions[left] - positions[right]) <= window
    confirmed = in_window & (
        cosines[left, right]
        >= (math.cos(max_angle - max_error) if max_error < max_angle else math.inf)
    )
    roots = find_local_roots(len(block), left[confirmed], right[confirmed])

    disconnected = in_window & (roots[left] != roots[right])
    left = left[disconnected]
    right = right[disconnected]
    undecided = (cosines[left, right] >= math.cos(max_angle + max_error)) & (
        ids[left] > ids[right]
    )
    nearest_first = np.argsort(-cosines[left, right], kind="stable")
    nearest = nearest_first[np.unique(left[nearest_first], return_index=True)[1]]
    pairs = {
        "linked": (indices[roots != indices], roots[roots != indices]),
        "undecided": (left[undecided], right[undecided]),
        "near_miss": (left[nearest], right[nearest]),
    }
    return pa.concat_tables(
        pa.table(
            {
                "node": ids[nodes],
                "root": ids[neighbours],
                "kind": pa.repeat(kind, len(nodes)),
            }
        )
        for kind, (nodes, neighbours) in pairs.items()
    )


def _verify_links(
    candidates: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    pairs = candidates.filter(F.col("kind") == "undecided")
    required_ids = pairs.select(F.explode(F.array("node", "root")).alias("id"))
    full_vectors = materialize(
        join_lookup(vectors.select("id", "vector"), required_ids, ["id"], "left_semi")
    )
    joined = (
        pairs.distinct()
        .join(full_vectors.toDF("node", "left"), "node")
        .join(full_vectors.toDF("root", "right"), "root")
    )
    verified = joined.filter(_cosine_similarity("left", "right") >= min_cosine).select(
        "node", "root"
    )
    return (
        candidates.filter(F.col("kind") == "linked")
        .select("node", "root")
        .union(verified)
    )


def _build_components(
    candidates: DataFrame, vectors: DataFrame, min_cosine: float, window: int
) -> DataFrame:
    """Build connected components from verified links, then add links from the near misses of large components."""
    components = connected_components(
        _verify_links(candidates, vectors, min_cosine), "node", "root"
    )
    large_components = materialize(
        components.groupBy("root")
        .count()
        .filter(2 * F.col("count") >= window)
        .select("root")
    )
    if large_components.isEmpty():
        return components
    component_members = materialize(
        _get_component_members(
            join_lookup(components, large_components, ["root"], "left_semi")
        )
    )
    near_misses = join_lookup(
        candidates.filter(F.col("kind") == "near_miss"),
        component_members.withColumnRenamed("id", "root"),
        ["root"],
    )
    neighbours = materialize(
        near_misses.select(F.col("node").alias("id"), "group").subtract(
            component_members
        )
    )
    if neighbours.isEmpty():
        return components
    members = component_members.withColumn("is_host", F.lit(True)).union(
        neighbours.withColumn("is_host", F.lit(False))
    )
    return _merge_components_in_tiles(components, members, vectors, min_cosine)


def _find_oversized_buckets(
    sketches: DataFrame, prefix_bits: int, window: int
) -> DataFrame:
    """Return ``(group, id)`` rows for the vectors in prefix buckets that are too large for a window.

    Each oversized bucket forms a group. A dense cluster recurs across passes, though, so all such buckets in a
    vector space are merged into one group if that yields fewer pairs.
    """
    prefixes = F.transform(
        "keys", lambda key: F.shiftrightunsigned(key, _KEY_BITS - prefix_bits)
    )
    entries = sketches.select(
        "id", *_VECTOR_SPACE_KEY, F.posexplode(prefixes).alias("pass", "prefix")
    )
    bucket_key = [*_VECTOR_SPACE_KEY, "pass", "prefix"]
    oversized_buckets = (
        entries.groupBy(*bucket_key).count().filter(F.col("count") > window + 1)
    )
    buckets_with_ids = materialize(
        oversized_buckets.withColumn("run", F.monotonically_increasing_id())
    )
    members = materialize(join_lookup(entries, buckets_with_ids, bucket_key))
    merged_id = F.when(
        F.pow(F.count_distinct("id"), 2) <= F.sum("count"), F.min("run")
    ).alias("merged")
    spaces = materialize(members.groupBy(*_VECTOR_SPACE_KEY).agg(merged_id))
    return (
        join_lookup(members, spaces, _VECTOR_SPACE_KEY)
        .select(F.coalesce("merged", "run").alias("group"), "id")
        .distinct()
    )


def _merge_components_in_buckets(
    components: DataFrame, buckets: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Merge components linked within a bucket, skipping pairs inside the bucket's largest component (its host)."""
    if buckets.isEmpty():
        return components
    members = materialize(with_components(buckets, components))
    sizes = members.groupBy("group", "component_id").count()
    largest_components = materialize(
        sizes.groupBy("group").agg(
            F.max(F.struct("count", "component_id")).component_id.alias("host")
        )
    )
    members = join_lookup(members, largest_components, ["group"]).withColumn(
        "is_host", F.col("component_id") == F.col("host")
    )
    return _merge_components_in_tiles(components, members, vectors, min_cosine)


def _merge_components_in_tiles(
    components: DataFrame, members: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Merge components linked within each group of ``(group, id, is_host)``. A group's hosts are already connected."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        rows, columns = np.nonzero(_compute_similarity_mask(left, right, min_cosine))
        return build_spanning_forest(
            left["id"].to_numpy()[rows], right["id"].to_numpy()[columns]
        )

    members = members.select(
        "group", "id", F.lit(1).alias("weight"), build_exemption_mask(F.col("is_host"))
    )
    links = compare_in_tiles(
        members, vectors.select("id", "vector"), _TILE_VECTORS, compare, LINK_SCHEMA
    )
    return connected_components(links.union(components), "node", "root")


def _get_component_members(components: DataFrame) -> DataFrame:
    """Return the ``id`` of every component member, including the root, with the component id as ``group``."""
    roots = components.select(F.col("root").alias("node"), "root").distinct()
    return roots.unionByName(components).toDF("id", "group")


def _build_sketch(vector: Column, num_passes: int, seed: int) -> Column:
    """Return a struct of the vector's sort ``keys``, int8-quantized ``code`` and angular quantization ``error``."""

    @F.arrow_udf("struct<keys: array<bigint>, code: binary, error: float>")
    def compute_sketches(vectors: pa.Array) -> pa.Array:
        count = len(vectors)
        lengths = pc.list_value_length(vectors).to_numpy()
        keys = np.zeros((count, num_passes), np.int64)
        codes = np.empty(count, object)
        errors = np.zeros(count, np.float32)
        for length in np.unique(lengths):
            mask = lengths == length
            unit_vectors = _normalize_vectors(vectors.filter(mask))
            for pass_index in range(num_passes):
                directions = np.random.default_rng([seed, pass_index]).standard_normal(
                    (length, _KEY_BITS)
                )
                keys[mask, pass_index] = np.packbits(
                    unit_vectors @ directions > 0
                ).view(">i8")
            quantized = _quantize(unit_vectors)
            codes[mask] = np.fromiter((row.tobytes() for row in quantized), object)
            errors[mask] = 2 * np.arcsin(
                np.linalg.norm(_dequantize(quantized) - unit_vectors, axis=1) / 2
            )
        key_lists = pa.ListArray.from_arrays(
            np.arange(count + 1) * num_passes, keys.ravel()
        )
        return pa.StructArray.from_arrays(
            [key_lists, pa.array(codes, pa.binary()), errors], ["keys", "code", "error"]
        )

    return compute_sketches(vector)


def _quantize(unit_vectors: np.ndarray) -> np.ndarray:
    """Quantize to int8. Square-root scaling preserves precision for small values, even when one value dominates."""
    magnitudes = np.sqrt(np.abs(unit_vectors))
    return np.rint(
        np.copysign(
            127 * magnitudes / magnitudes.max(axis=1, keepdims=True), unit_vectors
        )
    ).astype(np.int8)


def _dequantize(codes: np.ndarray) -> np.ndarray:
    matrix = codes * np.abs(codes.astype(np.float64))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _count_links(
    originals: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Count the ``links`` of each original ``(id, copies, group)`` in a component, excluding its exact duplicates.

    Vectors within half the threshold angle of their component's centroid are all linked to each other, so they are
    counted without comparison. The rest are compared with their whole component, which is the only cost that is
    superlinear in the component size.
    """
    payloads = materialize(originals.join(vectors.select("id", "vector"), "id"))
    centroid = vector_to_array(Summarizer.mean(array_to_vector(F.col("vector")))).alias(
        "centre"
    )
    half_angle_cosine = math.cos(math.acos(min_cosine) / 2 - _ANGLE_MARGIN)
    is_central = (
        F.nanvl(F.zeroifnull(_cosine_similarity("vector", "centre")), F.lit(0.0))
        >= half_angle_cosine
    )
    centroids = materialize(payloads.groupBy("group").agg(centroid))
    members = salted_join(payloads, centroids, ["group"]).withColumn("weight", F.lit(1))
    members = materialize(
        members.select(
            "group", "id", "copies", "weight", build_exemption_mask(is_central)
        )
    )

    def count_tile_links(left: pa.Table, right: pa.Table) -> pa.Table:
        is_similar = _compute_similarity_mask(left, right, min_cosine)
        links = np.concatenate(
            [
                is_similar @ right["copies"].to_numpy(),
                left["copies"].to_numpy() @ is_similar,
            ]
        )
        return pa.table(
            {
                "id": np.concatenate([left["id"].to_numpy(), right["id"].to_numpy()]),
                "links": links,
            }
        )

    tile_counts = compare_in_tiles(
        members,
        payloads.drop("group"),
        _TILE_VECTORS,
        count_tile_links,
        "id bigint, links bigint",
    )
    central_members = members.filter(F.col("exempt") > 0)
    central_counts = materialize(
        central_members.groupBy("group").agg(F.sum("copies").alias("central"))
    )
    inferred_counts = join_lookup(central_members, central_counts, ["group"]).select(
        "id", F.col("central") - F.col("copies")
    )
    return materialize(
        tile_counts.union(inferred_counts)
        .groupBy("id")
        .agg(F.sum("links").alias("links"))
    )


def _cosine_similarity(left: str, right: str) -> Column:
    def dot(first: str, second: str) -> Column:
        products = F.zip_with(
            first, second, lambda a, b: a.cast("double") * b.cast("double")
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    return F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))


def _compute_similarity_mask(
    left: pa.Table, right: pa.Table, min_cosine: float
) -> np.ndarray:
    """Return a boolean matrix of the linked pairs between two tiles. Within a single tile, each pair appears once."""
    if not len(left) or not len(right):
        return np.zeros((len(left), len(right)), bool)
    is_similar = (
        _normalize_vectors(left["vector"]) @ _normalize_vectors(right["vector"]).T
        >= min_cosine
    )
    return np.triu(is_similar, 1) if left is right else is_similar


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of the same dimension to a float64 matrix with L2-normalized rows."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
