"""Entity resolution for coin ids and point-in-time category lookups for quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.text import fold_label
from quotemart.operators.as_of import join_latest_before
from quotemart.operators.components import connected_components
from quotemart.operators.joins import join_lookup
from quotemart.sources.profiles import parse_profiles
from quotemart.storage.scratch import materialize

_IDENTITY_COLUMNS = ["symbol", "name"]


def resolve_coin_identities(stage: DataFrame) -> DataFrame:
    """Group linked coin ids into connected components, using the smallest id in each as ``group_id``.

    Two ids are linked if they ever had the same symbol and name, ignoring case and surrounding spaces. Each id is
    linked only to the smallest id with that symbol and name, which avoids generating all pairs for common labels.
    """
    labels = (
        stage.filter(F.col("coin_id").isNotNull())
        .select("coin_id", *_IDENTITY_COLUMNS)
        .distinct()
    )
    normalized_labels = materialize(
        labels.withColumns({name: fold_label(name) for name in _IDENTITY_COLUMNS})
    )
    complete_labels = normalized_labels.dropna()
    shared_labels = (
        complete_labels.groupBy(*_IDENTITY_COLUMNS)
        .agg(F.min("coin_id").alias("first_id"), F.max("coin_id").alias("last_id"))
        .filter(F.col("first_id") < F.col("last_id"))
    )
    edges = join_lookup(
        complete_labels, materialize(shared_labels.drop("last_id")), _IDENTITY_COLUMNS
    )
    members = connected_components(edges, "coin_id", "first_id").toDF(
        "coin_id", "group_id"
    )

    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    coins = (
        normalized_labels.select("coin_id").distinct().join(members, "coin_id", "left")
    )
    with_group_id = coins.withColumn("group_id", F.coalesce("group_id", "coin_id"))
    with_group_size = join_lookup(
        with_group_id, group_sizes, ["group_id"], "left"
    ).fillna(1, ["group_size"])
    return with_group_size.select("coin_id", "group_id", "group_size")


def join_categories_as_of(stage: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each staging row to its coin's latest valid profile as of the fetch time, ignoring later profiles."""
    profiles = (
        parse_profiles(responses)
        .select("coin_id", "fetched_at", "request_id", "main_category")
        .distinct()
    )
    quotes = stage.select("row_id", "coin_id", "fetched_at")
    matched = join_latest_before(
        quotes, materialize(profiles), ["coin_id"], "fetched_at", "row_id"
    )
    return matched.select(
        "row_id", "coin_id", "match.request_id", "match.main_category"
    )
