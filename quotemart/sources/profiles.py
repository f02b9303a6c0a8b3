"""Parse landed coin profiles. Each row is one HTTP response whose body should be a JSON object."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.json_values import (
    as_string,
    as_string_array,
    is_missing_or_null,
    with_json_fields,
)
from quotemart.functions.text import parse_iso_date
from quotemart.operators.joins import salted_join
from quotemart.operators.latest import last_per_key
from quotemart.operators.skew import repartition_small_input
from quotemart.sources.listings import succeeded

_PROFILE_FIELDS = ("categories", "genesis_date")


def parse_profiles(responses: DataFrame) -> DataFrame:
    """Return one row per successful response whose body is a JSON object, keyed by the requested coin.

    ``categories`` preserves array order, with null for non-string entries, and is null if the field is not an
    array. ``main_category`` is its first entry. ``categories_valid`` is false if the field is non-null and
    not an array of strings. ``launch_date`` is null unless a valid date is given.
    """
    successful = repartition_small_input(responses.filter(succeeded()))
    parsed = with_json_fields(
        successful, "profile", F.col("body"), _PROFILE_FIELDS, in_array=False
    )
    raw_categories = F.col("profile.categories")
    all_strings = F.coalesce(F.forall("categories", F.isnotnull), F.lit(False))
    return (
        parsed.filter(F.col("profile").isNotNull())
        .withColumn("categories", as_string_array(raw_categories))
        .select(
            "coin_id",
            "fetched_at",
            "request_id",
            "categories",
            F.get("categories", 0).alias("main_category"),
            (is_missing_or_null(raw_categories) | all_strings).alias(
                "categories_valid"
            ),
            parse_iso_date(as_string(F.col("profile.genesis_date"))).alias(
                "launch_date"
            ),
        )
    )


def current_profiles(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the latest successfully parsed response for each coin."""
    return last_per_key(
        parse_profiles(responses), ["coin_id"], ["fetched_at", "request_id"], columns
    )


def asset_profiles(
    asset_dim: DataFrame, responses: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``current_profiles`` by asset key. If a key maps to multiple coins, the smallest ``coin_id`` is used."""
    coins = asset_dim.groupBy("asset_key").agg(F.min("coin_id").alias("coin_id"))
    return salted_join(coins, current_profiles(responses, columns), ["coin_id"]).select(
        "asset_key", *columns
    )
