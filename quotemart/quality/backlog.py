"""Backlog reports for dates that have not reached the fact table and coins that need a profile lookup."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.calendar import utc_date
from quotemart.operators.latest import filter_quotes_with_keys
from quotemart.sources.listings import (
    DEFAULT_CURRENCY,
    deduplicate_payloads,
    has_coin_id,
    listing_items,
)
from quotemart.sources.profiles import parse_profiles
from quotemart.sources.uploads import latest_uploads, parse_uploads


def row_counts_by_hop(
    payloads: DataFrame, uploads: DataFrame, stage: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return each date's loadable row count per pipeline layer and the furthest layer it has ``reached``.

    The layers are the USD ``listing``, the latest version of each uploaded ``file``, ``stage`` and ``fact``.
    """
    usd_payloads = deduplicate_payloads(
        payloads.filter(F.col("vs_currency") == DEFAULT_CURRENCY)
    )
    layers = {
        "listing": listing_items(usd_payloads).filter(has_coin_id()),
        "file": parse_uploads(latest_uploads(uploads)).filter(F.col("reason").isNull()),
        "stage": filter_quotes_with_keys(stage),
        "fact": fact,
    }
    tagged_dfs = [
        df.select("snapshot_date", F.lit(layer).alias("hop"))
        for layer, df in layers.items()
    ]
    furthest_layer = F.coalesce(
        *(F.when(F.col(f"{layer}_rows") > 0, layer) for layer in reversed(layers))
    )
    return (
        functools.reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("snapshot_date")
        .agg(
            *(
                F.count_if(F.col("hop") == layer).alias(f"{layer}_rows")
                for layer in layers
            )
        )
        .withColumn("reached", furthest_layer)
    )


def lookups_due(
    stage: DataFrame, responses: DataFrame, max_age_days: int = 90
) -> DataFrame:
    """Return only the quoted coins that need a profile lookup, since each lookup costs one request.

    The ``reason`` is ``never_asked``, ``only_failures``, or ``outdated`` if the last valid response was fetched
    more than ``max_age_days`` before the coin was last quoted.
    """
    coins = (
        filter_quotes_with_keys(stage)
        .groupBy("coin_id")
        .agg(F.max("snapshot_date").alias("last_quoted"))
    )
    request_counts = responses.groupBy("coin_id").agg(
        F.count_distinct("request_id").alias("lookups")
    )
    profile_dates = (
        parse_profiles(responses)
        .groupBy("coin_id")
        .agg(utc_date(F.max("fetched_at")).alias("last_profiled"))
    )
    reason = (
        F.when(F.col("lookups") == 0, "never_asked")
        .when(F.col("last_profiled").isNull(), "only_failures")
        .when(F.datediff("last_quoted", "last_profiled") > max_age_days, "outdated")
    )
    return (
        coins.join(request_counts, "coin_id", "left")
        .join(profile_dates, "coin_id", "left")
        .fillna(0, ["lookups"])
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
    )
