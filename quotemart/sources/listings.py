"""Parse landed market listings. Each payload is one HTTP response whose body should be a JSON array of quotes."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.functions.json_values import (
    as_integer,
    as_number,
    as_string,
    with_json,
    with_json_fields,
)
from quotemart.operators.joins import join_lookup
from quotemart.operators.latest import COIN_DAY_KEY, last_per_key
from quotemart.operators.skew import repartition_small_input
from quotemart.storage.scratch import materialize

DEFAULT_CURRENCY = "usd"
FIRST_ERROR_STATUS = 400
# Sort key that orders listing items from oldest to newest quote.
ITEM_ORDER = ("fetched_at", "payload_id", "position")

_MAX_LISTED_IDS = 10_000
# Snapshot column -> (source item field, converter for the JSON type that field must have).
_ITEM_FIELDS = {
    "coin_id": ("id", as_string),
    "symbol": ("symbol", as_string),
    "name": ("name", as_string),
    "price_usd": ("current_price", as_number),
    "price_change_percentage_24h": ("price_change_percentage_24h", as_number),
    "market_cap_usd": ("market_cap", as_number),
    "volume_24h_usd": ("total_volume", as_number),
    "market_cap_rank": ("market_cap_rank", as_integer),
}


def succeeded() -> Column:
    """Return whether the response has a non-error HTTP status, regardless of its body. Never null."""
    return F.col("http_status").isNotNull() & (
        F.col("http_status") < FIRST_ERROR_STATUS
    )


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate responses by ``payload_id``. Redeliveries are exact copies of the row.

    Duplicates are detected from IDs alone, so only duplicated payloads are shuffled for deduplication. They are
    selected with an ``IN`` filter when there are few, and with a join otherwise.
    """
    duplicate_keys = (
        payloads.groupBy("payload_id")
        .agg((F.count("*") > 1).alias("repeated"))
        .filter("repeated")
    )
    ids = [
        str(row.payload_id)
        for row in duplicate_keys.limit(_MAX_LISTED_IDS + 1).collect()
    ]
    if not ids:
        return repartition_small_input(payloads)
    if len(ids) <= _MAX_LISTED_IDS:
        flagged = payloads.withColumn(
            "repeated", F.expr(f"payload_id IN ({', '.join(ids)})")
        )
    else:
        flagged = join_lookup(
            payloads, materialize(duplicate_keys), ["payload_id"], "left"
        ).fillna(False, ["repeated"])
    deduplicated = flagged.filter("repeated").dropDuplicates(["payload_id"])
    return (
        repartition_small_input(flagged.filter(~F.col("repeated")))
        .unionByName(deduplicated)
        .drop("repeated")
    )


def with_items(payloads: DataFrame, body: Column, item_schema: str) -> DataFrame:
    """Add ``items``: the parsed body if the fetch succeeded and the body is an array of objects, else null."""
    return _nullify_invalid_item_arrays(
        with_json(payloads, "items", F.when(succeeded(), body), f"array<{item_schema}>")
    )


def parse_responses(payloads: DataFrame, fields: Iterable[str] = ("id",)) -> DataFrame:
    """Add the fetch ``outcome`` and the response's ``items``, parsing only the given ``fields``."""
    body = F.when(succeeded(), F.col("body"))
    parsed = with_json_fields(
        payloads, "items", body, list(dict.fromkeys(fields)), in_array=True
    )
    outcome = (
        F.when(F.col("http_status").isNull(), "timeout")
        .when(~succeeded(), "http_error")
        .when(F.col("items").isNull(), "malformed")
        .when(F.size("items") == 0, "empty")
        .otherwise("good")
    )
    return _nullify_invalid_item_arrays(parsed).withColumn("outcome", outcome)


def flatten_listings(payloads: DataFrame, metrics: Sequence[str] = ()) -> DataFrame:
    """Explode responses into one typed row per item. A response without items yields one row with null ``position``.

    Items are dated by the payload's run date, since a fetch may run past midnight. Missing or mistyped
    fields are null. Amounts stay in ``vs_currency`` regardless of the column name. ``metrics`` lists
    additional numeric item fields to keep. Rows for responses without items keep the ``body``.
    """
    item = F.col("item")
    fields = [field for field, _ in _ITEM_FIELDS.values()]
    exploded = parse_responses(payloads, [*fields, *metrics]).select(
        "payload_id",
        "vs_currency",
        "fetched_at",
        F.col("run_date").alias("snapshot_date"),
        "outcome",
        F.when(F.col("outcome") != "good", F.col("body")).alias("body"),
        F.posexplode_outer("items").alias("position", "item"),
    )
    return exploded.withColumns(
        {
            "position": F.col("position").cast("bigint") + 1,
            **{
                column: convert(item[field])
                for column, (field, convert) in _ITEM_FIELDS.items()
            },
            **{metric: as_number(item[metric]) for metric in metrics},
        }
    ).drop("item")


def listing_items(payloads: DataFrame, metrics: Sequence[str] = ()) -> DataFrame:
    """Return only the item rows of ``flatten_listings``, including duplicate coins and items without an ID."""
    flattened = flatten_listings(payloads.filter(succeeded()), metrics)
    return flattened.filter(F.col("outcome") == "good").drop("outcome", "body")


def has_coin_id() -> Column:
    """Return whether an item has a non-empty ``coin_id``. Never null."""
    return F.coalesce(F.col("coin_id") != "", F.lit(False))


def latest_items(
    items: DataFrame, columns: Sequence[str], key: Sequence[str] = COIN_DAY_KEY
) -> DataFrame:
    """Return ``columns`` from the most recently fetched item per ``key``, which defaults to coin and date."""
    return last_per_key(items.filter(has_coin_id()), key, ITEM_ORDER, columns)


def _nullify_invalid_item_arrays(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn(
        "items", F.when(F.forall("items", F.isnotnull), F.col("items"))
    )
