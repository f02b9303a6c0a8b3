"""Pre-aggregated extract for the market dashboard: a few rows per day, so viewers never query the fact table.

The extract has three panels: ``market`` holds the daily total, ``category`` breaks it down by primary category,
and ``leader`` lists the top assets by market cap. Re-runs are deduplicated, so each asset counts once per day.
"""

import functools
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemart.functions.calendar import (
    CALENDAR_COLUMNS,
    calendar_attributes,
    is_in_dates,
)
from quotemart.functions.text import fold_label
from quotemart.operators.joins import broadcast_join_by_date, join_lookup
from quotemart.operators.latest import first_per_key
from quotemart.operators.ordering import top_per_group
from quotemart.operators.series import ASSET_DAY_KEY, build_daily_series
from quotemart.plans.assets import CATEGORY_SEPARATOR, read_category_bridge
from quotemart.plans.freshness import refreshing
from quotemart.reports.assets import asset_labels
from quotemart.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, STRING, optional, required
from quotemart.storage.scratch import materialize, scratch_scope
from quotemart.storage.table import TableSpec
from quotemart.storage.warehouse import Warehouse

DASHBOARD = TableSpec(
    "dashboard_extract",
    StructType(
        required(snapshot_date=DATE, panel=STRING, label=STRING)
        + optional(
            position=BIGINT,
            assets=BIGINT,
            price_usd=DOUBLE,
            total_cap=DOUBLE,
            total_volume=DOUBLE,
        )
        + optional(cap_share=DOUBLE)
        + required(
            year=BIGINT, quarter=BIGINT, month=BIGINT, week=BIGINT, is_weekend=BOOLEAN
        )
    ),
    sort_by="snapshot_date",
)

_NO_CATEGORY = "(none)"


def refresh_dashboard(
    fact: DataFrame,
    asset_dim: DataFrame,
    date_dim: DataFrame,
    warehouse: Warehouse,
    since: date | None = None,
    full_refresh: bool = False,
) -> list[date]:
    """Refresh the extract for dates whose facts, asset labels or calendar attributes changed, and return those dates.

    Change detection reads two fact columns; ``since`` limits it to partitions on or after that date.
    ``full_refresh`` also rebuilds unchanged dates. The warehouse's category bridge is used for the coins it covers.
    """
    extract = warehouse.table(DASHBOARD)
    with scratch_scope():
        labels = materialize(
            dashboard_labels(asset_dim, read_category_bridge(warehouse))
        )
        labelled = join_lookup(
            fact.select(*ASSET_DAY_KEY, "insert_ts"), labels, ["asset_key"], "left"
        )
        with refreshing(
            _with_calendar(labelled, date_dim),
            warehouse,
            "dashboard_sources",
            since,
            full_refresh,
        ) as dates:
            if dates:
                needs_refresh = is_in_dates("snapshot_date", dates)
                panels = dashboard_panels(fact.filter(needs_refresh), labels, date_dim)
                with extract.rewriting() as existing:
                    extract.overwrite(
                        existing.filter(~needs_refresh).unionByName(panels)
                    )
    return dates


def dashboard_labels(
    asset_dim: DataFrame, bridge: DataFrame | None = None
) -> DataFrame:
    """Return each asset key's coin ID, name and primary category (first in the bridge, else first in the dimension)."""
    first_category = fold_label(F.substring_index("category", CATEGORY_SEPARATOR, 1))
    labels = asset_labels(asset_dim, "coin_id", "name", "category").withColumn(
        "category", first_category
    )
    if bridge is None:
        return labels
    primary_categories = materialize(
        bridge.groupBy("coin_id").agg(F.min_by("category", "position").alias("main"))
    )
    joined = join_lookup(labels, primary_categories, ["coin_id"], "left")
    return joined.withColumn("category", F.coalesce("main", "category")).drop("main")


def dashboard_panels(
    fact: DataFrame, labels: DataFrame, date_dim: DataFrame, top_n: int = 10
) -> DataFrame:
    """Build the extract rows for the dates in ``fact``, including facts with no matching label or calendar row."""
    measure_aliases = {
        "price": "price_usd",
        "cap": "total_cap",
        "volume": "total_volume",
    }
    series = (
        build_daily_series(fact, *measure_aliases)
        .drop("day")
        .withColumnsRenamed(measure_aliases)
    )
    daily = materialize(series).withColumn("assets", F.lit(1))
    totals = [
        F.sum(name).alias(name) for name in ("assets", "total_cap", "total_volume")
    ]

    category = F.coalesce("category", F.lit(_NO_CATEGORY)).alias("label")
    categories = materialize(
        daily.join(labels, "asset_key", "left")
        .groupBy("snapshot_date", category)
        .agg(*totals)
    )
    market = categories.groupBy("snapshot_date").agg(
        F.lit("all assets").alias("label"), *totals
    )

    assets_with_cap = daily.dropna(subset=["total_cap"])
    top_assets = top_per_group(
        assets_with_cap, ["snapshot_date"], [F.desc("total_cap"), "asset_key"], top_n
    )
    display_name = F.coalesce(
        "name", "coin_id", F.format_string("asset %d", "asset_key")
    )
    leaders = top_assets.join(labels, "asset_key", "left").withColumn(
        "label", display_name
    )

    panels = {"market": market, "category": categories, "leader": leaders}
    union = functools.partial(DataFrame.unionByName, allowMissingColumns=True)
    extract = functools.reduce(
        union, (df.withColumn("panel", F.lit(name)) for name, df in panels.items())
    )
    extract = broadcast_join_by_date(
        extract, market.select("snapshot_date", F.col("total_cap").alias("market_cap"))
    )
    extract = _with_calendar(
        extract.withColumn("cap_share", F.col("total_cap") / F.col("market_cap")),
        date_dim,
    )
    return extract.select(*DASHBOARD.schema.fieldNames())


def _with_calendar(df: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Add calendar attributes from the date dimension, deriving them for dates missing from it."""
    date_lookup = first_per_key(
        date_dim, ["date"], ["date_key", *CALENDAR_COLUMNS], CALENDAR_COLUMNS
    )
    joined = broadcast_join_by_date(
        df, date_lookup.withColumnRenamed("date", "snapshot_date"), "left"
    )
    derived = calendar_attributes("snapshot_date")
    return joined.withColumns(
        {name: F.coalesce(name, derived[name]) for name in CALENDAR_COLUMNS}
    )
