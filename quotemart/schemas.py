"""Schema definitions for the landed inputs and the core warehouse tables.

Non-nullable fields are required: warehouse tables reject rows in which they are null.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def required(**types: DataType) -> list[StructField]:
    """Build non-nullable fields from ``name=type`` arguments."""
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in types.items()
    ]


def optional(**types: DataType) -> list[StructField]:
    """Build nullable fields from ``name=type`` arguments."""
    return [StructField(name, data_type) for name, data_type in types.items()]


MEASURE_FIELDS = optional(
    price_usd=DOUBLE,
    price_change_percentage_24h=DOUBLE,
    market_cap_usd=DOUBLE,
    volume_24h_usd=DOUBLE,
    market_cap_rank=BIGINT,
)
MEASURES = tuple(field.name for field in MEASURE_FIELDS)

# One quote in a raw CSV snapshot. Field order matches the file header.
SNAPSHOT = StructType(
    optional(coin_id=STRING, symbol=STRING, name=STRING)
    + MEASURE_FIELDS
    + optional(snapshot_date=DATE)
)
SNAPSHOT_COLUMNS = tuple(SNAPSHOT.fieldNames())

MARKET_PAYLOADS = StructType(
    required(
        payload_id=BIGINT,
        run_date=DATE,
        vs_currency=STRING,
        page=INT,
        fetched_at=TIMESTAMP,
    )
    + optional(http_status=INT, body=STRING)
)

COIN_PROFILES = StructType(
    required(request_id=BIGINT, coin_id=STRING, fetched_at=TIMESTAMP)
    + optional(http_status=INT, body=STRING)
)

SNAPSHOT_FILES = StructType(
    required(
        upload_id=BIGINT, object_name=STRING, uploaded_at=TIMESTAMP, content=STRING
    )
)

RAW_STAGE = StructType(
    required(row_id=BIGINT)
    + SNAPSHOT.fields
    + required(fetched_at=TIMESTAMP, loaded_at=TIMESTAMP)
)

ASSET_DIM = StructType(
    required(asset_key=BIGINT, coin_id=STRING)
    + optional(
        symbol=STRING,
        name=STRING,
        category=STRING,
        launch_date=DATE,
        insert_ts=TIMESTAMP,
    )
)

DATE_DIM = StructType(
    required(date_key=BIGINT, date=DATE)
    + optional(
        year=BIGINT,
        quarter=BIGINT,
        month=BIGINT,
        day=BIGINT,
        day_of_week=BIGINT,
        week=BIGINT,
    )
    + optional(is_weekend=BOOLEAN, insert_ts=TIMESTAMP)
)

SNAPSHOT_FACT = StructType(
    required(date_key=BIGINT, asset_key=BIGINT)
    + MEASURE_FIELDS
    + required(snapshot_date=DATE)
    + optional(insert_ts=TIMESTAMP)
)
