"""The warehouse database, containing the staging, dimension, fact and auxiliary job tables."""

import re
import uuid

from pyspark.sql import SparkSession

from quotemart import schemas
from quotemart.storage.files import qualify_path
from quotemart.storage.scratch import unique_folder_path
from quotemart.storage.table import Table, TableSpec

STAGE = TableSpec(
    "raw_stage", schemas.RAW_STAGE, partition_by="snapshot_date", sort_by="coin_id"
)
ASSET_DIM = TableSpec("asset_dim", schemas.ASSET_DIM)
DATE_DIM = TableSpec("date_dim", schemas.DATE_DIM)
FACT = TableSpec(
    "snapshot_fact",
    schemas.SNAPSHOT_FACT,
    partition_by="snapshot_date",
    sort_by="asset_key",
)


class Warehouse:
    """A catalog database and its tables, each created on first use.

    ``location`` is the storage path for a new database and defaults to the catalog's warehouse directory.
    Passing the same location in a later session recovers the tables even if their catalog metadata was lost.

    Intended for jobs that write tables. Other applications should read through the catalog or the table's path.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"a database name has only letters, digits and underscores, not {database!r}"
            )
        self.spark = spark
        self.database = database
        create_sql = f"CREATE DATABASE IF NOT EXISTS `{database}`"
        if location is None:
            spark.sql(create_sql)
        else:
            spark.sql(
                f"{create_sql} LOCATION :location",
                {"location": qualify_path(spark, location)},
            )
        self.location = spark.catalog.getDatabase(database).locationUri
        self._tables: dict[str, Table] = {}

    @classmethod
    def sandbox(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse under the shared root to run a job in isolation from production tables."""
        return cls(
            spark, f"quotemart_{uuid.uuid4().hex}", unique_folder_path(spark, "sandbox")
        )

    def table(self, spec: TableSpec) -> Table:
        """Get or create the table, completing or rolling back any interrupted write."""
        if spec.name not in self._tables:
            table = Table(self.spark, self.database, self.location, spec)
            table.create_if_absent()
            table.finish_overwrite()
            self._tables[spec.name] = table
        self._tables[spec.name].restore()
        return self._tables[spec.name]

    @property
    def stage(self) -> Table:
        """Staging table of raw quotes, partitioned by snapshot date."""
        return self.table(STAGE)

    @property
    def asset_dim(self) -> Table:
        """Asset dimension with coins and their surrogate keys."""
        return self.table(ASSET_DIM)

    @property
    def date_dim(self) -> Table:
        """Date dimension with calendar attributes and surrogate keys."""
        return self.table(DATE_DIM)

    @property
    def fact(self) -> Table:
        """Fact table of daily measures per asset, partitioned by snapshot date."""
        return self.table(FACT)
