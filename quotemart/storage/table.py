"""Parquet tables in the Spark catalog, with write operations for building idempotent jobs."""

import json
import posixpath
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quotemart.functions.calendar import is_in_dates
from quotemart.operators.joins import without
from quotemart.storage import files

# Audit columns that default to the current timestamp when omitted from a write.
_LOAD_TIME_COLUMNS = ("insert_ts", "loaded_at")
# Marker files indicating that a rewrite's backup is fully written, and that a later run has restored it.
_COMPLETE, _RESTORED = "_COMPLETE", "_RESTORED"
# Success marker of a Spark staging directory in which all partitions of an overwrite are ready to commit.
_STAGING_SUCCESS_GLOB = ".spark-staging-*/_SUCCESS"
_KEY_BUCKET = "key_bucket"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and layout. ``partition_by`` is a date column; ``sort_by`` enables data skipping.

    ``split_by`` hash-partitions the table, or each date, into ``buckets`` partitions, so an update rewrites only the
    affected keys' partitions. ``bucket_by`` uses Spark bucketing, which lets readers avoid a shuffle on that key.
    """

    name: str
    schema: StructType
    partition_by: str | None = None
    sort_by: str | None = None
    split_by: str | None = None
    bucket_by: str | None = None
    buckets: int = 1

    @property
    def partition_columns(self) -> list[str]:
        return [
            name for name in (self.partition_by, self.split_by and _KEY_BUCKET) if name
        ]


class Table:
    """A table in a ``Warehouse``. Concurrent writers are not supported.

    Every write resolves columns by name, drops extra columns, fills missing optional columns with their
    defaults, and fails if a required column is null.
    """

    def __init__(
        self, spark: SparkSession, database: str, base_dir: str, spec: TableSpec
    ):
        self.spark = spark
        self.spec = spec
        self.name = f"`{database}`.`{spec.name}`"
        self.location = f"{base_dir}/{spec.name}"
        self._backups = f"{base_dir}/{spec.name}.backups"
        self._is_rewriting = False

    def create_if_absent(self) -> None:
        """Create the table if it is not in the catalog, picking up any existing data files at its location."""
        if self.spark.catalog.tableExists(self.name):
            return
        location_existed = files.exists(self.spark, self.location)
        files.make_folder(self.spark, self.location)
        spec, layout = self.spec, ""
        if spec.partition_columns:
            layout = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(spec.partition_columns)})"
        if spec.bucket_by:
            layout += f" CLUSTERED BY ({spec.bucket_by}) INTO {spec.buckets} BUCKETS"
        fields = (
            [*spec.schema, StructField(_KEY_BUCKET, IntegerType())]
            if spec.split_by
            else spec.schema
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_column_definitions(fields)}) "
            f"USING parquet {layout} LOCATION :location",
            {"location": self.location},
        )
        if location_existed:
            self._adopt_files()

    def add_columns(self, fields: Iterable[StructField]) -> None:
        """Add any missing fields to the schema without rewriting files. Existing rows read them as null."""
        existing_columns = set(self.read().columns)
        missing_fields = [
            field for field in fields if field.name not in existing_columns
        ]
        if missing_fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_column_definitions(missing_fields)})"
            )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given date partitions."""
        df = self.spark.table(self.name)
        return (
            df
            if partitions is None
            else df.filter(is_in_dates(self.spec.partition_by, partitions))
        )

    def partitions_of(self, df: DataFrame) -> list | None:
        """Collect the distinct partition dates in ``df``, or return None if the table is not partitioned by date."""
        if self.spec.partition_by is None:
            return None
        return [
            row[0] for row in df.select(self.spec.partition_by).distinct().collect()
        ]

    def beside(self, df: DataFrame) -> DataFrame:
        """Return the existing rows in the partitions that ``df`` would overwrite. Requires a partitioned table."""
        partition_key = F.to_json(F.struct(*self.spec.partition_columns))
        affected_partitions = (
            self._conform(df)
            .select(partition_key, *self.spec.partition_columns)
            .distinct()
            .collect()
        )
        dates = (
            {row[self.spec.partition_by] for row in affected_partitions}
            if self.spec.partition_by
            else None
        )
        return self.read(dates).filter(
            partition_key.isin([row[0] for row in affected_partitions])
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._laid_out(df).write.insertInto(self.name)

    def append_new(
        self, df: DataFrame, key_columns: Sequence[str], partitions: list | None = None
    ) -> None:
        """Append rows whose key is not already in the table. Key columns must be non-null.

        Rows with the same key must belong to the same partition. Passing ``partitions`` avoids a scan of ``df``.
        """
        partitions = self.partitions_of(df) if partitions is None else partitions
        if partitions != []:
            self.append(df.join(self.read(partitions), list(key_columns), "left_anti"))

    def overwrite(self, df: DataFrame, shuffle: bool = True) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        New partitions are fully staged before the commit, so ``df`` may read from the partitions it replaces.
        Unpartitioned tables are truncated first: use ``rewriting`` unless a later run can recompute the data.
        Pass ``shuffle=False`` if ``df`` is already clustered by the partition columns.
        """
        if self.spec.partition_columns and not self._overwrites_by_partition():
            raise RuntimeError(
                f"overwriting {self.name} needs spark.sql.sources.partitionOverwriteMode=dynamic"
            )
        self._laid_out(df, shuffle).write.insertInto(self.name, overwrite=True)

    def replace_partitions(self, partitions: Collection, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``partitions``."""
        partitions_to_clear = set(partitions) - set(self.partitions_of(df))
        self.overwrite(df)
        self.clear_partitions(partitions_to_clear)

    def clear_partitions(self, partitions: Iterable) -> None:
        """Truncate the given partitions. A dynamic overwrite with no rows would leave them unchanged."""
        partition_column = self.spec.partition_by
        nulls = ", ".join(
            "NULL" for name in self.read().columns if name != partition_column
        )
        for value in partitions:
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({partition_column} = :value) SELECT {nulls} WHERE false",
                {"value": value},
            )

    @contextmanager
    def rewriting(self, partitions: Collection | None = None) -> Iterator[DataFrame]:
        """Back up the table, or the given partitions, before an overwrite and yield the backup as a DataFrame.

        The backup is restored if the block raises. After an application crash, ``restore`` performs the rollback.
        """
        target_df = self.read(partitions)
        if target_df.isEmpty():
            yield self.spark.range(0).select(
                [
                    F.lit(None).cast(dtype).alias(name)
                    for name, dtype in target_df.dtypes
                ]
            )
            return
        backup_dir = files.OwnedFolder(self.spark, self._backups, "backup")
        target_df.write.parquet(backup_dir.path)
        files.touch(self.spark, f"{backup_dir.path}/{_COMPLETE}")
        backup_df = self._read_backup(backup_dir.path)
        self._is_rewriting = True
        try:
            yield backup_df
        except Exception:
            self.overwrite(backup_df)
            backup_dir.remove(first=_COMPLETE)
            raise
        else:
            backup_dir.remove(first=_COMPLETE)
        finally:
            self._is_rewriting = False

    def upsert(
        self, df: DataFrame, key_columns: Sequence[str], partitions: list | None = None
    ) -> None:
        """Upsert ``df`` into a partitioned table by key, rewriting only the affected partitions."""
        existing_df = self.beside(df) if partitions is None else self.read(partitions)
        self.overwrite(
            without(existing_df, df, key_columns).unionByName(self._conform(df))
        )

    def finish_overwrite(self) -> None:
        """Complete an overwrite that crashed while committing its staged partitions."""
        for marker in files.glob_paths(
            self.spark, self.location, _STAGING_SUCCESS_GLOB
        ):
            staging_dir = posixpath.dirname(marker)
            if not files.exists(self.spark, f"{staging_dir}/{_RESTORED}"):
                self.spark.catalog.recoverPartitions(self.name)
                self.overwrite(self._read_backup(staging_dir))
                files.touch(self.spark, f"{staging_dir}/{_RESTORED}")

    def restore(self) -> None:
        """Roll back an interrupted rewrite. The backup is retained and marked as restored."""
        if self._is_rewriting:
            return
        for backup_dir in files.list_children(self.spark, self._backups):
            complete_marker = f"{backup_dir}/{_COMPLETE}"
            restored_marker = f"{backup_dir}/{_RESTORED}"
            if files.exists(self.spark, complete_marker) and not files.exists(
                self.spark, restored_marker
            ):
                self.overwrite(self._read_backup(backup_dir))
                files.touch(self.spark, restored_marker)

    def _read_backup(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.read().schema).parquet(path)

    def _adopt_files(self) -> None:
        """Recover a re-registered table's partitions and added columns from its existing data files."""
        if self.spec.partition_columns:
            self.spark.catalog.recoverPartitions(self.name)
        if not self.read().isEmpty():
            self.add_columns(
                self.spark.read.parquet(self.location, mergeSchema=True).schema
            )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Align ``df`` with the table's schema and column order, since ``insertInto`` resolves columns by position."""
        if self.spec.split_by:
            df = df.withColumn(
                _KEY_BUCKET, F.pmod(F.xxhash64(self.spec.split_by), self.spec.buckets)
            )
        input_columns = set(df.columns)
        required_columns = {
            field.name for field in self.spec.schema if not field.nullable
        }

        def build_column_expr(name: str, dtype: str) -> str:
            default = "current_timestamp()" if name in _LOAD_TIME_COLUMNS else "NULL"
            expr = (
                f"CAST({f'`{name}`' if name in input_columns else default} AS {dtype})"
            )
            if name in required_columns:
                expr = f"coalesce({expr}, raise_error('{self.spec.name}.{name} must not be null'))"
            return f"{expr} AS `{name}`"

        return df.selectExpr(
            *(build_column_expr(name, dtype) for name, dtype in self.read().dtypes)
        )

    def _laid_out(self, df: DataFrame, shuffle: bool = True) -> DataFrame:
        """Prepare ``df`` for writing evenly sized files. Rebalancing splits large partitions and merges small ones."""
        partition_columns = self.spec.partition_columns
        df = self._conform(df)
        if self.spec.bucket_by:
            df = df.repartition(self.spec.buckets, self.spec.bucket_by)
        elif shuffle:
            df = df.hint("rebalance", *partition_columns)
        return (
            df.sortWithinPartitions(*partition_columns, self.spec.sort_by)
            if self.spec.sort_by
            else df
        )

    def _overwrites_by_partition(self) -> bool:
        """Return whether overwrite mode is dynamic. Externally created tables may be static and get fully truncated."""
        session_mode = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        return (
            self._options.get("partitionoverwritemode", session_mode).lower()
            == "dynamic"
        )

    @cached_property
    def _options(self) -> dict[str, str]:
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )
        return {
            name.lower(): value
            for name, value in metadata.get("storage_properties", {}).items()
        }


def _column_definitions(fields: Iterable[StructField]) -> str:
    def to_ddl(field: StructField) -> str:
        default = (
            " DEFAULT current_timestamp()" if field.name in _LOAD_TIME_COLUMNS else ""
        )
        return f"`{field.name}` {field.dataType.simpleString()}{default}"

    return ", ".join(to_ddl(field) for field in fields)
