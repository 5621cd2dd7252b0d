"""Warehouse sinks backed by a Spark catalog namespace or a JDBC database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.functions.times import is_among
from weirhouse.operators.merge import find_missing_rows
from weirhouse.plans.days import collect_distinct_days
from weirhouse.sinks.files import (
    FLAT_LAYOUT,
    Layout,
    truncate_partitions,
    overwrite_partitions,
)
from weirhouse.sources.database import JdbcDatabase
from weirhouse.sources.tables import inline_table
from weirhouse.storage import list_partition_values, materialize, create_scratch_folder


class Warehouse(Protocol):
    """The warehouse interface used by jobs. Layouts apply where Spark manages the storage."""

    def create(
        self, table: str, schema: StructType, layout: Layout = FLAT_LAYOUT
    ) -> None:
        """Create an empty table if it does not exist."""

    def read(self, table: str) -> DataFrame:
        """Read a table."""

    def last_day(self, table: str, column: str) -> int | None:
        """Return a column's max date in epoch days, since dirty dates can exceed the year 9999."""

    def append(self, df: DataFrame, table: str, layout: Layout = FLAT_LAYOUT) -> None:
        """Append rows to a table, creating it if needed."""

    def replace(self, df: DataFrame, table: str, layout: Layout = FLAT_LAYOUT) -> None:
        """Overwrite a table's rows, creating it if needed."""

    def replace_days(
        self, df: DataFrame, table: str, layout: Layout, days: list[date]
    ) -> None:
        """Overwrite the layout's date partitions for `days` with `df`, leaving all others unchanged."""


class CatalogWarehouse:
    """Parquet tables in a namespace of the session's catalog. The namespace is created if absent.

    Creating a table registers any files already at its location, so loads resume where they left
    off even if the catalog does not persist between applications.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.namespace = namespace
        statement = f"CREATE NAMESPACE IF NOT EXISTS {namespace}"
        if location is None:
            spark.sql(statement)
        else:
            spark.sql(statement + " LOCATION {location}", location=location)

    def create(
        self, table: str, schema: StructType, layout: Layout = FLAT_LAYOUT
    ) -> None:
        catalog = self.spark.catalog
        qualified_name = self._name(table)
        if catalog.tableExists(qualified_name):
            return
        location = self._location(table)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(layout.folders)})" if layout.folders else ""
        )
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
            "OPTIONS (partitionOverwriteMode 'static') LOCATION {location}",
            location=location,
        )
        if layout.folders and list_partition_values(
            self.spark, location, layout.folders[0]
        ):
            catalog.recoverPartitions(qualified_name)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._name(table))

    def last_day(self, table: str, column: str) -> int | None:
        df = self.read(table)
        epoch_day = F.unix_date(F.col(column).try_cast("date"))
        if not (
            partition_values := list_partition_values(
                self.spark, self._location(table), column
            )
        ):
            return df.agg(F.max(epoch_day)).first()[0]
        # Take candidate dates from partition values, so only the latest non-empty partition is read.
        partition_days = (
            inline_table(self.spark, zip(partition_values), f"{column} string")
            .select(epoch_day)
            .dropna()
        )
        days_descending = sorted(
            (day for (day,) in partition_days.collect()), reverse=True
        )
        return next(
            (
                day
                for day in days_descending
                if not df.filter(epoch_day == day).isEmpty()
            ),
            None,
        )

    def append(self, df: DataFrame, table: str, layout: Layout = FLAT_LAYOUT) -> None:
        self._insert(df, table, layout, overwrite=False)

    def replace(self, df: DataFrame, table: str, layout: Layout = FLAT_LAYOUT) -> None:
        self._insert(df, table, layout, overwrite=True)

    def replace_days(
        self, df: DataFrame, table: str, layout: Layout, days: list[date]
    ) -> None:
        self.create(table, df.schema, layout)
        (partition_column,), location = layout.folders, self._location(table)
        aligned_df = df.select(self.read(table).columns)
        existing_days = set(map(str, days)).intersection(
            list_partition_values(self.spark, location, partition_column)
        )
        overwrite_partitions(aligned_df, location, layout)
        if existing_days:
            days_to_truncate = existing_days.difference(
                map(str, collect_distinct_days(aligned_df, partition_column))
            )
            truncate_partitions(
                aligned_df, location, layout, map(date.fromisoformat, days_to_truncate)
            )
        self.spark.catalog.recoverPartitions(self._name(table))

    def _insert(
        self, df: DataFrame, table: str, layout: Layout, overwrite: bool
    ) -> None:
        self.create(table, df.schema, layout)
        aligned_df = df.select(self.read(table).columns)
        layout.writer(aligned_df).insertInto(self._name(table), overwrite)

    def _name(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def _location(self, table: str) -> str:
        return f"{self.spark.catalog.getDatabase(self.namespace).locationUri}/{table}"


@dataclass(frozen=True)
class JdbcWarehouse:
    """Tables in a JDBC database, written over a bounded number of connections.

    Each connection uses its own transaction, so an append is atomic only with `connections=1`.
    With more, delete the dates of a failed append before retrying, or they are treated as loaded.
    For databases without transactions, set `isolationLevel` to `NONE` in `write_options`.
    """

    database: JdbcDatabase
    connections: int = 16
    write_options: Mapping[str, str] = field(default_factory=dict)

    def create(
        self, table: str, schema: StructType, layout: Layout = FLAT_LAYOUT
    ) -> None:
        self._write(inline_table(self.database.spark, [], schema), table, "ignore")

    def read(self, table: str) -> DataFrame:
        return self.database.read(table)

    def last_day(self, table: str, column: str) -> int | None:
        max_date = self.database.extent(table, column).high
        return max_date and (max_date - date(1970, 1, 1)).days

    def append(self, df: DataFrame, table: str, layout: Layout = FLAT_LAYOUT) -> None:
        self._write(df.repartition(self.connections), table, "append")

    def replace(self, df: DataFrame, table: str, layout: Layout = FLAT_LAYOUT) -> None:
        self._write(df.repartition(self.connections), table, "overwrite")

    def replace_days(
        self, df: DataFrame, table: str, layout: Layout, days: list[date]
    ) -> None:
        append_missing_days(self, df, table, layout, days)

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        defaults = {
            "batchsize": "10000",
            "truncate": "true",
            **self.database.properties,
        }
        df.write.jdbc(
            self.database.url, table, mode, {**defaults, **self.write_options}
        )


def append_missing_days(
    warehouse: Warehouse, df: DataFrame, table: str, layout: Layout, days: list[date]
) -> None:
    """Append missing rows, as a `replace_days` fallback for stores that Spark cannot delete from.

    Raises `RuntimeError` if the table has rows for `days` that are not in `df`.
    """
    warehouse.create(table, df.schema, layout)
    existing_df = materialize(
        warehouse.read(table).filter(is_among(F.col(layout.folders[0]), days))
    )
    if not find_missing_rows(existing_df, df).isEmpty():
        raise RuntimeError(
            f"{table} has outdated rows. Delete these days and run again."
        )
    warehouse.append(find_missing_rows(df, existing_df), table, layout)


def create_temp_warehouse(spark: SparkSession) -> CatalogWarehouse:
    """Create an empty warehouse whose files are deleted when the application exits."""
    location = create_scratch_folder(spark, "warehouse")
    return CatalogWarehouse(
        spark, location.rpartition("/")[2].replace("-", "_"), location
    )
