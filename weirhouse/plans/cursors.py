"""Cursors (high-water marks) for resuming incremental loads."""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import date_literal
from weirhouse.operators.merge import upsert
from weirhouse.operators.ranking import latest_per_key
from weirhouse.sinks.versions import VersionedTable
from weirhouse.storage import list_partition_values, list_names

CURSOR_SCHEMA = "table_name string, max_date date, updated_at timestamp_ntz"


def read_lake_cursor(
    spark: SparkSession, path: str, cursor_column: str, partition_column: str
) -> str | None:
    """Return the maximum `cursor_column` timestamp in a lake table, as a string.

    `partition_column` must hold the date of `cursor_column`, as only the latest non-empty partition
    is scanned. Returns None for a missing or empty table. Any other error propagates, because
    restarting without a cursor would append the entire source again.
    """
    if all(name.startswith(("_", ".")) for name in list_names(spark, path)):
        return None
    days = [
        day
        for day in list_partition_values(spark, path, partition_column)
        if day[0].isdigit()
    ]
    for candidate_path in [
        *(f"{path}/{partition_column}={day}" for day in reversed(days)),
        path,
    ]:
        try:
            cursor = (
                spark.read.parquet(candidate_path)
                .agg(F.max(cursor_column).cast("string"))
                .first()[0]
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            continue
        if cursor is not None:
            return cursor
    return None


class CursorTable:
    """Stores one date cursor per table name, with last-write-wins semantics."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, CURSOR_SCHEMA)

    def write(self, updates: DataFrame) -> None:
        """Upsert the latest `table_name, max_date, updated_at` row for each table in the batch."""
        latest = latest_per_key(updates, ["table_name"], ["updated_at", "max_date"])
        self._table.commit(upsert(self._table.read(), latest, ["table_name"]))

    def look_up(self, table_names: DataFrame, default: date | None = None) -> DataFrame:
        """Left-join the stored cursors on `table_name`, filling null `max_date` with `default`."""
        joined = table_names.join(self._table.read(), "table_name", "left")
        return joined.withColumn(
            "max_date", F.coalesce("max_date", date_literal(default))
        )
