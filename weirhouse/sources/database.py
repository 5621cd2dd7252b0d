"""Database sources backed by JDBC or by tables that Spark reads natively."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.plans.ranges import KeySplit
from weirhouse.sources.tables import read_table


class ColumnStats(NamedTuple):
    """A column's minimum and maximum values, and its table's row count."""

    low: Any
    high: Any
    rows: int


class Database(Protocol):
    """The source database interface used by load jobs."""

    def read(self, table: str, split: KeySplit | None = None) -> DataFrame:
        """Read a table, in parallel key ranges if `split` is given. Filters are pushed down."""

    def extent(self, table: str, column: str) -> ColumnStats:
        """Query the source for a column's bounds and the table's row count."""


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC source. `options` holds Spark JDBC options such as `user` and `password`."""

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    quote: str = '"'

    @property
    def properties(self) -> dict[str, str]:
        """The JDBC connection properties, with `options` overriding the defaults."""
        return {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}

    def read(self, table: str, split: KeySplit | None = None) -> DataFrame:
        predicates = split.predicates(self.quote) if split else None
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.properties
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and read only its result."""
        return self.read(f"({sql}) remote_query")

    def extent(self, table: str, column: str) -> ColumnStats:
        quoted_col = f"{self.quote}{column}{self.quote}"
        low, high, row_count = self.query(
            f"SELECT MIN({quoted_col}) AS low, MAX({quoted_col}) AS high, COUNT(*) AS total FROM {table}"
        ).first()
        return ColumnStats(low, high, int(row_count))


@dataclass(frozen=True)
class SparkDatabase:
    """A source that resolves table names with a function, such as `spark.table` for the catalog."""

    find: Callable[[str], DataFrame]

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> SparkDatabase:
        """Create a source from the `<table>.parquet` exports in a folder."""
        return cls(partial(read_table, spark, data_dir))

    def read(self, table: str, split: KeySplit | None = None) -> DataFrame:
        df = self.find(table)
        if split is None:
            return df
        return reduce(DataFrame.union, map(df.where, split.predicates("`")))

    def extent(self, table: str, column: str) -> ColumnStats:
        return ColumnStats(
            *self.find(table).agg(F.min(column), F.max(column), F.count("*")).first()
        )


def read_range_partitioned(
    source: Database, table: str, column: str | None, num_ranges: int
) -> DataFrame:
    """Read a table in parallel ranges of `column`, or in a single scan if `column` is `None`."""
    if column is None or num_ranges == 1:
        return source.read(table)
    low, high, _ = source.extent(table, column)
    return source.read(table, KeySplit(column, low, high, num_ranges))
