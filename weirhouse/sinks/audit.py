"""Append-only audit log of the row counts written by each load."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from weirhouse.sinks.files import Layout, append
from weirhouse.sources.files import csv_format, read_lake_table
from weirhouse.sources.tables import SCHEMAS, inline_table
from weirhouse.storage import make_folder

AUDIT_LAYOUT = Layout(file_format=csv_format(",", header=False))


class RowCountMismatch(RuntimeError):
    """Raised when the number of rows written differs from the source row count."""


@dataclass(frozen=True)
class AuditLog:
    """A directory of headerless `datamart_name,load_date,total_rows,created_at` CSV files."""

    spark: SparkSession
    path: str

    def record(
        self, mart: str, rows_per_day: Mapping[date, int], run_time: datetime
    ) -> None:
        """Append one entry per load date. Call this only after the rows have been written."""
        created_at = f"{run_time:%Y-%m-%d %H:%M:%S}"
        entries = [
            (mart, str(day), row_count, created_at)
            for day, row_count in sorted(rows_per_day.items())
        ]
        make_folder(self.spark, self.path)
        if entries:
            entries_df = inline_table(self.spark, entries, SCHEMAS["mart_load_log"])
            append(entries_df.coalesce(1), self.path, AUDIT_LAYOUT)

    def read(self) -> DataFrame:
        """Read all entries, applying the declared schema by column position."""
        return read_lake_table(
            self.spark, self.path, SCHEMAS["mart_load_log"], AUDIT_LAYOUT.file_format
        )
