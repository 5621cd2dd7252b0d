"""Jobs that load raw earthquake feature collections into the warehouse."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.ingest.copies import full_refresh
from weirhouse.plans.cursors import CursorTable
from weirhouse.quakes import events
from weirhouse.quakes.landing import land_quakes, land_range
from weirhouse.sinks.files import Layout, overwrite
from weirhouse.sinks.warehouse import Warehouse
from weirhouse.sources.api import FetchPolicy, Transport
from weirhouse.sources.database import Database
from weirhouse.sources.files import read_lake_table
from weirhouse.sources.raw import (
    list_landed_days,
    list_documents,
    read_documents,
    read_pages,
)
from weirhouse.storage import materialize

REGIONS_TABLE = "place_regions"
ENRICHED_COLUMNS = ["id", "ts", "place", "region", *events.MEASURES, "load_date"]

_RECORD_SCHEMA = "file string, modified timestamp, size bigint, last_day int"
_DAILY_LAYOUT = Layout(["request_day"])
_ENRICHED_LAYOUT = Layout(["load_date"])

_log = logging.getLogger(__name__)


def load_days(
    spark: SparkSession,
    raw_root: str,
    warehouse: Warehouse,
    table: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Flatten the raw files for a range of request days into an events table.

    Each day that has a raw partition is overwritten, so the load is idempotent and withdrawn
    events are removed from refetched days. Returns the malformed files: `account_id, page,
    request_day, file`.
    """
    days = list_landed_days(spark, raw_root, first_day, last_day)
    collections = materialize(events.parse_features(read_pages(spark, raw_root, days)))
    event_rows = events.flatten(collections).select(
        "account_id",
        F.col("id").alias("event_id"),
        F.col("magnitude").cast("float"),
        "place",
        events.event_timestamp().alias("event_time"),
        "url",
        "longitude",
        "latitude",
        "request_day",
    )
    warehouse.replace_days(event_rows, table, _DAILY_LAYOUT, days)
    malformed_files = collections.filter(F.col("features").isNull()).drop("features")
    if skipped_count := malformed_files.count():
        _log.warning("Skipped %d malformed files below %s", skipped_count, raw_root)
    return malformed_files


def catch_up(
    transport: Transport,
    accounts: DataFrame,
    raw_root: str,
    warehouse: Warehouse,
    table: str,
    first_day: date,
    last_day: date | None = None,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Backfill a day or date range: fetch and land each day, then load it from its raw files.

    A rerun picks up revised and withdrawn events. If a fetch fails, its previously loaded events
    are kept. Returns the failed fetches: `account_id, failed_day, http_status`.
    """
    date_range = first_day, last_day or first_day
    failed_fetches = land_range(transport, accounts, raw_root, *date_range, policy)
    load_days(accounts.sparkSession, raw_root, warehouse, table, *date_range)
    return failed_fetches


def load_enriched(
    raw_path: str, source: Database, regions_path: str, warehouse: Warehouse, table: str
) -> None:
    """Refresh the region lookup, then append events dated after the table's latest `load_date`.

    The raw files can use any directory layout. The manifest at `<regions_path>_read_files` tracks
    processed files, with an upper bound on their event dates. Files are not reread as long as they
    are unchanged and the table has reached that date. Late-arriving events for a date that is
    already loaded are skipped; `quakes.live` handles those.
    """
    regions = full_refresh(source, REGIONS_TABLE, regions_path)
    spark = regions.sparkSession
    manifest_path = f"{regions_path.rstrip('/')}_read_files"
    files = materialize(list_documents(spark, raw_path))
    features = events.flatten(events.parse_features(read_documents(spark, raw_path)))
    enriched = events.enrich(features, regions)
    warehouse.create(table, enriched.select(ENRICHED_COLUMNS).schema, _ENRICHED_LAYOUT)
    # Some warehouses report 1970-01-01 (epoch day 0) as the max date of an empty table.
    if last_day := warehouse.last_day(table, "load_date"):
        processed_files = read_lake_table(spark, manifest_path, _RECORD_SCHEMA).filter(
            F.col("last_day") <= last_day
        )
        unprocessed_files = files.join(processed_files, files.columns, "left_anti")
        min_modified_micros = unprocessed_files.agg(
            F.min(F.unix_micros("modified"))
        ).first()[0]
        enriched = enriched.filter(
            F.col("modified")
            >= F.timestamp_micros(F.lit(min_modified_micros).cast("bigint"))
        )
        enriched = enriched.filter(F.unix_date("load_date") > last_day)
    warehouse.append(enriched.select(ENRICHED_COLUMNS), table, _ENRICHED_LAYOUT)
    high_watermark = F.lit(warehouse.last_day(table, "load_date")).cast("int")
    overwrite(files.withColumn("last_day", high_watermark), manifest_path)


def run_quake_flow(
    transport: Transport,
    accounts: DataFrame,
    source: Database,
    lake_root: str,
    warehouse: Warehouse,
    table: str,
    today: date,
    first_day: date | None = None,
    policy: FetchPolicy = FetchPolicy(),
    stop_after_landing: bool = False,
) -> DataFrame:
    """Fetch and land new days, advance the cursors, refresh the regions and load the warehouse.

    A failed step raises, so later steps do not run; rerun the flow to recover. `raw`, `cursors`
    and `regions` are stored under `lake_root`. Returns the accounts stopped by a failed fetch.
    """
    raw_root = f"{lake_root}/raw"
    regions_path = f"{lake_root}/regions"
    cursors = CursorTable(accounts.sparkSession, f"{lake_root}/cursors")
    failed_accounts = land_quakes(
        transport, accounts, raw_root, cursors, today, first_day, policy
    )
    if not stop_after_landing:
        load_enriched(raw_root, source, regions_path, warehouse, table)
    return failed_accounts
