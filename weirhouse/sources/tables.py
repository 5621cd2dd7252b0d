"""Schemas and readers for input tables, and a builder for small inline tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "api_responses": (
        "response_id bigint, feed string, account_id bigint, request_day date, page int, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "app_installs": "user_id bigint, os string, ts timestamp_ntz, committed_at timestamp_ntz",
    "application_snapshots": (
        "app_id string, product_id bigint, user_id bigint, requested_amount decimal(15,2), "
        "status string, created_date date, metadata string, dt date"
    ),
    "card_orders": (
        "card_num_md5 string, card_order_dt string, url string, cookie string, "
        "load_date string, file_name string"
    ),
    "card_statuses": (
        "status string, datetime string, card_num string, card_num_md5 string, "
        "load_date string, file_name string"
    ),
    "card_transactions": (
        "card_num string, amount string, transaction_datetime string, "
        "load_date string, file_name string"
    ),
    "customs_records": (
        "month string, country string, code string, value string, netto string, quantity string, "
        "region string, district string, direction_eng string, measure_eng string, load_date string"
    ),
    "mart_load_log": "datamart_name string, load_date string, total_rows bigint, created_at string",
    "order_events": "id bigint, order_id bigint, status string, ts timestamp_ntz",
    "place_regions": "place_pattern string, region string, place_hash string",
    "product_snapshots": (
        "product_id bigint, bank_name string, product_type string, "
        "interest_rate decimal(5,2), dt date"
    ),
    "topic_messages": (
        "topic string, msg_partition int, msg_offset bigint, msg_key binary, msg_value binary, "
        "msg_time timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def as_struct(schema: str | StructType) -> StructType:
    """Return the schema as a `StructType`, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so Spark knows its exact size."""
    struct = as_struct(schema).toNullable()
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
