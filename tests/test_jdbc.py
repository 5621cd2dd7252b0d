"""Tests for JDBC sources and sinks, using the in-memory Derby database bundled with Spark."""

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import row_multiset
from tests.samples import collection, feature, july, get_physical_plan
from weirhouse.ingest.copies import export_snapshot, parallel_extract
from weirhouse.ingest.increments import incremental_load
from weirhouse.plans.ranges import KeySplit
from weirhouse.quakes.loads import load_enriched
from weirhouse.sinks.warehouse import JdbcWarehouse
from weirhouse.sources.database import JdbcDatabase
from weirhouse.sources.tables import SCHEMAS

SCHEMA = "id bigint, os string, ts timestamp_ntz"
ROWS = [
    (-(2**63), "iOS", datetime(2024, 7, 1, 0, 0, 0, 1)),
    (0, None, None),
    (7, " Андроид ", datetime(2024, 7, 2, 3, 4, 5, 678_901)),
    (2**63 - 1, "", datetime(2024, 7, 1, 12)),
]


@pytest.fixture
def database(spark, table, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = JdbcDatabase(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    JdbcWarehouse(database, connections=1).append(table(ROWS, SCHEMA), "installs")
    return database


def test_database_computes_column_stats(database):
    assert database.extent("installs", "id") == (-(2**63), 2**63 - 1, 4)


def test_partitioned_read_uses_one_partition_per_range_and_reads_all_rows(
    database, table, root
):
    assert (
        database.read("installs", KeySplit("id", 0, 80, 8)).rdd.getNumPartitions() == 8
    )
    extracted_df = parallel_extract(
        database, "installs", f"{root}/copy", "id", ranges=8
    )
    assert row_multiset(extracted_df) == row_multiset(table(ROWS, SCHEMA))


def test_snapshot_supports_timestamp_split_column(spark, database, root):
    export_snapshot(database, "installs", root, july(3), split_column="ts", ranges=3)
    exported_df = spark.read.parquet(f"{root}/installs")
    assert sorted(exported_df.collect()) == [(*row, july(3)) for row in ROWS]


def test_watermark_filter_is_pushed_down(spark, database, table, root):
    filtered_df = database.read("installs").filter(
        F.col("ts") > F.lit("2024-07-02").cast("timestamp_ntz")
    )
    assert "*GreaterThan(ts," in get_physical_plan(filtered_df)
    incremental_load(database, "installs", f"{root}/lake")
    new_rows = [
        (8, "iOS", ROWS[2][2]),
        (9, "iOS", ROWS[2][2].replace(microsecond=678_902)),
    ]
    JdbcWarehouse(database, connections=1).append(table(new_rows, SCHEMA), "installs")
    incremental_load(database, "installs", f"{root}/lake", ranges=4)
    assert sorted(
        spark.read.parquet(f"{root}/lake").drop("event_date").collect()
    ) == sorted([*ROWS, new_rows[1]])


def test_replacing_a_table_does_not_duplicate_rows(database, table):
    warehouse = JdbcWarehouse(database, connections=2)
    warehouse.replace(table(ROWS[:2], SCHEMA), "installs")
    assert sorted(warehouse.read("installs").collect()) == ROWS[:2]


def test_earthquake_load_over_jdbc_is_idempotent(database, table, tmp_path):
    warehouse = JdbcWarehouse(database, connections=1)
    warehouse.create("place_regions", table([], SCHEMAS["place_regions"]).schema)
    raw_path = tmp_path / "events_2024-07-01.json"
    raw_path.write_text(
        collection(feature("a", place="Town, Shire", time=1_719_792_000_000))
    )
    for _ in range(2):
        load_enriched(
            str(raw_path), database, str(tmp_path / "regions"), warehouse, "quakes"
        )
    loaded_df = warehouse.read("quakes").select("id", "region", "load_date")
    assert loaded_df.collect() == [("a", "Shire", july(1))]
