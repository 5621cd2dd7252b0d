from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.compare import row_multiset
from tests.samples import list_data_files, failing_column, get_json_file_versions, july
from weirhouse.ingest.captures import land_captures, read_captures
from weirhouse.ingest.copies import export_snapshot, full_refresh, parallel_extract
from weirhouse.ingest.increments import incremental_load, repair_lake
from weirhouse.sinks.audit import RowCountMismatch
from weirhouse.sources.database import ColumnStats, SparkDatabase
from weirhouse.sources.tables import SCHEMAS

FIRST, SECOND, THIRD = (datetime(2024, 7, day, 23, 30, 0, 1) for day in (1, 2, 3))


@pytest.fixture
def source(table):
    return lambda rows: SparkDatabase(
        lambda _: table(rows, "user_id bigint, ts timestamp_ntz")
    )


def lake_rows(spark, path):
    return row_multiset(spark.read.parquet(path).select("user_id", "ts"))


def test_full_refresh_of_empty_source_writes_readable_empty_table(spark, source, root):
    full_refresh(source([(1, FIRST)]), "installs", root)
    full_refresh(source([]), "installs", root)
    assert lake_rows(spark, root) == {}


def test_read_failure_or_row_count_mismatch_preserves_existing_data(
    spark, source, root
):
    class RowCountMismatchDatabase(SparkDatabase):
        def extent(self, table, column):
            return ColumnStats(1, 2, rows=2)

    full_refresh(source([(7, THIRD)]), "installs", root)
    with pytest.raises(RowCountMismatch):
        parallel_extract(
            RowCountMismatchDatabase(source([(1, FIRST)]).find),
            "installs",
            root,
            "user_id",
        )
    failing_db = SparkDatabase(
        lambda _: spark.range(3).withColumn("id", failing_column("id"))
    )
    with pytest.raises(PySparkException, match="disk full"):
        full_refresh(failing_db, "installs", root)
    assert lake_rows(spark, root) == {(7, THIRD): 1}


def test_snapshot_overwrites_only_its_date_partition(spark, source, root):
    exports = [
        (1, [(1, FIRST)]),
        (2, [(2, FIRST)]),
        (3, [(3, FIRST)]),
        (2, [(4, None)]),
        (3, []),
    ]
    for day, rows in exports:
        export_snapshot(source(rows), "installs", root, july(day))
    exported_df = spark.read.parquet(f"{root}/installs")
    assert sorted(exported_df.collect()) == [(1, FIRST, july(1)), (4, None, july(2))]


def test_watermark_is_exclusive_and_repair_backfills_skipped_rows(spark, source, root):
    initial_rows = [(1, FIRST), (2, SECOND), (2, SECOND), (3, None)]
    skipped_rows = [(2, SECOND), (None, None)]
    lake_path = f"{root}/lake"
    full_db = source([*initial_rows, *skipped_rows, (4, THIRD)])
    for database in (source(initial_rows), full_db, full_db):
        incremental_load(database, "installs", lake_path)
    assert lake_rows(spark, lake_path) == Counter([*initial_rows, (4, THIRD)])

    unchanged_files = list_data_files(f"{lake_path}/event_date=2024-07-01")
    assert row_multiset(repair_lake(full_db, "installs", lake_path)) == Counter(
        [(july(1), 1, 1, 0), (july(2), 3, 2, 1), (july(3), 1, 1, 0), (None, 2, 1, 1)]
    )
    assert lake_rows(spark, lake_path) == row_multiset(full_db.read("installs"))
    assert list_data_files(f"{lake_path}/event_date=2024-07-01") == unchanged_files

    repaired_files = list_data_files(lake_path)
    assert {
        row.added_rows for row in repair_lake(full_db, "installs", lake_path).collect()
    } == {0}
    assert list_data_files(lake_path) == repaired_files


def test_repair_detects_missing_rows_when_counts_match(spark, source, root):
    incremental_load(source([(1, FIRST)]), "installs", root)
    repair_lake(source([(2, FIRST)]), "installs", root)
    assert lake_rows(spark, root) == Counter([(1, FIRST), (2, FIRST)])


def test_incremental_load_fails_on_corrupt_lake_file(source, root):
    # Synthetic, intentionally corrupt Parquet file.
    corrupt_file = Path(root, "event_date=2024-07-01", "part-0.parquet")
    corrupt_file.parent.mkdir()
    corrupt_file.write_text("this is not Parquet")
    with pytest.raises(Exception, match="CANNOT_READ_FILE_FOOTER"):
        incremental_load(source([(1, SECOND)]), "installs", root)
    assert list_data_files(root) == {corrupt_file}


def test_capture_overwrites_only_the_file_for_the_same_second(spark, table, root):
    def make_response(response_id, second, body, status=200):
        fetched_at = datetime(2024, 7, 1, 10, 0, second, response_id)
        return (response_id, "weather", 1, july(1), 1, fetched_at, status, body)

    # The truncated response body is synthetic test data.
    later_batch = [
        make_response(3, 1, '{"v": 3}'),
        make_response(4, 1, "[\n]"),
        make_response(5, 1, '{"v"'),
        make_response(6, 0, "{}", 500),
    ]
    for batch in (
        [make_response(1, 0, '{"v": 1}'), make_response(2, 1, '{"v": 2}')],
        later_batch,
        later_batch,
    ):
        land_captures(table(batch, SCHEMAS["api_responses"]), root)
    captures = read_captures(spark, root).collect()
    assert sorted((row.captured_at.second, row.body) for row in captures) == [
        (0, '{"v": 1}'),
        (1, "[\n]"),
    ]
    versions_before = get_json_file_versions(root)
    assert (
        "feed=weather/capture_date=2024-07-01/account_1_at_10-00-01.json"
        in versions_before
    )
    land_captures(table([make_response(7, 2, "{}")], SCHEMAS["api_responses"]), root)
    assert versions_before.items() < get_json_file_versions(root).items()
