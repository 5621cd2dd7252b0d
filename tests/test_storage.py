import gzip
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import row_multiset
from tests.samples import list_data_files, failing_column, get_json_file_versions, july
from weirhouse import storage
from weirhouse.plans.cursors import CURSOR_SCHEMA, CursorTable
from weirhouse.sinks.files import (
    Layout,
    overwrite,
    overwrite_partitions,
    overwrite_table,
)
from weirhouse.sinks.raw import land_pages
from weirhouse.sinks.versions import VersionedTable
from weirhouse.sinks.warehouse import CatalogWarehouse, append_missing_days
from weirhouse.sources.files import (
    csv_format,
    read_files,
    read_lake_table,
    read_snapshot,
)
from weirhouse.sources.raw import read_documents, read_pages
from weirhouse.streaming.rollup import RollupTable

EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    "007",
    "a;b,c",
    'say "hi"',
    '"',
    "back\\slash\\",
    "#1",
    "NA",
    "выдана",
]


def test_scratch_folders_are_created_under_shared_checkpoint_dir(spark):
    scratch_dir = storage.create_scratch_folder(spark, "probe")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(checkpoint_dir)
    assert scratch_dir != storage.create_scratch_folder(spark, "probe")


def test_only_materialized_tables_can_be_released(spark, root):
    materialized_df = storage.materialize(spark.range(3))
    external_df = overwrite_table(spark.range(3), root)
    files = materialized_df.inputFiles()
    storage.release_materialized(materialized_df, external_df)
    assert not any(storage.exists(spark, file) for file in files)
    assert external_df.count() == 3


def test_cached_dataframe_is_unpersisted_on_failure(spark):
    df = spark.range(17)
    with pytest.raises(ZeroDivisionError), storage.cached(df):
        assert df.storageLevel.useDisk
        raise ZeroDivisionError
    assert not df.storageLevel.useDisk


@pytest.mark.parametrize("header", [True, False])
@pytest.mark.parametrize("line_breaks", [[], ["two\nlines", "two\r\nlines"], ["end\r"]])
def test_csv_round_trip_is_lossless(table, root, header, line_breaks):
    values = EDGE_CASE_TEXTS + line_breaks
    df = table([(a, b) for a in values for b in values], "a string, b string")
    layout = Layout(file_format=csv_format(";", header))
    assert row_multiset(overwrite_table(df, root, layout)) == row_multiset(df)


def test_only_multiline_csv_files_are_read_by_single_task(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    (tmp_path / "large.csv").write_text("a;b\n" + '12" disc;"x;""y"""\n' * 1_000)
    (tmp_path / "with break.csv").write_text('a;b\n5" disc;"two\nlines"\n')
    df = read_files(spark, [str(tmp_path)], "a string, b string", csv_format(";"))
    assert row_multiset(df) == {
        ('12" disc', 'x;"y"'): 1_000,
        ('5" disc', "two\nlines"): 1,
    }
    assert (
        df.filter("a LIKE '12%'").select(F.spark_partition_id()).distinct().count() >= 4
    )


def test_csv_header_mismatch_raises(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b;a\n1;2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_files(
            spark, [str(tmp_path)], "a string, b string", csv_format(";")
        ).collect()


def test_partition_overwrite_preserves_other_partitions_even_on_failure(
    spark, table, root
):
    schema = "value int, dt date"
    layout = Layout(["dt"])
    overwrite(table([(1, july(1)), (2, july(2))], schema), root, layout)
    updates_df = table([(3, july(2)), (4, None)], schema)
    overwrite_partitions(updates_df, root, layout)
    with pytest.raises(PySparkException, match="disk full"):
        overwrite_partitions(
            updates_df.repartition(2).withColumn("value", failing_column("value")),
            root,
            layout,
        )
    assert row_multiset(read_lake_table(spark, root, schema)) == Counter(
        [(1, july(1)), (3, july(2)), (4, None)]
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, root, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 100 = 0, 'rare', 'hot') AS kind"
    )
    overwrite(skewed_df, root, Layout(["kind"]))
    assert (
        len(list_data_files(f"{root}/kind=hot"))
        > len(list_data_files(f"{root}/kind=rare"))
        == 1
    )


def test_snapshot_read_scans_single_partition(spark, table, root):
    schema = "value int, dt date"
    overwrite(
        table([(1, july(1)), (3, july(3)), (5, july(5))], schema), root, Layout(["dt"])
    )
    snapshot_df = read_snapshot(spark, root, schema, as_of=july(4))
    assert snapshot_df.collect() == [(3, july(3))]
    assert all("dt=2024-07-03" in file for file in snapshot_df.inputFiles())
    assert read_snapshot(spark, root, schema).collect() == [(5, july(5))]
    assert read_snapshot(spark, f"{root}/absent", schema).collect() == []


def test_failed_commit_keeps_previous_version_current(spark, root):
    versioned_table = VersionedTable(spark, root, "id bigint")
    assert versioned_table.read().collect() == []
    versioned_table.commit(spark.range(3))
    with pytest.raises(PySparkException, match="disk full"):
        versioned_table.commit(
            versioned_table.read().withColumn("id", failing_column("id"))
        )
    assert versioned_table.read().count() == 3
    assert versioned_table.commit(versioned_table.read().filter("id > 0")).count() == 2


def test_latest_cursor_write_wins_even_when_rewinding(spark, table, root):
    cursors = CursorTable(spark, root)
    earlier_ts = datetime(2024, 7, 9, 12)
    later_ts = datetime(2024, 7, 9, 23)
    cursors.write(
        table([("a", july(8), earlier_ts), ("b", july(8), earlier_ts)], CURSOR_SCHEMA)
    )
    cursors.write(
        table([("a", july(2), later_ts), ("a", july(9), earlier_ts)], CURSOR_SCHEMA)
    )
    result_df = cursors.look_up(
        table([["a"], ["b"], ["c"]], "table_name string"), default=july(1)
    )
    assert sorted(result_df.collect()) == [
        ("a", july(2), later_ts),
        ("b", july(8), earlier_ts),
        ("c", july(1), None),
    ]


def test_land_pages_writes_plain_json_and_preserves_other_files(spark, table, root):
    schema = "account_id bigint, page int, request_day date, body string"
    unchanged_pages = [
        (-2, 1, july(1), ' {\r\n  "v": "é😀\\n"\n}\n'),
        (1, 1, july(2), '{"v":"b"}'),
    ]
    land_pages(table([*unchanged_pages, (1, 1, july(1), '{"v":"old"}')], schema), root)
    original_versions = get_json_file_versions(root)
    updated_page = (1, 1, july(1), '{"v":"new"}')
    land_pages(table([updated_page], schema), root)
    assert row_multiset(read_pages(spark, root).drop("file")) == Counter(
        [*unchanged_pages, updated_page]
    )
    changed_files = [
        name
        for name, version in get_json_file_versions(root).items()
        if version != original_versions[name]
    ]
    assert changed_files == ["2024/07/01/account_1_page_1.json"]
    json_df = spark.read.json(f"{root}/*/*/*", multiLine=True)
    assert sorted(row.v for row in json_df.collect()) == ["b", "new", "é😀\n"]


def test_read_documents_accepts_plain_json_in_any_layout(spark, tmp_path):
    file = tmp_path / "2024" / "07" / "01" / "data.json"
    file.parent.mkdir(parents=True)
    file.write_text('[\n  {"id": 1}\n]\n')
    assert [row.body for row in read_documents(spark, str(tmp_path)).collect()] == [
        file.read_text()
    ]


def test_many_small_files_do_not_increase_task_count(spark, tmp_path, configure):
    configure({"spark.sql.files.openCostInBytes": "4m"})
    bodies = [f"[{i}]" for i in range(600)]
    for i, body in enumerate(bodies):
        (tmp_path / f"{i}.json").write_text(body)
    documents_df = read_documents(spark, str(tmp_path))
    rows = documents_df.select("body", F.spark_partition_id().alias("task")).collect()
    assert sorted(row.body for row in rows) == sorted(bodies)
    assert len({row.task for row in rows}) == spark.sparkContext.defaultParallelism


def test_gzip_documents_are_decompressed(spark, tmp_path):
    (tmp_path / "plain.json").write_text("[1]")
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(b"[2]"))
    documents = read_documents(spark, str(tmp_path)).collect()
    assert sorted(row.body for row in documents) == ["[1]", "[2]"]


def test_rollup_merge_is_idempotent_across_replays_and_generations(spark, table, root):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    schema = "key string, total bigint"
    rollup = RollupTable(spark, root, schema, sum_by_key, batches_per_generation=2)
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        rollup.merge(table([("a", 10**batch_id), (None, 1)], schema), batch_id)
    Path(root, "generation=4", "batch=5").mkdir()
    assert dict(rollup.read().collect()) == {"a": 11_111, None: 5}
    assert dict(rollup.read(before=2).collect()) == {"a": 11, None: 2}
    assert all("generation=4" in file for file in rollup.read().inputFiles())


def test_catalog_tables_are_created_appended_and_replaced(table, warehouse, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    layout = Layout(["month"], sort_by=["value"])
    warehouse.append(
        table([(1, 9), (1, 3), (2, 5)], "month int, value int"), "facts", layout
    )
    warehouse.append(table([(7, 2)], "value int, month int"), "facts", layout)
    assert [
        row.value for row in warehouse.read("facts").filter("month = 1").collect()
    ] == [3, 9]
    warehouse.replace(table([(3, 4)], "month int, value int"), "facts", layout)
    assert warehouse.read("facts").select("month", "value").collect() == [(3, 4)]


def test_days_are_replaced_and_last_day_ignores_emptied_partition(table, warehouse):
    schema = "value int, day date"
    layout = Layout(["day"])
    rows = [(0, None), *((day, july(day)) for day in (1, 2, 3))]
    warehouse.append(table(rows, schema), "facts", layout)
    warehouse.replace_days(
        table([(9, july(2))], schema), "facts", layout, [july(2), july(3)]
    )
    assert sorted(warehouse.read("facts").collect()) == [
        (0, None),
        (1, july(1)),
        (9, july(2)),
    ]
    assert warehouse.last_day("facts", "day") == 19_906


def test_append_missing_days_adds_missing_rows_and_rejects_updates(table, warehouse):
    def load(*values):
        df = table([(value, july(1)) for value in values], "value int, day date")
        append_missing_days(warehouse, df, "facts", Layout(["day"]), [july(1)])

    load(1)
    load(1, 1, 2)
    with pytest.raises(RuntimeError, match="outdated rows"):
        load(1, 1, 3)
    assert sorted(row.value for row in warehouse.read("facts").collect()) == [1, 1, 2]


def test_existing_table_missing_from_catalog_is_registered(spark, table, root):
    layout = Layout(["month"])
    for month, namespace in enumerate(["first_application", "second_application"]):
        warehouse = CatalogWarehouse(spark, namespace, f"{root}/with space")
        warehouse.append(table([(5, month)], "value int, month int"), "facts", layout)
    assert sorted(warehouse.read("facts").collect()) == [(5, 0), (5, 1)]
