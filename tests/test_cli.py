import pytest

from tests.samples import append_messages, envelope, july
from weirhouse import cli
from weirhouse.commands import JOBS, READERS, discover_reports
from weirhouse.orders.table import get_orders_table
from weirhouse.sources.tables import read_table
from weirhouse.sources.topics import FileTopics


@pytest.mark.parametrize(
    ("group", "names"),
    [("run", JOBS), ("read", READERS), ("report", discover_reports())],
)
def test_help_lists_all_commands(group, names, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([group, "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in names)


def test_missing_required_option_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", "full-refresh", "--table", "regions"])
    assert "--source, --lake-path" in capsys.readouterr().err


def test_batch_job_receives_typed_arguments(spark, data_dir, root):
    options = f"--source {data_dir} --table order_events --bronze-root {root} --day 2024-07-01"
    cli.main(
        f"run export-snapshot {options} --split-column id --ranges 2".split(), spark
    )
    counts_df = spark.read.parquet(f"{root}/order_events").groupBy("dt").count()
    assert counts_df.collect() == [
        (july(1), read_table(spark, data_dir, "order_events").count())
    ]


def test_streaming_job_awaits_termination(spark, root):
    append_messages(
        FileTopics(spark, f"{root}/topics"), "shop", [envelope(None, {"id": 1})]
    )
    options = f"--topics {root}/topics --topic shop --lake-path {root}/lake --starting earliest"
    cli.main(f"run orders-to-lake {options}".split(), spark)
    assert [
        row.id for row in spark.read.parquet(f"{root}/lake").select("id").collect()
    ] == [1]


def test_report_is_written_to_output_path(spark, data_dir, root):
    cli.main(
        f"--output {root}/out report order-newest-events --data-dir {data_dir}".split(),
        spark,
    )
    assert spark.read.parquet(f"{root}/out").count() == 100


def test_versioned_table_input_reads_current_version(spark, table, root):
    orders_table = get_orders_table(spark, root)
    orders_table.commit(
        table(
            [(row_id, 1, "created", None) for row_id in range(3)], orders_table.schema
        )
    )
    for _ in range(2):
        cli.main(
            f"run orders-delete-newest --orders {root} --table-path {root}".split(),
            spark,
        )
    assert [row.id for row in orders_table.read().collect()] == [0]
