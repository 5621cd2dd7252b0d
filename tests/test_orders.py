from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import connect, row_multiset
from tests.samples import (
    list_data_files,
    append_messages,
    envelope,
    july,
    messages,
    to_epoch_micros,
)
from weirhouse.operators.changes import OFFSETS_PER_BLOCK
from weirhouse.orders import changes, lake, live, queries, sql
from weirhouse.orders.changes import TOPIC
from weirhouse.orders.table import advance_statuses, delete_newest
from weirhouse.sources.tables import SCHEMAS
from weirhouse.sources.topics import FileTopics

NOON = datetime(2024, 7, 1, 12)
# Synthetic, intentionally invalid message values.
INVALID_MESSAGES = [
    None,
    "restarting",
    "{}",
    '{"before":null,"after":{"id":9,"status":"created"},"op"',
]


def make_order(row_id, status="created", time="2024-07-01 12:00:00"):
    return {
        "id": row_id,
        "order_id": 1,
        "status": status,
        "ts": time and to_epoch_micros(time),
    }


def make_insert_envelopes(row_ids):
    return [envelope(None, make_order(row_id)) for row_id in row_ids]


@pytest.fixture
def orders(table):
    return lambda rows: table(rows, SCHEMAS["order_events"])


@pytest.fixture
def topics(spark, root):
    return FileTopics(spark, f"{root}/topics")


def read_lake_ids(spark, path):
    return sorted(row.id for row in lake.read_order_lake(spark, path).collect())


def delete_last_checkpoint_commit(path):
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    commits_dir = Path(path, "_checkpoint", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.iterdir():
        if file.name.strip(".").split(".")[0] == str(last_batch_id):
            file.unlink()


def test_eligible_rows_advance_exactly_one_status(orders, root):
    unchanged_rows = [
        (6, 1, "created", None),
        (15, 1, "cancelled", None),
        (20, 1, "Created", None),
    ]
    orders_df = orders(
        [
            (-5, 1, "created", None),
            (10, 1, "shipped", datetime(2030, 1, 1)),
            *unchanged_rows,
        ]
    )
    updated_rows = [(-5, 1, "processing", NOON), (10, 1, "delivered", NOON)]
    assert row_multiset(advance_statuses(orders_df, root, NOON)) == Counter(
        updated_rows + unchanged_rows
    )


def test_delete_newest_breaks_ties_by_id_and_accepts_stored_table_as_input(
    orders, root
):
    orders_df = orders(
        [(1, 1, "a", NOON), (2, 1, "a", NOON), (3, 1, "a", None), (4, 1, "a", None)]
    )
    stored_df = delete_newest(orders_df, root)
    assert sorted(row.id for row in stored_df.collect()) == [1, 3, 4]
    assert [row.id for row in delete_newest(stored_df, root, count=2).collect()] == [3]


def test_merge_applies_latest_changes_and_quarantines_invalid_messages(
    spark, orders, root
):
    values = [
        envelope(make_order(1), None),
        envelope(make_order(2), None),
        envelope(None, make_order(2, status=None, time=None)),
        envelope(make_order(8), None),
        *INVALID_MESSAGES,
    ]
    orders_df = orders([(row_id, 1, "created", NOON) for row_id in (1, 2, 3)])
    for _ in range(2):
        messages_df = messages(spark, TOPIC, values)
        orders_df = changes.merge_changes(
            orders_df, messages_df, f"{root}/table", f"{root}/quarantine"
        )
        assert sorted(orders_df.collect()) == [
            (2, 1, None, None),
            (3, 1, "created", NOON),
        ]
    quarantined = (
        spark.read.parquet(f"{root}/quarantine").orderBy("msg_offset").collect()
    )
    assert [
        row.msg_value and row.msg_value.decode() for row in quarantined
    ] == INVALID_MESSAGES


def test_status_history_and_consistency_check_span_offset_blocks(spark, orders):
    created = make_order(1)
    shipped = make_order(1, "shipped")
    first_block = [envelope(None, created, 1_000), envelope(shipped, None, 2_000)]
    later_block = [first_block[0], envelope(created, shipped, 3_000)]
    messages_df = messages(spark, TOPIC, first_block).union(
        messages(spark, TOPIC, later_block, offset=5 * OFFSETS_PER_BLOCK)
    )
    ts1, ts2, ts3 = (datetime(1970, 1, 1, 0, 0, second) for second in (1, 2, 3))
    assert sorted(changes.build_status_history(messages_df).collect()) == [
        (1, 1, 1, "created", ts1, ts2, "delete"),
        (1, 2, 1, "shipped", ts3, None, None),
    ]
    problems = sorted(
        changes.find_inconsistent_changes(
            orders([(1, 1, "created", NOON)]), messages_df
        ).collect()
    )
    assert [row.problem for row in problems] == [
        "unexpected_insert",
        "stale_before",
        "unknown_row",
    ]


def test_delivery_probabilities_match_fixed_point_of_observed_transitions(
    spark, data_dir
):
    with connect(data_dir) as connection:
        transitions = connection.sql(
            f"""SELECT from_status, to_status,
                updates / sum(updates) OVER (PARTITION BY from_status)
            FROM ({sql.ORDER_STATUS_TRANSITIONS})
            WHERE from_status <> to_status AND from_status NOT IN ('delivered', 'cancelled')"""
        ).fetchall()
        statuses = dict(
            connection.sql("SELECT id, status FROM order_events").fetchall()
        )
    probabilities = Counter()
    for _ in range(2_000):
        previous, probabilities = probabilities, Counter(delivered=1)
        for source, target, transition_prob in transitions:
            probabilities[source] += transition_prob * previous[target]
    result = (
        queries.order_delivery_probability(spark, data_dir).drop("status").collect()
    )
    assert dict(result) == pytest.approx(
        {key: probabilities[status] for key, status in statuses.items()}
    )


def test_lake_writes_are_exactly_once_after_crash(spark, topics, root):
    path = f"{root}/lake"
    append_messages(
        topics,
        TOPIC,
        [
            *make_insert_envelopes([1, 1]),
            envelope(make_order(1), None),
            *INVALID_MESSAGES,
        ],
    )
    lake.stream_to_lake(topics, path).awaitTermination()
    delete_last_checkpoint_commit(path)
    append_messages(
        topics,
        TOPIC,
        [envelope(None, make_order(2, time=None)), *make_insert_envelopes([1])],
        offset=100,
    )
    lake.stream_to_lake(topics, path).awaitTermination()
    assert read_lake_ids(spark, path) == [1, 1, 1, 2]

    streamed_files = list_data_files(path)
    compacted_df = lake.compact_lake(spark, path, f"{path}_compact").select(
        "id", "event_date", "copies"
    )
    assert sorted(compacted_df.collect()) == [(1, july(1), 3), (2, None, 1)]
    with pytest.raises(ValueError, match="apart"):
        lake.compact_lake(spark, path, root)
    assert list_data_files(path) == streamed_files


def test_starting_from_latest_skips_the_backlog_only_once(spark, topics, root):
    for row_id, partition in [(1, 0), (2, 0), (3, 1)]:
        append_messages(
            topics,
            TOPIC,
            make_insert_envelopes([row_id]),
            offset=row_id % 3,
            partition=partition,
        )
        lake.stream_to_lake(
            topics, f"{root}/lake", starting="latest"
        ).awaitTermination()
    assert read_lake_ids(spark, f"{root}/lake") == [2, 3]


def test_trial_message_limit_spans_restarts_and_does_not_affect_full_run(
    spark, topics, root
):
    path = f"{root}/lake"
    for offset, values in [
        (0, [None, *make_insert_envelopes(range(1, 8))]),
        (8, make_insert_envelopes(range(8, 16))),
    ]:
        append_messages(topics, TOPIC, values, offset=offset)
        lake.stream_to_lake(topics, path, message_limit=10).awaitTermination()
    assert read_lake_ids(spark, lake.get_trial_path(path)) == list(range(1, 10))
    lake.stream_to_lake(topics, path).awaitTermination()
    assert read_lake_ids(spark, path) == list(range(1, 16))


def run_with_crash(topics, start_stream, path, first_batch, second_batch):
    append_messages(topics, TOPIC, first_batch)
    start_stream(topics, path).awaitTermination()
    delete_last_checkpoint_commit(path)
    append_messages(topics, TOPIC, second_batch, offset=len(first_batch))
    start_stream(topics, path).awaitTermination()


def test_change_log_deduplicates_messages_across_restart(spark, topics, root):
    insert = envelope(None, make_order(1))
    delete = envelope(make_order(1), None)
    batches = [insert, insert, *INVALID_MESSAGES], [insert, f"{insert} ", delete]
    run_with_crash(topics, live.stream_change_log, f"{root}/log", *batches)
    change_log_df = live.read_change_log(spark, f"{root}/log").select("op", "id")
    assert row_multiset(change_log_df) == {("c", 1): 2, ("d", 1): 1}


def test_late_messages_update_their_event_time_window(spark, topics, root):
    later_order = make_order(2, "shipped", "2024-07-09 08:59:59")
    first_batch = [
        *make_insert_envelopes([1]),
        envelope(make_order(2), later_order),
        envelope(make_order(1), make_order(1)),
    ]
    run_with_crash(
        topics,
        live.stream_hourly_entries,
        f"{root}/hourly",
        first_batch,
        make_insert_envelopes([1, 3]),
    )
    assert sorted(live.read_hourly_entries(spark, f"{root}/hourly").collect()) == [
        (NOON, "created", 2, 2),
        (datetime(2024, 7, 9, 8), "shipped", 1, 0),
    ]


def test_routing_preserves_max_event_time_across_restart(spark, topics, root):
    times = ["2024-07-01 11:00:00", "2024-07-01 10:59:59", None]
    second_batch = [
        envelope(None, make_order(row_id, time=time))
        for row_id, time in enumerate(times, 2)
    ]
    run_with_crash(
        topics,
        live.stream_routes,
        f"{root}/routes",
        make_insert_envelopes([1]),
        second_batch,
    )
    routed_df = live.read_routes(spark, f"{root}/routes").select(
        "id", "newest_before", "route"
    )
    assert sorted(routed_df.collect()) == [
        (1, None, "on_time"),
        (2, NOON, "on_time"),
        (3, NOON, "late"),
        (4, NOON, "undated"),
    ]
    assert spark.read.parquet(f"{root}/routes/route=late").count() == 1


def test_routing_enforces_offset_order_with_one_file_per_batch(
    spark, topics, root, monkeypatch
):
    append_messages(
        topics,
        TOPIC,
        [envelope(None, make_order(2, time="2024-07-01 18:00:00"))],
        offset=20,
    )
    append_messages(topics, TOPIC, make_insert_envelopes([1]), offset=10)
    monkeypatch.setattr("weirhouse.sources.files._MAX_BATCH_BYTES", 1)
    query = live.stream_routes(topics, f"{root}/routes")
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    routed_df = live.read_routes(spark, f"{root}/routes").select(
        "id", "newest_before", "route"
    )
    assert sorted(routed_df.collect()) == [(1, None, "on_time"), (2, NOON, "on_time")]
    append_messages(topics, TOPIC, make_insert_envelopes([3]), offset=15)
    with pytest.raises(StreamingQueryException, match="after higher offsets"):
        live.stream_routes(topics, f"{root}/routes").awaitTermination()


def test_redelivered_changes_do_not_undo_deletes_or_updates(spark, orders):
    later_changes = [
        envelope(make_order(1), None),
        envelope(make_order(2), make_order(2, "shipped")),
    ]
    delete_after_cutoff = envelope(
        make_order(2), None, ts_ms=to_epoch_micros("2024-07-01 12:00:01") // 1_000
    )
    messages_df = messages(
        spark,
        TOPIC,
        [
            *make_insert_envelopes([1, 2]),
            *later_changes,
            *make_insert_envelopes([1, 2]),
            delete_after_cutoff,
        ],
    )
    assert changes.table_as_of(orders([]), messages_df, NOON).collect() == [
        (2, 1, "shipped", NOON)
    ]


def test_batch_writes_one_file_per_small_date_partition(topics, root):
    for partition in range(4):
        values = [
            envelope(None, make_order(day, time=f"{july(day)} 10:00:00"))
            for day in (1, 2)
        ]
        append_messages(topics, TOPIC, values, partition=partition)
    lake.stream_to_lake(topics, f"{root}/lake").awaitTermination()
    assert len(list_data_files(f"{root}/lake")) == 2
