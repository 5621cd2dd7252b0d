import json
from collections import Counter
from datetime import datetime
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import connect, row_multiset
from tests.samples import (
    NO_DELAY_POLICY,
    ScriptedTransport,
    list_data_files,
    append_messages,
    july,
    messages,
    make_responses,
)
from weirhouse.activities import flow, queries, reports, routes, sql, topic
from weirhouse.activities.backfill import backfill_activities
from weirhouse.activities.records import FEED, TOPIC
from weirhouse.activities.silver import build_silver
from weirhouse.activities.sport_model import predict_sports
from weirhouse.sources.raw import read_pages
from weirhouse.sources.topics import FileTopics


def page(size):
    return [(200, json.dumps([{"id": activity_id} for activity_id in range(size)]))]


def test_backfill_writes_only_complete_days_and_overwrites_their_pages(
    spark, table, root
):
    def run_backfill(script):
        accounts_df = table([[1]], "account_id bigint")
        transport = ScriptedTransport(script)
        outcomes_df = backfill_activities(
            transport, accounts_df, root, july(1), july(5), NO_DELAY_POLICY
        )
        landed_pages = read_pages(spark, root).where("body != '[]'").collect()
        daily_outcomes = [tuple(row)[2:] for row in sorted(outcomes_df.collect())]
        return daily_outcomes, sorted(
            (row.request_day.day, row.page) for row in landed_pages
        )

    script = {
        (1, 1, 1): [(429,), *page(100)],
        (1, 1, 2): page(1),
        (1, 2, 1): page(0),
        (1, 3, 1): page(100),
        (1, 4, 1): page(2),
    }
    outcomes, landed_pages = run_backfill(script)
    assert outcomes == [
        ("landed", 2, 101, 1),
        ("empty", 1, 0, 0),
        ("failed", 2, 0, 0),
        ("landed", 1, 2, 0),
    ]
    assert landed_pages == [(1, 1), (1, 2), (4, 1)]
    assert run_backfill({(1, 1, 1): page(99)})[1] == [(1, 1), (4, 1)]


def test_silver_load_reads_multiline_json_and_is_idempotent(spark, warehouse, root):
    file = Path(root, "raw", "2024", "07", "01", "data.json")
    file.parent.mkdir(parents=True)
    first = {
        "id": 1,
        "sport_type": "",
        "start_date_local": "2024-03-10T02:30:00Z",
        "start_latlng": [],
    }
    second = {
        "id": 2,
        "sport_type": "Run/Walk",
        "start_latlng": [50, 8.5],
        "device_name": "",
    }
    file.write_text(json.dumps([first, second], indent=2))
    for _ in range(2):
        silver_df = build_silver(
            spark, f"{root}/raw", f"{root}/silver", warehouse, "activities"
        )
    columns = [
        "activity_id",
        "activity_type",
        "start_datetime_local",
        "start_lon",
        "device_name",
    ]
    assert sorted(silver_df.select(columns).collect()) == [
        (1, None, datetime(2024, 3, 10, 2, 30), None, "Unknown"),
        (2, "Run/Walk", None, 8.5, ""),
    ]
    assert row_multiset(warehouse.read("activities")) == row_multiset(silver_df)


def test_published_messages_match_fetched_elements(spark, data_dir):
    def normalize_json(text):
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)

    with connect(data_dir) as connection:
        elements = connection.sql(
            f"SELECT element->>'id', element FROM {sql.PAGE_ELEMENTS}"
        ).fetchall()
    published = queries.activities_topic_publish(spark, data_dir).collect()
    actual = Counter((row.msg_key, normalize_json(row.msg_value)) for row in published)
    assert actual == Counter(
        (key, normalize_json(element)) for key, element in elements
    )
    assert all(row.name == json.loads(row.msg_value).get("name") for row in published)


def test_topic_dump_preserves_all_fields_and_reports_malformed_messages(spark, root):
    topics = FileTopics(spark, f"{root}/topics")
    raw_root = f"{root}/raw"
    with pytest.raises(FileNotFoundError):
        topic.dump_topic(topics, july(1), raw_root)
    append_messages(topics, TOPIC, [])
    topic.dump_topic(topics, july(1), raw_root)
    assert not Path(raw_root).exists()

    activity = {"id": 1, "name": 'a "b"\n😀', "brand_new": [None]}
    # Synthetic malformed payloads.
    malformed_values = [None, "[]", '{"id": 2', '{"id":2},"x":2']
    append_messages(
        topics, TOPIC, [json.dumps(activity, indent=1), *malformed_values, "{}"]
    )
    for _ in range(2):
        malformed_df = topic.dump_topic(topics, july(1), raw_root)
    assert sorted(row.msg_offset for row in malformed_df.collect()) == [1, 2, 3, 4]
    (file,) = list_data_files(f"{raw_root}/run_date=2024-07-01")
    assert json.loads(file.read_bytes()) == [activity, {}]


def test_topic_dump_respects_file_size_limit(spark, root):
    topics = FileTopics(spark, f"{root}/topics")
    append_messages(topics, TOPIC, [json.dumps({"name": "x" * 88})] * 20)
    topic.dump_topic(topics, july(1), f"{root}/raw", bytes_per_file=501)
    assert [
        len(json.loads(file.read_bytes())) for file in list_data_files(f"{root}/raw")
    ] == [5] * 4


def test_weekly_totals_use_latest_version_of_each_activity(spark):
    def make_run(activity_id, day, seconds, meters):
        start = f"{july(day)}T23:30:00Z"
        fields = {"start_date_local": start, "moving_time": seconds, "distance": meters}
        return {"id": activity_id, "sport_type": "Run", **fields}

    runs = [
        make_run(1, 1, 9, 9),
        make_run(1, 1, 100, 400),
        make_run(2, 7, 300, 600),
        make_run(3, 8, 0, None),
    ]
    body = json.dumps(runs)
    assert sorted(
        reports.weekly_totals(make_responses(spark, FEED, [body])).collect()
    ) == [
        (0, july(1), "Run", 2, 400, 1000.0, 0.0, 2.5),
        (0, july(8), "Run", 1, 0, 0.0, 0.0, None),
    ]


def test_source_reconciliation_compares_latest_versions(spark):
    fetched = [{"id": activity_id, "kudos_count": 5} for activity_id in (1, 2, 3)]
    published = [*fetched[:2], {"id": 2, "kudos_count": 6}, {"id": 4}]
    pages_df = make_responses(spark, FEED, [json.dumps(fetched)])
    messages_df = messages(spark, TOPIC, map(json.dumps, published))
    assert sorted(reports.reconcile_sources(pages_df, messages_df).collect()) == [
        (1, "same", 5, 5),
        (2, "different", 5, 6),
        (3, "pages_only", 5, None),
        (4, "topic_only", None, None),
    ]


def test_schema_drift_distinguishes_null_from_empty_and_missing(spark):
    body = json.dumps(
        [{"a": None, "A": ""}, {"a": [], "b": {"nested": None}}, {}, None, 5]
    )
    drift_df = reports.schema_drift(make_responses(spark, FEED, [body])).drop(
        "request_day", "first_seen"
    )
    assert sorted(drift_df.collect()) == [
        ("A", 3, 1, 0),
        ("a", 3, 2, 1),
        ("b", 3, 1, 0),
    ]


def test_sport_model_meets_accuracy_threshold_on_test_split(spark, data_dir):
    predictions = queries.activity_type_model(spark, data_dir).toPandas()
    held_out = predictions[predictions.split == "test"]
    assert (held_out.activity_type == held_out.predicted_type).mean() >= 0.85
    assert predictions.predicted_type.isin(
        predictions[predictions.split == "train"].activity_type
    ).all()


@pytest.mark.parametrize(("test_from", "expected"), [(july(2), "Run"), (july(1), None)])
def test_sport_model_handles_one_or_zero_training_examples(spark, test_from, expected):
    body = json.dumps([{"id": 1, "sport_type": "Run"}, {"id": 2, "distance": -1}])
    predictions = predict_sports(
        make_responses(spark, FEED, [body]), test_from
    ).collect()
    assert [row.predicted_type for row in predictions] == [expected] * 2


def test_held_out_labels_do_not_leak_into_sport_predictions(spark):
    def make_daily_response(day, sport, *distances):
        body = json.dumps(
            [{"id": d, "sport_type": sport, "distance": d} for d in distances]
        )
        return make_responses(spark, FEED, [body], day).withColumn(
            "request_day", F.lit(july(day))
        )

    train_df = make_daily_response(1, "Walk", 900, 1_100).union(
        make_daily_response(2, "Ride", 40_000, 60_000)
    )
    predictions_df = predict_sports(
        train_df.union(make_daily_response(3, "Secret", 1_000, 50_000)), july(3)
    )
    held_out_df = predictions_df.where("split = 'test'").select(
        "activity_id", "predicted_type"
    )
    assert sorted(held_out_df.collect()) == [(1_000, "Walk"), (50_000, "Ride")]


def test_flow_resumes_after_stop_and_ingests_external_files(
    spark, table, warehouse, root
):
    external_file = Path(root, "raw/2023/01/01/data.json")
    external_file.parent.mkdir(parents=True)
    activity = {
        "sport_type": "Run",
        "start_date_local": "2024-07-09T23:00:00Z",
        "distance": 5,
    }
    external_file.write_text(json.dumps([activity]))
    transport = ScriptedTransport({(1, 1, 1): [(429,), *page(100)], (1, 1, 2): page(3)})
    inputs = transport, table([[1]], "account_id bigint"), f"{root}/raw"
    outputs = f"{root}/silver", warehouse, "activities"
    for stop in (True, False):
        failed_df = flow.run_activity_flow(
            *inputs, *outputs, july(1), july(3), NO_DELAY_POLICY, stop
        )
        assert spark.catalog.tableExists(f"{warehouse.namespace}.activities") != stop
    assert failed_df.collect() == [(1, july(2))]
    assert row_multiset(flow.reconcile_load(*outputs)) == Counter(
        [(None, None, 103, 103, 0, 0.0), ("Run", july(9), 1, 1, 0, 5.0)]
    )


def decode_route(polyline):
    deltas, value, shift = [], 0, 0
    for code in (ord(character) - 63 for character in polyline or ""):
        if not 0 <= code < 64:
            return []
        value = value | code % 32 << shift
        shift = shift + 5
        if code < 32:
            deltas.append(-(value + 1) // 2 if value % 2 else value // 2)
            value = shift = 0
    points = list(zip(accumulate(deltas[::2]), accumulate(deltas[1::2])))
    out_of_bounds = any(abs(lat) > 90e5 or abs(lon) > 180e5 for lat, lon in points)
    return [] if shift or len(deltas) % 2 or out_of_bounds else points


def test_route_decoding_drops_malformed_polylines_entirely(table):
    # The malformed polylines are synthetic.
    polylines = ["@A??", "a________?@", "_cidP?"]
    polylines += ["_cidP?A?@?", "@A?", "@A_", "@A !", "~~~~~~~~@?", "", None]
    points_df = routes.decode_route_points(
        table(enumerate(polylines), "id bigint, route string")
    )
    expected = [
        (n, *row)
        for n, polyline in enumerate(polylines)
        for row in decode_route(polyline)
    ]
    assert expected == [(0, -1, 1), (0, -1, 1), (1, 1, -1), (2, 9_000_000, 0)]
    assert sorted(points_df.drop("position").collect()) == expected


def test_heatmap_matches_reference_decoder(spark, data_dir):
    with connect(data_dir) as connection:
        fetched = connection.sql(
            f"""SELECT element->>'id', element->>'$.map.summary_polyline' FROM {sql.PAGE_ELEMENTS}
            WHERE (element->>'id') IS NOT NULL ORDER BY response_id, place_in_body"""
        ).fetchall()
    point_counts = Counter()
    activity_counts = Counter()
    for route in dict(fetched).values():
        cells = [(lat // 100, lon // 100) for lat, lon in decode_route(route)]
        point_counts.update(cells)
        activity_counts.update(set(cells))
    expected = Counter(
        (*cell, point_counts[cell], activity_counts[cell]) for cell in point_counts
    )
    assert (
        row_multiset(queries.activity_route_heatmap(spark, data_dir)) == expected != {}
    )
