import json
from datetime import date, datetime
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from tests.samples import NO_DELAY_POLICY, ScriptedTransport, append_messages, july
from weirhouse.plans.days import split_into_daily_windows
from weirhouse.plans.ranges import KeySplit
from weirhouse.session import object_store_settings
from weirhouse.sources import api
from weirhouse.sources.database import SparkDatabase
from weirhouse.sources.tables import SCHEMAS
from weirhouse.sources.topics import FileTopics, KafkaTopics


@pytest.mark.parametrize(
    ("low", "high", "ranges"), [(0, 9, 4), (3, 4, 50), (5, 5, 3), (None, None, 2)]
)
def test_key_ranges_cover_each_row_exactly_once(table, low, high, ranges):
    source_df = table([[None], *([key] for key in range(-2, 12))], "id bigint")
    scanned_df = SparkDatabase(lambda _: source_df).read(
        "any", KeySplit("id", low, high, ranges)
    )
    assert scanned_df.count() == scanned_df.distinct().count() == 15


def test_daily_windows_handle_dst_transition(table):
    start_dates_df = table(
        [[date(2024, 3, 30)], [date(2024, 4, 1)], [date(2024, 4, 2)]], "start date"
    )
    windows_df = split_into_daily_windows(
        start_dates_df, F.col("start"), F.lit(date(2024, 4, 1)), F.lit("Europe/Berlin")
    )
    first, second = sorted(windows_df.collect())
    assert (first.day_path, first.after_epoch) == ("2024/03/30", 1_711_753_200)
    assert first.before_epoch == second.after_epoch == second.before_epoch - 23 * 3_600


def test_fetch_pages_paginates_and_retries_throttled_requests_up_to_limit(table):
    responses = {
        (1, 1, 1): [(429,), (429,), (200, "[1, 2]")],
        (1, 1, 2): [(200, "[3]")],
        (2, 1, 1): [(429,), (429,), (429,), (200, "[1]")],
        (3, 1, 1): [(500, "[1, 2]")],
        (4, 1, 1): [(200, "[NaN]")],
    }
    requests_df = table(
        [(n, july(1)) for n in range(1, 5)], "account_id bigint, request_day date"
    )
    pages_df = api.fetch_pages(
        requests_df,
        ScriptedTransport(responses),
        api.PaginationConfig(page_size=2),
        NO_DELAY_POLICY,
    )
    assert pages_df.rdd.getNumPartitions() == NO_DELAY_POLICY.max_concurrency
    assert sorted(pages_df.drop("request_day", "body").collect()) == [
        (1, 1, 200, 2, 2),
        (1, 2, 200, 0, 1),
        (2, 1, 429, 3, None),
        (3, 1, 500, 0, None),
        (4, 1, 200, 0, None),
    ]


def test_default_backoff_ends_just_after_quarter_hour():
    assert api.FetchPolicy().pause(now=14 * 60 + 50) == 25


def test_http_transport_renders_url_template(tmp_path):
    (tmp_path / "2024-07-01-2.json").write_text("[]")
    transport = api.HttpTransport(tmp_path.as_uri() + "/{request_day}-{page}.json")
    assert transport.get({"request_day": july(1)}, page=2, attempt=0) == (200, "[]")
    assert transport.get({"request_day": july(1)}, page=3, attempt=0) == (
        api.NO_ANSWER,
        None,
    )


def test_http_transport_sends_bearer_token_and_returns_error_status(monkeypatch):
    def raise_rate_limit_error(http_request, timeout):
        assert http_request.get_header("Authorization") == "Bearer not-a-token"
        raise HTTPError(http_request.full_url, 429, "slow down", None, None)

    monkeypatch.setattr(api, "urlopen", raise_rate_limit_error)
    # Dummy token, not a real credential.
    request = {"access_token": "not-a-token"}
    assert api.HttpTransport("https://api.example/").get(request, 1, 0) == (429, None)


def test_offset_ranges_are_half_open_and_select_partitions(spark, root):
    topics = FileTopics(spark, root)
    for partition in range(3):
        append_messages(topics, "t", ["a", "b", "c"], offset=10, partition=partition)
    messages_df = topics.read(start={("t", 0): 11, ("t", 1): 11}, end={("t", 0): 12})
    assert sorted(messages_df.select("msg_partition", "msg_offset").collect()) == [
        (0, 11),
        (1, 11),
        (1, 12),
    ]
    assert topics.read("t").count() == 9
    assert topics.read(start={}).count() == 0


def test_publish_preserves_message_order_per_key(spark, table, root):
    topics = FileTopics(spark, f"{root}/topics")
    for values in (["1", "2"], ["3", "é"]):
        topics.publish(
            table([("k", v) for v in values], "msg_key string, msg_value string"), "t"
        )
    published = topics.read("t").orderBy("msg_offset").collect()
    assert [row.msg_value.decode() for row in published] == ["1", "2", "3", "é"]
    assert len({row.msg_partition for row in published}) == 1


def test_kafka_options_encode_offset_and_timestamp_ranges():
    options = KafkaTopics.assignment({("t", 0): 11, ("t", 1): 5}, {("t", 0): 12})
    assert {name: json.loads(value) for name, value in options.items()} == {
        "assign": {"t": [0, 1]},
        "startingOffsets": {"t": {"0": 11, "1": 5}},
        "endingOffsets": {"t": {"0": 12, "1": -1}},
    }
    timestamp_options = KafkaTopics.period(
        datetime(1970, 1, 1, 0, 1), datetime(1970, 1, 2)
    )
    assert (
        timestamp_options["startingTimestamp"],
        timestamp_options["endingTimestamp"],
    ) == ("60000", "86400000")


def test_kafka_records_are_converted_to_message_schema(spark, table):
    records_df = spark.sql(
        "SELECT X'6B' AS key, X'76' AS value, 't' AS topic, 1 AS partition, 5L AS offset, "
        "timestamp_seconds(60) AS timestamp, 0 AS timestampType"
    )
    messages_df = KafkaTopics.from_records(records_df)
    assert messages_df.dtypes == table([], SCHEMAS["topic_messages"]).dtypes
    assert messages_df.collect() == [
        ("t", 1, 5, b"k", b"v", datetime(1970, 1, 1, 0, 1))
    ]


def test_object_store_ssl_setting_matches_endpoint_scheme():
    config_key = "spark.hadoop.fs.s3a.connection.ssl.enabled"
    assert object_store_settings("http://store.example")[config_key] == "false"
    assert object_store_settings("https://store.example")[config_key] == "true"
