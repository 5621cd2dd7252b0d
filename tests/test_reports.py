"""Tests for the customs, install, credit and monitoring jobs."""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import connect, row_multiset
from tests.samples import (
    list_data_files,
    append_messages,
    july,
    messages,
    get_physical_plan,
    make_responses,
)
from weirhouse.credit import summary
from weirhouse.installs.audience import rolling_users, store_daily_summaries
from weirhouse.installs.reports import daily_report, load_hourly_grid
from weirhouse.monitoring import feeds, loads, topics
from weirhouse.monitoring.queries import MONITORED_KEYS, hot_keys_approx
from weirhouse.orders.lake import compact_lake
from weirhouse.sources.tables import SCHEMAS, as_struct, read_table
from weirhouse.sources.topics import FileTopics
from weirhouse.trade import layouts, queries, records, reports

INSTALLS_SCHEMA = "user_id bigint, os string, ts timestamp_ntz"


@pytest.fixture
def customs(table):
    columns = as_struct(SCHEMAS["customs_records"]).names
    return lambda *rows: table(
        [map(row.get, columns) for row in rows], SCHEMAS["customs_records"]
    )


def test_invalid_fields_are_nulled_and_counted(customs):
    raw_row = {
        "month": "13/2016",
        "value": "1,5",
        "netto": "0.0005",
        "quantity": "-12.5",
        "region": "",
    }
    (typed,) = records.cast_columns(
        customs({**raw_row, "load_date": "2024-01-01T10"})
    ).collect()
    assert (typed.netto, typed.quantity, typed.load_dt) == (
        Decimal("0.001"),
        -12,
        date(2024, 1, 1),
    )
    assert (typed.month_start, typed.value, typed.region, typed.bad_fields) == (
        None,
        None,
        None,
        3,
    )


def test_all_layouts_preserve_rows(customs, root):
    dated_row = {
        "code": "007",
        "measure_eng": ' sets; 12" ',
        "country": "",
        "load_date": "2024-01-01",
    }
    customs_df = customs(
        dated_row, dated_row, dated_row, {}, {"load_date": "2024-01-02 10:00"}
    )
    for layout in ("flat", "dated", "dated_compact", "single_file"):
        written_df = layouts.write_layout(customs_df, f"{root}/{layout}", layout)
        assert row_multiset(written_df) == row_multiset(
            records.with_load_day(customs_df)
        )
    assert len(list_data_files(f"{root}/dated_compact")) == 3
    assert len(list_data_files(f"{root}/single_file")) == 1
    single_day_df = layouts.rewrite_layouts(
        customs_df, root, date(2024, 1, 1), ["dated"]
    )
    assert single_day_df.count() == 3
    assert "PartitionFilters: [isnotnull(load_dt" in get_physical_plan(single_day_df)


@pytest.mark.parametrize("layout", ["dated_compact", "single_file"])
def test_single_file_is_written_by_multiple_tasks(
    spark, root, configure, monkeypatch, layout
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    customs_df = spark.range(0, 40_000, 1, 4).selectExpr(
        "string(id) code", "'2024-01-01' load_date"
    )
    original_save = layouts.Layout.save
    part_file_counts = []

    def save_and_count_files(*args, **kwargs):
        original_save(*args, **kwargs)
        part_file_counts.append(len(list_data_files(root)))

    monkeypatch.setattr(layouts.Layout, "save", save_and_count_files)
    layouts.write_layout(customs_df, f"{root}/copy", layout)
    assert part_file_counts[-1] > 1
    (merged_file,) = list_data_files(root)
    header, *codes = (
        line.split(";")[0] for line in merged_file.read_text().splitlines()
    )
    assert (header, sorted(map(int, codes))) == ("code", list(range(40_000)))


def test_column_and_partition_profiles_match_exact_counts(spark, data_dir):
    column_profiles = queries.trade_column_profile_approx(spark, data_dir).collect()
    with connect(data_dir) as connection:
        for name, *stats, approx_distinct in column_profiles:
            ((*exact_stats, exact_distinct),) = connection.sql(
                f"""SELECT count(*), count(*) - count(c), min(c), max(c), max(length(c)),
                    count(DISTINCT c) FROM (SELECT "{name}" AS c FROM customs_records)"""
            ).fetchall()
            assert stats == exact_stats
            assert approx_distinct == pytest.approx(exact_distinct, rel=0.03)
    partition_profiles = queries.trade_repartition_profile(spark, data_dir).toPandas()
    assert len(column_profiles) == 11 and len(partition_profiles) == 16
    assert set(partition_profiles.groupby("spread").slice_rows.sum()) == {
        column_profiles[0].total_rows
    }


def test_hot_keys_match_exact_counts(spark, data_dir):
    hot_keys = hot_keys_approx(spark, data_dir).collect()
    for table, key in MONITORED_KEYS.items():
        values = read_table(spark, data_dir, table).select(key).dropna().collect()
        exact_counts = Counter(str(value) for (value,) in values)
        estimates = {
            row[1]: row[2:] for row in hot_keys if row.key_column == f"{table}.{key}"
        }
        assert {
            value for value, count in exact_counts.items() if count >= len(values) / 100
        } <= set(estimates)
        for value, metrics in estimates.items():
            assert exact_counts[value] >= len(values) / 200
            assert metrics == (
                pytest.approx(exact_counts[value], abs=len(values) / 1_000),
                len(values),
            )


def test_rolling_users_merge_summaries_across_runs(spark, data_dir, root):
    installs_df = read_table(spark, data_dir, "app_installs").where(F.day("ts") != 3)
    for month_filter in ("month(ts) < 7", "month(ts) >= 7"):
        store_daily_summaries(installs_df.where(month_filter), root)
    install_events = [
        (row.ts.date(), row.user_id)
        for row in installs_df.dropna(subset="user_id").collect()
    ]
    estimates = rolling_users(spark, root).collect()
    assert {row.event_date: row.installs for row in estimates} == Counter(
        day for day, _ in install_events
    )
    for day, _, *user_counts in estimates:
        for window_start, estimate in zip(
            (day, day - timedelta(days=6), date.min), user_counts
        ):
            exact_count = len(
                {
                    user_id
                    for event_date, user_id in install_events
                    if window_start <= event_date <= day
                }
            )
            assert estimate == pytest.approx(exact_count, rel=0.03)


def test_load_health_compares_with_last_known_count(table):
    log_entries = [
        (1, 10, "b"),
        (1, 99, "a"),
        (3, 5, "a"),
        (4, None, "a"),
        (5, 2, "a"),
        (6, 2**62, "a"),
    ]
    load_log_df = table(
        [("m", str(july(day)), *rest) for day, *rest in log_entries * 2],
        SCHEMAS["mart_load_log"],
    )
    health = sorted(loads.check_load_health(load_log_df).collect())
    assert [row.verdict for row in health] == [
        "ok",
        "missing",
        "ok",
        "missing",
        "drop",
        "spike",
    ]
    assert [row.runs for row in health] == [2, 0, 1, 1, 1, 1]


def test_fetch_gaps_handle_unrequested_days_and_superseded_responses(table):
    # The truncated body is synthetic test data.
    responses = [
        (1, 500, "{}"),
        (3, 200, "[]"),
        (3, 429, None),
        (5, 200, "{}"),
        (5, 200, "{"),
        (7, 200, "1"),
    ]
    rows = [
        (response_id, "quakes", 1, july(day), 1, datetime(2024, 7, 9), status, body)
        for response_id, (day, status, body) in enumerate(responses)
    ]
    gaps_df = feeds.find_fetch_gaps(table(rows, SCHEMAS["api_responses"])).drop(
        "feed", "account_id"
    )
    assert sorted(gaps_df.collect()) == [
        (july(1), july(2), 2, 1),
        (july(4), july(7), 4, 3),
    ]


def test_inferred_schema_parses_all_valid_payloads(spark):
    payloads = [
        {"n": 1, "unset": None, "items": []},
        {"n": 2.5, "items": [{"id": 2**40}, {"odd name": True}]},
    ]
    responses_df = make_responses(
        spark, "weather", [*map(json.dumps, payloads), "not JSON"]
    )
    schemas_df = feeds.infer_schemas(
        responses_df, messages(spark, "t", ['{"a": 1}', '{"a": [1]}'])
    )
    weather, topic = sorted(schemas_df.collect())
    assert weather[:4] == ("feed", "weather", 3, 1)
    assert weather.schema_ddl == (
        "STRUCT<items: ARRAY<STRUCT<id: BIGINT, `odd name`: BOOLEAN>>, n: DOUBLE, unset: STRING>"
    )
    assert topic == ("topic", "t", 2, 0, "STRUCT<a: VARIANT>")
    parsed = responses_df.select(F.from_json("body", weather.schema_ddl)["n"]).collect()
    assert [row[0] for row in parsed] == [1.0, 2.5, None]


def test_topic_progress_accumulates_across_restarts(spark, root):
    source = FileTopics(spark, f"{root}/topics")
    path = f"{root}/progress"
    for offset, values in [(5, ['{"ts_ms":1719791999000}', None]), (0, ["{}", "[]"])]:
        append_messages(source, "t", values, offset=offset)
        topics.stream_progress(source, path).awaitTermination()
    metrics = topics.read_progress(spark, path).collect()
    assert metrics == [("t", 0, datetime(2024, 7, 1), 4, 0, 6, 27, 2, 1_000)]


def test_countries_are_ranked_by_row_count_then_name(customs):
    customs_df = customs(
        *({"country": name} for name in [None, "de", "NA", "DE", "NA", "FR"])
    )
    ranked = reports.country_profile(customs_df).collect()
    assert ranked == [("NA", 2), ("DE", 1), ("FR", 1), ("de", 1), (None, 1)]


def test_balances_and_top_commodities_normalize_case_and_whitespace(customs):
    rows = [
        ("01/2016", "DE", "IM", "0101000000", "10"),
        ("01/2016", " de", "ex", "0202000000", "25.505"),
        ("01/2017", "DE", "IM", "0101999999", "20"),
        ("02/2017", "DE", "IM", "0404000000", "15"),
        ("13/2017", "DE", "IM", "0303000000", "15"),
        ("02/2017", "DE", "IM", "0505000000", "99,9"),
    ]
    columns = "month", "country", "direction_eng", "code", "value"
    customs_df = customs(*(dict(zip(columns, row)) for row in rows))
    assert sorted(reports.monthly_balance(customs_df).collect()) == [
        ("DE", date(2016, 1, 1), 10, Decimal("25.51"), Decimal("15.51"), None),
        ("DE", date(2017, 1, 1), 20, 0, -20, Decimal("15.51")),
        ("DE", date(2017, 2, 1), 15, 0, -15, None),
    ]
    assert sorted(reports.top_commodities(customs_df, count=2).collect()) == [
        ("DE", "EX", 1, "0202", Decimal("25.51"), 1.0),
        ("DE", "IM", 1, "0101", 30, 0.5),
        ("DE", "IM", 2, "0303", 15, 0.25),
    ]


def test_users_are_new_only_on_their_first_day(table):
    install_events = [
        (1, "iOS", 1),
        (1, " ios", 1),
        (1, "iOS", 2),
        (2, "iOS", 2),
        (None, "", 2),
    ]
    rows = [
        (user_id, os_name, datetime(2024, 7, day))
        for user_id, os_name, day in install_events
    ]
    assert sorted(
        daily_report(table([*rows, (3, "iOS", None)], INSTALLS_SCHEMA)).collect()
    ) == [
        (july(1), "ios", 2, 1, 1),
        (july(2), "ios", 2, 2, 1),
        (july(2), "unknown", 1, 0, 0),
    ]


def test_hourly_grid_upserts_current_window_and_preserves_older_hours(table, warehouse):
    old_hour = datetime(2024, 5, 25, 3)
    recent_hour = datetime(2024, 7, 1, 9)
    for run_time, hours in [
        (recent_hour, [old_hour, recent_hour]),
        (datetime(2024, 7, 21, 9, 30), [recent_hour] * 2),
    ]:
        installs_df = table(
            [(1, "iOS", hour + timedelta(minutes=59)) for hour in hours],
            INSTALLS_SCHEMA,
        )
        load_hourly_grid(installs_df, warehouse, "grid", run_time)
    grid_df = warehouse.read("grid").select("hour_start", "os", "month_key", "installs")
    assert grid_df.count() == 2 * (1_000 + 20 * 24)
    nonzero_rows = sorted(grid_df.where("installs > 0").collect())
    assert nonzero_rows == [
        (old_hour, "iOS", 202405, 1),
        (recent_hour, "iOS", 202407, 2),
    ]


def test_unmatched_applications_are_classified_by_reason(table):
    rows = [(july(2), product_id, Decimal(10)) for product_id in (1, 1, 2, 3, 4, None)]
    applications_df = table(
        rows, "dt date, product_id bigint, requested_amount decimal(15,2)"
    )
    products_df = table(
        [(july(2), 1), (july(1), 1), (july(1), 2)], "dt date, product_id bigint"
    )
    assert sorted(
        summary.audit_unmatched_applications(applications_df, products_df)
        .drop("dt")
        .collect()
    ) == [
        ("matched", 2, 1, 20),
        ("no_product", 1, 0, 10),
        ("other_day", 1, 1, 10),
        ("unknown_product", 2, 2, 20),
    ]


def test_missing_input_path_raises_instead_of_truncating_output(spark, warehouse, root):
    for job in (
        summary.build_summary,
        summary.build_all_snapshots_summary,
        compact_lake,
    ):
        with pytest.raises(FileNotFoundError):
            job(spark, f"{root}/misspelt", f"{root}/silver")
    with pytest.raises(FileNotFoundError):
        loads.rebuild_report(spark, f"{root}/misspelt", warehouse)
    assert not list_data_files(root)
