from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.brute_force import groups_of
from tests.compare import connect, row_multiset
from tests.samples import failing_column, july
from weirhouse.cards import live, loads, mart, quality, queries, usage
from weirhouse.cards.feeds import (
    FEEDS,
    ISSUED,
    NOT_ISSUED,
    ORDERS,
    STATUSES,
    TRANSACTIONS,
    FeedFolder,
    FeedLines,
)
from weirhouse.functions.sql import readable, try_parse_date
from weirhouse.sinks.audit import AuditLog
from weirhouse.sinks.files import overwrite
from weirhouse.sources.tables import SCHEMAS, as_struct

RUN_TIME = datetime(2024, 7, 9, 12)


# All card numbers, hashes and cookies in these tests are synthetic.
def make_order(card, day=1):
    return (
        f"hash-{card}",
        "2024-06-01 00:00:00",
        "https://cards.example/?a,b",
        "cookie",
        str(july(day)),
    )


def status(card, day=1, text=ISSUED, time="09:00:00"):
    return (text, f"{july(day)} {time}", card, f"hash-{card}", str(july(day)))


def make_transaction(card, amount, day=1, time="10:00:00"):
    return (card, amount, f"{july(day)} {time}", str(july(day)))


def write_feed_file(folder, feed, suffix, records):
    rows = [as_struct(feed.file_schema).names, *records]
    text = "".join(";".join(value or "" for value in row) + "\n" for row in rows)
    Path(folder.path, f"{feed.prefix}{suffix}.csv").write_text(text, encoding="utf-8")


def write_daily_feeds(folder, day, amount):
    daily_rows = (
        make_order("007", day),
        status("007", day),
        make_transaction("007", amount, day),
    )
    for feed, row in zip(FEEDS, daily_rows):
        write_feed_file(folder, feed, july(day), [row])


def read_transaction_levels(spark, lake_path):
    return sorted(
        mart.read_mart(spark, lake_path)
        .select("load_date", "transaction_level")
        .collect()
    )


@pytest.fixture
def folder(spark, tmp_path):
    (tmp_path / "feeds").mkdir()
    return FeedFolder(spark, str(tmp_path / "feeds"))


@pytest.fixture
def audit_log(spark, root):
    return AuditLog(spark, f"{root}/audit")


@pytest.fixture
def feed_lines(table):
    """Return a `FeedLines` factory that derives missing file names from each row's load date."""

    def make_feed_df(feed, rows):
        num_columns = len(as_struct(SCHEMAS[feed.table]))
        rows_with_filename = [
            (*row, f"{feed.prefix}{row[-1]}.csv")[:num_columns] for row in rows
        ]
        return table(rows_with_filename, SCHEMAS[feed.table])

    return lambda *rows_per_feed: FeedLines(*map(make_feed_df, FEEDS, rows_per_feed))


def test_mart_flags_and_grain(feed_lines):
    amounts = {
        "at": "300.00",
        "above": "300.50",
        "null": None,
        "comma": "400,50",
        "tie": "99.5",
    }
    transactions = [make_transaction(card, amount) for card, amount in amounts.items()]
    transactions += [
        make_transaction("tie", "450.0"),
        make_transaction("at", "900", time="10:00:01"),
        make_transaction("at", "900", time="09:61:00"),
        make_transaction("no status", "900"),
    ]
    statuses = [status(card) for card in (*amounts, "tie", "unused")]
    statuses += [
        status("above", text=NOT_ISSUED),
        status("above", text=None),
        status("at", day=2),
    ]
    orders = [make_order(card) for card in (*amounts, "tie", "unused", "no status")]
    mart_df = mart.build_mart(feed_lines(orders, statuses, transactions))
    assert row_multiset(
        mart_df.select("card_num", "transaction_level", "status_flag")
    ) == {
        ("at", False, True): 1,
        ("above", True, True): 1,
        ("above", True, False): 2,
        ("null", False, True): 1,
        ("comma", False, True): 1,
        ("tie", True, True): 1,
    }


def test_daily_rerun_overwrites_its_partition_even_with_empty_result(
    spark, folder, audit_log, root
):
    lake_path = f"{root}/mart"
    write_daily_feeds(folder, 1, "500")
    write_daily_feeds(folder, 2, "5")
    write_feed_file(folder, ORDERS, "2024-06-31", [])
    mart.load_mart_days(folder, lake_path, audit_log, RUN_TIME)
    assert read_transaction_levels(spark, lake_path) == [
        ("2024-07-01", True),
        ("2024-07-02", False),
    ]

    write_feed_file(folder, STATUSES, july(2), [])
    mart.load_mart_days(
        folder, lake_path, audit_log, RUN_TIME.replace(hour=13), july(2), july(2)
    )
    assert mart.read_mart(spark, lake_path).select("card_num", "url").collect() == [
        ("007", make_order("")[2])
    ]
    assert sorted(audit_log.read().collect()) == [
        ("debit_cards", "2024-07-01", 1, "2024-07-09 12:00:00"),
        ("debit_cards", "2024-07-02", 0, "2024-07-09 13:00:00"),
        ("debit_cards", "2024-07-02", 1, "2024-07-09 12:00:00"),
    ]


def test_backfill_includes_late_arriving_rows_within_date_range(
    spark, folder, audit_log, root
):
    lake_path = f"{root}/mart"
    for day in (1, 2):
        write_daily_feeds(folder, day, "5")
    late_rows = [make_transaction("007", "500", day, time="08:00:00") for day in (1, 2)]
    write_feed_file(folder, TRANSACTIONS, "resend", late_rows)
    mart.load_mart_days(folder, lake_path, audit_log, RUN_TIME)
    globs = (
        f"{folder.path}/{name}*.csv"
        for name in ("cards_2", "cards_status_", "transactions_")
    )
    mart.backfill_mart(spark, *globs, lake_path, first_day=july(2))
    assert read_transaction_levels(spark, lake_path) == [
        ("2024-07-01", False),
        ("2024-07-02", True),
    ]


def test_only_restated_days_are_written_and_logged(spark, feed_lines, audit_log, root):
    late_row = (
        *make_transaction("a", "500", day=2, time="08:00:00"),
        "transactions_resend.csv",
    )
    feeds = feed_lines(
        [make_order("a", day) for day in (1, 2, 3)],
        [
            status("a", 1),
            status("a", 2),
            (*status("a", 3), "cards_status_2024-07-04.csv"),
        ],
        [late_row, *(make_transaction("a", "5", day) for day in (1, 2, 3))],
    )
    initial_feeds = feed_lines(
        *([row] for row in (make_order("a"), status("a"), make_transaction("a", "999")))
    )
    overwrite(mart.build_mart(initial_feeds), f"{root}/mart", mart.MART_LAYOUT)
    assert sorted(
        mart.restate_mart(feeds, f"{root}/mart", audit_log, RUN_TIME).collect()
    ) == [
        (july(1), 1, 1, 0, 0, False),
        (july(2), 1, 1, 0, 1, True),
        (july(3), 0, 1, 1, 0, True),
    ]
    unchanged, *restated = read_transaction_levels(spark, f"{root}/mart")
    assert unchanged == ("2024-07-01", True)
    assert restated == [("2024-07-02", True), ("2024-07-03", False)]
    assert {row.load_date for row in audit_log.read().collect()} == {
        "2024-07-02",
        "2024-07-03",
    }


def test_flow_rerun_skips_dates_already_in_warehouse(
    folder, audit_log, warehouse, root
):
    write_daily_feeds(folder, 1, "5")
    loads.run_card_flow(folder, f"{root}/mart", audit_log, warehouse, RUN_TIME)
    for day in (1, 2):
        write_daily_feeds(folder, day, "500")
    loads.run_card_flow(
        folder, f"{root}/mart", audit_log, warehouse, RUN_TIME.replace(hour=15)
    )
    loaded_df = warehouse.read(mart.MART_NAME).select(
        "load_date", "transaction_level", "load_month"
    )
    assert sorted(loaded_df.collect()) == [
        (july(1), False, 202407),
        (july(2), True, 202407),
    ]
    assert sorted(loads.build_reconciliation_report(warehouse).collect()) == [
        ("debit_cards", str(july(day)), 1, "2024-07-09 15:00:00", 1) for day in (1, 2)
    ]


def test_mart_rows_without_a_load_date_are_rejected(spark, warehouse, tmp_path):
    file = tmp_path / "partition_date=2024-07-01" / "part-0.csv"
    file.parent.mkdir()
    header = "card_order_dt,card_num,cookie,url,transaction_level,status_flag,load_date"
    file.write_text(f"{header}\n,1,,,true,true,2024-07-01\n,2,,,true,true,\n")
    rejected_df = loads.load_warehouse(spark, str(tmp_path), warehouse)
    assert [row.card_num for row in rejected_df.collect()] == ["2"]
    assert [row.card_num for row in warehouse.read(mart.MART_NAME).collect()] == ["1"]


def test_failed_transaction_load_writes_no_audit_record(feed_lines, audit_log, root):
    transactions_df = feed_lines(
        [], [], [make_transaction("a", "5")]
    ).transactions.repartition(1)
    with pytest.raises(Exception, match="disk full"):
        failing_df = transactions_df.withColumn("amount", failing_column("amount"))
        loads.load_transactions(failing_df, f"{root}/lake", audit_log, RUN_TIME)
    assert audit_log.read().collect() == []


def test_validation_routes_every_row_to_clean_or_quarantine(spark, feed_lines, root):
    valid = make_transaction("0" * 16, " -9.5")
    invalid = make_transaction("0" * 16, "9,5")
    feeds = feed_lines(
        [], [], [valid, valid, valid, invalid, invalid, make_transaction("42", "9,5")]
    )
    counts_df = quality.validate_feeds(feeds, f"{root}/clean", f"{root}/quarantine")
    expected = {"ok": 1, "repeat": 2, "bad_value": 2, "bad_key": 1}
    assert dict(counts_df.select("verdict", "line_count").collect()) == expected
    (clean_row,) = spark.read.parquet(f"{root}/clean/card_transactions").collect()
    assert clean_row[:4] == (
        "0" * 16,
        Decimal("-9.50"),
        datetime(2024, 7, 1, 10),
        july(1),
    )
    quarantine_df = spark.read.parquet(f"{root}/quarantine/card_transactions")
    assert row_multiset(quarantine_df.select("amount", "verdict")) == {
        (" -9.5", "repeat"): 2,
        ("9,5", "bad_value"): 2,
        ("9,5", "bad_key"): 1,
    }


def test_manifest_falls_back_to_default_start_date(feed_lines):
    feeds = feed_lines([(*make_order("a"), "Cards_2024-07-01.csv")], [status("a")], [])
    start = quality.DEFAULT_START
    assert quality.build_file_manifest(feeds).collect() == [
        (start, start, False, False, False, False)
    ]


def test_late_arriving_rows_update_first_transaction(spark, folder, root):
    files = {
        "first": [
            make_transaction("a", "500", day=2),
            make_transaction("b", "n/a"),
            make_transaction("c", None),
        ],
        "late": [
            make_transaction("a", "-5"),
            make_transaction("b", "301"),
            make_transaction("b", "7"),
        ],
    }
    for suffix, rows in files.items():
        write_feed_file(folder, TRANSACTIONS, suffix, rows)
        live.stream_first_transactions(folder, f"{root}/cards").awaitTermination()
    first_timestamp = datetime(2024, 7, 1, 10)
    assert sorted(live.read_first_transactions(spark, f"{root}/cards").collect()) == [
        ("a", first_timestamp, -5, False, 2),
        ("b", first_timestamp, 301, True, 3),
        ("c", first_timestamp, None, False, 1),
    ]


def test_activations_match_across_restarts_and_midnight(spark, folder, root):
    status_by_card = {card: status(card, time="23:45:00") for card in "ab"}
    transaction_by_card = {
        card: make_transaction(card, "1", day=2, time="00:15:00") for card in "ab"
    }
    outside_window = make_transaction("a", "1", day=2, time="00:15:01")
    batches = [
        ([status_by_card["a"]], [transaction_by_card["b"]]),
        ([], [transaction_by_card["a"], transaction_by_card["a"], outside_window]),
        ([status_by_card["a"], status_by_card["b"], status_by_card["b"]], []),
    ]
    for batch_id, (statuses, transactions) in enumerate(batches):
        write_feed_file(folder, STATUSES, batch_id, statuses)
        write_feed_file(folder, TRANSACTIONS, batch_id, transactions)
        live.stream_activations(folder, f"{root}/matches").awaitTermination()
    matches_df = live.read_activations(spark, f"{root}/matches").select(
        "card_num", "delay_seconds"
    )
    assert row_multiset(matches_df) == {("a", 1_800): 2, ("b", 1_800): 1}


def test_identities_match_reference_connected_components(spark, data_dir):
    with connect(data_dir) as connection:
        edges = connection.sql(
            "SELECT card_num_md5, cookie FROM card_orders"
        ).fetchall()
    expected = Counter()
    for component in groups_of(
        (card, (cookie,) if cookie else card) for card, cookie in edges if card
    ):
        cards = [node for node in component if isinstance(node, str)]
        identity = (min(cards), len(cards), len(component) - len(cards))
        expected.update((card, *identity) for card in cards)
    assert row_multiset(queries.card_cookie_identities(spark, data_dir)) == expected


def test_approximate_quantiles_are_within_rank_tolerance(spark, data_dir):
    with connect(data_dir) as connection:
        daily_amounts = connection.sql(
            f"""SELECT load_day, list(value ORDER BY value) FROM (
                SELECT {try_parse_date("load_date")} AS load_day,
                    {readable("amount", "DECIMAL(12,2)")} AS value FROM card_transactions)
            WHERE COLUMNS(*) IS NOT NULL GROUP BY load_day ORDER BY load_day"""
        ).fetchall()
    estimates = sorted(queries.card_amount_quantiles_approx(spark, data_dir).collect())
    for row, (day, amounts) in zip(estimates, daily_amounts, strict=True):
        assert row[:3] == (day, len(amounts), sum(amount > 300 for amount in amounts))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.002 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_funnel_steps_count_only_cards_from_previous_step(feed_lines):
    feeds = feed_lines(
        [make_order(card) for card in "aabcde"],
        [*(status(card) for card in "abcz"), status("d", text=NOT_ISSUED)],
        [
            *(make_transaction(card, "300.01") for card in "adz"),
            make_transaction("b", "300"),
            make_transaction("b", "900", day=2),
        ],
    )
    assert usage.order_funnel(feeds).collect() == [
        ("https://cards.example/", 5, 3, 2, 1)
    ]


def test_rolling_spend_spans_midnight_and_excludes_rows_after_24_hours(feed_lines):
    transactions = [
        ("5", 1, "10:00:00"),
        ("12,50", 1, "10:00:00"),
        ("-1.25", 2, "09:59:59"),
    ]
    transactions += [("100", 2, "10:00:00"), ("7", 4, "00:00:00")]
    feeds = feed_lines(
        [],
        [],
        [
            *(make_transaction("a", *args) for args in transactions),
            make_transaction("b", "9"),
        ],
    )
    spend = sorted(usage.rolling_spend(feeds.transactions).collect())
    assert [row[2:] for row in spend] == [(2, 5), (3, 3.75), (2, 98.75), (1, 7), (1, 9)]
