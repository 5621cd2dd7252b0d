import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import row_multiset
from tests.samples import july, get_physical_plan
from weirhouse.operators import joins, merge, profile, ranking, scans, skew, snapshots

START = datetime(2024, 7, 1)


def test_latest_per_key_keeps_one_whole_row(table):
    rows = [
        ("a", 1, 1, "x"),
        ("a", 2, 2, None),
        ("a", None, 3, "y"),
        (None, None, 4, "z"),
    ]
    events_df = table(rows, "key string, ts int, id int, note string")
    latest_df = ranking.latest_per_key(
        events_df, ["key"], ["ts", "id"], events=F.count("*")
    )
    assert row_multiset(latest_df) == Counter(
        [("a", 2, 2, None, 3), (None, None, 4, "z", 1)]
    )


def test_first_rows_per_key_keeps_ties_and_duplicates(table):
    first_rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 1, "y")]
    other_rows = [("a", 2, "z"), ("a", None, "z"), (None, 0, "z"), ("b", None, "z")]
    events_df = table(first_rows + other_rows, "key string, ts int, note string")
    assert row_multiset(joins.first_rows_per_key(events_df, ["key"], "ts")) == Counter(
        first_rows
    )


@pytest.mark.parametrize("block_size", [1, 7, 10_000])
def test_block_scans_match_window_functions(table, block_size):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaabc"), position, rng.choice([None, rng.randrange(100)]))
        for position in rng.sample(range(-200, 200), 150)
    ]
    events_df = table(rows, "key string, position int, value int")
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = events_df.select(
        "*",
        F.lag(F.struct(value)).over(window),
        F.lead(F.struct(value)).over(window),
        F.max(value).over(preceding_window),
        F.count_if(value > 50).over(preceding_window),
    )
    actual_df = scans.with_scans(
        events_df,
        ["key"],
        ["position"],
        F.floor(F.col("position") / block_size),
        previous=scans.previous_row("value"),
        following=scans.next_row("value"),
        greatest=scans.max_before(value),
        large=scans.count_before(value > 50),
    )
    assert row_multiset(actual_df) == row_multiset(expected_df)


@pytest.mark.parametrize("short_history", [3, 500])
def test_as_of_join_matches_brute_force(table, short_history):
    rng = random.Random(2)

    def generate_timestamp():
        return START + timedelta(hours=4 * rng.randrange(40))

    states = [
        (key, generate_timestamp(), rng.choice([None, "off", "on"]))
        for key in "a" * 40 + "bbc"
    ]
    events = [(rng.choice("aabcd"), generate_timestamp()) for _ in range(200)]
    expected = Counter()
    for key, time in events:
        candidates = [
            state[1:] for state in states if state[0] == key and state[1] <= time
        ]
        latest = max(
            candidates,
            key=lambda state: (state[0], state[1] or ""),
            default=(None, None),
        )
        expected[key, time, *latest] += 1
    joined_df = joins.as_of_join(
        table(events, "key string, time timestamp_ntz"),
        table(states, "key string, since timestamp_ntz, state string"),
        "key",
        "time",
        "since",
        short_history,
    )
    assert row_multiset(joined_df) == expected


def test_forward_interval_join_bounds_are_inclusive(table):
    start = START + timedelta(seconds=59)
    events = [
        ("a", start + timedelta(seconds=delay)) for delay in (-1, 0, 1, 1, 60, 61)
    ]
    joined_df = joins.forward_interval_join(
        table([("a", start), ("b", start)], "key string, start timestamp_ntz"),
        table(events, "key string, time timestamp_ntz"),
        ["key"],
        "start",
        "time",
        timedelta(minutes=1),
    )
    assert sorted(row.delay_seconds for row in joined_df.collect()) == [0, 1, 1, 60]


def test_many_to_many_left_join_matches_builtin_left_join(table):
    left_df = table([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key int, x string")
    right_df = table([(1, "p"), (1, None), (3, "q"), (None, "r")], "key int, y string")
    expected_df = left_df.join(
        right_df.withColumn("matched", F.lit(True)), "key", "left"
    ).fillna(False)
    assert row_multiset(
        joins.many_to_many_left_join(left_df, right_df, ["key"])
    ) == row_multiset(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_and_spreads_duplicates_across_partitions(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    left_df = spark.range(0, 3_000, 1, 16).selectExpr(key_expr)
    right_df = spark.range(200).selectExpr("id % 100 AS key", "id AS partner")
    salted_df = joins.salted_join(
        left_df, right_df, ["key"], how, skew.is_hot_key(left_df, ["key"])
    )
    rows = salted_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:-1] for row in rows) == row_multiset(
        left_df.join(right_df, "key", how)
    )
    assert (
        len({row.task for row in rows if row.key == (None if "anti" in how else 0)}) > 1
    )


def test_lookup_join_allows_aqe_skew_join_optimization(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    facts_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 100) AS key"
    )
    lookup_df = spark.range(1_000).groupBy((F.col("id") % 100).alias("key")).count()
    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"])
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_upsert_replaces_whole_rows(table):
    target_df = table([("old", 1), ("kept", 2)], "note string, key int")
    updates_df = table([(1, None), (3, "new")], "key int, note string")
    merged_df = merge.upsert(target_df, updates_df, ["key"])
    assert row_multiset(merged_df) == Counter([(None, 1), ("kept", 2), ("new", 3)])


def test_find_missing_rows_accounts_for_duplicates(table):
    source_df = table([["a"]] * 3 + [[None]] * 2 + [["b"]], "value string")
    target_df = table([["a"], [None], ["b"], ["b"], ["c"]], "value string")
    assert row_multiset(merge.find_missing_rows(source_df, target_df)) == {
        ("a",): 2,
        (None,): 1,
    }


def test_repeat_rows_spreads_large_counts_across_partitions(table):
    counts_df = table(
        [("hot", 95), ("one", 1), ("none", 0)], "value string, copies int"
    )
    repeated_df = skew.repeat_rows(counts_df, "copies", chunk=10)
    assert row_multiset(repeated_df) == {("hot",): 95, ("one",): 1}
    assert (
        max(
            row.partition_rows
            for row in profile.partition_profile(repeated_df).collect()
        )
        < 60
    )


def test_salted_aggregation_matches_unsalted(spark):
    df = spark.range(500).selectExpr(
        "nullif(id % 4, 3) AS key",
        "nullif(id, 8) AS id",
        "CAST(if(id % 4 = 1, NULL, id) AS DECIMAL(15,2)) AS amount",
    )
    salted_df = skew.aggregate_with_salt(df, ["key"], counted="id", summed="amount")
    expected_df = df.groupBy("key").agg(F.count("id"), F.sum("amount"))
    assert row_multiset(salted_df) == row_multiset(expected_df)
    assert dict(salted_df.dtypes)["total_sum"] == "decimal(25,2)"


def test_detects_hot_keys_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 10 <> 5 THEN id END"
    (hot_key,) = skew.hot_keys(
        spark.range(200_000).selectExpr(f"{key_expr} AS key"), "key"
    ).collect()
    assert (hot_key.key_value, hot_key.total_rows) == ("-1", 180_000)
    assert hot_key.estimated_rows == pytest.approx(2_000, abs=200)


def test_profile_partitioning_matches_actual_repartition(spark):
    df = spark.range(0, 1_000, 1, 3).selectExpr(
        "CAST(nullif(id % 5, 0) AS STRING) AS key"
    )
    strategies = {
        "even": skew.round_robin_partition_id(8),
        "keyed": skew.hash_partition_id(8, "key"),
    }
    stats = skew.profile_partitioning(df, "key", 8, strategies).collect()
    round_robin_stats, hash_stats = (
        [row for row in stats if row.spread == name] for name in strategies
    )
    assert len(round_robin_stats) == len(hash_stats) == 8
    assert {row.total_rows for row in stats} == {1_000}
    assert all(abs(row.slice_rows - 125) <= 3 for row in round_robin_stats)
    assert sum(row.slice_keys for row in hash_stats) == 5
    partition_sizes = dict(
        profile.partition_profile(df.repartition(8, "key")).collect()
    )
    assert {
        row.slice_id: row.slice_rows for row in hash_stats if row.slice_rows
    } == partition_sizes


def test_text_column_profile(table):
    df = table(
        [("", None), ("😀😀", None), ("😀😀", None), (None, None)], "a string, b string"
    )
    assert row_multiset(profile.text_column_profile(df)) == Counter(
        [("a", 4, 1, "", "😀😀", 2, 2), ("b", 4, 4, None, None, None, 0)]
    )


def test_snapshot_diffs_and_scd2_history_reproduce_every_snapshot(table):
    rng = random.Random(3)
    daily_snapshots = {
        july(day): {
            key: rng.choice([None, "x", "x"]) for key in range(30) if rng.random() < 0.7
        }
        for day in (1, 2, 5, 6)
    }
    rows = [
        (key, value, day)
        for day, snapshot in daily_snapshots.items()
        for key, value in snapshot.items()
    ]
    snapshots_df = table(rows, "key int, value string, dt date")
    changes = snapshots.diff_snapshots(snapshots_df, "key").collect()
    history = snapshots.build_scd2_history(snapshots_df, "key").collect()
    replica = {}
    for day, snapshot in daily_snapshots.items():
        for change in (change for change in changes if change.dt == day):
            assert replica.pop(change.key, None) == change.before != change.after
            assert (change.op == "r") == (day == july(1))
            if change.op != "d":
                replica[change.key] = change.after
        assert dict(replica.values()) == snapshot
        active_rows = [
            row for row in history if row.valid_from <= day < (row.valid_to or july(31))
        ]
        assert Counter((row.key, row.value) for row in active_rows) == Counter(
            snapshot.items()
        )


def test_more_shuffle_partitions_lower_hot_key_threshold(spark, configure):
    df = spark.range(20_000).selectExpr("if(id < 130, -1, id) AS key")
    assert df.filter(skew.is_hot_key(df, ["key"])).count() == 0
    configure({"spark.sql.shuffle.partitions": "200"})
    assert df.filter(skew.is_hot_key(df, ["key"])).count() == 130
