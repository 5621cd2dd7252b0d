"""Tests for physical plan properties that only affect performance at scale."""

from tests.samples import get_physical_plan
from weirhouse.cards.queries import debit_card_mart
from weirhouse.orders import changes
from weirhouse.orders.queries import order_newest_events
from weirhouse.quakes.queries import quake_region_daily_stats
from weirhouse.sources.topics import open_archived_topics
from weirhouse.trade.queries import trade_district_join, trade_top_commodities


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(quake_region_daily_stats(spark, data_dir))
    assert "EqualTo(feed,quakes)" in plan and "EqualTo(http_status,200)" in plan
    assert (
        "ReadSchema: struct<response_id:bigint,feed:string,http_status:int,body:string>"
        in plan
    )


def test_mart_scans_each_feed_once_without_forcing_broadcast(
    spark, data_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(debit_card_mart(spark, data_dir))
    assert plan.count("FileScan") == 3
    assert "Broadcast" not in plan and "Window" not in plan


def test_block_scans_decode_the_topic_once(spark, data_dir):
    history_df = changes.build_status_history(
        open_archived_topics(spark, data_dir).read(changes.TOPIC)
    )
    history_df.collect()
    assert get_physical_plan(history_df).count("FileScan") == 1


def test_top_n_queries_limit_rows_before_shuffle(spark, data_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        order_newest_events(spark, data_dir)
    )
    assert "row_number(), 5, Partial" in get_physical_plan(
        trade_top_commodities(spark, data_dir)
    )


def test_district_join_avoids_shuffle(spark, data_dir):
    assert "hashpartitioning" not in get_physical_plan(
        trade_district_join(spark, data_dir)
    )
