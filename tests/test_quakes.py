import gzip
import hashlib
import os
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.brute_force import find_nearby_pairs, groups_of
from tests.compare import connect, row_multiset
from tests.samples import (
    NO_DELAY_POLICY,
    ScriptedTransport,
    collection,
    feature,
    july,
    to_epoch_micros,
    make_responses,
)
from weirhouse.plans.cursors import CursorTable
from weirhouse.quakes import (
    catalogue,
    events,
    landing,
    live,
    loads,
    queries,
    regions,
    sql,
)
from weirhouse.sinks.files import append
from weirhouse.sinks.raw import land_pages
from weirhouse.sources.database import SparkDatabase
from weirhouse.sources.tables import SCHEMAS

# Synthetic response body, deliberately truncated.
TRUNCATED_PAYLOAD = collection(feature("lost"))[:-2]


def make_daily_payload(day, *event_ids):
    time_ms = to_epoch_micros(f"{july(day)} 00:30:00") // 1_000
    return collection(
        *(
            feature(event_id, time=time_ms, place="Town, Shire")
            for event_id in event_ids
        )
    )


@pytest.fixture
def lookup(table):
    place_hash = hashlib.md5(b"open sea").hexdigest()
    rows = [("Open Sea", "Zone B"), ("open sea", "Zone A"), ("OPEN SEA", None)]
    return table([(*row, place_hash) for row in rows], SCHEMAS["place_regions"])


@pytest.fixture
def land(table, root):
    def land_page(account_id, day, body):
        schema = "account_id bigint, page int, request_day date, body string"
        page_df = table([(account_id, 1, july(day), body)], schema)
        land_pages(page_df, f"{root}/raw")

    return land_page


def test_region_lookup_takes_precedence_over_parsed_region(spark, lookup):
    expected = {
        "  OPEN sea ": ("OPEN sea", "Zone A"),
        "A, B, C": ("A", "B"),
        "A,": ("A", ""),
        "nowhere": ("nowhere", None),
        None: (None, None),
    }
    body = collection(*(feature(place, place=place) for place in expected))
    flattened_df = events.flatten(
        events.parse_features(
            make_responses(spark, events.FEED, [body, TRUNCATED_PAYLOAD])
        )
    )
    enriched_df = events.enrich(flattened_df, lookup).select("id", "place", "region")
    assert row_multiset(enriched_df) == Counter(
        (place, *parts) for place, parts in expected.items()
    )


def test_failed_day_blocks_only_affected_account(spark, table, root):
    accounts_df = table([[1], [2]], "account_id bigint")
    cursors = CursorTable(spark, f"{root}/cursors")
    responses = {
        (a, day, 1): [(200, make_daily_payload(day, "x"))]
        for a in (1, 2)
        for day in (1, 2, 3)
    }
    responses[1, 2, 1] = [(200, collection())]

    def run_landing(failures):
        transport = ScriptedTransport({**responses, **failures})
        failed_df = landing.land_quakes(
            transport,
            accounts_df,
            f"{root}/raw",
            cursors,
            july(4),
            july(1),
            NO_DELAY_POLICY,
        )
        landed = landing.landed_days(spark, f"{root}/raw", cursors).collect()
        days = sorted(
            (row.account_id, row.request_day.day, row.cursor_date.day) for row in landed
        )
        return failed_df.collect(), days

    first_account_days = [(1, 1, 3), (1, 3, 3)]
    assert run_landing({(2, 2, 1): [(200, TRUNCATED_PAYLOAD)]}) == (
        [(2, july(2), 200)],
        [*first_account_days, (2, 1, 1)],
    )
    failure_before_cursor = {(1, 1, 1): [(500,)]}
    assert run_landing(failure_before_cursor) == (
        [],
        [*first_account_days, (2, 1, 3), (2, 2, 3), (2, 3, 3)],
    )


def test_requests_stop_after_failed_day(spark, table, root):
    # The second day's stub is not a valid response, so requesting it would fail the job.
    transport = ScriptedTransport({(1, 1, 1): [(503,)], (1, 2, 1): [()]})
    accounts_df = table([[1]], "account_id bigint")
    cursors = CursorTable(spark, f"{root}/cursors")
    fetch_args = (july(3), july(1), NO_DELAY_POLICY)
    failed_df = landing.land_quakes(
        transport, accounts_df, f"{root}/raw", cursors, *fetch_args
    )
    assert failed_df.collect() == [(1, july(1), 503)]


def test_daily_load_overwrites_days_with_current_events(spark, land, warehouse, root):
    def load(*days):
        malformed_df = loads.load_days(spark, f"{root}/raw", warehouse, "quakes", *days)
        event_counts = Counter(
            row.event_id for row in warehouse.read("quakes").collect()
        )
        return event_counts, malformed_df.drop("file").collect()

    land(1, 1, make_daily_payload(1, "a", "withdrawn", None))
    land(2, 1, TRUNCATED_PAYLOAD)
    land(1, 2, make_daily_payload(2, "b"))
    assert load() == ({"a": 1, "withdrawn": 1, None: 1, "b": 1}, [(2, 1, july(1))])
    land(1, 1, make_daily_payload(1, "a", "a"))
    land(2, 1, make_daily_payload(1, "a"))
    land(1, 2, collection())
    assert load(july(1), july(1)) == ({"a": 3, "b": 1}, [])
    assert load() == ({"a": 3}, [])


def test_daily_load_accepts_external_files_and_rejects_unknown_layouts(
    spark, warehouse, root
):
    for day, folder in enumerate(["2024/07/01", "request_day=2024-07-02"], 1):
        Path(root, folder).mkdir(parents=True)
        Path(root, folder, "data.json").write_text(make_daily_payload(day, "x"))
    loads.load_days(spark, root, warehouse, "quakes")
    loaded_df = warehouse.read("quakes").select("request_day", "account_id", "event_id")
    assert sorted(loaded_df.collect()) == [(july(1), None, "x"), (july(2), None, "x")]
    Path(root, "2024", "events.json").write_text(collection())
    with pytest.raises(ValueError, match="not a day folder"):
        loads.load_days(spark, root, warehouse, "quakes")


def test_enriched_load_appends_new_dates_and_skips_processed_files(
    land, lookup, warehouse, root
):
    source = SparkDatabase(lambda _: lookup)
    load = partial(
        loads.load_enriched, f"{root}/raw", source, f"{root}/regions", warehouse
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load("quakes")
    processed_file = Path(root, "raw/old.json.gz")
    content = make_daily_payload(2, "first").encode()
    processed_file.parent.mkdir()
    processed_file.write_bytes(gzip.compress(content))
    load("quakes")
    # Corrupt the file but preserve its size and mtime, so any job that rereads it fails.
    original_stat = processed_file.stat()
    processed_file.write_bytes(b"?" * original_stat.st_size)
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    land(2, 2, make_daily_payload(2, "too late"))
    land(1, 1, make_daily_payload(3, "old folder"))
    for _ in range(2):
        load("quakes")
    assert sorted(row.id for row in warehouse.read("quakes").collect()) == [
        "first",
        "old folder",
    ]
    processed_file.write_bytes(gzip.compress(content))
    load("rebuilt")
    assert warehouse.read("rebuilt").count() == 3


def test_flow_stops_at_failed_step_and_completes_on_rerun(
    spark, table, lookup, warehouse, root
):
    transport = ScriptedTransport(
        {(1, day, 1): [(200, make_daily_payload(day, "x"))] for day in (1, 2)}
    )

    def run_flow(source):
        accounts_df = table([[1]], "account_id bigint")
        fetch_args = (july(3), july(1), NO_DELAY_POLICY)
        loads.run_quake_flow(
            transport, accounts_df, source, root, warehouse, "quakes", *fetch_args
        )

    with pytest.raises(AnalysisException):
        run_flow(SparkDatabase.from_folder(spark, f"{root}/absent"))
    assert not spark.catalog.tableExists(f"{warehouse.namespace}.quakes")
    run_flow(SparkDatabase(lambda _: lookup))
    assert sorted(row.load_date for row in warehouse.read("quakes").collect()) == [
        july(1),
        july(2),
    ]


def test_late_arriving_stale_revision_does_not_overwrite_latest(spark, lookup, root):
    newer_body = collection(
        feature("a", updated=2, mag=5.0), feature("a", updated=2, mag=6.0)
    )
    older_body = collection(feature("a", updated=None, mag=4.0), feature(None, mag=9.0))
    catalogue_df = catalogue.rebuild_catalogue(
        make_responses(spark, events.FEED, [newer_body, older_body]), f"{root}/all"
    )
    metrics_df = catalogue_df.select(
        "magnitude", "first_magnitude", "sightings", "revisions"
    )
    assert metrics_df.collect() == [(6.0, 4.0, 3, 1)]
    for response_id, body in enumerate([newer_body, older_body]):
        append(
            make_responses(spark, events.FEED, [body], first_id=response_id),
            f"{root}/answers",
        )
        live.stream_enriched(
            f"{root}/answers", lookup, f"{root}/live"
        ).awaitTermination()
    assert [
        row.magnitude for row in live.read_enriched(spark, f"{root}/live").collect()
    ] == [6.0]


def test_sequences_match_brute_force_result(spark, data_dir):
    with connect(data_dir) as connection:
        located_events = connection.sql(
            f"""SELECT id, time_ms, longitude, latitude FROM {sql.EVENTS}
            WHERE time_ms + longitude + latitude IS NOT NULL
            ORDER BY magnitude DESC NULLS LAST, id"""
        ).fetchall()
    magnitude_rank = {event[0]: rank for rank, event in enumerate(located_events)}
    expected = Counter(
        (event_id, min(group), len(group), min(group, key=magnitude_rank.get))
        for group in groups_of(
            [
                *find_nearby_pairs(located_events, 10, 3_600_000),
                *zip(magnitude_rank, magnitude_rank),
            ]
        )
        for event_id in group
    )
    assert row_multiset(queries.quake_sequences(spark, data_dir)) == expected


def test_region_predictions_are_accurate_on_test_split(spark, data_dir):
    predictions = queries.quake_region_model(spark, data_dir).toPandas()
    test_split = predictions[predictions.split == "test"]
    assert (test_split.text_region == test_split.predicted_region).mean() >= 0.9
    assert predictions.predicted_region.isin(
        predictions[predictions.split == "train"].text_region
    ).all()


def test_region_can_span_antimeridian(spark):
    body = collection(
        feature("taught", (179.9, -15), place="Reef, Isles"),
        feature("far", (-170.0, -15), place="Rock, Atolls"),
        feature("asked", (-179.9, -15), place="open sea"),
    )
    responses_df = make_responses(spark, events.FEED, [body])
    predictions_df = regions.predict_regions(responses_df, test_from=july(2)).where(
        "id = 'asked'"
    )
    assert predictions_df.collect() == [("asked", "unlabelled", None, "Isles")]
    untrained_predictions = regions.predict_regions(
        responses_df, test_from=july(1)
    ).collect()
    assert [row.predicted_region for row in untrained_predictions] == [None] * 3


def test_held_out_labels_do_not_leak_into_predictions(spark):
    train_df = make_responses(
        spark, events.FEED, [collection(feature("a", (9, 9), place="Town, Taught"))]
    )
    test_body = collection(
        *(feature(event_id, (0, 0), place="Town, Secret") for event_id in "bcd")
    )
    test_df = make_responses(spark, events.FEED, [test_body], 1).withColumn(
        "request_day", F.lit(july(2))
    )
    predictions = regions.predict_regions(
        train_df.union(test_df), test_from=july(2)
    ).collect()
    assert [row.predicted_region for row in predictions] == ["Taught"] * 4


def test_daily_stats_deduplicate_events_to_latest_revision(spark, lookup):
    time_ms = to_epoch_micros("2024-07-01 23:59:59") // 1_000
    body = collection(
        feature("b", time=time_ms, place="X, Shire", mag=9.0, updated=1),
        feature(
            "b", time=time_ms, place="X, Shire", mag=4.0, updated=2, felt=3, tsunami=1
        ),
        feature("a", time=time_ms, place="Y, Shire", mag=4.0, felt=2),
        feature("c", time=time_ms, place="Z, Shire", mag=1.0),
        feature("d", time=time_ms + 1_000, place="Open Sea"),
    )
    stats_df = catalogue.compute_daily_stats(
        make_responses(spark, events.FEED, [body]), lookup
    )
    assert sorted(stats_df.collect()) == [
        ("Shire", july(1), 3, 1, 5, 3.0, 4.0, "a"),
        ("Zone A", july(2), 1, 0, 0, None, None, None),
    ]


def test_unmapped_places_are_reported_and_audited(spark, table, land, lookup, root):
    body = collection(
        feature("named", place="Town, Shire"),
        feature("listed", place="open SEA"),
        feature("one", place=" Deep Trench", mag=2.0),
        feature("two", place="deep trench", mag=3.0),
        feature("stray", place="Ridge"),
    )
    extended_lookup_df = lookup.union(
        table([("Ridge", "Zone C", "wrong hash")], SCHEMAS["place_regions"])
    )
    unmapped_df = regions.find_unmapped_places(
        make_responses(spark, events.FEED, [body]), extended_lookup_df
    )
    assert sorted(unmapped_df.drop("place_hash").collect()) == [
        ("deep trench", 2, 3.0, False),
        ("ridge", 1, None, True),
    ]
    land(1, 1, body)
    append(extended_lookup_df, f"{root}/regions")
    audit_df = regions.audit_regions(spark, f"{root}/raw", f"{root}/regions").select(
        "id", "region"
    )
    lookup_matches = [("listed", region) for region in ("Zone A", "Zone B", None)]
    assert row_multiset(audit_df) == Counter(
        [*lookup_matches, ("one", None), ("two", None), ("stray", None)]
    )


def test_catch_up_overwrites_fetched_days_and_preserves_failed_days(
    table, warehouse, root
):
    def run_catch_up(*bodies):
        transport = ScriptedTransport(
            {(n, 1, 1): [(200, body)] for n, body in enumerate(bodies)}
        )
        accounts_df = table([[0], [1], [2]], "account_id bigint")
        failed_df = loads.catch_up(
            transport, accounts_df, root, warehouse, "quakes", july(1)
        )
        loaded_df = warehouse.read("quakes").select("account_id", "event_id")
        return sorted(loaded_df.collect()), failed_df.collect()

    assert run_catch_up(*(make_daily_payload(1, event_id) for event_id in "abc")) == (
        list(enumerate("abc")),
        [],
    )
    rerun_result = run_catch_up(
        make_daily_payload(1, "revised"), collection(), TRUNCATED_PAYLOAD
    )
    assert rerun_result == ([(0, "revised"), (2, "c")], [(2, july(1), 200)])
