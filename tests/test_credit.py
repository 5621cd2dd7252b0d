import json
from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.compare import row_multiset
from tests.samples import append_messages, envelope, july, messages, to_epoch_micros
from weirhouse.credit import approval, history, leads, queries, summary
from weirhouse.ingest.copies import SNAPSHOT_LAYOUT
from weirhouse.operators.snapshots import split_snapshots
from weirhouse.sinks.files import overwrite
from weirhouse.sources.tables import SCHEMAS
from weirhouse.sources.topics import FileTopics


def make_application(
    app_id, day, product=1, amount=10, status="new", created=None, metadata=None
):
    return (
        app_id,
        product,
        7,
        amount and Decimal(amount),
        status,
        created,
        metadata,
        july(day),
    )


def make_lead(lead_id, status="new", amount="MDk=", bank="Bank", day=1):
    updated_at = to_epoch_micros(f"{july(day)} 23:00:00")
    row = {
        "bank_name": bank,
        "amount": amount,
        "status": status,
        "updated_at": updated_at,
    }
    return {"id": lead_id, "user_id": 7, **row}


@pytest.fixture
def applications(table):
    return lambda *rows: table(rows, SCHEMAS["application_snapshots"])


@pytest.fixture
def products(table):
    rows = [
        (product, "Bank", "loan", None, july(day))
        for product in (1, 2)
        for day in (1, 3)
    ]
    return table(rows, SCHEMAS["product_snapshots"])


def test_summaries_differ_in_snapshot_and_product_coverage(
    spark, applications, products, root
):
    rows = [("a", 1, 10), ("b", 2, None), ("c", 9, 10), ("d", None, 10)]
    snapshots_df = applications(
        *(
            make_application(app_id, day, *rest)
            for app_id, *rest in rows
            for day in (1, 3)
        )
    )
    overwrite(snapshots_df, f"{root}/applications", SNAPSHOT_LAYOUT)
    overwrite(products, f"{root}/products", SNAPSHOT_LAYOUT)
    latest_df = summary.build_summary(spark, root, f"{root}/silver")
    assert sorted(latest_df.collect()) == [
        (1, "Bank", "new", 1, 10),
        (2, "Bank", "new", 1, None),
    ]
    all_snapshots_df = summary.build_all_snapshots_summary(
        spark, root, f"{root}/silver"
    )
    assert all_snapshots_df.collect() == [(1, "Bank", "new", 2, 20)]
    as_of_df = summary.applications_as_of(spark, root, july(2))
    assert all("dt=2024-07-01" in file for file in as_of_df.inputFiles())
    assert Counter(row.bank_name for row in as_of_df.collect()) == {"Bank": 2, None: 2}


def test_refresh_totals_emits_zero_once_for_emptied_group_and_is_idempotent(
    spark, applications, root
):
    daily_snapshots = split_snapshots(
        applications(
            make_application("a", 1),
            *(make_application("a", day, status=None) for day in (3, 4)),
        )
    )
    for day, snapshot_df in [*daily_snapshots, daily_snapshots[1]]:
        summary.refresh_totals(snapshot_df, day, root)
    assert row_multiset(summary.read_totals(spark, root)) == Counter(
        [
            (july(1), 1, "new", 1, 10, 1, 10),
            (july(3), 1, "new", 0, 0, -1, -10),
            (july(3), 1, None, 1, 10, 1, 10),
            (july(4), 1, None, 1, 10, 0, 0),
        ]
    )


def test_change_feed_can_skip_initial_snapshot(spark, applications, root):
    topics = FileTopics(spark, f"{root}/topics")
    snapshots_df = applications(
        make_application("a", 1), make_application("b", 1), make_application("b", 2)
    )
    history.publish_change_feed(snapshots_df, topics, "changes", initial_snapshot=False)
    (message,) = topics.read("changes").collect()
    change = json.loads(message.msg_value)
    assert json.loads(message.msg_key) == {"app_id": "a"}
    assert (change["op"], change["after"], change["before"]["status"]) == (
        "d",
        None,
        "new",
    )
    assert change["ts_ms"] * 1_000 == to_epoch_micros("2024-07-02 00:00:00")


def test_leads_convert_within_fourteen_days(spark, applications, products):
    values = [
        envelope(None, make_lead(day, bank=" BANK", day=day)) for day in (1, 2, 16, 17)
    ]
    values += [
        envelope(make_lead(1), make_lead(1, day=16)),
        envelope(None, make_lead(5, bank=None, day=16)),
    ]
    applications_df = applications(make_application("a", 3, created=july(16)))
    conversion_df = leads.conversion_by_bank(
        messages(spark, leads.TOPIC, values),
        applications_df,
        products.where(F.col("dt") == july(3)),
    )
    assert row_multiset(conversion_df) == Counter(
        [("bank", 4, 2, 7.0), (None, 1, 0, None)]
    )


def test_replica_ignores_stale_out_of_order_changes(spark, root):
    topics = FileTopics(spark, f"{root}/topics")
    path = f"{root}/replica"
    newer_events = [
        envelope(make_lead(1), None),
        envelope(make_lead(2), make_lead(2, "won", "z8c=")),
    ]
    older_events = [envelope(None, make_lead(lead_id)) for lead_id in (1, 2, 3)]
    for offset, values in [(10, newer_events), (0, older_events)]:
        append_messages(topics, leads.TOPIC, values, offset=offset)
        leads.stream_replica(topics, path).awaitTermination()
    replica_df = leads.read_replica(spark, path).select("id", "status", "amount")
    assert sorted(replica_df.collect()) == [
        (2, "won", Decimal("-123.45")),
        (3, "new", Decimal("123.45")),
    ]


def test_bank_movements_retract_before_images(spark, root):
    topics = FileTopics(spark, f"{root}/topics")
    path = f"{root}/movements"
    insert = envelope(None, make_lead(1))
    update = envelope(make_lead(1), make_lead(1, "won", amount="?"))
    for offset, values in [(0, [insert]), (1, [insert, update])]:
        append_messages(topics, leads.TOPIC, values, offset=offset)
        leads.stream_bank_movements(topics, path).awaitTermination()
    assert sorted(leads.read_bank_movements(spark, path).collect()) == [
        (date(1970, 1, 1), "Bank", "new", 1, 1, 0),
        (date(1970, 1, 1), "Bank", "won", 1, 0, 0),
    ]


def test_approval_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    predictions = queries.application_approval_model(spark, data_dir).toPandas()
    assert predictions.approval_probability.between(0, 1).all()
    held_out = predictions[predictions.split == "test"]
    approved, rejected = (
        held_out.approval_probability[held_out.label == n].values for n in (1, 0)
    )
    assert np.greater.outer(approved, rejected).mean() >= 0.75
    assert held_out.approval_probability.mean() == pytest.approx(
        held_out.label.mean(), abs=0.1
    )


def test_saved_model_scores_invalid_rows_and_ignores_held_out_labels(
    applications, products, root
):
    def make_labeled_row(index, status, day):
        metadata = json.dumps({"score": 500 + 50 * index})
        return make_application(
            f"{day}-{index}", 3, status=status, created=july(day), metadata=metadata
        )

    train_rows = [
        make_labeled_row(n, "approved" if n > 2 else "rejected", 1) for n in range(6)
    ]
    # The malformed metadata is synthetic.
    invalid_rows = [
        make_application("x", 3, None, None, None, metadata='{"score'),
        make_application("y", 3, 9, -5),
    ]
    products = products.where(F.col("dt") == july(3))
    results = []
    for test_label in ("approved", "rejected"):
        model_path = f"{root}/{test_label}"
        snapshot_df = applications(
            *train_rows,
            *invalid_rows,
            make_labeled_row(0, test_label, 2),
            make_labeled_row(5, test_label, 2),
        )
        approval.train_approval_model(
            snapshot_df, products, model_path, test_from=july(2)
        )
        predictions_df = approval.score_applications(
            snapshot_df, products, PipelineModel.load(model_path)
        )
        results.append(
            dict(predictions_df.select("app_id", "approval_probability").collect())
        )
    assert results[0] == pytest.approx(results[1], abs=1e-12)
    assert 0 < results[0]["2-0"] < results[0]["x"] < results[0]["2-5"] < 1


@pytest.mark.parametrize(
    ("status", "low", "high"), [("new", 0.5, 0.5), ("approved", 0.9, 1)]
)
def test_approval_model_handles_unlabeled_or_single_class_data(
    applications, products, root, status, low, high
):
    snapshot_df = applications(
        make_application("a", 3, product=9, status=status, created=july(1))
    )
    model = approval.train_approval_model(
        snapshot_df, products, f"{root}/model", july(2)
    )
    (prediction,) = approval.score_applications(snapshot_df, products, model).collect()
    assert low <= prediction.approval_probability <= high
