"""Registry of CLI commands, by group and name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from weirhouse.activities.backfill import backfill_activities
from weirhouse.activities.flow import reconcile_load, run_activity_flow
from weirhouse.activities.silver import build_silver
from weirhouse.activities.topic import dump_topic, publish_activities
from weirhouse.cards import mart, quality
from weirhouse.cards import live as card_streams
from weirhouse.cards import loads as card_loads
from weirhouse.credit import approval, history, leads, summary
from weirhouse.ingest import backfills, captures, copies, increments
from weirhouse.installs.audience import rolling_users, store_daily_summaries
from weirhouse.installs.reports import load_hourly_grid
from weirhouse.monitoring.loads import rebuild_report
from weirhouse.monitoring.topics import read_progress, stream_progress
from weirhouse.operators import profile, skew
from weirhouse.orders import changes, lake, table
from weirhouse.orders import live as order_streams
from weirhouse.quakes import catalogue, landing, regions
from weirhouse.quakes import live as quake_streams
from weirhouse.quakes import loads as quake_loads
from weirhouse.trade import layouts, records

JOBS = {
    "full-refresh": copies.full_refresh,
    "parallel-extract": copies.parallel_extract,
    "export-snapshot": copies.export_snapshot,
    "incremental-load": increments.incremental_load,
    "repair-lake": increments.repair_lake,
    "land-captures": captures.land_captures,
    "replay-topics": backfills.replay_period,
    "orders-to-lake": lake.stream_to_lake,
    "orders-compact": lake.compact_lake,
    "orders-merge": changes.merge_changes,
    "orders-history": changes.rebuild_status_history,
    "orders-advance": table.advance_statuses,
    "orders-delete-newest": table.delete_newest,
    "orders-change-log": order_streams.stream_change_log,
    "orders-hourly": order_streams.stream_hourly_entries,
    "orders-route": order_streams.stream_routes,
    "credit-summary": summary.build_summary,
    "credit-summary-all": summary.build_all_snapshots_summary,
    "credit-as-of": summary.applications_as_of,
    "credit-refresh-totals": summary.refresh_totals,
    "credit-merge-snapshot": history.merge_snapshot,
    "credit-history": history.rebuild_history,
    "credit-change-feed": history.publish_change_feed,
    "credit-train": approval.train_approval_model,
    "credit-score": approval.score_applications,
    "leads-replica": leads.stream_replica,
    "leads-movements": leads.stream_bank_movements,
    "cards-mart": mart.load_mart_days,
    "cards-backfill": mart.backfill_mart,
    "cards-restate": mart.restate_mart,
    "cards-warehouse": card_loads.load_warehouse,
    "cards-transactions": card_loads.load_transactions,
    "cards-flow": card_loads.run_card_flow,
    "cards-validate": quality.validate_feeds,
    "cards-first-use": card_streams.stream_first_transactions,
    "cards-activations": card_streams.stream_activations,
    "quakes-land": landing.land_quakes,
    "quakes-daily": quake_loads.load_days,
    "quakes-catch-up": quake_loads.catch_up,
    "quakes-enrich": quake_loads.load_enriched,
    "quakes-flow": quake_loads.run_quake_flow,
    "quakes-audit": regions.audit_regions,
    "quakes-catalogue": catalogue.rebuild_catalogue,
    "quakes-stream": quake_streams.stream_enriched,
    "activities-backfill": backfill_activities,
    "activities-publish": publish_activities,
    "activities-dump": dump_topic,
    "activities-silver": build_silver,
    "activities-flow": run_activity_flow,
    "activities-reconcile": reconcile_load,
    "installs-grid": load_hourly_grid,
    "installs-summarize": store_daily_summaries,
    "installs-users": rolling_users,
    "trade-read": records.read_customs,
    "trade-silver": records.build_typed_table,
    "trade-layout": layouts.write_layout,
    "trade-extracts": layouts.cut_extracts,
    "load-report": rebuild_report,
    "topic-progress": stream_progress,
    "profile-columns": profile.text_column_profile,
    "profile-partitions": profile.partition_profile,
    "profile-hot-keys": skew.hot_keys,
}

# Readers for outputs that need more than a plain Parquet scan.
READERS = {
    "captures": captures.read_captures,
    "cards-mart": mart.read_mart,
    "cards-first-use": card_streams.read_first_transactions,
    "leads-replica": leads.read_replica,
    "leads-movements": leads.read_bank_movements,
    "orders-hourly": order_streams.read_hourly_entries,
    "quakes-landed": landing.landed_days,
    "quakes-stream": quake_streams.read_enriched,
    "topic-progress": read_progress,
}

_DOMAINS = (
    "activities",
    "cards",
    "credit",
    "ingest",
    "installs",
    "monitoring",
    "orders",
    "quakes",
    "trade",
    "weather",
)


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each domain's `queries` module, keyed by command name."""
    modules = (import_module(f"weirhouse.{domain}.queries") for domain in _DOMAINS)
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
