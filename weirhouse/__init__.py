"""Rerunnable Spark jobs for data lake ingestion, change data capture and data marts."""

__version__ = "0.1.0"
