"""Earthquake pipelines: GeoJSON ingestion, region enrichment, warehouse loading and analysis."""
