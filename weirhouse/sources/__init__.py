"""Readers for databases, lake tables, delimited files, raw JSON, message topics and HTTP APIs."""
