"""Ingestion of database tables, polled payloads and topic offset ranges into the data lake."""
