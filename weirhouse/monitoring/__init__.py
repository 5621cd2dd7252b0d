"""Monitoring for loads, API feeds and topics."""
