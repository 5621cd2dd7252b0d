"""Helpers for restartable streams with results independent of arrival order and batch boundaries."""
