"""Pipelines for the order status table and its CDC topic."""
