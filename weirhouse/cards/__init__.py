"""Debit card feeds (orders, statuses, transactions) and the data mart built from them."""
