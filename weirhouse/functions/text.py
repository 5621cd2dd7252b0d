"""Text normalization and hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column) -> Column:
    """Lowercase a string and trim surrounding spaces. Tabs are preserved."""
    return F.lower(F.trim(text))


def normalized_hash(text: Column) -> Column:
    """Return the hex MD5 hash of the normalized text, used as the key in lookup tables."""
    return F.md5(normalize_text(text))


def comma_piece(text: Column, index: int) -> Column:
    """Return the trimmed comma-separated field at a zero-based index, or null if out of range."""
    return F.trim(F.get(F.split(text, ",", index + 2), index))


def digest(value: Column) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle or keep in state instead of the full value."""
    return F.unhex(F.sha2(value, 256))
