"""Skew-resistant DataFrame operators that keep tasks small even when one key has most rows."""
