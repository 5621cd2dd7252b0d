"""Tests for the weirhouse library."""
