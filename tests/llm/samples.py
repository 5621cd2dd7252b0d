"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row

# These names deliberately collide with columns that the operators create.
CONFLICTING_COLUMNS = "count row digest shard spans score term position kept".split()
SCHEMA = "doc_id bigint, text string, " + ", ".join(
    f"{name} string" for name in CONFLICTING_COLUMNS
)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñe ßo".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic random text. Different seeds are unlikely to share long phrases."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def with_edge_case_texts(texts: Iterable[str]) -> dict[int, str]:
    """Number texts from 0 and add empty, blank, non-ASCII and very long ones with edge-case ids."""
    edge_cases = {
        -1: "",
        -2: "",
        -3: " \t\r\n",
        -4: "日本語 😀 e\u0301 \x00 İSTANBUL",
        2**62: generate_text(-77, 30_000),
    }
    return dict(enumerate(texts)) | edge_cases


def make_dirty_rows(texts: Mapping[int, str]) -> list[tuple]:
    """Build rows with nulls, duplicates and extra columns that normalize back to `texts`."""
    rows = [(doc_id, None if doc_id == -1 else text) for doc_id, text in texts.items()]
    if rows:
        rows += [rows[0], (rows[0][0], None), (None, rows[0][1]), (None, None)]
    return [
        (*row, *(name if row[0] else None for name in CONFLICTING_COLUMNS))
        for row in rows
    ]


def by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    """Collect rows into a dict indexed by the `key` column, asserting that it is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
