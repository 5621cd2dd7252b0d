"""Split a table into key ranges for parallel reads."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import pairwise


@dataclass(frozen=True)
class KeySplit:
    """Equal-width range partitioning of an integer, date or timestamp column between two bounds.

    The first and last ranges are unbounded and the first includes nulls, so every row falls into
    exactly one range even if the bounds are stale.
    """

    column: str
    low: int | date | None
    high: int | date | None
    ranges: int

    def __post_init__(self) -> None:
        if self.ranges < 1:
            raise ValueError("A split needs at least one range.")

    def borders(self) -> list[int | date]:
        """Return the boundaries between ranges; narrow bounds may yield fewer than requested."""
        if self.low is None or self.high is None or self.low >= self.high:
            return []
        span = self.high - self.low
        return sorted(
            {self.low + span * index // self.ranges for index in range(1, self.ranges)}
        )

    def predicates(self, quote_char: str) -> list[str]:
        """Return one SQL predicate per range, quoting the column name with `quote_char`."""
        quoted_column = f"{quote_char}{self.column}{quote_char}"
        boundaries = [
            f"'{b}'" if isinstance(b, date) else str(b) for b in self.borders()
        ]
        if not boundaries:
            return ["1 = 1"]
        return [
            f"({quoted_column} < {boundaries[0]} OR {quoted_column} IS NULL)",
            *(
                f"{quoted_column} >= {low} AND {quoted_column} < {high}"
                for low, high in pairwise(boundaries)
            ),
            f"{quoted_column} >= {boundaries[-1]}",
        ]
