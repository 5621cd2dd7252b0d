"""A sharded digest index with one cuckoo filter per shard.

Based on Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo filter: practically better than Bloom",
2014. A filter uses a few bytes per digest, has no false negatives and has a false positive rate of
at most 1 in 8,000. Lookups read only the filters. The full digests are stored alongside them to
make deletion safe and to rebuild a filter on overflow.
"""

from __future__ import annotations

import math
import random
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.llm.corpus import materialize_to_scratch
from weirhouse.operators.skew import salt
from weirhouse.sources.tables import inline_table

_SHARD_SCHEMA = "shard int, slots binary, keys array<binary>, size int"
_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 200


class CuckooFilter:
    """A cuckoo filter with four 16-bit fingerprints per bucket, where 0 marks an empty slot.

    Keys must be uniformly distributed digests.
    """

    def __init__(self, slots: bytes):
        self.slots = array("H", slots)
        self._mask = len(self.slots) // _SLOTS_PER_BUCKET - 1

    def __contains__(self, key: bytes) -> bool:
        fingerprint, buckets = self._places(key)
        return self._find(fingerprint, buckets) is not None

    def add(self, key: bytes) -> bool:
        """Add a key. Return False on overflow, which drops a fingerprint and corrupts the filter."""
        fingerprint, buckets = self._places(key)
        rng = None
        for _ in range(_MAX_KICKS):
            if (empty_slot := self._find(0, buckets)) is not None:
                self.slots[empty_slot] = fingerprint
                return True
            rng = rng or random.Random(key)
            bucket = rng.choice(buckets)
            slot = bucket * _SLOTS_PER_BUCKET + rng.randrange(_SLOTS_PER_BUCKET)
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
            buckets = (self._other(bucket, fingerprint),)
        return False

    def remove(self, key: bytes) -> None:
        """Remove a key, which must have been added previously."""
        self.slots[self._find(*self._places(key))] = 0

    def _places(self, key: bytes) -> tuple[int, tuple[int, ...]]:
        fingerprint = int.from_bytes(key[:2]) or 1
        bucket = int.from_bytes(key[2:8]) & self._mask
        return fingerprint, (bucket, self._other(bucket, fingerprint))

    def _other(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * 0x9E3779B97F4A7C15 >> 32 & self._mask)

    def _find(self, value: int, buckets: Iterable[int]) -> int | None:
        for start in (bucket * _SLOTS_PER_BUCKET for bucket in buckets):
            if value in self.slots[start : start + _SLOTS_PER_BUCKET]:
                return self.slots.index(value, start)
        return None


class Shard:
    """A cuckoo filter and the exact set of keys it contains."""

    def __init__(self, slots: bytes = bytes(512), keys: Iterable[bytes] = ()):
        self.filter = CuckooFilter(slots)
        self.keys = set(keys)

    def insert(self, key: bytes) -> bool:
        """Insert a key, doubling the filter on overflow. Return whether it was already a hit."""
        is_hit = key in self.filter
        if not is_hit or key not in self.keys:
            self.keys.add(key)
            inserted = self.filter.add(key)
            while not inserted:
                self.filter = CuckooFilter(bytes(2 * len(self.filter.slots.tobytes())))
                inserted = all(map(self.filter.add, sorted(self.keys)))
        return is_hit

    def delete(self, key: bytes) -> None:
        """Remove a key if it is in the key set. A filter hit alone may be a false positive."""
        if key in self.keys:
            self.keys.remove(key)
            self.filter.remove(key)


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index with one row per shard. Updates return a new index; the old stays valid.

    Methods take a DataFrame with a binary `digest` column, which may contain duplicates.
    """

    rows: DataFrame
    shards: int
    shard_size: int

    @classmethod
    def empty(cls, spark: SparkSession, shard_size: int = 50_000) -> DigestIndex:
        """Create an empty index that reshards to keep each shard below about `shard_size` keys."""
        return cls(
            inline_table(spark, [(0, bytes(512), [], 0)], _SHARD_SCHEMA), 1, shard_size
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load a saved index from Parquet."""
        rows = spark.read.parquet(path)
        return cls(
            rows.drop("shards", "shard_size"),
            *rows.select("shards", "shard_size").first(),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory as Parquet."""
        metadata_cols = {
            "shards": F.lit(self.shards),
            "shard_size": F.lit(self.shard_size),
        }
        self.rows.withColumns(metadata_cols).write.parquet(path)

    def digests(self) -> DataFrame:
        """Return all digests in the index."""
        return self.rows.select(F.explode("keys").alias("digest"))

    def probe(self, digests: DataFrame) -> DataFrame:
        """Materialize the input digests that may be in the index, reading only the filters."""
        filters = replace(self, rows=self.rows.select("shard", "slots"))
        return materialize_to_scratch(
            filters._per_shard(digests, _probe_shard, "digest binary")
        )

    def insert(self, digests: DataFrame) -> tuple[DigestIndex, DataFrame]:
        """Return a new index with these digests added, along with the filter hits.

        Each digest is checked just before it is inserted, so duplicates in the input are hits too.
        """
        index = self._with_room(digests.count())
        updated_shards = index._change(digests, Shard.insert)
        hits = updated_shards.select(F.explode("hits").alias("digest"))
        return replace(index, rows=updated_shards.drop("hits")), hits

    def delete(self, digests: DataFrame) -> DigestIndex:
        """Return a new index without these digests, ignoring any that are not present."""
        return replace(self, rows=self._change(digests, Shard.delete).drop("hits"))

    def _with_room(self, n_incoming: int) -> DigestIndex:
        n_existing = self.rows.agg(F.sum("size")).first()[0]
        min_shards = math.ceil((n_existing + n_incoming) / self.shard_size)
        if min_shards <= self.shards:
            return self
        empty_index = self.empty(self.rows.sparkSession, self.shard_size)
        resized_index = replace(empty_index, shards=max(min_shards, 2 * self.shards))
        return resized_index.insert(self.digests())[0] if n_existing else resized_index

    def _change(self, digests: DataFrame, update_fn: Callable) -> DataFrame:
        schema = f"{_SHARD_SCHEMA}, hits array<binary>"
        return materialize_to_scratch(
            self._per_shard(
                digests,
                lambda state, incoming: _update_shard(update_fn, state, incoming),
                schema,
            )
        )

    def _per_shard(
        self, digests: DataFrame, shard_fn: Callable, schema: str
    ) -> DataFrame:
        # Two copies are enough to detect a duplicate, so cap each digest at two per partition.
        copy_indices = F.sequence(F.lit(1), F.least("count", F.lit(2)))
        sharded_digests = (
            digests.groupBy(F.spark_partition_id(), "digest")
            .count()
            .select(
                salt(self.shards, "digest").alias("shard"),
                "digest",
                F.explode(copy_indices),
            )
        )
        cogrouped = self.rows.groupBy("shard").cogroup(sharded_digests.groupBy("shard"))
        return cogrouped.applyInArrow(shard_fn, schema)


def _probe_shard(state: pa.Table, offered: pa.Table) -> pa.Table:
    cuckoo_filter = Shard(*state["slots"].to_pylist()).filter
    hits = {
        digest for digest in offered["digest"].to_pylist() if digest in cuckoo_filter
    }
    return pa.table({"digest": pa.array(hits, pa.binary())})


def _update_shard(update_fn: Callable, state: pa.Table, offered: pa.Table) -> pa.Table:
    shard = Shard(*state["slots"].to_pylist(), *state["keys"].to_pylist())
    # Sort the digests so the filter is deterministic across task retries.
    hits = {
        digest
        for digest in sorted(offered["digest"].to_pylist())
        if update_fn(shard, digest)
    }
    return pa.table(
        {
            "shard": (state if len(state) else offered)["shard"][:1],
            "slots": [shard.filter.slots.tobytes()],
            "keys": pa.array([sorted(shard.keys)], pa.list_(pa.binary())),
            "size": pa.array([len(shard.keys)], pa.int32()),
            "hits": pa.array([sorted(hits)], pa.list_(pa.binary())),
        }
    )
