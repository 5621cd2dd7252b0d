"""Tests for the cuckoo filter index and exact duplicate detection."""

import re
from hashlib import sha256

from pyspark.sql import functions as F

from tests.llm.samples import by_id, generate_text, with_edge_case_texts
from weirhouse.llm import exact_duplicates
from weirhouse.llm.cuckoo import DigestIndex, Shard
from weirhouse.llm.exact_duplicates import (
    find_exact_duplicates,
    find_indexed_duplicates,
    compute_text_digests,
)

DOCS_SCHEMA = "doc_id bigint, text string"


def keys(start, stop):
    return [sha256(b"%d" % i).digest() for i in range(start, stop)]


def test_shard_resizes_and_deletes_without_false_negatives():
    shard, inserted_keys = Shard(), keys(0, 20_000)
    assert sum(map(shard.insert, inserted_keys)) < 10
    assert 20_000 < len(shard.filter.slots) <= 40_000
    for key in keys(10_000, 60_000):
        shard.delete(key)
    assert all(key in shard.filter for key in inserted_keys[:10_000])
    assert sum(key in shard.filter for key in inserted_keys[10_000:]) < 10
    assert sum(map(bool, shard.filter.slots)) == 10_000
    assert all(map(shard.insert, inserted_keys[:10_000]))


def test_groups_duplicates_by_normalized_text(corpus):
    variants = ["a b", "a  b", "a\t\n\v\f\r b", "a\nb", "a b ", "A b", "a\u00a0b", " "]
    texts = with_edge_case_texts(
        [*variants, *["hot"] * 300, *(generate_text(n % 400, 5) for n in range(600))]
    )
    normalized = {
        doc_id: re.sub("[ \t-\r]+", " ", text) for doc_id, text in texts.items()
    }
    expected = {}
    for doc_id, text in normalized.items():
        matching_ids = [
            other_id for other_id in normalized if normalized[other_id] == text
        ]
        digest = sha256(text.encode()).digest()
        expected[doc_id] = (
            doc_id,
            min(matching_ids),
            len(matching_ids),
            doc_id == min(matching_ids),
            digest,
        )
    assert by_id(find_exact_duplicates(corpus(texts), shard_size=400)) == expected


def test_hash_collisions_do_not_merge_distinct_texts(table, monkeypatch, no_broadcasts):
    def make_colliding_digests(texts):
        return texts.select("doc_id", F.lit(keys(0, 1)[0]).alias("digest"))

    monkeypatch.setattr(exact_duplicates, "_digests", make_colliding_digests)
    groups = by_id(find_exact_duplicates(table(enumerate("abab"), DOCS_SCHEMA)))
    assert [groups[doc_id].keep_id for doc_id in range(4)] == [0, 1, 0, 1]


def test_reloaded_index_supports_inserts_and_deletes(spark, table, root):
    docs = table([(doc_id, f"text {doc_id}") for doc_id in range(20)], DOCS_SCHEMA)
    digests = compute_text_digests(docs)
    index, _ = DigestIndex.empty(spark, shard_size=5).insert(
        digests.filter("doc_id < 4")
    )
    index.save(f"{root}/index")
    index, hits = DigestIndex.load(spark, f"{root}/index").insert(
        digests.filter("doc_id > 2")
    )
    assert index.shards > 1
    assert hits.collect() == [(sha256(b"text 3").digest(),)]
    index = index.delete(digests.filter("doc_id = 2"))
    batch = table(
        [(100, "text  1"), (101, "text 2"), (102, "text 19"), (103, "new")], DOCS_SCHEMA
    )
    assert sorted(find_indexed_duplicates(batch, index, docs, digests).collect()) == [
        (100, 1),
        (102, 19),
    ]
