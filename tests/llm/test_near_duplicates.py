"""Test near-duplicate clustering against all-pairs weighted Jaccard similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import by_id, generate_text, with_edge_case_texts
from weirhouse.llm import near_duplicates
from weirhouse.llm.batches import mix64
from weirhouse.llm.near_duplicates import cluster_near_duplicates
from weirhouse.llm.weighted_minhash import draw_consistent_samples


def brute_force_clusters(texts):
    def count_shingles(text):
        words = text.lower().split()
        return Counter(
            tuple(words[pos : pos + 5])
            for pos in range(max(len(words) - 4, bool(words)))
        )

    counts = {text: count_shingles(text) for text in texts.values()}
    doc_freq = Counter(
        shingle for shingle_counts in counts.values() for shingle in shingle_counts
    )
    idf = {s: 1 + math.log((1 + len(counts)) / (1 + n)) for s, n in doc_freq.items()}
    tfidf = {
        t: Counter({s: n * idf[s] for s, n in c.items()}) for t, c in counts.items()
    }
    weightings = [
        (vectors, {t: v.total() for t, v in vectors.items()})
        for vectors in (tfidf, counts)
    ]

    def is_similar(a, b, vectors, totals):
        intersection = (vectors[a] & vectors[b]).total()
        return (
            intersection
            and intersection / (totals[a] + totals[b] - intersection) >= 0.8
        )

    clusters = {doc_id: {doc_id} for doc_id in texts}
    for (id_a, a), (id_b, b) in combinations(texts.items(), 2):
        if a == b or any(is_similar(a, b, *weighting) for weighting in weightings):
            merged = clusters[id_a] | clusters[id_b]
            clusters |= dict.fromkeys(merged, merged)
    return {
        doc_id: (doc_id, min(ids), len(ids), doc_id == min(ids))
        for doc_id, ids in clusters.items()
    }


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(0, len(words), 10), num_edits):
        words[pos] = rng.choice(["this", "that"])
    return " ".join(words)


def test_clusters_match_connected_components_of_similar_pairs(corpus, monkeypatch):
    monkeypatch.setattr("weirhouse.llm.shingles._BLOCK_BYTES", 100_000)
    monkeypatch.setattr("weirhouse.llm.near_duplicates._PIVOTS", 2)
    chain_words = generate_text(1, 400).split()
    texts = with_edge_case_texts(
        [
            *[generate_text(2, 50)] * 40,
            generate_text(2, 50).title().replace(" ", "\n "),
            *(" ".join(chain_words[pos : pos + 200]) for pos in range(0, 200, 12)),
            *(
                apply_random_edits(generate_text(3, 200), seed, 1 + seed % 4)
                for seed in range(80)
            ),
            *(
                f"{generate_text(4, 100)} {generate_text(seed, 40)}"
                for seed in range(10, 20)
            ),
            *(
                "two words",
                "TWO  words",
                "words two",
                "la " * 300,
                "la " * 280,
                "la " * 100,
            ),
            *(
                apply_random_edits(generate_text(5, 200), seed, 1 + seed % 8)
                for seed in range(80)
            ),
        ]
    )
    expected = brute_force_clusters(texts)
    assert by_id(cluster_near_duplicates(corpus(texts))) == expected
    assert expected[57][1] == 41
    assert {expected[doc_id][1] for doc_id in range(58, 138)} == {58}
    assert 1 < len({expected[doc_id][1] for doc_id in range(154, 234)}) < 80


def test_finds_near_duplicates_regardless_of_cluster_size(corpus):
    def make_variant(text, seed):
        words = text.split()
        for pos in random.Random(seed).sample(range(len(words)), 3):
            words[pos] = f"edit{seed}"
        return " ".join(words)

    texts, expected = {}, {}
    for base_id, num_copies in ((1_000, 1), (2_000, 20), (3_000, 400)):
        texts[base_id] = generate_text(base_id, 200)
        texts |= {
            base_id + n: make_variant(texts[base_id], n)
            for n in range(1, num_copies + 1)
        }
        expected |= dict.fromkeys(range(base_id, base_id + num_copies + 1), base_id)
    for seed in range(20):
        texts[seed], expected[seed] = (
            f"{generate_text(3_000, 150)} {generate_text(seed, 50)}",
            seed,
        )
    result = by_id(cluster_near_duplicates(corpus(texts)))
    assert {doc_id: row.class_id for doc_id, row in result.items()} == expected


@pytest.mark.parametrize("size", [3, 600])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    features = mix64(np.arange(1, size + 1, dtype=np.uint64) << 8)
    weights_a = rng.uniform(0.1, 30, size)
    weights_b = weights_a * rng.uniform(0.3, 2, size)
    matches = draw_consistent_samples(
        features, weights_a, 4000
    ) == draw_consistent_samples(features, weights_b, 4000)
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert matches.mean() == pytest.approx(similarity, abs=0.025)


def test_finds_all_clusters_when_dissimilar_docs_share_a_bucket(corpus, monkeypatch):
    monkeypatch.setattr("weirhouse.llm.near_duplicates._PIVOTS", 2)
    mark_pivots = near_duplicates._with_first_pivots

    def force_single_bucket(members):
        return mark_pivots(members.withColumn("bucket", F.lit(0)))

    monkeypatch.setattr(near_duplicates, "_with_first_pivots", force_single_bucket)
    texts = {
        seed: apply_random_edits(generate_text(seed % 5, 120), seed, seed % 3)
        for seed in range(120)
    }
    assert by_id(
        cluster_near_duplicates(corpus(texts), bands=1)
    ) == brute_force_clusters(texts)


def test_pivot_join_prunes_pairs_that_cannot_reach_threshold(table):
    copies = [(doc_id, 0, 200.0, 195.0, False) for doc_id in range(300)]
    shortened = (300, 0, 170.0, 170.0, False)
    heavily_edited = [
        (doc_id, doc_id, 200.0, 170.0, True) for doc_id in range(400, 500)
    ]
    members = table(
        [*copies, shortened, *heavily_edited],
        "doc_id bigint, component bigint, total double, shared double, is_pivot boolean",
    ).withColumns({"bucket": F.lit(1), "previous": F.col("doc_id")})
    candidate_pairs = (
        near_duplicates._join_to_pivots(members, 0.8)
        .select("doc_id", "pivot.doc_id")
        .collect()
    )
    assert sorted(candidate_pairs) == [(300, doc_id) for doc_id in range(400, 500)]
