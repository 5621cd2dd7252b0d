"""Test class bigram scoring against reference counts, and clustering on a known grammar."""

import math
import random
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import by_id, with_edge_case_texts
from weirhouse.llm import class_model, word_classes
from weirhouse.llm.batches import PACKED_SCHEMA, pack
from weirhouse.llm.class_model import END_TOKEN, train_class_model
from weirhouse.llm.word_classes import (
    BIGRAM,
    END,
    RARE,
    log_likelihood_gains,
    log_likelihood,
)

# Synthetic grammar: each sentence has one word from each class, in order.
WORD_CLASSES = [
    [f"{prefix}{i}" for i in range(8)] for prefix in ("Det", "noun", "vÉrb")
]


def reference_tokenize(text):
    return [word.decode() for word in text.encode().lower().split()] + [END_TOKEN]


def sentences(seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choices(class_words, range(1, 9))[0]
        for _ in range(30)
        for class_words in WORD_CLASSES
    )


def test_gains_match_log_likelihood_deltas():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 12, 500)
    classes = rng.integers(0, 4, 12)

    def count_class_bigrams(target_class):
        class_ids = np.where(words == 0, target_class, classes[words])
        return (
            np.bincount(class_ids * 5 + np.roll(class_ids, -1), minlength=25)
            .reshape(5, 5)
            .astype(float)
        )

    counts = count_class_bigrams(4)
    gains = log_likelihood_gains(
        counts[:4, :4], counts[:4, 4], counts[4, :4], counts[4, 4]
    )
    expected = np.array(
        [log_likelihood(count_class_bigrams(target)) for target in range(4)]
    )
    assert gains - gains[0] == pytest.approx(expected - expected[0])


def test_clustering_recovers_word_classes_and_generalizes_to_held_out_text(corpus):
    model = train_class_model(
        corpus({n: sentences(n) for n in range(60)}), classes=4, rounds=4
    )
    classes = dict(
        zip(model.frequent["word"].to_pylist(), model.frequent["class"].to_pylist())
    )
    assignments = [
        {classes[reference_tokenize(word)[0]] for word in class_words}
        for class_words in WORD_CLASSES
    ]
    assert sum(map(len, assignments)) == len(set.union(*assignments))
    held_out = sentences(99)
    scores = by_id(
        model.score(corpus({1: held_out, 2: " ".join(reversed(held_out.split()))}))
    )
    assert scores[1].score > scores[1].base_score + 0.4 * scores[1].n_tokens
    assert scores[2].perplexity > 20 * scores[1].perplexity


def test_clusters_all_words_meeting_min_count(corpus):
    # One noun is too long for the frequent-word list, and another is too infrequent for it.
    nouns = ["n" * 100] * 9 + ["seldom"] * 5 + ["rare"] * 4
    texts = [*map(sentences, range(60)), *(f"Det7 {noun} vÉrb7" for noun in nouns)]
    model = train_class_model(corpus(dict(enumerate(texts))), 4, 4, listed_words=21)
    assert model.transitions[RARE].sum() == 4
    classes = dict(model.vocabulary.select("word", "class").collect())
    assert [word for word, class_id in classes.items() if class_id == RARE] == ["rare"]
    assignments = [
        {classes[reference_tokenize(word)[0]] for word in class_words}
        for class_words in WORD_CLASSES
    ]
    assert sum(map(len, assignments)) == len(set.union(*assignments))
    assert {classes["n" * 100], classes["seldom"]} <= assignments[1]


def test_bigram_counting_uses_bounded_memory():
    vocabulary = np.array([f"w{i}" for i in range(4_000)])
    word_ids = np.random.default_rng(1).integers(0, len(vocabulary), (4_000, 400))
    batch = pa.record_batch(
        {"text": [" ".join(words) for words in vocabulary[word_ids].tolist()]}
    )
    frequent_words = pa.chunked_array([[END_TOKEN, " ", *vocabulary]])
    tracemalloc.start()
    try:
        assert sum(map(len, class_model._count_bigrams([batch], frequent_words, 8)))
        assert tracemalloc.get_traced_memory()[1] < 60 << 20
    finally:
        tracemalloc.stop()


def test_neighbour_rows_are_small_and_clustering_is_independent_of_file_splits(
    table, configure, monkeypatch
):
    left, right = np.divmod(np.arange(300**2, dtype=np.uint64), 300)
    counts = np.random.default_rng(1).integers(1, 50, len(left))
    packed = pack(left % 4, BIGRAM, left << 32 | right, counts)
    bigrams = table([tuple(row.values()) for row in packed.to_pylist()], PACKED_SCHEMA)
    original_best_round = word_classes._best_round

    def best_round_with_size_check(neighbours, *args):
        assert max(sum(map(len, row[1:])) for row in neighbours.collect()) < 32 << 10
        return original_best_round(neighbours, *args)

    monkeypatch.setattr(word_classes, "_best_round", best_round_with_size_check)
    classes, transitions = word_classes.exchange_clustering(bigrams, 300, 6, 2, 2)
    assert (
        transitions.ravel() == np.bincount(classes[left] * 6 + classes[right], counts)
    ).all()
    configure(
        {
            "spark.sql.files.maxRecordsPerFile": "7",
            "spark.sql.files.maxPartitionBytes": "9k",
        }
    )
    assert (word_classes.exchange_clustering(bigrams, 300, 6, 2, 2)[0] == classes).all()


@pytest.mark.parametrize("trained", [True, False])
def test_scores_match_reference_implementation(corpus, trained):
    long_words = "\t".join(["w" * 5_000] * 2)
    texts = with_edge_case_texts(
        [*map(sentences, range(12)), long_words, "unseen noun1"]
    )
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if trained and doc_id not in (0, 13, -4)
    }
    model = train_class_model(corpus(train_texts), 3, 1, listed_words=40)
    classes = dict(
        zip(model.frequent["word"].to_pylist(), model.frequent["class"].to_pylist())
    )
    classes |= dict(model.vocabulary.select("word", "class").collect())

    def iter_class_bigrams(text):
        return pairwise(
            [END, *(classes.get(token, RARE) for token in reference_tokenize(text))]
        )

    counts = Counter(
        token for text in train_texts.values() for token in reference_tokenize(text)
    )
    transition_counts = Counter(
        bigram for text in train_texts.values() for bigram in iter_class_bigrams(text)
    )
    assert {
        bigram: n for bigram, n in np.ndenumerate(model.transitions) if n
    } == transition_counts
    transition_probs = model.class_probabilities()
    assert transition_probs.sum(axis=1) == pytest.approx(1)
    class_totals = Counter({RARE: 0.1})
    for token in {*counts, END_TOKEN}:
        class_totals[classes.get(token, RARE)] += counts[token] + 0.1
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    result = by_id(model.score(corpus(texts)))
    assert (result.keys(), model.n_tokens) == (texts.keys(), counts.total())
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in reference_tokenize(text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        score = sum(
            math.log10(
                transition_probs[bigram] * (count + 0.1) / class_totals[bigram[1]]
            )
            for bigram, count in zip(iter_class_bigrams(text), token_counts)
        )
        expected = (
            len(token_counts),
            np.count_nonzero(token_counts),
            base_score,
            score,
            10 ** (-score / len(token_counts)),
        )
        assert result[doc_id][1:] == pytest.approx(expected, abs=1e-6, rel=1e-9)
