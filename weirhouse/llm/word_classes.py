"""Word class assignment using distributed exchange clustering.

Each word moves to the class that maximises the likelihood of the class bigram model (Kneser and
Ney, "Improved clustering techniques for class-based statistical language modelling", 1993). Each
task holds the neighbour counts for a subset of words and reassigns them. Only half of the words can
move per round, which keeps concurrent moves from undoing each other (Uszkoreit and Brants,
"Distributed word clustering for large scale class-based language modeling in machine translation",
2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weirhouse.llm.batches import (
    PACKED_SCHEMA,
    split_bytes,
    flatten_to_bytes,
    rebatch_by_size,
    pack,
    find_run_starts,
    unpack_records,
)
from weirhouse.llm.corpus import materialize_to_scratch
from weirhouse.session import with_settings
from weirhouse.storage import release_materialized

# Reserved word ids, each with its own class: end of text, and any rare word.
END, RARE = 0, 1
FIRST_WORD = 2
# `pair` packs two word ids, with the left one in the upper 32 bits.
BIGRAM = np.dtype([("pair", "u8"), ("count", "i8")])
_NEIGHBOUR = np.dtype(
    [("word", "u4"), ("neighbour", "u4"), ("follows", "?"), ("count", "i8")]
)
_MAX_GROUPS = 4096
# Each word group is stored as consecutive chunks, with each field as raw array bytes.
# Megabyte-sized rows would need off-heap executor buffers, which accumulate across rounds.
_PIECE = "shard int, " + ", ".join(f"{name} binary" for name in _NEIGHBOUR.names)
_PIECE_RECORDS = 1024
# Disable file splitting on write and read so that a group's chunks stay in one partition.
_WHOLE_GROUPS = {
    "spark.sql.files.maxRecordsPerFile": "0",
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}


def exchange_clustering(
    bigrams: DataFrame, n_words: int, n_classes: int, rounds: int, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word class assignments and class transition counts from the best round.

    `bigrams` holds packed partial `BIGRAM` counts, sharded by pair. Word ids are ordered by
    descending frequency; `n_words` and `n_classes` include `END` and `RARE`.
    """
    n_groups = min(n_groups, _MAX_GROUPS)
    neighbours = materialize_to_scratch(
        bigrams.groupBy("shard")
        .applyInArrow(
            lambda rows: _aggregate_and_route_bigrams(rows, n_groups), PACKED_SCHEMA
        )
        .groupBy("shard")
        .applyInArrow(_sort_by_word, _PIECE),
        _WHOLE_GROUPS,
    )
    with with_settings(bigrams.sparkSession, _WHOLE_GROUPS):
        best = _best_round(neighbours, n_words, n_classes, rounds)
    release_materialized(neighbours)
    return best


def _best_round(
    neighbours: DataFrame, n_words: int, n_classes: int, rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    # The most frequent words start in singleton classes, and all others in the last class.
    classes = np.minimum(np.arange(n_words), n_classes - 1)
    transitions = _count_class_bigrams(neighbours, classes, n_classes)
    best = classes, transitions
    for i in range(rounds):
        step = partial(
            _run_exchange_step, classes=classes, transitions=transitions, turn=i % 2
        )
        moves = neighbours.mapInArrow(step, "word bigint, target bigint").toArrow()
        classes = classes.copy()
        classes[moves["word"].to_numpy()] = moves["target"].to_numpy()
        transitions = _count_class_bigrams(neighbours, classes, n_classes)
        if log_likelihood(transitions) > log_likelihood(best[1]):
            best = classes, transitions
    return best


def log_likelihood(transitions: np.ndarray) -> float:
    """Compute the class-dependent part of the training log likelihood."""
    return _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(axis=1)).sum()


def log_likelihood_gains(
    transitions: np.ndarray, before: np.ndarray, after: np.ndarray, self_count: float
) -> np.ndarray:
    """Compute the gain in `log_likelihood` from adding an unassigned word to each class.

    `before` and `after` count its neighbours by class; `self_count` is how often it follows itself.
    """
    gains = np.zeros(len(transitions))
    for counts, added in ((transitions.T, after), (transitions, before)):
        (nonzero,) = added.nonzero()
        affected = counts[nonzero]
        gains += (_n_log_n(affected + added[nonzero, None]) - _n_log_n(affected)).sum(
            axis=0
        )
    diag = transitions.diagonal()
    sizes = transitions.sum(axis=1) + before
    diag_left = diag + before
    cells = (
        diag_left + after + self_count,
        diag,
        diag_left,
        diag + after,
        sizes + (after.sum() + self_count),
        sizes,
    )
    new_diag, old_diag, left, right, new_size, old_size = _n_log_n(np.array(cells))
    return gains + (new_diag + old_diag) - (left + right) - 2 * (new_size - old_size)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _aggregate_and_route_bigrams(rows: pa.Table, n_groups: int) -> pa.Table:
    """Sum each bigram's partial counts and route the total to the shards of both its words."""
    partial_counts = unpack_records(rows, BIGRAM)
    pairs, pair_indices = np.unique(partial_counts["pair"], return_inverse=True)
    counts = np.tile(np.bincount(pair_indices, partial_counts["count"]), 2)
    left, right = pairs >> 32, pairs & 0xFFFFFFFF
    words = np.concatenate([left, right])
    neighbours = np.concatenate([right, left])
    follows = np.repeat([True, False], len(pairs))
    return rebatch_by_size(
        pack(words % n_groups, _NEIGHBOUR, words, neighbours, follows, counts)
    )


def _sort_by_word(rows: pa.Table) -> pa.Table:
    records = unpack_records(rows, _NEIGHBOUR)
    order = np.argsort(records["word"], kind="stable")
    offsets = np.append(np.arange(0, len(records), _PIECE_RECORDS), len(records))
    fields = {
        name: split_bytes(records[name][order], offsets) for name in _NEIGHBOUR.names
    }
    shard_ids = pa.repeat(rows["shard"][0], len(offsets) - 1)
    return rebatch_by_size(pa.table({"shard": shard_ids, **fields}))


def _reassemble_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Concatenate each group's chunks into one array per `_NEIGHBOUR` field."""
    runs = (
        batch.slice(start, stop - start)
        for batch in batches
        for start, stop in pairwise(
            [*find_run_starts(batch["shard"].to_numpy()), len(batch)]
        )
    )
    for _, group in groupby(runs, lambda run: run["shard"][0].as_py()):
        chunks = pa.concat_batches(list(group))
        yield [
            flatten_to_bytes(chunks[name])[0].view(_NEIGHBOUR[name])
            for name in _NEIGHBOUR.names
        ]


def _count_class_bigrams(
    neighbours: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Count class bigrams by summing one small matrix from each of at most `_MAX_GROUPS` tasks."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_classes**2)
        for words, neighbour_words, follows, counts in _reassemble_groups(batches):
            cells = classes.take(words) * n_classes + classes.take(neighbour_words)
            total += np.bincount(cells, counts * follows, len(total))
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "count": total[total > 0]}
        )

    cells = neighbours.mapInArrow(
        count_partition, "cell bigint, count double"
    ).toArrow()
    totals = np.bincount(
        cells["cell"].to_numpy(), cells["count"].to_numpy(), n_classes**2
    )
    return totals.astype(float).reshape(n_classes, n_classes)


def _run_exchange_step(
    batches: Iterator[pa.RecordBatch],
    classes: np.ndarray,
    transitions: np.ndarray,
    turn: int,
) -> Iterator[pa.RecordBatch]:
    """Reassign every second word in each group. A group sees only its own reassignments."""
    n_classes = len(transitions)
    for words, neighbours, follows, counts in _reassemble_groups(batches):
        new_classes = classes.copy()
        new_transitions = transitions.copy()
        is_self_pair = words == neighbours
        self_counts = dict(
            zip(words[is_self_pair].tolist(), counts[is_self_pair].astype(float))
        )
        side_offsets = n_classes * follows
        counts = np.where(is_self_pair, 0.0, counts)
        for start, stop in list(
            pairwise([*find_run_starts(words).tolist(), len(words)])
        )[turn::2]:
            if (word := int(words[start])) >= FIRST_WORD:
                cells = (
                    new_classes.take(neighbours[start:stop]) + side_offsets[start:stop]
                )
                context_counts = np.bincount(cells, counts[start:stop], 2 * n_classes)
                before = context_counts[:n_classes]
                after = context_counts[n_classes:]
                new_classes[word] = reassign_word(
                    new_transitions,
                    new_classes[word],
                    before,
                    after,
                    self_counts.get(word, 0.0),
                )
        changed = np.flatnonzero(new_classes != classes)
        yield pa.record_batch({"word": changed, "target": new_classes[changed]})


def reassign_word(
    transitions: np.ndarray,
    current_class: int,
    before: np.ndarray,
    after: np.ndarray,
    self_count: float,
) -> int:
    """Return the best class for a word and move its counts there, updating `transitions` in place."""
    transitions[current_class] -= after
    transitions[:, current_class] -= before
    transitions[current_class, current_class] -= self_count
    best_class = FIRST_WORD + int(
        log_likelihood_gains(transitions, before, after, self_count)[
            FIRST_WORD:
        ].argmax()
    )
    transitions[best_class] += after
    transitions[:, best_class] += before
    transitions[best_class, best_class] += self_count
    return best_class
