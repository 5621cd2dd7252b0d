"""A class-based bigram language model for scoring document perplexity.

Based on Brown et al., "Class-based n-gram models of natural language", 1992: a token's probability
is its class transition probability times its emission probability within that class. Texts are
tokenized on ASCII whitespace, ASCII letters are lowercased, and each text gets one end token.

The exact count and class of every training word are stored in a distributed vocabulary table. Only
a bounded list of frequent words is broadcast; the remaining, infrequent words are looked up with a
join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.batches import (
    PACKED_SCHEMA,
    EncodedWords,
    free_unused_memory,
    rebatch_by_size,
    mix64,
    lengths_to_offsets,
    pack,
    find_run_starts,
    split_words,
    slice_text_batches,
)
from weirhouse.llm.corpus import (
    select_document_texts,
    compute_shard_count,
    materialize_to_scratch,
)
from weirhouse.llm.word_classes import (
    BIGRAM,
    END,
    FIRST_WORD,
    RARE,
    exchange_clustering,
    reassign_word,
)
from weirhouse.storage import release_materialized

# Words are never empty and contain no spaces, so these sentinels cannot collide with one.
END_TOKEN, _RARE_TOKEN = "", " "
_MAX_FREQUENT_WORD_BYTES = 64
_TOKENS_PER_SHARD = 1 << 19
_TOKENS_PER_GROUP = 1 << 19
_ASSIGNMENT_CHUNK_TOKENS = 1 << 18
# Counting pre-aggregates within each batch, so it benefits from larger ones. Scoring does not.
_COUNT_BATCH_BYTES = 4 << 20
_SCORE_BATCH_BYTES = 2 << 20
# Executors reuse Arrow buffers of up to 4 MB. Larger ones accumulate off-heap.
_TEXT_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}
# An infrequent token and the classes of its neighbours. A neighbour's class is null if it is also
# infrequent. `next` holds the following word only when that word is infrequent.
_INFREQUENT_TOKEN_SCHEMA = "word string, before int, after int, next string"


@dataclass(frozen=True)
class ClassModel:
    """A trained model: the full vocabulary, the frequent-word list and the class statistics.

    `vocabulary` and `frequent` have columns `word, count, class`; `frequent` starts with the `END`
    and `RARE` rows. `class_words` is the vocabulary size of each class, including one entry in
    `RARE` for out-of-vocabulary words.
    """

    vocabulary: DataFrame
    frequent: pa.Table
    transitions: np.ndarray
    class_words: np.ndarray
    n_tokens: int
    n_distinct: int
    smoothing: float

    def class_probabilities(self) -> np.ndarray:
        """Return P(column class | row class), Witten-Bell interpolated with class frequency."""
        totals = self.transitions.sum(axis=1)
        prior = totals + self.smoothing * self.class_words
        weights = np.maximum((self.transitions > 0).sum(axis=1), 1)[:, None]
        return (self.transitions + weights * prior / prior.sum()) / (
            totals[:, None] + weights
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute `n_tokens, n_known, base_score, score, perplexity` for each document.

        `score` is the log10 probability of the whole text. `base_score` is the equivalent under a
        unigram model with the same additive smoothing. Null or empty text scores as one end token.
        """
        # Emission probability is (count + smoothing) / mass; fold the divisor into the transitions.
        masses = self.transitions.sum(axis=1) + self.smoothing * self.class_words
        has_mass = masses > 0
        log_transitions = np.zeros_like(self.transitions)
        log_transitions[:, has_mass] = np.log10(
            self.class_probabilities()[:, has_mass] / masses[has_mass]
        )
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.frequent, log_transitions, self.smoothing)
        )
        partial_scores = materialize_to_scratch(
            select_document_texts(docs).mapInArrow(
                lambda batches: _score_frequent_tokens(batches, *model_bc.value),
                "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, "
                f"log_steps double, unlisted array<struct<{_INFREQUENT_TOKEN_SCHEMA}>>",
            ),
            _TEXT_BATCH_CONF,
        )
        transition_lookup = F.lit(log_transitions.ravel())

        def score_transition(left: str, right: str) -> Column:
            return F.coalesce(
                F.get(
                    transition_lookup, F.col(left) * len(log_transitions) + F.col(right)
                ),
                F.lit(0.0),
            )

        tokens = partial_scores.select("doc_id", F.inline("unlisted"))
        infrequent_scores = _look_up(tokens, self.vocabulary).select(
            "doc_id",
            F.col("count").isNotNull().cast("bigint").alias("n_known"),
            F.log10(F.coalesce("count", F.lit(0)) + self.smoothing).alias("log_counts"),
            (
                score_transition("before", "class") + score_transition("class", "after")
            ).alias("log_steps"),
        )
        frequent_scores = partial_scores.drop("unlisted")
        log_mass = math.log10(self.n_tokens + self.smoothing * (self.n_distinct + 1))
        score = F.col("log_counts") + F.col("log_steps")
        return (
            frequent_scores.unionByName(infrequent_scores, allowMissingColumns=True)
            .groupBy("doc_id")
            .agg(*(F.sum(name).alias(name) for name in frequent_scores.columns[1:]))
            .select(
                "doc_id",
                "n_tokens",
                "n_known",
                (F.col("log_counts") - F.col("n_tokens") * log_mass).alias(
                    "base_score"
                ),
                score.alias("score"),
                F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
            )
        )


def train_class_model(
    docs: DataFrame,
    classes: int = 48,
    rounds: int = 6,
    min_count: int = 5,
    listed_words: int = 200_000,
    smoothing: float = 0.1,
) -> ClassModel:
    """Train a model by counting tokens and bigrams and clustering words into `classes` classes.

    Words with at least `min_count` occurrences are clustered. The rest share the `RARE` class but
    keep their own counts. Up to `listed_words` frequent words are broadcast for `rounds` rounds of
    exchange clustering; each remaining eligible word then gets one exchange step in a distributed
    pass. For empty input, all counts are zero and probabilities come from smoothing alone.
    """
    spark = docs.sparkSession
    texts = select_document_texts(docs)
    word_counts = materialize_to_scratch(
        texts.mapInArrow(_count_words, "word string, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        _TEXT_BATCH_CONF,
    )
    is_end = F.col("word") == END_TOKEN
    n_tokens, n_end_tokens, n_distinct, n_eligible = (
        total or 0
        for total in word_counts.agg(
            F.sum("count"),
            F.sum(F.when(is_end, F.col("count"))),
            F.count("*"),
            F.count_if(~is_end & (F.col("count") >= min_count)),
        ).first()
    )
    frequent = _select_frequent_words(word_counts, n_tokens, n_end_tokens, listed_words)
    n_words = FIRST_WORD + np.count_nonzero(
        frequent["count"].to_numpy()[FIRST_WORD:] >= min_count
    )
    words_bc = spark.sparkContext.broadcast(frequent["word"].take(np.arange(n_words)))
    n_shards = compute_shard_count(spark, n_tokens, _TOKENS_PER_SHARD)
    bigrams = texts.mapInArrow(
        lambda batches: _count_bigrams(batches, words_bc.value, n_shards), PACKED_SCHEMA
    )
    n_groups = max(8, math.ceil(n_tokens / _TOKENS_PER_GROUP))
    assignments, transitions = exchange_clustering(
        bigrams, n_words, FIRST_WORD + classes, rounds, n_groups
    )
    frequent_classes = np.pad(
        assignments, (0, len(frequent) - n_words), constant_values=RARE
    )
    frequent = frequent.append_column("class", pa.array(frequent_classes, pa.int32()))
    word_classes = spark.createDataFrame(
        frequent.select(["word", "class"]).slice(0, n_words)
    )
    if n_eligible > n_words - FIRST_WORD:
        infrequent_classes, transitions = _cluster_infrequent_words(
            texts, frequent, transitions, min_count
        )
        word_classes = word_classes.union(infrequent_classes)
    vocabulary = materialize_to_scratch(
        word_counts.join(word_classes.hint("merge"), "word", "left").fillna(
            RARE, "class"
        )
    )
    release_materialized(word_counts)
    class_words = np.bincount([END, RARE], minlength=FIRST_WORD + classes)
    for class_id, size in vocabulary.filter(~is_end).groupBy("class").count().collect():
        class_words[class_id] += size
    return ClassModel(
        vocabulary, frequent, transitions, class_words, n_tokens, n_distinct, smoothing
    )


def _cluster_infrequent_words(
    texts: DataFrame, frequent: pa.Table, transitions: np.ndarray, min_count: int
) -> tuple[DataFrame, np.ndarray]:
    """Return `word, class` for infrequent words meeting `min_count`, plus updated transitions."""
    spark = texts.sparkSession
    frequent_bc = spark.sparkContext.broadcast(frequent)
    tokens = materialize_to_scratch(
        texts.mapInArrow(
            lambda batches: _count_infrequent_tokens(batches, frequent_bc.value),
            f"{_INFREQUENT_TOKEN_SCHEMA}, uses bigint",
        ),
        _TEXT_BATCH_CONF,
    )
    n_shards = compute_shard_count(
        spark, int(transitions[RARE].sum()), _ASSIGNMENT_CHUNK_TOKENS
    )
    assignments = materialize_to_scratch(
        tokens.withColumn("shard", F.pmod(F.xxhash64("word"), F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda rows: _assign_word_classes(rows, transitions, min_count),
            "word string, class int",
        ),
        _TEXT_BATCH_CONF,
    )

    def build_delta(left: Column, right: Column, count: Column) -> Column:
        return F.struct(left.alias("left"), right.alias("right"), count.alias("uses"))

    # Shards reassign words independently, so recount transitions with all assignments applied.
    prev_class, word_class, next_class, count = map(
        F.col, ("before", "class", "after", "uses")
    )
    rare_class = F.lit(RARE)
    deltas = F.array(
        build_delta(prev_class, rare_class, -count),
        build_delta(prev_class, word_class, count),
        build_delta(
            rare_class,
            F.when(F.isnull("next"), next_class).otherwise(rare_class),
            -count,
        ),
        build_delta(word_class, next_class, count),
    )
    delta_rows = (
        _look_up(tokens, assignments.hint("merge")).select(F.inline(deltas)).dropna()
    )
    updated_transitions = transitions.copy()
    for left, right, total in delta_rows.groupBy("left", "right").sum("uses").collect():
        updated_transitions[left, right] += total
    release_materialized(tokens)
    return assignments, updated_transitions


def _look_up(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join `_INFREQUENT_TOKEN_SCHEMA` rows to a `word, class` table and fill nulls in `after`."""
    next_classes = (
        vocabulary.filter(F.col("class") != RARE)
        .select("word", "class")
        .toDF("next", "after")
    )
    is_resolved = F.isnull("next")
    joined = (
        tokens.filter(~is_resolved)
        .drop("after")
        .join(next_classes.hint("merge"), "next", "left")
    )
    return (
        tokens.filter(is_resolved)
        .unionByName(joined)
        .join(vocabulary, "word", "left")
        .fillna(RARE, ["class", "after"])
    )


def _select_frequent_words(
    vocabulary: DataFrame, n_tokens: int, n_end_tokens: int, limit: int
) -> pa.Table:
    """Return the two special tokens, followed by up to `limit` short words by descending count."""
    words = (
        vocabulary.filter(F.octet_length("word").between(1, _MAX_FREQUENT_WORD_BYTES))
        # Few words can reach this frequency threshold, which bounds the rows in the top-k merge.
        .filter(F.col("count") >= n_tokens / (20 * max(limit, 200_000)))
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )
    special_tokens = pa.table(
        {"word": [END_TOKEN, _RARE_TOKEN], "count": [n_end_tokens, 0]}, words.schema
    )
    return pa.concat_tables([special_tokens, words]).combine_chunks()


def _iter_text_slices(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield text slices, releasing unused memory before and after because workers are reused."""
    free_unused_memory()
    yield from slice_text_batches(batches, target_bytes)
    free_unused_memory()


def _words(batch: pa.RecordBatch) -> EncodedWords:
    return split_words(pc.ascii_lower(batch["text"]))


def _encode_tokens(words: EncodedWords, vocabulary: pa.ChunkedArray) -> np.ndarray:
    """Encode tokens as `vocabulary` indices, with `END` before the first text and after each."""
    # index_in hashes its second argument, and a slice has far fewer words than the vocabulary.
    codes = pc.index_in(vocabulary, words.distinct).fill_null(-1).to_numpy()
    token_ids = np.full(len(words.distinct), RARE, np.int32)
    matched_ids = np.flatnonzero(codes >= 0)
    token_ids[codes[matched_ids]] = matched_ids
    return np.insert(token_ids[words.codes], words.offsets, END)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _iter_text_slices(batches, _COUNT_BATCH_BYTES):
        words = _words(batch)
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )
        yield pa.record_batch({"word": [END_TOKEN], "count": [len(batch)]})


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.ChunkedArray, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_text_slices(batches, _COUNT_BATCH_BYTES):
        token_ids = _encode_tokens(_words(batch), vocabulary).astype(np.uint64)
        bigrams, counts = np.unique(
            token_ids[:-1] << 32 | token_ids[1:], return_counts=True
        )
        del token_ids
        yield from rebatch_by_size(
            pack(mix64(bigrams) % n_shards, BIGRAM, bigrams, counts)
        ).to_batches()


def _extract_infrequent_tokens(
    words: EncodedWords, token_ids: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return one row per `_INFREQUENT_TOKEN_SCHEMA` field, with words as codes and -1 for null."""
    positions = np.flatnonzero(token_ids == RARE)
    codes = np.insert(words.codes, words.offsets, -1)
    class_ids = classes[token_ids]
    class_ids[positions] = -1
    next_codes = np.where(class_ids[positions + 1] < 0, codes[positions + 1], -1)
    return np.stack(
        [
            codes[positions],
            class_ids[positions - 1],
            class_ids[positions + 1],
            next_codes,
        ]
    )


def _decode_infrequent_tokens(
    words: EncodedWords, fields: np.ndarray
) -> pa.RecordBatch:
    word, prev_class, next_class, next_word = (
        pa.array(row, pa.int32(), mask=row < 0) for row in fields
    )
    word = words.distinct.take(word)
    next_word = words.distinct.take(next_word)
    return pa.record_batch(
        {"word": word, "before": prev_class, "after": next_class, "next": next_word}
    )


def _count_infrequent_tokens(
    batches: Iterator[pa.RecordBatch], frequent: pa.Table
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_text_slices(batches, _COUNT_BATCH_BYTES):
        words = _words(batch)
        fields = _extract_infrequent_tokens(
            words, _encode_tokens(words, frequent["word"]), frequent["class"].to_numpy()
        )
        fields = fields[:, np.lexsort(fields)]
        starts = find_run_starts(*fields)
        counts = pa.array(np.diff(starts, append=fields.shape[1]))
        yield _decode_infrequent_tokens(words, fields[:, starts]).append_column(
            "uses", counts
        )


def _assign_word_classes(
    tokens: pa.Table, transitions: np.ndarray, min_count: int
) -> pa.Table:
    """Reassign each word in a shard that meets `min_count` from `RARE` to its best class."""
    words = tokens["word"].combine_chunks().dictionary_encode()
    codes = words.indices.to_numpy()
    is_eligible = np.bincount(codes, tokens["uses"].to_numpy()) >= min_count
    tokens = tokens.filter(is_eligible[codes])
    word_ids = lengths_to_offsets(is_eligible)[codes[is_eligible[codes]]]
    counts = tokens["uses"].to_numpy().astype(float)
    n_words = np.count_nonzero(is_eligible)
    context_counts = np.zeros((2, n_words, len(transitions)))
    for side_counts, name in zip(context_counts, ("before", "after")):
        np.add.at(
            side_counts, (word_ids, tokens[name].fill_null(RARE).to_numpy()), counts
        )
    is_self_bigram = (
        pc.equal(tokens["word"], tokens["next"]).fill_null(False).to_numpy()
    )
    self_counts = np.bincount(word_ids, counts * is_self_bigram, n_words)
    context_counts[:, :, RARE] -= self_counts
    local_transitions = transitions.copy()
    assignments = [
        reassign_word(local_transitions, RARE, *context)
        for context in zip(*context_counts, self_counts)
    ]
    return pa.table(
        {
            "word": words.dictionary.filter(is_eligible),
            "class": pa.array(assignments, pa.int32()),
        }
    )


def _score_frequent_tokens(
    batches: Iterator[pa.RecordBatch],
    frequent: pa.Table,
    log_transitions: np.ndarray,
    smoothing: float,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's partial scores from frequent words, plus its unscored tokens."""
    counts = frequent["count"].to_numpy()
    classes = frequent["class"].to_numpy()
    log_counts = np.log10(counts + smoothing)
    log_counts[RARE] = 0
    for batch in _iter_text_slices(batches, _SCORE_BATCH_BYTES):
        words = _words(batch)
        token_ids = _encode_tokens(words, frequent["word"])
        target_ids = token_ids[1:]
        class_ids = classes[token_ids]
        starts = words.offsets[:-1] + np.arange(len(batch))
        is_infrequent = target_ids[target_ids != END] == RARE
        transition_scores = log_transitions[class_ids[:-1], class_ids[1:]] * (
            (token_ids[:-1] != RARE) & (target_ids != RARE)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(words.offsets) + 1,
                "n_known": np.add.reduceat(
                    counts[target_ids] > 0, starts, dtype=np.int64
                ),
                "log_counts": np.add.reduceat(log_counts[target_ids], starts),
                "log_steps": np.add.reduceat(transition_scores, starts),
                "unlisted": pa.ListArray.from_arrays(
                    lengths_to_offsets(is_infrequent)[words.offsets].astype(np.int32),
                    _decode_infrequent_tokens(
                        words, _extract_infrequent_tokens(words, token_ids, classes)
                    ).to_struct_array(),
                ),
            }
        )
