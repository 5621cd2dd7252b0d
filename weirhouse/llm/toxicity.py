"""Document toxicity scoring based on a learned lexicon and the context of each lexicon hit."""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.llm.batches import slice_text_batches
from weirhouse.llm.corpus import select_document_texts, materialize_to_scratch
from weirhouse.llm.lexicon import STEM_WILDCARD, Match, FuzzyMatcher

# Common English insults, treated as toxic unless the labels indicate otherwise.
SEED_TERMS = (
    "asshole bastard bitch cretin dickhead dumbass idiot imbecile jackass loser moron "
    "motherfucker pathetic scum scumbag stupid worthless"
).split()
# Context words that signal direct address, reported speech and negation.
_SECOND_PERSON_WORDS = {"you", "your", "youre", "yourself", "ur"}
_REPORTING_WORDS = set(
    "called insult quote quoted said says slur term word wrote".split()
)
_NEGATION_WORDS = {"aren", "isn", "never", "nobody", "not", "wasn"}

# Caps, boosts and penalties applied to a hit's log odds of toxicity.
_STRONGEST_TERM, _STRONGEST_HIT = 2.5, 3.5
_EDIT_PENALTIES = (0.0, -2.0, -2.5)
_SECOND_PERSON_BOOST = _ACCOMPANIED = 1.5
_QUOTED, _REPORTED, _DENIED = -3.5, -2.0, -3.5
# Pseudo-count of toxic documents added to each seed term.
_SEED_SUPPORT = 100
# Toxic terms usually co-occur: about one in this many toxic occurrences is isolated.
_USES_PER_LONE_USE = 8
# Number of hits on either side that are checked for co-occurrence.
_NEIGHBOURS = 8

_WORD_PATTERN = re.compile(r"[^\W_]+")
_QUOTATION_PATTERN = re.compile(
    r"""^>.*|"[^"\n]{1,400}"|[“„][^“”\n]{1,400}[“”]|«[^»\n]{1,400}»"""
    r"""|(?<!\w)['‘][^'’\n]{1,400}['’](?!\w)""",
    re.MULTILINE,
)
_MAX_TERM_LENGTH = 40
_HIT_TYPE = pa.struct(
    {
        "position": pa.int32(),
        "word": pa.string(),
        "edits": pa.int32(),
        "term": pa.string(),
        "quoted": pa.bool_(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class Lexicon:
    """The log odds of toxicity for each term in isolation, and an allowlist of benign lookalikes."""

    terms: Mapping[str, float]
    ordinary: frozenset[str] = frozenset()


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = 0.7,
    window: int = 5,
    passage_window: int = 150,
) -> DataFrame:
    """Return `score, toxic, hits` per document without a shuffle, using the maximum hit score.

    A hit scores higher if a second-person word occurs within `window` words, or other terms occur
    within `passage_window` words. It scores lower if it is misspelled, quoted, reported or negated.
    A misspelled or ambiguous word is therefore toxic only in an abusive context, and a quoted
    insult is not toxic. Text without hits, including null or empty text, scores 0. Each element of
    `hits` contains `position, word, edits, term, quoted, score`.
    """
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(vars(lexicon))
    hit_schema = "position int, word string, edits int, term string, quoted boolean, score double"
    score = F.coalesce(F.array_max("hits.score"), F.lit(0.0))
    return (
        select_document_texts(docs)
        .mapInArrow(
            lambda batches: _Scorer(
                Lexicon(**lexicon_bc.value), window, passage_window
            ).score(batches),
            f"doc_id bigint, hits array<struct<{hit_schema}>>",
        )
        .select(
            "doc_id", score.alias("score"), (score >= threshold).alias("toxic"), "hits"
        )
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Sequence[str] = SEED_TERMS,
    max_examples: int = 30_000,
    max_terms: int = 20_000,
    min_precision: float = 0.75,
) -> Lexicon:
    """Learn the words and stems that predict toxicity from `labels` (`doc_id, toxic` as 0 or 1).

    At most `max_examples` labelled documents are sampled by a hash of their id, then deduplicated
    by text. The lexicon has at most `max_terms` learned terms and `max_terms` allowlisted words.
    Null labels are ignored, and conflicting labels resolve to toxic. Without labels, the lexicon
    contains only the seed terms.
    """
    examples = _sample_examples(docs, labels, max_examples)
    occurrences = examples.select(
        "example", "toxic", F.explode("words").alias("word")
    ).filter(F.length("word") <= _MAX_TERM_LENGTH)
    counts = materialize_to_scratch(
        occurrences.groupBy("word").agg(
            F.count_if("toxic").alias("n_toxic"),
            F.count_if(~F.col("toxic")).alias("n_clean"),
        )
    )
    learned_terms = _select_predictive_terms(
        occurrences.filter("toxic"), counts, min_precision
    )
    is_seed = F.col("word").isin(list(seeds))
    top_terms = learned_terms.orderBy(F.desc("n_toxic"), "term").limit(max_terms)
    term_counts = {seed: (0, 0) for seed in seeds}
    for df in (top_terms, counts.filter(is_seed)):
        term_counts |= {
            term: (n_toxic, n_clean) for term, n_toxic, n_clean in df.collect()
        }
    terms = {}
    for term, (n_toxic, n_clean) in term_counts.items():
        odds = (n_toxic + _SEED_SUPPORT * (term in seeds)) / (n_clean + 1)
        terms[term] = math.log(odds / _USES_PER_LONE_USE)
    return Lexicon(
        terms, _find_benign_lookalikes(counts.filter(~is_seed), list(terms), max_terms)
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Materialize `example, toxic, words` for a bounded sample of the labelled documents."""
    labelled = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    n_labelled = labelled.agg(F.approx_count_distinct("doc_id")).first()[0]
    # Prefilter so that only about twice the sample size reaches the task that applies the limit.
    estimated_rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * n_labelled
    sample = (
        labelled.filter(estimated_rank <= 2 * limit)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    return materialize_to_scratch(
        select_document_texts(docs)
        .join(F.broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("example"), F.max("toxic").alias("toxic"))
        .select("example", "toxic", words.alias("words"))
    )


def _select_predictive_terms(
    toxic_occurrences: DataFrame, counts: DataFrame, min_precision: float
) -> DataFrame:
    """Return `term, n_toxic, n_clean` for words and stems that best predict multiple toxic examples.

    A rare word may appear only in toxic examples by chance, or because they are near-duplicates. It
    is dropped if those examples contain a term with much higher support.
    """
    word = F.col("word")
    support = F.col("n_toxic") - F.col("n_clean")
    stems = F.transform(
        F.filter(F.lit(list(range(4, 11))), lambda length: length <= F.length(word)),
        lambda length: F.concat(F.left(word, length), F.lit(STEM_WILDCARD)),
    )
    word_terms = counts.withColumn("term", F.explode(F.array_append(stems, word)))
    is_precise = F.col("n_toxic") >= min_precision * (
        F.col("n_toxic") + F.col("n_clean")
    )
    candidates = (
        word_terms.groupBy("term")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
        .filter(is_precise & (support >= 3))
    )
    # Break ties in support by choosing the most specific term, to limit false positives.
    ranking_key = F.struct(support, F.col("term") == word, F.length("term"))
    best_terms = (
        word_terms.filter("n_toxic > 0")
        .select("word", "term")
        .join(candidates, "term")
        .groupBy("word")
        .agg(
            F.max_by(F.struct("term", "n_toxic", "n_clean"), ranking_key).alias("best")
        )
        .select("word", "best.*")
    )
    selected = materialize_to_scratch(
        toxic_occurrences.join(best_terms, "word")
        .withColumn("strongest", F.max(support).over(Window.partitionBy("example")))
        .filter(2 * support >= F.col("strongest"))
        .groupBy("term", "n_toxic", "n_clean")
        .agg(F.count_distinct("example").alias("votes"))
        .filter("votes >= 2")
        .drop("votes")
    )
    # Stems are not fuzzy-matched, so also include the words they cover to catch misspellings.
    stem_words = word_terms.filter(is_precise & (support >= 3)).join(
        selected, "term", "left_semi"
    )
    return selected.union(stem_words.select("word", "n_toxic", "n_clean")).distinct()


def _find_benign_lookalikes(
    counts: DataFrame, terms: list[str], limit: int
) -> frozenset[str]:
    """Return words that fuzzy-match a term but occur mostly in clean examples."""

    def filter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = FuzzyMatcher(terms)
        for batch in batches:
            yield batch.filter(
                [bool(matcher.match(word)) for word in batch["word"].to_pylist()]
            )

    lookalikes = counts.filter("n_clean > n_toxic").mapInArrow(
        filter_matches, counts.schema
    )
    return frozenset(
        row.word for row in lookalikes.orderBy(F.desc("n_clean"), "word").take(limit)
    )


class _Hit(NamedTuple):
    position: int
    word: str
    edits: int
    term: str
    quoted: bool


class _Scorer:
    def __init__(self, lexicon: Lexicon, window: int, passage_window: int):
        self._lexicon = lexicon
        self._window = window
        self._passage = passage_window
        self._matcher = FuzzyMatcher(lexicon.terms)
        self._match = lru_cache(1 << 18)(self._look_up)

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            hits = [
                list(self._hits(text.lower())) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "hits": pa.array(hits, pa.list_(_HIT_TYPE))}
            )

    def _look_up(self, word: str) -> Match | None:
        is_benign = word in self._lexicon.ordinary or word.isdigit()
        return None if is_benign else self._matcher.match(word)

    def _hits(self, text: str) -> Iterator[tuple]:
        words = _WORD_PATTERN.findall(text)
        matched_words = set(filter(self._match, set(words)))
        if not matched_words:
            return
        quote_bounds = [
            pos for match in _QUOTATION_PATTERN.finditer(text) for pos in match.span()
        ]
        hits = [
            _Hit(
                position,
                word,
                *self._match(word),
                bisect(quote_bounds, match.start()) % 2 == 1,
            )
            for position, (word, match) in enumerate(
                zip(words, _WORD_PATTERN.finditer(text))
            )
            if word in matched_words
        ]
        for index, hit in enumerate(hits):
            nearby_hits = hits[max(0, index - _NEIGHBOURS) : index + _NEIGHBOURS + 1]
            log_odds = self._evidence(hit, nearby_hits) + self._context(hit, words)
            yield *hit, 1 / (1 + math.exp(-log_odds))

    def _evidence(self, hit: _Hit, nearby_hits: list[_Hit]) -> float:
        """Return a hit's log odds, boosted by co-occurring hits. Fuzzy hits count only if close."""
        cooccurring = set()
        for other in nearby_hits:
            max_distance = self._window if other.edits else self._passage
            if abs(other.position - hit.position) <= max_distance and not other.quoted:
                cooccurring.add(other.word)
        log_odds = (
            min(self._lexicon.terms[hit.term], _STRONGEST_TERM)
            + _EDIT_PENALTIES[hit.edits]
        )
        return min(
            log_odds + _ACCOMPANIED * len(cooccurring - {hit.word}), _STRONGEST_HIT
        )

    def _context(self, hit: _Hit, words: list[str]) -> float:
        before = words[max(0, hit.position - self._window) : hit.position]
        after = words[hit.position + 1 : hit.position + 1 + self._window]
        return (
            (
                _QUOTED
                if hit.quoted
                else _SECOND_PERSON_BOOST
                * bool(_SECOND_PERSON_WORDS.intersection(before + after))
            )
            + _REPORTED * bool(_REPORTING_WORDS.intersection(before))
            + _DENIED * bool(_NEGATION_WORDS.intersection(before[-3:]))
        )
