"""Benchmark contamination detection using a positional inverted index.

The corpus is indexed as (term, document, position) postings. A phrase query intersects the posting
lists of its terms after subtracting each term's offset in the phrase. The lists of the two rarest
terms are intersected first, so common terms are only looked up in the remaining candidate
documents. This module uses only built-in Spark expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.llm.corpus import (
    SPANS_TYPE,
    broadcast_if_small,
    total_span_length,
    select_document_texts,
    merge_intervals,
    materialize_to_scratch,
)

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# End-of-document sentinel term, with one posting per document just after the last word.
END = ""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 2
) -> DataFrame:
    """Report which benchmark items (`item_id, text`) appear in each document.

    An item matches if the document contains `ngram_size` consecutive words from it, or the whole
    item if it is shorter. Only A to Z are lowercased. Returns `doc_id, n_words, n_hit, spans,
    item_ids, near_item_ids, contaminated`. `spans` covers the matched word positions and `n_hit`
    counts them. `near_item_ids` also includes items that match within `slop` (see `search`); near
    matches alone do not flag a document as contaminated. IDs are deduplicated, sorted strings.

    Null and empty texts have no words and never match. Items with a null ID are searched for but
    omitted from the ID lists. Duplicate items count once.
    """
    phrases = materialize_to_scratch(
        _build_benchmark_ngrams(benchmark, ngram_size)
        .groupBy("terms")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    index = build_index(docs, phrases.select(F.explode("terms").alias("term")))
    matches = materialize_to_scratch(search(index, phrases, slop))
    is_exact = F.col("shift") == 0
    matched_items = (
        matches.groupBy("doc_id", "phrase_id")
        .agg(F.min("shift").alias("shift"))
        .join(
            phrases.select("phrase_id", F.explode("item_ids").alias("item_id")),
            "phrase_id",
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.when(is_exact, F.col("item_id")))).alias(
                "item_ids"
            ),
            F.sort_array(F.collect_set("item_id")).alias("near_item_ids"),
        )
    )
    return (
        index.filter(F.col("term") == END)
        .join(merge_intervals(matches.filter(is_exact)), "doc_id", "left")
        .join(matched_items, "doc_id", "left")
        .select(
            "doc_id",
            F.col("position").cast("bigint").alias("n_words"),
            total_span_length("spans").alias("n_hit"),
            F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("near_item_ids", F.array()).alias("near_item_ids"),
            F.col("spans").isNotNull().alias("contaminated"),
        )
    )


def build_index(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Materialize `term, doc_id, position` postings for all words and `END`, without a shuffle.

    If the query terms are known in advance, pass `vocabulary` to index only its `term` values.
    """
    words = F.concat(_words("text"), F.array(F.lit(END)))
    postings = (
        select_document_texts(docs)
        .select("doc_id", F.posexplode(words).alias("position", "word"))
        .select(_normalize_term(F.col("word")).alias("term"), "doc_id", "position")
    )
    if vocabulary is not None:
        sentinel = docs.sparkSession.range(1, numPartitions=1).select(F.lit(END))
        postings = _filter_postings(postings, vocabulary.select("term").union(sentinel))
    return materialize_to_scratch(postings)


def search(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all occurrences of phrases (`phrase_id, terms`) as `phrase_id, doc_id, start, stop`.

    A phrase matches at `start` if every term is 0 to `slop` words after its expected position and
    at least one is exactly in position. `shift` is the maximum displacement: 0 for an exact match,
    1 for an inserted word, 2 for transposed adjacent words.
    """
    terms = _rank_terms_by_rarity(index, phrases)
    candidate_starts = materialize_to_scratch(
        _find_candidate_starts(index, terms, slop)
        .select(
            "phrase_id",
            "doc_id",
            _explode_range(F.col("start") - slop, "start").alias("start"),
        )
        .distinct()
    )
    candidate_docs = broadcast_if_small(candidate_starts.select("doc_id").distinct())
    probes = candidate_starts.join(_broadcast_terms_if_small(terms), "phrase_id")
    expected_pos = F.col("start") + F.col("offset")
    return (
        _proximity_join(
            probes,
            index.join(candidate_docs, "doc_id", "left_semi"),
            expected_pos,
            slop,
            "inner",
        )
        .groupBy("phrase_id", "doc_id", "start", "length", "offset")
        .agg(F.min(F.col("position") - expected_pos).alias("delay"))
        .groupBy("phrase_id", "doc_id", "start", "length")
        .agg(
            (F.max(expected_pos + F.col("delay")) + 1).alias("stop"),
            F.max("delay").alias("shift"),
            ((F.count("*") == F.col("length")) & (F.min("delay") == 0)).alias("found"),
        )
        .filter("found")
        .select("phrase_id", "doc_id", "start", "stop", "shift")
    )


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(text_col, F.lit(_WORD_PATTERN), 0)


def _normalize_term(word: Column) -> Column:
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    last_start = F.greatest(F.size("terms") - ngram_size + 1, F.lit(1))
    return (
        benchmark.select(
            F.col("item_id").cast("string"),
            F.transform(_words("text"), _normalize_term).alias("terms"),
        )
        .filter(F.size("terms") > 0)
        .withColumn("start", _explode_range(F.lit(1), last_start))
        .select("item_id", F.slice("terms", F.col("start"), ngram_size).alias("terms"))
    )


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Materialize `term, phrase_id, length, offset, rank`; rank 1 is a phrase's rarest term."""
    terms = phrases.select(
        "phrase_id",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    frequencies = _filter_postings(index, terms).groupBy("term").count()
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    return materialize_to_scratch(
        terms.join(frequencies, "term", "left")
        .withColumn("rank", F.row_number().over(rarity_window))
        .drop("count")
    )


def _find_candidate_starts(index: DataFrame, terms: DataFrame, slop: int) -> DataFrame:
    """Find candidate start positions by intersecting the postings of the two rarest terms."""
    second_rarest = terms.filter(F.col("rank") == F.least("length", F.lit(2)))
    probes = (
        index.join(_broadcast_terms_if_small(terms.filter("rank = 1")), "term")
        .select(
            "phrase_id", "doc_id", (F.col("position") - F.col("offset")).alias("start")
        )
        .join(_broadcast_terms_if_small(second_rarest), "phrase_id")
    )
    min_pos = F.col("start") + F.col("offset") - slop
    return _proximity_join(
        probes, _filter_postings(index, second_rarest), min_pos, 2 * slop, "left_semi"
    )


def _proximity_join(
    probes: DataFrame, postings: DataFrame, min_pos: Column, max_distance: int, how: str
) -> DataFrame:
    """Range-join probes to postings by document and term, up to `max_distance` after `min_pos`.

    The join key includes a position bin, so the join stays linear for heavily repeated words.
    """
    bin_size = 16 * max_distance + 1
    bins = _explode_range(
        F.floor(min_pos / bin_size), F.floor((min_pos + max_distance) / bin_size)
    )
    renamed_postings = postings.withColumnsRenamed(
        {"doc_id": "listed_doc", "term": "listed_term"}
    )
    conditions = [
        F.col("doc_id") == F.col("listed_doc"),
        F.col("block") == F.floor(F.col("position") / bin_size),
        F.col("term") == F.col("listed_term"),
        F.col("position").between(min_pos, min_pos + max_distance),
    ]
    return probes.withColumn("block", bins).join(renamed_postings, conditions, how)


def _filter_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    return postings.join(
        _broadcast_terms_if_small(terms.select("term")), "term", "left_semi"
    )


def _broadcast_terms_if_small(terms: DataFrame) -> DataFrame:
    return broadcast_if_small(terms, 64 + F.octet_length("term"))


def _explode_range(first: Column, last: Column | str) -> Column:
    return F.explode(F.sequence(first, last))
