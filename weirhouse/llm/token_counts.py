"""Token counts at every prefix of each text, and the questions that they answer.

`prefix_token_counts` is the only step that needs the tokenizer. Its result can be saved; any limit
or budget is then a built-in expression on the stored counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.batches import slice_text_batches
from weirhouse.llm.corpus import select_document_texts
from weirhouse.llm.prefix_counts import PrefixCounter
from weirhouse.llm.tokenization import ChunkCache, read_tokenizer_definition

# A task solves each distinct word once, so small input splits are merged up to this much text.
_TASK_BYTES = 160 << 20


def prefix_token_counts(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Give each document `n_bytes, n_tokens, prefix_tokens`, without a shuffle.

    `prefix_tokens[i]` is exactly what the tokenizer counts in the first `i + 1` characters, without
    begin or end tokens; a special string inside a text is one token. A null or empty text has no
    tokens and an empty list.
    """
    context = docs.sparkSession.sparkContext
    definition = context.broadcast(read_tokenizer_definition(tokenizer_path))
    texts = select_document_texts(docs)
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(math.ceil(n_bytes / _TASK_BYTES), context.defaultParallelism)
    return texts.coalesce(tasks).mapInArrow(
        lambda batches: _count_prefixes(batches, definition.value),
        "doc_id bigint, n_bytes bigint, n_tokens bigint, prefix_tokens array<int>",
    )


def tokens_in_prefix(characters: Column | int) -> Column:
    """The tokens of a text cut after so many characters, or of all of it if it is shorter."""
    last = F.least(F.lit(characters), F.size("prefix_tokens")).cast("int") - 1
    return F.coalesce(F.get("prefix_tokens", last), F.lit(0))


def longest_prefix_within(budget: Column | int) -> Column:
    """The length in characters of a text's longest prefix that has at most `budget` tokens.

    Counts can fall as a word grows, so this is the last prefix that fits and not the first that
    does not.
    """
    length = F.size("prefix_tokens")
    fits = F.transform(F.reverse("prefix_tokens"), lambda tokens: tokens <= budget)
    longest = length + 1 - F.array_position(F.concat(fits, F.lit([True])), True)
    return F.when(F.col("n_tokens") <= budget, length).otherwise(longest)


def _count_prefixes(
    batches: Iterator[pa.RecordBatch], definition: str
) -> Iterator[pa.RecordBatch]:
    cache = ChunkCache(PrefixCounter(definition).steps, "int16", capacity=48 << 20)
    for batch in slice_text_batches(batches):
        steps, offsets = cache.apply(batch["text"])
        running = np.zeros(len(steps) + 1, np.int32)
        np.cumsum(steps, dtype=np.int32, out=running[1:])
        counts = running[1:] - np.repeat(running[offsets[:-1]], np.diff(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_tokens": np.diff(running[offsets]).astype(np.int64),
                "prefix_tokens": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), counts
                ),
            }
        )
