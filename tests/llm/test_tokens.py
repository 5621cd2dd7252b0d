"""Test prefix token counts and sequence packing against the reference tokenizer."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import by_id, generate_text, with_edge_case_texts
from weirhouse.llm.packing import pack_best_fit, pack_documents
from weirhouse.llm.prefix_counts import PrefixCounter
from weirhouse.llm.token_counts import (
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
)
from weirhouse.llm.tokenization import ChunkCache, read_tokenizer_definition

# Fragments that exercise edge cases in normalisation, pre-tokenization and special tokens.
EDGE_CASE_FRAGMENTS = [
    *"aaeslrvtJIΣİßÿé''..,!=1²日😀 \n\t\x00\x1c\x85\xa0\u2003",
    *"\u0301\u0307\u030c\u0323\u0338\u0958\u1100\u1161\u11a8\u212bﬁ",
    *[
        "'ll",
        "'RE",
        " The",
        "ing",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "</w>",
    ],
]


def generate_edge_case_texts(count):
    rng = random.Random(count)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(count)
    ]


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


def count_prefix_tokens(tokenizer, text):
    return [
        len(encode_token_ids(tokenizer, text[: end + 1])) for end in range(len(text))
    ]


def test_prefix_counts_match_tokenizer(tokenizer):
    rng = random.Random(1)
    vocab = sorted(
        token.removesuffix("</w>") for token in tokenizer.get_vocab() if token.isascii()
    )
    texts = generate_edge_case_texts(4_000) + [
        "".join(rng.choices(vocab, k=2)) for _ in range(3_000)
    ]
    texts += [unit * 70 for unit in ("a", "ha", "!", ".", "😂", "e\u0301")]
    cache = ChunkCache(
        PrefixCounter(read_tokenizer_definition()).steps, "int16", capacity=10_000
    )
    for start in range(0, len(texts), 500):
        deltas, offsets = cache.apply(pa.array(texts).slice(start, 500))
        for text, text_deltas in zip(texts[start:], np.split(deltas, offsets[1:-1])):
            assert text_deltas.cumsum().tolist() == count_prefix_tokens(
                tokenizer, text
            ), ascii(text)


def test_stored_counts_support_budget_and_truncation_queries(corpus, tokenizer):
    long_words = ["internationalization", "a" * 50_000, "e\u0301" * 20_000]
    texts = with_edge_case_texts(
        [generate_text(1, 30), *long_words, *generate_edge_case_texts(40)]
    )
    budget_columns = {
        f"within_{budget}": longest_prefix_within(budget) for budget in (0, 1, 7)
    }
    counts_df = prefix_token_counts(corpus(texts))
    result = by_id(
        counts_df.withColumns({**budget_columns, "in_nine": tokens_in_prefix(9)})
    )
    assert result.keys() == texts.keys()
    for doc_id, text in texts.items():
        row = result[doc_id]
        assert (row.n_bytes, row.n_tokens) == (
            len(text.encode()),
            len(encode_token_ids(tokenizer, text)),
        )
        assert len(row.prefix_tokens) == len(text)
        assert row.prefix_tokens[:300] == count_prefix_tokens(tokenizer, text[:300])
        assert row.in_nine == len(encode_token_ids(tokenizer, text[:9]))
        for budget in (0, 1, 7):
            valid_ends = [
                end
                for end, count in enumerate([0, *row.prefix_tokens])
                if count <= budget
            ]
            assert row[f"within_{budget}"] == valid_ends[-1]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        read_tokenizer_definition(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40)), st.integers(1, 40))
def test_best_fit_selects_smallest_sufficient_capacity(lengths, window):
    lengths, capacities = [min(length, window) for length in lengths], defaultdict(
        lambda: window
    )
    for length, (sequence, offset) in zip(
        lengths, pack_best_fit(lengths, window), strict=True
    ):
        best_fit = min(
            (free for free in capacities.values() if free >= length), default=window
        )
        assert capacities[sequence] == best_fit == window - offset
        capacities[sequence] -= length


def test_packing_round_trips_all_documents(corpus, tokenizer):
    boundary_texts = ["a " * 127, "a " * 127, "a " * 128, "a " * 255]
    texts = with_edge_case_texts(
        [
            *(generate_text(n, n % 60) for n in range(300)),
            *boundary_texts,
            *generate_edge_case_texts(300),
        ]
    )
    sequences_df = pack_documents(
        corpus(texts), window=128, pad_id=7, shard_bytes=60_000
    )
    chunks_by_doc, padding = defaultdict(list), 0
    for row in by_id(sequences_df, "sequence_id").values():
        ids, token_count = np.frombuffer(row.ids, "<u4").tolist(), 0
        for doc_id, start, length, doc_tokens, offset in row.pieces:
            assert offset == token_count
            assert length == min(128, doc_tokens - start)
            chunks_by_doc[doc_id].append((start, ids[offset : offset + length]))
            token_count += length
        assert row.n_tokens == token_count <= 128
        assert ids[token_count:] == (
            [] if token_count.bit_count() == 1 else [7] * (128 - token_count)
        )
        padding += len(ids) - token_count
    assert chunks_by_doc.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = [*encode_token_ids(tokenizer, text), 2]
        windows = [
            (start, ids[start : start + 128]) for start in range(0, len(ids), 128)
        ]
        assert sorted(chunks_by_doc[doc_id]) == windows
    assert padding < 0.02 * sum(
        len(ids) for chunks in chunks_by_doc.values() for _, ids in chunks
    )
