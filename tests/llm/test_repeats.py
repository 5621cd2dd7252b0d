"""Test substring and line deduplication against brute-force sliding-window counts."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import by_id, generate_text, with_edge_case_texts
from weirhouse.llm.repeated_lines import remove_repeated_lines, winnow, winnow_words
from weirhouse.llm.repeated_substrings import remove_repeated_substrings
from weirhouse.llm.suffix_buckets import compute_bucket_pointers


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff"]), max_size=40),
    st.integers(1, 90),
)
def test_bucket_pointers_order_suffixes_by_prefix(chunks, depth):
    data = b"".join(chunks)
    pointers = compute_bucket_pointers(np.frombuffer(data, np.uint8), depth)
    buckets = sorted(
        {
            (data[pos : pos + depth], pointers[pos])
            for pos in range(len(data) - depth + 1)
        }
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(buckets, buckets[1:]))


@pytest.mark.parametrize(("length", "bucket_limit"), [(200, 4_000), (200, 2), (7, 30)])
def test_removes_bytes_covered_by_repeated_windows(corpus, length, bucket_limit):
    passage = generate_text(1, 150)
    rng = random.Random(1)
    at_threshold, below_threshold = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (length, length - 1)
    )
    slice_bounds = [sorted(rng.sample(range(len(passage)), 2)) for _ in range(25)]
    texts = with_edge_case_texts(
        [
            *(
                f"{generate_text(100 + i, 40)}{passage[start:stop]}{generate_text(200 + i, 9)}"
                for i, (start, stop) in enumerate(slice_bounds)
            ),
            *[generate_text(2, 80)] * 3,
            f"quoting {generate_text(2, 80)[100:400]}!",
            *(
                "tiny",
                "tiny",
                at_threshold,
                f"<{at_threshold}>",
                f"1{below_threshold}2",
                f"3{below_threshold}4",
            ),
            *(
                generate_text(3, 60)[:150],
                generate_text(3, 60)[150:300],
                generate_text(3, 60),
            ),
            f"{generate_text(4, 50)} and again {generate_text(4, 50)}",
            *("x" * length, "y" * (length + 1), "é日" * 40_000),
        ]
    )
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}

    def iter_windows(data):
        return (data[pos : pos + length] for pos in range(len(data) - length + 1))

    counts = Counter(
        window for data in encoded.values() for window in iter_windows(data)
    )
    result = by_id(remove_repeated_substrings(corpus(texts), length, bucket_limit))
    assert result.keys() == texts.keys()
    for doc_id, data in encoded.items():
        removed_mask = np.zeros(len(data), bool)
        for pos, window in enumerate(iter_windows(data)):
            if counts[window] > 1:
                removed_mask[pos : pos + length] = True
        boundaries = np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
        row = result[doc_id]
        assert (row.n_bytes, row.spans) == (
            len(data),
            list(zip(boundaries[::2], boundaries[1::2])),
        )
        assert row.kept == np.frombuffer(data, np.uint8)[~removed_mask].tobytes()


@pytest.mark.parametrize(("min_lines", "gram_lines"), [(3, 2), (6, 2), (1, 1)])
def test_removes_repeated_line_runs_after_first_occurrence(
    corpus, no_broadcasts, min_lines, gram_lines
):
    rng = random.Random(min_lines)
    line_pool = ["one", "one", " one\r", "two", "two", "three", "", "\t"]
    texts = with_edge_case_texts(
        [
            "same\n" * 300,
            *("\n".join(rng.choices(line_pool, k=size)) for size in range(1, 40)),
        ]
    )
    result = by_id(remove_repeated_lines(corpus(texts), min_lines, gram_lines))
    assert result.keys() == texts.keys()
    seen = set()
    for doc_id, text in sorted(texts.items()):
        lines, removed_positions = text.split("\n"), set()
        nonblank_positions = [pos for pos, line in enumerate(lines) if line.strip()]
        for positions in zip(
            *(nonblank_positions[offset:] for offset in range(min_lines))
        ):
            run = tuple(lines[pos].strip() for pos in positions)
            if run in seen:
                removed_positions |= set(range(positions[0], positions[-1] + 1))
            seen.add(run)
        expected_text = "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed_positions
        )
        assert result[doc_id][1:4] == (
            expected_text,
            len(lines),
            len(removed_positions),
        )


def test_line_winnowing_fingerprint_density_is_within_bounds(table):
    text = "\n".join(generate_text(seed, 3) for seed in range(400))
    num_fingerprints = winnow(
        table([(1, text)], "doc_id bigint, text string"), 10, 2
    ).count()
    assert 400 / 9 - 2 <= num_fingerprints <= 400 / 3


def test_word_winnowing_is_sparse_and_covers_every_window_and_line(table):
    words = generate_text(1, 400).split()
    windows = [" ".join(words[pos : pos + 12]) for pos in range(len(words) - 11)]
    texts = [
        (1, " ".join(words)),
        (2, "\n".join(windows)),
        (3, "one\n\none two three four"),
    ]
    rows = winnow_words(table(texts, "doc_id bigint, text string"), 3, 10).collect()
    full_text_rows, window_rows, short_line_rows = (
        [row for row in rows if row.doc_id == doc_id] for doc_id in (1, 2, 3)
    )
    assert 400 / 10 - 1 <= len(full_text_rows) <= 400 / 4
    assert sorted(row.line for row in window_rows) == list(range(len(windows)))
    assert {row.fingerprint for row in window_rows} == {
        row.fingerprint for row in full_text_rows
    }
    assert sorted(row.line for row in short_line_rows) == [0, 2]


def test_removes_duplicate_lines_of_any_length_and_keeps_near_duplicates(
    corpus, no_broadcasts
):
    lines = [
        *(generate_text(size, size) for size in (1, 4, 5, 6, 35, 36, 37, 900)),
        "日本語" * 99,
    ]
    texts = {
        1: "\n".join(lines),
        2: "\n".join(f"{line} more\n\t{line} " for line in lines),
    }
    result = by_id(remove_repeated_lines(corpus(texts), 3, 2, shorter_too=True))
    expected = {
        1: (texts[1], 0),
        2: ("\n".join(f"{line} more" for line in lines), len(lines)),
    }
    assert {
        doc_id: (row.text, row.n_removed) for doc_id, row in result.items()
    } == expected
