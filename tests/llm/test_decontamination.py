"""Test phrase and proximity matching against a brute-force scan."""

import random
import re

from tests.llm.samples import by_id, generate_text, with_edge_case_texts
from weirhouse.llm.decontamination import build_index, find_contamination, search


def extract_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_matches(text, items, window_size, slop):
    """Return matched word positions and item ids by checking every window at every offset."""
    words = extract_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, terms in ((item_id, extract_words(item)) for item_id, item in items):
        for offset in range(max(len(terms) - window_size + 1, bool(terms))):
            phrase = terms[offset : offset + window_size]
            for start in range(-slop, len(words)) if set(phrase) <= set(words) else ():
                term_positions = enumerate(phrase, start)
                if all(
                    term in words[max(pos, 0) : pos + slop + 1]
                    for pos, term in term_positions
                ):
                    hit_positions |= set(range(start, start + len(phrase)))
                    matched_ids |= {str(item_id)} - {"None"}
    return hit_positions, sorted(matched_ids)


def test_contamination_matches_brute_force_scan(corpus, table):
    item_words = generate_text(1, 25).split()
    rng = random.Random(2)
    items = [
        (10, " ".join(item_words)),
        (10, " ".join(item_words)),
        (9, " ".join(item_words[3:16])),
        (2, "Échec, et MAT!"),
        (3, "solo"),
        (None, "nameless item"),
        (4, None),
        (5, "?!"),
        (6, "a " * 12),
        (7, " ".join(rng.choices("ab", k=14))),
    ]
    uppercase_item = "-".join(item_words).encode().upper().decode()
    texts = with_edge_case_texts(
        [
            f"{generate_text(3, 5)} {uppercase_item} {generate_text(4, 5)} {' '.join(item_words[:10])}",
            " ".join(item_words[:9]),
            " ".join([*item_words[:5], "inserted", *item_words[5:10]]),
            "Échec et mat; échec et mat",
            "solo solos SOLO nameless_item",
            "a " * 500,
            *(" ".join(rng.choices("aab", k=200)) for _ in range(5)),
        ]
    )
    result = by_id(
        find_contamination(corpus(texts), table(items, "item_id bigint, text string"))
    )
    assert result.keys() == texts.keys()
    for doc_id, text in texts.items():
        hit_positions, matched_ids = brute_force_matches(text, items, 10, 0)
        row = result[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(extract_words(text)),
            len(hit_positions),
            matched_ids,
        )
        assert {pos for span in row.spans for pos in range(*span)} == hit_positions
        assert row.contaminated == bool(hit_positions)
        assert row.near_item_ids == brute_force_matches(text, items, 10, 2)[1]
    assert result[0].item_ids == ["10", "9"]
    assert (result[2].contaminated, result[2].near_item_ids) == (False, ["10"])


def test_full_index_supports_phrase_and_proximity_search(table, no_broadcasts):
    texts = [
        "red fox runs",
        "the red old fox runs",
        "fox red runs",
        "red a b c fox runs",
    ]
    index = build_index(table(enumerate(texts), "doc_id bigint, text string"))
    phrases = table(
        [(1, ["red", "fox", "runs"])], "phrase_id bigint, terms array<string>"
    )
    assert sorted(search(index, phrases, slop=2).collect()) == [
        (1, 0, 0, 3, 0),
        (1, 1, 1, 5, 1),
        (1, 2, -1, 3, 2),
    ]
