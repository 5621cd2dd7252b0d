"""Test fuzzy lexicon matching and context-aware toxicity scoring. All abusive text is synthetic."""

import math
import random
from functools import cache
from itertools import product

import pytest

from tests.llm.samples import by_id, generate_text, with_edge_case_texts
from weirhouse.llm.lexicon import FuzzyMatcher, get_max_edit_distance
from weirhouse.llm.toxicity import SEED_TERMS, Lexicon, learn_lexicon, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


@cache
def distance(one, other):
    if not one or not other:
        return len(one + other)
    is_transposition = len(one) > 1 and one[:2] == other[1::-1]
    return min(
        distance(one[1:], other) + 1,
        distance(one, other[1:]) + 1,
        distance(one[1:], other[1:]) + (one[0] != other[0]),
        distance(one[2:], other[2:]) + 1 if is_transposition else math.inf,
    )


@pytest.mark.parametrize("seed", range(3))
def test_matcher_finds_nearest_term_by_edit_distance(seed):
    words = [
        "".join(letters)
        for size in range(1, 11)
        for letters in product("ab", repeat=size)
    ]
    terms = random.Random(seed).sample(words[:200], 8) + random.Random(seed).sample(
        words, 8
    )
    matcher = FuzzyMatcher(terms)
    for word in words:
        distances = [(distance(word, term), term) for term in terms]
        candidates = [
            (edits, term)
            for edits, term in distances
            if edits <= get_max_edit_distance(term)
        ]
        assert matcher.match(word) == min(candidates, default=None)


def test_matcher_supports_wildcard_stems_and_leetspeak():
    match = FuzzyMatcher(["grub*", "idiot"]).match
    assert match("grub") == match("grubbiest") == (0, "grub*")
    assert match("1d10t") == (0, "idiot")
    assert match("gru") is match("grab") is match("agrub") is None


def test_matcher_allows_edits_to_first_character():
    # Synthetic misspellings.
    match = FuzzyMatcher(SEED_TERMS).match
    assert (
        match("diiot")
        == match("adiot")
        == match("diot")
        == match("xidiot")
        == (1, "idiot")
    )
    assert match("tsupid") == (1, "stupid")
    assert match("adiom") is None


def test_scoring_uses_context_to_distinguish_abuse_from_quotation(corpus):
    abusive = [
        "What an IDIOT.",
        "you are a morron",
        "stuipd worthles fool",
        "such a l0s3r",
        'He wrote "hello" and left. Anyway, go away, moron',
        f"{generate_text(1, 20_000)} scumbag",
    ]
    harmless = [
        'The minister said "you are an idiot" and later apologised.',
        "> you pathetic loser\nPlease stay polite.",
        "The word moron comes from Greek.",
        "You are not stupid.",
        "Elle a écrit «idiot» au tableau.",
        "It is an idiom.",
    ]
    texts = with_edge_case_texts(abusive + harmless)
    result = by_id(
        score_toxicity(corpus(texts), Lexicon(dict.fromkeys(SEED_TERMS, 2.5)))
    )
    assert result.keys() == texts.keys()
    assert [
        texts[doc_id] for doc_id in sorted(result) if result[doc_id].toxic
    ] == abusive
    assert result[1].hits[0][:5] == (3, "morron", 1, "moron", False)
    assert result[-1][1:] == (0.0, False, [])


def test_ambiguous_term_requires_another_match_in_same_passage(corpus):
    texts = {
        1: "pig",
        2: f"pig {generate_text(1, 100)} rat",
        3: f"pig {generate_text(1, 200)} rat",
        4: 'pig "rat"',
    }
    result = by_id(score_toxicity(corpus(texts), Lexicon({"pig": 0.0, "rat": 0.0})))
    assert [result[doc_id].toxic for doc_id in texts] == [False, True, False, False]


def test_learned_lexicon_includes_stems_and_excludes_neutral_words(corpus, table):
    suffixes = ["le", "ing", "ish", "ers"]
    toxic = [
        f"{generate_text(n, 9)} zorb{suffixes[n % 4]} zorb{suffixes[n % 3]}"
        for n in range(160)
    ]
    toxic += [f"bystander zorble {n}" for n in range(5)]
    clean = [
        f"{generate_text(n % 160, 9 + n // 160)} your lower shelf" for n in range(400)
    ]
    texts = with_edge_case_texts(toxic + clean)
    labels = [(doc_id, int(0 <= doc_id < len(toxic))) for doc_id in texts]
    lexicon = learn_lexicon(
        corpus(texts), table([*labels, (0, 0), (1, None), (None, 1)], LABELS_SCHEMA)
    )
    assert lexicon.terms.keys() - set(SEED_TERMS) == {
        "zorb*",
        *(f"zorb{s}" for s in suffixes),
    }
    unseen_texts = {
        1: "a zorbette",
        2: "you zrobing thing",
        3: "a bystander",
        4: "you lower it",
    }
    scores = by_id(score_toxicity(corpus(unseen_texts), lexicon))
    assert [scores[doc_id].toxic for doc_id in unseen_texts] == [
        True,
        True,
        False,
        False,
    ]
