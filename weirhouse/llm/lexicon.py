"""Fuzzy matching of words against a lexicon.

Each matcher state is a set of trie nodes with their edit counts, equivalent to intersecting the
Levenshtein automata of all terms with their trie. States and transitions are built lazily and
cached, so matching costs one lookup per character regardless of lexicon size. Based on Schulz and
Mihov, "Fast string correction with Levenshtein automata", 2002.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

STEM_WILDCARD = "*"
# Maps leetspeak digits to the letters they represent.
_LEET_SUBSTITUTIONS = dict(zip("013457", "oieast"))


class Match(NamedTuple):
    """A lexicon term and its edit distance from the input word."""

    edits: int
    term: str


def get_max_edit_distance(term: str) -> int:
    """Return 0 for stems and short terms, which are prone to false positives; otherwise 1 or 2."""
    if term.endswith(STEM_WILDCARD) or len(term) < 5:
        return 0
    return 1 if len(term) < 9 else 2


@dataclass(eq=False)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: str | None = None
    budget: int = 0


class _Position(NamedTuple):
    node: _TrieNode
    edits: int
    # The letter required next to complete a pending transposition.
    owed: str = ""


class FuzzyMatcher:
    """Finds the closest lexicon term to a word. Terms ending in `*` match by prefix.

    An edit is an insertion, deletion, substitution or transposition anywhere in the word.
    Leetspeak digit substitutions do not count as edits.
    """

    def __init__(self, terms: Iterable[str]):
        root = _TrieNode()
        for term in terms:
            node = root
            root.budget = max(root.budget, get_max_edit_distance(term))
            for letter in term:
                node = node.children.setdefault(letter, _TrieNode())
                node.budget = max(node.budget, get_max_edit_distance(term))
            node.term = term
        self._start = _epsilon_closure([_Position(root, 0)])
        self._step = lru_cache(1 << 16)(_next_state)

    def match(self, word: str) -> Match | None:
        """Return the match with the fewest edits, if any, breaking ties lexicographically."""
        state = self._start
        for letter in word:
            if not (state := self._step(state, letter)):
                return None
        candidates = (
            Match(edits, node.term)
            for node, edits, pending in state
            if node.term and not pending
        )
        return min(
            (m for m in candidates if m.edits <= get_max_edit_distance(m.term)),
            default=None,
        )


def _next_state(state: frozenset[_Position], letter: str) -> frozenset[_Position]:
    variants = {letter, _LEET_SUBSTITUTIONS.get(letter, letter)}
    return _epsilon_closure(
        [
            target
            for position in state
            for target in _iter_transitions(position, variants)
        ]
    )


def _epsilon_closure(stack: list[_Position]) -> frozenset[_Position]:
    """Return all positions within the edit budget that are reachable without consuming input."""
    visited = set()
    while stack:
        node, edits, pending = position = stack.pop()
        if edits <= node.budget and position not in visited:
            visited.add(position)
            # Deleting a letter of the term costs one edit; following a stem wildcard costs none.
            if not pending and edits < node.budget:
                stack += [
                    _Position(child, edits + 1) for child in node.children.values()
                ]
            if not pending and STEM_WILDCARD in node.children:
                stack.append(_Position(node.children[STEM_WILDCARD], edits))
    return frozenset(visited)


def _iter_transitions(position: _Position, variants: set[str]) -> Iterator[_Position]:
    node, edits, pending = position
    if pending:
        if pending in variants:
            yield _Position(node, edits)
        return
    if node.term and node.term.endswith(STEM_WILDCARD):
        yield position
    for letter in variants & node.children.keys():
        yield _Position(node.children[letter], edits)
    if edits < node.budget:
        yield _Position(node, edits + 1)
        for letter, child in node.children.items():
            yield _Position(child, edits + 1)
            for transposed in variants & child.children.keys():
                yield _Position(child.children[transposed], edits + 1, letter)
