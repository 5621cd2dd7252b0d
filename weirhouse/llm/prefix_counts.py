"""Exact token counts for every prefix of a word, using dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair is. The encoding of a
prefix therefore ends in the unique token compatible with the last token of the preceding prefix,
and is one token longer than that prefix's encoding. Based on Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from functools import lru_cache
from itertools import accumulate
from operator import sub
from unicodedata import category

from tokenizers import Tokenizer, normalizers

from weirhouse.llm.tokenization import PLAIN_CHUNK_PATTERN, to_byte_level

_WORD_END = "</w>"
# (negated length, token) pairs, longest first.
Candidates = list[tuple[int, int]]


class PrefixTable:
    """Computes token counts for the prefixes of a byte-level encoded word.

    Rows for the prefix shared with the previous word are reused, so sorted input only needs its
    suffixes computed. Tokens are identified by merge rank; single bytes have negative ranks.
    """

    def __init__(self, model: dict):
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        byte_tokens = (
            token for token in model["vocab"] if len(token.removesuffix(_WORD_END)) == 1
        )
        ranks = {token: ~i for i, token in enumerate(byte_tokens)}
        ranks |= {left + right: rank for rank, (left, right) in enumerate(merges)}
        self._halves = [(ranks[left], ranks[right]) for left, right in merges]
        self._merged = {pair: rank for rank, pair in enumerate(self._halves)}
        # Map each token prefix to its word-internal and word-final token ranks, if any.
        token_texts = {token.removesuffix(_WORD_END) for token in ranks}
        prefixes = {
            token[: end + 1] for token in token_texts for end in range(len(token))
        }
        self._tokens = {
            text: (ranks.get(text), ranks.get(text + _WORD_END)) for text in prefixes
        }
        self._may_follow = lru_cache(1 << 18)(self._stay_apart)
        self._endings = lru_cache(1 << 16)(self._find_endings)
        self._word = ""
        # Indexed by prefix length. `_rows` holds the word-internal last token and count, and the
        # longest suffix that is a token prefix. `_counts` holds the count as a complete word.
        self._rows: list[tuple[int | None, int, str]] = [(None, 0, "")]
        self._counts = [0]

    def counts(self, word: str) -> list[int]:
        """Return the token count of each prefix as a complete word, indexed by prefix length.

        The returned list is reused and is only valid until the next call.
        """
        # Fast path: a long, growing word changes only at its end, so compare the rest in one step.
        common_len = len(head) if word.startswith(head := self._word[:-16]) else 0
        for old, new in zip(self._word[common_len:], word[common_len:]):
            if old != new:
                break
            common_len += 1
        rows, counts, self._word = self._rows, self._counts, word
        del rows[common_len + 1 :], counts[common_len + 1 :]
        for symbol in word[common_len:]:
            suffix, inner_candidates, final_candidates = self._endings(
                rows[-1][2] + symbol
            )
            counts.append(self._choose(final_candidates)[1])
            rows.append((*self._choose(inner_candidates), suffix))
        return counts

    def _find_endings(self, text: str) -> tuple[str, Candidates, Candidates]:
        """Return the longest suffix that is a token prefix, and the inner and final candidates."""
        suffixes = [
            text[start:] for start in range(len(text)) if text[start:] in self._tokens
        ]
        inner_candidates, final_candidates = (
            [
                (-len(suffix), token)
                for suffix, token in zip(suffixes, tokens)
                if token is not None
            ]
            for tokens in zip(*map(self._tokens.get, suffixes))
        )
        return suffixes[0], inner_candidates, final_candidates

    def _choose(self, candidates: Candidates) -> tuple[int, int]:
        """Return the token compatible with the preceding prefix, and the resulting token count."""
        for offset, token in candidates:
            prev_token, count, _ = self._rows[offset]
            # The single-byte token comes last, so it must be correct if no other candidate matched.
            if (
                offset == -1
                or prev_token is None
                or self._may_follow(prev_token, token)
            ):
                return token, count + 1
        raise ValueError("The vocabulary cannot spell this text.")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no cross-boundary merge takes priority, undoing merges in reverse order."""
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left < 0 and right < 0:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # Rank ties go to the leftmost merge, which is the cross-boundary one.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


class PrefixCounter:
    """Computes token counts for all character prefixes of a chunk of raw text."""

    def __init__(self, tokenizer_definition: str):
        config = json.loads(tokenizer_definition)
        self._table = PrefixTable(config["model"])
        tokenizer = Tokenizer.from_str(tokenizer_definition)
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._special = re.compile("|".join(special_patterns) or "(?!)")

    def steps(self, chunk: str) -> bytes:
        """Return the token count delta for each character, packed as 16-bit integers."""
        counts = self.counts(chunk)
        return array("h", map(sub, counts, [0, *counts])).tobytes()

    def counts(self, chunk: str) -> list[int]:
        """Return the token count of the prefix ending at each character."""
        if plain_match := PLAIN_CHUNK_PATTERN.fullmatch(chunk):
            word = plain_match[2].lower()
            return [0] * len(plain_match[1]) + self._word_counts(
                word, to_byte_level(word)
            )
        counts = [0]
        # A special token is tokenized as ordinary text until complete, then counts as one token.
        for special_match in self._special.finditer(chunk):
            partial_counts = self._ordinary_counts(
                chunk[len(counts) - 1 : special_match.end() - 1]
            )
            counts += [counts[-1] + count for count in partial_counts]
            counts.append(counts[special_match.start()] + 1)
        tail_counts = self._ordinary_counts(chunk[len(counts) - 1 :])
        return counts[1:] + [counts[-1] + count for count in tail_counts]

    def _ordinary_counts(self, text: str) -> list[int]:
        lowered = normalizers.Lowercase().normalize_str(text)
        if len(lowered) != len(text) or normalizers.NFC().normalize_str(text) != text:
            return self._unstable_counts(text)
        counts = [0]
        for byte_level_word, (start, stop) in self._split(lowered):
            word, base_count = lowered[start:stop], counts[-1]
            if word[0] == "'" and len(word) == 3:
                # A prefix of a contraction such as 'll is pre-tokenized as two words.
                word_counts = self._unstable_counts(word)
            else:
                word_counts = self._word_counts(word, byte_level_word)
            counts += [base_count] * (start + 1 - len(counts)) + [
                base_count + count for count in word_counts
            ]
        return counts[1:] + counts[-1:] * (len(text) + 1 - len(counts))

    def _word_counts(self, word: str, byte_level_word: str) -> list[int]:
        counts = self._table.counts(byte_level_word)
        if len(word) == len(byte_level_word):
            return counts[1:]
        return [counts[end] for end in accumulate(map(len, map(str.encode, word)))]

    def _unstable_counts(self, text: str) -> list[int]:
        """Count prefix tokens when a character can alter earlier ones, e.g. a combining accent.

        Only the text from `start` is re-split for each prefix. `base_count` is the token count of
        the preceding words, and `word_prefix` is the part of the first word that precedes `start`.
        """
        counts, base_count, start, word_prefix, prev_tail = [], 0, 0, "", ""
        for end, character in enumerate(text):
            tail, char_words = self._words(text[start : end + 1]), self._words(
                character
            )
            words = [word_prefix + word for word in tail[:1]] + tail[1:]
            tokens_per_word = [self._table.counts(word)[-1] for word in words]
            counts.append(base_count + sum(tokens_per_word))
            is_appended = (
                len(char_words) == 1 and "".join(tail) == prev_tail + char_words[0]
            )
            # Combining marks may still be reordered, and an apostrophe may start a contraction.
            may_change = (
                category(character)[0] == "M" or "'" in text[max(0, end - 2) : end + 1]
            )
            if is_appended and not may_change:
                base_count, start, tail = (
                    counts[-1] - tokens_per_word[-1],
                    end,
                    char_words,
                )
                word_prefix = words[-1].removesuffix(char_words[0])
            prev_tail = "".join(tail)
        return counts

    def _words(self, text: str) -> list[str]:
        return [
            byte_level_word for byte_level_word, _ in self._split(self._normalize(text))
        ]
