"""Byte-pair encoding by backtracking instead of applying merges in order.

A token sequence is the byte-pair encoding of its bytes if and only if every pair of adjacent tokens
is compatible, meaning that encoding their concatenation yields the same two tokens (Berglund and
van der Merwe, 2023). The encoder greedily takes the longest token compatible with the previous one
and backtracks from dead ends. Each position is abandoned at most once, so it runs in linear time.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache

import ahocorasick

NO_TOKEN = -1

# Sentinel (rank, left, right) for a token that is not produced by any merge.
BASE_TOKEN_MERGE = (-1, NO_TOKEN, NO_TOKEN)

# Maximum number of token pairs in the lazily populated compatibility cache.
PAIR_CACHE_SIZE = 1 << 18


class BacktrackingEncoder:
    """BPE encoder for single words. The vocabulary must have a token for every input character."""

    def __init__(
        self, ids: Mapping[str, int], merges: Sequence[tuple[str, str]]
    ) -> None:
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._origins = {
            ids[left + right]: (rank, ids[left], ids[right])
            for rank, (left, right) in enumerate(merges)
        }
        if len(self._origins) < len(merges):
            raise ValueError("several merges make the same token")
        self._is_compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

        reachable = self._reachable(
            {token for text, token in ids.items() if len(text) == 1}
        )
        vocabulary = {text: token for text, token in ids.items() if token in reachable}
        self._lengths = {token: len(text) for text, token in vocabulary.items()}
        self._shorter = {
            token: _longest_prefix(text, vocabulary)
            for text, token in vocabulary.items()
        }
        self._automaton = ahocorasick.Automaton()
        for text, token in vocabulary.items():
            self._automaton.add_word(text, (len(text) - 1, token))
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        # Matches are ordered by end index, so the last match for a start position is the longest.
        longest_match = [NO_TOKEN] * (len(word) + 1)
        for end_idx, (offset, token) in self._automaton.iter(word):
            longest_match[end_idx - offset] = token

        lengths = self._lengths
        longest_prefix = self._shorter
        is_compatible = self._is_compatible
        tokens: list[int] = []
        dead_ends = set()
        position, token = 0, longest_match[0]
        while position < len(word):
            if token == NO_TOKEN:
                dead_ends.add(position)
                position -= lengths[tokens[-1]]
                token = longest_prefix[tokens.pop()]
            elif (end := position + lengths[token]) in dead_ends or (
                tokens and not is_compatible(tokens[-1], token)
            ):
                token = longest_prefix[token]
            else:
                tokens.append(token)
                position, token = end, longest_match[end]
        return tokens

    def _stay_apart(self, left: int, right: int, rank_limit: int | None = None) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Undoes their merges in reverse order, checking at each step that the two subtokens at the
        boundary would not have been merged first. Rank ties go to the leftmost merge.
        """
        no_merge_rank = len(self._ranks)
        rank_limit = no_merge_rank if rank_limit is None else rank_limit
        while self._ranks.get((left, right), no_merge_rank) >= rank_limit:
            left_rank, _, left_suffix = self._origins.get(left, BASE_TOKEN_MERGE)
            right_rank, right_prefix, _ = self._origins.get(right, BASE_TOKEN_MERGE)
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_prefix != NO_TOKEN:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def _reachable(self, base_tokens: set[int]) -> set[int]:
        """Return the tokens whose text encodes to the token itself. BPE never emits any others."""
        reachable = set(base_tokens)
        for token, (rank, left, right) in self._origins.items():
            if any(
                self._origins.get(part, BASE_TOKEN_MERGE)[0] > rank
                for part in (left, right)
            ):
                raise ValueError("a merge uses a token that only a later merge makes")
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, rank)
            ):
                reachable.add(token)
        return reachable


def _longest_prefix(text: str, ids: Mapping[str, int]) -> int:
    prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
    return next((ids[prefix] for prefix in prefixes if prefix in ids), NO_TOKEN)
