"""Linear-time byte-pair encoding of a single word, without replaying the merges.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, that
is, the pair's text encodes to the same two tokens (Berglund and van der Merwe, 2023). A word can
thus be encoded left to right: try the longest token first, and backtrack if none is compatible.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

import ahocorasick

_NONE = -1
# Limits the lazily populated pair compatibility cache to about 40 MB.
_MAX_CACHED_PAIRS = 500_000


class BacktrackingEncoder:
    """Backtracking BPE encoder, equivalent to applying ``merges`` (given in training order)."""

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Iterable[Sequence[str]]
    ) -> None:
        self._n_ids = max(vocabulary.values()) + 1
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._made_at = [_NONE] * self._n_ids
        self._parts: dict[int, tuple[int, int]] = {}
        self._known_pairs: dict[int, bool] = {}
        tokens = self._reachable_tokens(vocabulary, merges)

        self._length, self._shorter = [0] * self._n_ids, [_NONE] * self._n_ids
        self._matcher = ahocorasick.Automaton()
        for text, token in tokens.items():
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (tokens[p] for p in prefixes if p in tokens), _NONE
            )
            self._length[token] = len(text)
            self._matcher.add_word(text, (token, len(text) - 1))
        self._matcher.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token IDs of a non-empty word whose symbols are all in the vocabulary."""
        word_length = len(word)
        longest_match = [_NONE] * word_length
        for last_index, (token, offset) in self._matcher.iter(word):
            longest_match[last_index - offset] = token

        token_length = self._length
        prefix_token = self._shorter
        is_compatible = self._is_compatible
        # Each prefix has a unique encoding, so a failed position never needs to be revisited.
        failed_positions = set()
        tokens, position, token = [], 0, longest_match[0]
        while True:
            end = position + token_length[token]
            if end not in failed_positions and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if end == word_length:
                    return tokens
                position, token = end, longest_match[end]
            elif prefix_token[token] != _NONE:
                token = prefix_token[token]
            else:
                failed_positions.add(position)
                token = tokens.pop()
                position -= token_length[token]

    def _reachable_tokens(
        self, vocabulary: Mapping[str, int], merges: Iterable[Sequence[str]]
    ) -> dict[str, int]:
        """Index the applicable merges and return the base symbols and reachable merged tokens."""
        tokens = {text: token for text, token in vocabulary.items() if len(text) == 1}
        missing_parts = set()
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            if left not in tokens or right not in tokens:
                missing_parts.update(
                    part for part in (left, right) if part not in tokens
                )
            elif self._stay_apart(*pair):
                if left + right in missing_parts:
                    raise ValueError(
                        f"{left + right!r} is merged further before it is made"
                    )
                token = tokens[left + right] = vocabulary[left + right]
                self._rank_of_pair[pair] = self._made_at[token] = rank
                self._parts[token] = pair
        return tokens

    def _is_compatible(self, left: int, right: int) -> bool:
        cache_key = left * self._n_ids + right
        is_compatible = self._known_pairs.get(cache_key)
        if is_compatible is None:
            if len(self._known_pairs) == _MAX_CACHED_PAIRS:
                self._known_pairs.clear()
            is_compatible = self._known_pairs[cache_key] = self._stay_apart(left, right)
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no earlier merge crosses the token boundary, undoing merges latest first."""
        merge_rank, rank_limit = self._made_at, math.inf
        while self._rank_of_pair.get((left, right), math.inf) >= rank_limit:
            if merge_rank[left] > merge_rank[right]:
                rank_limit = merge_rank[left]
                left = self._parts[left][1]
            elif merge_rank[right] != _NONE:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                rank_limit = merge_rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False
