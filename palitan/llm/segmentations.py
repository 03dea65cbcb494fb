"""Forward-backward algorithm over all subword segmentations of each word (Kudo, 2018)."""

from collections.abc import Iterable
from functools import cached_property

import numpy as np

from palitan.llm.batches import lengths_to_offsets

_NO_NODE, _ROOT = 0, 1


class PieceTrie:
    """A byte trie of subword pieces. All single bytes are added, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        node_ids = {b"": _ROOT}
        edges = []
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in node_ids:
                    node_ids[piece[:end]] = len(node_ids) + _ROOT
                    edges.append(
                        (
                            node_ids[piece[: end - 1]],
                            piece[end - 1],
                            node_ids[piece[:end]],
                        )
                    )
        self._edges = np.array(edges, np.int32)
        self.piece_at = np.full(len(node_ids) + _ROOT, -1, np.int32)
        self.piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @cached_property
    def child(self) -> np.ndarray:
        """Transition table indexed by ``256 * node + byte``. Built per task because it is large."""
        parents, labels, children = self._edges.T
        table = np.full(
            256 * len(self.piece_at), _NO_NODE, np.min_scalar_type(len(self.piece_at))
        )
        table[256 * parents + labels] = children
        return table


class Lattice:
    """A segmentation lattice for a batch of non-empty words, vectorized across the words.

    Words are sorted by descending length, so those long enough to reach a position come first.
    Each slot represents a (word, position) pair, and the slots for a position are contiguous.
    """

    def __init__(self, trie: PieceTrie, data: np.ndarray, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        length_order = np.argsort(-lengths, kind="stable")
        words_per_position = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        self._first_slot = lengths_to_offsets(words_per_position)
        self._last_slot = self._first_slot[lengths] + np.argsort(length_order)
        # Arcs grouped by end position, as arrays of word indices, start slots and piece ids.
        self._arcs = []

        starts = offsets[length_order]
        word = origin = node = np.empty(0, np.int64)
        for position, n_words in enumerate(words_per_position[1:]):
            active = np.flatnonzero((node != _NO_NODE) & (word < n_words))
            word_indices = np.arange(n_words)
            word = np.concatenate([word[active], word_indices])
            origin = np.concatenate(
                [origin[active], self._first_slot[position] + word_indices]
            )
            node = np.concatenate([node[active], np.full(n_words, _ROOT)])
            node = trie.child[
                256 * node + data[starts[:n_words] + position][word]
            ].astype(np.int64)
            piece = trie.piece_at[node]
            matched = np.flatnonzero(piece >= 0)
            self._arcs.append(
                (word[matched], origin[matched], piece[matched].astype(np.int64))
            )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalized over all its segmentations."""
        return self._forward(log_probs)[self._last_slot]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by posterior probability."""
        forward = self._forward(log_probs)
        slot_counts = np.zeros(len(forward))
        piece_counts = np.zeros(len(log_probs))
        slot_counts[self._last_slot] = word_counts
        for position in range(len(self._arcs), 0, -1):
            word, origin, piece = self._arcs[position - 1]
            end = self._first_slot[position] + word
            arc_counts = slot_counts[end] * np.exp(
                forward[origin] + log_probs[piece] - forward[end]
            )
            slot_counts[origin] += arc_counts
            np.add.at(piece_counts, piece, arc_counts)
        return piece_counts

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute each slot's prefix log probability, rescaling sums by the previous position."""
        forward = np.zeros(self._first_slot[-1])
        for position, (word, origin, piece) in enumerate(self._arcs):
            prev_start, start, end = self._first_slot[position : position + 3]
            prev_forward = forward[prev_start:][: end - start]
            ratios = np.exp(forward[origin] + log_probs[piece] - prev_forward[word])
            forward[start:end] = prev_forward + np.log(np.bincount(word, ratios))
        return forward
