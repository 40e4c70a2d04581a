"""Vectorized forward-backward algorithm over all subword segmentations of a batch of words."""

from collections import defaultdict
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from skyledger.llm.batches import to_byte_buffer, lengths_to_offsets, expand_ranges
from skyledger.llm.words import WHITESPACE

# Every word is prefixed with this byte. The empty piece marks the end of a document.
WORD_START = b" "
END = b""


class SubwordModel(NamedTuple):
    """Sorted subword pieces (``END`` first) and the natural logs of their probabilities, which sum to 1."""

    pieces: list[bytes]
    log_probabilities: np.ndarray


def load_vocabulary(path: str) -> SubwordModel:
    """Load a SentencePiece model file as a distribution over the pieces that can occur in lowercased words.

    Unigram scores are log probabilities. BPE scores are negated ranks, which are converted to probabilities using
    Zipf's law. Every byte is added as a fallback, at least as likely as the rarest piece, so any word can be segmented.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    scores_are_ranks = np.array_equal(scores, scores.round())
    weights = (
        1 / (1 + np.minimum(-scores, len(ids))) if scores_are_ranks else np.exp(scores)
    )
    masses = defaultdict(
        float,
        {
            piece: weights.min()
            for piece in (END, *(bytes([code]) for code in range(256)))
        },
    )
    for piece_id, weight in zip(ids, weights):
        piece = (
            model.id_to_piece(piece_id)
            .encode()
            .replace("\N{LOWER ONE EIGHTH BLOCK}".encode(), WORD_START)
        )
        if piece == piece.lower() and set(WHITESPACE).isdisjoint(
            piece.removeprefix(WORD_START)
        ):
            masses[piece] += weight
    pieces = sorted(masses)
    return SubwordModel(
        pieces,
        np.log([masses[piece] for piece in pieces]) - np.log(sum(masses.values())),
    )


class Trie:
    """A bitmap trie of pieces, with one bit per transition ``node * 256 + byte``. The n-th set bit leads to node n.

    Cumulative popcounts are precomputed for every 64 bits, so a transition takes constant time at any vocabulary size.
    """

    def __init__(self, pieces: list[bytes]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)},
            key=lambda p: (len(p), p),
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        transitions = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]],
            np.uint64,
        )
        self._bits = np.zeros(len(nodes) * 256 // 64, np.uint64)
        np.bitwise_or.at(self._bits, transitions // 64, 1 << transitions % 64)
        self._bits_before = lengths_to_offsets(np.bitwise_count(self._bits))
        self._pieces = np.full(len(nodes), -1, np.int32)
        self._pieces[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def arcs(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start, end and piece id of every match that begins at one of ``starts`` and ends by its limit."""
        matches = []
        nodes = np.zeros(len(starts), np.int64)
        for length in count(1):
            next_bytes = data[starts + (length - 1)]
            bitmap_indices = nodes * 4 + (next_bytes >> 6)
            shifted_bits = self._bits[bitmap_indices] << (~next_bytes & 63)
            active = np.flatnonzero(
                (shifted_bits >= 2**63) & (starts + length <= limits)
            )
            starts, limits = starts[active], limits[active]
            nodes = self._bits_before[bitmap_indices[active]] + np.bitwise_count(
                shifted_bits[active]
            )
            piece_ids = self._pieces[nodes]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (starts[terminal], starts[terminal] + length, piece_ids[terminal])
            )
            if not len(starts):
                return [np.concatenate(column) for column in zip(*matches)]


class Lattice:
    """The segmentation lattice for a batch of words.

    A word of n bytes has n + 2 nodes: one on each side of ``WORD_START`` and one after each of its own bytes.
    """

    def __init__(self, words: pa.Array, trie: Trie):
        word_bytes, offsets = to_byte_buffer(words)
        bounds = offsets + 2 * np.arange(len(offsets))
        self._firsts = bounds[:-1]
        self._lasts = bounds[1:] - 1
        self._words, nodes = expand_ranges(self._firsts, np.diff(bounds))
        data = np.full(len(nodes), ord(WORD_START), np.uint8)
        data[expand_ranges(self._firsts + 1, np.diff(offsets))[1]] = word_bytes
        self._starts, self._ends, self._pieces = trie.arcs(
            data, nodes, self._lasts[self._words]
        )

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log probability, which is the forward score at its last node."""
        return self._sweep(self._firsts, self._starts, self._ends, log_probabilities)[
            self._lasts
        ]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting every segmentation by its posterior probability."""
        forward = self._sweep(self._firsts, self._starts, self._ends, log_probabilities)
        backward = self._sweep(self._lasts, self._ends, self._starts, log_probabilities)
        word_indices = self._words[self._starts]
        arc_log_probs = (
            forward[self._starts]
            + log_probabilities[self._pieces]
            + backward[self._ends]
        )
        posteriors = np.exp(arc_log_probs - forward[self._lasts][word_indices])
        return np.bincount(
            self._pieces, posteriors * word_counts[word_indices], len(log_probabilities)
        )

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return, for each node, the log of the total weight of all paths from its word's origin.

        All words are processed in lockstep. Arcs starting at the same distance from their origins never share a target.
        """
        distances = np.abs(sources - origins[self._words[sources]])
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max(initial=0))),
            kind="stable",
        )
        sources = sources[order]
        targets = targets[order]
        weights = weights[self._pieces[order]]
        log_sums = np.full(len(self._words), -np.inf)
        log_sums[origins] = 0
        for start, end in pairwise([0, *np.cumsum(np.bincount(distances)).tolist()]):
            frontier = targets[start:end]
            log_sums[frontier] = np.logaddexp(
                log_sums[frontier], log_sums[sources[start:end]] + weights[start:end]
            )
        return log_sums
