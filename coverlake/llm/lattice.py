"""Word segmentation lattices over an existing subword vocabulary.

Based on Kudo, "Subword regularization" (ACL 2018). Pieces are independent, and a word's probability
is the sum over all its segmentations, computed with the forward algorithm in log space.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

# Start-of-word and end-of-text markers. These bytes never occur inside a word.
WORD_START, TEXT_END = b" ", b"\n"
_NO_PIECE = -1

# Longer sections (e.g. a megabyte of one repeated letter) would need too many sequential steps.
LONGEST_SECTION = 1024


class Vocabulary(NamedTuple):
    """Subword pieces stored as a byte trie, with their natural log probabilities.

    ``steps`` holds the sorted transitions, encoded as ``256 * node + byte``. Transition ``i`` leads
    to node ``i + 1``, and ``pieces[i]`` is the ID of the piece ending at that node, if any.
    """

    steps: np.ndarray
    pieces: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def of(cls, scores: dict[bytes, float]) -> "Vocabulary":
        """Normalise log ``scores`` into a vocabulary, adding missing bytes at the minimum score."""
        min_score = min(scores.values())
        scores = {bytes([byte]): min_score for byte in range(256)} | scores
        prefixes = {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        by_depth = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(by_depth)}
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(scores)}
        log_weights = np.array(list(scores.values()))
        return cls(
            np.array(
                [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in by_depth[1:]]
            ),
            np.array(
                [piece_ids.get(prefix, _NO_PIECE) for prefix in by_depth[1:]], np.int32
            ),
            log_weights - np.logaddexp.reduce(log_weights),
        )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load the vocabulary from a SentencePiece model file.

        Unigram scores are already log probabilities. BPE scores are negated integer ranks, which
        are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        scores = {
            model.id_to_piece(i)
            .encode()
            .replace("▁".encode(), WORD_START): model.get_score(i)
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            scores = {
                piece: -np.log(rank) for rank, piece in enumerate(ranked, start=1)
            }
        return cls.of(scores)

    def reweighted(self, counts: np.ndarray) -> "Vocabulary":
        """Return a copy with piece probabilities re-estimated from ``counts``.

        The current probabilities act as a prior with a total weight of one pseudocount per piece.
        """
        smoothed = counts + len(counts) * np.exp(self.log_probabilities)
        return self._replace(log_probabilities=np.log(smoothed / smoothed.sum()))


class Lattice:
    """The segmentation lattice of the non-empty byte strings ``data[offsets[i]:offsets[i + 1]]``.

    The lattice splits into independent sections at positions that no piece spans. The forward pass
    is vectorised across sections and advances one byte at a time. Very long sections are split into
    chunks, which makes their ``expected_counts`` approximate; their probabilities remain exact.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        self._offsets = offsets
        self._weights = np.append(vocabulary.log_probabilities, -np.inf)
        matches = list(_find_piece_matches(vocabulary, data, offsets))
        # Piece IDs, indexed by [exclusive end position, length - 1].
        self._pieces = np.full((len(data) + 1, len(matches)), _NO_PIECE, np.int32)
        max_ends = np.zeros(len(data), np.int64)
        for length, (starts, piece_ids) in enumerate(matches, start=1):
            self._pieces[starts + length, length - 1] = piece_ids
            max_ends[starts] = starts + length
        stops = (
            np.flatnonzero(
                np.maximum.accumulate(max_ends) == np.arange(1, len(data) + 1)
            )
            + 1
        )
        sections = np.column_stack([np.append(0, stops[:-1]), stops])
        self._long_sections = sections[np.diff(stops, prepend=0) > LONGEST_SECTION]
        split_points = (
            np.arange(*bounds, LONGEST_SECTION)[1:] for bounds in self._long_sections
        )
        stops = np.sort(np.concatenate([stops, *split_points]))
        sizes = np.diff(stops, prepend=0)
        longest_first = np.argsort(-sizes)
        self._starts = (stops - sizes)[longest_first]
        self._stops = stops
        self._reaching = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]

        self._forward = np.zeros(len(data) + 1)
        for depth in range(1, len(self._reaching) + 1):
            ends, _, path_scores = self._arrivals(depth)
            max_score = path_scores.max(axis=0)
            self._forward[ends] = max_score + np.log(
                np.exp(path_scores - max_score).sum(axis=0)
            )

    def log_marginals(self) -> np.ndarray:
        """Return the natural log of each byte string's marginal probability."""
        section_scores = self._forward[self._stops]
        for bounds in self._long_sections:
            start, stop = np.searchsorted(self._stops, bounds, side="right")
            section_scores[start:stop] = 0
            section_scores[start] = self._across(*bounds)
        first_sections = np.searchsorted(self._stops, self._offsets[:-1], side="right")
        return np.add.reduceat(section_scores, first_sections)

    def expected_counts(self, frequencies: np.ndarray) -> np.ndarray:
        """Return each piece's expected count, weighting the byte strings by ``frequencies``."""
        node_counts = np.zeros(len(self._forward))
        node_counts[self._stops] = frequencies[
            np.searchsorted(self._offsets, self._stops) - 1
        ]
        piece_counts = np.zeros(len(self._weights))
        for depth in range(len(self._reaching), 0, -1):
            ends, piece_ids, path_scores = self._arrivals(depth)
            edge_counts = np.exp(path_scores - self._forward[ends]) * node_counts[ends]
            np.add.at(piece_counts, piece_ids.ravel(), edge_counts.ravel())
            inner_counts = edge_counts[: depth - 1]
            node_counts[
                ends - np.arange(1, len(inner_counts) + 1)[:, None]
            ] += inner_counts
        return piece_counts[:-1]

    def _arrivals(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return end positions, incoming piece IDs and path scores at section offset ``depth``.

        A path score is the log probability of all segmentations of the section prefix that end with
        the given piece.
        """
        ends = self._starts[: self._reaching[depth - 1]] + depth
        piece_ids = np.ascontiguousarray(self._pieces[ends, :depth].T)
        path_scores = self._weights[piece_ids]
        inner_scores = path_scores[: depth - 1]
        inner_scores += self._forward[
            ends - np.arange(1, len(inner_scores) + 1)[:, None]
        ]
        return ends, piece_ids, path_scores

    def _across(self, start: int, stop: int) -> float:
        """Compute the log probability of one long section, vectorised across chunks.

        The forward recurrence is linear, so each chunk is a transfer matrix that maps the forward
        values just before the chunk to those at its end.
        """
        width = (
            np.flatnonzero(self._pieces[start + 1 : stop + 1].max(axis=0) != _NO_PIECE)[
                -1
            ]
            + 1
        )
        chunk_size = math.isqrt(stop - start)
        log_identity = np.where(np.eye(width), 0.0, -np.inf)
        transfer_matrices = np.tile(
            log_identity, (len(range(start, stop, chunk_size)), 1, 1)
        )
        for depth in range(1, chunk_size + 1):
            log_weights = self._weights[
                self._pieces[start + depth : stop + 1 : chunk_size, :width]
            ]
            active = transfer_matrices[: len(log_weights)]
            next_row = np.logaddexp.reduce(
                active + log_weights[:, :, None], axis=1, keepdims=True
            )
            active[:] = np.concatenate([next_row, active[:, :-1]], axis=1)
        forward = log_identity[0]
        for matrix in transfer_matrices:
            forward = np.logaddexp.reduce(matrix + forward, axis=1)
        return forward[0]


def _find_piece_matches(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions and IDs of matching pieces for each length 1, 2, ..."""
    is_end = np.zeros(len(data) + 1, bool)
    is_end[offsets] = True
    # Every byte is a piece, so the first 256 transitions all start at the root.
    starts = np.arange(len(data))
    transitions = data.astype(np.int64)
    length = 1
    while starts.size:
        piece_ids = vocabulary.pieces[transitions]
        matched = np.flatnonzero(piece_ids != _NO_PIECE)
        yield starts[matched], piece_ids[matched]
        active = np.flatnonzero(~is_end[starts + length])
        starts = starts[active]
        lookup_keys = 256 * (transitions[active] + 1) + data[starts + length]
        transitions = np.searchsorted(vocabulary.steps[:-1], lookup_keys)
        active = np.flatnonzero(vocabulary.steps[transitions] == lookup_keys)
        starts = starts[active]
        transitions = transitions[active]
        length = length + 1
