"""A compressed FM-index over the word sequences of one shard.

Based on Ferragina and Manzini (FOCS 2000), with matching statistics from Ohlebusch, Gog and Kügel
(SPIRE 2010). Queries are vectorised so that all sequences in a shard are searched together.
"""

import numpy as np

from coverlake.llm.common.batches import sizes_to_offsets


class RankBitVector:
    """A packed bit vector that supports rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        mask = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )


class WaveletTree:
    """A weight-balanced wavelet tree that stores a sequence in roughly its entropy in bits.

    The alphabet must be dense: every symbol 0, 1, ... occurs. Each node splits its symbol range to
    balance occurrence counts, so frequent symbols have short paths. A node's ID is the first symbol
    of its upper half, and 0 denotes a leaf. All nodes share one bit vector, stored in level order.
    """

    def __init__(self, symbols: np.ndarray):
        cum_counts = sizes_to_offsets(np.bincount(symbols))
        # Indexed by 2 * node + bit: the child node and the offset from bit rank to child position.
        self._child = np.zeros(2 * len(cum_counts), np.int64)
        self._shift = np.zeros(2 * len(cum_counts), np.int64)
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        parent_edge = np.array([0])
        levels, total_bits, total_ones = [], 0, 0
        while low.size:
            median = np.searchsorted(
                cum_counts, (cum_counts[low] + cum_counts[high]) // 2
            )
            self._child[parent_edge] = node = np.clip(median, low + 1, high - 1)
            bits = symbols >= np.repeat(node, cum_counts[high] - cum_counts[low])
            levels.append(bits)

            # The next level stores the lower halves of all nodes, followed by their upper halves.
            low = np.append(low, node)
            high = np.append(node, high)
            parent_edge = np.append(2 * node, 2 * node + 1)
            sizes, is_internal = cum_counts[high] - cum_counts[low], high - low > 1
            zeros, ones = (
                sizes_to_offsets(child_sizes)[:-1] for child_sizes in np.split(sizes, 2)
            )
            first_rank = np.append(total_bits - total_ones + zeros, total_ones + ones)
            total_bits = total_bits + len(bits)
            total_ones = total_ones + np.count_nonzero(bits)
            first_bit = total_bits + sizes_to_offsets(sizes * is_internal)[:-1]
            self._shift[parent_edge] = (
                np.where(is_internal, first_bit, cum_counts[low]) - first_rank
            )
            symbols = np.append(symbols.compress(~bits), symbols.compress(bits))
            symbols = symbols[np.repeat(is_internal, sizes)]
            low = low[is_internal]
            high = high[is_internal]
            parent_edge = parent_edge[is_internal]
        self._bits = RankBitVector(np.concatenate(levels))

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus ``rank(symbol, position)``.

        The rank counts occurrences before the position. ``positions`` has one column per symbol.
        """
        ranks = np.empty_like(positions)
        query_idx = np.arange(len(symbols))
        node = np.full(len(symbols), self._child[0])
        while query_idx.size:
            bit = symbols >= node
            ones = self._bits.ones_before(positions)
            edge = 2 * node + bit
            positions = np.where(bit, ones, positions - ones) + self._shift[edge]
            node = self._child[edge]
            finished = np.flatnonzero(node == 0)
            active = np.flatnonzero(node)
            if finished.size:
                ranks[:, query_idx[finished]] = positions.take(finished, axis=1)
                positions = positions.take(active, axis=1)
                query_idx = query_idx[active]
                node = node[active]
                symbols = symbols[active]
        return ranks


class RangeMinimumTree:
    """A range-minimum segment tree over small integers. The first and last values must be 0."""

    def __init__(self, values: np.ndarray):
        self._leaves = 1 << len(values).bit_length()
        compact = values.astype(np.min_scalar_type(values.max()))
        levels = [np.pad(compact, (0, self._leaves - len(values)))]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        self._tree = np.concatenate([levels[-1], *reversed(levels)])
        self.values = self._tree[self._leaves :]

    def nearest_below(
        self, positions: np.ndarray, bounds: np.ndarray, step: int
    ) -> np.ndarray:
        """Search from each position in direction ``step`` for the first value below its bound."""
        node = positions + self._leaves
        leftward = int(step < 0)
        active = np.arange(len(node))
        while (active := active[self._tree[node[active]] >= bounds[active]]).size:
            adjacent = node[active] + step
            node[active] = adjacent >> ((adjacent & 1) == leftward)
        active = np.arange(len(node))
        while (active := active[node[active] < self._leaves]).size:
            near_child = 2 * node[active] + leftward
            node[active] = near_child + step * (
                self._tree[near_child] >= bounds[active]
            )
        return node - self._leaves


class FmIndex:
    """An FM-index of non-empty sequences ``codes[offsets[i]:offsets[i + 1]]``.

    Codes must be dense and start at 0.
    """

    def __init__(self, codes: np.ndarray, offsets: np.ndarray):
        text = np.insert(codes + 1, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._common = RangeMinimumTree(np.pad(lcp, 1))

    def matching_statistics(
        self, codes: np.ndarray, offsets: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length starting at each position of the non-empty sequences.

        A match for sequence ``i`` must occur at least ``min_counts[i]`` times in the index. Uses
        backward search: a match that cannot be extended is truncated on the right and retried.
        """
        match_lengths = np.zeros(len(codes), np.int32)
        starts, position = offsets[:-1], offsets[1:] - 1
        interval = np.tile([[0], [self._size]], len(starts))
        length = np.zeros(len(starts), np.int64)
        while position.size:
            extended = self._preceding.sorted_rank(codes[position] + 1, interval)
            can_extend = extended[1] - extended[0] >= min_counts
            interval = np.where(can_extend, extended, interval)
            length = length + can_extend
            match_lengths[position] = length
            must_trim = ~can_extend & (length > 0)
            interval[:, must_trim], length[must_trim] = self._parent(
                interval[:, must_trim]
            )
            position = position - ~must_trim
            active = np.flatnonzero(position >= starts)
            starts = starts[active]
            position = position[active]
            length = length[active]
            interval = interval.take(active, axis=1)
            min_counts = min_counts[active]
        return match_lengths

    def _parent(self, interval: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each match's longest prefix that occurs more often."""
        length = self._common.values[interval].max(axis=0)
        parent = np.tile([[0], [self._size]], len(length))
        non_root = np.flatnonzero(length)
        for side, step in enumerate((-1, 1)):
            parent[side, non_root] = self._common.nearest_below(
                interval[side, non_root], length[non_root], step
            )
        return parent, length


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array using prefix doubling.

    Each 0 is treated as a unique end-of-sequence sentinel, so comparisons never cross sequences.
    """
    sentinel_counts = np.cumsum(text == 0)
    rank = np.where(text == 0, sentinel_counts, sentinel_counts[-1] + text).astype(
        np.int32
    )
    ranks_by_level = []
    while True:
        keys = rank.astype(np.int64) << 32 | np.roll(rank, -(1 << len(ranks_by_level)))
        ranks_by_level.append(rank)
        suffix_array = np.argsort(keys)
        is_new_key = np.diff(keys[suffix_array]) != 0
        if is_new_key.all():
            break
        rank = np.empty_like(rank)
        rank[suffix_array] = sizes_to_offsets(is_new_key)
    match_ends = np.stack([suffix_array[:-1], suffix_array[1:]])
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        match_ends += (rank[match_ends[0]] == rank[match_ends[1]]) * (1 << level)
    return suffix_array, match_ends[0] - suffix_array[:-1]
