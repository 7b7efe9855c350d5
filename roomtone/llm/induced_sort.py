"""Build suffix and longest common prefix (LCP) arrays by induced sorting in external memory.

Based on Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory" (2013).
A suffix is *L-type* if it is larger than the next suffix and *S-type* if it is smaller. An S-type
suffix that follows an L-type one is an *LMS* (leftmost S-type) suffix. Once the LMS suffixes are
sorted, an ascending pass sorts the L-type suffixes and a descending pass sorts the S-type ones: a
priority queue yields (symbol, position, LCP) tuples, and each popped suffix induces the suffix one
symbol longer. The LMS suffixes are sorted by recursing on the ranks of the LMS substrings.

Each pass processes one block of tuples at a time. The queue spills to disk, and the text and all
other large arrays are memory-mapped, so memory usage scales with block size, not text length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from roomtone.llm.spill import BandQueue, Workspace, stable_argsort

_LARGE, _SMALL = 0, 1


class Suffixes(NamedTuple):
    """Sorted suffixes and their LCP array: ``shared[i]`` is the LCP of entries i - 1 and i.

    ``shared`` has one more entry than ``positions`` and is 0 at both ends. It is None when only
    the order is needed.
    """

    positions: np.ndarray
    shared: np.ndarray | None

    def reversed(self) -> "Suffixes":
        """Return the suffixes in reverse order."""
        return Suffixes(
            self.positions[::-1], None if self.shared is None else self.shared[::-1]
        )


def sort_suffixes(
    symbols: np.ndarray, alphabet_size: int, workspace: Workspace
) -> Suffixes:
    """Build the suffix and LCP arrays of a text.

    ``symbols`` must contain integers below ``alphabet_size`` and end with a unique 0 sentinel.
    """
    if len(symbols) == 1:
        return Suffixes(np.zeros(1, np.int32), np.zeros(2, np.int32))
    text = _RecursionLevel(symbols, alphabet_size, workspace)
    l_suffixes = _InductionPass(text, _LARGE, _sort_lms_suffixes(text)).collect(
        text.large_count, only=_LARGE
    )
    suffixes = (
        _InductionPass(text, _SMALL, l_suffixes.reversed())
        .collect(len(symbols))
        .reversed()
    )
    # The sentinel sorts first and is the only suffix that is never induced.
    suffixes.positions[0] = len(symbols) - 1
    return suffixes


class _RecursionLevel:
    """State for one recursion level: the text, its suffix types and the queue's key ranges."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int, workspace: Workspace):
        self.symbols, self.space = symbols, workspace
        self.index_type = (
            np.int32 if max(len(symbols), alphabet_size) < 1 << 30 else np.int64
        )
        # Keys encode (symbol, suffix type), since L-type sorts before S-type for the same symbol.
        self.keys = workspace.array(
            len(symbols), np.min_scalar_type(-2 * alphabet_size - 1)
        )
        counts = workspace.array(2 * alphabet_size, np.int64)
        self.large_count, next_type = 0, _SMALL
        for block in reversed(workspace.blocks(len(symbols))):
            suffix_types = self._kinds(block, next_type)
            self.keys[block] = symbols[block].astype(self.index_type) * 2 + suffix_types
            np.add.at(counts, self.keys[block], 1)
            self.large_count += len(suffix_types) - np.count_nonzero(suffix_types)
            next_type = suffix_types[0]
        self.bounds = self._bands(counts)

    def _kinds(self, block: slice, next_type: int) -> np.ndarray:
        """Classify a block's suffixes: S-type if the next different symbol is larger."""
        symbols = self.symbols[block.start : block.stop + 1]
        changes = np.flatnonzero(symbols[1:] != symbols[:-1])
        run_types = np.append(symbols[changes + 1] > symbols[changes], bool(next_type))
        return np.repeat(
            run_types, np.diff(changes, prepend=-1, append=block.stop - block.start - 1)
        )

    def _bands(self, counts: np.ndarray) -> np.ndarray:
        """Compute the queue's key range boundaries, isolating each key that fills up a block."""
        bounds, running_total = [[0, len(counts)]], 0
        for block in self.space.blocks(len(counts)):
            totals = np.cumsum(np.append(running_total, counts[block]))
            boundary_keys = (
                np.flatnonzero(np.diff(totals // self.space.block)) + block.start
            )
            bounds += [boundary_keys, boundary_keys + 1]
            running_total = totals[-1]
        return np.unique(np.concatenate(bounds)).astype(self.index_type)

    def stars_among(self, positions: np.ndarray) -> np.ndarray:
        """Filter ``positions`` to those where an LMS suffix starts."""
        return positions[
            self.keys.take(positions) & 1 > self.keys.take(positions - 1) & 1
        ]

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LCP length of each pair of distinct suffixes by direct comparison."""
        lcps = np.zeros(len(left), self.index_type)
        limit = np.full(len(left), len(self.symbols)) if limit is None else limit
        active, offset = np.flatnonzero(limit > 0), 0
        while len(active):
            width = max(min(offset, self.space.block // len(active)), 1)
            steps = np.arange(offset, offset + width)[:, None]
            left_symbols, right_symbols = (
                self.symbols.take(side.take(active) + steps, mode="clip")
                for side in (left, right)
            )
            match_lengths = offset + np.logical_and.accumulate(
                left_symbols == right_symbols
            ).sum(axis=0)
            lcps[active] = match_lengths
            offset += width
            active = active[(match_lengths == offset) & (limit.take(active) > offset)]
        return np.minimum(lcps, limit)


def _sort_lms_suffixes(text: _RecursionLevel) -> Suffixes:
    """Sort the LMS suffixes by recursing on the ranks of the LMS substrings."""
    workspace, length = text.space, len(text.symbols)
    # LMS positions are at least two apart, so position // 2 is a unique index into the lookup.
    lms_positions, lms_lookup = (
        workspace.array(length // 2 + 2, text.index_type) for _ in range(2)
    )
    lms_count = 0
    for block in workspace.blocks(length):
        batch_lms = text.stars_among(np.arange(block.start, block.stop))
        lms_positions[lms_count : lms_count + len(batch_lms)] = batch_lms
        lms_lookup[batch_lms >> 1] = np.arange(lms_count, lms_count + len(batch_lms))
        lms_count += len(batch_lms)
    lms_positions[lms_count] = length

    order = workspace.array(lms_count, text.index_type)
    write_end = lms_count
    order[0] = lms_count - 1
    l_suffixes = _InductionPass(
        text, _LARGE, Suffixes(lms_positions[:lms_count], None)
    ).collect(text.large_count, _LARGE)
    for keys, positions, _ in _InductionPass(
        text, _SMALL, l_suffixes.reversed()
    ).batches():
        batch_lms = text.stars_among(positions[keys & 1 == _SMALL])
        order[write_end - len(batch_lms) : write_end] = lms_lookup.take(
            batch_lms[::-1] >> 1
        )
        write_end -= len(batch_lms)
    del l_suffixes, lms_lookup

    ranks, distinct_count = _rank_lms_substrings(text, lms_positions, order)
    if distinct_count < lms_count:
        order, rank_lcps = sort_suffixes(ranks, distinct_count, workspace)
    else:
        rank_lcps = workspace.array(lms_count + 1, text.index_type)

    # Equal ranks mean identical LMS substrings; compare the first differing pair directly.
    result = Suffixes(
        *(workspace.array(size, text.index_type) for size in (lms_count, lms_count + 1))
    )
    result.positions[0] = length - 1
    for block in workspace.blocks(lms_count, start=1):
        result.positions[block] = starts = lms_positions.take(order[block])
        left = lms_positions.take(
            order[block.start - 1 : block.stop - 1] + rank_lcps[block]
        )
        right = lms_positions.take(order[block] + rank_lcps[block])
        result.shared[block] = right - starts + text.common_prefix(left, right)
    return result


def _rank_lms_substrings(
    text: _RecursionLevel, lms_positions: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the dense rank of each LMS substring and the number of distinct substrings."""
    ranks = text.space.array(len(order), text.index_type)
    max_rank = 0
    for block in text.space.blocks(len(order), start=1):
        lms_indices = order[block.start - 1 : block.stop]
        starts = lms_positions.take(lms_indices)
        lengths = lms_positions.take(lms_indices + 1) - starts + 1
        limit = lengths[1:] * (lengths[1:] == lengths[:-1])
        differs = text.common_prefix(starts[:-1], starts[1:], limit) < lengths[1:]
        ranks[lms_indices[1:]] = block_ranks = max_rank + np.cumsum(differs)
        max_rank = int(block_ranks[-1])
    return ranks, max_rank + 1


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table. Ranges must be non-empty."""
    levels = np.frexp(stops - starts)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        num_ranges = len(values) - (1 << level) + 1
        prev_row = table[level - 1]
        np.minimum(
            prev_row[:num_ranges],
            prev_row[half : half + num_ranges],
            out=table[level, :num_ranges],
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << levels)),
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    starts = np.arange(len(values))
    starts[1:] *= values[1:] != values[:-1]
    return np.maximum.accumulate(starts)


class _InductionPass:
    """A pass that induces all suffixes of one type from ``seeds`` of the other type.

    L-type suffixes are induced in ascending order, S-type in descending order by negating the keys.
    """

    def __init__(self, text: _RecursionLevel, suffix_type: int, seeds: Suffixes):
        self._text = text
        self._kind = suffix_type
        self._seeds = seeds
        self._with_prefixes = seeds.shared is not None
        self._latest: np.ndarray | None = None
        # For each key induced from the current bucket, the minimum LCP since it was last induced.
        self._open_keys = self._open_minima = np.zeros(0, text.index_type)

    def _keys_at(self, positions: np.ndarray) -> np.ndarray:
        keys = self._text.keys.take(positions)
        return keys if self._kind == _LARGE else -keys

    def collect(self, count: int, only: int | None = None) -> Suffixes:
        """Run the pass and collect ``count`` suffixes, filtered to type ``only`` if given."""
        workspace = self._text.space
        index_type = self._text.index_type
        lcp_array = (
            workspace.array(count + 1, index_type) if self._with_prefixes else None
        )
        result = Suffixes(workspace.array(count, index_type), lcp_array)
        offset = 0
        for keys, positions, lcps in self.batches():
            selection = slice(None) if only is None else keys & 1 == only
            positions = positions[selection]
            result.positions[offset : offset + len(positions)] = positions
            if self._with_prefixes:
                result.shared[offset : offset + len(positions)] = lcps[selection]
            offset += len(positions)
        return result

    def batches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
        """Yield (keys, positions, LCPs) batches of the seeds and induced suffixes, in order."""
        text, seeds = self._text, self._seeds
        bounds = text.bounds if self._kind == _LARGE else 1 - text.bounds[::-1]
        with BandQueue(
            bounds, 2 + self._with_prefixes, text.index_type, text.space
        ) as queue:
            for block in text.space.blocks(len(seeds.positions)):
                keys = self._keys_at(seeds.positions[block])
                fields = [keys, *(field[block] for field in seeds if field is not None)]
                order = (
                    stable_argsort(keys)
                    if (keys[1:] < keys[:-1]).any()
                    else slice(None)
                )
                queue.push(*(field[order] for field in fields))

            for batch, key_bound in queue.drain():
                keys, positions = batch[:2]
                lcps = self._across_buckets(*batch) if self._with_prefixes else None
                if key_bound > keys[0]:
                    keys, positions, lcps = self._induce_within(
                        positions, lcps, key_bound
                    )
                self._latest = positions[-1:]
                yield keys, positions, lcps
                queue.push(*self._induce_beyond(positions, lcps, key_bound))

    def _across_buckets(
        self, keys: np.ndarray, positions: np.ndarray, lcps: np.ndarray
    ) -> np.ndarray:
        """Fill in LCPs at bucket boundaries, where the prefix is empty or a run of one symbol."""
        last_position = positions[:1] if self._latest is None else self._latest
        prev_positions = np.append(last_position, positions[:-1])
        boundaries = np.flatnonzero(
            keys != np.append(self._keys_at(last_position), keys[:-1])
        )
        lcps[boundaries] = self._text.common_prefix(
            prev_positions[boundaries], positions[boundaries]
        )
        return lcps

    def _inducing(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether this pass induces the suffix preceding each position, and its key."""
        keys = self._keys_at(positions - 1)
        return (keys & 1 == self._kind) & (positions > 0), keys

    def _induce_beyond(
        self, positions: np.ndarray, lcps: np.ndarray | None, key_bound: int
    ) -> list[np.ndarray]:
        """Return the tuples a batch induces with keys at or above ``key_bound``, sorted by key.

        The LCP of two consecutively induced suffixes with the same key is one (for their first
        symbol) plus the minimum LCP scanned between their source suffixes.
        """
        can_induce, keys = self._inducing(positions)
        sources = np.flatnonzero(can_induce & (keys >= key_bound))
        sources = sources.take(stable_argsort(keys.take(sources)))
        keys = keys.take(sources)
        if lcps is None:
            return [keys, positions.take(sources) - 1]

        first_indices = np.flatnonzero(np.diff(keys, prepend=key_bound - 1))
        last_indices = np.append(first_indices, len(keys))[1:] - 1
        starts = np.append(0, sources + 1)[:-1]
        starts[first_indices] = 0
        padded_lcps = np.append(lcps, lcps.dtype.type(len(self._text.symbols)))
        minima = _range_minima(
            padded_lcps,
            np.append(starts, sources[last_indices] + 1),
            np.append(sources + 1, np.full(len(last_indices), len(padded_lcps))),
        )
        gap_minima = minima[: len(keys)]
        tail_minima = minima[len(keys) :]
        carried_minima = self._carry(keys[first_indices], tail_minima, lcps.min())
        gap_minima[first_indices] = np.minimum(
            gap_minima[first_indices], carried_minima
        )
        return [keys, positions.take(sources) - 1, gap_minima + 1]

    def _carry(
        self, keys: np.ndarray, tail_minima: np.ndarray, batch_min: int
    ) -> np.ndarray:
        """Return each key's minimum LCP from earlier batches and update the state for the next."""
        _, key_indices, open_indices = np.intersect1d(
            keys, self._open_keys, True, return_indices=True
        )
        carried_minima = np.zeros_like(tail_minima)
        carried_minima[key_indices] = self._open_minima[open_indices]
        self._open_minima[open_indices] = 0
        minima = np.append(np.minimum(self._open_minima, batch_min), tail_minima)
        self._open_keys = np.append(self._open_keys, keys)[minima > 0]
        self._open_minima = minima[minima > 0]
        return carried_minima

    def _induce_within(
        self, roots: np.ndarray, lcps: np.ndarray | None, key_bound: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Merge a complete key range's tuples with the suffix chains they induce within it."""
        frontier = roots
        indices = np.arange(len(roots))
        total = len(roots)
        chain_levels = [(frontier, indices, indices)]
        while len(frontier):
            can_induce, keys = self._inducing(frontier)
            active = np.flatnonzero(can_induce & (keys < key_bound))
            frontier = frontier[active] - 1
            chain_levels.append(
                (frontier, indices[active], chain_levels[-1][2][active])
            )
            indices = np.arange(total, total + len(frontier))
            total = total + len(frontier)
        if total == len(roots):
            return self._keys_at(roots), roots, lcps

        positions, parents, root_indices = map(
            np.concatenate, zip(*chain_levels, strict=True)
        )
        order = _chain_order(self._keys_at(positions), parents, len(roots))
        positions = positions[order]
        root_indices = root_indices[order]
        if lcps is not None:
            depths = roots[root_indices] - positions
            lcps = self._chain_prefixes(positions, root_indices, depths, lcps)
        return self._keys_at(positions), positions, lcps

    def _chain_prefixes(
        self,
        positions: np.ndarray,
        root_indices: np.ndarray,
        depths: np.ndarray,
        root_lcps: np.ndarray,
    ) -> np.ndarray:
        """Compute LCPs of adjacent suffixes, adding their roots' LCP if their chains are equal."""
        same_depth = depths[1:] == depths[:-1]
        limit = np.where(same_depth, depths[1:], len(self._text.symbols))
        lcps = self._text.common_prefix(positions[:-1], positions[1:], limit)
        matches = np.flatnonzero(same_depth & (lcps == limit))
        lcps[matches] += _range_minima(
            root_lcps, root_indices[matches] + 1, root_indices[matches + 1] + 1
        )
        return np.append(root_lcps[:1], lcps).astype(root_lcps.dtype)


def _chain_order(keys: np.ndarray, parents: np.ndarray, root_count: int) -> np.ndarray:
    """Return the order in which a priority queue would pop sorted roots and their induced chains.

    Among equal keys, roots come first and the other suffixes follow in the order of their parents.
    Ties are broken by prefix doubling along the chains.
    """
    order = stable_argsort(keys)
    is_induced = order >= root_count
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    tied = order[is_induced]
    ranks[tied] = ranks[tied][_run_starts(keys[tied])]
    while len(tied):
        rank_pairs = ranks[tied] * len(ranks) + ranks[parents[tied]]
        pair_order = stable_argsort(rank_pairs)
        tied = tied[pair_order]
        rank_pairs = rank_pairs[pair_order]
        ranks[tied] += _run_starts(rank_pairs) - _run_starts(ranks[tied])
        is_tie = rank_pairs[1:] == rank_pairs[:-1]
        tied = tied[np.append(is_tie, False) | np.append(False, is_tie)]
        parents = parents[parents]
    order[ranks] = np.arange(len(order))
    return order
