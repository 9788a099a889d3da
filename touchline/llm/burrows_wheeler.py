"""Build Burrows-Wheeler transforms (BWTs) of small string collections and merge them without re-sorting.

Symbols are bytes, and each string ends in the terminator 0. All terminators compare as distinct. The
merge uses the interleave refinement of Holt and McMillan (2014). As Egidi and Manzini (2017) show,
the pass that first separates two adjacent rows gives their longest common prefix (LCP) length, and
blocks that have stopped changing can be skipped.
"""

from collections.abc import Sequence

import numpy as np

from touchline.llm.arrays import run_start_mask, sizes_to_offsets
from touchline.session import register_module_by_value

register_module_by_value(__name__)

TERMINATOR = 0

_ROW_BITS = 27
_ROW_MASK = (1 << _ROW_BITS) - 1
_FIRST_SYMBOL = 1 << 2 * _ROW_BITS


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT of non-empty terminated strings, and the string index of each leading terminator row."""
    suffix_array = _build_suffix_array(symbols)
    ends = np.flatnonzero(symbols == TERMINATOR)
    return symbols[suffix_array - 1], np.searchsorted(ends, suffix_array[: len(ends)])


class BwtShards:
    """Concatenated BWT shards. A *row* is an index into the concatenation and represents one suffix."""

    def __init__(self, transforms: Sequence[np.ndarray]) -> None:
        self._before = np.concatenate(transforms)
        if len(self._before) > _ROW_MASK:
            raise ValueError(f"{len(self._before)} symbols are too many for one merge")
        # The last-to-first (LF) mapping, from a suffix's row to the row of the suffix one symbol longer.
        self._longer = np.empty(len(self._before), np.int32)
        for shard, offset in zip(
            transforms, sizes_to_offsets([len(shard) for shard in transforms])
        ):
            self._longer[offset + np.argsort(shard, kind="stable")] = np.arange(
                offset, offset + len(shard)
            )

    def merge(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all rows sorted by their first ``depth`` symbols, and the LCP array capped at ``depth``.

        Each LCP value compares a row with the previous one. The interleave is divided into blocks
        of rows with equal prefixes so far. Each pass stably sorts rows by their preceding symbol,
        which orders the longer suffixes by one more symbol. Only rows from blocks that split in
        one pass can split another block in the next.
        """
        rows = np.arange(len(self._before))
        # Pack each row's symbol, block and LF mapping into one integer, so a single sort moves all three.
        packed = self._before.astype(np.int64) << 2 * _ROW_BITS | self._longer
        sorted_packed = _sort_by_symbol(packed)
        is_block_start = run_start_mask(sorted_packed >> _ROW_BITS) | (
            sorted_packed < _FIRST_SYMBOL
        )
        lcp = np.where(is_block_start, 0, depth)
        block_ids = np.empty_like(rows)
        active_rows = sorted_packed & _ROW_MASK
        active_blocks = np.maximum.accumulate(is_block_start * rows)
        block_ids[active_rows] = active_blocks
        for prefix_length in range(1, depth):
            sorted_packed = _sort_by_symbol(
                packed.take(active_rows) | active_blocks << _ROW_BITS
            )
            sorted_packed = sorted_packed[sorted_packed.searchsorted(_FIRST_SYMBOL) :]
            if not len(sorted_packed):
                break
            # Rows with the same block and symbol form a sub-block. A block splits if it receives several sub-blocks.
            boundaries = np.append(
                run_start_mask(sorted_packed >> _ROW_BITS), True
            ).nonzero()[0]
            old_blocks = block_ids.take(sorted_packed.take(boundaries[:-1]) & _ROW_MASK)
            starts_old_block = np.append(run_start_mask(old_blocks), True)
            is_split = ~(starts_old_block[:-1] & starts_old_block[1:])
            sizes = boundaries[1:] - boundaries[:-1]
            split_indices = is_split.nonzero()[0]
            starts = boundaries.take(split_indices)
            is_first_subblock = starts_old_block.take(split_indices)
            new_blocks = (
                old_blocks.take(split_indices)
                + starts
                - np.maximum.accumulate(is_first_subblock * starts)
            )
            lcp[new_blocks.compress(~is_first_subblock)] = prefix_length
            active_rows = sorted_packed.compress(is_split.repeat(sizes)) & _ROW_MASK
            active_blocks = new_blocks.repeat(sizes.take(split_indices))
            block_ids[active_rows] = active_blocks
        # Block ids are already sorted within each shard, so this only merges one run per shard.
        return np.argsort(block_ids, kind="stable"), lcp

    def positions(self, ends: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix, given the string end positions in terminator row order."""
        positions = np.empty(len(self._before), np.int64)
        rows = self._longer[self._before == TERMINATOR]
        while len(rows):
            positions[rows] = ends
            has_predecessor = self._before[rows] != TERMINATOR
            rows = self._longer[rows[has_predecessor]]
            ends = ends[has_predecessor] - 1
        return positions


def _sort_by_symbol(packed: np.ndarray) -> np.ndarray:
    """Stably sort packed rows by symbol. NumPy uses a counting sort for byte keys."""
    return packed.take(
        np.argsort((packed >> 2 * _ROW_BITS).astype(np.uint8), kind="stable")
    )


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling over tied suffixes, packing ranks and position into one sort key."""
    size = len(symbols)
    bits = max(16, size.bit_length())
    ranks_per_key = 64 // bits - 1
    if ranks_per_key < 2:
        raise ValueError(f"a shard of {size} symbols is too large")
    rank = np.zeros(size + 1, np.uint64)
    rank[:size] = symbols.astype(np.uint64) << 8
    rank[: size - 1] |= symbols[1:]
    suffix_array = np.empty(size, np.int64)
    tied = np.arange(size)
    slots = np.arange(size)
    depth = 2
    while len(tied):
        keys = rank.take(tied)
        for step in range(1, ranks_per_key):
            keys = keys << bits | rank.take(tied + step * depth, mode="clip")
        keys = np.sort(keys << bits | tied.view(np.uint64))
        suffix_array[slots] = tied = (keys & (1 << bits) - 1).view(np.int64)
        is_group_start = run_start_mask(keys >> bits)
        rank[tied] = np.maximum.accumulate(is_group_start * slots) + 1
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied = tied[still_tied]
        slots = slots[still_tied]
        depth = depth * ranks_per_key
    return suffix_array
