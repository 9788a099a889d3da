"""NumPy helpers for the batches of texts that a task is given."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from touchline.session import register_module_by_value

register_module_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


def hash64(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each integer."""
    values = values.astype(np.uint64) + np.uint64(_GOLDEN)
    values = (values ^ values >> 30) * np.uint64(_FIRST_MIXER)
    values = (values ^ values >> 27) * np.uint64(_SECOND_MIXER)
    return values ^ values >> 31


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and at the end their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of some consecutive runs, the number of its run and its place within it."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - sizes_to_offsets(sizes)[run]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before it."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Small integers that are equal exactly where both non-negative 32-bit inputs are."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every ``width`` consecutive 64-bit values, built by doubling the width."""
    if len(values) < width:
        return values[:0]
    hashes, done = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = hashes[:-done] * np.uint64(pow(_GOLDEN, done, 2**64)) + hashes[done:]
        done = 2 * done
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN) + values[done:]
            done = done + 1
    return hashes


def byte_view(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some non-null texts end to end, and the offsets between them."""
    texts = texts.cast(pa.large_binary())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each hold less than ``limit`` besides their last element."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes of ``column``, which bounds the working memory."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in batch_slices(np.diff(byte_view(batch[column])[1]), limit)
        )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values`` as an Arrow column of lists."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of lists."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of equally long lists as a matrix."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


@dataclass(frozen=True)
class Words:
    """The words of some texts: text ``i`` has the words ``offsets[i]`` to ``offsets[i + 1]``."""

    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split non-null texts at ASCII white space."""
        content, borders = byte_view(texts)
        solid = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
        joined = np.zeros(len(content) + 1, bool)
        joined[1:-1] = solid[1:] & solid[:-1]
        joined[borders] = False
        starts = np.flatnonzero(solid & ~joined[:-1])
        ends = np.flatnonzero(solid & ~joined[1:]) + 1
        return cls(content, starts, ends, np.searchsorted(starts, borders))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        eight_bytes = np.ndarray(len(self.content), "<u8", padded, strides=(1,))
        blocks = (self.ends - self.starts + 7) // 8
        word, place = expand_runs(blocks)
        at = self.starts[word] + 8 * place
        remaining = (self.ends[word] - at).astype(np.uint64)
        own_bytes = eight_bytes[at] << 64 - 8 * np.minimum(remaining, 8)
        sums = np.cumsum(hash64(own_bytes + remaining * np.uint64(_GOLDEN)))
        return np.diff(sums[np.cumsum(blocks) - 1], prepend=np.uint64(0))

    def codes(self) -> np.ndarray:
        """Small integers that are equal exactly for equal words. They mean nothing outside this batch."""
        edges = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.content)
        )
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.content)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(edges) - 1, buffers
        )
        return words_and_gaps.dictionary_encode().indices.to_numpy()[::2]
