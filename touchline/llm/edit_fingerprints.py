"""Text fingerprints whose Hamming distance approximates edit distance.

Fingerprints use the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016). At each step, a random
walk emits the current character, and a shared random bit, indexed by step and character, decides
whether it advances. After an edit, the walks over two texts diverge until they resynchronize, and
match from then on. A fingerprint samples bits from the output of several walks.

The divergence is quadratic in the number of edits, so the walks miss near-duplicates whose edit
count grows with their length. Candidate pairs therefore come from LSH bands of sampled n-grams,
where an edit affects only the n-grams it overlaps, and are verified by exact edit distance.
"""

import math
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    greatest,
    lit,
    lower,
    lpad,
    transform,
    when,
)

from touchline.llm.arrays import (
    byte_view,
    run_start_mask,
    matrix_to_list_array,
    hash64,
    sizes_to_offsets,
    batch_slices,
    rolling_hashes,
)
from touchline.llm.banding import SimilarityConfig, with_near_duplicate_groups
from touchline.llm.columns import hamming_distance, sanitize_text
from touchline.session import register_module_by_value

register_module_by_value(__name__)

FINGERPRINT_BITS = 1024

# For each character, the 16-bit states of all walks are packed into one 64-bit word.
_WALKS, _IN_EVERY_WALK = 4, 0x0001_0001_0001_0001
_TAPE_LENGTH = 1 << 16
_MAX_WALK_LENGTH = 1 << 36
_BYTES_PER_BATCH = 12_000_000
_LONGEST_GRAM, _WIDEST_BAND = 10, 5
# False negative rates of banding and of the bitmap filter, at the edit limit with worst-case edit positions.
_BAND_MISS, _BITMAP_MISS = 1e-3, 1e-5
_COUNTED_GRAM, _COUNTERS = 3, 4096
_COMPARISONS_PER_BATCH = 1 << 18


def fingerprint(text: Column | str, seed: int = 0) -> Column:
    """Compute the fingerprint of a whole text as an array of longs. It depends only on the text and ``seed``.

    Null and empty texts both have the all-zero fingerprint.
    """

    @arrow_udf("array<long>")
    def walk_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        walks = SharedRandomWalks(seed)
        for texts in batches:
            for batch_slice in batch_slices(
                np.diff(byte_view(texts)[1]), _BYTES_PER_BATCH
            ):
                yield matrix_to_list_array(
                    walks.fingerprints(texts[batch_slice].to_pylist())
                )

    return walk_fingerprints(sanitize_text(text))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of steps at which two texts' walks match: 1 if identical, near 0 if unrelated."""
    return greatest(1 - 2 * hamming_distance(left, right) / FINGERPRINT_BITS, lit(0.0))


def fingerprint_to_hex(bitmap: Column) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return lower(
        array_join(transform(bitmap, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def mark_edited_copies(
    docs_df: DataFrame,
    max_edits: int | None = None,
    max_share: float = 0.05,
    *,
    bands: int = 192,
    seed: int = 0,
    block_size: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate documents by edit distance.

    Two documents match if their distance is at most ``max_share`` of the longer one's length, and at
    most ``max_edits`` if given. An edit inserts, deletes or substitutes one code point. Adds
    ``component_id`` (the minimum id in the connected component) and ``kept`` (whether that is the row's id).

    There are no false positives, and identical texts always match. At any text length, the false
    negative rate is about 0.1% for evenly spaced edits at the ``max_share`` limit, and far lower
    otherwise. Using fewer ``bands`` produces more false candidate pairs.

    Null and empty texts never match. Rows that share an id are matched only by text, duplicate rows
    get the same result, and ``component_id`` is null only if every id in the group is null.
    """
    if bands < 1 or min(max_edits or 0, max_share) < 0:
        raise ValueError("there must be a band, and neither limit may be negative")
    sampler = NgramSampler(max_share, bands, seed)

    @arrow_udf("bands array<long>, bitmap array<long>")
    def compute_ngram_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in batch_slices(
                np.diff(byte_view(texts)[1]), _BYTES_PER_BATCH
            ):
                fields = zip(*map(sampler.sketch, texts[batch_slice].to_pylist()))
                yield pa.StructArray.from_arrays(
                    [matrix_to_list_array(np.array(field)) for field in fields],
                    ["bands", "bitmap"],
                )

    def sketch_texts(texts: DataFrame) -> DataFrame:
        band_keys = when(col("text") != "", col("sketch.bands")).otherwise(array())
        sketched_df = texts.withColumn("sketch", compute_ngram_sketches("text"))
        return sketched_df.withColumns(
            {"bands": band_keys, "bitmap": col("sketch.bitmap")}
        ).drop("text", "sketch")

    verifier_factory = partial(
        _make_edit_distance_verifier, max_edits=max_edits, max_share=max_share
    )
    similarity_config = SimilarityConfig(
        sketch_texts, sampler.max_differing_bits, verifier_factory, block_size
    )
    return with_near_duplicate_groups(
        docs_df, similarity_config, id_column, sanitize_text(text_column)
    )


def within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the edit distance is at most ``max_edits``."""
    return (
        abs(len(second) - len(first)) <= max_edits
        and _within_edit_distance_batch(first, [second], np.array([max_edits])).item()
    )


def _within_edit_distance_batch(
    text: str, candidates: list[str], edit_limits: np.ndarray
) -> np.ndarray:
    """Check whether each candidate is within its edit limit of ``text``, by diagonal transition (Ukkonen, 1985).

    A candidate's length must not differ from that of ``text`` by more than its limit. The computation
    is vectorized, with one row per candidate.
    """
    lengths = np.array([len(candidate) for candidate in candidates])
    max_limit = int(edit_limits.max())
    target_diagonals = lengths - len(text)
    offsets = sizes_to_offsets(lengths + 1)
    # Terminate each text with a sentinel that matches nothing on the other side.
    text_codes = _code_points(text + " ").copy()
    candidate_codes = _code_points(" ".join(candidates) + " ").copy()
    text_codes[-1], candidate_codes[offsets[1:] - 1] = -1, -2

    def extend_matches(positions: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        active = (
            text_codes.take(positions, mode="clip")
            == candidate_codes.take(positions + shifts)
        ).nonzero()[0]
        stride = 4
        while len(active):
            lookahead = positions[active, None] + np.arange(1, stride + 1)
            mismatches = text_codes.take(
                lookahead, mode="clip"
            ) != candidate_codes.take(lookahead + shifts[active, None], mode="clip")
            has_mismatch = mismatches.any(axis=1)
            positions[active] += np.where(
                has_mismatch, mismatches.argmax(axis=1) + 1, stride
            )
            active, stride = active[~has_mismatch], min(
                16 * stride, 1 + _COMPARISONS_PER_BATCH // len(active)
            )
        return positions

    middle = max_limit + 1
    diagonals = np.arange(-max_limit - 1, max_limit + 2)
    ends = np.minimum(len(text), lengths[:, None] - diagonals)
    shifts = offsets[:-1, None] + diagonals
    furthest = np.full(ends.shape, -1)
    rows = np.arange(len(candidates))
    is_match = np.zeros(len(candidates), bool)
    min_diagonal = int((target_diagonals - edit_limits).min())
    max_diagonal = int((target_diagonals + edit_limits).max())
    for num_edits in range(max_limit + 1):
        # Only visit diagonals that are reachable so far and can still lead to a target diagonal.
        low = middle + max(-num_edits, -len(text), min_diagonal + num_edits)
        high = middle + min(num_edits, max_diagonal - num_edits) + 1
        positions = (
            np.maximum(furthest[:, low:high], furthest[:, low + 1 : high + 1]) + 1
        )
        positions = np.minimum(
            np.maximum(positions, furthest[:, low - 1 : high - 1]), ends[:, low:high]
        )
        furthest[:, low:high] = extend_matches(
            positions.ravel(), shifts[:, low:high].ravel()
        ).reshape(positions.shape)
        is_match |= (furthest[rows, middle + target_diagonals] == len(text)) & (
            num_edits <= edit_limits
        )
        if is_match.all():
            break
    return is_match


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _ngram_hashes(text: str, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` code points, padding so that each code point is in ``width`` n-grams."""
    padding = "\0" * (width - 1)
    return hash64(
        rolling_hashes(_code_points(padding + text + padding).astype(np.uint64), width)
    )


def _make_edit_distance_verifier(
    texts: pa.Array, max_edits: int | None, max_share: float
) -> Callable[[int, np.ndarray], np.ndarray]:
    strings = texts.to_pylist()
    lengths = np.array([len(text) for text in strings])

    @cache
    def count_ngrams(row: int) -> np.ndarray:
        buckets = (_ngram_hashes(strings[row], _COUNTED_GRAM) % _COUNTERS).view(
            np.int64
        )
        return np.bincount(buckets, minlength=_COUNTERS).astype(np.int32)

    def verify_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        max_lengths = np.maximum(lengths[row], lengths[candidates])
        edit_limits = np.clip(min(max_share, 1.0) * max_lengths, 0, max_edits).astype(
            np.int64
        )
        is_match = np.abs(lengths[candidates] - lengths[row]) <= edit_limits
        # An edit only removes and adds the n-grams it overlaps, so the count filter never rejects a true match.
        count_diffs = [
            np.abs(count_ngrams(row) - count_ngrams(candidate)).sum()
            for candidate in candidates[is_match]
        ]
        is_match[is_match] = count_diffs <= 2 * _COUNTED_GRAM * edit_limits[is_match]
        if is_match.any():
            is_match[is_match] = _within_edit_distance_batch(
                strings[row],
                [strings[candidate] for candidate in candidates[is_match]],
                edit_limits[is_match],
            )
        return is_match

    return verify_candidates


class NgramSampler:
    """Builds LSH band keys and bitmaps tuned for edit distances up to ``max_share`` of the longer text.

    Those edits affect at most a fraction ``gram * max_share`` of the n-grams, which gives a lower
    bound on the Jaccard similarity, the probability that two texts agree on a sample. Each band uses
    as many samples as the target false negative rate allows. If that is zero, all texts share one bucket.
    """

    def __init__(self, max_share: float, bands: int, seed: int) -> None:
        self.gram = max(
            (size for size in range(1, _LONGEST_GRAM + 1) if size * max_share <= 0.5),
            default=1,
        )
        affected_fraction = min(self.gram * max_share, 1)
        min_similarity = (1 - affected_fraction) / (1 + affected_fraction)
        self.width = max(
            size
            for size in range(_WIDEST_BAND + 1)
            if (1 - min_similarity**size) ** bands <= _BAND_MISS
        )
        self.bands = bands if self.width else 1
        # Half of the mismatched samples produce differing bits. The margin comes from Hoeffding's inequality.
        margin = math.sqrt(-math.log(_BITMAP_MISS) * FINGERPRINT_BITS / 2)
        self.max_differing_bits = math.ceil(
            FINGERPRINT_BITS * (1 - min_similarity) / 2 + margin
        )
        self._salt = hash64(np.array([seed]))

    def sketch(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's band keys and bitmap, both as arrays of 64-bit words."""
        samples = self._samples(text, max(FINGERPRINT_BITS, self.bands * self.width))
        band_keys = (
            samples[: self.bands * self.width]
            .reshape(self.width, self.bands)
            .sum(axis=0)
        )
        return band_keys.view(np.int64), np.packbits(
            samples[:FINGERPRINT_BITS] >= 2**63
        ).view(np.int64)

    def _samples(self, text: str, num_samples: int) -> np.ndarray:
        """Sample n-gram hashes using fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

        All n-grams are hashed into ``num_samples`` bins in rounds until no bin is empty. Each bin
        keeps the minimum hash from the first round that hits it.
        """
        ngrams = np.sort(_ngram_hashes(text or "\0", self.gram))
        # Number the occurrences of each n-gram, so the bound also holds for texts with few distinct n-grams.
        positions = np.arange(len(ngrams), dtype=np.uint64)
        ngrams = hash64(
            ngrams
            + positions
            - np.maximum.accumulate(positions * run_start_mask(ngrams))
            + self._salt
        )
        empty_sentinel = np.iinfo(np.uint64).max
        bins = np.full(num_samples, empty_sentinel, np.uint64)
        rounds = np.arange(1 + 4 * num_samples // len(ngrams), dtype=np.uint64)[:, None]
        while bins.max() == empty_sentinel:
            hashes = hash64(ngrams + rounds)
            bin_indices = (hashes & 0xFFFF_FFFF) * num_samples >> 32
            np.minimum.at(
                bins,
                bin_indices.view(np.int64).ravel(),
                (rounds << 44 | hashes >> 20).ravel(),
            )
            rounds += len(rounds)
        return hash64(bins)


class SharedRandomWalks:
    """The random bits and sampled walk steps shared by all texts.

    The bits are stored in a circular buffer. Each character reads it at an offset given by its
    16-bit hash (its *symbol*), and each walk starts at a different time step.
    """

    def __init__(self, seed: int) -> None:
        def random_uint64(stream: int, count: int) -> np.ndarray:
            return hash64(
                hash64(np.array([4 * seed + stream]))
                + np.arange(count, dtype=np.uint64)
            )

        self.coins = (random_uint64(0, _TAPE_LENGTH) & 1).astype(bool)
        self.start_times = np.arange(_WALKS, dtype=np.uint16) * (_TAPE_LENGTH // _WALKS)
        advance_positions = np.flatnonzero(np.tile(self.coins, 2))
        positions = np.arange(_TAPE_LENGTH)
        self._stays = (
            advance_positions[np.searchsorted(advance_positions, positions)]
            - positions
            + 1
        ).astype(np.uint16)
        self._bit_mixers = (random_uint64(1, FINGERPRINT_BITS) | 1).astype(np.uint32)
        # Each bit samples the step at its last jump within the walk, as in jump consistent hashing. That step
        # is uniformly distributed for any walk length, and usually the same for walks of similar length.
        jumps = [np.zeros(FINGERPRINT_BITS)]
        for draws in ((random_uint64(2, 80 * FINGERPRINT_BITS) >> 11) + 1).reshape(
            -1, FINGERPRINT_BITS
        ) / 2**53:
            jumps.append(
                np.minimum(np.floor((jumps[-1] + 1) / draws), _MAX_WALK_LENGTH - 1)
            )
        self._lanes = np.arange(FINGERPRINT_BITS) * _MAX_WALK_LENGTH
        self._jumps = np.unique(np.array(jumps, np.int64) + self._lanes)

    @staticmethod
    def symbols(text: str) -> np.ndarray:
        """Return a 16-bit hash of each code point."""
        return (
            np.frombuffer(text.encode("utf-32-le"), np.uint32) * np.uint32(0x9E3779B1)
            >> 16
        ).astype(np.uint16)

    def fingerprints(self, texts: list[str]) -> np.ndarray:
        """Compute fingerprints as a matrix with one row of 64-bit words per text."""
        sequences = [self.symbols(text) for text in texts]
        bitmaps = np.zeros((len(texts), FINGERPRINT_BITS // 8), np.uint8)
        for bitmap, symbols, dwell_times in zip(
            bitmaps, sequences, self.stays(sequences)
        ):
            if num_symbols := len(symbols):
                cumulative_steps = np.cumsum(dwell_times.ravel(), dtype=np.int64)
                walk_offsets = np.append(
                    0, cumulative_steps[num_symbols - 1 :: num_symbols]
                )
                walk_lengths = np.repeat(
                    np.diff(walk_offsets), FINGERPRINT_BITS // _WALKS
                )
                steps = (
                    self._jumps[
                        np.searchsorted(self._jumps, self._lanes + walk_lengths) - 1
                    ]
                    - self._lanes
                )
                steps += np.repeat(walk_offsets[:-1], FINGERPRINT_BITS // _WALKS)
                sampled_symbols = symbols[
                    np.searchsorted(cumulative_steps, steps, side="right") % num_symbols
                ]
                bitmap[:] = np.packbits(
                    (sampled_symbols + np.uint32(1)) * self._bit_mixers >= 2**31
                )
        return bitmaps.view(np.int64)

    def stays(self, sequences: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield each sequence's dwell times: the number of steps each walk (row) spends on each symbol (column).

        A walk is sequential, so the work is vectorized across sequences. Symbols are stored by
        position: all first symbols (longest sequence first), then all second symbols, and so on.
        """
        lengths = np.array([len(symbols) for symbols in sequences])
        ranks = np.argsort(np.argsort(-lengths))
        column_offsets = sizes_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        packed_states = np.empty(column_offsets[-1], np.uint64)
        for symbols, rank in zip(sequences, ranks):
            packed_states[column_offsets[: len(symbols)] + rank] = symbols * np.uint64(
                _IN_EVERY_WALK
            )
        states = packed_states.view(np.uint16)
        times = np.tile(self.start_times, len(lengths))
        for start, end in pairwise(map(int, _WALKS * column_offsets)):
            column = states[start:end]
            times = times[: end - start]
            self._stays.take(times + column, out=column, mode="clip")
            times += column
        for length, rank in zip(lengths, ranks):
            yield packed_states.take(column_offsets[:length] + rank).view(
                np.uint16
            ).reshape(length, _WALKS).T
