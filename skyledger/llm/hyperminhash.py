"""Vectorized HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The high bits of a hash select its bucket. A 16-bit register encodes each bucket's minimum hash as the number of
leading zeros and the ten bits after the leading one. A register value of 0 marks an empty bucket.
"""

import numpy as np

from skyledger.llm.arrays import offsets_to_row_indices, find_run_starts, splitmix64

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
FLOAT_BITS = 53

# Row i is the probe sequence used to find a replacement register when bucket i is empty.
DENSIFICATION_ORDER = np.argsort(
    splitmix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(BUCKETS, BUCKETS)
)


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set. Each set's hashes must be sorted in ascending order."""
    buckets = hashes >> (64 - BUCKET_BITS)
    min_indices = find_run_starts(buckets, offsets)
    fraction, exponent = np.frexp(
        (hashes[min_indices] << BUCKET_BITS >> (64 - FLOAT_BITS)) | 1
    )
    leading_zeros = FLOAT_BITS - exponent
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, BUCKETS), np.uint16)
    rows = offsets_to_row_indices(np.searchsorted(min_indices, offsets))
    registers[rows, buckets[min_indices]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Return one LSH key per ``band_width`` registers. At Jaccard similarity J, each matches with probability J ** width.

    Empty buckets are filled from the first non-empty bucket in their probe sequence (Shrivastava, "Optimal
    densification", 2017), so recall is the same for short and long texts.
    """
    values = registers.astype(np.uint64) << BUCKET_BITS | np.arange(
        BUCKETS, dtype=np.uint64
    )
    densified = values.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probes in DENSIFICATION_ORDER.T:
        if not len(rows):
            break
        probed_values = values[rows, probes[buckets]]
        densified[rows, buckets] = probed_values
        still_empty = probed_values < BUCKETS
        rows = rows[still_empty]
        buckets = buckets[still_empty]
    num_bands = BUCKETS // band_width
    keys = splitmix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for offset in range(band_width):
        keys = splitmix64(
            keys + densified[:, offset : num_bands * band_width : band_width]
        )
    return keys.view(np.int64)


def max_band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest band width whose false negative rate at ``similarity`` does not exceed ``miss_rate``."""
    widths = (
        width
        for width in range(1, 17)
        if (1 - similarity**width) ** (BUCKETS // width) <= miss_rate
    )
    return max(widths, default=1)


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of random register collisions between disjoint sets of the given sizes."""
    same_zeros_prob = (
        _leading_zero_probabilities(sizes) * _leading_zero_probabilities(other_sizes)
    ).sum(axis=1)
    return BUCKETS * same_zeros_prob / 2**MANTISSA_BITS


def estimate_jaccard(
    registers: np.ndarray,
    other_registers: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's collision-corrected Jaccard estimate and the number of buckets used to compute it."""
    num_occupied = np.count_nonzero(registers | other_registers, axis=1)
    num_matches = np.count_nonzero(registers == other_registers, axis=1) - (
        BUCKETS - num_occupied
    )
    num_occupied = np.maximum(num_occupied, 1)
    collisions = expected_collisions(sizes, other_sizes)
    return (num_matches - collisions) / (num_occupied - collisions), num_occupied


def _leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    unique_sizes, inverse = np.unique(sizes, return_inverse=True)
    survival_probs = np.exp(-np.outer(unique_sizes / BUCKETS, 0.5 ** np.arange(32)))
    return np.diff(survival_probs, axis=1)[inverse]
