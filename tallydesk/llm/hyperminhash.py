"""HyperMinHash sketches, based on Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017).

The top bits of a hash select a bucket. A 16-bit register encodes each bucket's minimum hash as its leading-zero count
and the ten bits after the first set bit. This takes a quarter of the space of a MinHash value, for sets of any size.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, size, zip_with

from tallydesk.llm.expressions import bind
from tallydesk.llm.words import combine_hashes

BUCKET_BITS, MANTISSA_BITS = 7, 10
BUCKETS = 2**BUCKET_BITS

# The paper's asymptotic register collision probability for two large, disjoint sets of equal size.
_COLLISION_PROBABILITY = 0.169919487159739 / 2**MANTISSA_BITS


def compute_registers(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one row of registers per sorted set of 64-bit hashes. Empty buckets are encoded as 0."""
    hashes = np.concatenate(hash_sets)
    set_indices = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    register_indices = set_indices * BUCKETS + (hashes >> (64 - BUCKET_BITS)).view(
        np.int64
    )
    min_positions = np.flatnonzero(np.diff(register_indices, prepend=-1))
    fraction, exponent = np.frexp(
        ((hashes[min_positions] << BUCKET_BITS) | 1).astype(float)
    )
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(int)
    registers = np.zeros(len(hash_sets) * BUCKETS, np.uint16)
    registers[register_indices[min_positions]] = (
        np.maximum(64 - exponent, 0) + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(len(hash_sets), BUCKETS)


def band_width(similarity: float, false_negative_rate: float) -> int:
    """Return the largest LSH band width, in registers, that meets `false_negative_rate` at the given similarity."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (BUCKETS // width) <= false_negative_rate
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute one LSH key per band of `width` registers in each row."""
    num_bands = BUCKETS // width
    banded = _densify(registers)[:, : num_bands * width].reshape(
        len(registers), num_bands, width
    )
    keys = np.arange(1, num_bands + 1, dtype=np.uint64)
    for offset in range(width):
        keys = combine_hashes(keys, banded[:, :, offset])
    return keys


def estimated_jaccard(
    left: Column, right: Column, left_size: Column, right_size: Column
) -> Column:
    """Estimate Jaccard similarity from matching registers, corrected for collisions. Both sets must be non-empty."""
    matches = _count_register_pairs(left, right, lambda x, y: (x == y) & (x != 0))
    in_both = _count_register_pairs(left, right, lambda x, y: (x != 0) & (y != 0))
    in_either = _count_register_pairs(left, right, lambda x, y: (x != 0) | (y != 0))
    collision_prob = (
        _COLLISION_PROBABILITY
        * 4
        * left_size
        * right_size
        / F.pow(left_size + right_size, 2)
    )
    return bind(
        collision_prob, lambda prob: (matches - prob * in_both) / (1 - prob) / in_either
    )


def _count_register_pairs(left: Column, right: Column, predicate) -> Column:
    return size(array_remove(zip_with(left, right, predicate), False))


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own random probe order (Shrivastava, 2017).

    Without densification, short texts would all collide on bands of empty buckets.
    """
    bucket_ids = np.arange(BUCKETS, dtype=np.uint64)
    tagged = np.where(registers > 0, bucket_ids << 16 | registers, 0)
    densified = tagged.copy()
    rows, buckets = np.nonzero((tagged == 0) & tagged.any(axis=1, keepdims=True))
    for source_buckets in np.argsort(
        combine_hashes(bucket_ids[:, None] + 1, bucket_ids), axis=0
    ):
        fill_values = densified[rows, buckets] = tagged[rows, source_buckets[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return densified
