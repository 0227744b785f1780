"""MinHash signatures for all subsequences of a text, computed without enumerating them.

This follows Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model Memorization
Evaluation" (2023). A token is the shingle that starts at a word. In the Cartesian tree of the tokens' hashes, each
node is the MinHash of exactly those subsequences that contain it and stay within its subtree: its compact window.
"""

from typing import NamedTuple

import numpy as np

from tallydesk.llm.words import (
    SHINGLE_WORDS,
    TokenizedTexts,
    combine_hashes,
    distinct,
    mix64,
    make_span_hasher,
)

HASHES_PER_BAND = 2

_LOW_BITS_MASK = 2**32 - 1
_HASH_MULTIPLIER = 0x9E3779B1


class Cells(NamedTuple):
    """Word spans [`start`, `end`) of a `text` whose subsequences share the same `signature` in an LSH band."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    band: np.ndarray
    signature: np.ndarray
    digest: np.ndarray


def compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the compact windows of at least `width` tokens in each span `hashes[start:end]`, about two per `width`.

    Returns the start of each window's first `width`-token subsequence and the position of its MinHash. The trees of all
    spans are built together, one level at a time. `hashes` must extend past the last end.
    """
    # Break ties by hashed position within the span, which keeps the tree shallow for repetitive text.
    span_starts = np.zeros(len(hashes), np.int64)
    is_wide_enough = ends - starts >= width
    left = starts[is_wide_enough]
    right = ends[is_wide_enough]
    span_starts[left] = left
    span_starts = np.maximum.accumulate(span_starts)
    positions = (np.arange(len(hashes)) - span_starts).view(np.uint64)
    keys = (hashes >> 32 << 32) | (positions * _HASH_MULTIPLIER & _LOW_BITS_MASK)

    window_starts = [left[:0]]
    min_positions = [left[:0]]
    while len(left):
        min_keys = np.minimum.reduceat(keys, _interleave(left, right))[::2]
        min_pos = span_starts[left] + (
            min_keys * pow(_HASH_MULTIPLIER, -1, 2**32) & _LOW_BITS_MASK
        ).view(np.int64)
        window_starts.append(np.maximum(left, min_pos - width + 1))
        min_positions.append(min_pos)
        left = _interleave(left, min_pos + 1)
        right = _interleave(min_pos, right)
        is_wide_enough = right - left >= width
        left = left[is_wide_enough]
        right = right[is_wide_enough]
    return np.sort(np.concatenate(window_starts)), np.sort(
        np.concatenate(min_positions)
    )


def signature_cells(words: TokenizedTexts, passage_words: int, num_bands: int) -> Cells:
    """Compute each band's cells as the interval join of its hash functions' compact windows.

    Every span of `passage_words` words lies in one cell per band, whose signature depends only on that span. The digest
    is a hash of all words in the cell.
    """
    hashes, bounds = words
    hash_spans = make_span_hasher(hashes)
    positions = np.arange(len(hashes))
    tokens = hash_spans(positions, np.minimum(positions + SHINGLE_WORDS, len(hashes)))
    token_ends = bounds[1:] - SHINGLE_WORDS + 1
    width = passage_words - SHINGLE_WORDS + 1

    def build_band_cells(band: int) -> Cells:
        seeds = range(band * HASHES_PER_BAND, (band + 1) * HASHES_PER_BAND)
        windows = [
            compact_windows(mix64(tokens + seed), bounds[:-1], token_ends, width)
            for seed in seeds
        ]
        start = distinct(
            np.concatenate([window_starts for window_starts, _ in windows])
        )
        text_idx = np.searchsorted(bounds, start, side="right") - 1
        end = np.minimum(
            np.append(start, len(hashes))[1:] - 1 + passage_words, bounds[text_idx + 1]
        )
        signature = np.full(len(start), band, np.uint64)
        for window_starts, min_positions in windows:
            signature = combine_hashes(
                signature,
                tokens[
                    min_positions[
                        np.searchsorted(window_starts, start, side="right") - 1
                    ]
                ],
            )
        offset = bounds[text_idx]
        return Cells(
            text_idx,
            start - offset,
            end - offset,
            np.full(len(start), band),
            signature,
            hash_spans(start, end),
        )

    return Cells(
        *map(np.concatenate, zip(*map(build_band_cells, range(num_bands)), strict=True))
    )


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.stack([even, odd], axis=1).ravel()
