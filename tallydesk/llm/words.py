"""Vectorized tokenization and word hashing for batches of texts within a Spark task.

Words are split on ASCII whitespace, and A-Z are lowercased. A null text has no words.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_WORDS = 5

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 64


class TokenizedTexts(NamedTuple):
    """Concatenated word hashes for a batch of texts. Text `i` spans `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about `text_bytes` of text each to bound memory use. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // text_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce rows into batches of about `text_bytes`, for operations that benefit from larger batches."""
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches, max(text_bytes // 8, 1)):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= text_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with nulls as empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def find_word_offsets(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    codes = np.frombuffer(data, np.uint8)
    is_whitespace = (codes == 0x20) | (codes - 0x09 <= 0x0D - 0x09)
    boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True, append=True))
    return boundaries[0::2], boundaries[1::2]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize the texts and compute a 64-bit hash for each word."""
    encoded = encode_utf8(texts)
    data = b" ".join([*encoded, b" " * 8]).lower()
    starts, ends = find_word_offsets(data)
    uint64_view = sliding_uint64_view(data)
    lengths = ends - starts
    masks = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)

    hashes = mix64(
        (uint64_view[starts] & masks[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _HASH_MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            + (
                uint64_view[starts[pending] + offset]
                & masks[np.minimum(remaining_bytes, 8)]
            )
        )
        pending = pending[remaining_bytes > 8]
    for word_index in pending:
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[starts[word_index] : ends[word_index]]
        )
    return TokenizedTexts(
        hashes,
        np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in encoded])
        ),
    )


def make_span_hasher(
    hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that hashes `hashes[start:end]` for arrays of starts and ends, in O(1) per span."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_HASH_MULTIPLIER, -1, 2**64), np.uint64)
    )
    return lambda starts, ends: mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def compute_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than SHINGLE_WORDS words yields one shingle, or none if it has no words.
    """
    hashes, bounds = split_words(texts)
    word_counts = np.diff(bounds)
    widths = np.minimum(word_counts, SHINGLE_WORDS)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    starts = concat_ranges(bounds[:-1], shingle_counts)
    shingles = make_span_hasher(hashes)(
        starts, starts + np.repeat(widths, shingle_counts)
    )
    return [
        distinct(shingles[start:end])
        for start, end in pairwise(lengths_to_offsets(shingle_counts))
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(left * _HASH_MULTIPLIER + right)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 at each byte offset."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray, lengths: Iterable[int]) -> pa.ListArray:
    """Split `values` into lists of the given lengths, viewing uint64 as int64 because Spark has no unsigned types."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), signed
    )
