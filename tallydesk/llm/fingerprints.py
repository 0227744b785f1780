"""Text fingerprints that sample all shingle hashes below a fixed fraction of the hash range.

All texts use the same sampling threshold, so sketch size grows with text length. Unlike fixed-size sketches, this
supports containment queries such as finding a paragraph in a book. Sketches are merged by set union. Shingles are 16
bytes with A-Z lower-cased, so scripts without spaces work too. Only sketches with the same fraction are comparable.

All public functions are column functions: they do not affect other columns or remove rows, including duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    arrow_udf,
    concat,
    conv,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
)

from tallydesk.llm.expressions import bind
from tallydesk.llm.words import (
    to_list_array,
    combine_hashes,
    distinct,
    sliding_uint64_view,
    mix64,
    encode_utf8,
)

SAMPLE_FRACTION = 1 / 32
SHINGLE_BYTES = 16

_CHUNK_BYTES = 2**16


def sketch(text: Column, fraction: float = SAMPLE_FRACTION) -> Column:
    """Return the full text's sorted, distinct 63-bit shingle hashes in the lowest `fraction` of the hash range.

    If no hash qualifies, the minimum hash is kept so that short texts remain distinguishable. A text shorter than a
    shingle is treated as a single shingle. Only empty or null texts produce an empty sketch.
    """
    max_hash = _hash_threshold(fraction)

    @arrow_udf("array<long>")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        sketches = [_compute_sketch(data, max_hash) for data in encode_utf8(texts)]
        return to_list_array(
            np.concatenate(sketches), [len(hashes) for hashes in sketches]
        )

    return sketch_texts(text)


def merge_sketches(*sketches: Column, fraction: float = SAMPLE_FRACTION) -> Column:
    """Merge several sketches into the sketch of the union of their texts' shingles."""
    max_hash = _hash_threshold(fraction)
    hashes = sort_array(array_distinct(concat(*sketches)))
    return F.filter(hashes, lambda value, index: (value <= max_hash) | (index == 0))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of `query`'s shingles that also occur in `reference`.

    An empty sketch is contained only in another empty sketch.
    """
    return _overlap_ratio(
        size(array_intersect(query, reference)), size(query), size(reference) == 0
    )


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Return 1 if both sketches are empty."""
    intersection_size = size(array_intersect(left, right))
    return bind(
        intersection_size,
        lambda count: _overlap_ratio(
            count, size(left) + size(right) - count, lit(True)
        ),
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Serialize a sketch as a string of 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def sketch_from_hex(fingerprint: Column) -> Column:
    """Parse a sketch serialized by `sketch_to_hex`."""
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))


def _overlap_ratio(count: Column, total: Column, match_if_empty: Column) -> Column:
    return when(total == 0, match_if_empty.cast("double")).otherwise(count / total)


def _hash_threshold(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    return int(fraction * 2**63) - 1


def _compute_sketch(text: bytes, max_hash: int) -> np.ndarray:
    """Sketch overlapping chunks and merge the results to limit memory use on long texts."""

    def sample_hashes(hashes: np.ndarray) -> np.ndarray:
        return hashes[hashes <= max(max_hash, hashes.min())]

    if not text:
        return np.zeros(0, np.uint64)
    data = text.lower().ljust(SHINGLE_BYTES, b"\xff")
    chunk_sketches = []
    for start in range(0, len(data) - SHINGLE_BYTES + 1, _CHUNK_BYTES):
        half_hashes = mix64(
            sliding_uint64_view(
                data[start : start + _CHUNK_BYTES + SHINGLE_BYTES - 1]
            ).copy()
        )
        chunk_sketches.append(
            sample_hashes(combine_hashes(half_hashes[:-8], half_hashes[8:]) >> 1)
        )
    return distinct(sample_hashes(np.concatenate(chunk_sketches)))
