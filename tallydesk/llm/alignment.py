"""Text alignment for finding near-duplicate passages between two texts, within a single task.

A text is represented as a sequence of shingle hashes. A passage starts and ends on a shingle shared by both texts.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallydesk.llm.words import (
    SHINGLE_WORDS,
    lengths_to_offsets,
    distinct,
    slice_batches,
    concat_ranges,
    make_span_hasher,
    split_words,
)

# Floating-point tolerance, so that a passage exactly at the threshold is not rejected.
_EPSILON = 1e-6
_FIRST_OCCURRENCE_CACHE_SIZE = 2**19
_SCREENING_BATCH_SIZE = 2**16


@dataclass(frozen=True, eq=False)
class Shingled:
    """A positional index of a text's `shingles`. `kinds` maps each shingle to its index in the distinct `values`.

    The sorted positions of value `i` are `places[bounds[i] : bounds[i + 1]]`. Consecutive positions with the same value
    form a run. Derived arrays are cached because each text is aligned with many others.
    """

    shingles: np.ndarray
    values: np.ndarray
    kinds: np.ndarray
    places: np.ndarray
    bounds: np.ndarray

    @cached_property
    def opens(self) -> np.ndarray:
        """Mask of the positions that start a run."""
        is_run_start = np.ones(len(self.kinds), bool)
        is_run_start[1:] = self.kinds[1:] != self.kinds[:-1]
        return is_run_start

    @cached_property
    def is_single(self) -> np.ndarray:
        """Mask of the positions that start the only run of their shingle."""
        if len(self.values) == len(self.kinds):
            return self.opens
        return self.opens & (np.bincount(self.kinds[self.opens]) == 1)[self.kinds]

    @cached_property
    def previous(self) -> np.ndarray:
        """Position of each shingle's previous occurrence, or -1 if there is none."""
        previous = np.full(len(self.places), -1)
        previous[self.places[1:]] = self.places[:-1]
        previous[self.places[self.bounds[:-1]]] = -1
        return previous

    @cached_property
    def collapsed(self) -> tuple["Shingled", np.ndarray]:
        """The text with each run collapsed to one position, and the run boundaries as offsets into the original."""
        if self.opens.all():
            # Return a copy: a reference cycle would keep the arrays alive until the next garbage collection.
            return replace(self), np.arange(len(self.kinds) + 1)
        return _index_shingles(self.shingles[self.opens]), np.append(
            np.flatnonzero(self.opens), len(self.kinds)
        )


def shingle_texts(texts: pa.Array) -> Iterator[Shingled]:
    """Yield a shingle index for each text."""
    for batch in slice_batches([pa.record_batch({"text": texts})]):
        hashes, bounds = split_words(batch["text"])
        counts = np.maximum(np.diff(bounds) - SHINGLE_WORDS + 1, 0)
        starts = concat_ranges(bounds[:-1], counts)
        shingles = make_span_hasher(hashes)(starts, starts + SHINGLE_WORDS).view(
            np.int64
        )
        yield from (
            _index_shingles(shingles[start:end])
            for start, end in pairwise(lengths_to_offsets(counts))
        )


def similar_passages(
    text: Shingled, other: Shingled, passage_words: int, similarity: float
) -> list[tuple[int, int]]:
    """Return the word spans of `text` whose shingle Jaccard similarity to a passage of `other` reaches `similarity`.

    A passage extends from one exact match to any later one, regardless of the gap, and is scored as a whole.
    The returned spans cover all such passages and nothing else.
    """
    (text, offsets), (other, other_offsets) = text.collapsed, other.collapsed
    other_ids = np.minimum(
        np.searchsorted(other.values, text.values), len(other.values) - 1
    )
    in_other = other.values[other_ids] == text.values
    in_text = np.zeros(len(other.values), bool)
    in_text[other_ids[in_other]] = True
    is_shared = in_other[text.kinds]
    shared = np.flatnonzero(is_shared)
    width = passage_words - SHINGLE_WORDS + 1
    if not len(shared) or offsets[shared[-1] + 1] - offsets[shared[0]] < width:
        return []

    def is_near_duplicate(
        first: int, last: int, other_first: int, other_last: int
    ) -> bool:
        other_length = other_offsets[other_last + 1] - other_offsets[other_first]
        if other_length / similarity + _EPSILON < offsets[last + 1] - offsets[first]:
            return False
        in_span = _occurs_in_range(text, first, last)
        in_other_span = _occurs_in_range(other, other_first, other_last)
        overlap = np.count_nonzero(in_span[in_other] & in_other_span[in_text])
        return _is_similar(
            overlap,
            np.count_nonzero(in_span) + np.count_nonzero(in_other_span),
            similarity,
        )

    # The passage between the outermost shared shingles contains all others, so return early if it is similar.
    match_ids = other_ids[text.kinds[shared]]
    other_first = other.places[other.bounds[match_ids[0]]]
    other_last = other.places[other.bounds[match_ids[-1] + 1] - 1]
    if is_near_duplicate(shared[0], shared[-1], other_first, other_last):
        return [
            (int(offsets[shared[0]]), int(offsets[shared[-1] + 1]) + SHINGLE_WORDS - 1)
        ]
    # Position counts give an upper bound on the similarity, so few passages need an exact set comparison.
    scores = _cumulative_match_score(text, is_shared, similarity)
    min_lasts = offsets[shared + 1].searchsorted(offsets[shared] + width)
    min_lasts = min_lasts[min_lasts < len(shared)]
    suffix_max = np.maximum.accumulate(scores[shared + 1][::-1])[::-1]
    if (suffix_max[min_lasts] + _EPSILON < scores[shared[: len(min_lasts)]]).all():
        return []

    exact_matches = _maximal_matches(
        other, shared, match_ids, offsets[1:] - offsets[:-1] > 1
    )
    starts, lasts, other_starts, other_lasts = exact_matches
    ends = offsets[lasts + 1]
    min_ends = offsets[lasts] + 1
    other_ends = other_offsets[other_lasts + 1]
    other_max_ends = np.maximum.accumulate(other_ends[::-1])[::-1]
    penalties = similarity * _cumulative_unshared_count(other, in_text[other.kinds])
    best_scores = (
        np.maximum.accumulate((scores[lasts + 1] - penalties[other_lasts + 1])[::-1])[
            ::-1
        ]
        + _EPSILON
    )
    max_indices = (-best_scores).searchsorted(
        penalties[other_starts] - scores[starts], "right"
    ) - 1
    feasible = np.flatnonzero(
        (max_indices >= 0) & (ends[max_indices] >= offsets[starts] + width)
    )
    starts = starts[feasible]
    other_starts = other_starts[feasible]
    max_indices = max_indices[feasible]
    start_candidates = zip(
        starts,
        other_starts,
        offsets[starts],
        max_indices,
        ends[max_indices],
        strict=True,
    )
    lookup = _first_occurrence_lookup(text, offsets, in_other)
    other_lookup = _first_occurrence_lookup(other, other_offsets, in_text)

    spans, covered_end, rejected_keys = [], 0, set()
    for start, other_start, begin, max_idx, max_end in start_candidates:
        if covered_end == ends[-1]:
            break
        if max_end <= covered_end:
            continue
        # The bound is exact unless shingles repeat or are reordered, so try its maximum end until a start is rejected.
        if not rejected_keys and is_near_duplicate(
            start, lasts[max_idx], other_start, other_lasts[max_idx]
        ):
            spans.append((int(begin), int(max_end) + SHINGLE_WORDS - 1))
            covered_end = max_end
            continue
        max_begin = offsets[start + 1] - 1
        other_begin = other_offsets[other_start]
        min_idx = ends.searchsorted(max(begin + width, covered_end + 1))
        other_min_end = (
            other_begin
            + similarity * max(width, min_ends[min_idx] - max_begin)
            - _EPSILON
        )
        if other_max_ends[min_idx] < other_min_end:
            continue
        new = lookup(start)
        other_new = other_lookup(other_start)
        min_sizes = new.offsets.searchsorted(
            ends[min_idx]
        ), other_new.offsets.searchsorted(int(other_min_end))
        # In repetitive text, many starts are followed by the same shingle sets, so cache the rejections.
        cache_key = (new.digest, other_new.digest, *min_sizes)
        if cache_key in rejected_keys or not _may_be_similar(
            new, other_new, *min_sizes, similarity
        ):
            rejected_keys.add(cache_key)
            continue

        # Cap the length: set similarity alone would match a short phrase with a long repetition of it.
        max_lengths = (
            (other_ends[min_idx:] - other_begin) / similarity + _EPSILON
        ).astype(int)
        eligible = np.flatnonzero(
            max_lengths >= np.maximum(width, min_ends[min_idx:] - max_begin)
        )
        span_ends = np.minimum(ends[min_idx:], max_begin + max_lengths)
        span_begins = np.maximum(begin, min_ends[min_idx:] - max_lengths)
        sizes = new.offsets.searchsorted(ends[min_idx + eligible])
        other_sizes = other_new.offsets.searchsorted(other_ends[min_idx + eligible])
        max_overlaps = np.minimum(
            new.common.searchsorted(sizes), other_new.common.searchsorted(other_sizes)
        )
        end_candidates = np.flatnonzero(
            _is_similar(max_overlaps, sizes + other_sizes, similarity)
        )
        for i in end_candidates[
            np.argsort(-span_ends[eligible[end_candidates]], kind="stable")
        ]:
            span_begin = int(span_begins[eligible[i]])
            span_end = int(span_ends[eligible[i]])
            if span_end <= covered_end:
                break
            in_other_span, ids = (
                np.zeros(len(other.values), bool),
                new.kinds[: sizes[i]],
            )
            in_other_span[other_new.kinds[: other_sizes[i]]] = True
            if _is_similar(
                in_other_span[other_ids[ids[in_other[ids]]]].sum(),
                sizes[i] + other_sizes[i],
                similarity,
            ):
                spans.append((span_begin, span_end + SHINGLE_WORDS - 1))
                if span_begin <= max(begin, covered_end):
                    covered_end = span_end
    return spans


def mark_boundary_shingles(
    text: Shingled,
    holders: np.ndarray,
    retained: np.ndarray,
    passage_words: int,
    similarity: float,
) -> np.ndarray:
    """Mark shingles such that an earlier text must contain one of them for any `retained` word to be removed.

    `holders` is each shingle's document frequency, or 0 if no earlier text contains it. A near-duplicate consists
    mostly of shared shingles, and its source contains both of its boundary shingles. For every such passage with a
    retained word, the rarer of the two is marked.
    """
    shared = np.flatnonzero(holders)
    width = passage_words - SHINGLE_WORDS + 1
    buckets = np.log2(holders[shared]).astype(int)
    end_scores = _cumulative_match_score(text, holders > 0, similarity)[shared + 1]
    start_scores = end_scores - (1 - similarity) - _EPSILON
    retained = np.concatenate([[-1], retained, [len(holders) + SHINGLE_WORDS]])
    next_retained = retained[retained.searchsorted(shared)]
    last_retained = retained[retained.searchsorted(shared + SHINGLE_WORDS) - 1]
    ends_from = shared.searchsorted(
        np.maximum(shared + width - 1, next_retained - SHINGLE_WORDS + 1)
    )
    starts_until = shared.searchsorted(
        np.minimum(shared - width + 1, last_retained), "right"
    )
    is_marked = np.zeros(len(holders), bool)
    for bucket in distinct(buckets):
        suffix_max = np.maximum.accumulate(
            np.append(np.where(buckets >= bucket, end_scores, -np.inf), -np.inf)[::-1]
        )[::-1]
        prefix_min = np.minimum.accumulate(
            np.append(np.inf, np.where(buckets > bucket, start_scores, np.inf))
        )
        is_marked[
            shared[
                (buckets == bucket)
                & (
                    (suffix_max[ends_from] >= start_scores)
                    | (prefix_min[starts_until] <= end_scores)
                )
            ]
        ] = True
    return is_marked


def mark_rare_shingles(
    text: Shingled,
    holders: np.ndarray,
    retained: np.ndarray,
    passage_words: int,
    similarity: float,
) -> np.ndarray:
    """Mark shingles such that every passage that could cause a `retained` word to be removed contains one of them.

    Both ends of a near-duplicate may be common phrases, but its source also contains most of the shingles in between.
    The rarest shingles are therefore marked and treated as unshared until too few remain to form a near-duplicate.
    """
    is_remaining = holders > 0
    width = passage_words - SHINGLE_WORDS + 1
    positions = np.arange(len(holders))
    retained = np.append(retained, len(holders) + SHINGLE_WORDS)
    min_lasts = np.maximum(
        positions + width - 1,
        retained[retained.searchsorted(positions)] - SHINGLE_WORDS + 1,
    )
    while len(
        candidates := np.flatnonzero(
            is_remaining & _in_shared_passage(text, is_remaining, min_lasts, similarity)
        )
    ):
        doc_freqs = np.sort(holders[candidates])
        cutoff = doc_freqs[int((len(doc_freqs) - 1) * (1 - similarity))]
        is_remaining[
            candidates[holders[candidates] <= min(cutoff, 2 * doc_freqs[0])]
        ] = False
    return (holders > 0) & ~is_remaining


def candidate_source_spans(
    text: Shingled, is_shared: np.ndarray, passage_words: int, similarity: float
) -> np.ndarray:
    """Return the (start, end) shingle spans of `text` that cover every possible source of a near-duplicate."""
    width = int(similarity * (passage_words - SHINGLE_WORDS + 1))
    in_passage = _in_shared_passage(
        text, is_shared, np.arange(len(is_shared)) + max(width - 1, 0), similarity
    )
    return np.flatnonzero(np.diff(in_passage, prepend=False, append=False)).reshape(
        -1, 2
    )


class SourceIndex:
    """An inverted index of source texts, used to align a later text only with those that could remove more of it."""

    def __init__(self, texts: pa.Array, passage_words: int, similarity: float):
        self._texts = list(shingle_texts(texts))
        self._passage_words = passage_words
        self._similarity = similarity
        postings = []
        for source_id, source in enumerate(self._texts):
            text, offsets = source.collapsed
            singleton_counts = lengths_to_offsets(text.is_single)
            source_ids = np.full(len(text.values), source_id)
            firsts = text.places[text.bounds[:-1]]
            lasts = text.places[text.bounds[1:] - 1]
            stats = [
                singleton_counts[lasts],
                singleton_counts[firsts + 1],
                offsets[firsts],
                offsets[lasts + 1],
            ]
            postings.append(np.array([text.values, source_ids, *stats]))
        index = np.concatenate(postings, axis=1)
        index = index.take(np.argsort(index[0]), axis=1)
        # Between two shingles, a source has at least `until - since` distinct shingles, and at most
        # `end - begin` in total.
        self._values, self._owners, self._since, self._until, self._begin, self._end = (
            index
        )

    def further_passages(
        self,
        target: Shingled,
        is_removed: np.ndarray,
        count: int,
        excluded_ids: Sequence[int] = (),
    ) -> Iterator[tuple[int, int]]:
        """Yield additional spans to remove from `target`, marking them in `is_removed` in place.

        Only the first `count` sources are searched, skipping those in `excluded_ids`.
        """
        starts, ends = (
            self._values.searchsorted(target.values, side) for side in ("left", "right")
        )
        postings = concat_ranges(starts, ends - starts)
        shingle_ids = np.repeat(np.arange(len(starts)), ends - starts)
        source_ids = self._owners[postings]
        order = np.flatnonzero(
            (source_ids < count) & ~np.isin(source_ids, excluded_ids)
        )
        order = order[
            np.argsort(
                source_ids[order].astype(np.min_scalar_type(count)), kind="stable"
            )
        ]
        step = _SCREENING_BATCH_SIZE // np.count_nonzero(target.opens) + 1
        for chunk in np.split(
            order, source_ids[order].searchsorted(np.arange(step, count, step))
        ):
            if len(chunk):
                yield from self._screened(
                    target, is_removed, postings[chunk], shingle_ids[chunk]
                )

    def _screened(
        self,
        target: Shingled,
        is_removed: np.ndarray,
        postings: np.ndarray,
        shingle_ids: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        (text, offsets), width = (
            target.collapsed,
            self._passage_words - SHINGLE_WORDS + 1,
        )
        is_new_source = np.diff(self._owners[postings], prepend=-1) != 0
        is_hit = np.zeros(len(text.values), bool)
        is_hit[shingle_ids] = True
        source_ids = self._owners[postings[is_new_source]]
        rows = is_new_source.cumsum() - 1
        hits = np.flatnonzero(is_hit[text.kinds])
        matches = np.full((len(source_ids), len(text.values)), -1)
        matches[rows, shingle_ids] = postings
        matches = matches.take(text.kinds[hits], axis=1)
        is_shared = matches >= 0
        num_shared = is_shared.cumsum(axis=1)
        num_unshared = (~is_shared & text.is_single[hits]).cumsum(
            axis=1
        ) + _cumulative_unshared_count(text, is_hit[text.kinds])[hits]

        # The source passage's set size is bounded below by both its shared and its singleton shingle counts.
        # It must also meet the minimum length.
        start_scores = (
            num_shared
            - 1
            - self._similarity
            * (num_unshared + np.array([num_shared - 1, self._since[matches]]))
        )
        end_scores = num_shared - self._similarity * (
            num_unshared + np.array([num_shared, self._until[matches]])
        )
        start_scores = (
            np.where(
                is_shared,
                [*start_scores, self._begin[matches] + self._similarity * width],
                np.inf,
            )
            - _EPSILON
        )
        end_scores = np.where(is_shared, [*end_scores, self._end[matches]], -np.inf)
        suffix_max = np.maximum.accumulate(end_scores[..., ::-1], axis=2)[..., ::-1]

        def filter_candidates(indices: np.ndarray) -> np.ndarray:
            retained = np.append(np.flatnonzero(~is_removed), len(is_removed))
            begins = offsets[hits]
            last_words = np.maximum(
                begins + self._passage_words - 1,
                retained[retained.searchsorted(begins)],
            )
            ends = offsets[hits + 1].searchsorted(
                last_words - SHINGLE_WORDS + 1, "right"
            )
            ends = ends[ends < len(hits)]
            return indices[
                (
                    suffix_max[:, indices].take(ends, axis=2)
                    >= start_scores[:, indices, : len(ends)]
                )
                .all(0)
                .any(1)
            ]

        candidates = filter_candidates(np.argsort(-num_shared[:, -1]))
        while len(candidates):
            source = self._texts[source_ids[candidates[0]]]
            candidates = candidates[1:]
            spans = similar_passages(
                target, source, self._passage_words, self._similarity
            )
            if new_spans := [
                (start, end) for start, end in spans if not is_removed[start:end].all()
            ]:
                for start, end in new_spans:
                    is_removed[start:end] = True
                candidates = filter_candidates(candidates)
                yield from new_spans


class _FirstOccurrences(NamedTuple):
    """The first occurrence of each shingle from a given position on. `common` indexes those shared by both texts."""

    offsets: np.ndarray
    kinds: np.ndarray
    common: np.ndarray
    digest: int


def _first_occurrence_lookup(
    text: Shingled, offsets: np.ndarray, is_shared: np.ndarray
) -> Callable[[int], _FirstOccurrences]:
    @lru_cache(_FIRST_OCCURRENCE_CACHE_SIZE // len(text.values) + 1)
    def get_first_occurrences(start: int) -> _FirstOccurrences:
        positions = start + np.flatnonzero(text.previous[start:] < start)
        ids = text.kinds[positions]
        return _FirstOccurrences(
            offsets[positions],
            ids,
            np.flatnonzero(is_shared[ids]),
            xxh3_64_intdigest(ids),
        )

    return get_first_occurrences


def _may_be_similar(
    new: _FirstOccurrences,
    other_new: _FirstOccurrences,
    least: int,
    other_least: int,
    similarity: float,
) -> bool:
    """Return False if no sets of at least these sizes can reach `similarity`, even if all shared shingles match."""
    count = min(len(new.common), len(other_new.common))
    sizes = np.maximum(new.common[:count] + 1, least) + np.maximum(
        other_new.common[:count] + 1, other_least
    )
    return _is_similar(np.arange(1, count + 1), sizes, similarity).any()


def _index_shingles(shingles: np.ndarray) -> Shingled:
    positions = np.argsort(shingles)
    sorted_shingles = shingles[positions]
    is_new = np.ones(len(positions) + 1, bool)
    ids = np.empty_like(positions)
    is_new[1:-1] = sorted_shingles[1:] != sorted_shingles[:-1]
    ids[positions] = is_new[:-1].cumsum() - 1
    if not is_new.all():
        positions = np.sort(ids[positions] << 32 | positions) & 2**32 - 1
    return Shingled(
        shingles, sorted_shingles[is_new[:-1]], ids, positions, np.flatnonzero(is_new)
    )


def _occurs_in_range(text: Shingled, first: int, last: int) -> np.ndarray:
    """Return a mask of the text's distinct values that occur between positions `first` and `last`, inclusive."""
    occurs = np.zeros(len(text.values), bool)
    occurs[text.kinds[first : last + 1]] = True
    return occurs


def _maximal_matches(
    other: Shingled, shared: np.ndarray, match_ids: np.ndarray, is_repeat: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted first and last positions of a text's maximal exact matches, then their counterparts in `other`.

    `shared` holds the positions whose shingle also occurs in `other`, and `match_ids` their indices in `other.values`.
    A run of a repeated shingle may be longer than its counterpart, so it is treated as a separate match.
    """
    entries = other.bounds[match_ids]
    if (other.bounds[match_ids + 1] - entries == 1).all():
        other_positions = other.places[entries]
        can_extend = ~is_repeat[shared]
        breaks = np.ones(len(shared) + 1, bool)
        breaks[1:-1] = ~(
            (np.diff(shared) == 1)
            & (np.diff(other_positions) == 1)
            & can_extend[1:]
            & can_extend[:-1]
        )
        return (
            shared[breaks[:-1]],
            shared[breaks[1:]],
            other_positions[breaks[:-1]],
            other_positions[breaks[1:]],
        )

    def find_boundaries(step: int) -> tuple[np.ndarray, np.ndarray]:
        # Sort by (shingle, neighbour) so that positions where a match only continues are skipped without a scan.
        radix = len(other.values) + 2
        neighbours = np.full(len(is_repeat) + 1, radix - 1)
        neighbours[shared] = np.where(is_repeat[shared], radix - 1, match_ids)
        keys = (
            other.kinds[other.places] * radix
            + np.append(other.kinds, radix - 2)[other.places + step]
        )
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        queries = match_ids * radix + np.where(
            is_repeat[shared], radix - 1, neighbours[shared + step]
        )
        firsts = np.stack(
            [other.bounds[match_ids], keys.searchsorted(queries, "right")], axis=1
        ).ravel()
        counts = (
            np.stack(
                [keys.searchsorted(queries), other.bounds[match_ids + 1]], axis=1
            ).ravel()
            - firsts
        )
        return (
            shared.repeat(2).repeat(counts),
            other.places[order[concat_ranges(firsts, counts)]],
        )

    (starts, other_starts), (lasts, other_lasts) = find_boundaries(-1), find_boundaries(
        1
    )
    return starts, lasts, other_starts, other_lasts


def _in_shared_passage(
    text: Shingled, is_shared: np.ndarray, min_lasts: np.ndarray, similarity: float
) -> np.ndarray:
    """Return a mask of the positions in a mostly shared passage extending from some `i` to at least `min_lasts[i]`."""
    shared = np.flatnonzero(is_shared)
    end_scores = _cumulative_match_score(text, is_shared, similarity)[shared + 1]
    max_scores = np.maximum.accumulate(end_scores[::-1])
    lasts = shared[
        len(shared)
        - 1
        - max_scores.searchsorted(end_scores - (1 - similarity) - _EPSILON)
    ]
    max_lasts = np.full(len(is_shared), -1)
    max_lasts[shared] = np.where(lasts >= min_lasts[shared], lasts, -1)
    return np.maximum.accumulate(max_lasts) >= np.arange(len(max_lasts))


def _cumulative_match_score(
    text: Shingled, is_shared: np.ndarray, similarity: float
) -> np.ndarray:
    """Return a cumulative score with no net decrease across a similar passage. Each run counts once, as in a set."""
    return (1 - similarity) * lengths_to_offsets(
        is_shared & text.opens
    ) - similarity * _cumulative_unshared_count(text, is_shared)


def _cumulative_unshared_count(text: Shingled, is_shared: np.ndarray) -> np.ndarray:
    """Return a cumulative count of unshared shingles, excluding recurring ones as a set would count them only once."""
    return lengths_to_offsets(~is_shared & text.is_single)


def _is_similar(
    overlap: np.ndarray, total_size: np.ndarray, similarity: float
) -> np.ndarray:
    return overlap >= similarity * (total_size - overlap) - _EPSILON
