"""Tests for passage deduplication, using a brute-force search for repeated word n-grams as a reference."""

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from tallydesk.llm import alignment, passages
from tallydesk.llm.alignment import (
    SourceIndex,
    mark_boundary_shingles,
    mark_rare_shingles,
    shingle_texts,
    similar_passages,
    candidate_source_spans,
)
from tallydesk.llm.compact_windows import compact_windows
from tallydesk.llm.passages import cut_repeated_passages
from tallydesk.session import session_settings
from tests.llm.corpus_data import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_words,
    tokenize_words,
)
from tests.spies import rows_shuffled


def find_duplicate_word_positions(rows: list[tuple], width: int) -> dict[int, set[int]]:
    """Return each document's positions covered by a `width`-word n-gram that also occurs under a smaller ID."""
    first_doc_by_ngram, positions = {}, {}
    for doc_id, text in sorted(rows):
        words = tokenize_words(text)
        starts = range(len(words) - width + 1)
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_ngram.setdefault(
                tuple(words[start : start + width]), doc_id
            )
            < doc_id
        ]
        positions[doc_id] = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
    return positions


def spans_to_word_positions(text: str, spans: list) -> set[int]:
    words = enumerate(re.finditer(r"[^\x20\x09-\x0D]+", text))
    return {
        pos
        for pos, word in words
        if any(start <= word.start() < end for start, end in spans)
    }


def find_near_duplicate_word_positions(
    target: list[str], source: list[str], width: int, similarity: float
) -> set[int]:
    """Return positions in `target` passages that are similar to a `source` passage and share its boundary shingles."""
    target_shingles, source_shingles = (
        [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        for words in (target, source)
    )
    matches = [
        (i, j)
        for i, shingle in enumerate(target_shingles)
        for j, candidate in enumerate(source_shingles)
        if shingle == candidate
    ]
    positions = set()
    for (start, source_start), (last, source_last) in product(matches, repeat=2):
        if (
            last + 5 - start >= width
            and source_last + 1 - source_start >= similarity * (last + 1 - start)
        ):
            target_set = set(target_shingles[start : last + 1])
            source_set = set(source_shingles[source_start : source_last + 1])
            if (
                len(target_set & source_set) / len(target_set | source_set)
                >= similarity
            ):
                positions.update(range(start, last + 5))
    return positions


def make_row_with_passage(doc_id: int, passage: list[str]) -> tuple[int, str]:
    """Build a row with the passage between a random 30-word prefix and suffix unique to this document."""
    return doc_id, " ".join(
        generate_words(30, 50_000 + doc_id)
        + passage
        + generate_words(30, 90_000 + doc_id)
    )


def collect_removed_positions(spark, rows: list[tuple]) -> dict[int, set[int]]:
    result_rows = cut_repeated_passages(make_docs_df(spark, rows)).collect()
    text_by_id = dict(rows)
    return {
        row.doc_id: spans_to_word_positions(text_by_id[row.doc_id], row.cut_spans)
        for row in result_rows
        if row.cut_words
    }


@pytest.mark.parametrize("values", [3, 2**31])
def test_compact_windows_locate_min_hash_of_every_subsequence(values):
    hashes = np.random.default_rng(0).integers(values, size=400, dtype=np.uint64) << 32
    starts = np.array([0, 5, 17, 200])
    ends = np.array([5, 17, 190, 399])
    window_starts, min_positions = compact_windows(hashes, starts, ends, 12)
    for start, end in zip(starts, ends, strict=True):
        for pos in range(start, end - 11):
            min_pos = min_positions[
                np.searchsorted(window_starts, pos, side="right") - 1
            ]
            assert (
                pos <= min_pos < pos + 12
                and hashes[min_pos] == hashes[pos : pos + 12].min()
            )
    assert len(window_starts) < 400 / 4


def test_removes_all_exact_duplicates_despite_earlier_partial_matches(spark):
    rng = random.Random(5)
    base_words = generate_words(400, seed=0)
    rows = []
    for doc_id in range(150):
        start = rng.randrange(330)
        length = 40 + min(doc_id // 4, rng.randrange(30))
        words = (
            generate_words(20, 1000 + doc_id)
            + base_words[start : start + length]
            + generate_words(9, 2000 + doc_id)
        )
        rows.append((doc_id, rng.choice([" ", "\n", " \t "]).join(words)))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = cut_repeated_passages(make_docs_df(spark, rows)).collect()
    expected = find_duplicate_word_positions(rows, 50)
    assert 30 < sum(map(bool, expected.values())) < 120
    assert {
        row.doc_id: spans_to_word_positions(rows[row.doc_id][1], row.cut_spans)
        for row in actual
    } == expected
    for row in actual:
        original = enumerate(tokenize_words(rows[row.doc_id][1]))
        assert tokenize_words(row.text) == [
            word for pos, word in original if pos not in expected[row.doc_id]
        ]
        assert row.cut_words == len(expected[row.doc_id])


def test_removes_near_duplicates_without_exact_fifty_word_match(spark):
    rows = []
    for seed in range(20):
        words = generate_words(95, seed)
        rewritten = [word if pos % 8 else "other" for pos, word in enumerate(words)]
        versions = (words, [*words[:47], "changed", *words[48:]], rewritten)
        rows += [
            (100 * variant + seed, " ".join(version))
            for variant, version in enumerate(versions)
        ]
    assert not any(find_duplicate_word_positions(rows, 50).values())
    deduplicated_variants = [
        row.doc_id // 100
        for row in cut_repeated_passages(make_docs_df(spark, rows)).collect()
        if row.cut_words
    ]
    assert set(deduplicated_variants) == {1} and len(deduplicated_variants) >= 19


@pytest.mark.parametrize(
    ("length", "removed", "added"), [(100, 5, 5), (80, 3, 3), (90, 0, 9), (100, 10, 0)]
)
def test_similarity_is_computed_over_entire_passage(spark, length, removed, added):
    rows, edit_start = [], (length - removed) // 2
    for seed in range(20):
        words = generate_words(length, seed)
        for variant, num_inserted in enumerate([None, added, added + 14]):
            doc_id = 100 * variant + seed
            replacement = (
                generate_words(num_inserted, 1000 + doc_id)
                if variant
                else words[edit_start : edit_start + removed]
            )
            rows.append(
                make_row_with_passage(
                    doc_id,
                    words[:edit_start] + replacement + words[edit_start + removed :],
                )
            )
    assert not any(find_duplicate_word_positions(rows, 50).values())
    removed_by_doc = collect_removed_positions(spark, rows)
    assert len(removed_by_doc) >= 19 and {
        doc_id // 100 for doc_id in removed_by_doc
    } == {1}
    assert all(
        positions == set(range(30, 30 + length - removed + added))
        for positions in removed_by_doc.values()
    )


def test_exact_match_is_extended_across_an_edit(spark):
    words = generate_words(300, 0)
    rows = [
        make_row_with_passage(1, words),
        make_row_with_passage(2, words[:280] + generate_words(12, 1) + words[292:]),
    ]
    assert collect_removed_positions(spark, rows) == {2: set(range(30, 330))}


def test_alignment_matches_brute_force():
    rng, num_matched = random.Random(3), 0
    for seed in range(150):
        base_words = generate_words(rng.choice([12, 25, 60]), seed)
        source = [
            word
            for word in base_words * 5
            for _ in range(rng.choice([1, 1, 12]) if seed % 2 else 1)
        ][:45]
        target = list(source)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(target))
            target[pos : pos + rng.randrange(4)] = rng.choices(
                base_words, k=rng.randrange(4)
            )
        if seed % 3 == 0:
            pos = rng.randrange(len(target))
            target[pos:pos] = [target[pos]] * rng.randrange(30)
        spans = similar_passages(
            *shingle_texts(pa.array([" ".join(target), " ".join(source)])), 25, 0.6
        )
        assert {
            pos for span in spans for pos in range(*span)
        } == find_near_duplicate_word_positions(target, source, 25, 0.6)
        num_matched += bool(spans)
    assert 50 < num_matched < 150


@pytest.mark.parametrize("quotes", [1, 2, 12])
def test_earlier_partial_matches_do_not_mask_near_duplicates(spark, quotes):
    pair_rows, partial_rows = [], []
    for seed in range(40):
        words = generate_words(50, seed)
        pair_rows += [
            make_row_with_passage(1000 + seed, words),
            make_row_with_passage(2000 + seed, [*words[:25], "changed", *words[26:]]),
        ]
        partial_rows += [
            make_row_with_passage(20 * seed + i, words[1:] if i % 2 else words[:49])
            for i in range(quotes)
        ]
    baseline = collect_removed_positions(spark, pair_rows)
    with_partials = collect_removed_positions(spark, partial_rows + pair_rows)
    assert len(baseline) >= 35 and baseline.items() <= with_partials.items()
    assert all(
        doc_id >= 2000 and positions == set(range(30, 80))
        for doc_id, positions in with_partials.items()
    )


def test_deduplication_of_edited_templates_matches_pairwise_alignment(
    spark, monkeypatch
):
    monkeypatch.setattr("tallydesk.llm.passages._TILE_BYTES", 20_000)
    rng = random.Random(7)
    versions = [generate_words(70, 0)]
    for i in range(120):
        words = list(rng.choice(versions[:25]))
        for _ in range(rng.randint(1, 3)):
            words[rng.choice([2, 9, 16, 53, 60, 67])] = f"edit{i % 30}"
        versions.append(words)
    rows = [
        make_row_with_passage(doc_id, words) for doc_id, words in enumerate(versions)
    ]
    texts = list(shingle_texts(pa.array([text for _, text in rows])))
    expected = {}
    for source_id, target_id in combinations(range(len(rows)), 2):
        for span in similar_passages(texts[target_id], texts[source_id], 50, 0.8):
            expected.setdefault(target_id, set()).update(range(*span))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_removed_positions(spark, rows) == expected
    assert {len(positions) == 70 for positions in expected.values()} == {True, False}


@pytest.mark.parametrize("period", [7, 20, 60])
def test_source_prefiltering_preserves_all_matches(period):
    rng = random.Random(period)
    base_words = generate_words(period, 0)
    versions = []
    for _ in range(40):
        words = (base_words * 9)[:60]
        for _ in range(5):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = [rng.choice(base_words)] * rng.choice(
                [0, 1, 1, 8]
            )
        versions.append(" ".join(words))
    texts = list(shingle_texts(pa.array(versions)))
    source_index = SourceIndex(pa.array(versions), 25, 0.7)
    for i, text in enumerate(texts):
        expected_spans = [
            span
            for source in texts[:i]
            for span in similar_passages(text, source, 25, 0.7)
        ]
        actual_spans = source_index.further_passages(
            text, np.zeros(len(text.shingles) + 4, bool), i
        )
        assert {pos for span in actual_spans for pos in range(*span)} == {
            pos for span in expected_spans for pos in range(*span)
        }


def test_no_boundary_shingles_for_short_or_already_removed_passages():
    (text,), positions = shingle_texts(
        pa.array([" ".join(generate_words(200, 0))])
    ), np.arange(200)
    line_doc_freqs, passage_doc_freqs = (
        np.where((positions[:196] >= 20) & (positions[:196] < end), 5000, 0)
        for end in (65, 66)
    )
    assert not mark_boundary_shingles(text, line_doc_freqs, positions, 50, 0.8).any()
    assert np.flatnonzero(
        mark_boundary_shingles(text, passage_doc_freqs, positions, 50, 0.8)
    ).tolist() == [20]
    assert not mark_boundary_shingles(
        text, passage_doc_freqs, np.r_[positions[:20], positions[70:]], 50, 0.8
    ).any()


@pytest.mark.parametrize("period", [7, 20, 60])
def test_filtering_excerpts_by_rare_shingles_preserves_all_matches(period):
    rng = random.Random(period)
    base_words = generate_words(period, 0)
    versions = []
    for doc_id in range(30):
        words = (base_words * 9)[:60]
        for _ in range(4):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = [rng.choice(base_words)] * rng.choice(
                [0, 1, 1, 8]
            )
        versions.append(make_row_with_passage(doc_id, words)[1])
    texts, excerpts = list(shingle_texts(pa.array(versions))), []
    doc_freqs = [
        sum(np.isin(text.shingles, other.values) for other in texts) for text in texts
    ]

    def find_matched_positions(text, sources) -> set[int]:
        return {
            pos
            for source in sources
            for span in similar_passages(text, source, 25, 0.7)
            for pos in range(*span)
        }

    for i, text in enumerate(texts):
        remaining_positions = {rng.randrange(30, 90) for _ in range(3)}
        rare_mask = mark_rare_shingles(
            text,
            doc_freqs[i] * (doc_freqs[i] > 1),
            np.array(sorted(remaining_positions)),
            25,
            0.7,
        )
        candidates = [
            excerpt
            for excerpt in excerpts
            if np.isin(text.shingles[rare_mask], excerpt.values).any()
        ]
        assert (
            find_matched_positions(text, candidates) & remaining_positions
            == find_matched_positions(text, texts[:i]) & remaining_positions
        )
        for start, end in candidate_source_spans(text, doc_freqs[i] > 1, 25, 0.7):
            excerpts += shingle_texts(
                pa.array([" ".join(versions[i].split()[start : end + 4])])
            )


def repeat_each_word(words: list[str], times: int) -> str:
    """Build a synthetic corrupted text by repeating each word `times` times in a row."""
    return " ".join(word for word in words for _ in range(times))


def test_skips_alignment_for_texts_sharing_only_short_repeated_word_runs(monkeypatch):
    words, alignment_calls = generate_words(8, 0), []
    monkeypatch.setattr(
        alignment,
        "similar_passages",
        lambda *args: alignment_calls.append(args) or similar_passages(*args),
    )
    source_index = SourceIndex(
        pa.array([repeat_each_word(words[::-1], 30), repeat_each_word(words[:3], 30)]),
        50,
        0.8,
    )
    (text,) = shingle_texts(pa.array([repeat_each_word(words, 30)]))
    assert list(source_index.further_passages(text, np.zeros(240, bool), 2)) == [
        (0, 90)
    ]
    assert len(alignment_calls) == 1


def test_short_repeated_word_runs_produce_no_candidates():
    (text,) = shingle_texts(pa.array([repeat_each_word(generate_words(8, 0), 30)]))
    doc_freqs = np.where(np.diff(text.bounds)[text.kinds] > 1, 5000, 0)
    assert not mark_boundary_shingles(text, doc_freqs, np.arange(240), 50, 0.8).any()
    assert not mark_rare_shingles(text, doc_freqs, np.arange(240), 50, 0.8).any()
    assert not len(candidate_source_spans(text, doc_freqs > 0, 50, 0.8))


def test_aligns_heavily_edited_copy_without_per_edit_search(monkeypatch):
    rng = random.Random(1)
    source = generate_words(300, 0)
    search_calls = []
    original_search = alignment._may_be_similar
    target = [
        f"edit{pos}" if rng.random() < 0.04 else word for pos, word in enumerate(source)
    ]
    monkeypatch.setattr(
        alignment,
        "_may_be_similar",
        lambda *args: search_calls.append(args) or original_search(*args),
    )
    spans = similar_passages(
        *shingle_texts(pa.array([" ".join(target), " ".join(source)])), 50, 0.8
    )
    assert {
        pos for span in spans for pos in range(*span)
    } == find_near_duplicate_word_positions(target, source, 50, 0.8)
    assert len(spans) > 1 and not search_calls


def test_drops_singleton_shingles_without_shuffling_one_row_per_shingle(spark):
    common_line = generate_words(6, 999)
    phrases = [generate_words(5, 500 + i) for i in range(20)]
    rows = [
        (
            doc_id,
            0,
            " ".join(common_line + generate_words(500, doc_id) + phrases[doc_id % 20]),
        )
        for doc_id in range(40)
    ]
    texts = shingle_texts(pa.array([text for _, _, text in rows]))
    doc_shingles = [
        (doc_id, shingle)
        for doc_id, text in enumerate(texts)
        for shingle in text.values
    ]
    doc_freqs = Counter(shingle for _, shingle in doc_shingles)
    shared_df = passages._shared_shingles(
        spark.createDataFrame(rows, "doc_id long, version int, text string")
    )
    assert rows_shuffled(shared_df) < len(doc_shingles) / 20
    assert sorted((row.doc_id, row.shingle) for row in shared_df.collect()) == [
        row for row in doc_shingles if doc_freqs[row[1]] > 1
    ]


def make_rows_with_notice_pairs() -> list[tuple]:
    """Build rows with unique pairs of synthetic notices, preceded by long texts quoting a few words of each notice."""
    notices = [generate_words(60, seed) for seed in range(6)]
    footer = generate_words(60, 99)
    quoted_words = [word for notice in notices for word in [*notice[:5], *notice[-5:]]]
    rows = [
        make_row_with_passage(i, quoted_words + generate_words(2000, 200 + i) + footer)
        for i in range(12)
    ]
    return rows + [
        make_row_with_passage(100 + i, first + second)
        for i, (first, second) in enumerate(product(notices, repeat=2))
    ]


def test_long_texts_sharing_only_short_phrases_are_not_replicated_to_tiles(
    spark, monkeypatch
):
    text_lengths = []
    original_align = passages._near_copies_in_tiles
    rows = make_rows_with_notice_pairs()

    def align_spy(tiles_df, *args):
        text_lengths.extend(len(row.text) for row in tiles_df.collect())
        return original_align(tiles_df, *args)

    monkeypatch.setattr(passages, "_near_copies_in_tiles", align_spy)
    removed_by_doc = collect_removed_positions(spark, rows)
    assert all(
        positions <= removed_by_doc.get(doc_id, set())
        for doc_id, positions in find_duplicate_word_positions(rows, 50).items()
    )
    assert 0 < max(text_lengths) < len(rows[0][1]) / 5


def test_tiles_are_shuffled_in_batches_without_being_split(spark, monkeypatch):
    monkeypatch.setattr(passages, "_TILE_BYTES", 500)
    monkeypatch.setattr(passages, "_LEAST_WAVE_BYTES", 1)
    columns = (
        "id AS doc_id",
        "0 AS version",
        "int(id % 2 - 1) AS part",
        "array(0L) AS homes",
        "space(100) AS text",
    )
    parts_df = spark.range(150).selectExpr(*columns)
    batches = [
        batch_df.collect()
        for batch_df in passages._iter_tile_batches(
            passages._assign_tiles(parts_df), parts_df
        )
    ]
    candidate_pairs = [
        (target.doc_id, source.doc_id)
        for batch in batches
        for target, source in product(
            [row for row in batch if row.is_open],
            [row for row in batch if not row.is_open],
        )
        if target.tile == source.tile
    ]
    assert sorted(candidate_pairs) == list(product(range(0, 150, 2), range(1, 150, 2)))
    assert max(map(len, batches)) < sum(map(len, batches)) / 2


def test_long_repetition_is_not_a_duplicate_of_its_short_phrase(spark):
    phrases = [generate_words(12, seed) for seed in range(20)]
    source_rows = [
        (i, " ".join(phrase * 2 + generate_words(40, 100 + i)))
        for i, phrase in enumerate(phrases)
    ]
    target_rows = [(100 + i, " ".join(phrase * 6)) for i, phrase in enumerate(phrases)]
    assert not any(
        row.cut_words
        for row in cut_repeated_passages(
            make_docs_df(spark, source_rows + target_rows)
        ).collect()
    )


def test_edge_case_rows(spark):
    passage, unshared_passage = (" ".join(generate_words(60, seed)) for seed in (1, 2))
    long_text = " ".join(generate_words(100_000, 3))
    cases = [
        *[(100 + i, text, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)],
        (None, passage, passage),
        *[(-1, passage, passage)] * 2,
        *[(2, f"é🙂 {passage.upper()}\nlast", "é🙂 last")] * 2,
        (2, f"another version {passage}", "another version"),
        (
            3,
            f"{unshared_passage} {unshared_passage}",
            f"{unshared_passage} {unshared_passage}",
        ),
        (4, long_text, long_text),
        (5, long_text, ""),
        (6, "la " * 20_000, "la " * 20_000),
        (7, "la " * 50 + "end", "end"),
    ]
    actual = cut_repeated_passages(
        make_docs_df(spark, [case[:2] for case in cases])
    ).collect()
    assert sorted(repr((row.doc_id, row.text)) for row in actual) == sorted(
        repr((case[0], case[2])) for case in cases
    )
    assert {row[name] for row in actual for name in CONFLICTING_COLUMNS} == {"extra"}
    assert {tuple(row.cut_spans[0]) for row in actual if row.text == "é🙂 last"} == {
        (3, 3 + len(passage))
    }


def test_empty_input(spark):
    assert cut_repeated_passages(make_docs_df(spark, [])).isEmpty()
