"""Tests for word and shingle hashing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydesk.llm.words import slice_batches, compute_shingle_sets, split_words
from tests.llm.corpus_data import EDGE_CASE_TEXTS, tokenize_words

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x00", "\x1c", "a", "A", "é", "É", "b" * 7, "b" * 8, "c" * 60]
)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join)))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = split_words(pa.array(texts, pa.string()))
    words_per_text = [tokenize_words(text) for text in texts]
    assert list(offsets[1:] - offsets[:-1]) == list(map(len, words_per_text))
    all_words = [word for words in words_per_text for word in words]
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


def test_shingle_set_is_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS, "a b c d e a b c d e", "A  b\nc d e a b c d"]
    batch_shingles = [
        shingles.tolist() for shingles in compute_shingle_sets(pa.array(texts))
    ]
    assert batch_shingles == [
        compute_shingle_sets(pa.array([text], pa.string()))[0].tolist()
        for text in texts
    ]
    assert list(map(len, batch_shingles[:5])) == [0, 0, 0, 1, 1]
    assert batch_shingles[-1] == batch_shingles[-2] and len(batch_shingles[-1]) == 5


def test_slice_batches_preserves_every_row_exactly_once():
    batch = pa.record_batch({"text": ["a" * 25, None, "b", "c" * 9, ""]})
    slices = list(slice_batches([batch, batch.slice(0, 0)], text_bytes=10))
    assert len(slices) > 1
    assert pa.Table.from_batches(slices).to_pylist() == batch.to_pylist()
