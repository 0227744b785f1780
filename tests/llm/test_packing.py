"""Tests for sequence packing that reconstruct each document's token IDs from the packed sequences."""

import random
import zlib
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallydesk.llm import packing
from tallydesk.llm.inputs import load, vocabulary_path
from tallydesk.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    estimate_chunk_count,
    first_fit,
    pack_chunks,
)
from tallydesk.llm.queries import PACKING_TOKENIZER, document_chunks, packed_chunks
from tallydesk.llm.shuffles import materialize_and_release_shuffles
from tests.llm.corpus_data import EDGE_CASE_TEXTS, make_docs_df, generate_prose


def compute_expected_segments(rows, file_name: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary_path(file_name))
    tokenizer.encode_special_tokens = True
    segments = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        segments += [
            (doc_id, start, len(ids), ids[start : start + capacity].tobytes())
            for start in range(0, len(ids), capacity)
        ]
    return segments


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=70))
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    bin_usage, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, used in enumerate(bin_usage) if used + length <= 16)
        expected.append((bin_index, bin_usage[bin_index]))
        bin_usage[bin_index] += length
    assert list(zip(*first_fit(lengths, 16), strict=True)) == expected


@pytest.mark.parametrize(
    ("file_name", "word_by_word"),
    [(PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)],
)
def test_every_token_is_packed_exactly_once(spark, file_name, word_by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        " \u0301a\u2003b ",
        "a " * 63,
        "a " * 64,
        *(generate_prose(n, n) for n in [*range(60), 20_000]),
    ]
    rows = [*enumerate(texts), *[(None, "no id"), (3, "x"), (3, "an id again")] * 2]
    chunks_df = tokenize_and_chunk(
        make_docs_df(spark, rows), vocabulary_path(file_name), 2, 64, word_by_word
    )
    packed_df = materialize_and_release_shuffles(
        pack_chunks(chunks_df, len(rows), capacity=64, pieces_per_group=30)
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7, capacity=64).collect()
    }

    restored, token_counts = [], defaultdict(int)
    for chunk in packed_df.orderBy("offset").collect():
        assert (
            chunk.offset == token_counts[chunk.sequence_id]
            and chunk.offset in sequences[chunk.sequence_id].offsets
        )
        token_counts[chunk.sequence_id] += chunk.length
        ids = sequences[chunk.sequence_id].ids[
            4 * chunk.offset : 4 * (chunk.offset + chunk.length)
        ]
        restored.append((chunk.doc_id, chunk.start, chunk.doc_tokens, bytes(ids)))
    assert sorted(restored, key=repr) == sorted(
        compute_expected_segments(rows, file_name, 64), key=repr
    )
    for sequence_id, num_tokens in token_counts.items():
        padding = np.frombuffer(sequences[sequence_id].ids, "<u4")[num_tokens:].tolist()
        assert num_tokens <= 64 and padding == [7] * (
            0 if num_tokens.bit_count() == 1 else 64 - num_tokens
        )


def test_sample_corpus_is_packed_with_little_padding(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    actual = packed_chunks(spark, data_dir).collect()
    rows = load(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in compute_expected_segments(rows, PACKING_TOKENIZER, 4096)
    ]
    assert sorted(
        (row.doc_id, row.start, row.doc_tokens, row.ids_crc32) for row in actual
    ) == sorted(expected)
    assert (
        len({row.sequence_id for row in actual})
        <= sum(row.length for row in actual) // 4096 + 2
    )


def test_long_documents_do_not_skew_packing_groups(spark):
    docs_df = make_docs_df(
        spark, [(1, "word " * 20_000), (2, "more " * 20_000), (3, None)]
    )
    chunks_df = tokenize_and_chunk(
        docs_df, vocabulary_path(PACKING_TOKENIZER), 2, 64, word_by_word=True
    )
    packed_rows = pack_chunks(
        chunks_df, estimate_chunk_count(docs_df, 64), capacity=64, pieces_per_group=50
    ).collect()
    group_sizes = Counter(chunk.sequence_id >> 32 for chunk in packed_rows)
    assert len(packed_rows) == 2 * 313 + 1 and max(group_sizes.values()) < 100


def test_fast_path_preserves_token_ids_for_uppercase_accents_and_trailing_punctuation():
    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_TOKENIZER))
    rng = random.Random(1)
    components = {
        name: getattr(tokenizer, name)
        for name in ("model", "normalizer", "pre_tokenizer")
    }
    tokenizer_spy = Mock(wraps=tokenizer, **components)
    encode = packing._word_encoder(tokenizer_spy)
    encode(pa.array(["Été, Straße. word Word! año"]))
    assert {
        word for call in tokenizer_spy.encode.call_args_list for word in call.args[0]
    } <= {"", ",", ".", "!"}
    alphabet = [*map(chr, range(0xA0, 0x100)), *"aZs'.,;:!?1 İΣ\u0301" * 6]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(5000)]
    assert encode(pa.array(texts)) == packing._text_encoder(tokenizer)(pa.array(texts))


def test_empty_input(spark):
    assert estimate_chunk_count(make_docs_df(spark, [])) == 0
    assert assemble_sequences(
        pack_chunks(document_chunks(make_docs_df(spark, [])), 0)
    ).isEmpty()
