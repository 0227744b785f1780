"""Tests for byte-level BPE, using tiktoken as a reference and round-trip decoding."""

import hashlib
import random
from itertools import product

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import col

from tallydesk.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec
from tallydesk.llm.inputs import load, vocabulary_path
from tallydesk.llm.queries import BYTE_PAIR_RANKS, token_digests
from tests.compare import assert_same_rows
from tests.llm.corpus_data import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_words,
    generate_prose,
)

SINGLE_BYTE_RANKS = {bytes([value]): value for value in range(256)}


def make_tiktoken_encoding(codec: BytePairCodec) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


def assert_encoding_matches_tiktoken(spark, codec: BytePairCodec, texts: list) -> None:
    rows = [*enumerate(texts), *[(None, "no id"), (0, "an id again")] * 2]
    reference = make_tiktoken_encoding(codec)
    actual_df = codec.encode(make_docs_df(spark, rows)).select(
        "doc_id", "ids", codec.decode(col("ids")).alias("decoded")
    )
    assert_same_rows(
        actual_df,
        [
            (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_matches_tiktoken_on_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    code_points = [
        chr(code)
        for code in (*range(0x3100), *rng.sample(range(0xE000, 0x33000), 3000))
    ]
    mixed_texts = [
        "".join(rng.choice(["a", " ", "1", "'s", "\n", char]) for _ in range(6))
        for char in code_points
    ]
    long_texts = [
        generate_prose(100_000, 1),
        "a" * 20_001,
        " " * 5000 + "x",
        "語言模型" * 500,
    ]
    long_texts.append("".join(generate_words(400, 2)))
    codec = BytePairCodec.from_file(vocabulary_path(BYTE_PAIR_RANKS))
    assert_encoding_matches_tiktoken(
        spark, codec, [*EDGE_CASE_TEXTS, *mixed_texts, *long_texts]
    )


def test_matches_tiktoken_with_random_ranks_ties_and_unreachable_tokens(spark):
    rng = random.Random(1)
    tokens = [
        bytes(token)
        for length in range(2, 6)
        for token in product(b"ab", repeat=length)
    ]
    codec = BytePairCodec(
        SINGLE_BYTE_RANKS
        | {token: 300 + i for i, token in enumerate(rng.sample(tokens, 35))}
    )
    words = [
        "".join(rng.choices("aab", k=length)) for length in [*range(1, 140), 1000] * 2
    ]
    assert_encoding_matches_tiktoken(
        spark, codec, [*words, *(token.decode() for token in tokens)]
    )


def test_empty_input_invalid_ids_and_incomplete_vocabulary(spark):
    codec = BytePairCodec(SINGLE_BYTE_RANKS)
    assert codec.encode(make_docs_df(spark, [])).isEmpty()
    assert codec.encode(make_docs_df(spark, [(1, None)])).collect() == [(1, [], b"")]
    ids_df = spark.sql(
        "VALUES (array(195, NULL, -1, 999, 169, 255)), (NULL) AS given(ids)"
    )
    assert_same_rows(
        ids_df.select(codec.decode(col("ids"))), [(b"\xc3\xa9\xff",), (None,)]
    )
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec({b"a": 0})


def test_token_digests_match_tiktoken_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    reference = make_tiktoken_encoding(
        BytePairCodec.from_file(vocabulary_path(BYTE_PAIR_RANKS))
    )
    expected = []
    for doc_id, text in (
        load(spark, data_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array(reference.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert_same_rows(token_digests(spark, data_dir), expected)
