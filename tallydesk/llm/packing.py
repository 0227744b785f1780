"""Pack tokenized documents into training sequences, minimizing padding and document splits.

`tokenize_and_chunk` tokenizes, `pack_chunks` assigns each chunk to a sequence, and `assemble_sequences` builds the
sequences. Token ids are binary columns of little-endian uint32 values, the format that data loaders memory-map.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tallydesk.llm.words import slice_batches

MAX_SEQUENCE_LENGTH = 4096

_TOKEN_ID_DTYPE = np.dtype("<u4")
_AVG_BYTES_PER_TOKEN = 4
_MAX_CACHE_BYTES = 96 * 2**20
_ENTRY_OVERHEAD_BYTES = 150
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PUNCTUATION = ".,;:!?"
_CHUNK_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("doc_id", "copy", "start", "length", "doc_tokens")
        ),
        ("ids", pa.binary()),
    ]
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split documents longer than `capacity` into full chunks and a remainder.

    Returns one row per chunk: doc_id, copy, start, length, doc_tokens and ids. A null or empty text yields only the EOS
    token, and special token strings are encoded as ordinary text. Every row is a document, even with a null or duplicate
    id; `copy` only serves to salt rows that share an id. Other columns are ignored.

    `tokenizer_path` is a `tokenizers` JSON file. If that tokenizer drops whitespace and never merges across it,
    `word_by_word` produces the same ids several times faster by caching the ids of each word within a task.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = np.array([eos_id], _TOKEN_ID_DTYPE).tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = _word_encoder(tokenizer) if word_by_word else _text_encoder(tokenizer)
        for batch in slice_batches(batches, 4 * 2**20):
            chunks, copy_counts = [], Counter()
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(),
                encode(batch["text"].fill_null("")),
                strict=True,
            ):
                ids = np.frombuffer(text_ids + eos_bytes, _TOKEN_ID_DTYPE)
                for start in range(0, len(ids), capacity):
                    chunk = ids[start : start + capacity]
                    chunks.append(
                        (
                            doc_id,
                            copy_counts[doc_id],
                            start,
                            len(chunk),
                            len(ids),
                            chunk.tobytes(),
                        )
                    )
                copy_counts[doc_id] += 1
            yield pa.record_batch(list(zip(*chunks, strict=True)), schema=_CHUNK_SCHEMA)

    # Sort so that `copy` is deterministic when a task is retried after executor loss.
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").sortWithinPartitions(
        "doc_id", "text"
    )
    return texts.mapInArrow(tokenize_partition, from_arrow_schema(_CHUNK_SCHEMA))


def estimate_chunk_count(docs: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> int:
    """Estimate the number of chunks `tokenize_and_chunk` will produce from text sizes. A null text counts as one."""
    extra_chunks = expr(
        f"coalesce(octet_length(text), 0) div {capacity * _AVG_BYTES_PER_TOKEN}"
    )
    return docs.agg(F.sum(extra_chunks + 1)).first()[0] or 0


def pack_chunks(
    chunks: DataFrame,
    estimated_chunks: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pieces_per_group: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, replacing any existing columns with those names.

    Chunks are hashed into random groups, and each group is packed independently by first-fit decreasing. The group
    count scales with `estimated_chunks` (see `estimate_chunk_count`), so a group fits in a task for any text length.
    Random groups match the length distribution of the corpus regardless of its order or sources, so each wastes little
    more than part of its last sequence. Ties in length are broken by doc_id, copy and start. Sequence ids are unique
    but not consecutive. Empty input returns no rows.
    """
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("copy", "ascending"),
        ("start", "ascending"),
    ]

    def pack_group(group: pa.Table) -> pa.Table:
        sorted_chunks = group.sort_by(sort_keys)
        bins, offsets = first_fit(sorted_chunks["length"].to_pylist(), capacity)
        sequence_ids = pa.array(np.array(bins) + (group["_group"][0].as_py() << 32))
        packed = sorted_chunks.drop_columns("_group").append_column(
            "sequence_id", sequence_ids
        )
        return packed.append_column("offset", pa.array(offsets, pa.int64()))

    unassigned = chunks.drop("sequence_id", "offset", "_group")
    num_groups = max(1, -(-estimated_chunks // pieces_per_group))
    with_group = unassigned.withColumn(
        "_group", pmod(xxhash64(lit(seed), "doc_id", "copy", "start"), lit(num_groups))
    )
    schema = (
        StructType([*unassigned.schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return with_group.groupBy("_group").applyInArrow(pack_group, schema)


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int = 0, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence: sequence_id, `tokens` (the unpadded length), chunk `offsets` and token `ids`.

    A sequence is padded to `capacity`, unless its length is a power of two and so fills a smaller batch shape exactly.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_chunks
    )
    token_bytes = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_size = expr(
        f"int(if(bit_count(tokens) = 1, tokens, {capacity}) * {_TOKEN_ID_DTYPE.itemsize})"
    )
    padded = call_function(
        "rpad",
        token_bytes,
        padded_size,
        lit(np.array([pad_id], _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the first bin with enough free space, and return the bin indices and offsets.

    The bins are the leaves of a tournament tree whose internal nodes store the maximum free space in their subtree.
    Finding the first fit and updating its ancestors both take logarithmic time.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} tokens does not fit into {capacity}"
        )
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], list[bytes]]:
    return lambda texts: [
        np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, _TOKEN_ID_DTYPE
        ).tobytes()
        for text in texts.to_pylist()
    ]


def _word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], list[bytes]]:
    """Return an encoder that caches token ids per word and clears the cache when it exceeds `_MAX_CACHE_BYTES`."""
    cache: dict[str, bytes] = {}
    cache_bytes = 0
    model, letter_map, is_stem = (
        tokenizer.model,
        _letter_normalization_map(tokenizer),
        re.compile(f"[{_LETTERS}]+").fullmatch,
    )
    folds_case = _LETTERS.translate(letter_map) == _LETTERS.lower().translate(
        letter_map
    )

    def cache_words(words: list[str]) -> int:
        simple_words, other_words = [], []
        for word in words:
            (simple_words if letter_map and is_stem(word) else other_words).append(word)
        encoding = tokenizer.encode(
            other_words, is_pretokenized=True, add_special_tokens=False
        )
        ids = encoding.ids
        bounds = np.searchsorted(
            encoding.word_ids, np.arange(len(other_words) + 1)
        ).tolist()
        for word in simple_words:
            ids += [token.id for token in model.tokenize(word.translate(letter_map))]
            bounds.append(len(ids))
        data = np.array(ids, _TOKEN_ID_DTYPE).tobytes()
        itemsize = _TOKEN_ID_DTYPE.itemsize
        cache.update(
            zip(
                other_words + simple_words,
                (
                    data[itemsize * start : itemsize * end]
                    for start, end in pairwise(bounds)
                ),
            )
        )
        return len(data) + sum(map(len, words)) + _ENTRY_OVERHEAD_BYTES * len(words)

    def encode_words(words: pa.Array) -> pa.Array:
        nonlocal cache_bytes
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        uncached = [word for word in unique_words if word not in cache]
        cache_bytes += sum(
            cache_words(uncached[start : start + 1024])
            for start in range(0, len(uncached), 1024)
        )
        return pa.array([cache[word] for word in unique_words], pa.binary()).take(
            dict_encoded.indices
        )

    def encode_by_stem(words: pa.Array) -> pa.Array:
        is_simple = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]?$")
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        stems = pc.if_else(
            is_simple, pc.utf8_lower(stems) if folds_case else stems, words
        )
        punctuation = pc.if_else(is_simple, pc.utf8_ltrim(words, _LETTERS), "")
        return pc.binary_join_element_wise(
            encode_words(stems), encode_words(punctuation), b""
        )

    def encode(texts: pa.Array) -> list[bytes]:
        nonlocal cache_bytes
        if cache_bytes > _MAX_CACHE_BYTES:
            cache.clear()
            cache_bytes = 0
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.values.dictionary_encode()
        ids = (encode_by_stem if letter_map else encode_words)(
            dict_encoded.dictionary
        ).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    return encode


def _letter_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter to its normalized, pre-tokenized form. Those two steps take 75% of tokenization time.

    Returns an empty map unless they keep a word of these letters intact and split off trailing punctuation.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        parts = (
            tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            if tokenizer.pre_tokenizer
            else [(normalized, None)]
        )
        return [part for part, _ in parts]

    letter_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
    word = _LETTERS * 2
    is_supported = all(
        pre_tokenize(word + suffix)
        == [word.translate(letter_map), *pre_tokenize(suffix)]
        for suffix in ["", *_PUNCTUATION]
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        letter_map
        if is_supported and all(token.special for token in added_tokens)
        else {}
    )
