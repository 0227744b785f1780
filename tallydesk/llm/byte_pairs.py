"""Byte-level BPE implemented with higher-order functions over a literal rank map.

A single scan pre-tokenizes the texts into words and stores them in dictionary-encoded blocks. The merges are applied
to the distinct words of the corpus with a fold, and the token ids are sent back to the blocks that use them. Only
distinct words are shuffled, never full texts or one row per occurrence.
"""

import base64
import heapq
import json
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, chain, count, pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_position,
    call_function,
    coalesce,
    col,
    flatten,
    from_json,
    get,
    lit,
    shiftleft,
    shiftright,
    size,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallydesk.llm.expressions import bind
from tallydesk.llm.parcels import (
    apply_by_address,
    task_base_address,
    map_messages,
    pack_self_message,
    message_schema,
    pack_messages,
    unpack_senders,
    unpack,
)
from tallydesk.llm.shuffles import limit_arrow_batches, materialize_and_release_shuffles
from tallydesk.llm.words import to_list_array, lengths_to_offsets, slice_batches
from tallydesk.storage.scratch import materialize_bucketed

# The split pattern that the common 50k rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ASCII_SPLIT_PATTERN = r"""(?a)'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""

_BLOCK_BYTES = 18 * 2**20
_BLOCK_WORDS = 400_000
_TEXTS_PER_BATCH = 500
_BLOCK_SCHEMA = (
    message_schema("letters", "word_lengths", "numbers", "text_lengths")
    + ", doc_id array<long>"
)
_ENCODED_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("id_bytes", pa.binary())]
)
_WORD_SCHEMA = "word binary, settled array<int>, blocks array<long>, numbers array<int>"
# The fold takes quadratic time, so words longer than this are encoded beforehand using a heap.
_MAX_FOLD_WORD_BYTES = 256
# Map lookups in Spark are linear scans, so the ranks are bucketed into this many small maps.
_NUM_MAPS = 32749
# The fold packs each part of a word into one long: the rank of merging it with the next part, its position, and its id.
_ID_BITS, _RANK_SHIFT = 20, 42
_ID = 2**_ID_BITS - 1
_NO_MERGE = 2**_ID_BITS << _RANK_SHIFT
# A sentinel that is not a token and never merges. Padding both ends of a word with it gives every part two neighbours.
_BOUNDARY_ID = _ID
_UNICODE_LETTER_PLANES = 4


class BytePairCodec:
    """A BPE encoder and decoder for vocabularies in which a token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        if (
            any(bytes([value]) not in ranks for value in range(256))
            or max(ranks.values()) >= _BOUNDARY_ID
        ):
            raise ValueError(
                f"every single byte needs a rank, and all ranks must be below {_BOUNDARY_ID}"
            )
        self.ranks = {token: rank for token, rank in ranks.items() if token}
        self.split_pattern = split_pattern

    @classmethod
    def from_file(
        cls, path: str, split_pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, split_pattern
        )

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Tokenize each row into doc_id, token `ids`, and `id_bytes` (the ids as little-endian 32-bit integers).

        There are no special tokens. A null or empty text has no ids. Merges of equal rank are applied leftmost first.
        Rows with a null or duplicate doc_id are kept, and other columns are ignored.
        """
        limit_arrow_batches(docs_df.sparkSession)
        texts_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "text")
        split_df = texts_df.mapInArrow(
            partial(_build_blocks, _make_pretokenizer(self.split_pattern)),
            _BLOCK_SCHEMA,
        )
        blocks_df = materialize_bucketed(split_df, "address", gather=False)
        requests_df = map_messages(
            partial(_send_word_requests, blocks_df.count()),
            message_schema("numbers", "letters", "word_lengths"),
            blocks_df.select("address", "letters", "word_lengths"),
        )
        words_df = apply_by_address(
            partial(_distinct_words, self.ranks), _WORD_SCHEMA, asked=requests_df
        )
        ids = coalesce("settled", self._merged(col("word"))).alias("ids")
        encoded_df = materialize_and_release_shuffles(
            words_df.select("blocks", "numbers", ids), compression="zstd"
        )
        responses_df = encoded_df.mapInArrow(
            _build_responses, message_schema("numbers", "ids", "id_counts")
        )
        grouped_blocks = blocks_df.select(
            "address", "doc_id", "numbers", "text_lengths"
        ).groupBy("address")
        return grouped_blocks.cogroup(responses_df.groupBy("address")).applyInArrow(
            _assemble_token_ids, from_arrow_schema(_ENCODED_SCHEMA)
        )

    def _merged(self, word: Column) -> Column:
        """Apply the BPE merges to a short, non-empty word and return its token ids."""
        byte_ids = _large_literal(
            [self.ranks[bytes([value])] for value in range(256)], "array<int>"
        )
        parts = transform(
            F.split(F.decode(word, "ISO-8859-1"), ""),
            lambda byte: byte_ids[F.ascii(byte)],
        )
        padded = flatten(F.array(lit([_BOUNDARY_ID]), parts, lit([_BOUNDARY_ID])))
        return bind(
            self._rank_maps(),
            lambda rank_maps: bind(padded, lambda ids: _encode_word(ids, rank_maps)),
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to bytes. Null and unknown ids are skipped, and a null array returns null."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        base64_tokens = [
            base64.b64encode(tokens.get(rank, b"")).decode()
            for rank in range(max(tokens) + 1)
        ]
        # Joining the tokens as strings copies each byte only once and does not validate the encoding.
        vocab = _large_literal(base64_tokens, "array<binary>").cast("array<string>")
        return array_join(transform(ids, lambda rank: get(vocab, rank)), "").cast(
            "binary"
        )

    def _rank_maps(self) -> Column:
        """Build bucketed maps from each mergeable token pair to its rank, bit-shifted to match the fold's state."""
        rank_maps: list[dict[int, int]] = [{} for _ in range(_NUM_MAPS)]
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                if token[:i] in self.ranks and token[i:] in self.ranks:
                    pair = self.ranks[token[:i]] << _ID_BITS | self.ranks[token[i:]]
                    rank_maps[pair % _NUM_MAPS][pair] = rank << _RANK_SHIFT
        return _large_literal(rank_maps, "array<map<string, long>>").cast(
            "array<map<long, long>>"
        )


def _large_literal(value: list, data_type: str) -> Column:
    """Build an expression that the optimizer constant-folds into one literal, avoiding a plan node per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def _encode_word(word: Column, rank_maps: Column) -> Column:
    """Apply the BPE merges to a word's parts with a fold. The minimum entry in the state identifies the next merge."""

    def get_merge_rank(left: Column, right: Column) -> Column:
        pair = shiftleft(left, _ID_BITS).bitwiseOR(right)
        return coalesce(
            bind(pair, lambda key: rank_maps[key % _NUM_MAPS][key]), lit(_NO_MERGE)
        )

    def pack_entry(part: Column, i: Column) -> Column:
        return get_merge_rank(part.cast("long"), get(word, i + 1)).bitwiseOR(
            shiftleft(i, _ID_BITS).bitwiseOR(part)
        )

    def merge(parts: Column, min_entry: Column, pos: Column) -> Column:
        token = shiftright(min_entry, _RANK_SHIFT)
        left = parts[pos - 2]
        right = parts[pos + 1]
        updated = F.array(
            get_merge_rank(left.bitwiseAND(_ID), token).bitwiseOR(
                left.bitwiseAND(2**_RANK_SHIFT - 1)
            ),
            get_merge_rank(token, right.bitwiseAND(_ID)).bitwiseOR(
                min_entry.bitwiseAND(2**_RANK_SHIFT - 1 - _ID)
            )
            + token,
        )
        return flatten(
            F.array(
                F.slice(parts, 1, pos - 2),
                updated,
                F.slice(parts, pos + 2, _MAX_FOLD_WORD_BYTES),
            )
        )

    def merge_next(parts: Column, _: Column) -> Column:
        def merge_if_possible(min_entry: Column) -> Column:
            merged = bind(
                array_position(parts, min_entry).cast("int"),
                lambda pos: merge(parts, min_entry, pos),
            )
            return call_function("if", min_entry < _NO_MERGE, merged, parts)

        return bind(array_min(parts), merge_if_possible)

    def extract_ids(parts: Column) -> Column:
        return transform(
            F.slice(parts, 2, size(parts) - 2),
            lambda part: part.bitwiseAND(_ID).cast("int"),
        )

    return aggregate(
        F.slice(word, 4, _MAX_FOLD_WORD_BYTES),
        transform(word, pack_entry),
        merge_next,
        extract_ids,
    )


def _make_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that splits text the same way as tiktoken, which defines the rank files.

    Its Unicode letter and digit tables are newer than the JVM's and may be older than those of `regex`. Characters
    missing from its tables are treated as symbols.
    """
    alnum_pattern = r"[\p{L}\p{N}]+"
    all_chars = "".join(map(chr, range(_UNICODE_LETTER_PLANES << 16)))
    alnum_chars = "".join(regex.findall(alnum_pattern, all_chars))
    byte_ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "letters", pat_str=alnum_pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    unsupported_chars = set(alnum_chars) - set(
        encoding.decode(encoding.encode_ordinary(alnum_chars))
    )
    replacements = dict.fromkeys(map(ord, unsupported_chars), "\ufffd")
    find_all = regex.compile(pattern).findall
    find_all_ascii = (
        re.compile(_ASCII_SPLIT_PATTERN).findall
        if pattern == SPLIT_PATTERN
        else find_all
    )

    def split(text: str) -> list[str]:
        if text.isascii():
            return find_all_ascii(text)
        if unsupported_chars.isdisjoint(text):
            return find_all(text)
        offsets = accumulate(
            map(len, find_all(text.translate(replacements))), initial=0
        )
        return [text[start:end] for start, end in pairwise(offsets)]

    return split


def _build_blocks(
    split: Callable[[str], list[str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block: its distinct words, most frequent first, and its texts as word indices (`numbers`)."""
    slices = slice_batches(batches)
    for address, first_batch in enumerate(slices, task_base_address()):
        vocab = defaultdict(count().__next__)
        word_indices = array("i")
        offsets = [0]
        doc_ids = []
        num_bytes = 0
        for batch in chain([first_batch], slices):
            for text in batch["text"].to_pylist():
                word_indices.extend(map(vocab.__getitem__, split(text or "")))
                offsets.append(len(word_indices))
            doc_ids += batch["doc_id"].to_pylist()
            if (num_bytes := num_bytes + batch.nbytes) >= _BLOCK_BYTES or len(
                vocab
            ) >= _BLOCK_WORDS:
                break
        word_counts = np.zeros(len(vocab), np.int64)
        np.add.at(word_counts, np.asarray(word_indices), 1)
        order = np.argsort(-word_counts, kind="stable")
        words = np.array(list(vocab), object)[order]
        block = pack_self_message(
            address,
            letters=np.frombuffer("".join(words).encode(), np.uint8),
            word_lengths=np.fromiter((len(word.encode()) for word in words), np.int64),
            numbers=np.argsort(order).astype(np.int32)[np.asarray(word_indices)],
            text_lengths=np.diff(offsets),
        )
        yield from block.append_column(
            "doc_id", pa.array([doc_ids], pa.list_(pa.int64()))
        ).to_batches()


def _send_word_requests(shards: int, address: int, block: pa.RecordBatch) -> pa.Table:
    """Hash-partition a block's words across the shards by CRC32 checksum."""
    word_bytes = unpack(block, "letters", np.uint8)
    lengths = unpack(block, "word_lengths")
    checksums = np.fromiter(
        (
            crc32(word_bytes[start:end])
            for start, end in pairwise(lengths_to_offsets(lengths))
        ),
        np.int64,
    )
    word_indices = np.arange(len(lengths), dtype=np.int32)
    return pack_messages(
        checksums % shards,
        address,
        numbers=word_indices,
        letters=to_list_array(word_bytes, lengths),
        word_lengths=lengths,
    )


def _distinct_words(ranks: dict[bytes, int], _: int, asked: pa.Table) -> pa.Table:
    """Deduplicate a shard's words and list the blocks that requested each one.

    Words that are already a token, or are too long for the fold, have their ids precomputed in `settled`.
    """
    offsets = lengths_to_offsets(unpack(asked, "word_lengths")).astype(np.int32)
    words = _as_binary(unpack(asked, "letters", np.uint8), offsets).dictionary_encode()
    order = np.argsort(words.indices, kind="stable")
    request_counts = np.bincount(words.indices)
    precomputed_ids = [
        (
            [ranks[token] for token in _byte_pair_merge(word, ranks)]
            if word in ranks or len(word) > _MAX_FOLD_WORD_BYTES
            else None
        )
        for word in words.dictionary.to_numpy(zero_copy_only=False)
    ]
    return pa.table(
        {
            "word": words.dictionary,
            "settled": pa.array(precomputed_ids, pa.list_(pa.int32())),
            "blocks": to_list_array(
                unpack_senders(asked, "word_lengths")[order], request_counts
            ),
            "numbers": to_list_array(
                unpack(asked, "numbers", np.int32)[order], request_counts
            ),
        }
    )


def _build_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        addresses, word_indices = (
            batch[name].flatten().to_numpy() for name in ("blocks", "numbers")
        )
        ids = batch["ids"].take(batch["blocks"].value_parent_indices())
        yield from pack_messages(
            addresses,
            0,
            numbers=word_indices,
            ids=ids,
            id_counts=ids.value_lengths().to_numpy(),
        ).to_batches()


def _assemble_token_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Encode each text in a block by concatenating the token ids of its words."""
    response_ids = to_list_array(
        unpack(answers, "ids", np.int32), unpack(answers, "id_counts", np.int32)
    )
    ids_by_word = response_ids.take(np.argsort(unpack(answers, "numbers", np.int32)))
    word_indices = unpack(block, "numbers", np.int32)
    text_offsets = lengths_to_offsets(unpack(block, "text_lengths"))
    doc_ids, batches = block["doc_id"][0].values, []
    for start in range(0, len(doc_ids), _TEXTS_PER_BATCH):
        batch_offsets = text_offsets[start : start + _TEXTS_PER_BATCH + 1]
        batch_ids = ids_by_word.take(word_indices[batch_offsets[0] : batch_offsets[-1]])
        ids = batch_ids.flatten().to_numpy()
        offsets = batch_ids.offsets.to_numpy()[batch_offsets - batch_offsets[0]]
        encoded = pa.ListArray.from_arrays(offsets, ids), _as_binary(ids, offsets)
        batches.append(
            pa.record_batch(
                [doc_ids.slice(start, _TEXTS_PER_BATCH), *encoded],
                schema=_ENCODED_SCHEMA,
            )
        )
    return pa.Table.from_batches(batches)


def _as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _byte_pair_merge(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Apply the same merges as the fold in O(n log n). `ends` and `starts` form a linked list of remaining parts."""
    if word in ranks:
        return [word]
    ends = list(range(1, len(word) + 2))
    starts = list(range(-1, len(word)))
    heap = [
        (ranks[word[i : i + 2]], i, i + 2)
        for i in range(len(word) - 1)
        if word[i : i + 2] in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if middle and ends[middle] == end:
            ends[start], ends[middle], starts[end] = end, 0, start
            for left, right in ((starts[start], end), (start, ends[end])):
                if left >= 0 and right <= len(word) and word[left:right] in ranks:
                    heapq.heappush(heap, (ranks[word[left:right]], left, right))
    return [word[start:end] for start, end in enumerate(ends[:-1]) if end]
