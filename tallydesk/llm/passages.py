"""Deduplicate passages across documents, keeping only the first occurrence of each.

1. Compact windows group each text's subsequences into cells that share a signature (`compact_windows`).
2. Cells are bucketed by signature, and each is compared with its source, the first cell in the bucket.
3. A cell with the same digest as its source is an exact duplicate. For the rest, runs (word n-grams) are matched
   exactly against the source and against each other.
4. The text of each cell is aligned with that of its source, and whole passages are verified (`alignment`).
5. The other documents in a bucket are also aligned with each other: all pairs in a small bucket, and in a hot bucket
   only the pairs whose shared shingles could yield additional duplicate spans.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_xor,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallydesk.functions.columns import total
from tallydesk.functions.frames import union_by_name
from tallydesk.llm.alignment import (
    Shingled,
    SourceIndex,
    mark_boundary_shingles,
    mark_rare_shingles,
    shingle_texts,
    similar_passages,
    candidate_source_spans,
)
from tallydesk.llm.compact_windows import signature_cells
from tallydesk.llm.shuffles import (
    salted_join,
    materialize_and_release_shuffles,
    with_group_aggregates,
    filter_by_keys,
)
from tallydesk.llm.words import (
    SHINGLE_WORDS,
    to_list_array,
    lengths_to_offsets,
    distinct,
    coalesce_batches,
    slice_batches,
    concat_ranges,
    make_span_hasher,
    split_words,
    find_word_offsets,
)
from tallydesk.operators.joins import join_summary
from tallydesk.session import get_task_count

# `version` is a hash of the text that distinguishes rows with the same id.
_DOCUMENT_KEYS = ["doc_id", "version"]
_SPAN_COLUMNS = [*_DOCUMENT_KEYS, "start", "end"]
_PAIR_KEYS = [*_DOCUMENT_KEYS, "source_id", "source_version"]
# For an excerpt, `part` is its starting word offset.
_PART_KEYS = [*_DOCUMENT_KEYS, "part"]
_TARGET_TEXT_PART = -1
_CELL_SCHEMA = "doc_id long, version int, start int, end int, first_band boolean, signature long, digest long"
_SEGMENT_SCHEMA = "doc_id long, version int, start int, signature long, is_source boolean, runs array<long>"
_SPAN_SCHEMA = "doc_id long, version int, start int, end int"
# Buckets with up to this many cells are compared pairwise. Larger ones are hot buckets, whose pairs are pruned first.
_SMALL_CELL_COUNT = 8
_BLOCK_BYTES = 16 * 2**20
_SHARDS_PER_BLOCK = 2
_TILE_BYTES = 2**20
# Shuffle budget per batch of tiles: a multiple of the size of the parts being replicated, and a minimum in bytes.
_WAVE_COPIES, _LEAST_WAVE_BYTES = 4, 2**27
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_EXCERPT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "version": "int32",
        "part": "int32",
        "homes": pa.list_(pa.int64()),
        "text": "string",
    }
)


def cut_repeated_passages(
    docs: DataFrame, passage_words: int = 50, similarity: float = 0.8, bands: int = 3
) -> DataFrame:
    """Remove passages of at least `passage_words` words that also occur in a document with a smaller id.

    Matching ignores whitespace and ASCII case. Every exact duplicate is removed. A near duplicate is removed if it
    starts and ends like an earlier passage, their five-word shingles have a Jaccard similarity of at least `similarity`,
    and they share a signature, which is more likely with more `bands`. Duplicates within one document are kept.

    All rows are kept, even if their text becomes empty. Null and short texts are unchanged, and rows with a null id are
    excluded from matching. Rows with the same id are not deduplicated against each other. Adds or replaces two columns:
    `cut_words`, and `cut_spans` (end-exclusive code point offsets into the original text). Other columns are preserved.
    """
    row = col("row")
    for name in ("text", "cut_words", "cut_spans"):
        row = row.withField(name, col(f"cut.{name}"))
    return (
        _with_cuts(docs, passage_words, similarity, bands)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_repeated_passages(
    docs: DataFrame, passage_words: int = 50, similarity: float = 0.8, bands: int = 3
) -> DataFrame:
    """Like `cut_repeated_passages`, but keep only the input columns and drop rows whose entire text was removed."""
    row = col("row").withField("text", col("cut.text"))
    # A filter would be pushed below the projection and evaluate the UDF twice for every text.
    remaining_rows = inline(
        when(expr("cut.cut_words = 0 OR cut.text != ''"), array(row))
    )
    return _with_cuts(docs, passage_words, similarity, bands).select(remaining_rows)


def _with_cuts(
    docs: DataFrame, passage_words: int, similarity: float, bands: int
) -> DataFrame:
    """Return each input `row`, as a struct to avoid column name collisions, with its deduplication result in `cut`."""
    if passage_words < SHINGLE_WORDS or bands < 1:
        raise ValueError(
            f"passages need at least {SHINGLE_WORDS} words, and signatures at least one band"
        )
    texts = docs.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "hash(text) AS version", "text"
    )
    duplicate_spans = _find_duplicate_spans(texts, passage_words, similarity, bands)
    rows = docs.select(
        "doc_id", F.hash("text").alias("version"), struct("*").alias("row")
    )
    return rows.join(duplicate_spans, _DOCUMENT_KEYS, "left").select(
        "row", _remove_spans(col("row.text"), col("spans")).alias("cut")
    )


def _find_duplicate_spans(
    texts: DataFrame, passage_words: int, similarity: float, bands: int
) -> DataFrame:
    """Return a materialized table of duplicate word `spans` for each document that has any. Spans may overlap."""
    shared_cells = materialize_and_release_shuffles(
        _shared_cells(texts, passage_words, bands)
    )
    first_cell = F.min(struct(*_SPAN_COLUMNS, "digest"))
    aggregates = {"source": first_cell, "last_id": F.max("doc_id"), "cells": count("*")}
    with_source = with_group_aggregates(
        shared_cells, ["signature"], ["doc_id"], "source.doc_id < last_id", **aggregates
    )
    candidates = with_source.where(
        "digest != source.digest OR doc_id > source.doc_id OR version != source.version"
    )
    # Each band covers every run of words, so the first band is enough to find exact duplicates.
    needs_run_matching = expr("digest != source.digest AND first_band")
    matched = materialize_and_release_shuffles(
        candidates.select(
            *_SPAN_COLUMNS,
            "cells",
            expr("digest = source.digest AND doc_id > source.doc_id").alias("copied"),
            when(needs_run_matching, col("source").dropFields("digest")).alias(
                "source"
            ),
            when(needs_run_matching | expr("cells > 2"), col("signature")).alias(
                "signature"
            ),
            col("source.doc_id").alias("source_id"),
            col("source.version").alias("source_version"),
        )
    )
    segments = materialize_and_release_shuffles(
        _build_segments(matched.where("source IS NOT NULL"), texts, passage_words)
    )
    exact_spans = [
        matched.where("copied"),
        _match_source_runs(segments, passage_words),
        _find_duplicate_runs(segments, passage_words),
    ]

    non_source_cells = matched.where(
        "cells > 2 AND (doc_id > source_id OR version != source_version)"
    )
    small_buckets = non_source_cells.where(f"cells <= {_SMALL_CELL_COUNT}").select(
        "signature", *_DOCUMENT_KEYS
    )
    bucket_sources = small_buckets.toDF("signature", "source_id", "source_version")
    pairs = union_by_name(
        [
            matched.select(*_PAIR_KEYS),
            small_buckets.join(bucket_sources, "signature").select(*_PAIR_KEYS),
        ]
    )
    known_spans = materialize_and_release_shuffles(
        _group_spans(
            [
                *exact_spans,
                _find_near_duplicate_spans(pairs, texts, passage_words, similarity),
            ]
        )
    )
    return _add_hot_bucket_spans(
        known_spans,
        non_source_cells.where(f"cells > {_SMALL_CELL_COUNT}"),
        texts,
        passage_words,
        similarity,
    )


def _add_hot_bucket_spans(
    known_spans: DataFrame,
    hot_cells: DataFrame,
    texts: DataFrame,
    passage_words: int,
    similarity: float,
) -> DataFrame:
    """Extend `known_spans` with the spans that aligning each hot-bucket text with every earlier one would find.

    The texts containing a shingle form its posting list (`circle`). A text is compared only against the posting lists
    that a source of additional spans would have to be in. There are none if it only contains a short common line, or
    if all of its shared content is already covered.
    """
    if hot_cells.isEmpty():
        return known_spans
    # Later exact copies of a text are already fully covered, and as sources they add nothing over the first copy.
    hot_texts = filter_by_keys(texts, hot_cells.select("doc_id").distinct())
    texts = materialize_and_release_shuffles(
        hot_texts.groupBy("version", "text").agg(F.min("doc_id").alias("doc_id"))
    )
    aggregates = {
        "first": F.min("doc_id"),
        "holders": count("*"),
        "circle": bit_xor(xxhash64(*_DOCUMENT_KEYS)),
    }
    postings = with_group_aggregates(
        materialize_and_release_shuffles(_shared_shingles(texts)),
        ["shingle"],
        ["doc_id"],
        "holders > 1",
        **aggregates,
    )
    shared = collect_list(struct("shingle", "holders", "circle", "first"))
    texts_with_stats = materialize_and_release_shuffles(
        postings.groupBy(*_DOCUMENT_KEYS)
        .agg(shared.alias("shared"))
        .join(texts, _DOCUMENT_KEYS)
    )

    def find_posting_lists(targets: DataFrame, spans: DataFrame) -> DataFrame:
        return materialize_and_release_shuffles(
            _candidate_posting_lists(
                targets.join(spans, _DOCUMENT_KEYS, "left"), passage_words, similarity
            )
        )

    posting_lists = find_posting_lists(texts_with_stats, known_spans)
    if posting_lists.isEmpty():
        return known_spans
    # Align against the first target of each `home` up front, so its near duplicates need no pairwise comparison.
    target_groups = posting_lists.select(*_DOCUMENT_KEYS, "home").distinct()
    with_representative = with_group_aggregates(
        target_groups, ["home"], ["doc_id"], first=F.min(struct(*_DOCUMENT_KEYS))
    )
    pairs = with_representative.selectExpr(
        *_DOCUMENT_KEYS, "first.doc_id AS source_id", "first.version AS source_version"
    )
    known_spans = _union_spans(
        known_spans, _find_near_duplicate_spans(pairs, texts, passage_words, similarity)
    )
    posting_lists = find_posting_lists(
        filter_by_keys(texts_with_stats, posting_lists.select("doc_id").distinct()),
        known_spans,
    )
    if posting_lists.isEmpty():
        return known_spans
    parts = materialize_and_release_shuffles(
        _parts_to_align(
            posting_lists, texts_with_stats, known_spans, passage_words, similarity
        )
    )
    tile_batches = _iter_tile_batches(
        materialize_and_release_shuffles(_assign_tiles(parts)), parts
    )
    return _union_spans(
        known_spans,
        union_by_name(
            materialize_and_release_shuffles(
                _near_copies_in_tiles(batch, passage_words, similarity)
            )
            for batch in tile_batches
        ),
    )


def _union_spans(known_spans: DataFrame, new_spans: DataFrame) -> DataFrame:
    return materialize_and_release_shuffles(
        _group_spans([known_spans.select(*_DOCUMENT_KEYS, inline("spans")), new_spans])
    )


def _shingle_stats(text: Shingled, shared: pa.ListScalar) -> np.ndarray:
    """Return each shingle's document frequency, posting list id and minimum doc id, or zeros if it is not shared."""
    shingles, *stats = map(np.asarray, shared.values.flatten())
    stats_by_value = np.zeros((len(stats), len(text.values)), np.int64)
    stats_by_value[:, text.values.searchsorted(shingles)] = stats
    return stats_by_value[:, text.kinds]


def _candidate_posting_lists(
    texts_with_stats: DataFrame, passage_words: int, similarity: float
) -> DataFrame:
    """For each text, select posting lists such that any source of additional spans must be in at least one.

    `circle` identifies the posting list, and `home`, its minimum doc id, is the group id used for alignment.
    """

    def select_smallest_lists(
        doc_id: int, text: Shingled, shared: pa.ListScalar, spans: pa.ListScalar
    ) -> tuple[np.ndarray, ...]:
        doc_freqs, list_ids, min_doc_ids = _shingle_stats(text, shared)
        filter_args = (
            text,
            doc_freqs * (min_doc_ids < doc_id),
            np.flatnonzero(~_span_word_mask(text, spans)),
            passage_words,
            similarity,
        )
        positions = np.flatnonzero(mark_rare_shingles(*filter_args))
        if len(positions):
            candidates = (
                positions,
                np.flatnonzero(mark_boundary_shingles(*filter_args)),
            )
            deduplicated = [
                marked[np.unique(list_ids[marked], return_index=True)[1]]
                for marked in candidates
            ]
            positions = min(deduplicated, key=lambda marked: doc_freqs[marked].sum())
        return list_ids[positions], min_doc_ids[positions]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches(batches):
            selected = map(
                select_smallest_lists,
                rows["doc_id"].to_pylist(),
                shingle_texts(rows["text"]),
                rows["shared"],
                rows["spans"],
            )
            list_ids, group_ids = zip(*selected, strict=True)
            yield _per_document(rows, "circle", list_ids).append_column(
                "home", pa.array(np.concatenate(group_ids))
            )

    return texts_with_stats.mapInArrow(
        search_partition, "doc_id long, version int, circle long, home long"
    )


def _parts_to_align(
    posting_lists: DataFrame,
    texts_with_stats: DataFrame,
    known_spans: DataFrame,
    passage_words: int,
    similarity: float,
) -> DataFrame:
    """Return target texts with their `spans`, and distinct candidate source excerpts, each with its groups (`homes`)."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches(batches):
            excerpts = []
            for row, text in enumerate(shingle_texts(rows["text"])):
                doc_freqs, list_ids, min_doc_ids = _shingle_stats(
                    text, rows["shared"][row]
                )
                is_requested = np.isin(list_ids, rows["wanted"][row].values)
                data = rows["text"][row].as_py().encode()
                doc_key = [rows[name][row].as_py() for name in _DOCUMENT_KEYS]
                word_starts, word_ends = find_word_offsets(data)
                for start, end in candidate_source_spans(
                    text, doc_freqs > 0, passage_words, similarity
                ):
                    if len(
                        group_ids := distinct(
                            min_doc_ids[start:end][is_requested[start:end]]
                        )
                    ):
                        excerpt = data[
                            word_starts[start] : word_ends[end + SHINGLE_WORDS - 2]
                        ]
                        excerpts.append((*doc_key, start, group_ids, excerpt.decode()))
            if excerpts:
                yield pa.record_batch(
                    list(zip(*excerpts, strict=True)), schema=_EXCERPT_SCHEMA
                )

    postings = texts_with_stats.select(
        *_DOCUMENT_KEYS, explode(array_distinct("shared.circle")).alias("circle")
    )
    max_target_ids = posting_lists.groupBy("circle").agg(
        F.max("doc_id").alias("last_open")
    )
    source_postings = join_summary(postings, max_target_ids, "circle").where(
        "doc_id < last_open"
    )
    requested_lists = source_postings.groupBy(*_DOCUMENT_KEYS).agg(
        collect_list("circle").alias("wanted")
    )
    sources = texts_with_stats.join(requested_lists, _DOCUMENT_KEYS).mapInArrow(
        extract_excerpts, from_arrow_schema(_EXCERPT_SCHEMA)
    )
    distinct_sources = (
        sources.groupBy("text")
        .agg(F.min(struct(*_PART_KEYS, "homes")).alias("first"))
        .select("first.*", "text")
    )
    targets = posting_lists.groupBy(*_DOCUMENT_KEYS).agg(
        collect_set("home").alias("homes"), lit(_TARGET_TEXT_PART).alias("part")
    )
    return union_by_name(
        [
            distinct_sources,
            targets.join(texts_with_stats.drop("shared"), _DOCUMENT_KEYS).join(
                known_spans, _DOCUMENT_KEYS, "left"
            ),
        ]
    )


def _assign_tiles(parts: DataFrame) -> DataFrame:
    """Assign tiles so that each target-excerpt pair in a group shares one `tile`. Tiles do not grow with the bucket."""
    size_exprs = (
        f"part = {_TARGET_TEXT_PART} AS is_open",
        "octet_length(text) AS bytes",
        "explode(homes) AS home",
    )
    grid_dims = {
        "height": expr(f"ceil(sum(if(is_open, bytes, 0)) / {_TILE_BYTES})"),
        "width": expr(f"ceil(sum(if(is_open, 0, bytes)) / {_TILE_BYTES})"),
    }
    row = "pmod(xxhash64(doc_id), height)"
    column = "pmod(xxhash64(doc_id, part), width)"
    row_tiles = f"sequence({row} * width, ({row} + 1) * width - 1)"
    column_tiles = f"sequence({column}, height * width - 1, width)"
    part_sizes = materialize_and_release_shuffles(
        parts.selectExpr(*_PART_KEYS, *size_exprs)
    )
    grid = with_group_aggregates(
        part_sizes, ["home"], ["doc_id"], "height > 0 AND width > 0", **grid_dims
    )
    return grid.selectExpr(
        "home",
        *_PART_KEYS,
        "is_open",
        "bytes",
        f"explode(if(is_open, {row_tiles}, {column_tiles})) AS tile",
    )


def _iter_tile_batches(tiles: DataFrame, parts: DataFrame) -> Iterator[DataFrame]:
    """Yield batches of tiles with their texts, keeping disk usage proportional to `parts` regardless of replication."""
    (replicated_bytes,), (part_bytes,) = (
        tiles.agg(total("bytes")).first(),
        parts.selectExpr("sum(octet_length(text))").first(),
    )
    num_batches = (
        int(replicated_bytes // max(_WAVE_COPIES * part_bytes, _LEAST_WAVE_BYTES)) + 1
    )
    for batch_id in range(num_batches):
        yield tiles.where(
            f"pmod(xxhash64(home, tile), {num_batches}) = {batch_id}"
        ).join(parts, _PART_KEYS)


def _near_copies_in_tiles(
    tiles: DataFrame, passage_words: int, similarity: float
) -> DataFrame:
    def align_tile(tile: pa.Table) -> pa.Table:
        targets, sources = (
            tile.filter(pc.field("is_open") == is_target).sort_by("doc_id")
            for is_target in (True, False)
        )
        if not len(targets) or not len(sources):
            return _to_span_table(targets, [])
        index = SourceIndex(sources["text"].combine_chunks(), passage_words, similarity)
        matches = []
        earlier_counts = np.searchsorted(sources["doc_id"], targets["doc_id"])
        group_ids, source_rows = (
            np.asarray(func(sources["homes"]))
            for func in (pc.list_flatten, pc.list_parent_indices)
        )
        for row, target in enumerate(shingle_texts(targets["text"].combine_chunks())):
            excluded_sources = source_rows[
                np.isin(group_ids, targets["homes"][row].values)
            ]
            spans = index.further_passages(
                target,
                _span_word_mask(target, targets["spans"][row]),
                earlier_counts[row],
                excluded_sources,
            )
            matches += [(row, *span) for span in spans]
        return _to_span_table(targets, matches)

    # A pair that shares several groups is aligned only in the one with the smallest id.
    lower_group_ids = F.filter("homes", lambda group_id: group_id < col("home"))
    partitioned = tiles.withColumn("homes", lower_group_ids).repartition(
        get_task_count(tiles.sparkSession), "home", "tile"
    )
    return partitioned.groupBy("home", "tile").applyInArrow(align_tile, _SPAN_SCHEMA)


def _to_span_table(
    rows: pa.Table | pa.RecordBatch, matches: list[tuple[int, int, int]]
) -> pa.Table:
    row_indices, starts, ends = np.array(matches, np.int32).reshape(-1, 3).T
    return pa.table(
        [*(rows[name].take(row_indices) for name in _DOCUMENT_KEYS), starts, ends],
        _SPAN_COLUMNS,
    )


def _span_word_mask(text: Shingled, spans: pa.ListScalar) -> np.ndarray:
    """Return a boolean mask of the words covered by any of the spans."""
    num_words = len(text.shingles) + SHINGLE_WORDS - 1
    if not spans.is_valid:
        return np.zeros(num_words, bool)
    starts, ends = (
        np.bincount(bounds, minlength=num_words + 1)
        for bounds in spans.values.flatten()
    )
    return np.cumsum(starts - ends)[:-1] > 0


def _per_document(
    rows: pa.RecordBatch, name: str, values: Sequence[np.ndarray]
) -> pa.RecordBatch:
    row_indices = np.repeat(
        np.arange(len(rows)), [len(doc_values) for doc_values in values]
    )
    return pa.record_batch(
        {
            **{key: rows[key].take(row_indices) for key in _DOCUMENT_KEYS},
            name: np.concatenate(values),
        }
    )


def _group_spans(span_dfs: list[DataFrame]) -> DataFrame:
    spans = union_by_name(df.select(*_SPAN_COLUMNS) for df in span_dfs)
    return spans.groupBy(*_DOCUMENT_KEYS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def _shared_cells(texts: DataFrame, passage_words: int, bands: int) -> DataFrame:
    """Return the cells whose signature occurs more than once. This is the only shuffle over the whole corpus."""

    def extract_cells(rows: pa.RecordBatch) -> pa.RecordBatch:
        cells = signature_cells(split_words(rows["text"]), passage_words, bands)
        return pa.record_batch(
            {
                **{name: rows[name].take(cells.text) for name in _DOCUMENT_KEYS},
                "start": cells.start.astype(np.int32),
                "end": cells.end.astype(np.int32),
                "first_band": cells.band == 0,
                "signature": cells.signature.view(np.int64),
                "digest": cells.digest.view(np.int64),
            }
        )

    return _drop_singletons(texts, extract_cells, _CELL_SCHEMA, "signature")


def _shared_shingles(texts: DataFrame) -> DataFrame:
    def extract_shingles(rows: pa.RecordBatch) -> pa.RecordBatch:
        return _per_document(
            rows, "shingle", [text.values for text in shingle_texts(rows["text"])]
        )

    return _drop_singletons(
        texts,
        extract_shingles,
        "doc_id long, version int, shingle long",
        "shingle",
        _BLOCK_BYTES // 4,
    )


def _drop_singletons(
    texts: DataFrame,
    extract_records: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    key: str,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Extract records from the texts and drop nearly all whose `key` occurs only once.

    Records are sharded by key, and the shard count grows with the corpus. They are shuffled as arrays, one row per block
    and shard, because nearly all are dropped right after the shuffle. A key that repeats within a block of texts is
    known to be shared, so only its first occurrence needs to go to the key's shard. The rest are spread across shards,
    which prevents skew from very common passages.
    """
    (total_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    num_shards = max(
        get_task_count(texts.sparkSession),
        _SHARDS_PER_BLOCK * total_bytes // block_bytes,
    )
    fields = StructType.fromDDL(f"{schema}, repeats boolean")

    def shard_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(batches, block_bytes):
            records = pa.concat_batches(
                [extract_records(rows) for rows in slice_batches([block])]
            )
            keys = records[key].to_numpy()
            occurrence = _occurrence_numbers(keys)
            shard_ids = (
                (keys % num_shards + np.maximum(occurrence, 1)) % num_shards
            ).astype(np.min_scalar_type(num_shards))
            records = records.append_column("repeats", pa.array(occurrence > 0)).take(
                np.argsort(shard_ids, kind="stable")
            )
            counts = np.bincount(shard_ids)
            arrays = [
                pa.ListArray.from_arrays(lengths_to_offsets(counts[counts > 0]), column)
                for column in records.columns
            ]
            yield pa.record_batch(
                [np.flatnonzero(counts), *arrays], ["shard", *fields.names]
            )

    def filter_shard(shard: pa.Table) -> pa.Table:
        records = pa.table(
            {name: pc.list_flatten(shard[name]) for name in fields.names}
        )
        return records.drop_columns("repeats").filter(
            _is_duplicated(records[key].to_numpy()) | records["repeats"].to_numpy()
        )

    array_schema = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>" for field in fields
    )
    # Sort so that shard assignment is deterministic when a task is retried after executor loss.
    sharded = texts.sortWithinPartitions(*_DOCUMENT_KEYS).mapInArrow(
        shard_records, f"shard long, {array_schema}"
    )
    return sharded.groupBy("shard").applyInArrow(filter_shard, schema)


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    equals_previous = np.zeros(len(values) + 1, bool)
    is_duplicate = np.empty(len(values), bool)
    equals_previous[1:-1] = np.diff(values[order]) == 0
    is_duplicate[order] = equals_previous[:-1] | equals_previous[1:]
    return is_duplicate


def _occurrence_numbers(values: np.ndarray) -> np.ndarray:
    """Number the occurrences of each duplicated value starting from 1. Unique values get 0."""
    positions = np.flatnonzero(_is_duplicated(values))
    numbers = np.zeros(len(values), np.int32)
    positions = positions[np.argsort(values[positions], kind="stable")]
    _, counts = np.unique(values[positions], return_counts=True)
    numbers[positions] = concat_ranges(np.ones_like(counts), counts)
    return numbers


def _build_segments(
    mismatched_cells: DataFrame, texts: DataFrame, passage_words: int
) -> DataFrame:
    """Return the cells that differ from their source, plus those sources, with their n-gram hashes in `runs`."""

    def build_request(prefix: str, is_source: bool) -> Column:
        fields = [col(prefix + name).alias(name) for name in _SPAN_COLUMNS]
        return struct(*fields, "signature", lit(is_source).alias("is_source"))

    def hash_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches(batches):
            hashes, bounds = split_words(rows["text"])
            hash_runs, cells = make_span_hasher(hashes), rows["cells"].flatten()
            row_indices = np.repeat(
                np.arange(len(rows)), pc.list_value_length(rows["cells"]).to_numpy()
            )
            start, end = (np.asarray(cells.field(name)) for name in ("start", "end"))
            segments = {name: rows[name].take(row_indices) for name in _DOCUMENT_KEYS}
            segments |= {
                name: cells.field(name) for name in ("start", "signature", "is_source")
            }
            counts = end - start - passage_words + 1
            starts = concat_ranges(bounds[row_indices] + start, counts)
            segments["runs"] = to_list_array(
                hash_runs(starts, starts + passage_words), counts
            )
            yield pa.record_batch(segments)

    requests = mismatched_cells.select(
        inline(array(build_request("", False), build_request("source.", True)))
    )
    cell = struct(*requests.drop(*_DOCUMENT_KEYS).columns)
    cells_by_doc = materialize_and_release_shuffles(
        requests.groupBy(*_DOCUMENT_KEYS).agg(collect_set(cell).alias("cells"))
    )
    return (
        _lookup_texts(cells_by_doc, texts)
        .join(cells_by_doc, _DOCUMENT_KEYS)
        .mapInArrow(hash_segments, _SEGMENT_SCHEMA)
    )


def _lookup_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the texts whose id occurs in `rows`, deduplicated by id and version."""
    return filter_by_keys(texts, rows.select("doc_id").distinct()).dropDuplicates(
        _DOCUMENT_KEYS
    )


def _find_near_duplicate_spans(
    candidates: DataFrame, texts: DataFrame, passage_words: int, similarity: float
) -> DataFrame:
    """Align each candidate with its source and materialize the spans that meet the length and similarity thresholds."""

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            # Rows with the same source are adjacent after the join, so the source is shingled once for all of them.
            is_new_source = np.r_[
                True,
                (np.diff(rows["source_id"]) != 0)
                | (np.diff(rows["source_version"]) != 0),
            ]
            shingled_sources = shingle_texts(rows["original"].filter(is_new_source))
            matches = []
            for row, target in enumerate(shingle_texts(rows["text"])):
                if is_new_source[row]:
                    source = next(shingled_sources)
                matches += [
                    (row, *span)
                    for span in similar_passages(
                        target, source, passage_words, similarity
                    )
                ]
            yield from _to_span_table(rows, matches).to_batches()

    pairs = materialize_and_release_shuffles(
        candidates.where("doc_id > source_id").select(*_PAIR_KEYS).distinct()
    )
    sources = _lookup_texts(pairs.selectExpr("source_id AS doc_id"), texts).selectExpr(
        "doc_id AS source_id", "version AS original_version", "text AS original"
    )
    targets = pairs.join(_lookup_texts(pairs, texts), _DOCUMENT_KEYS)
    joined = salted_join(targets, sources, "source_id", ["doc_id"]).where(
        "source_version = original_version"
    )
    # Identical texts are exact duplicates and need no alignment.
    return materialize_and_release_shuffles(
        joined.where("text != original").mapInArrow(align_pairs, _SPAN_SCHEMA)
    )


def _match_source_runs(segments: DataFrame, passage_words: int) -> DataFrame:
    sources = segments.where("is_source").selectExpr(
        "signature", "doc_id AS source_id", "runs AS source_runs"
    )
    joined = salted_join(
        segments.where("NOT is_source"), sources, "signature", ["doc_id"]
    ).where("doc_id > source_id")
    return joined.mapInArrow(
        lambda batches: (
            _match_source_runs_batch(rows, passage_words) for rows in batches
        ),
        _SPAN_SCHEMA,
    )


def _match_source_runs_batch(
    rows: pa.RecordBatch, passage_words: int
) -> pa.RecordBatch:
    """Return the spans of consecutive runs that each segment shares with its source. These need no further matching."""
    row_indices, source_row_indices = (
        rows[name].value_parent_indices().to_numpy() for name in ("runs", "source_runs")
    )
    is_shared = np.isin(
        rows["runs"].flatten().to_numpy() ^ row_indices,
        rows["source_runs"].flatten().to_numpy() ^ source_row_indices,
    )
    starts = concat_ranges(
        rows["start"].to_numpy(), rows["runs"].value_lengths().to_numpy()
    )[is_shared].astype(np.int32)
    positions = row_indices[is_shared] << 32 | starts
    is_span_start = np.diff(positions, prepend=-2) != 1
    is_span_end = np.diff(positions, append=-2) != 1
    doc_keys = [
        rows[name].take(row_indices[is_shared][is_span_start])
        for name in _DOCUMENT_KEYS
    ]
    return pa.record_batch(
        [*doc_keys, starts[is_span_start], starts[is_span_end] + passage_words],
        _SPAN_COLUMNS,
    )


def _find_duplicate_runs(segments: DataFrame, passage_words: int) -> DataFrame:
    runs = segments.select(
        *_DOCUMENT_KEYS, "start", "is_source", posexplode("runs").alias("shift", "run")
    )
    aggregates = [
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        bool_or("is_source").alias("settled"),
    ]
    shared_runs = (
        runs.groupBy("run")
        .agg(*aggregates)
        .where("first < last AND NOT settled")
        .select("run", "first")
    )
    duplicates = join_summary(runs.where("NOT is_source"), shared_runs, "run").where(
        "doc_id > first"
    )
    return duplicates.selectExpr(
        *_DOCUMENT_KEYS,
        "start + shift AS start",
        f"start + shift + {passage_words} AS end",
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    @arrow_udf(
        "struct<text: string, cut_words: long, cut_spans: array<struct<start: int, end: int>>>"
    )
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        has_spans = span_lists.is_valid()
        replacements = []
        removed_counts = np.zeros(len(texts), np.int64)
        removed_spans = [[]] * len(texts)
        for row in np.flatnonzero(has_spans):
            starts, ends = map(np.asarray, span_lists[row].values.flatten())
            remaining, removed_counts[row], removed_spans[row] = (
                _remove_spans_from_text(texts[row].as_py().encode(), starts, ends)
            )
            replacements.append(remaining)
        updated_texts = pc.replace_with_mask(
            texts, has_spans, pa.array(replacements, texts.type)
        )
        fields = [updated_texts, removed_counts, pa.array(removed_spans, _SPANS_TYPE)]
        return pa.StructArray.from_arrays(fields, ["text", "cut_words", "cut_spans"])

    return remove_spans_udf(text, spans)


def _remove_spans_from_text(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[str, int, list[tuple[int, int]]]:
    """Remove the given word spans and the whitespace that follows them.

    Returns the remaining text, the number of words removed, and the removed spans as code point offsets.
    """
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.r_[True, has_gap]]
    ends = ends[np.r_[has_gap, True]]
    word_starts, word_ends = find_word_offsets(data)
    byte_offsets = np.stack([word_starts[starts], word_ends[ends - 1]], axis=1).ravel()
    parts = [data[start:end] for start, end in pairwise([0, *byte_offsets, len(data)])]
    char_offsets = np.cumsum([len(part.decode()) for part in parts[:-1]]).tolist()
    remaining = parts[0] + b"".join(part.lstrip() for part in parts[2::2])
    trimmed = remaining.rstrip() if ends[-1] == len(word_ends) else remaining
    return (
        trimmed.decode(),
        int((ends - starts).sum()),
        list(zip(char_offsets[0::2], char_offsets[1::2], strict=True)),
    )
