"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) on HyperMinHash sketches.

1. Sketch every text in one scan. Link texts with identical shingle sets to their minimum id, which represents them.
2. Bucket sketches by LSH band. In a small bucket, every pair is a candidate. In a large bucket, each member is paired
   only with the hub, the most representative member.
3. Verify candidates against their full shingle sets, unless the estimated similarity already rules them out.
4. Resolve large-bucket members that are still in separate components exactly, using their differences from the hub.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    size,
    sqrt,
    struct,
)
from xxhash import xxh3_128_digest

from tallydesk.functions.frames import union_by_name
from tallydesk.llm.components import find_components
from tallydesk.llm.expressions import bind
from tallydesk.llm.hyperminhash import (
    BUCKETS,
    band_keys,
    band_width,
    estimated_jaccard,
    compute_registers,
)
from tallydesk.llm.shuffles import (
    salted_join,
    materialize_and_release_shuffles,
    with_group_aggregates,
    filter_by_keys,
)
from tallydesk.llm.words import to_list_array, slice_batches, compute_shingle_sets

# Prune a candidate without verification only if its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 6


def near_duplicate_groups(
    docs: DataFrame,
    similarity: float = 0.8,
    false_negative_rate: float = 1e-6,
    small_bucket: int = 8,
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the row's connected component) and `kept`
    (whether the row has that id).

    Two texts are linked if their sets of five-word shingles have a Jaccard similarity of at least `similarity`. There
    are no false positives, and LSH misses a pair exactly at the threshold with probability `false_negative_rate`. A
    text with fewer than five words is a single shingle. Texts that are null or have no words are never linked. Rows
    with a null id are not linked either; they are kept and have a null component. Rows with the same id share a group.
    Other columns are ignored. `small_bucket` only affects performance.
    """
    sketches, components = _sketch_and_cluster(
        docs, similarity, false_negative_rate, small_bucket
    )
    with_components = sketches.select("doc_id", "n_shingles").join(
        components, "doc_id", "left"
    )
    return with_components.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "component_id IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    false_negative_rate: float = 1e-6,
    small_bucket: int = 8,
) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups` with all their columns, deduplicated by id and text."""
    sketches, components = _sketch_and_cluster(
        docs, similarity, false_negative_rate, small_bucket
    )
    has_duplicates = (
        not sketches.groupBy("doc_id", "digest").count().filter("count > 1").isEmpty()
    )
    deduplicated = docs.dropDuplicates(["doc_id", "text"]) if has_duplicates else docs
    return deduplicated.join(
        components, deduplicated["doc_id"] == components["doc_id"], "left_anti"
    )


def _sketch_and_cluster(
    docs: DataFrame, similarity: float, false_negative_rate: float, small_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's sketch and the component assignments, which exclude each component's minimum id."""
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(10_000)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    sketches = materialize_and_release_shuffles(
        _compute_sketches(texts, band_width(similarity, false_negative_rate))
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    exact_edges = materialize_and_release_shuffles(
        _exact_duplicate_edges(valid_sketches)
    )
    representatives = valid_sketches.join(
        exact_edges, ["doc_id", "digest"], "left_anti"
    )

    candidates = materialize_and_release_shuffles(
        _candidate_pairs(representatives, small_bucket)
    )
    candidate_ids = materialize_and_release_shuffles(
        candidates.select(explode(array("doc_id", "other")).alias("doc_id")).distinct()
    )
    registers = materialize_and_release_shuffles(
        filter_by_keys(valid_sketches, candidate_ids)
        .select("doc_id", "n_shingles", "registers")
        .distinct()
    )
    shingle_sets = materialize_and_release_shuffles(
        _shingle_sets(filter_by_keys(texts, candidate_ids)).distinct()
    )

    filtered_pairs = materialize_and_release_shuffles(
        _join_pair_documents(candidates.select("doc_id", "other"), registers).filter(
            _may_be_similar(similarity)
        )
    )
    verified_edges = _verify_pairs(
        filtered_pairs.select("doc_id", "other"), shingle_sets, threshold
    )
    components = find_components(
        materialize_and_release_shuffles(
            union_by_name([exact_edges.drop("digest"), verified_edges])
        )
    )

    unresolved_spokes = materialize_and_release_shuffles(
        _multi_component_spokes(candidates.filter("to_hub"), components)
    )
    if unresolved_spokes.isEmpty():
        return sketches, components
    extra_edges = materialize_and_release_shuffles(
        _verify_pairs(
            materialize_and_release_shuffles(
                _spoke_candidate_pairs(unresolved_spokes, shingle_sets, threshold)
            ),
            shingle_sets,
            threshold,
        )
    )
    if extra_edges.isEmpty():
        return sketches, components
    return sketches, find_components(
        union_by_name(
            [components.withColumnRenamed("component_id", "other"), extra_edges]
        )
    )


def _compute_sketches(texts: DataFrame, registers_per_band: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"])
            registers = compute_registers(shingle_sets)
            bands = band_keys(registers, registers_per_band)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "digest": [xxh3_128_digest(hashes) for hashes in shingle_sets],
                    "registers": to_list_array(
                        registers.view(np.int16).ravel(), [BUCKETS] * len(shingle_sets)
                    ),
                    "bands": to_list_array(
                        bands.ravel(), [bands.shape[1]] * len(shingle_sets)
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, registers array<short>, bands array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _shingle_sets(texts: DataFrame) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"])
            shingles = to_list_array(
                np.concatenate(shingle_sets), [len(hashes) for hashes in shingle_sets]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return texts.mapInArrow(
        shingle_batches, "doc_id long, shingles array<long>"
    ).filter("size(shingles) > 0")


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Return edges (doc_id, digest, other) from each duplicate to the minimum id with the same shingle set."""
    digests = sketches.select("doc_id", "digest")
    grouped = with_group_aggregates(
        digests, ["digest"], ["doc_id"], "n > 1", other=F.min("doc_id"), n=count("*")
    )
    return grouped.filter("doc_id > other").drop("n")


def _candidate_pairs(sketches: DataFrame, small_bucket: int) -> DataFrame:
    """Return pairs (doc_id, other, to_hub) that share a band, with fewer than `small_bucket` per bucket member."""
    banded = sketches.select("doc_id", explode("bands").alias("bucket"))
    members = materialize_and_release_shuffles(
        with_group_aggregates(
            banded, ["bucket"], ["doc_id"], "size > 1", size=count("*")
        )
    )

    small_buckets = (
        members.filter(col("size") <= small_bucket)
        .groupBy("bucket")
        .agg(collect_set("doc_id").alias("ids"))
    )
    small_bucket_pairs = small_buckets.select(
        explode("ids").alias("doc_id"), "ids"
    ).select("doc_id", explode("ids").alias("other"))

    # Choose the hub by total bucket size: a cluster's most representative text is in its largest bucket of every band.
    large_buckets = members.filter(col("size") > small_bucket)
    weighted = large_buckets.withColumn(
        "company", F.sum("size").over(Window.partitionBy("doc_id"))
    )
    spokes = with_group_aggregates(
        weighted, ["bucket"], ["doc_id"], hub=F.min(struct(-col("company"), "doc_id"))
    )
    pairs = union_by_name(
        [
            small_bucket_pairs.filter("doc_id > other").withColumn(
                "to_hub", lit(False)
            ),
            spokes.selectExpr("doc_id", "hub.doc_id AS other", "true AS to_hub").filter(
                "doc_id != other"
            ),
        ]
    )
    return pairs.groupBy("doc_id", "other").agg(bool_or("to_hub").alias("to_hub"))


def _join_pair_documents(pairs: DataFrame, doc_features: DataFrame) -> DataFrame:
    """Join materialized pairs to the features of both documents.

    Columns for `other` are prefixed with `other_`. That join is salted because hubs can skew the key.
    """
    other_features = doc_features.selectExpr(
        "doc_id AS other",
        *[f"{name} AS other_{name}" for name in doc_features.drop("doc_id").columns],
    )
    return salted_join(pairs, other_features, "other", ["doc_id"]).join(
        doc_features, "doc_id"
    )


def _may_be_similar(similarity: float) -> Column:
    sizes = col("n_shingles"), col("other_n_shingles")
    estimate = estimated_jaccard(col("registers"), col("other_registers"), *sizes)
    std_error = sqrt(
        similarity * (1 - similarity) / least(greatest(*sizes), lit(BUCKETS))
    )
    return estimate + _STANDARD_ERRORS * std_error + 1 / BUCKETS >= similarity


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    total_size = size("shingles").cast("long") + size("other_shingles")
    is_similar = bind(
        size(array_intersect("shingles", "other_shingles")).cast("long"),
        lambda overlap: overlap * threshold.denominator
        >= (total_size - overlap) * threshold.numerator,
    )
    return (
        _join_pair_documents(pairs, shingle_sets)
        .filter(is_similar)
        .select("doc_id", "other")
    )


def _multi_component_spokes(spokes: DataFrame, components: DataFrame) -> DataFrame:
    """Return the spokes (doc_id, other, component_id) of hubs whose members span multiple components."""
    with_components = spokes.join(components, "doc_id", "left").selectExpr(
        "doc_id", "other", "coalesce(component_id, doc_id) AS component_id"
    )
    return _filter_mixed_groups(with_components, ["other"])


def _spoke_candidate_pairs(
    spokes: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs of a hub's members that are still in different components, with no false negatives.

    Let D be the symmetric difference of a member's and its hub's shingle sets, and let the member's excess be
    |D| - size * (1 - threshold) / (1 + threshold). Two members are linked if and only if their excesses sum to at most
    twice the overlap of their D sets. If that sum is not positive, both are linked to the hub. Otherwise their D sets
    intersect and prefix filtering applies: from the rarest shared shingle onward, each set has enough shingles left to
    cover half the sum.
    """
    scale = threshold.denominator + threshold.numerator
    tolerance = threshold.denominator - threshold.numerator
    symmetric_diff = concat(
        array_except("shingles", "other_shingles"),
        array_except("other_shingles", "shingles"),
    )
    with_diffs = _join_pair_documents(spokes, shingle_sets).withColumns(
        {"hub": col("other"), "differences": symmetric_diff}
    )
    excess = expr(
        f"{scale}L * size(differences) - {tolerance}L * size(shingles) AS excess"
    )
    member_diffs = materialize_and_release_shuffles(
        with_diffs.select("hub", "doc_id", "component_id", excess, "differences")
    )
    exploded_diffs = member_diffs.withColumn("shingle", explode("differences")).drop(
        "differences"
    )

    join_keys = ["hub", "shingle"]
    shared_diffs = _filter_mixed_groups(
        exploded_diffs, join_keys, holders=count("*"), least_excess=F.min("excess")
    )
    frequency_window = Window.partitionBy("hub", "doc_id").orderBy(
        desc("holders"), "shingle"
    )
    ranked = shared_diffs.withColumn(
        "cover", row_number().over(frequency_window).cast("long") * (2 * scale)
    )
    prefix_shingles = ranked.filter("excess + least_excess <= cover").drop(
        "holders", "least_excess"
    )
    main_component = F.min(struct("excess", "component_id"))["component_id"]
    prefix_index = materialize_and_release_shuffles(
        _filter_mixed_groups(prefix_shingles, join_keys, main_component=main_component)
    )

    # Exclude the closest member's component from one side of the join to avoid generating pairs within it.
    probe_side = prefix_index.filter("component_id != main_component").select(
        *join_keys, struct("*").alias("stray")
    )
    cross_component_pairs = prefix_index.join(probe_side, join_keys).filter(
        "component_id != stray.component_id"
    )
    candidates = cross_component_pairs.filter(
        "excess + stray.excess <= least(cover, stray.cover)"
    )
    pair_exprs = (
        "greatest(doc_id, stray.doc_id) AS doc_id",
        "least(doc_id, stray.doc_id) AS other",
    )
    return candidates.selectExpr(*pair_exprs).distinct()


def _filter_mixed_groups(
    df: DataFrame, keys: list[str], **aggregates: Column
) -> DataFrame:
    spans_components = F.min("component_id") < F.max("component_id")
    return with_group_aggregates(
        df, keys, ["doc_id"], "mixed", mixed=spans_components, **aggregates
    ).drop("mixed")
