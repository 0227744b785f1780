"""Connected components of a document graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallydesk.analytics.identity import connected_components

EDGES_PER_TASK = 2_000_000


def find_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each document connected to a smaller id, with the minimum id in its component as `component_id`.

    `edges_df` holds materialized (doc_id, other) edges. Bounded chunks of edges are first contracted locally into
    star graphs, which saves most iterations of the distributed algorithm.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.array([column.to_numpy() for column in batch.columns]))
            if sum(edges.shape[1] for edges in buffer) >= links_per_task:
                yield _contract_to_stars(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(np.hstack(buffer))

    coalesced_df = edges_df.select("doc_id", "other").coalesce(
        edges_df.count() // links_per_task + 1
    )
    roots_df = connected_components(
        coalesced_df.mapInArrow(contract_partition, "high long, low long")
    )
    return roots_df.selectExpr("high AS doc_id", "low AS component_id")


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Link every node to the minimum node in its component, using root hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (is_unmerged := endpoints[0] != endpoints[1]).any():
        endpoints = endpoints[:, is_unmerged]
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        [nodes[is_non_root], nodes[roots][is_non_root]], ["high", "low"]
    )
