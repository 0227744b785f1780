"""A hierarchical shrinkage estimator for tickets that are described by a few categorical features.

The features split the training tickets into progressively finer segments: overall, by category, by
category and issue type, and so on. An estimate starts from the global statistic and moves toward that
of each finer segment, weighted by the segment's ticket count. Large segments therefore dominate their own
estimates, capturing all feature interactions, while rare, unseen or null values fall back to coarser segments.
Fitting is a single aggregation, and the fitted model is a table with one row per segment.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, expr, grouping_id, struct

from tallydesk.operators.joins import join_summary
from tallydesk.storage.scratch import materialize
from tallydesk.storage.store import Store

_TABLE = "segments"


@dataclass(frozen=True)
class SegmentModel:
    """A fitted estimator. A segment with `prior_tickets` tickets has the same weight as its parent's estimate."""

    segments: DataFrame
    features: Sequence[str]
    statistics: Sequence[str]
    prior_tickets: int

    @classmethod
    def fit(
        cls,
        counts_df: DataFrame,
        features: Sequence[str],
        statistics: Mapping[str, str],
        prior_tickets: int = 10,
    ) -> "SegmentModel":
        """Fit named SQL aggregates on pre-aggregated ticket counts. List the most predictive feature first."""
        segments_df = counts_df.rollup(*features).agg(
            (len(features) - bit_count(grouping_id())).alias("depth"),
            F.sum("ticket_count").alias("segment_tickets"),
            *[
                expr(f"double({agg_expr}) AS segment_{name}")
                for name, agg_expr in statistics.items()
            ],
        )
        return cls(segments_df, list(features), list(statistics), prior_tickets)

    def save(self, location: str) -> None:
        """Save the model as the latest version at `location`."""
        settings = {
            "features": self.features,
            "statistics": self.statistics,
            "prior_tickets": self.prior_tickets,
        }
        with Store(self.segments.sparkSession, location).transaction(**settings) as txn:
            txn.replace(_TABLE, self.segments)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "SegmentModel":
        """Load the latest model saved at `location`."""
        store = Store(spark, location)
        return cls(store.read(_TABLE), **store.notes)

    def estimate(self, tickets_df: DataFrame) -> DataFrame:
        """Add one estimate column per statistic to `tickets_df`. A model fitted on empty input returns no rows."""
        # Compute estimates per distinct feature combination, so the tickets themselves are joined only once.
        join_key = struct(*self.features).alias("_kind")
        estimates_df = self._refine(
            tickets_df.select(*self.features).distinct()
        ).select(join_key, *self.statistics)
        return join_summary(
            tickets_df.select("*", join_key), materialize(estimates_df), "_kind"
        ).drop("_kind")

    def _refine(self, features_df: DataFrame) -> DataFrame:
        stat_cols = [f"segment_{name}" for name in self.statistics]
        global_stats = (
            self.segments.filter("depth = 0").select(struct(*stat_cols)).scalar()
        )
        scored_df = (
            features_df.withColumn("overall", global_stats)
            .filter("overall IS NOT NULL")
            .selectExpr(
                *self.features,
                *[f"overall.segment_{name} AS {name}" for name in self.statistics],
            )
        )
        weight = f"segment_tickets / (segment_tickets + {self.prior_tickets})"
        updates = [
            f"{name} + coalesce({weight} * (segment_{name} - {name}), 0) AS {name}"
            for name in self.statistics
        ]
        for depth in range(1, len(self.features) + 1):
            join_keys = list(self.features[:depth])
            segments_df = self.segments.filter(f"depth = {depth}").select(
                *join_keys, "segment_tickets", *stat_cols
            )
            scored_df = scored_df.join(segments_df, join_keys, "left").selectExpr(
                *self.features, *updates
            )
        return scored_df
