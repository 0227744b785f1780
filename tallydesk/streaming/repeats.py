"""Duplicate row detection across micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp


def track_row_occurrences(df: DataFrame) -> DataFrame:
    """In update mode, emit each distinct row of a micro-batch with a running `times_seen` count and `is_new` flag.

    dropDuplicates would shuffle every duplicate of a row to the single task that holds its state, whereas an
    aggregation combines duplicates before the shuffle. In a stream, current_timestamp is fixed per micro-batch
    and stable across replays, so a row is new if all of its occurrences have the same timestamp.
    """
    timestamped_df = df.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*df.columns).agg(
        count("*").alias("times_seen"),
        (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"),
    )
