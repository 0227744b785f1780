"""Join and materialization helpers for skewed corpora, where one key may account for a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, collect_set, explode, lit, pmod, xxhash64

from tallydesk.session import fits_in_broadcast, session_settings, get_task_count
from tallydesk.storage.scratch import new_scratch_path

# A broadcast hash table with this many long keys takes less than 100 MB.
BROADCAST_KEYS = 1_000_000

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Each batch has several off-heap copies, so Spark's default size can exhaust a small executor's memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, "8m")


def materialize_and_release_shuffles(
    df: DataFrame, **write_options: str | int
) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, so that it survives executor loss.

    The upstream shuffle files are no longer needed, so Spark is asked to clean them up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    limit_arrow_batches(spark)
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.options(**write_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sample_by_hash(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Return a deterministic sample of at most `size` rows, prefiltering so only about twice that many are sorted."""
    stride = max(rows.count() // (2 * size), 1)
    key_hash = xxhash64(key)
    return (
        rows.filter(pmod(key_hash, lit(stride)) == 0)
        .orderBy(key_hash, *rows.columns)
        .limit(size)
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` with `keys`, broadcasting `keys` if it is small enough.

    `keys` should have a single long column and be cheap to compute, because it is counted first.
    """
    return rows.join(
        broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys,
        keys.columns,
        "left_semi",
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    having: str = "true",
    **aggregates: Column,
) -> DataFrame:
    """Add each group's aggregates to its rows, keeping only groups that satisfy `having`. `rows` is read twice.

    Unlike a window function, this avoids processing a whole group in one task. Rows are salted by `salt_cols`, and
    the aggregates, which are combined map-side before the shuffle, are replicated to each of the group's salts.
    """
    salted = _with_salt(rows, salt_cols)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated = (
        salted.groupBy(*keys)
        .agg(collect_set("_salt").alias("_salt"), *agg_exprs)
        .filter(having)
    )
    return salted.join(
        aggregated.withColumn("_salt", explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Compute `rows.join(lookup, key)`, salting the join key by `salt_cols` to handle skew. `rows` is read twice.

    Each `lookup` row is replicated only to the salt values that occur for its key.
    """
    if fits_in_broadcast(lookup):
        return rows.join(lookup, key)
    salted = _with_salt(rows, salt_cols)
    lookup_with_salts = (
        salted.groupBy(key).agg(collect_set("_salt").alias("_salt")).join(lookup, key)
    )
    return salted.join(
        lookup_with_salts.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def _with_salt(rows: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        "_salt", pmod(xxhash64(*salt_cols), lit(get_task_count(rows.sparkSession)))
    )
