"""Join helpers for cases where one side is very large and may have skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

from tallydesk.session import fits_in_broadcast

# Maximum number of 64-bit words in the Bloom filter. At this size, the broadcast hash table takes about 160 MB. The
# false positive rate is 2% at 20 million keys and exceeds 50% beyond 200 million.
FILTER_WORDS = 2**22


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi-join `rows` to `keys` on `key`, scanning `rows` once and dropping most unmatched rows before any shuffle.

    Spark broadcasts the keys if they fit within the session's broadcast threshold. Otherwise, a Bloom filter of
    bounded size is built from them and used to prefilter `rows` before the exact join.
    """
    join_keys = keys.select(key)
    candidates = (
        _prefilter_by_keys(rows, join_keys, key)[0]
        if _should_prefilter(rows, join_keys, key)
        else rows
    )
    matched = join_summary(candidates, join_keys, key, "left_semi")
    return matched.select(*[f"`{name}`" for name in rows.columns])


def rows_without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is null or absent from `keys` (an anti-join), scanning `rows` once."""
    return join_summary(rows, keys.select(key), key, "left_anti").select(
        *[f"`{name}`" for name in rows.columns]
    )


def split_by_keys(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `keys` and definite non-matches. Each result scans `rows` once.

    The first result may contain a few false positives. Rows with the same key always end up in the same result.
    No rows are shuffled if the key has the same data type on both sides.
    """
    join_keys = keys.select(key)
    if _should_prefilter(rows, join_keys, key):
        return _prefilter_by_keys(rows, join_keys, key)
    return rows_with_keys(rows, join_keys, key), rows_without_keys(rows, join_keys, key)


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a `summary` that was aggregated by the join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. An aggregate
    is already partitioned by its key and would be joined without another shuffle, so it is rebalanced first.
    """
    return rows.join(
        summary if fits_in_broadcast(summary) else summary.hint("rebalance"), key, how
    )


def _should_prefilter(rows: DataFrame, keys: DataFrame, key: str) -> bool:
    return (
        not fits_in_broadcast(keys)
        and rows.schema[key].dataType == keys.schema[key].dataType
    )


def _prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches using a Bloom filter built from `keys`."""
    hash_expr = f"xxhash64(`{key}`)"
    bloom_columns = {
        "_word": expr(f"pmod({hash_expr}, {FILTER_WORDS})"),
        "_bits": expr(
            f"shiftleft(1L, int({hash_expr} >>> 58)) | shiftleft(1L, int({hash_expr} >>> 52) & 63)"
        ),
    }
    bloom_filter = (
        keys.withColumns(bloom_columns)
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_set_bits"))
    )
    # Catalyst would push the exact join below an inner join, so use an outer join with a null-safe predicate.
    probed = rows.withColumns(bloom_columns).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = expr(f"`{key}` IS NOT NULL AND (_set_bits & _bits) <=> _bits")
    columns = [f"`{name}`" for name in rows.columns]
    return probed.filter(might_match).select(*columns), probed.filter(
        ~might_match
    ).select(*columns)
