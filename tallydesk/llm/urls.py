"""URL allowlist and blocklist filtering by host and path, for rule lists of any size.

Suffix and prefix matches cannot serve as equi-join keys, so each URL is expanded into the few host-suffix and
path-prefix expressions under which a rule could be indexed. Short hash prefixes, which are cheap to broadcast, filter
out most expressions before the shuffle. The remaining candidates are verified against the full digests.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    conv,
    explode,
    expr,
    flatten,
    least,
    length,
    lit,
    regexp_extract,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tallydesk.llm.shuffles import (
    salted_join,
    materialize_and_release_shuffles,
    filter_by_keys,
)

RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return page_id, host, path, the best matching `rule`, its `verdict` and url for each page (page_id, url).

    A rule (host, path, verdict) matches its host and all subdomains if the URL's path starts with the rule's path.
    The longest rule takes precedence; ties go to "block", then to the longer host. If no rule matches, `rule` is null
    and the verdict is `default`.

    The host is the text after the first "://" up to "/", "?" or "#", with A-Z lowercased. A URL that is null or has
    no "://" has an empty host and path. Duplicate pages and null ids are preserved. A null rule path is treated as
    empty. Rules with a null host or a verdict other than "allow" or "block" are ignored, as are any extra columns.
    """
    rule_index = materialize_and_release_shuffles(_index_rules(rules, prefix_bytes))
    max_labels, max_depth = rule_index.agg(
        F.max(_count_occurrences("host", ".") + 1),
        F.max(_count_occurrences("rule_path", "/")),
    ).first()
    url = coalesce("url", lit(""))
    urls = pages.select(
        "page_id",
        "url",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        # A non-null join key that also acts as a salt when many pages share a URL.
        xxhash64("page_id").alias("page"),
    )
    page_keys = ["page", "host", "path"]
    expressions = urls.select(
        *page_keys,
        explode(_build_lookup_expressions(max_labels or 1, max_depth or 0)).alias(
            "expression"
        )
    )
    hashed = expressions.select(
        *page_keys, *_build_hash_columns(col("expression"), prefix_bytes)
    )
    candidates = filter_by_keys(hashed, rule_index.select("prefix")).drop("prefix")
    digest_matches = salted_join(
        candidates,
        rule_index.select("digest", "rule_path", "precedence"),
        "digest",
        ["page"],
    )
    best_matches = (
        digest_matches.filter("startswith(path, rule_path)")
        .groupBy(*page_keys)
        .agg(F.max("precedence").alias("winner"))
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return urls.join(best_matches, page_keys, "left").select(
        "page_id", "host", "path", "winner.rule", verdict, "url"
    )


def _index_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Index each rule by its host and the directory of its path, matching the lookup expressions built for URLs."""
    valid_rules = rules.filter("host IS NOT NULL AND verdict IN ('allow', 'block')")
    normalized = valid_rules.select(
        _ascii_lower(col("host")).alias("host"),
        expr("coalesce(path, '') AS rule_path"),
        "verdict",
    )
    rule = concat("host", "rule_path")
    precedence = struct(
        length(rule).alias("length"),
        "verdict",
        length("host").alias("host"),
        rule.alias("rule"),
    )
    expression = concat("host", regexp_extract("rule_path", "(?s)^.*/", 0))
    hashes = _build_hash_columns(expression, prefix_bytes)
    return normalized.distinct().select(
        "host", "rule_path", precedence.alias("precedence"), *hashes
    )


def _build_lookup_expressions(max_labels: int, max_depth: int) -> Column:
    """Combine every host suffix with every directory prefix, up to the rules' maximum label count and path depth."""
    label_counts = sequence(
        lit(1), least(_count_occurrences("host", ".") + 1, lit(max_labels))
    )
    depths = sequence(lit(0), least(_count_occurrences("path", "/"), lit(max_depth)))

    def build_expression(num_labels: Column, depth: Column) -> Column:
        suffix = call_function("substring_index", col("host"), lit("."), -num_labels)
        directory = call_function("substring_index", col("path"), lit("/"), depth)
        return when(depth == 0, suffix).otherwise(concat(suffix, directory, lit("/")))

    return flatten(
        transform(
            label_counts,
            lambda num_labels: transform(
                depths, lambda depth: build_expression(num_labels, depth)
            ),
        )
    )


def _build_hash_columns(expression: Column, prefix_bytes: int) -> list[Column]:
    hex_digest = sha2(expression, 256)
    prefix = conv(substring(hex_digest, 1, 2 * prefix_bytes), 16, -10).cast("long")
    return [prefix.alias("prefix"), unhex(hex_digest).alias("digest")]


def _count_occurrences(column: str, character: str) -> Column:
    return length(column) - length(replace(col(column), lit(character)))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
