"""Severity and priority dimensions, derived from the values observed in tickets.

Both accept staged tickets or any smaller DataFrame with the same levels and labels, such as a tally.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallydesk import vocabulary
from tallydesk.functions.columns import lookup

SEVERITY_KEYS = ("severity_level", "severity_label")
PRIORITY_KEYS = ("priority_level", "priority_label")


def severity_dimension(tickets: DataFrame) -> DataFrame:
    """Return one row per observed level and label, correcting spelling by label and mapping tier by level."""
    level_labels = _get_distinct_level_labels(
        tickets, SEVERITY_KEYS, vocabulary.SEVERITY_LABEL_CORRECTIONS
    )
    return level_labels.withColumn(
        "business_tier", lookup("sort_key", vocabulary.SEVERITY_TIERS)
    )


def priority_dimension(tickets: DataFrame) -> DataFrame:
    """Return one row per observed level and label, correcting spelling by label and mapping P-code and tier by level."""
    return _get_distinct_level_labels(
        tickets, PRIORITY_KEYS, vocabulary.PRIORITY_LABEL_CORRECTIONS
    ).withColumns(
        {
            "p_code": lookup("sort_key", vocabulary.PRIORITY_CODES),
            "business_tier": lookup("sort_key", vocabulary.PRIORITY_TIERS),
        }
    )


def _get_distinct_level_labels(
    tickets: DataFrame, keys: tuple[str, str], corrections: dict[str, str]
) -> DataFrame:
    level_labels = tickets.select(*keys).distinct().toDF("sort_key", "raw_label")
    return level_labels.withColumn(
        "display_label", coalesce(lookup("raw_label", corrections), "raw_label")
    )
