"""Synthetic corpus data and shared test helpers."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallydesk.session import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two Words",
    "ÄÖÜ İ ß ΟΔΟΣ e\u0301 \u00a0 \u2028 \x1c \x85 \ufeff 日本語のテキスト 🙂👍🏽 \U00031350",
    "nul\x00inside nul\x00\x00inside",
    "it's 12 o'clock,  isn't it?\n\n  <|endoftext|> \n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "version spans start end score digest other component_id host path rule prefix vector quality _salt address"
).split()


def generate_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def generate_prose(num_words: int, seed: int) -> str:
    """Generate text made of sentences of ten random words."""
    words = generate_words(num_words, seed)
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


def generate_low_quality_text(num_words: int, seed: int) -> str:
    """Generate text with one of four corruption patterns, selected by the seed."""
    words = generate_words(num_words, seed)
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(f"{word} " * 6 for word in words),
    ]
    return variants[seed % 4]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns to expose column name collisions."""
    return add_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    ).repartition(num_partitions)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
