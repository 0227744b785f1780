"""Pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the full output of the
previous stage. All stages except the last preserve the schema of `docs` and keep `n_chars` in sync with the text.
Null and duplicate handling is documented by the operator that each stage calls. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallydesk.llm.inputs import read_documents
from tallydesk.llm.near_duplicates import drop_near_duplicates
from tallydesk.llm.packing import estimate_chunk_count, pack_chunks
from tallydesk.llm.passages import drop_repeated_passages
from tallydesk.llm.personal_data import find_personal_data, redact
from tallydesk.llm.queries import document_chunks, quality_classifier
from tallydesk.llm.shuffles import materialize_and_release_shuffles


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents in `sf_dir` and use it to filter `docs`."""
    return quality_classifier(spark, sf_dir).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also appear in an earlier document, and drop documents that become empty."""
    return _with_char_count(drop_repeated_passages(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and credentials, replacing each match with its type label."""
    text = col("text")
    return _with_char_count(
        docs.withColumn("text", redact(text, find_personal_data(text)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, assigned 4096-token sequence and offset within it."""
    return pack_chunks(document_chunks(docs), estimate_chunk_count(docs)).drop("copy")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
