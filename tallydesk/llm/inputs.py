"""Read corpus tables from a data directory and locate vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallydesk.llm.shuffles import limit_arrow_batches
from tallydesk.session import estimated_bytes
from tallydesk.sources.tables import read_table, get_table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<double>",
}

_ONE_ROW_GROUP_BYTES = 24 * 2**20


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    limit_arrow_batches(spark)
    return read_table(
        spark,
        get_table_path(data_dir, table_name),
        StructType.fromDDL(SCHEMAS[table_name]),
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it across cores if it is small enough to be read by a single task."""
    docs = load(spark, data_dir, "documents")
    is_small = estimated_bytes(docs) <= _ONE_ROW_GROUP_BYTES
    return docs.repartition(spark.sparkContext.defaultParallelism) if is_small else docs


def vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
