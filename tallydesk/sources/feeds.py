"""Streaming readers for feeds: folders that continuously receive Parquet files from a loader."""

import posixpath
from collections.abc import Iterator
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallydesk.sources.tables import read_table
from tallydesk.storage.files import Folder
from tallydesk.storage.scratch import new_scratch_path

_FILES_PER_BATCH = 4
_ROW_GROUP_BYTES = 4 * 2**20


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that recursively picks up existing and new files in a folder.

    `maxFileAge` is raised because Spark otherwise skips files that are moved in with an old modification time.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a feed as a streaming DataFrame with the declared schema."""
    return create_file_stream_reader(spark, schema, files_per_batch).parquet(folder)


class FeedReplay:
    """Replays a Parquet table as a feed, to backfill a job or test it on historical data.

    Rows are replayed unchanged and in storage order, split into approximately `deliveries` deliveries.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, deliveries: int
    ):
        self._spark = spark
        self._location = location
        self._schema = schema
        self._deliveries = deliveries

    def all_at_once(self) -> DataFrame:
        """Stream about one micro-batch per delivery. An unpartitioned table with enough files is read in place."""
        location, files = self._location, self._files(self._location)
        # Partition columns are not stored in the data files, so they would be missing from the feed.
        is_partitioned = any(
            "=" in posixpath.basename(posixpath.dirname(file)) for file in files
        )
        if is_partitioned or len(files) < max(self._deliveries, 2):
            location = new_scratch_path(self._spark, "replay")
            files = self._copy_to(location, self._deliveries * _FILES_PER_BATCH)
        files_per_batch = (
            ceil(len(files) / self._deliveries)
            if len(files) >= 2 * self._deliveries
            else 1
        )
        return read_feed_stream(self._spark, location, self._schema, files_per_batch)

    def one_by_one(self) -> Iterator[DataFrame]:
        """Move one delivery into the feed folder per iteration and yield a stream over that folder."""
        folder = Folder(self._spark, new_scratch_path(self._spark, "replay"))
        file_names = sorted(
            map(
                posixpath.basename,
                self._copy_to(folder.locate("waiting"), self._deliveries),
            )
        )
        folder.make("feed")
        boundaries = [
            ceil(len(file_names) * i / self._deliveries)
            for i in range(self._deliveries + 1)
        ]
        for start, end in pairwise(boundaries):
            for name in file_names[start:end]:
                folder.move(f"waiting/{name}", f"feed/{name}")
            yield read_feed_stream(self._spark, folder.locate("feed"), self._schema)

    def _copy_to(self, target: str, min_files: int) -> list[str]:
        source_df = read_table(self._spark, self._location, self._schema)
        # Small row groups let multiple tasks read a single-file delivery in parallel.
        write_options = {
            "maxRecordsPerFile": ceil(source_df.count() / min_files),
            "parquet.block.size": _ROW_GROUP_BYTES,
        }
        source_df.write.options(**write_options).parquet(target)
        return self._files(target)

    def _files(self, location: str) -> list[str]:
        return read_table(self._spark, location, self._schema).inputFiles()
