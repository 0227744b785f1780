"""Test spies that capture a job's input files, written DataFrames and shuffle metrics."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


@contextmanager
def frames_written() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written as Parquet inside the block."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield written_dfs


@contextmanager
def files_read() -> Iterator[set[str]]:
    """Capture the input files of the block's Parquet writes. The set is populated only on exit."""
    input_files = set()
    with frames_written() as written_dfs:
        yield input_files
    input_files.update(file for df in written_dfs for file in df.inputFiles())


def rows_shuffled(frame: DataFrame) -> int:
    """Execute `frame` and return the total number of shuffle records written."""

    def count_shuffle_records(plan) -> int:
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return count_shuffle_records(
                plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan()
            )
        node_records = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return node_records + sum(
            count_shuffle_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    frame.collect()
    return count_shuffle_records(frame._jdf.queryExecution().executedPlan())
