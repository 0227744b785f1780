"""Ingestion of sheet exports: CSV files that help desks deliver to a drop folder.

Exports are named `<sheet>_<export id>_<yyyyMMddTHHmmss[.ffffff]>.csv`, where the timestamp is the export time.
An export can also be a folder of that name containing a single file, as written by Spark. Names that start
with a dot or an underscore mark in-progress files and are ignored.

Spark's CSV reader is too lenient to account for every line: it repairs stray quotes, skips whitespace-only
lines, and treats the first non-blank line as the header. This module therefore parses lines itself, using
only built-in functions.
"""

from codecs import BOM_UTF8
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    split,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.types import IntegralType

from tallydesk.functions.columns import first_match
from tallydesk.functions.frames import evaluate_once
from tallydesk.session import get_task_count
from tallydesk.sources.feeds import create_file_stream_reader
from tallydesk.sources.schemas import Sheet
from tallydesk.storage.files import Folder

LINE_SCHEMA = "file string, file_size long, split long, line string"

_EXPORT_NAME_PATTERN = (
    r"[/=]([a-z]+)_(-?[0-9]+)_([0-9]{8}T[0-9]{6}(?:\.[0-9]{1,6})?)\.csv(?:/[^/]+)?$"
)
_COMPACT_TIMESTAMP_PATTERN = "^(....)(..)(..)T(..)(..)"
# Spark's writer appends a line separator. Use CRLF, since LF would merge with a trailing CR in the text.
_LAST_LINE_END = "\r\n"

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive quantifiers
# keep matching time linear and stack usage constant, regardless of field length.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_CSV_LINE_PATTERN = rf"^(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def unpack_exports(archive_df: DataFrame, folder: str) -> None:
    """Restore archived exports (export_id, sheet, exported_at, csv_text) as files in a new drop folder."""
    timestamp = regexp_replace(
        translate(col("exported_at").cast("string"), " ", "T"), "[-:]", ""
    )
    file_name = concat(concat_ws("_", "sheet", "export_id", timestamp), lit(".csv"))
    files_df = archive_df.select(file_name.alias("export"), "csv_text").repartition(
        get_task_count(archive_df.sparkSession), "export"
    )
    location = Folder(archive_df.sparkSession, folder).location
    if location.startswith("file:"):
        _write_to_mounted_folder(files_df, Path(location.removeprefix("file:")))
    else:
        files_df.write.partitionBy("export").text(folder, lineSep=_LAST_LINE_END)


def read_export_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream incoming files as one row per `line`, with its `file`, `file_size` and input `split` offset."""
    lines_df = create_file_stream_reader(spark, "line string", files_per_batch).text(
        folder, lineSep="\n"
    )
    metadata_exprs = (
        "_metadata.file_path AS file",
        "_metadata.file_size",
        "_metadata.file_block_start AS split",
    )
    return lines_df.selectExpr(*metadata_exprs, "line")


def with_export_metadata(files_df: DataFrame) -> DataFrame:
    """Add `sheet`, `export_id` and `exported_at` parsed from `path`. Values that cannot be parsed are null."""
    sheet, export_id, timestamp = (
        regexp_extract("path", _EXPORT_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    return files_df.withColumns(
        {
            "path": _normalize_path("path"),
            "sheet": nullif(sheet, lit("")),
            "export_id": export_id.try_cast("bigint"),
            "exported_at": regexp_replace(
                timestamp, _COMPACT_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:"
            ).try_cast("timestamp_ntz"),
        }
    )


def assign_line_numbers(batch_df: DataFrame, exports_df: DataFrame) -> DataFrame:
    """Join a `read_export_stream` batch to `exports_df` and add a 1-based `line_number` within each file.

    A large file spans several input splits, so lines are numbered per split and offset by the rows in earlier splits.
    """
    split_keys = ["file", "file_size", "split"]
    split_window = Window.partitionBy(*split_keys).orderBy("row")
    lines_df = batch_df.withColumn("row", monotonically_increasing_id()).withColumn(
        "row", row_number().over(split_window)
    )
    sizes_df = lines_df.groupBy(*split_keys).agg(
        F.max("row").alias("rows"), F.sum(octet_length("line") + 1).alias("bytes")
    )
    splits_df = sizes_df.withColumn("path", _normalize_path("file")).selectExpr(
        *split_keys,
        "path",
        "sum(rows) OVER (PARTITION BY path ORDER BY split) - rows AS rows_before",
        "sum(rows) OVER (PARTITION BY path) AS last_line",
        f"file_size - sum(bytes) OVER (PARTITION BY path) IN (0, {len(BOM_UTF8)}) AS ends_with_line_feed",
    )
    # A trailing CR is part of the line ending only if it is followed by LF.
    ends_with_crlf = "endswith(line, '\\r') AND (rows_before + row < last_line OR ends_with_line_feed)"
    return lines_df.join(splits_df.join(exports_df, "path"), split_keys).selectExpr(
        *exports_df.drop("path").columns,
        "int(rows_before + row) AS line_number",
        f"if({ends_with_crlf}, string(left(binary(line), octet_length(line) - 1)), line) AS line",
    )


def parse_export_lines(numbered_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Parse the sheet's lines from `assign_line_numbers`, skipping empty lines and the header (line 1).

    Every row has the export time as `_synced_at`. Valid rows have the sheet's typed columns; rejected rows have the
    raw `line` and a `reason`. Lines end at LF or CRLF even inside quotes, so an unclosed quote invalidates one line
    rather than the rest of the file. Also accepts archived exports with their full contents in `csv_text`.
    """
    if "csv_text" in numbered_df.columns:
        exploded_df = numbered_df.select(
            "*", posexplode(split("csv_text", r"\r?\n")).alias("line_number", "line")
        )
        numbered_df = exploded_df.withColumn(
            "line_number", col("line_number") + 1
        ).drop("csv_text")
    lines_df = numbered_df.filter(col("sheet") == sheet.name).filter(
        "line_number > 1 AND line != ''"
    )
    tokenized_df = evaluate_once(lines_df.withColumn("cells", _cells("line")), "cells")
    fields_df = tokenized_df.selectExpr(
        "sheet",
        "export_id",
        "exported_at AS _synced_at",
        "line_number",
        "line",
        "array_size(cells) AS cell_count",
        *[
            f"nullif(get(cells, {index}), '') AS {name}"
            for index, name in enumerate(sheet.cells)
        ],
    )
    is_valid = isnull("reason")
    valid_fields = {name: when(is_valid, col(name)) for name in sheet.cells}
    return _cast_and_validate(fields_df, sheet).withColumns(
        {**valid_fields, "line": when(~is_valid, col("line"))}
    )


def _write_to_mounted_folder(files_df: DataFrame, folder: Path) -> None:
    """Write exports directly from the executors to a new folder on a shared mount.

    Avoids Spark's writer, which adds a folder and a checksum per file and may spawn a shell process for all three.
    """

    def write_export(export: tuple[str, bytes]) -> None:
        file_name, content = export
        temp_path = folder / f".{uuid4().hex}"
        temp_path.write_bytes(content + _LAST_LINE_END.encode())
        temp_path.replace(folder / quote(file_name, safe=""))

    folder.mkdir(parents=True)
    content = concat_ws(_LAST_LINE_END, collect_list(coalesce("csv_text", lit(""))))
    files_df.groupBy("export").agg(content.cast("binary")).foreach(write_export)


def _cast_and_validate(fields_df: DataFrame, sheet: Sheet) -> DataFrame:
    integer_columns = {
        name: when(col(name).rlike(_INTEGER_PATTERN), col(name).try_cast(data_type))
        for name, data_type in sheet.cells.items()
        if isinstance(data_type, IntegralType)
    }
    rejection_rules = [
        (isnull("cell_count"), "stray or unclosed quote"),
        (col("cell_count") < len(sheet.cells), "too few cells"),
        (col("cell_count") > len(sheet.cells), "too many cells"),
        *[
            (isnotnull(name) & parsed.isNull(), f"bad number in {name}")
            for name, parsed in integer_columns.items()
        ],
    ]
    return fields_df.withColumns(
        {**integer_columns, "reason": first_match(rejection_rules)}
    ).drop("cell_count")


def _normalize_path(path_col: str) -> Column:
    """Normalize `scheme:///path` to `scheme:/path`. Spark uses both forms for URIs without a host."""
    return regexp_replace(path_col, "^([^/]+:)///", "$1/")


def _cells(line_col: str) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(line_col, lit(",")), lit(rf"\G({_CSV_FIELD_PATTERN}),")
    )
    return when(~col(line_col).contains('"'), split(line_col, ",")).when(
        col(line_col).rlike(_CSV_LINE_PATTERN), transform(raw_fields, _unquote_field)
    )


def _unquote_field(cell: Column) -> Column:
    inner = substring(cell, 2, length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )
