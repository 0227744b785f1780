"""Ingestion of sheet exports into raw tables.

The job maintains five tables in its store:

- `tickets` and `agents`: one row per parsed line, with its `export_id` and the export timestamp as load time;
- `rejected_lines`: the quarantine table, with each malformed line, its line number and the rejection reason;
- `landed_files`: one audit row per export, with the counts of ingested and rejected lines;
- `skipped_files`: every other file in the drop folder, with the reason it was skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnotnull,
    isnull,
    row_number,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallydesk.functions.columns import first_match, totals
from tallydesk.functions.frames import nullify_columns, union_by_name
from tallydesk.session import create_literal_df, session_settings, get_task_count
from tallydesk.sources.exports import (
    LINE_SCHEMA,
    parse_export_lines,
    read_export_stream,
    assign_line_numbers,
    with_export_metadata,
)
from tallydesk.sources.schemas import AGENTS, SHEETS, TICKETS, Sheet
from tallydesk.sources.tables import RawSources
from tallydesk.storage.store import Store, Transaction
from tallydesk.streaming.runner import get_batch_files, start_stream

_REJECTED_TABLE = "rejected_lines"
_ACCEPTED = "accepted_files"
_SKIPPED = "skipped_files"
_AUDIT_TABLE = "landed_files"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class ExportIngest:
    """Ingests each export in a drop folder exactly once, across reruns and restarts.

    Every file is recorded, including empty ones. A file is permanently skipped if its name is not a valid export name,
    it belongs to none of `sheets`, or its export id is a duplicate. Among duplicates in one batch, the earliest
    export is ingested.

    With `drop_personal_data`, birth dates are stored as null. The text of rejected agent lines is also
    set to null, since a malformed line may contain a birth date at any position.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        sheets: Sequence[Sheet] = SHEETS,
        drop_personal_data: bool = False,
    ):
        self.store = Store(spark, location)
        self._sheets = sheets
        self._drop_personal_data = drop_personal_data

    def start(
        self, folder: str, files_per_batch: int | None = None, every: str | None = None
    ) -> StreamingQuery:
        """Start ingesting new exports from `folder`. If `every` is set, keep polling at that interval."""

        def ingest_batch(transaction: Transaction, batch_df: DataFrame) -> None:
            self._land(transaction, get_batch_files(transaction), batch_df)

        return start_stream(
            read_export_stream(self.store.spark, folder, files_per_batch),
            self.store,
            ingest_batch,
            every=every,
        )

    def run(
        self, folder: str, files_per_batch: int | None = None, every: str | None = None
    ) -> None:
        """Run the stream until it terminates. All tables exist afterwards, even if no export has arrived yet."""
        spark = self.store.spark
        # By default, Spark lists the drop folder with one task per export.
        with session_settings(
            spark, {_LISTING_PARALLELISM_SETTING: str(get_task_count(spark))}
        ):
            self.start(folder, files_per_batch, every).awaitTermination()
        if _AUDIT_TABLE not in self.store:
            with self.store.transaction() as transaction:
                self._land(
                    transaction,
                    create_literal_df(spark, [], "path string"),
                    create_literal_df(spark, [], LINE_SCHEMA),
                )

    def landed(self, sheet: Sheet) -> DataFrame:
        """Return the sheet's raw table."""
        return self.store.read(sheet.name)

    def rejected_lines(self) -> DataFrame:
        """Return the quarantined lines of both sheets."""
        return self.store.read(_REJECTED_TABLE)

    def landed_files(self) -> DataFrame:
        """Return one audit row per ingested export."""
        return self.store.read(_AUDIT_TABLE)

    def skipped_files(self) -> DataFrame:
        """Return the `path` and `reason` for every skipped file."""
        return self.store.read(_SKIPPED)

    def raw_sources(self) -> RawSources:
        """Return the current locations of the two raw tables, for use as build inputs."""
        return RawSources(
            self.store.location(TICKETS.name), self.store.location(AGENTS.name)
        )

    def _lines(self, numbered_lines: DataFrame, sheet: Sheet) -> DataFrame:
        parsed_lines = parse_export_lines(numbered_lines, sheet)
        if self._drop_personal_data and sheet.personal_cells:
            return nullify_columns(parsed_lines, ["line", *sheet.personal_cells])
        return parsed_lines

    def _accept(self, transaction: Transaction, files: DataFrame) -> DataFrame:
        """Record each file in the batch as accepted or skipped, and return the accepted files."""
        export_key = ["sheet", "export_id"]
        is_duplicate = (
            row_number().over(
                Window.partitionBy(*export_key).orderBy(
                    asc_nulls_last("exported_at"), "path"
                )
            )
            > 1
        )
        if _AUDIT_TABLE in transaction:
            files = files.join(transaction.read(_AUDIT_TABLE), export_key, "left")
            is_duplicate = is_duplicate | isnotnull("lines_landed")
        skip_reasons = [
            (isnull("export_id") | isnull("exported_at"), "not named like an export"),
            (
                ~col("sheet").isin([sheet.name for sheet in self._sheets]),
                "not a sheet of this job",
            ),
            (is_duplicate, "export already landed"),
        ]
        target_table = when(isnull("reason"), _ACCEPTED).otherwise(_SKIPPED)
        columns_by_table = {
            _ACCEPTED: ["path", *export_key, "exported_at"],
            _SKIPPED: ["path", "reason"],
        }
        return transaction.append_routed(
            files.withColumn("reason", first_match(skip_reasons)),
            target_table,
            columns_by_table,
        )[_ACCEPTED]

    def _land(
        self, transaction: Transaction, files: DataFrame, batch_df: DataFrame
    ) -> None:
        accepted_files = self._accept(transaction, with_export_metadata(files))
        numbered_lines = assign_line_numbers(batch_df, accepted_files)
        appended = transaction.append_routed(
            union_by_name(self._lines(numbered_lines, sheet) for sheet in self._sheets),
            when(isnotnull("reason"), _REJECTED_TABLE).otherwise(col("sheet")),
            {
                **{
                    sheet.name: ["export_id", *sheet.raw_schema.names]
                    for sheet in self._sheets
                },
                _REJECTED_TABLE: [
                    "export_id",
                    "sheet",
                    "line_number",
                    "line",
                    "reason",
                ],
            },
        )
        audit_inputs = [
            accepted_files,
            appended[_REJECTED_TABLE].selectExpr(
                "export_id", "sheet", "1 AS lines_rejected"
            ),
            *[
                appended[sheet.name].selectExpr(
                    "export_id", f"'{sheet.name}' AS sheet", "1 AS lines_landed"
                )
                for sheet in self._sheets
            ],
        ]
        audit_df = (
            union_by_name(audit_inputs)
            .groupBy("export_id", "sheet")
            .agg(*totals("lines_landed", "lines_rejected"))
        )
        transaction.append(_AUDIT_TABLE, audit_df)
