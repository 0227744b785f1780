"""Declared schemas of the input tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Sheet:
    """A manually edited help desk sheet, defined by its ordered columns and intended primary key."""

    name: str
    key: str
    cells: dict[str, DataType]
    personal_cells: tuple[str, ...] = ()

    @property
    def raw_schema(self) -> StructType:
        """Schema of the raw table: the sheet's columns plus a load timestamp."""
        return build_schema(**self.cells, _synced_at=TIMESTAMP_NTZ)

    @property
    def change_schema(self) -> StructType:
        """Schema of the change feed, where each record is a full row after an edit or a delete marker."""
        return build_schema(
            change_id=LONG, **self.cells, _deleted=BOOLEAN, _synced_at=TIMESTAMP_NTZ
        )


TICKETS = Sheet(
    name="tickets",
    key="id_ticket",
    cells={
        "id_ticket": TEXT,
        "agent_id": LONG,
        "employee_id": LONG,
        "date": TEXT,
        "issue_type": TEXT,
        "request_category": TEXT,
        "priority": TEXT,
        "severity": TEXT,
        "satisfaction_rate": INT,
        "resolution_time_days_": INT,
    },
)

AGENTS = Sheet(
    name="agents",
    key="agent_id",
    cells={
        "agent_id": LONG,
        "email": TEXT,
        "year_of_birth": INT,
        "month_of_birth": INT,
        "day_of_birth": INT,
    },
    personal_cells=("year_of_birth", "month_of_birth", "day_of_birth"),
)

SHEETS = (TICKETS, AGENTS)

TABLE_SCHEMAS = {
    "tickets": TICKETS.raw_schema,
    "agents": AGENTS.raw_schema,
    "ticket_syncs": TICKETS.change_schema,
    "agent_syncs": AGENTS.change_schema,
    "sheet_exports": build_schema(
        export_id=LONG, sheet=TEXT, exported_at=TIMESTAMP_NTZ, csv_text=TEXT
    ),
    "dashboard_filters": build_schema(
        filter_id=LONG,
        date_from=DATE,
        date_to=DATE,
        status=TEXT,
        severity_tiers=TEXT_ARRAY,
        request_categories=TEXT_ARRAY,
    ),
    "sla_targets": build_schema(policy=TEXT, severity_level=INT, target_days=INT),
    "quality_rules": build_schema(
        rule_id=LONG,
        model=TEXT,
        check_kind=TEXT,
        column_names=TEXT_ARRAY,
        arguments=TEXT_ARRAY,
        warn_only=BOOLEAN,
    ),
}
