"""Builders for small test datasets. All names, email addresses and birth dates are synthetic."""

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallydesk.quality.standard_rules import build_standard_rules
from tallydesk.sources.schemas import AGENTS, TABLE_SCHEMAS, TICKETS

RAW_LOADED_AT = datetime(2016, 3, 1)


def ticket(id_ticket="T", **cells) -> dict:
    """Build a raw ticket with valid defaults, overridden by `cells`."""
    return {
        "id_ticket": id_ticket,
        "agent_id": 1,
        "employee_id": 100,
        "date": "1/4/2016",
        "issue_type": "IT Request",
        "request_category": "Hardware",
        "priority": "3 - High",
        "severity": "2 - Normal",
        "satisfaction_rate": 5,
        "resolution_time_days_": 1,
        "_synced_at": RAW_LOADED_AT,
    } | cells


def agent(
    agent_id=1, email="ana.ruiz@example.com", born=(1990, 2, 28), **cells
) -> dict:
    birth_fields = dict(zip(AGENTS.personal_cells, born, strict=True))
    return {
        "agent_id": agent_id,
        "email": email,
        **birth_fields,
        "_synced_at": RAW_LOADED_AT,
    } | cells


def make_change_record(
    change_id: int, row: dict, day: float = 1, deleted: bool = False
) -> dict:
    """Build a change record from `row`, loaded `day` days after the raw tables."""
    return row | {
        "change_id": change_id,
        "_deleted": deleted,
        "_synced_at": RAW_LOADED_AT + timedelta(days=day),
    }


def _to_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))


def make_table_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), TABLE_SCHEMAS[table])


def write_data_folder(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except `quality_rules`, which gets the standard rules."""
    tables.setdefault("quality_rules", [vars(rule) for rule in build_standard_rules()])
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_feed_file(feed_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Write `rows` to a new Parquet file in `feed_dir`."""
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), feed_dir / f"{uuid4().hex}.parquet")


# Eight tickets that cover both sides of every KPI threshold.
_EXAMPLE_TICKET_ROWS = [
    ("A", 1, 100, "1/1/2016", "IT Request", "Hardware", "3 - High", "2 - Normal", 5, 0),
    ("B", 1, 100, "1/1/2016", "IT Request", "Hardware", "3 - High", "2 - Normal", 4, 3),
    ("C", 1, 100, "01/03/2016", "IT Request", "Hardware", "2 - Mid", "3 - Mayor", 3, 4),
    ("D", 2, 100, "1/4/2016", "IT Request", "Hardware", "2 - Mid", "3 - Mayor", 2, 8),
    ("E", 2, 100, "1/25/2016", "IT Error", "System", "1 - Low", "4 - Urgent", 1, 7),
    (
        "F",
        2,
        100,
        "2/1/2016",
        "IT Error",
        "System",
        "0 - Unassiged",
        "0 - Unclasified",
        None,
        1,
    ),
    (
        "G",
        1,
        100,
        "2/20/2016",
        "IT Request",
        "Software",
        "1 - Low",
        "1 - Minor",
        4,
        None,
    ),
    (
        "H",
        9,
        100,
        "2/2/2016",
        "IT Error",
        "Login Access",
        "3 - High",
        "2 - Normal",
        5,
        0,
    ),
]
EXAMPLE_TICKETS = [
    ticket(**dict(zip(TICKETS.cells, row, strict=True))) for row in _EXAMPLE_TICKET_ROWS
]
EXAMPLE_AGENTS = [
    agent(1, "ana.ruiz@example.com"),
    agent(2, "BEN.OKAFOR@example.com", (1992, 2, 29)),
    agent(3, "mary-jane.lee@example.com", (1985, 12, 1)),
]

# Synthetic, deliberately malformed values for each column.
_EDGE_CASE_TICKET_VALUES = {
    "id_ticket": [None, "", "TBD", "TBD", "t1", "T1 "],
    "agent_id": [None, 99, -1, 2**63 - 1],
    "employee_id": [None, -(2**63)],
    "date": [
        None,
        "",
        "2/30/2025",
        "2025-03-01",
        "3/1/25",
        "3/1/2025 ",
        "3/1/2025\n",
        "1/1/0000",
        "1/2/2026",
    ],
    "issue_type": [None, "", "it error", "IT Request|Hardware"],
    "request_category": [
        None,
        "",
        "hardware",
        "Périphérique",
        'say "no", twice',
        "Hardware|",
        "x" * 5000,
    ],
    "priority": [
        None,
        "",
        "High",
        "10 - High",
        "2 - Medium",
        " 1 -  Low ",
        "3 - High - now",
        "x - Low",
        "9 - ",
    ],
    "severity": [
        None,
        "",
        "3 - Major",
        "0 - Minor",
        "2-Normal",
        "5 - Outage",
        "2 - - a",
        "٢ - Normal",
        "4",
    ],
    "satisfaction_rate": [None, None, -1, 0, 6, 9, 10, -(2**31)],
    "resolution_time_days_": [None, None, -1, -40, 31, 10000, -(2**31)],
}
_EDGE_CASE_EMAILS = [
    None,
    "",
    "n/a",
    " Ana.Ruiz@example.com ",
    "o'neil.ANA-lu.third@example.com",
    "élodie.østby2b@example.com",
    "a.b@example.com\n",
    "a.b@@example.com",
    "..@example.com",
    "...@example.com",
    "a.b@exampleXcom",
]
_BIRTH_DATES = [
    (1990, 1, 1),
    (2000, 2, 29),
    (1900, 2, 29),
    (87, 4, 30),
    (0, 1, 1),
    (19900, 2, 30),
    (1990, 13, 1),
]
_EDGE_CASE_CSV_LINES = [
    "",
    " ",
    ",,,,",
    ",,,,,,,,,",
    '"open,1,2,3,4',
    'a"b,1,2,3,4',
    "1,x,1.5,2,3",
    '"+7","",-0,1,02',
    "a\rb",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate input tables with about one in six values an edge case, plus duplicate rows, duplicate keys and ties."""
    rng = random.Random(seed)

    def make_timestamp(start: datetime) -> datetime:
        return start + timedelta(
            hours=24 * rng.randrange(0, 70, 3) + rng.choice([0, 2.5, 24, 24.001])
        )

    def make_ticket() -> dict:
        opened_date = date(2024, 11, 1) + timedelta(
            days=rng.choice([rng.randrange(120), rng.randrange(430)])
        )
        row = ticket(
            f"T{rng.randrange(1500)}",
            agent_id=rng.choice([1, rng.randrange(1, 14)]),
            employee_id=rng.randrange(12),
            date=f"{opened_date.month}/{opened_date.day:02d}/{opened_date.year}",
            issue_type=rng.choice(["IT Request", "IT Error"]),
            request_category=rng.choice(
                ["System", "Hardware", "Login Access", "Software"]
            ),
            priority=rng.choice(["0 - Unassiged", "1 - Low", "2 - Mid", "3 - High"]),
            severity=rng.choice(
                [
                    "0 - Unclasified",
                    "1 - Minor",
                    "2 - Normal",
                    "3 - Mayor",
                    "4 - Urgent",
                ]
            ),
            satisfaction_rate=rng.randint(1, 5),
            resolution_time_days_=rng.randrange(12),
            _synced_at=make_timestamp(datetime(2025, 3, 9)),
        )
        return row | {
            col: rng.choice(vals)
            for col, vals in _EDGE_CASE_TICKET_VALUES.items()
            if rng.random() < 1 / 6
        }

    def make_skewed_ticket() -> dict:
        return make_ticket() | rng.choice([{}, {"id_ticket": f"T{rng.randrange(30)}"}])

    def make_agent() -> dict:
        email = rng.choice(
            [
                rng.choice(_EDGE_CASE_EMAILS),
                f"ana.ruiz{rng.choice(['', *range(9)])}@example.com",
            ]
        )
        agent_id = rng.choice([None, -1, *range(1, 12), *range(20, 30)])
        return agent(
            agent_id,
            email,
            rng.choice(_BIRTH_DATES),
            _synced_at=make_timestamp(datetime(2025, 10, 24)),
        )

    def make_changes(make_row, count: int) -> list[dict]:
        start = datetime(2026, 1, 1)
        return add_duplicates(
            make_row()
            | {
                "change_id": i * 9001,
                "_deleted": rng.random() < 0.2,
                "_synced_at": make_timestamp(start),
            }
            for i in range(count)
        )

    def add_duplicates(rows: Iterable[dict]) -> list[dict]:
        rows = list(rows)
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        return rows

    def format_csv_field(value) -> str:
        text = "" if value is None else str(value)
        return '"{}"'.format(text.replace('"', '""')) if rng.random() < 0.3 else text

    def make_export(export_id: int) -> dict:
        sheet, make_row = rng.choice([(TICKETS, make_ticket), (AGENTS, make_agent)])
        rows = [make_row() for _ in range(rng.choice([0, 25]))]
        lines = [
            ",".join(format_csv_field(row[col]) for col in sheet.cells) for row in rows
        ]
        lines += rng.sample(_EDGE_CASE_CSV_LINES, 5 if rows else 0)
        rng.shuffle(lines)
        header = rng.choice(["", "\ufeff" + ",".join(sheet.cells)])
        text = rng.choice(["\n", "\r\n"]).join([header, *lines]) + rng.choice(
            ["", "\n", "\r"]
        )
        name = rng.choice([sheet.name] * 8 + ["Tickets"])
        return {
            "export_id": export_id,
            "sheet": name,
            "exported_at": make_timestamp(datetime(2025, 3, 9)),
            "csv_text": text,
        }

    def make_dashboard_filter(filter_id: int) -> dict:
        def sample_values(values: list) -> list | None:
            return rng.choice(
                [
                    None,
                    [],
                    [None],
                    rng.choices(values, k=1),
                    rng.choices([*values, None], k=4),
                ]
            )

        dates = [None, date(2024, 12, 1), date(2025, 1, 15), date(2025, 2, 1)]
        return {
            "filter_id": filter_id,
            "date_from": rng.choice(dates),
            "date_to": rng.choice(dates),
            "status": rng.choice([None, "all", "open", "resolved", "Open"]),
            "severity_tiers": sample_values(
                ["Unknown", "Low", "Medium", "High", "Critical", "high"]
            ),
            "request_categories": sample_values(
                ["System", "Hardware", "Software", "hardware", ""]
            ),
        }

    sla_targets = [
        ("tiered", 2, 5),
        ("tiered", 4, 0),
        ("Tiered", 1, 9),
        ("beyond", 12, 1),
        ("below", -1, 0),
    ]
    return {
        "tickets": add_duplicates(make_ticket() for _ in range(900)),
        "agents": add_duplicates(make_agent() for _ in range(30)),
        "ticket_syncs": make_changes(make_skewed_ticket, 500),
        "agent_syncs": make_changes(make_agent, 16),
        "sheet_exports": [make_export(export_id) for export_id in range(-2, 16)],
        "dashboard_filters": [
            make_dashboard_filter(filter_id) for filter_id in range(200)
        ],
        "sla_targets": [
            dict(zip(TABLE_SCHEMAS["sla_targets"].names, row, strict=True))
            for row in sla_targets
        ],
    }
