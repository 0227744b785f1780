"""Fuzz tests that compare the field and line parsers with plain Python on random strings of edge-case tokens."""

import random
from datetime import date

from tallydesk.operators.staging import clean_agents, clean_tickets
from tallydesk.sources.exports import parse_export_lines
from tallydesk.sources.schemas import AGENTS
from tests.desk_data import RAW_LOADED_AT, make_table_df, ticket


def generate_random_strings(
    tokens: list[str], max_tokens: int, count: int = 20_000
) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def is_digits(text: str) -> bool:
    return text.isascii() and text.isdigit()


def test_date_parsing_matches_python_reference(spark):
    def parse_date(text: str) -> date | None:
        parts = text.split("/")
        if (
            len(parts) != 3
            or not all(map(is_digits, parts))
            or max(map(len, parts[:2])) > 2
            or len(parts[2]) != 4
        ):
            return None
        month, day, year = map(int, parts)
        try:
            return date(year, month, day)
        except ValueError:
            return None

    texts = generate_random_strings(
        [
            "2/",
            "10/",
            "29/",
            "31/",
            "1900",
            "2000",
            "1582",
            "0",
            "1",
            "/",
            " ",
            "-",
            "T",
            "٣",
        ],
        4,
    )
    staged_df = clean_tickets(
        make_table_df(spark, "tickets", [ticket(date=text) for text in texts])
    )
    expected = [parse_date(text) for text in texts]
    assert any(expected)
    assert [day for (day,) in staged_df.select("ticket_date").collect()] == expected


def test_level_and_label_parsing_matches_python_reference(spark):
    def parse_level_and_label(text: str) -> tuple:
        level, label, *_ = [part.strip(" ") for part in text.split(" - ")] + [""]
        return int(level) if len(level) == 1 and is_digits(level) else None, label

    texts = generate_random_strings(
        [" - ", " ", "-", "3", "0", "High", "é", "😀", "\t", "–"], 7
    )
    staged_df = clean_tickets(
        make_table_df(spark, "tickets", [ticket(priority=text) for text in texts])
    )
    assert staged_df.select("priority_level", "priority_label").collect() == [
        parse_level_and_label(text) for text in texts
    ]


def parse_csv_line(line: str) -> list[str] | None:
    """Split a CSV line into unquoted fields, or return None if the quoting is malformed."""
    fields = [""]
    for character in line:
        if character == "," and fields[-1].count('"') % 2 == 0:
            fields.append("")
        else:
            fields[-1] += character
    quoted = [field for field in fields if '"' in field]
    if any(
        len(field) < 2
        or field[0] + field[-1] != '""'
        or '"' in field[1:-1].replace('""', "")
        for field in quoted
    ):
        return None
    return [
        field[1:-1].replace('""', '"') if '"' in field else field for field in fields
    ]


def test_export_line_parsing_matches_python_reference(spark):
    def parse_agent_row(line: str) -> tuple | None:
        fields = parse_csv_line(line)
        if fields is None or len(fields) != 5:
            return None
        row = [field or None for field in fields]
        for index, bits in ((0, 63), (2, 31), (3, 31), (4, 31)):
            if text := fields[index]:
                if (
                    not is_digits(text[1:] if text[0] in "+-" else text)
                    or not -(2**bits) <= int(text) < 2**bits
                ):
                    return None
                row[index] = int(text)
        return tuple(row)

    rng = random.Random(7)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        "1",
        "0",
        "-",
        "+",
        " ",
        "x",
        "\r",
        "\0",
        "\\",
        "2147483648",
        "9223372036854775807",
    ]
    fuzzed = generate_random_strings(tokens, 4)
    lines = [
        ",".join(rng.choice(fuzzed) if rng.random() < 0.3 else "5" for _ in range(5))
        for _ in range(20_000)
    ]
    export = {
        "export_id": 1,
        "sheet": "agents",
        "exported_at": RAW_LOADED_AT,
        "csv_text": "\r\n".join(["header", *lines]),
    }
    parsed_df = parse_export_lines(
        make_table_df(spark, "sheet_exports", [export]), AGENTS
    ).filter("line_number > 1")
    actual = parsed_df.orderBy("line_number").select("reason", *AGENTS.cells).collect()
    assert [None if row.reason else row[1:] for row in actual] == [
        parse_agent_row(line) for line in lines
    ]
