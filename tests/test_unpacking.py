"""Tests for restoring archived exports, using synthetic data."""

from datetime import datetime

import pytest

from tallydesk.sources.exports import unpack_exports
from tests.desk_data import make_table_df


def test_unpack_to_mounted_dir_writes_one_file_per_export_without_overwriting(
    spark, tmp_path
):
    csv_texts = ["", "\ufeffheader\né,1\r", "header\r\n2\n"]
    output_dir = tmp_path / "drop folder"
    export_metadata = {"sheet": "agents", "exported_at": datetime(2026, 1, 2, 3, 4, 5)}
    rows = [
        export_metadata | {"export_id": export_id, "csv_text": text}
        for export_id, text in enumerate(csv_texts)
    ]
    archive_df = make_table_df(spark, "sheet_exports", rows)
    unpack_exports(archive_df, str(output_dir))
    expected = {
        f"agents_{export_id}_20260102T030405.csv": f"{text}\r\n".encode()
        for export_id, text in enumerate(csv_texts)
    }
    assert {file.name: file.read_bytes() for file in output_dir.iterdir()} == expected
    with pytest.raises(FileExistsError):
        unpack_exports(archive_df, str(output_dir))
