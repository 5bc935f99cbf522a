"""Tests for CSV loading with schema inference. Files are synthetic, and some are deliberately malformed."""

from datetime import datetime

import pytest

from tests.comparing import assert_rows_equal
from tillhouse.sources.typed_load import load_all, load_csv


def test_infers_types_across_all_files_with_mixed_line_endings(spark, tmp_path):
    source_dir = tmp_path / "export"
    source_dir.mkdir()
    header = b"zip,price,at,note,none"
    (source_dir / "a.csv").write_bytes(
        header + b'\r\n01037,1,2023-03-12,"a\r\nb",\n1037,inf,,7,\r\n'
    )
    (source_dir / "b.csv").write_bytes(header + b"\n-2,2.5,2023-03-12T02:30:00,,\n")
    time_range = (datetime(2023, 3, 12), datetime(2023, 3, 12, 2, 30))
    expected = [
        ("t", "zip", "integer", 3, 0, 2, None, -2.0, 1037.0, None, None),
        ("t", "price", "decimal", 3, 0, 3, None, 1.0, 2.5, None, None),
        ("t", "at", "time", 3, 1, 2, None, None, None, *time_range),
        ("t", "note", "text", 3, 1, 2, 5, None, None, None, None),
        ("t", "none", "text", 3, 3, 0, None, None, None, None, None),
    ]
    assert_rows_equal(
        load_all(spark, {"t": str(source_dir)}, str(tmp_path / "out")), expected
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [(None, "PATH_NOT_FOUND"), ("a,b\n3,y\n4,z,extra\n", "Not a CSV record")],
)
def test_failed_load_leaves_target_table_unchanged(spark, tmp_path, text, complaint):
    valid_path = tmp_path / "good.csv"
    invalid_path = tmp_path / "bad.csv"
    target_path = str(tmp_path / "table")
    valid_path.write_text("a,b\n1,x\n")
    load_csv(spark, str(valid_path), target_path)
    if text:
        invalid_path.write_text(text)
    with pytest.raises(Exception, match=complaint):
        load_csv(spark, str(invalid_path), target_path)
    assert_rows_equal(spark.read.parquet(target_path), [(1, "x")])
