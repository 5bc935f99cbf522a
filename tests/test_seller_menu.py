"""Tests for the persisted seller menu, using synthetic records."""

from pathlib import Path

import pytest

from tests import made_up
from tests.comparing import assert_rows_equal
from tillhouse.intake.append import append_form, append_raw
from tillhouse.intake.seller_menu import SellerMenu
from tillhouse.sources import wide_table
from tillhouse.sources.wide_table import WideTable

FIELDS = ["seller_id", "seller_city", "seller_state", "note"]
STARTING_MENU = [(1, "z", 1), (2, None, 3), (3, "b", 4)]


@pytest.fixture
def table(spark, tmp_path):
    """Create a table whose second file is older and larger, so only file names give the right order."""
    table_dir = tmp_path / "wide"
    table_dir.mkdir()
    made_up.write_csv_file(
        table_dir / "10.csv", FIELDS, [("b", "", "", "x" * 99), ("z", "", "", "")]
    )
    first_file_rows = [("z", "", "", "two\nlines"), ("z", "", "", ""), ("", "", "", "")]
    made_up.write_csv_file(table_dir / "9.csv", FIELDS, first_file_rows)
    return WideTable(spark, str(table_dir))


def posts(spark, *seller_ids):
    return spark.createDataFrame(
        [(seller_id, "new") for seller_id in seller_ids], ["seller_id", "coupon"]
    )


def refresh_and_read_menu(table):
    menu = SellerMenu(table)
    menu.refresh()
    return menu.read().select("choice_no", "seller_id", "first_position")


def test_refresh_reads_only_appended_files(spark, table, monkeypatch):
    assert_rows_equal(refresh_and_read_menu(table), STARTING_MENU)
    read_csv, files_read = wide_table.read_csv, []

    def spy_read_csv(session, paths):
        files_read.extend(Path(path).name for path in paths)
        return read_csv(session, paths)

    monkeypatch.setattr(wide_table, "read_csv", spy_read_csv)
    append_form(table, posts(spark, "z", "y", "a"))
    for _ in range(2):
        assert_rows_equal(
            refresh_and_read_menu(table), [*STARTING_MENU, (4, "y", 7), (5, "a", 8)]
        )
    assert len(files_read) == len(set(files_read))
    assert not {"9.csv", "10.csv"} & set(files_read)


@pytest.mark.parametrize("refresh_first", [False, True])
def test_positions_are_stable_across_table_versions(spark, table, refresh_first):
    if refresh_first:
        refresh_and_read_menu(table)
    append_form(table, posts(spark, "y"))
    append_raw(table, posts(spark, "x", "b"))
    append_form(table, posts(spark, "a"))
    assert table.location.endswith(".v2")
    assert_rows_equal(
        refresh_and_read_menu(table),
        [*STARTING_MENU, (4, "y", 6), (5, "x", 7), (6, "a", 9)],
    )
