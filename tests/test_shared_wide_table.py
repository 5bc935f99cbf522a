"""Tests for a wide table whose files are split across tasks, using synthetic records."""

import csv
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import made_up
from tests.comparing import assert_rows_equal
from tillhouse.intake.seller_index import load_seller_entries
from tillhouse.intake.seller_menu import SellerMenu
from tillhouse.sources.wide_table import WideTable

FIELDS = ["seller_id", "seller_city", "seller_state", "file"]


@pytest.mark.parametrize(
    ("split", "note"), [("lines", "a, b"), ("records", 'a\n"b"\nc')]
)
def test_splitting_files_across_tasks_preserves_row_order(
    spark, tmp_path, configure, as_if_large, split, note
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    rows = [(f"s{n // 50}", "town", "AA", f"{n} {note}") for n in range(400)]
    (tmp_path / "wide").mkdir()
    made_up.write_csv_file(tmp_path / "wide" / "9 a+b.csv", FIELDS, rows[:330])
    made_up.write_csv_file(tmp_path / "wide" / "10.csv", FIELDS, rows[330:])
    table = WideTable(spark, str(tmp_path / "wide"), split)

    actual_rows = table.read().withColumn("task", spark_partition_id()).collect()
    assert_rows_equal([row[:-1] for row in actual_rows], rows)
    assert len({row.task for row in actual_rows}) > 2
    assert_rows_equal(
        load_seller_entries(table), [(f"s{n}", "town", "AA") for n in range(8)]
    )

    menu = SellerMenu(table)
    menu.refresh()
    choices_df = menu.read().select("choice_no", "seller_id", "first_position")
    assert_rows_equal(choices_df, [(n + 1, f"s{n}", 50 * n + 1) for n in range(8)])

    table.append(spark.createDataFrame([("last", "new")], ["file", "coupon"]))
    stored_values = []
    for file in table.files_in_order():
        with open(urlparse(file.path).path, newline="") as csv_file:
            stored_values += [record["file"] for record in csv.DictReader(csv_file)]
    assert stored_values == [*(row[-1] for row in rows), "last"]
    assert len(table.files_in_order()) > 3
