"""Test appends to the wide table using synthetic records with deliberate data entry errors."""

from pathlib import Path

import pytest

from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows_equal
from tillhouse.intake import seller_index
from tillhouse.intake.append import append_form, append_raw, append_typed
from tillhouse.intake.order_lines import intake_order_lines
from tillhouse.intake.records import infer_field_type
from tillhouse.intake.seller_menu import SellerMenu
from tillhouse.sources import files, wide_table
from tillhouse.sources.raw import read_table
from tillhouse.sources.wide_table import WideTable
from tillhouse.statements import get_statement

FIELDS = ["price", "seller_id", "seller_city", "seller_state", "zip.prefix"]
EXISTING_ROWS = [("1.50", "s1", None, None, "01"), ("NA", "s1", "Town", "AA", None)]


@pytest.fixture
def table(spark, tmp_path):
    records = spark.createDataFrame(
        EXISTING_ROWS, ", ".join(f"`{name}` string" for name in FIELDS)
    )
    return WideTable.create(records, str(tmp_path / "wide"))


@pytest.fixture
def posts(spark):
    rows = [
        (1, "X", "007", "s1", "Typed", "12,50"),
        (2, "", " ", "s2", " Else ", " 1e1 "),
    ]
    columns = [
        "submission_id",
        "coupon",
        "zip.prefix",
        "seller_id",
        "seller_city",
        "price",
    ]
    return spark.createDataFrame(rows, columns).repartition(2)


def read_csv_bytes(directory):
    return {path: path.read_bytes() for path in Path(directory).glob("*.csv")}


@pytest.mark.parametrize(
    ("name", "kind"),
    [
        ("product_length_cm", "double"),
        ("product_name_length", "bigint"),
        ("is_late_delivery", "double"),
        ("review_score", "string"),
        ("Price", "string"),
    ],
)
def test_infers_field_type_from_name(name, kind):
    assert infer_field_type(name) == kind


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        WideTable(spark, str(tmp_path / "nothing"))


def test_append_form_drops_seller_location_and_unknown_fields(table, posts):
    files_before = read_csv_bytes(table.path)
    new_rows = [("12,50", "s1", None, None, "007"), (" 1e1 ", "s2", None, None, " ")]
    append_form(table, posts)
    assert_rows_equal(table.read(), EXISTING_ROWS + new_rows)
    assert files_before.items() <= read_csv_bytes(table.path).items()


def test_append_raw_evolves_schema_without_modifying_existing_files(table, posts):
    files_before = read_csv_bytes(table.path)
    new_rows = [
        ("12,50", "s1", "Typed", None, "007", "X"),
        (" 1e1 ", "s2", " Else ", None, " ", None),
    ]
    append_raw(table, posts)
    assert_rows_equal(table.read(), [(*row, None) for row in EXISTING_ROWS] + new_rows)
    assert table.fields == [*FIELDS, "coupon"]
    assert read_csv_bytes(table.path) == files_before

    append_raw(table, posts)
    assert table.read().count() == 6
    assert table.location == f"{table.path}.v2"


def test_append_typed_fills_seller_location_and_stores_invalid_numbers_verbatim(
    table, posts
):
    expected = [
        (1, None, "s1", "Town", "AA", 7, "price=12,50"),
        (2, 10.0, "s2", " Else ", None, None, None),
    ]
    assert_rows_equal(append_typed(table, posts), expected)
    new_rows = [
        ("12,50", "s1", "Town", "AA", "7"),
        ("10.0", "s2", " Else ", None, None),
    ]
    assert_rows_equal(table.read(), EXISTING_ROWS + new_rows)


def test_append_typed_matches_sql_definition(spark, small, tmp_path):
    wide_df = read_table(spark, small, "merged_records").drop("line_no")
    table = WideTable.create(wide_df, str(tmp_path / "wide"))
    appended_df = append_typed(table, read_table(spark, small, "submissions"))
    assert_matches_sql(appended_df, small, get_statement("typed_submissions"))


def test_append_migrates_single_file_table_to_directory(spark, posts, tmp_path):
    table = WideTable(
        spark, made_up.write_csv_file(tmp_path / "wide.csv", FIELDS, EXISTING_ROWS)
    )
    files_before = read_csv_bytes(tmp_path)
    append_form(table, posts)
    assert table.read().count() == 4
    assert read_csv_bytes(tmp_path) == files_before


def test_append_preserves_records_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "wide.csv").write_bytes(b"id,state\r\n1,AA\r\n2,BB\n3,CC\n4,DD\n")
    table = WideTable(spark, str(tmp_path / "wide.csv"))
    append_raw(table, spark.createDataFrame([("5", "EE")], ["id", "state"]))
    assert_rows_equal(table.read(), zip("12345", ["AA", "BB", "CC", "DD", "EE"]))


def test_incremental_append_does_not_reread_indexed_files(table, posts, monkeypatch):
    files_read, read_csv = [], seller_index.read_csv

    def spy_read_csv(spark, paths):
        files_read.append({Path(path).name for path in paths})
        return read_csv(spark, paths)

    monkeypatch.setattr(seller_index, "read_csv", spy_read_csv)
    monkeypatch.delattr(WideTable, "read")
    original_files = {path.name for path in read_csv_bytes(table.path)}
    append_typed(table, posts)
    first_batch_files = {
        path.name for path in read_csv_bytes(table.path)
    } - original_files
    second_batch_df = append_typed(table, posts.replace(" Else ", "Moved"))
    append_form(table, posts)
    assert files_read == [original_files, first_batch_files]
    assert_rows_equal(
        second_batch_df.select("seller_id", "seller_city"),
        [("s1", "Town"), ("s2", " Else ")],
    )


def test_seller_numbers_are_stable_across_appends_and_table_versions(
    spark, posts, tmp_path
):
    existing_rows = [(None, name, None, None, None) for name in ("z", "b", "z", "y")]
    table = WideTable(
        spark, made_up.write_csv_file(tmp_path / "a+b c.csv", FIELDS, existing_rows)
    )
    append_raw(table, posts.filter("seller_id = 's2'"))
    append_form(table, posts.filter("seller_id = 's1'"))
    SellerMenu(table).refresh()
    menu = SellerMenu(table).read()
    assert_rows_equal(
        menu.select("choice_no", "seller_id"), enumerate(["z", "b", "y", "s2", "s1"], 1)
    )


def test_seller_index_refreshes_after_external_file_rewrite(spark, tmp_path):
    for seller in ("before", "afterwards"):
        path = made_up.write_csv_file(tmp_path / "wide.csv", FIELDS, [(None, seller)])
        entries = seller_index.load_seller_entries(WideTable(spark, path))
        assert_rows_equal(entries.select("seller_id"), [(seller,)])


def test_interrupted_schema_evolution_preserves_existing_records(
    table, posts, monkeypatch
):
    write_csv = wide_table.write_csv

    def write_one_row_then_fail(df, path, mode):
        write_csv(df.limit(1), path, mode)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(wide_table, "write_csv", write_one_row_then_fail)
        append_raw(table, posts, batch="monday")
    assert_rows_equal(table.read(), EXISTING_ROWS)
    for _ in range(2):
        append_raw(table, posts, batch="monday")
        assert table.read().count() == 4


def test_named_batch_append_is_idempotent_after_partial_commit(
    table, posts, monkeypatch
):
    move = files.move

    def move_then_fail(*args):
        move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_then_fail)
        append_form(table, posts, batch="monday")
    for _ in range(2):
        append_form(table, posts, batch="monday")
        assert table.read().count() == 4


def test_each_submission_is_ingested_or_quarantined_exactly_once(spark, odd, tmp_path):
    for _ in range(2):
        lines_df = intake_order_lines(spark, odd, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "entered_lines_quarantine"))
    all_ids = read_table(spark, odd, "submissions").select("submission_id").collect()
    assert not quarantined_df.isEmpty()
    assert_rows_equal(
        lines_df.select("submission_id").union(quarantined_df.select("submission_id")),
        all_ids,
    )
