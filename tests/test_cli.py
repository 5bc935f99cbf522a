"""Tests for each CLI command, using the shared Spark session."""

import re
from pathlib import Path

import pytest

from tests import made_up
from tests.comparing import assert_matches_sql
from tillhouse.cli import main
from tillhouse.jobs import get_all_jobs, get_jobs_by_subject
from tillhouse.plans.releases import Releases
from tillhouse.statements import get_statement

FIELDS = ["seller_id", "seller_city", "seller_state", "price"]


@pytest.fixture
def exports(tiny, tmp_path):
    return made_up.write_exports(tmp_path / "exports", made_up.read_tables(tiny))


@pytest.fixture
def wide_file(tmp_path):
    return made_up.write_csv_file(
        tmp_path / "wide.csv", FIELDS, [("s1", "Town", "AA", "1.50")]
    )


def read_stored_records(folder):
    return sorted(tuple(record.values()) for record in made_up.read_csv_files(folder))


def test_list_prints_all_jobs(capsys):
    main(["list"])
    listed_jobs = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[:1] == " "
    ]
    assert listed_jobs == list(get_all_jobs())


def test_docs_cover_all_jobs_except_single_steps():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    documented_jobs = re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE)
    assert sorted(documented_jobs) == sorted(
        get_all_jobs().keys() - get_jobs_by_subject("Single steps").keys()
    )


def test_describe_prints_column_types(spark, exports, capsys):
    main(["describe", exports])
    [line] = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "geolocation_lat" in line
    ]
    assert "decimal" in line


def test_intake_is_idempotent_for_named_batch(spark, wide_file, tmp_path):
    submissions_path = made_up.write_csv_file(
        tmp_path / "posts.csv", ["price", "seller_id"], [("2", "s1")]
    )
    for _ in range(2):
        main(["intake", "typed", wide_file, submissions_path, "--batch", "monday"])
    expected = [("s1", "Town", "AA", "1.50"), ("s1", "Town", "AA", "2.0")]
    assert read_stored_records(f"{wide_file}.v2") == expected


def test_enter_stores_record_and_sellers_lists_new_seller(spark, wide_file, capsys):
    main(["enter", "typed", wide_file, "seller_id=s2", "seller_city=a=b", "price= 3 "])
    expected = [("s1", "Town", "AA", "1.50"), ("s2", "a=b", "", "3.0")]
    assert read_stored_records(f"{wide_file}.v2") == expected
    main(["sellers", wide_file])
    assert "|1|s1|Town|AA|\n|2|s2|a=b|NULL|" in capsys.readouterr().out.replace(" ", "")


def test_watch_appends_available_submissions_and_exits(spark, wide_file, tmp_path):
    submission = {"submission_id": 1, "seller_id": "s1", "price": "3x"}
    input_dir = made_up.write_tables(tmp_path / "inbox", submissions=[submission])
    main(["watch", wide_file, input_dir, str(tmp_path / "state")])
    expected = [("s1", "Town", "AA", "1.50"), ("s1", "Town", "AA", "3x")]
    assert read_stored_records(f"{wide_file}.v2") == expected


def test_run_writes_job_results_to_output_dir(spark, tiny, tmp_path):
    main(["run", "product_abc_classes", tiny, "--output-dir", str(tmp_path)])
    actual_df = spark.read.parquet(str(tmp_path / "results" / "product_abc_classes"))
    assert_matches_sql(actual_df, tiny, get_statement("product_abc_classes"))


def test_run_rejects_cutoff_if_job_does_not_support_it(spark, tiny):
    with pytest.raises(SystemExit, match="takes no cut-off"):
        main(["run", "monthly_sales", tiny, "--cutoff", "2023-01-01"])


def test_load_stores_typed_rows(spark, wide_file, tmp_path):
    main(["load", wide_file, str(tmp_path / "typed")])
    assert spark.read.parquet(str(tmp_path / "typed")).collect() == [
        ("s1", "Town", "AA", 1.5)
    ]


def test_releases_rolls_back_to_retained_release(spark, tmp_path, capsys):
    for name in ("monday", "tuesday"):
        Releases(spark, str(tmp_path)).publish(name, {"numbers": spark.range(1)})
    main(["releases", str(tmp_path), "--make-current", "1"])
    assert capsys.readouterr().out == "* 1 monday\n  2 tuesday\n"
