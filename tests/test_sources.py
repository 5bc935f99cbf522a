"""Tests for reading and writing CSV and Parquet, using synthetic edge-case strings."""

import csv
import gzip
import io
import random
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from tests import made_up
from tests.comparing import assert_rows_equal
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.inference import infer_column_kinds, read_csv_with_inferred_types
from tillhouse.sources.parquet import append_new_rows, replace_table
from tillhouse.sources.raw import read_export


def test_arbitrary_text_round_trips_and_matches_external_csv_reader(spark, tmp_path):
    rng = random.Random(1)
    tokens = [*"a \t\n\r\"',\\#é😀 ﻿\0", "\r\n", '""', "NA", "null", "007", "3.0"]

    def generate_text():
        return "".join(rng.choices(tokens, k=rng.randint(0, 5)))

    rows = [(generate_text(), generate_text(), generate_text()) for _ in range(3000)]
    rows += [(None, None, None), ("a", "b.c", "d e"), ("x" * 100_000, "", None)]
    write_csv(spark.createDataFrame(rows, ["a", "b.c", "d e"]), str(tmp_path / "t"))

    stored_df = read_csv(spark, str(tmp_path / "t"))
    assert stored_df.columns == ["a", "b.c", "d e"]
    assert_rows_equal(stored_df, [[value or None for value in row] for row in rows])
    external_rows = [
        record.values() for record in made_up.read_csv_files(tmp_path / "t")
    ]
    assert_rows_equal(external_rows, [[value or "" for value in row] for row in rows])


def test_strips_crlf_terminators_and_byte_order_mark(spark, tmp_path):
    rows = [("1", "x\r\ny"), ("2", "x\ny"), ("3", "z"), ("4", None)]
    path = made_up.write_csv_file(
        tmp_path / "t.csv", ["id", "note"], rows, encoding="utf-8-sig"
    )
    assert read_csv(spark, path).columns == ["id", "note"]
    assert_rows_equal(read_csv(spark, path), rows)


@pytest.mark.parametrize("split", ["files", "lines"])
def test_file_is_split_into_partitions_only_when_requested(
    spark, configure, tmp_path, split
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    rows = [(str(i), 'a,"b"') for i in range(1000)]
    path = made_up.write_csv_file(tmp_path / "t.csv", ["id", "note"], rows)
    df = read_csv(spark, path, split=split)
    assert (df.rdd.getNumPartitions() > 1) == (split == "lines")
    assert_rows_equal(df, rows)


@pytest.mark.parametrize("split", ["files", "lines", "records"])
@pytest.mark.parametrize(
    ("text", "refused_by"),
    [
        ('a,b,c,d\n1,5" disk,"x\ny",7" fan\n', ["lines", "records"]),
        ('id,note\n1,a 5" disk\n2,"x\ny"\n3,z\n', ["lines", "records"]),
        ('id,state\n1,AA\r\n2,"B\r\nB"\r\n', ["lines"]),
        ('note\n \n""\nx\n', ["lines"]),
        ("id,state\r\n1,AA\r\n2,BB\n3,CC\n4,DD\n", []),
        ('id,state\n\n\n1\r\n\r\n2,"B\r"\n"\r",\n"\r",\r\n,\r\n""\nid,state', []),
    ],
)
def test_each_split_mode_matches_stdlib_csv_or_raises(
    spark, tmp_path, text, refused_by, split
):
    (tmp_path / "t.csv").write_bytes(text.encode())
    header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    padded = (record + [""] * (len(header) - len(record)) for record in records)
    if split in refused_by:
        with pytest.raises(Exception, match="Not a CSV record|Cannot split"):
            read_csv(spark, str(tmp_path), split=split).count()
    else:
        expected = [[field or None for field in record] for record in padded]
        assert_rows_equal(read_csv(spark, str(tmp_path), split=split), expected)


@pytest.mark.parametrize(
    "record", ["1,2,3", "1,2,", "1,2,,4", '1,"open', '1,"a"b', "1,a\rb"]
)
def test_malformed_record_raises_even_if_filtered_out(spark, tmp_path, record):
    (tmp_path / "t.csv").write_bytes(f"a,b\n0,0\n{record}\n9,9\n".encode())
    with pytest.raises(Exception, match="Not a CSV record of up to 2 fields"):
        read_csv(spark, str(tmp_path)).filter("a = '0'").select("a").collect()


def test_reads_large_file_with_mixed_line_endings(spark, tmp_path):
    rng = random.Random(3)
    tokens = [*'a \n\r",é😀', "\r\n", "plain words"]
    rows = [
        [str(n), *("".join(rng.choices(tokens, k=3)) for _ in "ab")]
        for n in range(150_000)
    ]
    with open(tmp_path / "t.csv", "w", newline="", encoding="utf-8") as file:
        writers = [
            csv.writer(file),
            csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_ALL),
        ]
        for row in [["n", "a", "b"], *rows]:
            rng.choice(writers).writerow(row)
    assert list(map(list, read_csv(spark, str(tmp_path)).collect())) == rows


def test_reads_directory_with_mixed_line_endings_and_compression(spark, tmp_path):
    (tmp_path / "unix 100%.csv").write_bytes(b"id,state\n1,AA\n")
    (tmp_path / "windows.csv").write_bytes(b'"id",state\r\n2,BB\r\n')
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"id,state\n3,CC\n"))
    (tmp_path / "empty.csv").touch()
    assert_rows_equal(
        read_csv(spark, str(tmp_path)), [("1", "AA"), ("2", "BB"), ("3", "CC")]
    )


def test_single_column_csv_preserves_empty_records(spark, tmp_path):
    write_csv(
        spark.createDataFrame(zip(["a", None, "", " "]), "note string"),
        str(tmp_path / "t"),
    )
    assert_rows_equal(read_csv(spark, str(tmp_path / "t")), zip(["a", None, None, " "]))


def test_reads_csv_with_inferred_types(spark, tmp_path):
    rows = [("007", "1", "2020-01-02", "x"), ("", "2.5", "", "3")]
    df = read_csv_with_inferred_types(
        spark, made_up.write_csv_file(tmp_path / "t.csv", list("abcd"), rows)
    )
    assert_rows_equal(df, [(7, 1.0, datetime(2020, 1, 2), "x"), (None, 2.5, None, "3")])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_files_with_quoted_newlines_are_split_into_partitions(
    spark, configure, as_if_large, tmp_path, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    rng = random.Random(2)
    tokens = [*'a \t\n",\\#é😀\0', "\r\n", "\n\n", '""', "NA"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(2000)]
    rows = [
        *zip(texts[::2], texts[1::2]),
        ("longer than a block\n" * 300, ""),
        ("a", "b.c"),
    ]
    for name, file_rows in (("one.csv", rows[:300]), ("two.csv", rows[300:])):
        made_up.write_csv_file(
            tmp_path / name,
            ["a", "b.c"],
            file_rows,
            lineterminator=line_end,
            encoding="utf-8-sig",
        )
    df = read_csv(spark, str(tmp_path), split="records")
    assert df.columns == ["a", "b.c"]
    assert df.rdd.getNumPartitions() > 2
    assert_rows_equal(df, [[value or None for value in row] for row in rows])


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, str(tmp_path / "nothing.csv"))


def test_mismatched_headers_raise(spark, tmp_path):
    made_up.write_csv_file(tmp_path / "one.csv", ["a", "b"], [(1, 2)])
    made_up.write_csv_file(tmp_path / "two.csv", ["b", "a"], [(2, 1)])
    with pytest.raises(ValueError, match="Expected one header"):
        read_csv(spark, str(tmp_path)).collect()


def test_read_export_casts_known_columns_by_name_and_infers_unknown_types(
    spark, tmp_path
):
    header = ["joined", "seller_zip_code_prefix", "rating", "seller_id"]
    seller = ("2020-01-02", "01037", "4.5", "007")
    path = made_up.write_csv_file(tmp_path / "s.csv", header, [seller])
    assert_rows_equal(
        read_export(spark, path, "raw_sellers"),
        [(datetime(2020, 1, 2), 1037, 4.5, "007")],
    )


def test_inferred_type_fits_all_non_empty_values(spark):
    cases = {
        ("+1", "-007", ""): (2, "integer"),
        ("1", "9" * 19, None): (2, "decimal"),
        ("1.5e3", "NaN", "-Infinity"): (3, "decimal"),
        ("2024-02-29", "2023-03-12T02:30:00", "2023-01-01 10:00"): (3, "time"),
        ("2023-02-30", "2023-01-01", None): (2, "text"),
        ("1", "2023-01-01", None): (2, "text"),
        ("1.5", "2", "12,50"): (3, "text"),
        (None, None, ""): (0, "text"),
    }
    df = spark.createDataFrame(list(zip(*cases)), list("abcdefgh"))
    inferred_df = infer_column_kinds({"t": df}).select("position", "filled", "kind")
    assert_rows_equal(
        inferred_df,
        [(position, *expected) for position, expected in enumerate(cases.values(), 1)],
    )


def test_job_cannot_overwrite_its_input(spark, tmp_path):
    csv_path = str(tmp_path / "my csv")
    parquet_path = str(tmp_path / "table")
    write_csv(spark.range(3), csv_path)
    stored_df = replace_table(spark.range(3), parquet_path)
    with pytest.raises(ValueError, match="Refusing"):
        write_csv(read_csv(spark, csv_path), csv_path, mode="overwrite")
    with pytest.raises(ValueError, match="Refusing"):
        replace_table(stored_df, str(tmp_path))
    assert read_csv(spark, csv_path).count() == stored_df.count() == 3


def test_only_new_keys_are_appended(spark, tmp_path):
    append_new_rows(spark.range(3), str(tmp_path / "t"), "id")
    assert_rows_equal(
        append_new_rows(spark.range(2, 5), str(tmp_path / "t"), "id"), zip(range(5))
    )
