"""Helpers for raw test tables. All values are synthetic, and many are deliberately malformed."""

import csv
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.schemas import COLUMN_TYPES, EXPORT_FILES, PRODUCT_MEASURES

WIDE_FIELDS = """
    order_id order_status order_purchase_timestamp customer_zip_code_prefix product_id
    product_photos_qty product_weight_g product_length_cm seller_id seller_city seller_state
    geolocation_lat geolocation_lng price freight_value payment_type payment_installments
    review_score review_comment_message
""".split()

TABLE_SCHEMAS = {
    **COLUMN_TYPES,
    "merged_records": {"line_no": "bigint", **dict.fromkeys(WIDE_FIELDS, "string")},
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(table, rows):
    """Build an Arrow table from dicts or positional rows, filling omitted columns with null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, schema)


def create_raw_df(spark, table, rows):
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in TABLE_SCHEMAS[table].items()
    )
    return spark.createDataFrame(create_arrow_table(table, rows), schema)


def write_tables(folder, **tables):
    """Write all raw tables as Parquet. Omitted tables are written with no rows."""
    Path(folder).mkdir(exist_ok=True)
    for table in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            Path(folder, f"{table}.parquet"),
        )
    return str(folder)


def read_tables(folder):
    return {
        table: pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()
        for table in TABLE_SCHEMAS
    }


def write_csv_file(path, header, rows, **options):
    """Write a CSV file with Python's csv module, which defaults to CRLF line endings."""
    with open(path, "w", newline="", encoding=options.pop("encoding", "utf-8")) as file:
        csv.writer(file, **options).writerows([header, *rows])
    return str(path)


def read_csv_files(folder):
    """Read the records from all CSV files in the folder with Python's csv module."""
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def write_exports(folder, tables):
    Path(folder).mkdir(exist_ok=True)
    for table, filename in EXPORT_FILES.items():
        rows = [
            [row.get(column) for column in TABLE_SCHEMAS[table]]
            for row in tables[table]
        ]
        write_csv_file(
            Path(folder, filename),
            list(TABLE_SCHEMAS[table]),
            rows,
            encoding="utf-8-sig",
        )
    return str(folder)


def generate_edge_case_tables(seed):
    """Generate low-cardinality tables so that duplicates, ties and boundary cases are common."""
    choice = random.Random(seed).choice

    def make_id_pool(prefix, count):
        hot_keys = [f"{prefix}0"] * (count // 3)
        regular_keys = [f"{prefix}{n}" for n in range(count)]
        return [None, "", " ", f"{prefix.upper()}1", "é😀", *hot_keys, *regular_keys]

    # This time falls in a daylight saving time gap in the session time zone.
    start = datetime(2023, 3, 12, 2, 30)
    offsets = [
        timedelta(days, s) for days in (-365, 0, 1, 30, 90, 120, 210) for s in (0, 1)
    ]
    timestamp_strings = [str(start + offset) for offset in offsets] * 2 + [
        *(
            None,
            "",
            "2023-03-12 00:00:00",
            "2023-07-01 00:00:00",
            "2023-02-30 00:00:00",
        ),
        *(
            "2023-03-12",
            "2023-03-12T02:30:00",
            "2023-03-12 02:30:00\n",
            "0000-00-00 00:00:00",
        ),
    ]
    amounts = ["10.00", "10.00", "58.90", "13.29", "12.5", "11"] * 3 + [
        *(None, "", " ", "0", "-3.10", " 7.25\t", "1.2e2", ".5", "+9."),
        *("0.125", "-0.375", "9999.99"),
        *("12,50", "$ 3", "n/a", "NaN", "Infinity", "1e999", "1d", "0x10", "1_0", "١٢"),
    ]
    counts = [None, "", "\xa0", "1", "02", "+3", " 4\t", "-1", "3.0", "3x", "9" * 23]
    timestamps = [
        start + timedelta(minutes=m) for m in (0, 5, 10, 20, 31, 95, 40_000, 90_000)
    ]
    timestamps.append(start + timedelta(minutes=20, microseconds=1))
    zip_prefixes = [None, 0, 1, 1, 1, 2, 3, 4, 5, 6]
    cities = [
        None,
        "",
        "São Tomé",
        " sao tome",
        "SÃO-TOMÉ\t",
        "NA",
        "--",
        'x,"y"',
        "b\\",
    ]
    states = [None, "", "AA", "AA", " aa ", "BB", "unknown", "all"]
    messages = [None, "", "Bad, bad box!", "BAD\r\nlate", 'so "good"\\', "null"]
    messages += ["ótimo 😀 good\n", " "]
    categories = [None, "", "toys", "toys", "toys", "TOYS", "tools", "unknown", "all"]
    latitudes = [
        None,
        float("nan"),
        999.0,
        0.0,
        -0.0,
        -21.1,
        -21.3,
        -21.45,
        -22.0,
        89.9,
    ]
    values_by_column = {
        "order_id": make_id_pool("o", 60),
        "customer_id": make_id_pool("c", 30),
        "customer_unique_id": make_id_pool("c", 40),
        "product_id": make_id_pool("p", 25),
        "seller_id": make_id_pool("s", 6),
        "review_id": make_id_pool("r", 60),
        "order_status": [
            None,
            "delivered",
            "delivered",
            "shipped",
            "canceled",
            "Delivered",
        ],
        "product_category_name": categories,
        "payment_type": [None, "", "card", "CARD", "wallet", "a,b"],
        "review_score": [
            None,
            "",
            *"1122345",
            " 4 ",
            "+2",
            "4.0",
            "five",
            "0",
            "10",
            "9" * 12,
        ],
        "review_comment_title": [None, "", "a", "b"],
        "review_comment_message": messages,
        "coupon_code": [None, "", "X1"],
        "geolocation_lat": latitudes,
        "geolocation_lng": [None, 0.0, -45.0, -45.17, -45.4, -46.3, 179.9, -180.0],
        **dict.fromkeys(PRODUCT_MEASURES, [None, 0, 1, 20, 300, 2_000_000_000]),
        **dict.fromkeys(("price", "freight_value", "payment_value"), amounts),
    }

    def sample_value(table, column, dtype):
        is_user_input = table in ("submissions", "merged_records")
        if is_user_input and column.endswith(("_lat", "_lng", "_g", "_cm")):
            return choice(amounts)
        if is_user_input and column.endswith(("_qty", "_installments", "_prefix")):
            return choice(counts)
        values_by_suffix = {"prefix": zip_prefixes, "city": cities, "state": states}
        values_by_dtype = {"timestamp_ntz": timestamps, "string": timestamp_strings}
        fallback = values_by_suffix.get(column.split("_")[-1]) or values_by_dtype.get(
            dtype, [None, 0, 1, 2, 12]
        )
        return choice(values_by_column.get(column, fallback))

    row_counts = {
        "raw_order_items": 400,
        "raw_products": 50,
        "raw_sellers": 16,
        "raw_customers": 60,
    }
    tables = {}
    for table, schema in TABLE_SCHEMAS.items():
        row_count = row_counts.get(table, 150)
        rows = [
            {
                column: sample_value(table, column, dtype)
                for column, dtype in schema.items()
            }
            for _ in range(row_count)
        ]
        tables[table] = rows + [dict(choice(rows[:4])) for _ in range(row_count // 3)]
    for i, row in enumerate(tables["merged_records"]):
        row["line_no"] = 1000 - 3 * i
    for i, row in enumerate(tables["submissions"]):
        row.update(submission_id=2 * i, submitted_at=choice(timestamps))
        row["coupon_code"] = row["coupon_code"] or choice([None, ""])
    tables["raw_category_translation"] = [
        {"product_category_name": name, "product_category_name_english": english_name}
        for name, english_name in (
            ("toys", "games"),
            ("tools", "all"),
            ("unused", "spare"),
        )
    ]
    return tables
