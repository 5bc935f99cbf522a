"""Helpers for building test documents. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    row key id hash number bytes size count data copies offset spans draw place root node turn.s
    score evidence kept removed keep_id target taken token_ids fingerprint lang_pred toxic
""".split()


def create_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from `rows`, filling omitted trailing values with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).repartition(3)


def with_conflicting_columns(df):
    """Add each of `CONFLICTING_COLUMNS` that is missing from `df`, set to the literal 'own'."""
    return df.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_extra_columns_preserved(rows, but):
    """Assert that all conflicting columns, except those listed in `but`, are unchanged."""
    assert {
        row[name] for row in rows for name in CONFLICTING_COLUMNS if name not in but
    } == {"own"}


def generate_text(seed, n_words, alphabet="abcdefgh"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def read_parquet_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
