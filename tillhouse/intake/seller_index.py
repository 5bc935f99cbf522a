"""Incremental seller index, stored beside a wide CSV table so each record is parsed only once."""

import json
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame

from tillhouse.intake.sellers import SELLER_FIELDS
from tillhouse.operators.rows import stack
from tillhouse.sources import files
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.wide_table import WideTable, select_string_fields

_MANIFEST_FILE = "_files.json"


def load_seller_entries(table: WideTable) -> DataFrame:
    """Update the index and return every seller id, city and state for seller location lookups.

    The result may contain duplicates. The index is stored in `<path>.sellers` as segments, each
    with a manifest of its source files. Only unindexed files are scanned, regardless of which tool
    added them. A segment is ignored once any of its source files is modified or deleted.
    """
    spark = table.spark
    index_dir = f"{table.path}.sellers"
    current_files = set(table.all_files())
    names = (
        files.list_visible_names(spark, index_dir)
        if files.exists(spark, index_dir)
        else []
    )
    segments = {
        segment: _read_indexed_files(table, segment)
        for segment in (files.join(index_dir, name) for name in names)
    }
    segments = {
        segment: indexed
        for segment, indexed in segments.items()
        if indexed and indexed <= current_files
    }

    indexed = set().union(*segments.values())
    new_files = sorted(file for file in current_files - indexed if file.size)
    if new_files:
        segment = files.join(index_dir, uuid.uuid4().hex)
        _read_distinct_entries(table, new_files).write.parquet(segment)
        files.write_metadata_file(
            spark, files.join(segment, _MANIFEST_FILE), json.dumps(new_files)
        )
        segments[segment] = set(new_files)
    schema = ", ".join(f"{name} string" for name in SELLER_FIELDS)
    return spark.read.schema(schema).parquet(*segments)


def _read_indexed_files(table: WideTable, segment: str) -> set[files.DataFile]:
    manifest = files.read_json_metadata(
        table.spark, files.join(segment, _MANIFEST_FILE)
    )
    return {files.DataFile(*file) for file in manifest or []}


def _read_distinct_entries(
    table: WideTable, data_files: list[files.DataFile]
) -> DataFrame:
    """Read distinct seller entries, scanning each table version separately as headers differ."""
    paths_by_version = defaultdict(list)
    for file in data_files:
        paths_by_version[file.path.rpartition("/")[0]].append(file.path)
    read_options = {} if table.split == "files" else {"split": table.split}
    dfs = (
        read_csv(table.spark, paths, **read_options)
        for paths in paths_by_version.values()
    )
    return stack(select_string_fields(df, SELLER_FIELDS) for df in dfs).distinct()
