"""File utilities for table storage, built on the Hadoop FileSystem API."""

import json
import os
import re
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class DataFile(NamedTuple):
    """A file's metadata at the time it was listed."""

    written_at: int
    path: str
    size: int


def join(folder: str | os.PathLike, *segments: str) -> str:
    """Join path segments onto `folder`, which may be a URI."""
    return "/".join([os.fspath(folder).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, join(folder, "_SUCCESS"))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path`, which must exist, is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names in `folder`, excluding hidden entries that Spark's readers skip."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names of the entries under `folder` that match the glob `pattern`."""
    fs, hadoop_path = _get_fs_and_path(
        spark, join(re.sub(r"([\\*?\[\]{}])", r"\\\1", folder), pattern)
    )
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """List the non-hidden files at `path`, which may be a file or a directory, oldest first."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = (
        (status, status.getPath().toString()) for status in fs.listStatus(hadoop_path)
    )
    return sorted(
        DataFile(status.getModificationTime(), file_path, status.getLen())
        for status, file_path in statuses
        if not file_path.rpartition("/")[2].startswith(("_", "."))
    )


def read_first_line(spark: SparkSession, uri: str) -> str | None:
    """Return the first line of a possibly compressed UTF-8 file, or None if the file is empty."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    codec_factory = _get_jvm_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        reader = _get_jvm_class(spark, "java.io.InputStreamReader")(stream, "UTF-8")
        return _get_jvm_class(spark, "java.io.BufferedReader")(reader).readLine()
    finally:
        stream.close()


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json_metadata(spark: SparkSession, path: str) -> dict | list | None:
    """Parse a JSON metadata file. Return None if it is missing or invalid, e.g. partially written."""
    try:
        return (
            json.loads(read_metadata_file(spark, path)) if exists(spark, path) else None
        )
    except json.JSONDecodeError:
        return None


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file, creating parent directories as needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within one file system."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def delete_directory(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a working directory created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def check_not_overwriting_input(df: DataFrame, path: str) -> None:
    """Raise if `df` reads from `path`, since Spark would delete the input before reading it."""
    fs, hadoop_path = _get_fs_and_path(df.sparkSession, path)
    if not fs.exists(hadoop_path):
        return
    target = _path_segments(fs.makeQualified(hadoop_path).toUri().toString())
    if any(
        _path_segments(source)[: len(target)] == target for source in df.inputFiles()
    ):
        raise ValueError(
            f"Refusing to overwrite {path}, which holds input of the same job"
        )


def _path_segments(uri: str) -> list[str]:
    return [segment for segment in unquote(uri).split("/") if segment]


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
