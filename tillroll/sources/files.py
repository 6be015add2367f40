"""Hadoop FileSystem helpers for small files on local disk, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """List sorted entry names starting with `prefix` (default: all non-hidden names); empty if `folder` is missing."""
    fs, hadoop_path = locate(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(
        name
        for name in names
        if (name.startswith(prefix) if prefix else not name.startswith((".", "_")))
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match a glob pattern."""
    fs, hadoop_path = locate(spark, f"{escape_glob(folder)}/{pattern}")
    return [entry.getPath().toString() for entry in fs.globStatus(hadoop_path) or []]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers that accept patterns treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under a path."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file."""
    fs, hadoop_path = locate(spark, path)
    if not fs.rename(hadoop_path, locate(spark, new_path)[1]):
        raise OSError(f"{path} could not be renamed")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if the path does not already exist."""
    fs, hadoop_path = locate(spark, path)
    fs.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small text file, raising `FileExistsError` if it already exists."""
    fs, temp_path = locate(spark, f"{folder}/.{uuid.uuid4().hex}")
    _, target_path = locate(spark, f"{folder}/{name}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{folder}/{name}")
