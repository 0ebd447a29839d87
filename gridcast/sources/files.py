"""Files and folders in the storage that Spark uses, and manifests: lists of folders
that readers see change in one step."""

from __future__ import annotations

import hashlib
import json
import re

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as it takes it."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, p = file_system(spark, path)
    return [f.getPath().toString() for f in fs.listStatus(p) if f.isDirectory()]


def source_tag(*paths: str) -> str:
    """Short stable tag of the input locations, so that what is kept for different
    inputs never mixes."""
    return hashlib.sha1("|".join(paths).encode()).hexdigest()[:12]


def read_manifest(spark: SparkSession, path: str) -> tuple[int, dict]:
    """The newest manifest in the folder ``path`` and its number (0 and empty if there
    is none). One that its writer didn't finish doesn't count."""
    fs, p = file_system(spark, path)
    numbers = [int(f.getPath().getName()[:-5]) for f in (fs.listStatus(p) if fs.exists(p) else [])
               if re.fullmatch(r"\d+\.json", f.getPath().getName())]
    for number in sorted(numbers, reverse=True):
        source = fs.open(file_system(spark, f"{path}/{number}.json")[1])
        try:
            return number, json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
        except json.JSONDecodeError:
            continue
        finally:
            source.close()
    return max(numbers, default=0), {}


def commit_manifest(spark: SparkSession, path: str, number: int, content: dict) -> bool:
    """Make ``content`` the manifest with that ``number``; false if another writer was
    first. Whatever the manifest names must be stored by then: until this call readers
    see the old state, after it the new one."""
    fs, p = file_system(spark, f"{path}/{number}.json")
    if fs.exists(p):
        return False
    out = fs.create(p, False)
    out.write(json.dumps(content).encode())
    out.close()
    return True
