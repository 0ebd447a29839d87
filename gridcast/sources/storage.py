"""Stored tables: full replaces, partitioned writes and partition backfills.

Every writer replaces what it owns and reads the result back, so a job's
returned DataFrame is what a later job will see, and rerunning a job leaves
the same files as running it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def rebalance(df: DataFrame, by: list[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write, so
    each partition value is written by few tasks (few, large files). Adaptive
    execution splits a value too big for one task and merges small ones."""
    return df.hint("rebalance", *by)


def equal_rows_together(df: DataFrame, at_once: int = 200_000) -> DataFrame:
    """Deal out rows so that equal ones meet in one task, with about ``at_once`` rows each.

    Aggregates over whole rows hold nearly all of a task's rows in memory. So the number
    of tasks follows the number of rows, not the files' sizes or the session's settings."""
    return df.repartition(df.count() // at_once + 1, *df.columns)


def store(df: DataFrame, path: str, partition_by: list[str] | None = None,
          fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back."""
    if partition_by:
        df = rebalance(df, partition_by)
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    # With its schema given, an empty table can be read as well.
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         fmt: str = "parquet") -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for
    (dynamic partition overwrite); other partitions stay untouched."""
    (rebalance(df, partition_by).write.mode("overwrite").format(fmt)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).save(path))
