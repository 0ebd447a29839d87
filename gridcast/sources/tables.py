"""The raw staged tables and where they live."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATEGORIES = ("passing", "rushing", "receiving")

# Stat columns of each category's weekly leader table, in page order.
STAT_COLUMNS = {
    "passing": ("comp", "att", "yds", "td", "ints", "sck", "fum", "rate"),
    "rushing": ("att", "yds", "avg", "td", "fum"),
    "receiving": ("rec", "yds", "avg", "td", "fum"),
}
TEXT_COLUMNS = ("name", "team", "opp", "score")

RAW_TABLES = ("passing_weekly", "rushing_weekly", "receiving_weekly", "season_recaps",
              "stat_pages", "page_requests")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of a data folder, as Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def weekly_table(spark: SparkSession, data_dir: str, category: str) -> DataFrame:
    return read_table(spark, data_dir, f"{category}_weekly")


def all_weekly(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The three weekly tables as one, with ``category`` added and columns a
    category lacks set to NULL."""
    frames = []
    for cat in CATEGORIES:
        df = weekly_table(spark, data_dir, cat)
        if columns is not None:
            df = df.select(*[c for c in columns if c in df.columns])
        frames.append(df.withColumn("category", F.lit(cat)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
