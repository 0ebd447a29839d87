"""Small column-level clean-ups used when preparing tables for models and
reports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.scoring import threshold_flag


def select_features(df: DataFrame, names: list[str], pattern: str | None = "lag") -> DataFrame:
    """The listed columns, then every other column whose name contains
    ``pattern`` (a regular expression), in table order."""
    extra = [c for c in df.columns if pattern and re.search(pattern, c) and c not in names]
    return df.select(*names, *extra)


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """Cast columns by name. ``strict`` raises on junk (ANSI cast); otherwise
    junk becomes NULL (``try_cast``)."""
    return df.withColumns({c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t))
                           for c, t in types.items()})


def sentinel_to_null(df: DataFrame, columns: list[str] | None = None,
                     tokens: tuple[str, ...] = ("na",)) -> DataFrame:
    """Text cells equal to a sentinel token become NULL."""
    cols = columns or [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: F.when(F.col(c).isin(*tokens), F.lit(None)).otherwise(F.col(c))
                           for c in cols})


def regime_split(df: DataFrame, target: str, at: float = 5.0, name: str = "regime"
                 ) -> DataFrame:
    """Label rows 'high' when the target reaches ``at`` and 'low' below it
    (NULL targets stay unlabelled)."""
    flag = threshold_flag(target, at)
    return df.withColumn(name, F.when(flag == 1, "high").when(flag == 0, "low"))


def preview(df: DataFrame, order: list[str], n: int = 5, long: bool = False) -> DataFrame:
    """The first ``n`` rows by ``order``; with ``long`` one row per
    (row number, column, value as text) for wide tables."""
    head = df.orderBy(*order).limit(n)
    if not long:
        return head
    # A window without partitions is fine here: it sees at most n rows.
    numbered = head.withColumn("__row", F.row_number().over(Window.orderBy(*order)))
    cols = [c for c in df.columns]
    text = numbered.select("__row", *[F.col(c).cast("string").alias(c) for c in cols])
    return text.unpivot(["__row"], cols, "column", "value").withColumnRenamed("__row", "row")
