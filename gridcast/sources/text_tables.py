"""Delimited text tables with a header row (staging sheets).

Every value is written as text and read back as text: no trimming, no type
inference, NULL written as an empty field and read back as ''. Fields with
the delimiter, quotes or line breaks are quoted, so text survives unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

# Written and read alike: quoted fields (quotes doubled), values kept exactly
# as they are, an empty field for NULL.
CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def as_text(df: DataFrame) -> DataFrame:
    """Every column rendered as text: timestamps in ISO 8601 with offset,
    NULL as ''."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        t = F.date_format(c, ISO_TIMESTAMP) if isinstance(f.dataType, TimestampType) \
            else c.cast("string")
        cols.append(F.coalesce(t, F.lit("")).alias(f.name))
    return df.select(*cols)


def write_text_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as quoted CSV with a header; ``overwrite`` replaces every
    file under ``path``."""
    as_text(df).write.mode(mode).options(**CSV_OPTIONS).option("quoteAll", "true").csv(path)


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a header-row text table: all columns strings, blanks as ''."""
    df = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
          .option("inferSchema", "false").csv(path))
    return df.na.fill("")
