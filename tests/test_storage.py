import os

from pyspark.sql import functions as F

from gridcast.plans import staged
from gridcast.sources import text_tables
from gridcast.sources.storage import overwrite_partitions, store
from gridcast.sources.tables import weekly_table


def test_text_table_round_trip_keeps_every_value(spark, odd, tmp_dir):
    raw = weekly_table(spark, odd, "passing")
    path = os.path.join(tmp_dir, "t")
    text_tables.write_text_table(raw, path)
    back = text_tables.read_text_table(spark, path)
    assert back.columns == raw.columns
    assert all(t == "string" for _, t in back.dtypes)
    want = sorted(tuple(r) for r in text_tables.as_text(raw).collect())
    got = sorted(tuple(r) for r in back.collect())
    assert got == want


def test_text_table_quotes_awkward_values(spark, tmp_dir):
    # made-up cells with delimiters, quotes, line breaks and padding
    df = spark.createDataFrame([(" a, b ", 'say "hi"'), ("line\nbreak\r", None), ("", "  ")],
                               "x string, y string")
    path = os.path.join(tmp_dir, "q")
    text_tables.write_text_table(df, path)
    got = sorted(tuple(r) for r in text_tables.read_text_table(spark, path).collect())
    assert got == sorted([(" a, b ", 'say "hi"'), ("line\nbreak\r", ""), ("", "  ")])


def test_overwrite_leaves_no_stale_rows(spark, tmp_dir):
    path = os.path.join(tmp_dir, "o")
    text_tables.write_text_table(spark.range(5).toDF("v"), path)
    text_tables.write_text_table(spark.range(3).toDF("v"), path)
    assert text_tables.read_text_table(spark, path).count() == 3


def test_dynamic_overwrite_touches_only_given_partitions(spark, tmp_dir):
    path = os.path.join(tmp_dir, "p")
    store(spark.createDataFrame([(1, "a", 1), (2, "a", 1), (1, "b", 1)], "s int, c string, v int"),
          path, partition_by=["s", "c"])
    overwrite_partitions(spark.createDataFrame([(1, "a", 9)], "s int, c string, v int"), path,
                         ["s", "c"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("s", "c", "v").collect())
    assert got == [(1, "a", 9), (1, "b", 1), (2, "a", 1)]


def test_repair_is_idempotent(spark, sf001, tmp_dir):
    path = os.path.join(tmp_dir, "facts")
    staged.repair_weekly_weeks(spark, sf001, out=path)
    first = sorted(tuple(r) for r in spark.read.parquet(path).select(
        "category", "season", "week", "source_url", "loaded_at").collect())
    staged.repair_weekly_weeks(spark, sf001, out=path)
    second = sorted(tuple(r) for r in spark.read.parquet(path).select(
        "category", "season", "week", "source_url", "loaded_at").collect())
    assert first == second
    facts = spark.read.parquet(path)
    assert facts.count() == sum(weekly_table(spark, sf001, c).count()
                                for c in ("passing", "rushing", "receiving"))


def test_load_twice_equals_once(spark, sf001, tmp_dir):
    a = sorted(staged.load_staged_tables(spark, sf001, out=tmp_dir + "/s").collect())
    b = sorted(staged.load_staged_tables(spark, sf001, out=tmp_dir + "/s").collect())
    assert a == b
    stored = {r.table_name: r.rows_stored for r in a}
    assert spark.read.parquet(tmp_dir + "/s/passing_weekly").count() == stored["passing_weekly"]
    assert all(r.rows_stored <= r.rows_read for r in a)


def test_partitioned_write_reads_back_types(spark, sf001, tmp_dir):
    staged.write_partitioned(spark, sf001, out=tmp_dir + "/wp")
    back = spark.read.parquet(tmp_dir + "/wp")
    types = dict(back.dtypes)
    assert types["season"] == "int" and types["week"] == "int" and types["category"] == "string"
    assert back.where(F.col("week").isNull()).count() == 0
