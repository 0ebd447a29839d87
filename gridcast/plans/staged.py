"""Staged weekly and recap tables: typing, validation, de-duplication, week
repair, loads and text/partitioned round trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.text import (INTEGER_PATTERN, NUMBER_PATTERN, normalise_name,
                                     parse_number, parse_whole, strip_control)
from gridcast.functions.urls import url_week
from gridcast.session import output_dir, run_concurrently
from gridcast.sources import text_tables
from gridcast.sources.storage import equal_rows_together, overwrite_partitions, store
from gridcast.sources.tables import (CATEGORIES, RAW_TABLES, TEXT_COLUMNS, all_weekly,
                                     read_table, weekly_table)

COUNT_COLUMNS = ("comp", "att", "rec", "td", "ints", "sck", "fum")
TYPED_COLUMNS = ["category", "player_id", "season", "week", "name", "team", "opp", "score",
                 "comp", "att", "rec", "yds", "avg", "td", "ints", "sck", "fum", "rate",
                 "loaded_at"]


def typed_facts(raw: DataFrame) -> DataFrame:
    """Weekly rows (with ``category``) cast by column name: counts to int when
    whole, yards, average and rating to double, junk to NULL; the week comes
    from the source URL; text loses control characters."""
    cols = {
        "week": url_week("source_url"),
        **{c: strip_control(c) for c in TEXT_COLUMNS},
        **{c: parse_whole(c) for c in COUNT_COLUMNS if c in raw.columns},
        **{c: parse_number(c) for c in ("yds", "avg", "rate") if c in raw.columns},
    }
    out = raw.withColumns(cols)
    return out.select(*[F.col(c) if c in out.columns else F.lit(None).cast(
        "int" if c in COUNT_COLUMNS else "double").alias(c) for c in TYPED_COLUMNS])


def typed_weekly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged weekly row (repeats kept) as typed facts."""
    return typed_facts(all_weekly(spark, data_dir))


def week_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (category, season, URL week, stored week), with whether the
    stored week disagrees with the row's own source URL."""
    w = all_weekly(spark, data_dir, ["season", "week", "source_url"])
    stored = F.trim("week")
    w = w.select("category", "season", url_week("source_url").alias("url_week"),
                 F.when(stored.rlike(INTEGER_PATTERN), stored.try_cast("int"))
                 .alias("stored_week"))
    g = w.groupBy("category", "season", "url_week", "stored_week").agg(
        F.count(F.lit(1)).alias("rows"))
    return g.select("category", "season", "url_week", "stored_week",
                    (F.col("url_week") != F.col("stored_week")).alias("mismatch"), "rows")


def strip_control_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: rows, rows whose name, team, opponent or score held
    control characters, and distinct cleaned names."""
    w = all_weekly(spark, data_dir, list(TEXT_COLUMNS))
    changed = reduce(lambda a, b: a | b,
                     [F.coalesce(strip_control(c) != F.col(c), F.lit(False))
                      for c in TEXT_COLUMNS])
    return w.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(changed, 1)).alias("changed_rows"),
        F.countDistinct(strip_control("name")).alias("distinct_names"))


# Row contracts per category: required text, integer and number fields.
ROW_CONTRACTS = {
    "passing": {"text": TEXT_COLUMNS,
                "integer": ("week", "comp", "att", "td", "ints", "sck", "fum"),
                "number": ("yds", "rate")},
    "rushing": {"text": TEXT_COLUMNS, "integer": ("week", "att", "td", "fum"),
                "number": ("yds", "avg")},
    "receiving": {"text": TEXT_COLUMNS, "integer": ("week", "rec", "td", "fum"),
                  "number": ("yds", "avg")},
}


def contract_failures(raw: DataFrame, category: str) -> DataFrame:
    """Rows of one weekly table with ``failed``: the fields breaking the
    category's row contract, in contract order (empty when valid)."""
    spec = ROW_CONTRACTS[category]
    checks = []
    for c in spec["text"]:
        checks.append((c, F.col(c).isNotNull()))
    for c in spec["integer"]:
        checks.append((c, F.coalesce(F.trim(c).rlike(INTEGER_PATTERN), F.lit(False))))
    for c in spec["number"]:
        checks.append((c, F.coalesce(F.trim(c).rlike(NUMBER_PATTERN), F.lit(False))))
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(c)) for c, ok in checks]))
    return raw.withColumn("failed", failed)


def validate_weekly_rows(spark: SparkSession, data_dir: str, out: str | None = None
                         ) -> DataFrame:
    """Failures per (category, field) against the row contracts, '*' counting
    rejected rows.

    Each category is checked in one pass over its raw rows and written once
    under ``<out>/<category>``, partitioned by ``status``: ``status=valid``
    holds the valid rows, ``status=rejected`` quarantines the rejected rows
    with the names of their failing fields (``failed``). Readers of either
    side prune to its folder. The categories are written as concurrent jobs,
    and the failure counts read only the stored rejected rows."""
    base = out or output_dir(spark, "weekly_validated")
    schemas = {}

    def check(cat):
        checked = contract_failures(weekly_table(spark, data_dir, cat), cat)
        status = F.when(F.size("failed") == 0, F.lit("valid")).otherwise(F.lit("rejected"))
        checked = checked.withColumn("status", status)
        checked.write.mode("overwrite").partitionBy("status").parquet(f"{base}/{cat}")
        schemas[cat] = checked.schema
    run_concurrently({cat: (lambda c=cat: check(c)) for cat in CATEGORIES})

    counts = []
    for cat in CATEGORIES:
        spec = ROW_CONTRACTS[cat]
        fields = list(spec["text"]) + list(spec["integer"]) + list(spec["number"])
        stored = (spark.read.schema(schemas[cat]).parquet(f"{base}/{cat}")
                  .where(F.col("status") == "rejected"))
        agg = stored.agg(F.count(F.lit(1)).alias("*"), *[
            F.count(F.when(F.array_contains("failed", f), 1)).alias(f) for f in fields])
        counts.append(agg.select(F.lit(cat).alias("category"), F.explode(F.map_from_arrays(
            F.array(*[F.lit(f) for f in ["*"] + fields]),
            F.array(*[F.col(f"`{f}`") for f in ["*"] + fields]))).alias("field", "failures")))
    return reduce(DataFrame.unionByName, counts)


def distinct_weekly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: rows before and after removing whole-row duplicates, and
    (player, season, URL week) keys that still have several rows.

    One chain of aggregates: rows are counted per distinct row, then per key; the totals come from the per-key counts."""
    frames = []
    for cat in CATEGORIES:
        raw = weekly_table(spark, data_dir, cat)
        per_row = equal_rows_together(raw).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_key = per_row.groupBy("player_id", "season", url_week("source_url").alias("w")).agg(
            F.count(F.lit(1)).alias("distinct_rows"), F.sum("copies").alias("rows"))
        frames.append(per_key.agg(
            F.sum("rows").alias("rows_in"), F.sum("distinct_rows").alias("rows_out"),
            F.count(F.when(F.col("distinct_rows") > 1, 1)).alias("keys_still_repeated"))
            .select(F.lit(cat).alias("category"), *[F.coalesce(F.col(c), F.lit(0)).cast("bigint")
                                                    .alias(c) for c in
                                                    ("rows_in", "rows_out",
                                                     "keys_still_repeated")]))
    return reduce(DataFrame.unionByName, frames)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and top-level columns of every raw table."""
    frames = []
    for name in RAW_TABLES:
        df = read_table(spark, data_dir, name)
        frames.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")))
    return reduce(DataFrame.unionByName, frames)


def namesake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names held by two or more players (after control-character
    removal, trimming, NFC and space collapsing), with players and rows."""
    weekly = all_weekly(spark, data_dir, ["name", "player_id"]).select("name", "player_id")
    recaps = read_table(spark, data_dir, "season_recaps").select(
        F.col("player").alias("name"), "player_id")
    names = weekly.unionByName(recaps).where(F.col("player_id").isNotNull()).select(
        normalise_name("name").alias("name"), "player_id")
    g = names.groupBy("name").agg(F.countDistinct("player_id").alias("players"),
                                  F.count(F.lit(1)).alias("rows"))
    return g.where(F.col("players") >= 2)


# ---------------------------------------------------------------- storage

def weekly_with_url_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """All weekly rows with category and the week taken from the URL."""
    return all_weekly(spark, data_dir).withColumn("week", url_week("source_url"))


def write_partitioned(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the weekly facts of all categories partitioned by season, week
    and category; read back, count rows per partition."""
    path = out or output_dir(spark, "weekly_partitioned")
    stored = store(weekly_with_url_week(spark, data_dir), path,
                   partition_by=["season", "week", "category"])
    return stored.groupBy("season", "week", "category").agg(F.count(F.lit(1)).alias("rows"))


def repair_plan(raw_all: DataFrame) -> DataFrame:
    """Each weekly row with its URL week and whether its stored week differs."""
    fixed = url_week("source_url")
    return raw_all.withColumns({"week_fixed": fixed,
                                "repaired": F.coalesce(F.trim("week") != fixed.cast("string"),
                                                       F.lit(True))})


def repair_weekly_weeks(spark: SparkSession, data_dir: str, out: str | None = None
                        ) -> DataFrame:
    """Backfill stored weekly facts so each row carries its URL week,
    rewriting only the (season, category) partitions holding a repaired row.

    The facts are kept at ``out`` partitioned by season and category. On the
    first run the whole table is written; later runs overwrite only affected
    partitions (dynamic partition overwrite), so a rerun changes nothing."""
    path = out or output_dir(spark, "weekly_facts")
    plan = repair_plan(all_weekly(spark, data_dir))
    facts = plan.withColumn("week", F.col("week_fixed").cast("string"))
    facts = facts.drop("week_fixed", "repaired")
    if _has_partitions(spark, path, ["season", "category"]):
        # Few rows: a season and category each.
        part = ["season", "category"]
        stored = spark.read.parquet(path).select(*part).distinct().withColumn("stored", F.lit(True))
        wanted = plan.groupBy(*part).agg(F.max("repaired").alias("changed")).join(stored, part, "left")
        facts = facts.join(F.broadcast(wanted.where("changed or stored is null").select(*part)), part, "left_semi")
    overwrite_partitions(facts, path, ["season", "category"])
    return plan.select("category", "season", "player_id", "source_url", "loaded_at", "week",
                       "week_fixed", "repaired")


def _has_partitions(spark: SparkSession, path: str, columns: list[str]) -> bool:
    """Whether ``path`` holds data, not just a folder that an empty write left."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path("/".join([path.rstrip("/"), *[f"{c}=*" for c in columns]]))
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(p))


STAGED_TABLES = ("passing_weekly", "rushing_weekly", "receiving_weekly", "season_recaps")


def load_staged_tables(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store each staged table without whole-row duplicates, replacing
    earlier contents; report rows read and rows stored (counted on the
    stored table) per table."""
    base = out or output_dir(spark, "staged")
    # The tables are independent: they are stored as concurrent jobs.
    stored = run_concurrently({
        name: (lambda n=name: store(equal_rows_together(read_table(spark, data_dir, n)).dropDuplicates(),
                                    f"{base}/{n}"))
        for name in STAGED_TABLES})
    frames = []
    for name in STAGED_TABLES:
        raw = read_table(spark, data_dir, name)
        counts = raw.select(F.lit(1).alias("r"), F.lit(0).alias("s")).unionByName(
            stored[name].select(F.lit(0).alias("r"), F.lit(1).alias("s")))
        frames.append(counts.agg(F.sum("r").cast("bigint").alias("rows_read"),
                                 F.sum("s").cast("bigint").alias("rows_stored"))
                      .select(F.lit(name).alias("table_name"), "rows_read", "rows_stored"))
    return reduce(DataFrame.unionByName, frames)


def read_text_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Passing rows written as a header-row text table and read back: every
    column a string, blanks as ''."""
    path = out or output_dir(spark, "text/passing_weekly")
    text_tables.write_text_table(weekly_table(spark, data_dir, "passing"), path)
    back = text_tables.read_text_table(spark, path)
    return back.select("season", "week", "name", "yds", "td", "player_id", "source_url")


def write_text_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rushing rows written as a text table with full overwrite, read back."""
    path = out or output_dir(spark, "text/rushing_weekly")
    text_tables.write_text_table(weekly_table(spark, data_dir, "rushing"), path)
    back = text_tables.read_text_table(spark, path)
    return back.select("season", "week", "name", "team", "yds", "source_url")
