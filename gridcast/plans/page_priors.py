"""Priors from fetched season-totals pages, whose lines name players but don't
identify them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.text import normalise_name, team_code
from gridcast.functions.urls import url_int_param
from gridcast.operators.current import latest_by
from gridcast.operators.priors import PRIOR_COLUMNS, SEASON_GAMES
from gridcast.plans.pages import (latest_ok_pages, offset_header_records, recap_page_rows,
                                  records_of)
from gridcast.session import materialize, output_dir
from gridcast.sources.parsed_pages import latest_page_rows
from gridcast.sources.storage import store
from gridcast.sources.tables import all_weekly, read_table

LINE_COLUMNS = ["page_id", "row_idx", "url"]


def totals_lines(rows: DataFrame) -> DataFrame:
    """The typed lines of season-totals pages of both layouts, with their result page."""
    older = offset_header_records(rows)
    newer = records_of(rows).join(older.select("page_id").distinct(), "page_id", "left_anti")
    columns = [*LINE_COLUMNS, "record"]
    records = newer.select(*columns).unionByName(older.select(*columns))
    pages = rows.select("page_id", url_int_param("url", "page").alias("page")).distinct()
    return recap_page_rows(records).join(pages, "page_id")


def resolve_lines(lines: DataFrame, weekly: DataFrame) -> DataFrame:
    """``lines`` with the ``player_id`` that ``weekly`` rows of the same category, season,
    name and team carry, and how it was found: ``one``, ``none`` or ``several``."""
    # The least and the greatest id tell one player from several without a list. Names as they
    # are written in a season are stored first, else Spark would normalise them for every week.
    written = materialize(weekly.where(F.col("player_id").isNotNull())
                          .groupBy(F.upper("category").alias("category"), "season", "name", "team")
                          .agg(F.min("player_id").alias("_least"), F.max("player_id").alias("_greatest")))
    known = (written.select("category", "season", normalise_name("name").alias("_name"), team_code("team").alias("_team"),
                            "_least", "_greatest")
             .groupBy("category", "season", "_name", "_team")
             .agg(F.min("_least").alias("_least"), F.max("_greatest").alias("_greatest")))
    found = (F.when(F.col("_least").isNull(), "none").when(F.col("_least") < F.col("_greatest"), "several")
             .otherwise("one"))
    keyed = lines.withColumns({"_name": normalise_name("player"), "_team": team_code("team")})
    return (keyed.join(known, ["category", "season", "_name", "_team"], "left")
            .withColumn("found", found).withColumn("player_id", F.when(F.col("found") == "one", F.col("_least")))
            .drop("_name", "_team", "_least", "_greatest"))


def priors_of(resolved: DataFrame) -> DataFrame:
    """One prior for each player, category and season of ``resolved`` lines: the first
    result page wins, then the latest fetch, then the first line."""
    lines = latest_by(resolved.where("found = 'one'"), ["category", "player_id", "season"],
                      [-F.col("page"), "page_id", -F.col("row_idx")])
    per_game = lambda total: F.col(total) / F.lit(SEASON_GAMES)
    return lines.select(
        "category", "player_id", "season", (F.col("season") + 1).alias("for_season"),
        F.col("yds_per_game").alias("yds_game"), F.col("td").alias("tds"), "ints", F.col("fum").alias("fums"), "rate",
        per_game("td").alias("td_per_game"), per_game("ints").alias("int_per_game"),
        per_game("fum").alias("fum_per_game"), "ppg").select(*PRIOR_COLUMNS)


def resolved_totals(spark: SparkSession, data_dir: str, weekly: DataFrame | None = None) -> DataFrame:
    """The lines of the latest fetch of every season-totals page, with their players."""
    latest = latest_ok_pages(read_table(spark, data_dir, "stat_pages"), "/categorystats")
    weekly = weekly or all_weekly(spark, data_dir, ["season", "name", "team", "player_id"])
    # Stored, else Spark would build the records again for each condition on their fields.
    lines = materialize(totals_lines(latest_page_rows(spark, data_dir, latest)))
    return resolve_lines(lines, weekly)


def recap_page_priors(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The next season's priors from fetched season-totals pages of both layouts. Lines that
    match no player, or several, are stored apart, with the reason."""
    resolved = materialize(resolved_totals(spark, data_dir))
    store(resolved.where("found <> 'one'"), out or output_dir(spark, "unresolved_totals"))
    return priors_of(resolved).drop("int_per_game", "fum_per_game")
