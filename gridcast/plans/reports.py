"""Reports over scored weeks and panels: quantiles, profiles, histograms,
densities, cross-category totals, defensive ranks and recommendations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.numeric import exact_sum
from gridcast.functions.text import parse_number, team_code
from gridcast.operators import profiles
from gridcast.operators.quantiles import approx_quantiles, exact_quantiles
from gridcast.plans.weekly import passing_panel, receiving_panel, rushing_panel, scored_weekly
from gridcast.sources.tables import all_weekly

# Percentile levels 0.05, 0.10, ..., 0.95.
PERCENTILE_LEVELS = [round(0.05 * k, 2) for k in range(1, 20)]
PANEL_KEY_COLUMNS = ("player_id", "season", "week")


def panel_measure_columns(panel: DataFrame) -> list[str]:
    """The panel's double columns other than its keys."""
    return [f.name for f in panel.schema.fields
            if f.dataType.typeName() == "double" and f.name not in PANEL_KEY_COLUMNS]


def points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 0.2 quantile of weekly points per category and season."""
    return exact_quantiles(scored_weekly(spark, data_dir), ["category", "season"], "points",
                           {"p20": 0.2, "median": 0.5}, method="distinct")


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles (5% steps) of weekly points per category over
    all seasons, for facts too large for exact ranks."""
    return approx_quantiles(scored_weekly(spark, data_dir), ["category"], "points",
                            PERCENTILE_LEVELS)


def describe_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of every numeric
    passing-panel column."""
    panel = passing_panel(spark, data_dir)
    return profiles.describe(panel, panel_measure_columns(panel))


def approx_describe_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw weekly yards per category (repeats included): exact moments and
    extremes, approximate quartiles."""
    w = all_weekly(spark, data_dir, ["yds"]).select("category",
                                                    parse_number("yds").alias("yds"))
    w = w.where(F.col("yds").isNotNull())
    return w.groupBy("category").agg(
        F.count(F.lit(1)).alias("count"), F.avg("yds").alias("mean"),
        F.stddev_samp("yds").alias("std"), F.min("yds").alias("min"),
        F.percentile_approx("yds", [0.25, 0.5, 0.75], 10000).alias("q"),
        F.max("yds").alias("max"),
    ).select("category", "count", "mean", "std", "min", F.col("q")[0].alias("q25"),
             F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")


def class_share(spark: SparkSession, data_dir: str, at: float = 5.0) -> DataFrame:
    """Share of passing-panel rows under ``at`` points (label 0) and at or
    over it (label 1), over the real row count."""
    panel = passing_panel(spark, data_dir)
    pts = F.col("passing_fantasy_pts")
    labelled = panel.select(F.when(pts >= F.lit(at), 1).when(pts < F.lit(at), 0)
                            .alias("label"))
    return profiles.shares(labelled, "label")


def feature_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width bin counts of every passing-panel feature and the target."""
    panel = passing_panel(spark, data_dir)
    return profiles.histograms(panel, panel_measure_columns(panel), bins)


def points_quintiles(spark: SparkSession, data_dir: str, q: int = 5) -> DataFrame:
    """Quantile bin (1..q) of each player-week's points within its category
    and season; equal values share a bin."""
    s = scored_weekly(spark, data_dir)
    levels = {f"e{i}": i / q for i in range(1, q)}
    edges = exact_quantiles(s, ["category", "season"], "points", levels,
                            method="distinct").select(
        "category", "season", F.array(*[F.col(k) for k in levels]).alias("edges"))
    # One row per category and season, however many rows they have.
    j = s.join(F.broadcast(edges), ["category", "season"], "left")
    below = F.size(F.filter(F.coalesce(F.col("edges"), F.array().cast("array<double>")),
                            lambda e: e < F.col("points")))
    return j.select("category", "player_id", "season", "week", "points",
                    F.when(F.col("points").isNotNull(), below + 1).cast("int").alias("bin"))


def points_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of weekly points per category on a 200-point grid."""
    return profiles.kernel_density(scored_weekly(spark, data_dir), ["category"], "points",
                                   points)


def total_weekly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """A player's points summed over passing, rushing and receiving per week."""
    s = scored_weekly(spark, data_dir)
    return s.groupBy("player_id", "season", "week").agg(
        F.sort_array(F.collect_set("category")).alias("categories"),
        exact_sum("points").alias("total_points"))


def defense_ranks(scored: DataFrame, weeks: int = 17) -> DataFrame:
    """Defences ranked going into each week by points allowed in earlier
    weeks of the season (1 = most allowed)."""
    s = scored.withColumn("team", team_code("opp")).where(F.col("team").isNotNull() & (F.col("team") != ""))
    weekly = s.groupBy("season", "team", "week").agg(
        F.sum(F.col("points").cast("decimal(28,10)")).alias("allowed"))
    teams = s.select("season", "team").distinct()
    grid = teams.select("season", "team",
                        F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"))
    # Totals stay decimal until they are ranked, so that equal ones tie.
    # Weeks outside 1..weeks still count as earlier weeks of later ones.
    all_weeks = grid.join(weekly, ["season", "team", "week"], "full")
    w = Window.partitionBy("season", "team").orderBy("week").rowsBetween(
        Window.unboundedPreceding, -1)
    before = all_weeks.withColumn("allowed_before",
                                  F.coalesce(F.sum("allowed").over(w), F.lit(0).cast("decimal(38,10)")))
    before = before.where(F.col("week").between(1, weeks))
    r = Window.partitionBy("season", "week").orderBy(F.col("allowed_before").desc())
    return before.select("season", F.col("week").cast("int").alias("week"), "team",
                         F.col("allowed_before").cast("double").alias("allowed_before"),
                         F.dense_rank().over(r).cast("int").alias("defense_rank"))


def opponent_defense_rank(spark: SparkSession, data_dir: str, weeks: int = 17) -> DataFrame:
    """Every defence's rank going into each week of a season."""
    return defense_ranks(scored_weekly(spark, data_dir), weeks)


def weekly_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` players per category, season and week by recent form (the
    trailing three-week points mean going into the week).

    ``row_number() <= k`` lets Spark keep only each task's top ``k`` per
    week before the shuffle, so a crowded week never reaches one task whole."""
    panels = [passing_panel(spark, data_dir).withColumn("category", F.lit("passing")),
              rushing_panel(spark, data_dir).withColumn("category", F.lit("rushing")),
              receiving_panel(spark, data_dir).withColumn("category", F.lit("receiving"))]
    cols = ["category", "season", "week", "player_id", F.col("avg_pts_3weeks").alias("form")]
    u = reduce(DataFrame.unionByName, [p.select(*cols) for p in panels])
    u = u.where(F.col("form").isNotNull())
    w = Window.partitionBy("category", "season", "week").orderBy(F.col("form").desc(),
                                                                F.col("player_id").asc())
    ranked = u.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category", "season", "week", F.col("rank").cast("int").alias("rank"),
                         "player_id", "form")
