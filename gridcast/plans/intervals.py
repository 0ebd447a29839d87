"""Forecasts without hindsight: each season is predicted from earlier ones only, with a
range for the points, and line-ups are chosen from such forecasts."""

from __future__ import annotations

from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.linear import enet_solve, moments
from gridcast.operators.quantiles import exact_quantiles
from gridcast.plans.models import FINAL_ALPHA, KEYS, L1_WEIGHT, category_designs
from gridcast.plans.team_sheets import best_lineups
from gridcast.session import discard, materialize

FORECASTS = "category string, player_id long, season int, week int, points double, target int, pred_points double"


def season_forecasts(category: str, design: DataFrame, y: str, terms: list[str], history: int) -> DataFrame | None:
    """Rows of ``design`` as predicted for a ``target`` season by the category's model of all
    seasons before it: the target's own rows, and those of up to ``history`` seasons before,
    which show how far such predictions are off."""
    spark, by_season = design.sparkSession, moments(design, y, terms, by=["season"])
    seasons = sorted(s for s, in by_season)
    fits = []
    for k, target in enumerate(seasons[1:], 1):
        earlier = reduce(lambda a, b: a + b, [by_season[s,] for s in seasons[:k]])
        beta = [float(b) for b in enet_solve(earlier, FINAL_ALPHA[category], L1_WEIGHT)]
        fits += [(s, target, beta) for s in seasons[max(0, k - history):k + 1]]
    if not fits:
        return None
    # At most history + 1 rows for each season.
    scored = design.join(F.broadcast(spark.createDataFrame(fits, "season int, target int, beta array<double>")), "season")
    pred = reduce(lambda total, t: total + F.get("beta", F.lit(t[0])) * F.col(t[1]), enumerate(terms), F.lit(0.0))
    passing = category == "passing"
    return scored.select(F.lit(category).alias("category"), *KEYS, (F.col("y") if passing else F.col("points")).alias("points"),
                         "target", (pred if passing else F.exp(pred) - 1.0).alias("pred_points"))


def forecast_intervals(spark: SparkSession, data_dir: str, cover: float = 0.9, bins: int = 10, history: int = 3) -> DataFrame:
    """Every design row with the points that earlier seasons predict and a range from
    ``low`` to ``high`` that should hold the actual points in a share ``cover`` of cases.

    High forecasts are further off than low ones. So earlier seasons' errors are taken apart
    by forecast, in ``bins`` that would be of equal size if forecasts were normally
    distributed, and each bin has its own range."""
    designs = category_designs(spark, data_dir)
    forecasts = [f for c, d in designs.items() if (f := season_forecasts(c, *d, history)) is not None]
    if not forecasts:
        return spark.createDataFrame([], FORECASTS).drop("target").withColumns({c: F.lit(0.0) for c in ("low", "high")})
    scored = materialize(reduce(DataFrame.unionByName, forecasts))
    group = ["category", "target"]
    seen = scored.where("season < target")
    places = [NormalDist().inv_cdf(k / bins) for k in range(1, bins)]
    centre, spread = F.avg("pred_points"), F.coalesce(F.stddev_samp("pred_points"), F.lit(0.0))
    edges = materialize(seen.groupBy(*group).agg(F.array(*[centre + z * spread for z in places]).alias("edges")))

    def binned(rows: DataFrame) -> DataFrame:
        # Written out: Spark compiles comparisons, but steps through a function over an array.
        below: Column = reduce(Column.__add__, [(F.get("edges", F.lit(i)) < F.col("pred_points")).cast("int") for i in range(len(places))], F.lit(0))
        return rows.join(F.broadcast(edges), group).withColumn("bin", below)

    errors = binned(seen).withColumn("error", F.col("points") - F.col("pred_points"))
    tail = (1 - cover) / 2
    ranges = materialize(exact_quantiles(errors, [*group, "bin"], "error", {"down": tail, "up": 1 - tail}).select(*group, "bin", "down", "up"))
    # A bin that earlier seasons leave empty takes the widest range of its season.
    widest = ranges.groupBy(*group).agg(F.min("down").alias("least"), F.max("up").alias("most"))
    out = (binned(scored.where("season = target")).join(F.broadcast(ranges), [*group, "bin"], "left")
           .join(F.broadcast(widest), group))
    discard(*(d for d, _, _ in designs.values()))
    return out.select("category", *KEYS, "points", "pred_points", (F.col("pred_points") + F.coalesce("down", "least")).alias("low"),
                      (F.col("pred_points") + F.coalesce("up", "most")).alias("high"))


def lineup_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every past week the line-up with the greatest projected total, what it scored,
    what the best possible line-up scored, and the difference (``regret``)."""
    totals = materialize(forecast_intervals(spark, data_dir).groupBy(*KEYS).agg(
        F.array_sort(F.collect_set("category")).alias("categories"), F.sum("pred_points").alias("projected_total"),
        F.sum("points").alias("actual_total")))
    perfect = best_lineups(totals.withColumn("projected_total", F.col("actual_total"))).select(
        "season", "week", F.col("projected").alias("best"))
    return best_lineups(totals).join(perfect, ["season", "week"]).select(
        "season", "week", "players", "projected", "actual", "best", (F.col("best") - F.col("actual")).alias("regret"))
