"""Weekly facts: current rows, scores, priors and per-player history.

The common input of these jobs is the current, scored row of every
player-week (``scored_weekly``), built from the three staged weekly tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.numeric import exact_sum
from gridcast.functions.text import parse_number
from gridcast.operators import features as feat
from gridcast.operators.priors import PRIOR_COLUMNS, recap_ppg
from gridcast.operators.priors import typed_priors as _typed_priors
from gridcast.operators.quantiles import exact_quantiles
from gridcast.operators.scoring import score_category
from gridcast.session import materialize, output_dir
from gridcast.sources.storage import store
from gridcast.sources.tables import CATEGORIES, read_table, weekly_table


def scored_category(spark: SparkSession, data_dir: str, category: str) -> DataFrame:
    return score_category(weekly_table(spark, data_dir, category), category)


def scored_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current scored rows of all three categories, one per
    (category, player_id, season, week)."""
    return reduce(DataFrame.unionByName,
                  [scored_category(spark, data_dir, c) for c in CATEGORIES])


def score_weekly(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Cast, flag and score the current version of every player-week.

    Stored as one table partitioned by category (``category=passing`` is the
    passing scored table), replacing earlier contents."""
    path = out or output_dir(spark, "scored_weekly")
    stored = store(scored_weekly(spark, data_dir), path, partition_by=["category"])
    return stored.select("category", *[c for c in stored.columns if c != "category"])


def priors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed_priors(read_table(spark, data_dir, "season_recaps"))


def typed_priors(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One typed prior per (category, season, player_id) with per-game rates
    and points per game, stored as one table per category."""
    path = out or output_dir(spark, "typed_priors")
    stored = store(priors(spark, data_dir), path, partition_by=["category"])
    return stored.select(*PRIOR_COLUMNS)


def prior_points_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior-season points per game of every rushing and receiving recap row
    (repeats kept), totalled per category and season."""
    r = read_table(spark, data_dir, "season_recaps")
    cat = F.upper(F.trim("category"))
    rows = (r.withColumn("category", cat)
            .where(F.col("category").isin("RUSHING", "RECEIVING"))
            .withColumn("ppg", recap_ppg(F.col("category"), parse_number("yds_per_game"),
                                         parse_number("td"), F.lit(None).cast("double"),
                                         parse_number("fum"))))
    return rows.groupBy("category", "season").agg(
        F.count(F.lit(1)).alias("rows"), F.count("ppg").alias("ppg_rows"),
        F.sum("ppg").alias("ppg_sum"))


# ---------------------------------------------------------------- panels

PANEL_KEYS = ["player_id", "season", "week", "name", "team", "opp"]


def build_panel(scored: DataFrame, prior: DataFrame, category: str, how: str, measures,
                target: str, keep_rate: bool = False, descending: bool = False,
                zero_lag_missing: bool = False) -> DataFrame:
    """Join a category's scored rows to its priors for the same season
    (``how`` = left keeps players without a prior, inner drops them) and add
    the history features."""
    p = prior.where(F.col("category") == category.upper()).select(
        "player_id", F.col("for_season").alias("season"),
        *[F.col(c).alias("prior_" + c) for c in ("ppg", "rate", "yds_game", "td_per_game")])
    rows = scored.where(F.col("category") == category).drop("category")
    joined = rows.join(p, ["player_id", "season"], how)
    out = feat.history_features(joined, measures, descending=descending,
                                zero_lag_missing=zero_lag_missing)
    cols = PANEL_KEYS + (["rate"] if keep_rate else []) + [F.col("points").alias(target)]
    return out.select(*cols, *feat.feature_names(measures))


# How each category's panel joins its priors, its measures and its target's name.
PANEL_SPECS = {"passing": ("left", feat.PASSING_MEASURES, "passing_fantasy_pts"),
               "rushing": ("inner", feat.RUSH_REC_MEASURES, "rush_fantasy_pts"),
               "receiving": ("inner", feat.RUSH_REC_MEASURES, "rec_fantasy_pts")}


def passing_panel(spark: SparkSession, data_dir: str, as_written: bool = False) -> DataFrame:
    return build_panel(scored_category(spark, data_dir, "passing"), priors(spark, data_dir),
                       "passing", "left", feat.PASSING_MEASURES, "passing_fantasy_pts",
                       keep_rate=not as_written, descending=as_written,
                       zero_lag_missing=as_written)


def rushing_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_panel(scored_category(spark, data_dir, "rushing"), priors(spark, data_dir),
                       "rushing", "inner", feat.RUSH_REC_MEASURES, "rush_fantasy_pts")


def receiving_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_panel(scored_category(spark, data_dir, "receiving"), priors(spark, data_dir),
                       "receiving", "inner", feat.RUSH_REC_MEASURES, "rec_fantasy_pts")


def passing_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each passer's recent form going into every week, with prior-season
    fallbacks; stored as a table replacing the previous one."""
    return store(passing_panel(spark, data_dir), out or output_dir(spark, "passing_model_data"))


def rushing_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each rusher's recent form going into every week; players without a
    rushing prior for the season are dropped. Stored, replacing the previous one."""
    return store(rushing_panel(spark, data_dir), out or output_dir(spark, "rushing_model_data"))


def receiving_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each receiver's recent form going into every week; stored, replacing
    the previous one."""
    return store(receiving_panel(spark, data_dir),
                 out or output_dir(spark, "receiving_model_data"))


def passing_features_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy passing panel, as first specified: weeks ordered latest
    first (so features read later weeks) and a zero lag treated as missing."""
    return passing_panel(spark, data_dir, as_written=True)


# ------------------------------------------------------- generic history

def _history_window() -> Window:
    return feat.player_window(["category", "player_id", "season"])


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points one and two played weeks earlier in the season, no fallbacks."""
    w = _history_window()
    s = scored_weekly(spark, data_dir)
    return s.select("category", "player_id", "season", "week", "points",
                    F.lag("points", 1).over(w).alias("lag1"),
                    F.lag("points", 2).over(w).alias("lag2"))


def trailing_mean(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Mean points of the up to ``n`` preceding played weeks, excluding the
    current one, and how many of them had points."""
    w = _history_window()
    s = scored_weekly(spark, data_dir)
    return s.select("category", "player_id", "season", "week",
                    feat.trailing_mean("points", w, n).alias("avg3"),
                    feat.trailing_count("points", w, n).alias("n_prev"))


def rolling_points_mean(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Weekly points smoothed over the last ``n`` played weeks including the
    current one."""
    w = _history_window()
    s = scored_weekly(spark, data_dir)
    return s.select("category", "player_id", "season", "week",
                    feat.rolling_mean("points", w, n).alias("smooth"))


def season_totals_of(scored: DataFrame) -> DataFrame:
    return scored.groupBy("category", "season", "player_id").agg(
        F.count(F.lit(1)).alias("games"), exact_sum("points").alias("szn_pts_total"))


def season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games and total points per player, category and season."""
    return season_totals_of(scored_weekly(spark, data_dir))


def low_scorer_flags(scored: DataFrame, q: float = 0.5) -> DataFrame:
    """Season totals with the ``q`` quantile of totals in the category and
    season; ``kept`` is false only for totals strictly below it."""
    totals = season_totals_of(scored).select("category", "season", "player_id",
                                             F.col("szn_pts_total").alias("season_total"))
    cut = exact_quantiles(totals, ["category", "season"], "season_total", {"cutoff": q},
                          method="distinct")
    out = totals.join(cut.select("category", "season", "cutoff"), ["category", "season"], "left")
    kept = F.coalesce(~(F.col("season_total") < F.col("cutoff")), F.lit(True))
    return out.select("category", "season", "player_id", "season_total", "cutoff",
                      kept.alias("kept"))


def drop_low_scorers(spark: SparkSession, data_dir: str, q: float = 0.5,
                     out: str | None = None) -> DataFrame:
    """Flag players whose season total is strictly below the category and
    season median total, and store the kept scored rows per category."""
    scored = materialize(scored_weekly(spark, data_dir))
    flags = materialize(low_scorer_flags(scored, q))
    dropped = flags.where(~F.col("kept")).select("category", "season", "player_id")
    kept_rows = scored.join(dropped, ["category", "season", "player_id"], "left_anti")
    store(kept_rows, out or output_dir(spark, "scored_weekly_kept"), partition_by=["category"])
    return flags
