"""History features over a player's played weeks.

All windows are partitioned by player and season and ordered by week, so
Spark shuffles once on those keys and evaluates every lag and framed mean of
a panel in one sorted pass. A partition holds one player's season (at most
one row per week), whatever the size of the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """A measure with its feature names and its prior-season fallback."""

    column: str     # column of the scored rows
    stem: str       # lags are lag1_<stem>, lag2_<stem>
    avg_name: str   # trailing mean column
    ratio_name: str  # lag 1 / trailing mean
    fallback: str   # prior column used when a lag or mean is missing


# Passing: points, rating (qbr) and yards, falling back on the prior's points
# per game, season rating and yards per game.
PASSING_MEASURES = (
    Measure("points", "fantasy_pts", "avg_pts_3weeks", "pts_ratio", "ppg"),
    Measure("rate", "qbr", "avg_qbr_3weeks", "qbr_ratio", "rate"),
    Measure("yds", "yds", "avg_yds_3weeks", "yds_ratio", "yds_game"),
)
# Rushing and receiving: points, yards and touchdowns, falling back on points
# per game, yards per game and touchdowns per game.
RUSH_REC_MEASURES = (
    Measure("points", "fantasy_pts", "avg_pts_3weeks", "pts_ratio", "ppg"),
    Measure("yds", "yds", "avg_yds_3weeks", "yds_ratio", "yds_game"),
    Measure("td", "tds", "avg_tds_3weeks", "td_ratio", "td_per_game"),
)


def player_window(keys: list[str], order: str = "week", descending: bool = False) -> Window:
    o = F.col(order).desc() if descending else F.col(order).asc()
    return Window.partitionBy(*keys).orderBy(o)


def lag_columns(col: str, w: Window, offsets=(1, 2)) -> dict[str, Column]:
    """Values 1, 2, ... rows earlier in the window (NULL when absent)."""
    return {f"lag{n}": F.lag(F.col(col), n).over(w) for n in offsets}


def trailing_mean(col: str, w: Window, n: int = 3) -> Column:
    """Mean of non-null values over up to ``n`` preceding rows, excluding the
    current one; NULL on the first row or when all are NULL."""
    return F.avg(F.col(col)).over(w.rowsBetween(-n, -1))


def trailing_count(col: str, w: Window, n: int = 3) -> Column:
    """How many of the up to ``n`` preceding rows have a non-null value."""
    return F.count(F.col(col)).over(w.rowsBetween(-n, -1)).cast("int")


def rolling_mean(col: str, w: Window, n: int = 3) -> Column:
    """Mean of non-null values over the current row and up to n - 1 before it."""
    return F.avg(F.col(col)).over(w.rowsBetween(1 - n, 0))


def ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when either is NULL or the divisor is 0."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def history_features(df: DataFrame, measures, keys=("player_id", "season"), order="week",
                     descending: bool = False, zero_lag_missing: bool = False,
                     window: int = 3, prior_prefix: str = "prior_") -> DataFrame:
    """Add two lags, a trailing mean and a momentum ratio per measure.

    A lag or mean that is absent or NULL takes the prior column
    ``prior_prefix + measure.fallback``; true zeros stay unless
    ``zero_lag_missing`` (then a lag of 0 also takes the prior, as the
    legacy panel did). ``descending`` orders weeks latest first, which makes
    "lags" read later weeks: kept only to reproduce that panel."""
    w = player_window(list(keys), order, descending)
    raw = {}
    for m in measures:
        raw[f"__l1_{m.stem}"] = F.lag(F.col(m.column), 1).over(w)
        raw[f"__l2_{m.stem}"] = F.lag(F.col(m.column), 2).over(w)
        raw[f"__a_{m.stem}"] = trailing_mean(m.column, w, window)
    out = df.withColumns(raw)
    feats = {}
    for m in measures:
        prior = F.col(prior_prefix + m.fallback)
        for n in (1, 2):
            lag = F.col(f"__l{n}_{m.stem}")
            if zero_lag_missing:
                lag = F.nullif(lag, F.lit(0.0))
            feats[f"lag{n}_{m.stem}"] = F.coalesce(lag, prior)
        feats[m.avg_name] = F.coalesce(F.col(f"__a_{m.stem}"), prior)
    out = out.withColumns(feats)
    out = out.withColumns({m.ratio_name: ratio(F.col(f"lag1_{m.stem}"), F.col(m.avg_name))
                           for m in measures})
    return out.drop(*raw.keys())


def feature_names(measures) -> list[str]:
    """Panel feature columns in panel order: per measure two lags and the
    mean, then the ratios."""
    names = []
    for m in measures:
        names += [f"lag1_{m.stem}", f"lag2_{m.stem}", m.avg_name]
    return names + [m.ratio_name for m in measures]
