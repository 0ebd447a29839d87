"""Hand-worked cases with expected values computed from the rules."""

import math

import pytest
from pyspark.sql import functions as F

from gridcast.functions.numeric import log1p_of
from gridcast.functions.scoring import PASSING, RUSH_REC, RUSH_REC_AS_WRITTEN, points
from gridcast.functions.text import parse_number, strip_control
from gridcast.operators import features as feat
from gridcast.operators.quantiles import exact_quantiles
from gridcast.plans.weekly import build_panel, low_scorer_flags


@pytest.mark.parametrize("rule,yds,td,ints,fum,want", [
    (PASSING, 300, 2, 1, 1, 21.0), (PASSING, 299, 2, 1, 1, 17.96),
    (RUSH_REC, 100, 1, 0, 1, 18.0), (RUSH_REC_AS_WRITTEN, 100, 1, 0, 1, 16.0),
    (RUSH_REC, -3, 0, 0, 1, -1.3), (RUSH_REC_AS_WRITTEN, -3, 0, 0, 1, -0.3),
])
def test_scoring(spark, rule, yds, td, ints, fum, want):
    df = spark.createDataFrame([(float(yds), float(td), float(ints), float(fum))],
                               "yds double, td double, ints double, fum double")
    assert math.isclose(df.select(points(rule)).first()[0], want, abs_tol=1e-9)


def test_numbers_and_control_characters(spark):
    # made-up cells: padding, junk markers and control characters
    df = spark.createDataFrame([(" 12 ", "\n\tA B\r"), ("--", None), ("na", "x"), ("", "y"),
                                ("1e2", "z"), ("7 yds", "w")], "c string, t string")
    got = df.select(parse_number("c"), strip_control("t")).collect()
    assert [r[0] for r in got] == [12.0, None, None, None, 100.0, None]
    assert got[0][1] == "A B"


def _history(spark, weeks_points, prior=12.0, descending=False, zero_missing=False):
    rows = [(1, 2020, w, "n", "t", "o", float(p), None, None) for w, p in weeks_points]
    scored = spark.createDataFrame(rows, "player_id long, season int, week int, name string, "
                                         "team string, opp string, points double, rate double, "
                                         "yds double").withColumn("category", F.lit("passing"))
    pr = spark.createDataFrame([("PASSING", 1, 2019, 2020, prior, None, None, None)],
                               "category string, player_id long, season int, for_season int, "
                               "ppg double, rate double, yds_game double, td_per_game double")
    measures = (feat.Measure("points", "fantasy_pts", "avg_pts_3weeks", "pts_ratio", "ppg"),)
    panel = build_panel(scored, pr, "passing", "left", measures, "pts",
                        descending=descending, zero_lag_missing=zero_missing)
    return {r.week: (r.lag1_fantasy_pts, r.lag2_fantasy_pts, r.avg_pts_3weeks, r.pts_ratio)
            for r in panel.collect()}


WEEKS = [(1, 10), (2, 0), (3, 20), (5, 30), (6, 5)]


def _close(a, b):
    return all((x is None and y is None) or math.isclose(x, y, abs_tol=1e-6)
               for x, y in zip(a, b))


def test_history_features_default(spark):
    got = _history(spark, WEEKS)
    want = {1: (12, 12, 12, 1), 2: (10, 12, 10, 1), 3: (0, 10, 5, 0), 5: (20, 0, 10, 2),
            6: (30, 20, 16.666667, 1.8)}
    assert all(_close(got[w], want[w]) for w in want)


def test_history_features_as_written(spark):
    got = _history(spark, WEEKS, descending=True, zero_missing=True)
    want = {1: (12, 20, 16.666667, 0.72), 2: (20, 30, 18.333333, 1.090909),
            3: (30, 5, 17.5, 1.714286), 5: (5, 12, 5, 1), 6: (12, 12, 12, 1)}
    assert all(_close(got[w], want[w]) for w in want)


def test_history_features_without_prior(spark):
    got = _history(spark, WEEKS, prior=None)
    want = {1: (None, None, None, 0), 2: (10, None, 10, 1), 3: (0, 10, 5, 0),
            5: (20, 0, 10, 2), 6: (30, 20, 16.666667, 1.8)}
    assert all(_close(got[w], want[w]) for w in want)


def test_features_never_read_later_weeks(spark):
    base = _history(spark, WEEKS)
    changed = _history(spark, WEEKS[:3] + [(5, 99), (6, -7)])
    assert all(base[w] == changed[w] for w in (1, 2, 3))


def test_rolling_mean(spark):
    df = spark.createDataFrame([(1, w, float(p)) for w, p in WEEKS],
                               "player_id long, week int, points double")
    w = feat.player_window(["player_id"])
    rows = df.select("week", feat.rolling_mean("points", w, 3).alias("s")).orderBy("week")
    got = [r.s for r in rows.collect()]
    assert _close(got, [10, 5, 10, 16.666667, 18.333333])


def test_exact_quantiles(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 10)] + [("a", None)],
                               "g string, v double")
    r = exact_quantiles(df, ["g"], "v", {"p20": 0.2, "median": 0.5}).first()
    assert r.n == 4 and math.isclose(r.median, 2.5) and math.isclose(r.p20, 1.6)


def test_drop_low_scorers_cutoff(spark):
    rows = [("passing", 2020, pid, 1, float(p)) for pid, p in enumerate((1, 2, 2, 10))]
    df = spark.createDataFrame(rows, "category string, season int, player_id long, week int, "
                                     "points double")
    got = {r.player_id: (r.cutoff, r.kept) for r in low_scorer_flags(df).collect()}
    assert got == {0: (2.0, False), 1: (2.0, True), 2: (2.0, True), 3: (2.0, True)}


def test_log1p_clamp(spark):
    df = spark.createDataFrame([(-2.0,), (-1.0,), (-0.5,), (3.0,)], "x double")
    clamped = [r[0] for r in df.select(log1p_of("x", True)).collect()]
    raw = [r[0] for r in df.select(log1p_of("x", False)).collect()]
    assert _close(clamped, [0, 0, 0, 1.386294])
    assert _close(raw, [0, 0, -0.693147, 1.386294])


def test_cleaning_helpers(spark):
    from gridcast.operators import cleaning
    # made-up staged cells with a sentinel and junk
    df = spark.createDataFrame([("1", "na", 3.0), ("x", "7", 6.0)], "a string, lag1_b string, y double")
    assert cleaning.select_features(df, ["y"]).columns == ["y", "lag1_b"]
    assert [r.a for r in cleaning.cast_columns(df, {"a": "int"}).collect()] == [1, None]
    assert [r.lag1_b for r in cleaning.sentinel_to_null(df).collect()] == [None, "7"]
    assert [r.regime for r in cleaning.regime_split(df, "y").collect()] == ["low", "high"]
    long = cleaning.preview(df, ["y"], n=1, long=True).collect()
    assert sorted((r.column, r.value) for r in long) == [("a", "1"), ("lag1_b", "na"), ("y", "3.0")]


def test_exact_quantiles_on_groups_larger_than_the_sketch(spark):
    import numpy as np
    rng = np.random.default_rng(11)
    a = rng.normal(0, 1, 120000)
    b = np.round(rng.exponential(3, 50000), 1)  # heavy ties
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [("c", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    levels = {"q01": 0.01, "q25": 0.25, "q50": 0.5, "q90": 0.9, "q999": 0.999, "q1": 1.0}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", levels, accuracy=1000).collect()}
    for g, xs in (("a", a), ("b", b), ("c", np.array([5.0]))):
        assert got[g].n == len(xs)
        for name, q in levels.items():
            assert math.isclose(getattr(got[g], name), float(np.quantile(xs, q)),
                                rel_tol=1e-12, abs_tol=1e-12), (g, name)


def test_quantile_methods_agree(spark):
    import numpy as np
    rng = np.random.default_rng(12)
    rows = [(g, float(v)) for g in ("x", "y") for v in np.round(rng.normal(10, 5, 3000), 2)]
    df = spark.createDataFrame(rows, "g string, v double")
    levels = {"a": 0.05, "b": 0.2, "c": 0.5, "d": 0.97}
    band = sorted(tuple(r) for r in exact_quantiles(df, ["g"], "v", levels, accuracy=500).collect())
    dist = sorted(tuple(r) for r in exact_quantiles(df, ["g"], "v", levels,
                                                    method="distinct").collect())
    assert band == dist
