"""Forecast models: design rows, splits, least squares, elastic net and its
penalty sweep, saved coefficients, predictions and their errors.

Rows are never collected: fits read moment aggregates, scoring is a Column
expression or a join to a small coefficient table."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.numeric import finite_or, log1p_of
from gridcast.operators.linear import (enet_solve, fit_logit as _fit_logit,
                                       linear_predictor, moments, ols_solve, xtx_inverse)
from gridcast.operators.stats import norm_two_sided_p, t_ppf, t_two_sided_p
from gridcast.plans.weekly import passing_panel, receiving_panel, rushing_panel
from gridcast.session import materialize, output_dir, run_concurrently

PASSING_FEATURES = ["lag1_fantasy_pts", "lag2_fantasy_pts", "avg_pts_3weeks", "lag1_qbr",
                    "lag2_qbr", "avg_qbr_3weeks", "lag1_yds", "lag2_yds", "avg_yds_3weeks",
                    "pts_ratio", "qbr_ratio", "yds_ratio"]
PASSING_TERMS = ["const"] + PASSING_FEATURES

LOG_FEATURES = ["lag1_yds", "lag2_yds", "lag1_fantasy_pts", "lag2_fantasy_pts",
                "avg_pts_3weeks", "avg_yds_3weeks", "avg_tds_3weeks"]
COPIED_FEATURES = ["td_ratio", "yds_ratio", "pts_ratio", "lag1_tds", "lag2_tds"]
RUSH_REC_TERMS = ["const"] + [f"log1p_{c}" for c in LOG_FEATURES] + COPIED_FEATURES

# Penalties compared by the sweep, and the final penalty per category.
SWEEP_ALPHAS = [0.001, 0.01, 0.1, 0.25, 0.5, 1.0, 10.0]
FINAL_ALPHA = {"passing": 1.0, "rushing": 0.001, "receiving": 0.001}
L1_WEIGHT = 0.5
SWEEP_REPEATS = 10
TEST_SHARE = 0.25
KEYS = ["player_id", "season", "week"]
PANELS = {"passing": passing_panel, "rushing": rushing_panel, "receiving": receiving_panel}


def _persist(df: DataFrame) -> DataFrame:
    """Store a DataFrame that several passes read (iterative fits, sweeps,
    scoring) so the panel windows behind it run once."""
    return materialize(df)


# ------------------------------------------------------------------ designs

def passing_design_of(panel: DataFrame) -> DataFrame:
    """Passing design: rows with points, y, const and the 12 features (NULL as 0)."""
    p = panel.where(F.col("passing_fantasy_pts").isNotNull())
    return p.select(*KEYS, F.col("passing_fantasy_pts").alias("y"), F.lit(1.0).alias("const"),
                    *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in PASSING_FEATURES])


def passing_design(spark: SparkSession, data_dir: str) -> DataFrame:
    return passing_design_of(passing_panel(spark, data_dir))


def design_rows_of(panel: DataFrame, category: str, target: str, clamp: bool = True
                   ) -> DataFrame:
    """Rushing or receiving model rows: log target, clamped log1p features,
    copied ratios and touchdown lags; non-finite values become 0."""
    p = panel.where(F.col(target).isNotNull())
    return p.select(
        F.lit(category).alias("category"), *KEYS,
        log1p_of(target, clamp=True).alias("log1p_target"), F.lit(1.0).alias("const"),
        *[log1p_of(c, clamp=clamp).alias(f"log1p_{c}") for c in LOG_FEATURES],
        *[finite_or(c, 0.0).alias(c) for c in COPIED_FEATURES],
        F.col(target).alias("points"))


DESIGN_ROW_COLUMNS = ["category"] + KEYS + ["log1p_target"] + RUSH_REC_TERMS


def rush_rec_design(spark: SparkSession, data_dir: str, category: str, clamp: bool = True
                    ) -> DataFrame:
    if category == "rushing":
        return design_rows_of(rushing_panel(spark, data_dir), "rushing", "rush_fantasy_pts", clamp)
    return design_rows_of(receiving_panel(spark, data_dir), "receiving", "rec_fantasy_pts", clamp)


def model_design_rows(spark: SparkSession, data_dir: str, clamp: bool = True) -> DataFrame:
    """Model-ready rushing and receiving rows."""
    return rush_rec_design(spark, data_dir, "rushing", clamp).unionByName(
        rush_rec_design(spark, data_dir, "receiving", clamp)).select(*DESIGN_ROW_COLUMNS)


def category_design_of(panel: DataFrame, category: str) -> tuple[DataFrame, str, list[str]]:
    """(rows, target column, terms) of a category's model over its panel."""
    if category == "passing":
        return passing_design_of(panel), "y", PASSING_TERMS
    target = "rush_fantasy_pts" if category == "rushing" else "rec_fantasy_pts"
    return design_rows_of(panel, category, target), "log1p_target", RUSH_REC_TERMS


# ------------------------------------------------------------------- splits

def temporal_split(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Rushing panel rows before week ``k`` train, week ``k`` is scored,
    later weeks are left out."""
    p = rushing_panel(spark, data_dir).where(F.col("week") <= k)
    return p.select(*KEYS, F.when(F.col("week") < k, "train").otherwise("score").alias("split"))


def split_hash(seed) -> F.Column:
    """A uniform number in [0, 1) from the row key and the seed only. The
    seed is always hashed as a bigint, so a literal seed and a seed column
    give the same split."""
    s = (seed if isinstance(seed, F.Column) else F.lit(int(seed))).cast("long")
    h = F.xxhash64(F.col("player_id").cast("long"), F.col("season").cast("int"),
                   F.col("week").cast("int"), s)
    return F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)


def is_test(seed, share: float = TEST_SHARE) -> F.Column:
    return split_hash(seed) < F.lit(float(share))


def random_split(spark: SparkSession, data_dir: str, seed: int = 1,
                 share: float = TEST_SHARE) -> DataFrame:
    """About 75% train and 25% test, fixed by (player, season, week, seed)
    whatever the order or partitioning."""
    p = passing_panel(spark, data_dir)
    return p.select(*KEYS, F.when(is_test(seed, share), "test").otherwise("train").alias("split"))


# ------------------------------------------------------------------- fits

def _coef_frame(spark: SparkSession, terms: list[str], beta, extra: dict | None = None
                ) -> DataFrame:
    extra = extra or {}
    rows = [tuple(extra.values()) + (t, float(b)) for t, b in zip(terms, beta)]
    schema = ", ".join([f"{k} string" for k in extra] + ["term string", "coef double"])
    return spark.createDataFrame(rows, schema)


def fit_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of passing points on the 12 features and a constant."""
    m = moments(passing_design(spark, data_dir), "y", PASSING_TERMS)[()]
    return _coef_frame(spark, PASSING_TERMS, ols_solve(m))


def ols_fit_summary(design: DataFrame, y: str, terms: list[str]) -> dict:
    """Coefficients and inference of a least-squares fit: moments from one
    aggregate, residual and total sums of squares from a second pass."""
    m = moments(design, y, terms)[()]
    beta = ols_solve(m)
    coefs = dict(zip(terms, beta))
    ybar = m.ysum / m.n
    fit = linear_predictor(coefs)
    r = design.agg(F.sum((F.col(y) - fit) ** 2).alias("rss"),
                   F.sum((F.col(y) - F.lit(ybar)) ** 2).alias("tss")).collect()[0]
    return {"m": m, "beta": beta, "rss": float(r["rss"]), "tss": float(r["tss"]), "n": m.n,
            "p": len(terms)}


def ols_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard errors, t, p, 95% intervals and fit statistics of the
    passing least-squares fit."""
    s = ols_fit_summary(passing_design(spark, data_dir), "y", PASSING_TERMS)
    n, p, rss, tss = s["n"], s["p"], s["rss"], s["tss"]
    dof = n - p
    s2 = rss / dof
    inv = xtx_inverse(s["m"])
    tcrit = t_ppf(0.975, dof)
    r2 = 1 - rss / tss
    adj = 1 - (1 - r2) * (n - 1) / dof
    f = ((tss - rss) / (p - 1)) / s2
    ll = -n / 2 * (math.log(2 * math.pi * rss / n) + 1)
    aic, bic = 2 * p - 2 * ll, p * math.log(n) - 2 * ll
    rows = []
    for j, term in enumerate(PASSING_TERMS):
        b = float(s["beta"][j])
        se = math.sqrt(max(s2 * inv[j, j], 0.0))
        t = b / se if se > 0 else float("nan")
        rows.append((term, b, se, t, t_two_sided_p(t, dof), b - tcrit * se, b + tcrit * se, n,
                     r2, adj, f, aic, bic))
    return spark.createDataFrame(rows, "term string, coef double, std_err double, t double, "
                                       "p_value double, ci_low double, ci_high double, n bigint, "
                                       "r2 double, adj_r2 double, f_stat double, aic double, "
                                       "bic double")


def fitted_and_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passing design row with its least-squares fitted value and residual."""
    d = _persist(passing_design(spark, data_dir))
    coefs = dict(zip(PASSING_TERMS, ols_solve(moments(d, "y", PASSING_TERMS)[()])))
    fit = linear_predictor(coefs)
    return d.select(*KEYS, "y", fit.alias("fitted_val"), (F.col("y") - fit).alias("resid"))


def fit_elastic_net(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Elastic net of passing points, constant penalised, features unscaled."""
    m = moments(passing_design(spark, data_dir), "y", PASSING_TERMS)[()]
    return _coef_frame(spark, PASSING_TERMS, enet_solve(m, alpha, L1_WEIGHT))


# ------------------------------------------------------------------ sweep

def sweep(design: DataFrame, y: str, terms: list[str], alphas=SWEEP_ALPHAS,
          repeats: int = SWEEP_REPEATS, share: float = TEST_SHARE) -> DataFrame:
    """Mean hold-out RMSE and MAE per penalty over ``repeats`` random splits.

    Pass 1: each row's membership in the ``repeats`` test sets is a bit mask,
    and one aggregate yields moments per mask (at most 2^repeats groups, over
    the rows as they are). Spark's driver adds up the masks outside each split's
    test set into its train moments and fits all penalties. Pass 2: each test row meets its split's
    coefficients (alphas x repeats rows, broadcast) and errors are averaged
    per penalty."""
    spark = design.sparkSession
    mask = reduce(lambda acc, r: acc + F.when(is_test(r, share), F.lit(1 << (r - 1)))
                  .otherwise(F.lit(0)), range(1, repeats + 1), F.lit(0))
    by_mask = moments(design.withColumn("__mask", mask), y, terms, by=["__mask"])
    rows = []
    for r in range(1, repeats + 1):
        # Sums of the masks outside split r's test set: no subtraction, so
        # no cancellation in ill-conditioned moments.
        train = reduce(lambda a, b: a + b,
                       [m for (k,), m in by_mask.items() if not k & (1 << (r - 1))])
        for a in alphas:
            rows.append((r, float(a), [float(b) for b in enet_solve(train, a, L1_WEIGHT)]))
    coefs = spark.createDataFrame(rows, "r int, alpha double, beta array<double>")
    pred = reduce(lambda acc, jt: acc + F.col("beta")[jt[0]] *
                  (F.lit(1.0) if jt[1] == "const" else F.col(jt[1])),
                  enumerate(terms), F.lit(0.0))
    rep = design.withColumn("r", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    rep = rep.where(is_test(F.col("r").cast("long"), share))
    # alphas x repeats rows: a proven, small broadcast.
    scored = rep.join(F.broadcast(coefs), "r")
    e = F.col(y) - pred
    per = scored.groupBy("alpha", "r").agg(F.sqrt(F.avg(e * e)).alias("rmse"),
                                           F.avg(F.abs(e)).alias("mae"))
    return per.groupBy("alpha").agg(F.count(F.lit(1)).cast("int").alias("repeats"),
                                    F.avg("rmse").alias("mean_rmse"),
                                    F.avg("mae").alias("mean_mae"))


def penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net penalties compared by mean hold-out error of the passing
    model over ten 75/25 splits."""
    return sweep(_persist(passing_design(spark, data_dir)), "y", PASSING_TERMS)


# ---------------------------------------------------------- saved models

def category_designs(spark: SparkSession, data_dir: str) -> dict:
    """Stored (rows, target, terms) of every category; each is read by
    several passes (fit, sweep, scoring). The three panels are independent,
    so they are built as concurrent jobs."""
    def build(cat):
        d, y, terms = category_design_of(PANELS[cat](spark, data_dir), cat)
        return _persist(d), y, terms
    return run_concurrently({cat: (lambda c=cat: build(c))
                             for cat in PANELS})


def final_coefficients(spark: SparkSession, data_dir: str, run_sweep: bool = False,
                       designs: dict | None = None) -> dict[str, dict[str, float]]:
    """Final elastic net per category on all its rows, at the chosen penalty;
    with ``run_sweep`` the penalty sweep of each category is run first and
    stored beside the models. Categories are fitted as concurrent jobs."""
    designs = designs or category_designs(spark, data_dir)

    def fit(cat):
        d, y, terms = designs[cat]
        if run_sweep:
            res = sweep(d, y, terms).withColumn("model", F.lit(cat))
            res.write.mode("overwrite").parquet(output_dir(spark, f"sweeps/{cat}"))
        m = moments(d, y, terms)[()]
        return dict(zip(terms, (float(b) for b in enet_solve(m, FINAL_ALPHA[cat], L1_WEIGHT))))
    return run_concurrently({cat: (lambda c=cat: fit(c)) for cat in designs})


def coefficient_rows(spark: SparkSession, coefs: dict[str, dict[str, float]]) -> DataFrame:
    rows = [(model, term, float(c)) for model, terms in coefs.items() for term, c in terms.items()]
    return spark.createDataFrame(rows, "model string, term string, coef double")


def save_coefficients_json(coefs: DataFrame, path: str) -> None:
    """Write one JSON object {term: coef} per model (``model=<name>`` folders)."""
    obj = coefs.groupBy("model").agg(F.to_json(F.map_from_entries(
        F.collect_list(F.struct("term", "coef")))).alias("value"))
    obj.write.mode("overwrite").partitionBy("model").text(path)


def load_coefficients_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the saved objects back as (model, term, coef) rows."""
    t = spark.read.text(path)
    m = F.from_json("value", "map<string,double>")
    return t.select("model", F.explode(m).alias("term", "coef"))


def train_category_models(spark: SparkSession, data_dir: str, out: str | None = None
                          ) -> DataFrame:
    """Per category: sweep the penalties, fit the chosen elastic net on all
    rows and save its coefficients as JSON; returns the coefficients."""
    coefs = coefficient_rows(spark, final_coefficients(spark, data_dir, run_sweep=True))
    save_coefficients_json(coefs, out or output_dir(spark, "models"))
    return coefs


def save_coefficients(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Save the trained coefficients as JSON objects and read them back."""
    path = out or output_dir(spark, "models_saved")
    save_coefficients_json(coefficient_rows(spark, final_coefficients(spark, data_dir)), path)
    return load_coefficients_json(spark, path).select("model", "term", "coef")


def saved_coefficients(spark: SparkSession, path: str) -> dict[str, dict[str, float]]:
    """Saved models as {model: {term: coef}}: a few dozen numbers."""
    coefs: dict[str, dict[str, float]] = {}
    for r in load_coefficients_json(spark, path).collect():
        coefs.setdefault(r.model, {})[r.term] = r.coef
    return coefs


def predictions(spark: SparkSession, data_dir: str, panels: dict[str, DataFrame] | None = None,
                saved: str | None = None) -> DataFrame:
    """Design rows of every category with the model's prediction ``pred``
    (log scale for rushing and receiving), the observed points, the modelled
    target and the prediction on the points scale.

    ``panels`` are stored panels by category to read instead of building them;
    ``saved`` is a folder of saved models to use instead of fitting them."""
    if panels:
        designs = {cat: category_design_of(p, cat) for cat, p in panels.items()}
    else:
        designs = category_designs(spark, data_dir)
    coefs = (saved_coefficients(spark, saved) if saved
             else final_coefficients(spark, data_dir, designs=designs))
    frames = []
    for cat, (d, y, _) in designs.items():
        pred = linear_predictor(coefs[cat])
        points = F.col("y") if cat == "passing" else F.col("points")
        pts = pred if cat == "passing" else F.exp(pred) - 1.0
        frames.append(d.select(F.lit(cat).alias("category"), *KEYS, points.alias("points"),
                               F.col(y).alias("target"), pred.alias("pred"),
                               pts.alias("pred_points")))
    return reduce(DataFrame.unionByName, frames)


def predict_next_week(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Forecast points of every design row from the category models, those in
    the folder ``saved`` if it is given."""
    return predictions(spark, data_dir, saved=saved).select("category", *KEYS, "points", "pred_points")


def back_transformed_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rushing and receiving residuals on the points scale: the exact inverse
    of log1p and, for comparison, the legacy inverse exp(pred - 1)."""
    p = predictions(spark, data_dir).where(F.col("category") != "passing")
    return p.select("category", *KEYS, "points",
                    (F.col("points") - (F.exp("pred") - 1.0)).alias("resid"),
                    (F.col("points") - F.exp(F.col("pred") - 1.0)).alias("resid_as_written"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of each category's model on its own rows (log scale for
    rushing and receiving)."""
    p = predictions(spark, data_dir)
    e = F.col("target") - F.col("pred")
    return p.groupBy("category").agg(F.count(F.lit(1)).alias("n"),
                                     F.sqrt(F.avg(e * e)).alias("rmse"),
                                     F.avg(F.abs(e)).alias("mae"))


# ------------------------------------------------------------ evaluation

def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing residuals by week: count, mean, deviation and covariance with
    the observed points."""
    r = fitted_and_residuals(spark, data_dir)
    g = r.groupBy("week").agg(F.count(F.lit(1)).alias("n"), F.avg("resid").alias("mean_resid"),
                              F.stddev_samp("resid").alias("std_resid"),
                              F.covar_samp("resid", "y").alias("cov_resid_y"))
    small = F.col("n") < 2
    return g.select("week", "n", "mean_resid",
                    F.when(small, None).otherwise(F.col("std_resid")).alias("std_resid"),
                    F.when(small, None).otherwise(F.col("cov_resid_y")).alias("cov_resid_y"))


def weekly_backtest(spark: SparkSession, data_dir: str, first: int = 2, last: int = 17
                    ) -> DataFrame:
    """Walk-forward test: for each week k, least squares on all earlier weeks
    predicts week k. Per-week moments come from one aggregate; the fit for k
    adds the moments of weeks before k, so no row is read twice for fitting."""
    d = _persist(passing_design(spark, data_dir))
    by_week = moments(d, "y", PASSING_TERMS, by=["week"])
    p = len(PASSING_TERMS)
    rows = []
    for k in range(first, last + 1):
        earlier = [m for (w,), m in by_week.items() if w is not None and w < k]
        if not earlier or (k,) not in by_week:
            continue
        m = reduce(lambda a, b: a + b, earlier)
        if m.n < p:
            continue
        rows.append((k, int(m.n), [float(b) for b in ols_solve(m)]))
    if not rows:
        return spark.createDataFrame([], "week int, n_train bigint, n_test bigint, rmse double, "
                                         "mae double")
    coefs = spark.createDataFrame(rows, "week int, n_train bigint, beta array<double>")
    pred = reduce(lambda acc, jt: acc + F.col("beta")[jt[0]] *
                  (F.lit(1.0) if jt[1] == "const" else F.col(jt[1])),
                  enumerate(PASSING_TERMS), F.lit(0.0))
    # One row per forecast week: a proven, small broadcast.
    s = d.join(F.broadcast(coefs), "week")
    e = F.col("y") - pred
    return s.groupBy("week", "n_train").agg(F.count(F.lit(1)).alias("n_test"),
                                            F.sqrt(F.avg(e * e)).alias("rmse"),
                                            F.avg(F.abs(e)).alias("mae")).select(
        F.col("week").cast("int"), "n_train", "n_test", "rmse", "mae")


# ------------------------------------------------- classifier and regimes

def labelled_design(spark: SparkSession, data_dir: str, at: float = 5.0) -> DataFrame:
    d = passing_design(spark, data_dir)
    return d.withColumn("label", (F.col("y") >= F.lit(at)).cast("double"))


def logit_rows(spark: SparkSession, d: DataFrame) -> list[tuple]:
    fit = _fit_logit(d, "label", PASSING_TERMS)
    if not fit.converged:
        return []
    out = []
    for j, term in enumerate(PASSING_TERMS):
        b = float(fit.coef[j])
        se = float(fit.std_err[j]) if fit.std_err[j] > 0 else float("nan")
        z = b / se
        out.append((term, b, se, z, norm_two_sided_p(z)))
    return out


def fit_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of scoring at least five passing points, with
    standard errors, z and p-values; no rows when the classes separate."""
    d = _persist(labelled_design(spark, data_dir))
    return spark.createDataFrame(logit_rows(spark, d), "term string, coef double, "
                                                      "std_err double, z double, p_value double")


def regime_fits(d: DataFrame, at: float = 5.0) -> dict[str, tuple[np.ndarray, int]]:
    reg = d.withColumn("regime", F.when(F.col("y") < F.lit(at), "low").otherwise("high"))
    return {k[0]: (ols_solve(m), m.n) for k, m in
            moments(reg, "y", PASSING_TERMS, by=["regime"]).items()}


def fit_regime_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate least squares for weeks under five points and at or over five."""
    fits = regime_fits(passing_design(spark, data_dir))
    rows = [(reg, t, float(b), n) for reg, (beta, n) in fits.items()
            for t, b in zip(PASSING_TERMS, beta)]
    return spark.createDataFrame(rows, "regime string, term string, coef double, n bigint")


def two_part_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected passing points: P(>= 5) * high-regime fit + (1 - P) * low."""
    d = _persist(labelled_design(spark, data_dir))
    logit = {r[0]: r[1] for r in logit_rows(spark, d)}
    fits = regime_fits(d)
    null = F.lit(None).cast("double")
    p = (1.0 / (1.0 + F.exp(-linear_predictor(logit)))) if logit else null
    high = linear_predictor(dict(zip(PASSING_TERMS, fits["high"][0]))) if "high" in fits else null
    low = linear_predictor(dict(zip(PASSING_TERMS, fits["low"][0]))) if "low" in fits else null
    out = d.select(*KEYS, p.alias("p_high"), high.alias("high"), low.alias("low"))
    return out.withColumn("expected", F.col("p_high") * F.col("high") +
                          (1.0 - F.col("p_high")) * F.col("low"))


def shrunken_intercepts(residuals: DataFrame, by: str) -> DataFrame:
    """Per-player intercepts from ``resid`` for each value of ``by``.

    Each player's mean residual is pulled toward 0 by n / (n + s²/τ²), where
    s² is the residual variance within players and τ² the variance of true
    player effects, estimated by the method of moments from the spread of
    player means (both from grouped aggregates)."""
    per = residuals.groupBy(by, "player_id").agg(F.count(F.lit(1)).alias("n"), F.avg("resid").alias("mean_resid"),
                                                 F.var_samp("resid").alias("var_within"))
    total = per.groupBy(by).agg(
        F.coalesce(F.sum(F.col("var_within") * (F.col("n") - 1)) / F.sum(F.when(F.col("n") > 1, F.col("n") - 1)),
                   F.lit(0.0)).alias("sigma2"),
        F.coalesce(F.var_samp("mean_resid"), F.lit(0.0)).alias("var_means"), F.avg(1.0 / F.col("n")).alias("inv_n"))
    total = total.select(by, "sigma2", F.greatest(F.col("var_means") - F.col("sigma2") * F.col("inv_n"), F.lit(0.0)).alias("tau2"))
    shrink = F.when(F.col("tau2") > 0, F.col("n") / (F.col("n") + F.col("sigma2") / F.col("tau2"))).otherwise(0.0)
    return (per.join(total, by).withColumn("shrinkage", shrink)
            .withColumn("intercept", F.col("shrinkage") * F.col("mean_resid")))


def player_random_intercepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrunken per-player intercepts on top of the passing least-squares fit."""
    r = fitted_and_residuals(spark, data_dir).withColumn("model", F.lit("ols"))
    return shrunken_intercepts(r, "model").select("player_id", "n", "mean_resid", "shrinkage", "intercept", "tau2", "sigma2")


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnostics of the passing least-squares residuals: mean, skewness,
    excess kurtosis, the Jarque-Bera statistic with its chi-square(2)
    p-value, and the Durbin-Watson statistic over each player's consecutive
    played weeks of a season (differences taken within player and season)."""
    r = fitted_and_residuals(spark, data_dir)
    w = Window.partitionBy("player_id", "season").orderBy("week")
    d = r.withColumn("__de", F.col("resid") - F.lag("resid").over(w))
    g = d.agg(F.count(F.lit(1)).alias("n"), F.avg("resid").alias("mean_resid"),
              F.skewness("resid").alias("skew"), F.kurtosis("resid").alias("excess_kurtosis"),
              F.sum(F.col("__de") * F.col("__de")).alias("__dd"),
              F.sum(F.col("resid") * F.col("resid")).alias("__ee"))
    jb = F.col("n") / 6.0 * (F.col("skew") ** 2 + F.col("excess_kurtosis") ** 2 / 4.0)
    return g.select("n", "mean_resid", "skew", "excess_kurtosis", jb.alias("jarque_bera"),
                    F.exp(-jb / 2.0).alias("jb_p_value"),
                    (F.col("__dd") / F.col("__ee")).alias("durbin_watson"))
