import math

import numpy as np
from pyspark.sql import functions as F

from gridcast.operators.linear import (enet_objective, enet_solve, fit_logit, moments,
                                       ols_solve)
from gridcast.plans import models


def _frame(spark, x, y, extra=None):
    cols = {f"x{i}": x[:, i] for i in range(x.shape[1])}
    cols["y"] = y
    if extra:
        cols.update(extra)
    names = list(cols)
    rows = [tuple(float(cols[n][r]) for n in names) for r in range(len(y))]
    return spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)), names


def test_ols_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(3)
    n = 3000
    x = np.column_stack([rng.normal(300, 80, n), rng.normal(1, 0.3, n), rng.normal(5, 2, n)])
    beta = np.array([2.0, 0.04, -3.0, 0.5])
    y = beta[0] + x @ beta[1:] + rng.normal(0, 0.5, n)
    df, _ = _frame(spark, x, y)
    terms = ["const", "x0", "x1", "x2"]
    got = ols_solve(moments(df, "y", terms)[()])
    want = np.linalg.lstsq(np.column_stack([np.ones(n), x]), y, rcond=None)[0]
    assert np.allclose(got, want, rtol=1e-7, atol=1e-9)
    assert np.allclose(got, beta, atol=0.1)


def test_ols_duplicated_column_gives_minimum_norm(spark):
    rng = np.random.default_rng(4)
    n = 500
    a = rng.normal(size=n)
    x = np.column_stack([a, a, rng.normal(size=n)])
    y = 1 + 2 * a - x[:, 2] + rng.normal(0, 0.1, n)
    df, _ = _frame(spark, x, y)
    got = ols_solve(moments(df, "y", ["const", "x0", "x1", "x2"])[()])
    want = np.linalg.pinv(np.column_stack([np.ones(n), x])) @ y
    assert np.allclose(got, want, atol=1e-8)
    assert math.isclose(got[1], got[2], rel_tol=1e-9)


def test_grouped_moments_equal_per_group_numpy(spark):
    rng = np.random.default_rng(5)
    n = 400
    x = rng.normal(size=(n, 2))
    y = rng.normal(size=n)
    g = (rng.uniform(size=n) < 0.3).astype(float)
    df, _ = _frame(spark, x, y, {"g": g})
    got = moments(df, "y", ["const", "x0", "x1"], by=["g"])
    for key in (0.0, 1.0):
        sel = g == key
        xc = np.column_stack([np.ones(sel.sum()), x[sel]])
        m = got[(key,)]
        assert np.allclose(m.xtx, xc.T @ xc) and np.allclose(m.xty, xc.T @ y[sel])
        assert m.n == sel.sum()


def test_elastic_net_meets_optimality_conditions(spark):
    rng = np.random.default_rng(6)
    n = 400
    x = np.column_stack([rng.normal(3, 1, n), rng.normal(-2, 4, n)])
    y = 4 + 1.5 * x[:, 0] - 0.8 * x[:, 1] + rng.normal(0, 1, n)
    df, _ = _frame(spark, x, y)
    m = moments(df, "y", ["const", "x0", "x1"])[()]
    for alpha in (0.001, 0.1, 1.0, 10.0):
        b = enet_solve(m, alpha, 0.5)
        grad = m.xtx @ b / m.n - m.xty / m.n + alpha * 0.5 * b
        lam = alpha * 0.5
        nz = b != 0
        assert np.all(np.abs(grad[nz] + lam * np.sign(b[nz])) < 1e-8)
        assert np.all(np.abs(grad[~nz]) <= lam + 1e-10)
        best = enet_objective(m, b, alpha)
        for _ in range(200):
            assert enet_objective(m, b + rng.normal(0, 1e-4, 3), alpha) >= best - 1e-12


def test_logit_matches_newton_and_detects_separation(spark):
    rng = np.random.default_rng(7)
    n = 2000
    x = rng.normal(size=(n, 2))
    p = 1 / (1 + np.exp(-(0.3 + 1.2 * x[:, 0] - 0.7 * x[:, 1])))
    lab = (rng.uniform(size=n) < p).astype(float)
    df, _ = _frame(spark, x, lab)
    fit = fit_logit(df.withColumnRenamed("y", "label"), "label", ["const", "x0", "x1"])
    xc = np.column_stack([np.ones(n), x])
    b = np.zeros(3)
    for _ in range(50):
        q = 1 / (1 + np.exp(-xc @ b))
        b = b + np.linalg.solve((xc * (q * (1 - q))[:, None]).T @ xc, xc.T @ (lab - q))
    assert fit.converged and np.allclose(fit.coef, b, atol=1e-6)
    sep = (x[:, 0] > 0).astype(float)
    df2, _ = _frame(spark, x, sep)
    assert not fit_logit(df2.withColumnRenamed("y", "label"), "label",
                         ["const", "x0", "x1"]).converged


def test_fit_ols_job_matches_numpy_on_design(spark, sf01):
    d = models.passing_design(spark, sf01).toPandas()
    x = d[models.PASSING_TERMS].to_numpy()
    want = np.linalg.lstsq(x, d["y"].to_numpy(), rcond=None)[0]
    got = {r.term: r.coef for r in models.fit_ols(spark, sf01).collect()}
    assert np.allclose([got[t] for t in models.PASSING_TERMS], want, rtol=1e-6, atol=1e-8)


def test_residuals_sum_to_zero(spark, sf01):
    r = models.fitted_and_residuals(spark, sf01).agg(F.sum("resid"), F.sum(F.abs("resid")))
    s, a = r.collect()[0]
    assert abs(s) < 1e-6 * a


def test_random_split_is_repeatable_and_balanced(spark, sf01):
    a = models.random_split(spark, sf01, seed=3)
    b = models.random_split(spark, sf01, seed=3).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    n = a.count()
    t = a.where("split = 'test'").count()
    assert abs(t - 0.25 * n) <= 3 * math.sqrt(0.1875 * n) + 1


def test_temporal_split_ignores_later_weeks(spark, sf01):
    s = models.temporal_split(spark, sf01, k=7)
    assert s.where("week > 7").count() == 0
    assert {r.split for r in s.where("week = 7").collect()} == {"score"}


def test_penalty_sweep_shape(spark, sf001):
    out = models.penalty_sweep(spark, sf001).collect()
    assert sorted(r.alpha for r in out) == sorted(models.SWEEP_ALPHAS)
    assert all(r.repeats == 10 and r.mean_rmse >= r.mean_mae >= 0 for r in out)


def test_saved_coefficients_read_back_exactly(spark, sf001, tmp_dir):
    coefs = models.coefficient_rows(spark, models.final_coefficients(spark, sf001))
    models.save_coefficients_json(coefs, tmp_dir + "/m")
    back = models.load_coefficients_json(spark, tmp_dir + "/m")
    assert sorted(coefs.collect()) == sorted(back.select("model", "term", "coef").collect())
    assert coefs.count() == 39


def test_penalty_sweep_equals_brute_force(spark, sf001):
    import pandas as pd
    d = models._persist(models.passing_design(spark, sf001))
    got = {r.alpha: r for r in models.sweep(d, "y", models.PASSING_TERMS).collect()}
    rows = []
    for r in range(1, 11):
        m = moments(d.where(~models.is_test(r)), "y", models.PASSING_TERMS)[()]
        test = d.where(models.is_test(r)).toPandas()
        x, y = test[models.PASSING_TERMS].to_numpy(), test["y"].to_numpy()
        for a in models.SWEEP_ALPHAS:
            e = y - x @ enet_solve(m, a)
            rows.append((a, np.sqrt(np.mean(e * e)), np.mean(np.abs(e))))
    want = pd.DataFrame(rows, columns=["alpha", "rmse", "mae"]).groupby("alpha").mean()
    for a, row in want.iterrows():
        assert math.isclose(got[a].mean_rmse, row.rmse, rel_tol=1e-9)
        assert math.isclose(got[a].mean_mae, row.mae, rel_tol=1e-9)


def test_sweep_splits_are_random_split(spark, sf001):
    split = {(r.player_id, r.season, r.week): r.split
             for r in models.random_split(spark, sf001, seed=4).collect()}
    d = models.passing_panel(spark, sf001).select(*models.KEYS)
    flagged = {(r.player_id, r.season, r.week): r.t
               for r in d.select(*models.KEYS, models.is_test(F.lit(4).cast("int")).alias("t"))
               .collect()}
    assert all((split[k] == "test") == flagged[k] for k in split)


def test_residual_diagnostics_match_numpy(spark, sf01):
    r = models.fitted_and_residuals(spark, sf01).toPandas().sort_values(
        ["player_id", "season", "week"])
    e = r["resid"].to_numpy()
    m = e - e.mean()
    skew = (m ** 3).mean() / (m ** 2).mean() ** 1.5
    kurt = (m ** 4).mean() / (m ** 2).mean() ** 2 - 3
    de = r.groupby(["player_id", "season"])["resid"].diff().dropna().to_numpy()
    got = models.residual_diagnostics(spark, sf01).first()
    assert got.n == len(e)
    assert math.isclose(got.skew, skew, rel_tol=1e-6)
    assert math.isclose(got.excess_kurtosis, kurt, rel_tol=1e-6)
    assert math.isclose(got.durbin_watson, (de ** 2).sum() / (e ** 2).sum(), rel_tol=1e-9)
    jb = len(e) / 6 * (skew ** 2 + kurt ** 2 / 4)
    assert math.isclose(got.jarque_bera, jb, rel_tol=1e-6)
