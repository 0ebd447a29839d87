"""What the model jobs return, computed again with NumPy from the same design rows."""

import numpy as np
import pytest

from gridcast.plans import intervals, models
from gridcast.sources.tables import CATEGORIES

FEATURES = models.PASSING_TERMS


@pytest.fixture(scope="module")
def passing(spark, sf001):
    return models.passing_design(spark, sf001).toPandas().sort_values(models.KEYS).reset_index(drop=True)


@pytest.fixture(scope="module")
def designs(spark, sf001):
    return {c: (d.toPandas(), y, terms) for c, (d, y, terms) in models.category_designs(spark, sf001).items()}


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    rows = models.train_category_models(spark, sf001, str(tmp_path_factory.mktemp("models") / "saved")).collect()
    return {c: {r.term: r.coef for r in rows if r.model == c} for c in CATEGORIES}


def least_squares(rows):
    return np.linalg.lstsq(rows[FEATURES].values, rows.y.values, rcond=None)[0]


def test_trained_models_minimise_their_objective(designs, trained):
    for c, (rows, y, terms) in designs.items():
        x, t, beta = rows[terms].values, rows[y].values, np.array([trained[c][term] for term in terms])
        alpha = models.FINAL_ALPHA[c]

        def objective(b):
            return np.mean((t - x @ b) ** 2) / 2 + alpha * (np.abs(b).sum() / 2 + b @ b / 4)

        least = objective(beta)
        for k in range(len(beta)):
            for step in (1e-3, -1e-3):
                assert objective(beta + step * np.eye(len(beta))[k]) >= least - 1e-9


def test_metrics_and_residuals_of_the_models(spark, sf001, designs, trained):
    metrics = {r.category: r for r in models.regression_metrics(spark, sf001).collect()}
    for c, (rows, y, terms) in designs.items():
        e = rows[y].values - rows[terms].values @ np.array([trained[c][t] for t in terms])
        assert (metrics[c].n, metrics[c].rmse, metrics[c].mae) == (
            len(e), pytest.approx(np.sqrt(np.mean(e ** 2)), rel=1e-6), pytest.approx(np.abs(e).mean(), rel=1e-6))
    back = models.back_transformed_residuals(spark, sf001).toPandas()
    assert set(back.category) == {"rushing", "receiving"}
    for c in ("rushing", "receiving"):
        rows, _, terms = designs[c]
        rows = rows.assign(pred=rows[terms].values @ np.array([trained[c][t] for t in terms]))
        both = back[back.category == c].merge(rows, on=models.KEYS)
        assert len(both) == len(rows)
        np.testing.assert_allclose(both.resid, both.points_y - np.expm1(both.pred), atol=1e-5)
        np.testing.assert_allclose(both.resid_as_written, both.points_y - np.exp(both.pred - 1), atol=1e-5)


def test_least_squares_summary(spark, sf001, passing):
    got = models.ols_summary(spark, sf001).toPandas().set_index("term").loc[FEATURES]
    x, y, beta = passing[FEATURES].values, passing.y.values, least_squares(passing)
    rss, tss, (n, p) = np.sum((y - x @ beta) ** 2), np.sum((y - y.mean()) ** 2), x.shape
    error = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (n - p))
    np.testing.assert_allclose(got.coef, beta, rtol=1e-6, atol=1e-8)
    np.testing.assert_allclose(got.std_err, error, rtol=1e-6)
    np.testing.assert_allclose(got.t, beta / error, rtol=1e-5, atol=1e-6)
    assert got.r2.iloc[0] == pytest.approx(1 - rss / tss) and got.n.iloc[0] == n
    assert got.f_stat.iloc[0] == pytest.approx((tss - rss) / (p - 1) / (rss / (n - p)))
    assert got.aic.iloc[0] == pytest.approx(2 * p + n * (np.log(2 * np.pi * rss / n) + 1))


def test_residuals_by_week(spark, sf001, passing):
    rows = passing.assign(e=passing.y - passing[FEATURES].values @ least_squares(passing))
    for r in models.residual_profile(spark, sf001).collect():
        week = rows[rows.week == r.week]
        assert (r.n, r.mean_resid, r.std_resid, r.cov_resid_y) == (
            len(week), pytest.approx(week.e.mean(), abs=1e-6), pytest.approx(week.e.std()), pytest.approx(week.e.cov(week.y)))


def test_each_week_is_predicted_from_earlier_ones(spark, sf001, passing):
    got = models.weekly_backtest(spark, sf001).collect()
    assert [r.week for r in sorted(got)][-1] == passing.week.max()
    for r in got:
        old, new = passing[passing.week < r.week], passing[passing.week == r.week]
        e = new.y.values - new[FEATURES].values @ least_squares(old)
        assert (r.n_train, r.n_test, r.rmse, r.mae) == (
            len(old), len(new), pytest.approx(np.sqrt(np.mean(e ** 2)), rel=1e-5), pytest.approx(np.abs(e).mean(), rel=1e-5))


def test_regimes_are_fitted_apart(spark, sf001, passing):
    got = models.fit_regime_ols(spark, sf001).toPandas()
    for regime, rows in (("low", passing[passing.y < 5]), ("high", passing[passing.y >= 5])):
        own = got[got.regime == regime].set_index("term").loc[FEATURES]
        assert set(own.n) == {len(rows)}
        np.testing.assert_allclose(own.coef, least_squares(rows), rtol=1e-5, atol=1e-7)


def test_intervals_hold_nine_in_ten_and_ignore_later_seasons(spark, sf01, monkeypatch):
    def forecasts(last):
        designs = {c: (d.where(f"season <= {last}"), y, terms) for c, (d, y, terms) in models.category_designs(spark, sf01).items()}
        monkeypatch.setattr(intervals, "category_designs", lambda *_: designs)
        return intervals.forecast_intervals(spark, sf01).toPandas().set_index(["category", *models.KEYS]).sort_index()

    more, few = forecasts(2022), forecasts(2021)
    held = more[(more.low <= more.points) & (more.points <= more.high)]
    assert 0.86 < len(held) / len(more) < 0.94 and (more.low <= more.high).all()
    np.testing.assert_allclose(few, more[more.index.get_level_values("season") < 2022], rtol=1e-7, atol=1e-7)
    weeks = intervals.lineup_backtest(spark, sf01).collect()
    assert weeks and all(r.regret >= 0 and len(r.players) == 6 for r in weeks)
