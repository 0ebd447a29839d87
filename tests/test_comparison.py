import numpy as np
import pytest

from gridcast.plans import comparison
from gridcast.plans.models import PASSING_FEATURES, PASSING_TERMS


def made_up_design(spark, last_season):
    """Rows of players with effects of their own, the same for any number of seasons."""
    rows = []
    for season in range(2000, last_season + 1):
        r = np.random.default_rng(season)
        for player in range(12):
            for week in range(1, 9):
                x = r.normal(size=len(PASSING_FEATURES))
                y = 5 + 2 * x[0] - x[3] + (player - 5.5) / 2 + r.normal()
                rows.append((player, season, week, float(y), 1.0, *map(float, x)))
    names = ", ".join(f"{c} double" for c in ["y", "const", *PASSING_FEATURES])
    return spark.createDataFrame(rows, f"player_id long, season int, week int, {names}")


def results(spark, monkeypatch, last_season):
    monkeypatch.setattr(comparison, "passing_design", lambda *_: made_up_design(spark, last_season))
    return {(r.season, r.model): r for r in comparison.compare_passing_models(spark, "").collect()}


def test_models_are_tested_on_seasons_they_have_not_seen(spark, monkeypatch):
    got = results(spark, monkeypatch, 2003)
    assert sorted(got) == [(s, m) for s in (2001, 2002, 2003) for m in ("mixed", "ols", "two_part")]
    data = made_up_design(spark, 2003).toPandas()
    old, new = data[data.season < 2003], data[data.season == 2003]
    beta = np.linalg.lstsq(old[PASSING_TERMS].values, old.y.values, rcond=None)[0]
    error = new.y.values - new[PASSING_TERMS].values @ beta
    r = got[2003, "ols"]
    assert (r.n_train, r.n_test) == (288, 96)
    assert (r.rmse, r.mae) == pytest.approx((np.sqrt(np.mean(error ** 2)), np.mean(np.abs(error))))
    # Player effects, shrunk as their spread and the noise within players say.
    resid = old.assign(e=old.y.values - old[PASSING_TERMS].values @ beta).groupby("player_id").e
    n, mean, s2 = resid.count(), resid.mean(), (resid.var() * (resid.count() - 1)).sum() / (resid.count() - 1).sum()
    tau2 = mean.var() - s2 * (1 / n).mean()
    effect = (mean * n / (n + s2 / tau2)).loc[new.player_id].values
    assert got[2003, "mixed"].rmse == pytest.approx(np.sqrt(np.mean((error - effect) ** 2)))
    assert got[2003, "mixed"].rmse < got[2003, "ols"].rmse


def test_later_seasons_change_nothing(spark, monkeypatch):
    few, more = results(spark, monkeypatch, 2002), results(spark, monkeypatch, 2003)
    for key, r in few.items():
        assert tuple(more[key])[:4] == tuple(r)[:4] and tuple(more[key])[4:] == pytest.approx(tuple(r)[4:])
    assert results(spark, monkeypatch, 2000) == {}
