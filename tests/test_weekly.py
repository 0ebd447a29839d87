import pytest

from gridcast.plans import weekly, weekly_sql
from tests.oracle import assert_same, duck

CASES = [
    (weekly.score_weekly, weekly_sql.SCORED_WEEKLY_SQL),
    (weekly.typed_priors, weekly_sql.TYPED_PRIORS_SQL),
    (weekly.prior_points_per_game, weekly_sql.PRIOR_POINTS_PER_GAME_SQL),
    (weekly.passing_features, weekly_sql.PASSING_PANEL_SQL),
    (weekly.passing_features_as_written, weekly_sql.PASSING_PANEL_AS_WRITTEN_SQL),
    (weekly.rushing_features, weekly_sql.RUSHING_PANEL_SQL),
    (weekly.receiving_features, weekly_sql.RECEIVING_PANEL_SQL),
    (weekly.lag_features, weekly_sql.LAGGED_POINTS_SQL),
    (weekly.trailing_mean, weekly_sql.TRAILING_MEAN_SQL),
    (weekly.rolling_points_mean, weekly_sql.ROLLING_POINTS_MEAN_SQL),
    (weekly.season_totals, weekly_sql.SEASON_TOTALS_SQL),
    (weekly.drop_low_scorers, weekly_sql.LOW_SCORER_FLAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    n = assert_same(job(spark, d), duck(d), sql)
    assert n > 0
