import pytest

from gridcast.plans import players, players_sql, reports, reports_sql
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [
    (players.resolve_unknown_players, players_sql.UNKNOWN_PLAYERS_SQL),
    (players.matchup_context, players_sql.MATCHUP_CONTEXT_SQL),
    (reports.opponent_defense_rank, reports_sql.DEFENSE_RANK_SQL),
], ids=["resolve_unknown_players", "matchup_context", "opponent_defense_rank"])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert assert_same(job(spark, d), duck(d), sql) > 0
