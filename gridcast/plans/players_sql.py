"""DuckDB statements of what the player jobs return, over the raw tables."""

from gridcast.plans.reports_sql import DEFENSE_RANK_SQL
from gridcast.plans.weekly_sql import CURRENT_ROWS_CTE, _num


def _team(c: str) -> str:
    return f"upper(trim(regexp_replace({c}, '[\\x01-\\x1F]', '', 'g')))"


_NAME = ("trim(regexp_replace(nfc_normalize(regexp_replace(name, '[\\x01-\\x1F]', '', 'g')), '\\s+', ' ', 'g'))")

UNKNOWN_PLAYERS_SQL = f"""
WITH staged AS (
  {" UNION ALL ".join(f"SELECT '{t}' AS table_name, season, source_url, loaded_at, {n} AS name, team, player_id FROM {t}"
                      for t, n in (("passing_weekly", "name"), ("rushing_weekly", "name"), ("receiving_weekly", "name"),
                                   ("season_recaps", "player")))}
), keyed AS (SELECT *, {_NAME} AS n, {_team('team')} AS t FROM staged),
found AS (SELECT season, n, t, count(DISTINCT player_id) AS c, min(player_id) AS p FROM keyed
          WHERE player_id IS NOT NULL AND t <> '' GROUP BY ALL)
SELECT u.table_name, u.season, u.source_url, u.loaded_at, u.name, coalesce(f.c, 0) AS candidates,
       CASE WHEN f.c = 1 THEN f.p END AS player_id
FROM keyed u LEFT JOIN found f ON u.season = f.season AND u.n = f.n AND u.t = f.t
WHERE u.player_id IS NULL
"""

MATCHUP_CONTEXT_SQL = f"""{CURRENT_ROWS_CTE}, r AS (
  SELECT category, player_id, season, week, {_team('team')} AS t, {_team('opp')} AS o,
         CASE WHEN category = 'receiving' THEN {_num('rec')} ELSE {_num('att')} END AS work FROM cur
), w AS (
  SELECT r.*, coalesce((SELECT sum(e.work) FROM r e WHERE e.category = r.category AND e.player_id = r.player_id
                        AND e.season = r.season AND e.week < r.week), 0) AS before,
         (SELECT max(e.week) FROM r e WHERE e.player_id = r.player_id AND e.season = r.season AND e.week < r.week) AS last
  FROM r
), ranks AS ({DEFENSE_RANK_SQL})
SELECT w.category, w.player_id, w.season, w.week, d.defense_rank AS opp_defense_rank,
       CASE WHEN w.t <> '' THEN CAST(1 + (SELECT count(*) FROM w o WHERE o.category = w.category AND o.season = w.season
         AND o.week = w.week AND o.t = w.t AND o.before > w.before) AS INTEGER) END AS depth_rank,
       w.week - w.last AS weeks_since_played
FROM w LEFT JOIN ranks d ON d.season = w.season AND d.week = w.week AND d.team = w.o
"""
