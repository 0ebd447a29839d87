"""DuckDB statement of the upserted weekly table's final contents."""

from gridcast.plans.weekly_sql import _URL_WEEK

CURRENT_WEEKLY_ROWS_SQL = f"""
WITH raw AS (
  SELECT 'passing' AS category, player_id, season, name, team, opp, yds, td, source_url, loaded_at
  FROM passing_weekly
  UNION ALL SELECT 'rushing', player_id, season, name, team, opp, yds, td, source_url, loaded_at
  FROM rushing_weekly
  UNION ALL SELECT 'receiving', player_id, season, name, team, opp, yds, td, source_url, loaded_at
  FROM receiving_weekly
), keyed AS (SELECT *, {_URL_WEEK} AS week FROM raw WHERE player_id IS NOT NULL)
SELECT category, player_id, season, week, name, team, opp, yds, td, source_url, loaded_at
FROM keyed QUALIFY row_number() OVER (
  PARTITION BY category, player_id, season, week
  ORDER BY loaded_at DESC NULLS LAST, source_url DESC NULLS LAST, yds DESC NULLS LAST,
           name DESC NULLS LAST, team DESC NULLS LAST, opp DESC NULLS LAST,
           td DESC NULLS LAST) = 1
"""
