"""DuckDB statements of what the staged-table jobs return, over the raw
tables registered as views."""

from gridcast.plans.weekly_sql import _URL_WEEK, _clean, _num

_ALL_WEEKLY = """
  SELECT 'passing' AS category, season, week, name, team, opp, score, comp, att, NULL AS rec,
         yds, NULL AS avg, td, ints, sck, fum, rate, player_id, source_url, loaded_at
  FROM passing_weekly
  UNION ALL
  SELECT 'rushing', season, week, name, team, opp, score, NULL, att, NULL, yds, avg, td, NULL,
         NULL, fum, NULL, player_id, source_url, loaded_at FROM rushing_weekly
  UNION ALL
  SELECT 'receiving', season, week, name, team, opp, score, NULL, NULL, rec, yds, avg, td, NULL,
         NULL, fum, NULL, player_id, source_url, loaded_at FROM receiving_weekly
"""


def _whole(c: str) -> str:
    n = _num(c)
    return f"CASE WHEN {n} = floor({n}) AND abs({n}) < 2147483648 THEN CAST({n} AS INTEGER) END"


TYPED_WEEKLY_FACTS_SQL = f"""
WITH w AS ({_ALL_WEEKLY})
SELECT category, player_id, season, {_URL_WEEK} AS week, {_clean('name')} AS name,
       {_clean('team')} AS team, {_clean('opp')} AS opp, {_clean('score')} AS score,
       {_whole('comp')} AS comp, {_whole('att')} AS att, {_whole('rec')} AS rec,
       {_num('yds')} AS yds, {_num('avg')} AS avg, {_whole('td')} AS td,
       {_whole('ints')} AS ints, {_whole('sck')} AS sck, {_whole('fum')} AS fum,
       {_num('rate')} AS rate, loaded_at
FROM w
"""

WEEK_FROM_URL_SQL = f"""
WITH w AS ({_ALL_WEEKLY}),
k AS (SELECT category, season, {_URL_WEEK} AS url_week,
             CASE WHEN regexp_matches(trim(week), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(week) AS INTEGER)
             END AS stored_week FROM w)
SELECT category, season, url_week, stored_week, url_week <> stored_week AS mismatch,
       count(*) AS rows
FROM k GROUP BY category, season, url_week, stored_week
"""

STRIP_CONTROL_CHARS_SQL = f"""
WITH w AS ({_ALL_WEEKLY})
SELECT category, count(*) AS rows,
       count(*) FILTER (WHERE coalesce({_clean('name')} <> name, false)
                           OR coalesce({_clean('team')} <> team, false)
                           OR coalesce({_clean('opp')} <> opp, false)
                           OR coalesce({_clean('score')} <> score, false)) AS changed_rows,
       count(DISTINCT {_clean('name')}) AS distinct_names
FROM w GROUP BY category
"""


def _distinct_rows(cat: str) -> str:
    return f"""
SELECT '{cat}' AS category,
  (SELECT count(*) FROM {cat}_weekly) AS rows_in,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {cat}_weekly)) AS rows_out,
  (SELECT count(*) FROM (SELECT player_id, season, {_URL_WEEK} AS w, count(*) AS c
                         FROM (SELECT DISTINCT * FROM {cat}_weekly)
                         GROUP BY player_id, season, w HAVING count(*) > 1)) AS keys_still_repeated
"""


DISTINCT_WEEKLY_ROWS_SQL = " UNION ALL ".join(
    _distinct_rows(c) for c in ("passing", "rushing", "receiving"))

TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE {t})) AS columns"
    for t in ("passing_weekly", "rushing_weekly", "receiving_weekly", "season_recaps",
              "stat_pages", "page_requests"))

PARTITION_COUNTS_SQL = f"""
WITH w AS ({_ALL_WEEKLY}), k AS (SELECT season, {_URL_WEEK} AS url_week, category FROM w)
SELECT season, url_week AS week, category, count(*) AS rows FROM k
GROUP BY season, url_week, category
"""

WEEK_REPAIRS_SQL = f"""
WITH w AS ({_ALL_WEEKLY})
SELECT category, season, player_id, source_url, loaded_at, week, {_URL_WEEK} AS week_fixed,
       coalesce(trim(week) <> CAST({_URL_WEEK} AS VARCHAR), true) AS repaired
FROM w
"""

STAGED_LOAD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_stored"
    for t in ("passing_weekly", "rushing_weekly", "receiving_weekly", "season_recaps"))
