"""DuckDB statements of what the report jobs return, over the raw tables
registered as views."""

from gridcast.plans.weekly_sql import (PASSING_PANEL_SQL, RECEIVING_PANEL_SQL, RUSHING_PANEL_SQL,
                                      SCORED_WEEKLY_SQL)

_PANEL_COLUMNS = ["rate", "passing_fantasy_pts", "lag1_fantasy_pts", "lag2_fantasy_pts",
                  "avg_pts_3weeks", "lag1_qbr", "lag2_qbr", "avg_qbr_3weeks", "lag1_yds",
                  "lag2_yds", "avg_yds_3weeks", "pts_ratio", "qbr_ratio", "yds_ratio"]
_PANEL_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value FROM panel" for c in _PANEL_COLUMNS)

POINTS_QUANTILES_SQL = f"""
WITH scored AS ({SCORED_WEEKLY_SQL})
SELECT category, season, count(points) AS n, quantile_cont(points, 0.2) AS p20,
       quantile_cont(points, 0.5) AS median
FROM scored WHERE points IS NOT NULL GROUP BY category, season
"""

PANEL_DESCRIPTION_SQL = f"""
WITH panel AS ({PASSING_PANEL_SQL}), lf AS ({_PANEL_LONG})
SELECT "column", count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM lf WHERE value IS NOT NULL GROUP BY "column"
"""

CLASS_SHARE_SQL = f"""
WITH panel AS ({PASSING_PANEL_SQL}),
l AS (SELECT CASE WHEN passing_fantasy_pts >= 5 THEN 1 ELSE 0 END AS label FROM panel
      WHERE passing_fantasy_pts IS NOT NULL),
c AS (SELECT label, count(*) AS rows FROM l GROUP BY label)
SELECT label, rows, rows / sum(rows) OVER () AS share FROM c
"""

FEATURE_HISTOGRAMS_SQL = f"""
WITH panel AS ({PASSING_PANEL_SQL}), lf AS ({_PANEL_LONG}),
v AS (SELECT * FROM lf WHERE value IS NOT NULL),
s AS (SELECT "column", min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 20.0 AS width
      FROM v GROUP BY "column"),
b AS (SELECT v."column", CASE WHEN s.hi = s.lo THEN 1
             ELSE CAST(least(floor((v.value - s.lo) / s.width) + 1, 20) AS INTEGER) END AS bin
      FROM v JOIN s ON v."column" = s."column"),
c AS (SELECT "column", bin, count(*) AS cnt FROM b GROUP BY "column", bin),
g AS (SELECT s.*, CAST(r.bin AS INTEGER) AS bin FROM s, range(1, 21) r(bin))
SELECT g."column", g.bin, g.lo + (g.bin - 1) * g.width AS lower, g.lo + g.bin * g.width AS upper,
       coalesce(c.cnt, 0) AS count
FROM g LEFT JOIN c ON g."column" = c."column" AND g.bin = c.bin
"""

POINTS_QUINTILES_SQL = f"""
WITH scored AS ({SCORED_WEEKLY_SQL}),
e AS (SELECT category, season, quantile_cont(points, [0.2, 0.4, 0.6, 0.8]) AS edges
      FROM scored WHERE points IS NOT NULL GROUP BY category, season)
SELECT s.category, s.player_id, s.season, s.week, s.points,
       CASE WHEN s.points IS NOT NULL THEN
         CAST(1 + len(list_filter(coalesce(e.edges, []), lambda x: x < s.points)) AS INTEGER) END AS bin
FROM scored s LEFT JOIN e ON s.category = e.category AND s.season = e.season
"""

TOTAL_WEEKLY_POINTS_SQL = f"""
WITH scored AS ({SCORED_WEEKLY_SQL})
SELECT player_id, season, week, list_sort(list_distinct(list(category))) AS categories,
       CAST(sum(CAST(points AS DECIMAL(38,10))) AS DOUBLE) AS total_points
FROM scored GROUP BY player_id, season, week
"""

DEFENSE_RANK_SQL = f"""
WITH scored AS ({SCORED_WEEKLY_SQL}),
s AS (SELECT season, week, points, upper(trim(regexp_replace(opp, '[\\x01-\\x1F]', '', 'g'))) AS team
      FROM scored),
s2 AS (SELECT * FROM s WHERE team IS NOT NULL AND team <> ''),
wk AS (SELECT season, team, week, sum(CAST(points AS DECIMAL(28,10))) AS allowed
       FROM s2 GROUP BY season, team, week),
teams AS (SELECT DISTINCT season, team FROM s2),
grid AS (SELECT t.season, t.team, CAST(r.w AS INTEGER) AS week FROM teams t, range(1, 18) r(w)),
allw AS (SELECT coalesce(g.season, wk.season) AS season, coalesce(g.team, wk.team) AS team,
                coalesce(g.week, wk.week) AS week, wk.allowed
         FROM grid g FULL JOIN wk ON g.season = wk.season AND g.team = wk.team AND g.week = wk.week),
b AS (SELECT season, team, week, coalesce(sum(allowed) OVER (
        PARTITION BY season, team ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        0) AS allowed_before FROM allw)
SELECT season, week, team, CAST(allowed_before AS DOUBLE) AS allowed_before,
       CAST(dense_rank() OVER (PARTITION BY season, week ORDER BY allowed_before DESC) AS INTEGER)
         AS defense_rank
FROM b WHERE week BETWEEN 1 AND 17
"""

WEEKLY_RECOMMENDATIONS_SQL = f"""
WITH p AS ({PASSING_PANEL_SQL}), r AS ({RUSHING_PANEL_SQL}), c AS ({RECEIVING_PANEL_SQL}),
u AS (
  SELECT 'passing' AS category, season, week, player_id, avg_pts_3weeks AS form FROM p
  UNION ALL SELECT 'rushing', season, week, player_id, avg_pts_3weeks FROM r
  UNION ALL SELECT 'receiving', season, week, player_id, avg_pts_3weeks FROM c
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category, season, week
                               ORDER BY form DESC, player_id ASC) AS rank
  FROM u WHERE form IS NOT NULL
)
SELECT category, season, week, CAST(rank AS INTEGER) AS rank, player_id, form
FROM ranked WHERE rank <= 10
"""

POINTS_DENSITY_SQL = f"""
WITH scored AS ({SCORED_WEEKLY_SQL}),
v AS (SELECT category, points AS v FROM scored WHERE points IS NOT NULL),
s AS (SELECT category, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi
      FROM v GROUP BY category HAVING count(*) >= 2 AND stddev_samp(v) > 0),
g AS (SELECT s.*, sd * pow(CAST(n AS DOUBLE), -0.2) AS h, CAST(r.k AS INTEGER) AS k,
             lo + r.k * ((hi - lo) / 199.0) AS x FROM s, range(0, 200) r(k))
SELECT g.category, g.k, g.x,
       sum(exp(-0.5 * ((g.x - v.v) / g.h) * ((g.x - v.v) / g.h)) / sqrt(2 * pi())) / (g.n * g.h)
         AS density
FROM g JOIN v ON g.category = v.category
GROUP BY g.category, g.k, g.x, g.n, g.h
"""
