"""DuckDB statements of what the weekly jobs return, over the raw tables
registered as views under their own names. Tests run them next to the Spark
jobs and compare results."""

# A stat cell as a number after trimming spaces, else NULL.
def _num(c: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"
            f"([eE][+-]?[0-9]+)?$') THEN CAST(trim({c}) AS DOUBLE) END")


def _clean(c: str) -> str:
    return f"regexp_replace({c}, '[\\x01-\\x1F]', '', 'g')"


# Rows tied on the stated order are told apart by their other columns in
# table order, greatest first.
_REST_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "name", "team", "opp", "yds", "td", "ints", "fum", "rate", "att", "rec"))

_RECAP_REST_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "yds_per_game", "td", "ints", "fum", "rate"))

_URL_WEEK = ("CASE WHEN regexp_matches(regexp_extract(source_url, '[?&]week=([^&#]*)', 1), "
             "'^[+-]?[0-9]+$') THEN TRY_CAST(regexp_extract(source_url, '[?&]week=([^&#]*)', 1)"
             " AS INTEGER) END")

# The current rows as CTE ``cur``, with all stat cells as text.
CURRENT_ROWS_CTE = f"""
WITH raw AS (
  SELECT 'passing' AS category, player_id, season, source_url, loaded_at, name, team, opp, score,
         comp, att, NULL AS rec, yds, NULL AS avg, td, ints, sck, fum, rate FROM passing_weekly
  UNION ALL
  SELECT 'rushing', player_id, season, source_url, loaded_at, name, team, opp, score,
         NULL, att, NULL, yds, avg, td, NULL, NULL, fum, NULL FROM rushing_weekly
  UNION ALL
  SELECT 'receiving', player_id, season, source_url, loaded_at, name, team, opp, score,
         NULL, NULL, rec, yds, avg, td, NULL, NULL, fum, NULL FROM receiving_weekly
), keyed AS (
  SELECT *, {_URL_WEEK} AS week FROM raw WHERE player_id IS NOT NULL
), cur AS (
  SELECT * FROM keyed QUALIFY row_number() OVER (
    PARTITION BY category, player_id, season, week
    ORDER BY loaded_at DESC NULLS LAST, source_url DESC NULLS LAST, yds DESC NULLS LAST,
    {_REST_ORDER}) = 1
)"""

SCORED_WEEKLY_SQL = f"""{CURRENT_ROWS_CTE}, typed AS (
  SELECT category, player_id, season, week, {_clean('name')} AS name, {_clean('team')} AS team,
         {_clean('opp')} AS opp, {_num('yds')} AS yds, {_num('td')} AS td,
         {_num('ints')} AS ints, {_num('fum')} AS fum, {_num('rate')} AS rate
  FROM cur
), flagged AS (
  SELECT *, CASE WHEN yds IS NULL THEN NULL
                 WHEN yds >= (CASE WHEN category = 'passing' THEN 300.0 ELSE 100.0 END) THEN 1
                 ELSE 0 END AS bonus_flag
  FROM typed
)
SELECT category, player_id, season, week, name, team, opp, yds, td, ints, fum, rate, bonus_flag,
  CASE WHEN category = 'passing' THEN 0.04 * yds + 4.0 * td - ints - fum + 3.0 * bonus_flag
       ELSE 0.1 * yds + 6.0 * td - fum + 3.0 * bonus_flag END AS points
FROM flagged
"""

TYPED_PRIORS_SQL = f"""
WITH r AS (
  SELECT *, upper(trim(category)) AS cat FROM season_recaps WHERE player_id IS NOT NULL
), cur AS (
  SELECT * FROM r QUALIFY row_number() OVER (
    PARTITION BY cat, season, player_id
    ORDER BY loaded_at DESC NULLS LAST, page ASC NULLS FIRST, source_url DESC NULLS LAST,
    {_RECAP_REST_ORDER}) = 1
), typed AS (
  SELECT cat AS category, player_id, season, season + 1 AS for_season,
         {_num('yds_per_game')} AS yds_game, {_num('td')} AS tds,
         CASE WHEN cat = 'PASSING' THEN {_num('ints')} END AS ints,
         CASE WHEN cat <> 'PASSING' THEN {_num('fum')} END AS fums,
         CASE WHEN cat = 'PASSING' THEN {_num('rate')} END AS rate
  FROM cur
)
SELECT *, tds / 16.0 AS td_per_game, ints / 16.0 AS int_per_game, fums / 16.0 AS fum_per_game,
  CASE WHEN category = 'PASSING' THEN 0.04 * yds_game + (4.0 * tds - ints) / 16.0
       ELSE 0.1 * yds_game + (6.0 * tds - fums) / 16.0 END AS ppg
FROM typed
"""

PRIOR_POINTS_PER_GAME_SQL = f"""
WITH r AS (
  SELECT upper(trim(category)) AS category, season,
         0.1 * {_num('yds_per_game')} + (6.0 * {_num('td')} - {_num('fum')}) / 16.0 AS ppg
  FROM season_recaps WHERE upper(trim(category)) IN ('RUSHING', 'RECEIVING')
)
SELECT category, season, count(*) AS rows, count(ppg) AS ppg_rows, sum(ppg) AS ppg_sum
FROM r GROUP BY category, season
"""


def _panel_sql(category: str, join: str, target: str, measures, keep_rate: bool,
               desc: bool = False, zero_missing: bool = False) -> str:
    order = "week DESC" if desc else "week"
    w = f"PARTITION BY player_id, season ORDER BY {order}"
    lags, feats, ratios = [], [], []
    for col, stem, avg, rat, fb in measures:
        lags.append(f"lag({col}, 1) OVER ({w}) AS l1_{stem}, lag({col}, 2) OVER ({w}) AS l2_{stem}, "
                    f"avg({col}) OVER ({w} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS a_{stem}")
        l1, l2 = f"l1_{stem}", f"l2_{stem}"
        if zero_missing:
            l1, l2 = f"nullif({l1}, 0.0)", f"nullif({l2}, 0.0)"
        feats.append(f"coalesce({l1}, p_{fb}) AS lag1_{stem}, coalesce({l2}, p_{fb}) AS lag2_{stem}, "
                     f"coalesce(a_{stem}, p_{fb}) AS {avg}")
        ratios.append(f"CASE WHEN lag1_{stem} IS NULL OR {avg} IS NULL OR {avg} = 0 THEN 0.0 "
                      f"ELSE lag1_{stem} / {avg} END AS {rat}")
    names = []
    for _, stem, avg, _, _ in measures:
        names += [f"lag1_{stem}", f"lag2_{stem}", avg]
    rate = "rate, " if keep_rate else ""
    return f"""
WITH scored AS ({SCORED_WEEKLY_SQL}), priors AS ({TYPED_PRIORS_SQL}),
base AS (
  SELECT s.*, p.ppg AS p_ppg, p.rate AS p_rate, p.yds_game AS p_yds_game,
         p.td_per_game AS p_td_per_game
  FROM (SELECT * FROM scored WHERE category = '{category}') s
  {join} JOIN (SELECT * FROM priors WHERE category = '{category.upper()}') p
    ON s.player_id = p.player_id AND s.season = p.for_season
), w AS (SELECT *, {', '.join(lags)} FROM base),
f AS (SELECT *, {', '.join(feats)} FROM w)
SELECT player_id, season, week, name, team, opp, {rate}points AS {target}, {', '.join(names)},
  {', '.join(ratios)}
FROM f
"""


_PASSING_M = [("points", "fantasy_pts", "avg_pts_3weeks", "pts_ratio", "ppg"),
              ("rate", "qbr", "avg_qbr_3weeks", "qbr_ratio", "rate"),
              ("yds", "yds", "avg_yds_3weeks", "yds_ratio", "yds_game")]
_RUSH_REC_M = [("points", "fantasy_pts", "avg_pts_3weeks", "pts_ratio", "ppg"),
               ("yds", "yds", "avg_yds_3weeks", "yds_ratio", "yds_game"),
               ("td", "tds", "avg_tds_3weeks", "td_ratio", "td_per_game")]

PASSING_PANEL_SQL = _panel_sql("passing", "LEFT", "passing_fantasy_pts", _PASSING_M, True)
PASSING_PANEL_AS_WRITTEN_SQL = _panel_sql("passing", "LEFT", "passing_fantasy_pts", _PASSING_M,
                                          False, desc=True, zero_missing=True)
RUSHING_PANEL_SQL = _panel_sql("rushing", "INNER", "rush_fantasy_pts", _RUSH_REC_M, False)
RECEIVING_PANEL_SQL = _panel_sql("receiving", "INNER", "rec_fantasy_pts", _RUSH_REC_M, False)

_HW = "PARTITION BY category, player_id, season ORDER BY week"

LAGGED_POINTS_SQL = f"""
WITH scored AS ({SCORED_WEEKLY_SQL})
SELECT category, player_id, season, week, points,
       lag(points, 1) OVER ({_HW}) AS lag1, lag(points, 2) OVER ({_HW}) AS lag2
FROM scored
"""

TRAILING_MEAN_SQL = f"""
WITH scored AS ({SCORED_WEEKLY_SQL})
SELECT category, player_id, season, week,
       avg(points) OVER ({_HW} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS avg3,
       CAST(count(points) OVER ({_HW} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS INTEGER) AS n_prev
FROM scored
"""

ROLLING_POINTS_MEAN_SQL = f"""
WITH scored AS ({SCORED_WEEKLY_SQL})
SELECT category, player_id, season, week,
       avg(points) OVER ({_HW} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS smooth
FROM scored
"""

SEASON_TOTALS_SQL = f"""
WITH scored AS ({SCORED_WEEKLY_SQL})
SELECT category, season, player_id, count(*) AS games,
       CAST(sum(CAST(points AS DECIMAL(38,10))) AS DOUBLE) AS szn_pts_total
FROM scored GROUP BY category, season, player_id
"""

LOW_SCORER_FLAGS_SQL = f"""
WITH scored AS ({SCORED_WEEKLY_SQL}),
t AS (SELECT category, season, player_id,
             CAST(sum(CAST(points AS DECIMAL(38,10))) AS DOUBLE) AS season_total
      FROM scored GROUP BY category, season, player_id),
c AS (SELECT category, season, quantile_cont(season_total, 0.5) AS cutoff
      FROM t WHERE season_total IS NOT NULL GROUP BY category, season)
SELECT t.category, t.season, t.player_id, t.season_total, c.cutoff,
       coalesce(NOT (t.season_total < c.cutoff), true) AS kept
FROM t LEFT JOIN c ON t.category = c.category AND t.season = c.season
"""
