"""DuckDB statements of what the page jobs return (those that need no HTML
or URL parser), over the raw tables registered as views."""

ROUTED_PAGES_SQL = """
SELECT page_id,
  CASE WHEN contains(url, 'Passing') OR contains(url, 'PASSING') THEN 'passing'
       WHEN contains(url, 'Receiving') OR contains(url, 'RECEIVING') THEN 'receiving'
       ELSE 'rushing' END AS category
FROM stat_pages
"""

LATEST_PAGES_SQL = """
WITH p AS (
  SELECT *, (status = 200 AND html IS NOT NULL) AS good FROM stat_pages
), latest AS (
  SELECT url, page_id AS latest_page_id, status AS latest_status FROM p
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
), last_ok AS (
  SELECT url, page_id AS last_ok_page_id FROM p WHERE good
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
), agg AS (
  SELECT url, count(*) AS fetches, coalesce(bool_or(good), false) AS ok FROM p GROUP BY url
)
SELECT a.url, a.fetches, l.latest_page_id, l.latest_status, a.ok, o.last_ok_page_id
FROM agg a JOIN latest l ON a.url = l.url LEFT JOIN last_ok o ON a.url = o.url
"""
