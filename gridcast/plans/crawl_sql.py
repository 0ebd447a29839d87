"""DuckDB statement of a crawl replayed from archived responses."""

REPLAYED_CRAWL_SQL = """
WITH RECURSIVE answers AS (
  SELECT *, status IS NULL OR status IN (429, 500, 502, 503, 504) AS busy FROM page_responses WHERE attempt <= 4
), settled AS (
  SELECT * FROM answers
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY busy, CASE WHEN busy THEN -attempt ELSE attempt END,
                             CASE WHEN busy THEN -response_id ELSE response_id END) = 1
), walk AS (
  SELECT DISTINCT trim(url) AS url, trim(url) AS final_url, 0 AS redirects, 0 AS gets FROM page_requests
  UNION ALL
  SELECT w.url, s.location, w.redirects + 1, w.gets + s.attempt
  FROM walk w JOIN settled s ON s.url = w.final_url WHERE s.location IS NOT NULL AND w.redirects < 5
), ends AS (
  SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY url ORDER BY redirects DESC) = 1
)
SELECT r.request_id, trim(r.url) AS url, e.final_url, CASE WHEN r.url IS NOT NULL THEN e.redirects END AS redirects,
       CASE WHEN r.url IS NULL THEN 0 ELSE e.gets + CASE WHEN s.busy OR s.url IS NULL THEN 4 ELSE s.attempt END END AS gets,
       s.status,
       CASE WHEN s.url IS NULL THEN 'silent' WHEN s.busy THEN 'busy' WHEN s.location IS NOT NULL THEN 'moved'
            WHEN s.status = 200 THEN 'fetched' ELSE 'refused' END AS outcome,
       CASE WHEN s.status = 200 THEN s.body END AS html
FROM page_requests r LEFT JOIN ends e ON e.url = trim(r.url) LEFT JOIN settled s ON s.url = e.final_url
"""
