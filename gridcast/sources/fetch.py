"""Page manifests and fetching.

Manifests are built by Spark from their dimensions (``sequence`` and
``explode``), fetches run inside tasks with a bounded thread pool per task,
so the total number of open requests is tasks x threads."""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a fetch returns: (HTTP status or None, body or None, error text or None).
FetchResult = tuple
Fetcher = Callable[[str], FetchResult]

USER_AGENT = "Mozilla/5.0 (compatible; gridcast page fetcher)"
# Statuses of servers that may answer later.
BUSY = (429, 500, 502, 503, 504)
BODIES_AT_ONCE = 64  # held by a task before it hands them on


def http_fetcher(timeout: float = 10.0) -> Fetcher:
    """A fetcher over HTTP(S) with a timeout; failures become error text."""

    def fetch(url: str) -> FetchResult:
        req = urllib.request.Request(url, headers={"User-Agent": USER_AGENT})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                body = resp.read().decode(resp.headers.get_content_charset() or "utf-8",
                                          errors="replace")
                return resp.status, body, None
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", errors="replace") if e.fp else None
            return e.code, body, f"HTTP {e.code}: {e.reason}"
        except Exception as e:  # network and protocol failures are data here
            return None, None, f"{type(e).__name__}: {e}"

    return fetch


def with_retries(fetcher: Fetcher, attempts: int = 3, pause: float = 1.0) -> Fetcher:
    """A fetcher that asks busy servers up to ``attempts`` times, each time after
    twice the ``pause`` (in seconds) before."""

    def fetch(url: str) -> FetchResult:
        for k in range(attempts):
            if k:
                time.sleep(pause * 2 ** (k - 1))
            found = fetcher(url)
            if found[0] not in BUSY:
                break
        return found

    return fetch


def fetch_pages(requests: DataFrame, fetcher: Fetcher | None = None, tasks: int = 8,
                threads_per_task: int = 4) -> DataFrame:
    """Fetch the ``url`` of every request row: ``page_id`` (the request id),
    ``url``, ``fetched_at``, ``status``, ``html`` and ``error``. At most
    ``tasks`` x ``threads_per_task`` requests are in flight."""
    fetcher = fetcher or with_retries(http_fetcher())

    def run(batches):
        with ThreadPoolExecutor(max_workers=threads_per_task) as pool:
            for at, pdf in ((k, pdf) for pdf in batches for k in range(0, len(pdf), BODIES_AT_ONCE)):
                part = pdf.iloc[at:at + BODIES_AT_ONCE]
                urls = list(part["url"])
                results = list(pool.map(lambda u: _safe(fetcher, u), urls))
                now = dt.datetime.now(dt.timezone.utc)
                yield pd.DataFrame({
                    "page_id": part["request_id"].astype("int64").to_list(), "url": urls,
                    "fetched_at": [now] * len(urls),
                    "status": pd.array([r[0] for r in results], dtype="Int32"),
                    "html": [r[1] for r in results], "error": [r[2] for r in results]})

    src = requests.select("request_id", "url").repartition(tasks, "request_id")
    return src.mapInPandas(run, "page_id long, url string, fetched_at timestamp, status int, "
                                "html string, error string")


def _safe(fetcher: Fetcher, url) -> FetchResult:
    if url is None:
        return None, None, "no url"
    try:
        return fetcher(url)
    except Exception as e:  # a fetcher bug must not fail the whole task
        return None, None, f"{type(e).__name__}: {e}"


def weekly_manifest(seasons: DataFrame, weeks: int = 17,
                    categories=("Passing", "Rushing", "Receiving"),
                    template: str = "https://stats.example/weekly?week=%d&season=%d"
                                    "&showCategory=%s") -> DataFrame:
    """One request per season (rows of ``seasons.season``), week 1..weeks and
    category: its URL and a name ``<season>_week_<w>_<category>``."""
    cats = F.array(*[F.lit(c) for c in categories])
    m = seasons.select("season").distinct().select(
        "season", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week")).select(
        "season", "week", F.explode(cats).alias("category"))
    return m.select("season", "week", "category",
                    F.format_string(template, F.col("week"), F.col("season"), F.col("category"))
                    .alias("url"),
                    F.format_string("%d_week_%d_%s", F.col("season"), F.col("week"),
                                    F.col("category")).alias("name"))


TOTALS_URL = ("https://stats.example/categorystats?season=%d&seasonType=REG"
              "&statisticCategory=%s&page=%d")


def paged_manifest(seasons: DataFrame, n_pages: int = 3,
                   categories=("PASSING", "RUSHING", "RECEIVING"),
                   template: str = TOTALS_URL) -> DataFrame:
    """One request per season, category and result page 1..n_pages."""
    cats = F.array(*[F.lit(c) for c in categories])
    m = seasons.select("season").distinct().select(
        "season", F.explode(cats).alias("category")).select(
        "season", "category", F.explode(F.sequence(F.lit(1), F.lit(n_pages))).alias("page"))
    return m.select("season", "category", "page",
                    F.format_string(template, F.col("season"), F.col("category"), F.col("page"))
                    .alias("url"))
