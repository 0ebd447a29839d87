"""Jobs whose output is not fixed by a formula: checked by their laws."""

import threading
import time

from gridcast.plans import refresh
from gridcast.sources import fetch


def test_fetch_pages_records_every_request_and_bounds_concurrency(spark):
    # made-up requests served by a fake fetcher; no network is used
    reqs = spark.createDataFrame([(i, f"https://x.example/weekly?week={i % 17 + 1}")
                                  for i in range(40)] + [(99, None)],
                                 "request_id long, url string")

    def fake(url):
        # State lives on the executor: created on first call, shared by the
        # task's threads; each body reports the concurrency seen so far.
        st = fake.__dict__.setdefault("st", {"lock": threading.Lock(), "now": 0, "peak": 0})
        with st["lock"]:
            st["now"] += 1
            st["peak"] = max(st["peak"], st["now"])
        time.sleep(0.01)
        with st["lock"]:
            st["now"] -= 1
            peak = st["peak"]
        if url.endswith("=3"):
            return 503, "<p>busy</p>", "HTTP 503: Service Unavailable"
        return 200, f"<html>{url}</html><!--peak={peak}-->", None

    out = fetch.fetch_pages(reqs, fake, tasks=1, threads_per_task=3).collect()
    assert len(out) == 41
    by_id = {r.page_id: r for r in out}
    assert by_id[99].status is None and by_id[99].error == "no url"
    assert by_id[2].status == 503 and by_id[2].error.startswith("HTTP 503")
    assert by_id[0].status == 200 and by_id[0].html.startswith("<html>https://x.example")
    peaks = [int(r.html.split("peak=")[1].rstrip("-->")) for r in out if r.status == 200]
    assert max(peaks) <= 3


def test_weekly_refresh_scores_pages_and_forecasts_one_week(spark, sf001, tmp_dir):
    rows = refresh.weekly_refresh(spark, sf001, out=tmp_dir).collect()
    assert rows and all(r.pred_points is not None for r in rows)
    assert len({(r.category, r.player_id) for r in rows}) == len(rows)
    assert len({(r.season, r.week) for r in rows}) == 1
    # Rows of the newest season come from fetched pages, whose cells have line breaks around them.
    fresh = spark.read.parquet(f"{tmp_dir}/scores/rushing").where(f"season = {rows[0].season}").collect()
    assert fresh and max(r.week for r in fresh) == rows[0].week - 1
    for r in fresh:
        if None not in (r.yds, r.td, r.fum):
            bonus = 3 if r.yds >= 300 or r.yds >= 100 else 0
            assert abs(r.points - (0.1 * r.yds + 6 * r.td - r.fum + bonus)) < 1e-6
    assert any(r.points for r in fresh)
