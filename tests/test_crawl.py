"""Crawls replayed from archived responses, and live ones that keep asking busy servers."""

import pytest

from gridcast.plans.crawl import crawl, replay_crawl
from gridcast.plans.crawl_sql import REPLAYED_CRAWL_SQL
from gridcast.sources.fetch import with_retries
from tests.oracle import assert_same, duck

RESPONSES = "response_id long, url string, attempt int, status int, location string, body string, error string"


def test_replay_equals_sql(spark, sf01):
    assert assert_same(replay_crawl(spark, sf01), duck(sf01), REPLAYED_CRAWL_SQL) > 100


def test_outcomes_of_a_replayed_crawl(spark):
    # Made-up answers: busy at first, busy for good, gone, moved twice, and moved in a circle.
    answers = [("a", 1, 503, None, None), ("a", 2, None, None, None), ("a", 3, 200, None, "A"), ("a", 4, 200, None, "later"),
               ("b", 1, 500, None, None), ("b", 2, 502, None, None), ("c", 1, 404, None, "none"), ("d", 1, 301, "e", None),
               ("e", 1, 503, None, None), ("e", 2, 302, "a", None), ("f", 1, 301, "g", None), ("g", 1, 301, "f", None),
               ("h", 5, 200, None, "too late")]
    responses = spark.createDataFrame([(i, *r, None) for i, r in enumerate(answers)], RESPONSES)
    urls = ["a", "b", "c", "d", "f", "h", "nowhere", None, " a "]
    requests = spark.createDataFrame(list(enumerate(urls)), "request_id long, url string")
    got = {r.request_id: (r.final_url, r.redirects, r.gets, r.status, r.outcome, r.html) for r in crawl(requests, responses).collect()}
    assert got == {
        0: ("a", 0, 3, 200, "fetched", "A"), 1: ("b", 0, 4, 502, "busy", None), 2: ("c", 0, 1, 404, "refused", None),
        3: ("a", 2, 6, 200, "fetched", "A"), 4: ("g", 5, 6, 301, "moved", None), 5: ("h", 0, 4, None, "silent", None),
        6: ("nowhere", 0, 4, None, "silent", None), 7: (None, None, 0, None, "silent", None), 8: ("a", 0, 3, 200, "fetched", "A")}
    assert crawl(requests.limit(0), responses.limit(0)).count() == 0


@pytest.mark.parametrize("busy,want", [(0, (200, 1)), (2, (200, 3)), (9, (503, 3))])
def test_busy_servers_are_asked_again(busy, want):
    asked = []

    def server(url):  # a made-up server that is busy at first
        asked.append(url)
        return (503 if len(asked) <= busy else 200), None, None

    assert (with_retries(server, attempts=3, pause=0)("x")[0], len(asked)) == want
