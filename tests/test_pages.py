import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.plans import page_priors, pages, pages_sql
from gridcast.sources import html
from gridcast.sources.html import page_rows, parse_tr_rows
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [
    (pages.route_by_category, pages_sql.ROUTED_PAGES_SQL),
    (pages.latest_pages, pages_sql.LATEST_PAGES_SQL),
], ids=["route_by_category", "latest_pages"])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert assert_same(job(spark, d), duck(d), sql) > 0


def _pages(spark, htmls):
    # made-up pages at a made-up URL
    return spark.createDataFrame([(i, h, f"https://x.example/weekly?week={i}&season=2020")
                                  for i, h in enumerate(htmls)],
                                 "page_id long, html string, url string")


def test_ragged_row_ends_the_table(spark):
    html = ("<table><tr><th>A</th><th>B</th><th>C</th></tr>"
            "<tr><td>1</td><td>2</td><td>3</td></tr><tr><td>4</td><td>5</td><td>6</td></tr>"
            "<tr><td colspan='3'>note</td></tr><tr><td>7</td><td>8</td><td>9</td></tr></table>")
    rows = page_rows(_pages(spark, [html]))
    stop = pages.data_rows_of(rows, "stop").orderBy("row_idx").collect()
    assert [r.texts for r in stop] == [["1", "2", "3"], ["4", "5", "6"]]
    keep = pages.data_rows_of(rows, "keep").collect()
    assert len(keep) == 4


def test_cell_text_decodes_entities_and_links():
    rows, headers = parse_tr_rows("<table><tr><th>\n\tName\n</th></tr>"
                                  "<tr><td><a href='/p/1'>A</a> &amp; B</td></tr></table>")
    assert headers == ["\n\tName\n"]
    assert rows[1]["texts"] == ["A & B"]


def test_unclosed_cells_and_bare_br_are_handled():
    rows, headers = parse_tr_rows("<table><tr><th>X<th>Y</tr><tr><td>1<br><td>2<tr><td>3<td>4"
                                  "</table><p>after</p>")
    assert headers == ["X", "Y"]
    assert [r["texts"] for r in rows] == [["X", "Y"], ["1", "2"], ["3", "4"]]


def test_table_inside_a_cell_leaves_the_outer_row_whole():
    rows, headers = parse_tr_rows("<table><tr><th>A</th><th>B</th></tr><tr><td>1<table><tr><td><a href='/x'>in</a>"
                                  "</td></tr></table>!</td><td>2</td></tr><tr><td>3</td><td>4</td></tr></table>")
    assert headers == ["A", "B"]
    assert [r["texts"] for r in rows] == [["A", "B"], ["1in!", "2"], ["in"], ["3", "4"]]
    assert [(r["table_idx"], r["row_in_table"]) for r in rows] == [(0, 0), (0, 1), (1, 0), (0, 2)]
    assert rows[1]["links"] == ["/x", None]


def test_repeated_header_keeps_last_cell(spark):
    html = ("<table><tr><th>Yds</th><th>TD</th><th>Yds</th></tr>"
            "<tr><td>1</td><td>2</td><td>3</td></tr></table>")
    rec = pages.records_of(page_rows(_pages(spark, [html]))).collect()[0].record
    assert rec == {"Yds": "3", "TD": "2"}


def test_pages_without_tables_give_no_rows(spark):
    rows = page_rows(_pages(spark, ["<p>No records found.</p>", None]))
    assert rows.count() == 0


def test_weekly_page_rows_map_headers_and_clean_text(spark):
    # a made-up leader page with padded, escaped and ragged cells
    html = ("<table><tr><th>\n\tName\n</th><th>Team</th><th>Opp</th><th>Score</th>"
            "<th>Att</th><th>Yds</th><th>Avg</th><th>TD</th><th>FUM</th><th>Extra</th></tr>"
            "<tr><td>\n\t<a>Jo &#x27;Q&#x27;</a>\n</td><td>ABC\n</td><td>XYZ</td><td><br></td>"
            "<td>3</td><td>\n 40 \n</td><td>13.3</td><td>1</td><td>0</td><td>?</td></tr></table>")
    df = spark.createDataFrame(
        [(7, html, "https://s.example/weekly?week=3&season=2026&showCategory=Rushing&page=1")],
        "page_id long, html string, url string")
    r = pages.weekly_page_rows(page_rows(df, carry=["url"])).collect()[0]
    assert (r.category, r.season, r.week) == ("rushing", 2026, 3)
    assert r.name == "Jo 'Q'" and r.team == "ABC" and r.score == ""
    assert r.yds == "\n 40 \n" and r.rate is None and r.comp is None


def test_ingest_weekly_pages_round_trips_rendered_rows(spark, sf01):
    rows = pages.ingest_weekly_pages(spark, sf01)
    assert rows.where(F.col("name").rlike("[\\x01-\\x1F]")).count() == 0
    assert rows.where(F.col("week").isNull() | F.col("season").isNull()).count() == 0
    assert set(r.category for r in rows.select("category").distinct().collect()) <= {
        "passing", "rushing", "receiving"}


def test_request_checks_flag_each_field(spark):
    # made-up requests with broken URLs, weeks and categories
    df = spark.createDataFrame([
        (1, "https://s.example/weekly?week=1", "1", "Passing"),
        (2, " https://s.example/weekly", "1", "Passing"),
        (3, "htps://s.example/weekly", "3.0", None),
        (4, "https:///weekly", "wk3", "Rushing"),
        (5, "https://s.example/categorystats", None, "RUSHING"),
        (6, "s.example/weekly", "", "Passing"),
    ], "request_id long, url string, week string, category string")
    got = {r.request_id: (r.valid, r.reasons, r.week_int)
           for r in pages.request_checks(df).collect()}
    assert got[1] == (True, [], 1)
    assert got[2] == (False, ["url"], 1)
    assert got[3] == (False, ["url", "week", "category"], None)
    assert got[4] == (False, ["url", "week"], None)
    assert got[5] == (True, [], None)
    assert got[6] == (False, ["url", "week"], None)


def test_refetch_manifest_lists_only_unfetched_pages(spark, sf01):
    from gridcast.plans import refresh
    todo = refresh.refetch_manifest(spark, sf01)
    rows = todo.collect()
    assert len({r.url for r in rows}) == len(rows)
    first = [(r.season, r.week, r.category) for r in rows if r.url.endswith("&page=1")]
    assert len(set(first)) == len(first)
    ok = {r.url for r in pages.latest_pages(spark, sf01).where("ok").collect()}
    assert not any(r.url in ok for r in rows)
    assert {r.reason for r in rows} <= {"never requested", "not fetched"}


def test_refetch_manifest_lists_failed_later_pages(spark, tmp_path):
    from gridcast.plans import refresh
    # made-up requests and fetches: page 2 failed, page 3 arrived
    url = "https://s.example/weekly?week=1&season=2026&showCategory=Passing&page="
    spark.createDataFrame([(k, f"{url}{k}", "1", "Passing") for k in (1, 2, 3)],
                          "request_id long, url string, week string, category string"
                          ).write.parquet(f"{tmp_path}/page_requests.parquet")
    spark.createDataFrame([(k, f"{url}{k}", 503 if k == 2 else 200, "x") for k in (1, 2, 3)],
                          "page_id long, url string, status int, html string"
                          ).write.parquet(f"{tmp_path}/stat_pages.parquet")
    rows = refresh.refetch_manifest(spark, str(tmp_path), weeks=1).collect()
    assert sorted((r.category.lower(), r.url[-1], r.reason) for r in rows) == [
        ("passing", "2", "not fetched"), ("receiving", "1", "never requested"), ("rushing", "1", "never requested")]


# Made-up pages of an older layout: a title row, the header, a repeated header and a
# spacer column; and a newer one of the same season and category.
OLDER = ("<table><tr><th colspan='4'>Rushing</th></tr><tr><th>Rk</th><th>Player</th><th></th><th>Team</th><th>Yds/G</th>"
         "<th>TD</th><th>FUM</th></tr><tr><td>1</td><td>Al One</td><td></td><td>abc\n</td><td>80</td><td>8</td><td>2</td></tr>"
         "<tr><th>Rk</th><th>Player</th><th></th><th>Team</th><th>Yds/G</th><th>TD</th><th>FUM</th></tr>"
         "<tr><td>2</td><td>Bo Two</td><td></td><td>ABC</td><td>--</td><td>1</td><td>0</td></tr>"
         "<tr><td>3</td><td>Cy Three</td><td></td><td>ABC</td><td>1</td><td>1</td><td>0</td></tr></table>")
NEWER = ("<table><tr><th>Player</th><th>Team</th><th>Yds/G</th><th>TD</th><th>FUM</th></tr>"
         "<tr><td>Al One</td><td>ABC</td><td>70</td><td>7</td><td>1</td></tr>"
         "<tr><td>Di Four</td><td>ABC</td><td>16</td><td>16</td><td>16</td></tr></table>")


@pytest.fixture
def totals(spark, tmp_dir):
    """A folder of tables with those pages, and weekly rows that name three players."""
    url = "https://s.example/categorystats?season=2024&statisticCategory=RUSHING&page="
    at = dt.datetime(2025, 1, 1)
    rows = [(1, url + "2", at, 200, OLDER, None), (2, url + "10", at, 200, NEWER, None),
            (3, url + "10", at - dt.timedelta(1), 200, OLDER, None), (4, url + "3", at, 503, None, "busy")]
    spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, status int, html string, error string"
                          ).write.parquet(f"{tmp_dir}/stat_pages.parquet")
    players = [(2024, "Al  One", "ABC", 11), (2024, "Bo Two", "abc", 12), (2024, "Cy Three", "ABC", 13),
               (2024, "Cy Three", "ABC", 14), (2023, "Di Four", "ABC", 15)]
    for category in ("passing", "rushing", "receiving"):
        weekly = spark.createDataFrame(players if category == "rushing" else [], "season int, name string, team string, player_id long")
        weekly.write.parquet(f"{tmp_dir}/{category}_weekly.parquet")
    return tmp_dir


def test_older_layout_pages(spark, totals):
    got = {(r.page_id, r.row_idx): r.record for r in pages.html_table_offset_header(spark, totals).collect()}
    assert sorted(got) == [(1, 0), (1, 1), (1, 2), (3, 0), (3, 1), (3, 2)]
    assert got[1, 0] == {"Rk": "1", "Player": "Al One", "Team": "abc", "Yds/G": "80", "TD": "8", "FUM": "2"}
    kept = [r.cells[0] for r in pages.drop_repeated_headers(spark, totals).where("page_id = 1").orderBy("row_idx").collect()]
    assert [c for c in kept if c.isdigit()] == ["1", "2", "3"] and "Rk" not in kept


def test_priors_of_fetched_pages(spark, totals):
    got = {r.player_id: r for r in page_priors.recap_page_priors(spark, totals, out=f"{totals}/unclear").collect()}
    # Page 2 comes before page 10; a cell that is no number leaves the points unknown.
    assert set(got) == {11, 12}
    assert tuple(got[11]) == ("RUSHING", 11, 2024, 2025, 80.0, 8.0, None, 2.0, None, 0.5, pytest.approx(8 + 46 / 16))
    assert (got[12].yds_game, got[12].tds, got[12].ppg) == (None, 1.0, None)
    unclear = spark.read.parquet(f"{totals}/unclear").collect()
    assert sorted((r.player, r.found) for r in unclear) == [("Cy Three", "several"), ("Di Four", "none")]


def test_parts_of_urls(spark):
    urls = ["https://a.example/weekly?week=3&season=2020&showCategory=Passing#top", "http://a.example/x?statisticCategory=RUSHING",
            "a.example/weekly?week=3", "https:///weekly"]
    got = {r.url: tuple(r)[1:] for r in pages.url_components(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert got[urls[0]] == ("https", "a.example", "/weekly", "week=3&season=2020&showCategory=Passing", "top", "3", "2020", "Passing")
    assert got[urls[1]] == ("http", "a.example", "/x", "statisticCategory=RUSHING", None, None, None, "RUSHING")
    assert got[urls[2]] == (None,) * 8
    assert got[urls[3]][:3] == ("https", None, "/weekly")


def test_row_widths_and_blank_columns(spark, totals):
    widths = {(r.page_id, r.width): (r.rows, r.header_width) for r in pages.row_width_profile(spark, totals).collect()}
    assert widths[1, 1] == (1, 15) and widths[1, 7] == (5, 15) and widths[2, 5] == (3, 5)
    # A made-up page whose second header is blank.
    html = "<table><tr><th>A</th><th> \n</th></tr><tr><td>1</td><td>2</td></tr></table>"
    spark.createDataFrame([(9, "https://s.example/weekly", dt.datetime(2025, 1, 1), 200, html, None)],
                          "page_id long, url string, fetched_at timestamp, status int, html string, error string"
                          ).write.mode("append").parquet(f"{totals}/stat_pages.parquet")
    records = {r.page_id: r.record for r in pages.drop_blank_columns(spark, totals).where("page_id = 9").collect()}
    assert records == {9: {"A": "1"}}


@pytest.mark.parametrize("page,plain", [
    ("<!doctype html><!-- c --><title>T</title><table>\n<tr><th>A</th></tr><tr><TD class=\"n\">1 &amp; 2<br>3</td>"
     "<td><a href=\"/players/7\">x</a></td></table>", True),
    ("<table><tr><td class=x>1</td></tr></table>", False),
    ("<script>if (a<b) {}</script><table><tr><td>1</td></tr></table>", False),
    ("<table><tr><td>1 < 2</td></tr></table>", False),
    ("<table><tr><td><a href=\"?a=1&amp;b=2\">1</a></td></tr></table>", False),
])
def test_well_formed_pages_are_read_the_short_way(page, plain):
    slow = html._TableRows()
    slow.feed(page)
    slow.finish()
    assert html._TableRows().feed_plain(page) == plain
    assert parse_tr_rows(page) == (slow.rows, slow.headers)
