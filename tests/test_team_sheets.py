"""Published tables, projected totals, line-ups and the season-totals manifest."""

from itertools import combinations, permutations

from gridcast.plans import models, refresh, team_sheets, weekly


def test_published_tables_are_replaced_whole(spark, sf001, tmp_dir):
    first = sorted(map(tuple, team_sheets.publish_feature_tables(spark, sf001, tmp_dir).collect()))
    again = sorted(map(tuple, team_sheets.publish_feature_tables(spark, sf001, tmp_dir).collect()))
    assert first == again and len(first) == 9
    panel = weekly.passing_panel(spark, sf001)
    table = spark.table("passing_model_data")
    assert table.columns == panel.columns
    assert table.exceptAll(panel).isEmpty() and panel.exceptAll(table).isEmpty()


def test_projected_totals_keep_every_point(spark, sf001):
    forecasts = models.predict_next_week(spark, sf001).collect()
    totals = team_sheets.projected_total_points(spark, sf001).collect()
    assert len(totals) == len({(r.player_id, r.season, r.week) for r in forecasts})
    assert abs(sum(r.actual_total for r in totals) - sum(r.points for r in forecasts)) < 1e-6
    expected = {}
    for r in forecasts:
        key = (r.player_id, r.season, r.week)
        expected.setdefault(key, {})[r.category] = r.pred_points
    for r in totals:
        parts = expected[r.player_id, r.season, r.week]
        assert r.categories == sorted(parts) and abs(r.projected_total - sum(parts.values())) < 1e-6


def test_lineups_equal_brute_force(spark):
    cats = [["passing"], ["passing", "rushing"], ["rushing"], ["receiving", "rushing"], ["receiving"]]
    rows = [(i, 2020, w, cats[(i * 7 + w) % 5], float((i * 37 + w * 11) % 23) - 4, float(i))
            for w in (1, 2, 3) for i in range(9)]
    rows += [(1, 2021, 1, ["passing"], 5.0, 5.0)]  # no full line-up
    slots = {"passing": 1, "rushing": 1, "receiving": 2}
    df = spark.createDataFrame(rows, "player_id long, season int, week int, categories array<string>, "
                                     "projected_total double, actual_total double")
    got = {(r.season, r.week): r for r in team_sheets.best_lineups(df, slots).collect()}
    wanted = ["passing", "rushing", "receiving", "receiving"]
    assert set(got) == {(2020, 1), (2020, 2), (2020, 3)}
    for (season, week), r in got.items():
        week_rows = [x for x in rows if x[1:3] == (season, week)]
        best = max(sum(x[4] for x in four) for four in combinations(week_rows, 4)
                   if any(all(c in x[3] for c, x in zip(wanted, order)) for order in permutations(four)))
        chosen = [x for x in week_rows if x[0] in r.players]
        assert r.projected == best == sum(x[4] for x in chosen) and len(set(r.players)) == 4
        assert r.players == sorted(r.players) and r.actual == sum(x[5] for x in chosen)


def test_recap_manifest_lists_needed_and_named_pages(spark, tmp_dir):
    # Made-up addresses of a made-up site.
    page = "https://stats.example/categorystats?season=%s&statisticCategory=%s&page=%s"
    tables = {
        "passing_weekly": ([(2020,)], "season int"), "rushing_weekly": ([], "season int"),
        "receiving_weekly": ([], "season int"),
        "stat_pages": ([("https://stats.example/weekly?week=1&season=2022", 200, "x"),
                        (page % (2019, "PASSING", 1), 200, "x"), (page % (2019, "PASSING", 2), 503, "x"),
                        (page % (2019, "RUSHING", 1), 200, None)], "url string, status int, html string"),
        "page_requests": ([(" " + page % (2015, "Rushing", 7),), (page % (2015, "KICKING", 1),),
                           (page % (2015, "PASSING", "x"),), ("categorystats?season=2015",)], "url string"),
        "season_recaps": ([(page % (2021, "RECEIVING", 1),), (page % (2010, "PASSING", 1),)], "source_url string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_dir}/{name}.parquet")
    got = refresh.recap_fetch_manifest(spark, tmp_dir, n_pages=2, out=f"{tmp_dir}/next").collect()
    keys = {(r.season, r.category, r.page): r for r in got}
    needed = {(s, c, p) for s in (2019, 2021) for c in refresh.TOTALS_CATEGORIES for p in (1, 2)}
    assert len(got) == len(keys) and set(keys) == needed | {(2015, "RUSHING", 7)}
    assert {k for k, r in keys.items() if r.done} == {(2019, "PASSING", 1), (2021, "RECEIVING", 1)}
    assert {k for k, r in keys.items() if r.requested} == {(2015, "RUSHING", 7)}
    assert keys[2015, "RUSHING", 7].url == ("https://stats.example/categorystats?season=2015&seasonType=REG"
                                            "&statisticCategory=RUSHING&page=7")
    assert spark.read.parquet(f"{tmp_dir}/next").count() == len(got) - 2
