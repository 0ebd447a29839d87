"""Steps whose memory or time must not follow the size of a group, a file or a season."""

import unicodedata

from pyspark.sql import functions as F

from gridcast.operators.quantiles import exact_quantiles
from gridcast.operators.linear import moments, product_parts
from gridcast.plans import refresh, team_sheets, weekly
from gridcast.plans.page_priors import resolve_lines
from gridcast.plans.pages import records_of
from gridcast.sources.html import page_rows
from gridcast.sources.storage import equal_rows_together


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quantiles_never_sort_whole_groups(spark):
    rows = spark.range(2_000_000).select((F.col("id") % 2).alias("g"), F.col("id").cast("double").alias("v"))
    found = exact_quantiles(rows, ["g"], "v", {"low": 0.25, "high": 0.75})
    # Only the few ranks inside the brackets may be sorted for a join.
    assert plan_of(found).count("SortMergeJoin") <= 1
    assert sorted(map(tuple, found.collect())) == [(0, 1_000_000, 499_999.5, 1_499_998.5), (1, 1_000_000, 500_000.5, 1_499_999.5)]


def test_equal_rows_meet_in_tasks_of_bounded_size(spark):
    rows = spark.range(3000).select((F.col("id") % 1000).alias("a"), F.when(F.col("id") % 2 == 0, "even").alias("b"))
    dealt = equal_rows_together(rows, at_once=100)
    assert dealt.rdd.getNumPartitions() == 31
    assert dealt.withColumn("task", F.spark_partition_id()).distinct().count() == 1000
    assert plan_of(dealt.dropDuplicates()).count("Exchange") == 1


def test_players_are_found_without_normalising_every_week(spark, tmp_dir):
    # Made-up players; one name is written in two Unicode forms.
    name = "Émile Test"
    spark.createDataFrame(
        [("passing", 2020, unicodedata.normalize(form, name), "abc", player) for form, player in (("NFC", 1), ("NFD", 2))]
        + [("passing", 2020, "Ann Test", "abc\t", 3)] * 5,
        "category string, season int, name string, team string, player_id long").write.parquet(f"{tmp_dir}/weeks")
    lines = spark.createDataFrame([("PASSING", 2020, name, "ABC"), ("PASSING", 2020, "Ann  Test", "ABC"), ("PASSING", 2020, "No One", "ABC")],
                                  "category string, season int, player string, team string")
    found = resolve_lines(lines, spark.read.parquet(f"{tmp_dir}/weeks"))
    assert f"{tmp_dir}/weeks" not in plan_of(found)
    assert {r.player: (r.found, r.player_id) for r in found.collect()} == {
        name: ("several", None), "Ann  Test": ("one", 3), "No One": ("none", None)}


def test_published_facts_are_scored_once(spark, sf001, tmp_dir, monkeypatch):
    scored, score = [], weekly.scored_category
    monkeypatch.setattr(weekly, "scored_category", lambda s, d, c: scored.append(c) or score(s, d, c))
    team_sheets.publish_feature_tables(spark, sf001, tmp_dir)
    assert sorted(scored) == ["passing", "receiving", "rushing"]


def test_header_names_are_cleaned_once_a_row(spark):
    # A made-up page whose header names a column twice.
    page = "<table><tr><th>\nA</th><th>B</th><th>A\t</th></tr><tr><td>1</td><td>2</td><td>3</td></tr></table>"
    records = records_of(page_rows(spark.createDataFrame([(1, page)], "page_id long, html string")))
    assert records._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
    assert [r.record for r in records.collect()] == [{"B": "2", "A": "3"}]


def test_page_facts_are_read_from_stored_rows(spark, sf001):
    for facts in refresh.page_facts(spark, sf001).values():
        assert "page_headers" not in facts._jdf.queryExecution().optimizedPlan().toString()


def test_moments_leave_few_rows_to_add_up(spark):
    rows = spark.range(10_000, numPartitions=4).selectExpr("IF(id % 3 = 0, NULL, id % 3) AS g", "double(id) AS y", "double(id % 7) AS x")
    assert product_parts(rows, [F.col("x"), F.col("y")], ["g"]).count() == 4 * 3
    found = moments(rows, "y", ["const", "x"], by=["g"])
    assert {g: m.n for (g,), m in found.items()} == {None: 3334, 1: 3333, 2: 3333}
    assert found[1,].xty.tolist() == [sum(range(1, 10_000, 3)), sum(i * (i % 7) for i in range(1, 10_000, 3))]
