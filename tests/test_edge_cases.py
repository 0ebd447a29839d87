"""Inputs that staged tables rarely have, on small made-up rows."""

import pytest

from gridcast.functions.text import parse_integer_text, parse_number
from gridcast.operators.linear import fit_logit
from gridcast.plans import reports, staged
from gridcast.sources.tables import CATEGORIES, weekly_table


def test_a_line_break_after_a_number_is_not_trimmed(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), (" 12 ",)], "c string").select(
        parse_number("c").alias("n"), parse_integer_text("c").alias("i")).collect()
    assert [(r.n, r.i) for r in rows] == [(12.0, 12), (None, None), (12.0, 12)]


def test_equal_totals_share_a_rank(spark, sf01):
    rows = reports.opponent_defense_rank(spark, sf01).collect()
    by_week = {}
    for r in rows:
        by_week.setdefault((r.season, r.week), {}).setdefault(round(r.allowed_before, 6), set()).add(r.defense_rank)
    assert all(len(ranks) == 1 for totals in by_week.values() for ranks in totals.values())


def test_repairing_clean_tables_stores_them_once(spark, sf001, tmp_dir):
    clean = f"{tmp_dir}/in"
    for c in CATEGORIES:
        week = "regexp_extract(source_url, 'week=([0-9]+)', 1)"
        weekly_table(spark, sf001, c).selectExpr("* except (week)", f"{week} as week").write.parquet(f"{clean}/{c}_weekly.parquet")
    for _ in range(2):
        plan = staged.repair_weekly_weeks(spark, clean, out=f"{tmp_dir}/facts")
        assert plan.where("repaired").count() == 0
        assert spark.read.parquet(f"{tmp_dir}/facts").count() == plan.count() > 0


def test_a_failed_job_is_not_taken_for_separation(spark):
    rows = spark.range(20).selectExpr("if(id < 30, raise_error('broken input'), 1.0) as x", "double(id % 2) as y")
    with pytest.raises(Exception, match="broken input"):
        fit_logit(rows, "y", ["const", "x"])
