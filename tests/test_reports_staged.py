import pytest

from gridcast.plans import reports, reports_sql, staged, staged_sql
from tests.oracle import assert_same, duck

CASES = [
    (reports.points_quantiles, reports_sql.POINTS_QUANTILES_SQL),
    (reports.describe_panel, reports_sql.PANEL_DESCRIPTION_SQL),
    (reports.class_share, reports_sql.CLASS_SHARE_SQL),
    (reports.feature_histograms, reports_sql.FEATURE_HISTOGRAMS_SQL),
    (reports.points_quintiles, reports_sql.POINTS_QUINTILES_SQL),
    (reports.total_weekly_points, reports_sql.TOTAL_WEEKLY_POINTS_SQL),
    (reports.opponent_defense_rank, reports_sql.DEFENSE_RANK_SQL),
    (reports.weekly_recommendations, reports_sql.WEEKLY_RECOMMENDATIONS_SQL),
    (reports.points_density, reports_sql.POINTS_DENSITY_SQL),
    (staged.typed_weekly_facts, staged_sql.TYPED_WEEKLY_FACTS_SQL),
    (staged.week_from_url, staged_sql.WEEK_FROM_URL_SQL),
    (staged.strip_control_chars, staged_sql.STRIP_CONTROL_CHARS_SQL),
    (staged.distinct_weekly_rows, staged_sql.DISTINCT_WEEKLY_ROWS_SQL),
    (staged.table_shapes, staged_sql.TABLE_SHAPES_SQL),
    (staged.write_partitioned, staged_sql.PARTITION_COUNTS_SQL),
    (staged.repair_weekly_weeks, staged_sql.WEEK_REPAIRS_SQL),
    (staged.load_staged_tables, staged_sql.STAGED_LOAD_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    n = assert_same(job(spark, d), duck(d), sql, rel=1e-7, abs_=1e-9)
    assert n > 0


def test_validated_rows_are_split_once_and_counted(spark, odd, tmp_dir):
    """Every raw row is stored exactly once, valid rows name no failing field,
    rejected rows name at least one, and the counts agree with the stored
    quarantine."""
    from pyspark.sql import functions as F

    from gridcast.sources.tables import CATEGORIES, weekly_table

    counts = {(r["category"], r["field"]): r["failures"]
              for r in staged.validate_weekly_rows(spark, odd, out=tmp_dir).collect()}
    for cat in CATEGORIES:
        stored = spark.read.parquet(f"{tmp_dir}/{cat}")
        assert stored.count() == weekly_table(spark, odd, cat).count()
        valid = stored.where(F.col("status") == "valid")
        rejected = stored.where(F.col("status") == "rejected")
        assert valid.where(F.size("failed") > 0).count() == 0
        assert rejected.where(F.size("failed") == 0).count() == 0
        assert counts[(cat, "*")] == rejected.count() > 0
        per_field = (rejected.select(F.explode("failed").alias("field"))
                     .groupBy("field").count().collect())
        for r in per_field:
            assert counts[(cat, r["field"])] == r["count"]
        named = {r["field"] for r in per_field}
        assert all(n == 0 for (c, f), n in counts.items()
                   if c == cat and f != "*" and f not in named)
