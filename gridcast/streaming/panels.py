"""Feature panels kept current while weekly rows arrive.

The state is a table of the current staged rows, which any order of arrival leads to,
since each key keeps its greatest version. A batch can change the features of a player's
other weeks in the season, but nothing else: so only player-seasons with new rows are
scored and windowed again, and only the partitions (category and season) that hold them
are read and written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.urls import url_week
from gridcast.operators import features as feat
from gridcast.operators.current import latest_by
from gridcast.operators.scoring import score_category
from gridcast.plans.weekly import PANEL_SPECS, build_panel, priors
from gridcast.session import discard, materialize, output_dir
from gridcast.sources.files import path_exists, source_tag
from gridcast.sources.storage import overwrite_partitions
from gridcast.sources.tables import CATEGORIES
from gridcast.streaming.sources import stream_table
from gridcast.streaming.upserts import run_stream

PARTITION = ["category", "season"]
PLAYER_SEASON = ["category", "player_id", "season"]
FACTS = ("category string, player_id long, season int, week int, source_url string, loaded_at timestamp, name string, "
         "team string, opp string, yds string, td string, ints string, fum string, rate string")
FEATURES = [*dict.fromkeys(f for measures in (feat.PASSING_MEASURES, feat.RUSH_REC_MEASURES)
                           for m in measures for f in (f"lag1_{m.stem}", f"lag2_{m.stem}", m.avg_name)),
            "pts_ratio", "yds_ratio", "qbr_ratio", "td_ratio"]
PANEL = ("category string, player_id long, season int, week int, points double, "
         + ", ".join(f"{f} double" for f in FEATURES))


def columns_of(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def staged_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """The rows of the three weekly tables with a player, as one stream of ``FACTS``."""
    def rows(category: str) -> DataFrame:
        s = stream_table(spark, data_dir, f"{category}_weekly", max_files_per_trigger).where("player_id IS NOT NULL")
        s = s.withColumns({"category": F.lit(category), "week": url_week("source_url")})
        missing = {c: F.lit(None).cast("string") for c in columns_of(FACTS) if c not in s.columns}
        return s.withColumns(missing).select(*columns_of(FACTS))

    return reduce(DataFrame.unionByName, map(rows, CATEGORIES))


def stored(spark: SparkSession, path: str, schema: str, touched: DataFrame) -> DataFrame:
    """What a partitioned table has in the partitions that ``touched`` names."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).parquet(path).join(F.broadcast(touched.select(*PARTITION).distinct()), PARTITION, "left_semi")
            .select(*columns_of(schema)))


def panels_of(facts: DataFrame, prior: DataFrame) -> DataFrame:
    """The panels of all categories as rows of ``PANEL``."""
    def panel(category: str) -> DataFrame:
        how, measures, target = PANEL_SPECS[category]
        scored = score_category(facts.where(F.col("category") == category), category)
        p = build_panel(scored, prior, category, how, measures, target).withColumn("category", F.lit(category))
        p = p.withColumnRenamed(target, "points")
        return p.withColumns({f: F.lit(None).cast("double") for f in FEATURES if f not in p.columns}).select(*columns_of(PANEL))

    return reduce(DataFrame.unionByName, map(panel, CATEGORIES))


def replace_partitions(df: DataFrame, path: str, schema: str) -> DataFrame:
    """Replace the partitions of the table at ``path`` that ``df`` has rows for, and return
    the rows of ``df`` as stored."""
    if not path_exists(df.sparkSession, path):
        overwrite_partitions(df, path, PARTITION)
        return df.sparkSession.read.schema(schema).parquet(path).select(*columns_of(schema))
    # Stored first: a partition can't be replaced by a plan that still reads it.
    rows = materialize(df)
    overwrite_partitions(rows, path, PARTITION)
    return rows


def apply_rows(batch: DataFrame, prior: DataFrame, base: str) -> None:
    """Merge a batch of staged rows into the facts and panels at ``base``. Applying a batch
    again changes nothing, so a replay after a crash is harmless."""
    spark = batch.sparkSession
    version = [[*PLAYER_SEASON, "week"], ["loaded_at", "source_url", "yds"]]
    if not path_exists(spark, f"{base}/panels"):
        # All player-seasons are new, or were left without panels by a run that failed.
        before = spark.read.schema(FACTS).parquet(f"{base}/facts") if path_exists(spark, f"{base}/facts") else None
        rows = batch if before is None else before.select(*columns_of(FACTS)).unionByName(batch)
        facts = replace_partitions(latest_by(rows, *version).select(*columns_of(FACTS)), f"{base}/facts", FACTS)
        replace_partitions(panels_of(facts, prior), f"{base}/panels", PANEL)
        discard(facts)
        return
    new = materialize(batch)
    touched = materialize(new.select(*PLAYER_SEASON).distinct())
    facts = replace_partitions(latest_by(stored(spark, f"{base}/facts", FACTS, touched).unionByName(new), *version)
                               .select(*columns_of(FACTS)), f"{base}/facts", FACTS)
    again = panels_of(facts.join(touched, PLAYER_SEASON, "left_semi"), prior)
    others = stored(spark, f"{base}/panels", PANEL, touched).join(touched, PLAYER_SEASON, "left_anti")
    discard(new, touched, facts, replace_partitions(others.unionByName(again), f"{base}/panels", PANEL))


def stream_feature_panels(spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the three feature panels up to date with all weekly rows that have arrived, and
    return them as one table. The stream goes on from its checkpoint."""
    base = out or output_dir(spark, f"feature_panels_stream/{source_tag(data_dir)}")
    prior = materialize(priors(spark, data_dir))
    query = staged_stream(spark, data_dir, max_files_per_trigger).writeStream.foreachBatch(
        lambda batch, _: apply_rows(batch, prior, base))
    run_stream(query, f"{checkpoint or base + '/checkpoint'}/panels")
    discard(prior)
    if not path_exists(spark, f"{base}/panels"):
        return spark.createDataFrame([], PANEL)
    return spark.read.schema(PANEL).parquet(f"{base}/panels").select(*columns_of(PANEL))
