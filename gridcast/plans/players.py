"""Players behind rows that don't identify them, and their place in the week's games."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.text import normalise_name, team_code
from gridcast.operators.scoring import score_category
from gridcast.plans.reports import defense_ranks
from gridcast.session import materialize, output_dir
from gridcast.sources.storage import store
from gridcast.sources.tables import CATEGORIES, read_table, weekly_table

STAGED = ("passing_weekly", "rushing_weekly", "receiving_weekly", "season_recaps")
# What counts as work in each category: attempts, or catches.
WORKLOAD = {"passing": "att", "rushing": "att", "receiving": "rec"}


def candidates_of(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """``unknown`` rows (``name``, ``team``, ``season``) with the number of distinct players
    among ``known`` rows of the same season, name and team, and the player if there is only
    one. A missing team matches nothing.

    Most rows are known, and few names are unknown: known rows are first reduced to
    distinct spellings, so that names are normalised once each."""
    key = {"_name": normalise_name("name"), "_team": team_code("team")}
    spellings = known.select("season", "name", "team", "player_id").distinct()
    found = (spellings.withColumns(key).where("_team <> ''").groupBy("season", "_name", "_team")
             .agg(F.countDistinct("player_id").alias("candidates"), F.min("player_id").alias("_player")))
    joined = unknown.drop("player_id").withColumns(key).join(found, ["season", "_name", "_team"], "left")
    return (joined.withColumn("candidates", F.coalesce("candidates", F.lit(0).cast("long")))
            .withColumn("player_id", F.when(F.col("candidates") == 1, F.col("_player"))).drop("_name", "_team", "_player"))


def resolve_unknown_players(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The player behind every staged row without a player id, if only one fits. Rows with
    their player found are stored by table, with all columns, to be scored with the others;
    those that stay unclear are stored apart."""
    def rows(name: str) -> DataFrame:
        table = read_table(spark, data_dir, name).withColumn("table_name", F.lit(name))
        return table.withColumnRenamed("player", "name") if name == "season_recaps" else table

    staged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(rows, STAGED))
    resolved = materialize(candidates_of(staged.where("player_id IS NULL"), staged.where("player_id IS NOT NULL")))
    base = out or output_dir(spark, "resolved_players")
    store(resolved.where("player_id IS NOT NULL"), f"{base}/resolved", partition_by=["table_name"])
    store(resolved.where("player_id IS NULL"), f"{base}/quarantine", partition_by=["table_name"])
    return resolved.select("table_name", "season", "source_url", "loaded_at", "name", "candidates", "player_id")


def matchup_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every scored player-week what was known before the game: the opponent's defensive
    rank, the player's place among the team's players of the category by earlier work in the
    season, and the weeks since the player's last game. All NULL where there is no team,
    opponent or earlier game."""
    scored = materialize(reduce(DataFrame.unionByName, [
        score_category(weekly_table(spark, data_dir, c), c, also=(WORKLOAD[c],)).withColumnRenamed(WORKLOAD[c], "work")
        for c in CATEGORIES]))
    rows = scored.select("category", "player_id", "season", "week", "work", team_code("team").alias("team"),
                         team_code("opp").alias("opp"))
    season = Window.partitionBy("player_id", "season").orderBy("week")
    own = Window.partitionBy("player_id", "season", "category").orderBy("week")
    # Both windows share the shuffle by player and season.
    rows = rows.withColumns({
        "last_week": F.max("week").over(season.rangeBetween(Window.unboundedPreceding, -1)),
        # Rows of an unknown week come first in order but aren't known to be earlier.
        "before": F.coalesce(F.sum(F.when(F.col("week").isNotNull(), F.col("work"))).over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))})
    depth = Window.partitionBy("category", "season", "week", "team").orderBy(F.desc("before"))
    rows = rows.withColumn("depth_rank", F.when(F.col("team") != "", F.rank().over(depth)))
    ranks = defense_ranks(scored).select("season", "week", F.col("team").alias("opp"),
                                         F.col("defense_rank").alias("opp_defense_rank"))
    return rows.join(ranks, ["season", "week", "opp"], "left").select(
        "category", "player_id", "season", "week", "opp_defense_rank", "depth_rank",
        (F.col("week") - F.col("last_week")).alias("weeks_since_played"))
