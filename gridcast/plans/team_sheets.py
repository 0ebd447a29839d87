"""Tables published by name, and forecasts put together per player and week:
projected totals and the best line-up."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.plans import models, weekly
from gridcast.session import discard, materialize, output_dir, run_concurrently, scratch_path
from gridcast.sources.tables import CATEGORIES

STORED_PANELS = {"passing": weekly.passing_features, "rushing": weekly.rushing_features,
                 "receiving": weekly.receiving_features}

# Players that a line-up takes in each category.
LINEUP_SLOTS = {"passing": 1, "rushing": 2, "receiving": 3}


def publish_feature_tables(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Scored facts, priors and panel of every category as catalog tables
    (``passing_processed_step1``, ``passing_recap``, ``passing_model_data``, ...),
    each replaced whole. Returns rows, players and seasons of each table, read
    back by name. Their files lie in ``out``, so a new session can publish again.

    Rows are scored and priors typed once: panels are built from the published facts."""
    base = out or output_dir(spark, "tables")
    tables = [f"{cat}_{step}" for cat in CATEGORIES for step in ("processed_step1", "recap", "model_data")]
    priors = materialize(weekly.priors(spark, data_dir))

    def save(name: str, table: DataFrame) -> None:
        table.write.mode("overwrite").format("parquet").option("path", f"{base}/{name}").saveAsTable(name)

    def publish(cat: str) -> None:
        save(f"{cat}_recap", priors.where(F.col("category") == cat.upper()))
        save(f"{cat}_processed_step1", weekly.scored_category(spark, data_dir, cat))
        how, measures, target = weekly.PANEL_SPECS[cat]
        save(f"{cat}_model_data", weekly.build_panel(spark.table(f"{cat}_processed_step1"), priors, cat, how, measures, target,
                                                     keep_rate=cat == "passing"))

    run_concurrently({cat: (lambda c=cat: publish(c)) for cat in CATEGORIES})
    discard(priors)
    return reduce(DataFrame.unionByName, [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("player_id").alias("players"),
                              F.min("season").alias("first_season"), F.max("season").alias("last_season"))
        .select(F.lit(name).alias("table_name"), "*") for name in tables])


def projected_total_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's forecasts of a week added up over the categories, beside
    the points actually scored.

    Panels are stored once; models are fitted on them and saved, and the
    forecasts come from the stored panels and the saved models."""
    folder = scratch_path(spark, "panels")
    panels = run_concurrently({cat: (lambda c=cat: STORED_PANELS[c](spark, data_dir, f"{folder}/{c}"))
                               for cat in STORED_PANELS})
    designs = {cat: models.category_design_of(p, cat) for cat, p in panels.items()}
    coefs = models.final_coefficients(spark, data_dir, designs=designs)
    models.save_coefficients_json(models.coefficient_rows(spark, coefs), f"{folder}/models")
    forecasts = models.predictions(spark, data_dir, panels, f"{folder}/models")
    return forecasts.groupBy(*models.KEYS).agg(
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.sum("pred_points").alias("projected_total"), F.sum("points").alias("actual_total"))


def best_lineups(totals: DataFrame, slots: dict[str, int] | None = None) -> DataFrame:
    """Per season and week the line-up with the greatest projected total that
    fills every slot; weeks without a full line-up have no row.

    Of players with the same categories only the best can be chosen, as many as
    there are slots, so that each week has a few dozen candidates."""
    slots = slots or LINEUP_SLOTS
    names, limits = list(slots), tuple(slots.values())
    rank = F.row_number().over(Window.partitionBy("season", "week", "categories")
                               .orderBy(F.desc("projected_total"), "player_id"))
    candidates = totals.withColumn("_rank", rank).where(F.col("_rank") <= sum(limits)).drop("_rank")

    def choose(week: pd.DataFrame) -> pd.DataFrame:
        # Best (projected, actual, players) for every number of slots filled.
        best = {(0,) * len(names): (0.0, 0.0, ())}
        for p in week.sort_values("player_id").itertuples():
            before = list(best.items())
            for filled, (projected, actual, players) in before:
                for k in (names.index(c) for c in p.categories if c in slots):
                    more = (*filled[:k], filled[k] + 1, *filled[k + 1:])
                    total = projected + p.projected_total
                    if more[k] <= limits[k] and (more not in best or total > best[more][0]):
                        best[more] = (total, actual + p.actual_total, (*players, p.player_id))
        if limits not in best:
            return pd.DataFrame(columns=["season", "week", "players", "projected", "actual"])
        projected, actual, players = best[limits]
        return pd.DataFrame({"season": [week.season.iloc[0]], "week": [week.week.iloc[0]],
                             "players": [sorted(players)], "projected": [projected], "actual": [actual]})

    return candidates.groupBy("season", "week").applyInPandas(
        choose, "season int, week int, players array<long>, projected double, actual double")


def weekly_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best line-up of every week by projected totals, and what it scored."""
    return best_lineups(projected_total_points(spark, data_dir))
