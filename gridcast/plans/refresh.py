"""Fetching and the end-to-end weekly cycle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.text import strip_space
from gridcast.functions.urls import url_int_param, url_param, url_part
from gridcast.operators.linear import linear_predictor
from gridcast.operators.priors import typed_priors
from gridcast.operators.scoring import score_category
from gridcast.plans import models
from gridcast.plans.page_priors import priors_of, resolved_totals
from gridcast.plans.pages import latest_ok_pages, request_checks, weekly_page_rows
from gridcast.plans.weekly import PANEL_SPECS, build_panel
from gridcast.session import materialize, output_dir, run_concurrently
from gridcast.sources import fetch
from gridcast.sources.files import path_exists, source_tag
from gridcast.sources.parsed_pages import latest_page_rows
from gridcast.sources.storage import overwrite_partitions, store
from gridcast.sources.tables import CATEGORIES, STAT_COLUMNS, all_weekly, read_table, weekly_table


def fetch_pages(spark: SparkSession, data_dir: str, fetcher=None) -> DataFrame:
    """Fetch every requested page: valid requests go over the network (a
    bounded pool per task), invalid ones are recorded with the reason."""
    checked = request_checks(read_table(spark, data_dir, "page_requests"))
    fetched = fetch.fetch_pages(checked.where("valid"), fetcher)
    rejected = checked.where(~F.col("valid")).select(
        F.col("request_id").alias("page_id"), "url", F.current_timestamp().alias("fetched_at"),
        F.lit(None).cast("int").alias("status"), F.lit(None).cast("string").alias("html"),
        F.concat(F.lit("invalid request: "), F.array_join("reasons", ", ")).alias("error"))
    return fetched.unionByName(rejected)


# ------------------------------------------------------------ weekly cycle

def page_facts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Newest weekly pages as staged rows per category (the shape of the
    weekly tables), loaded at their fetch time."""
    latest = latest_ok_pages(read_table(spark, data_dir, "stat_pages"), "/weekly")
    # Every category reads the rows, and more than once.
    rows = materialize(weekly_page_rows(latest_page_rows(spark, data_dir, latest), extra=["player_id", "url", "fetched_at"]))
    out = {}
    for cat in CATEGORIES:
        r = rows.where(F.col("category") == cat)
        out[cat] = r.select("season", F.col("week").cast("string").alias("week"), "name", "team",
                            "opp", "score", *[strip_space(c).alias(c) for c in STAT_COLUMNS[cat]], "player_id",
                            F.col("url").alias("source_url"),
                            F.col("fetched_at").alias("loaded_at"))
    return out


def known_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed priors of the stored recaps and, for players without one, of fetched pages."""
    stored = typed_priors(read_table(spark, data_dir, "season_recaps"))
    fetched = priors_of(resolved_totals(spark, data_dir))
    return stored.unionByName(fetched.join(stored, ["category", "season", "player_id"], "left_anti"))


def current_models(spark: SparkSession, data_dir: str, path: str, retrain: bool) -> dict[str, dict[str, float]]:
    """The category models saved at ``path``, trained first if there are none."""
    if retrain or not path_exists(spark, path):
        coefs = models.coefficient_rows(spark, models.final_coefficients(spark, data_dir))
        models.save_coefficients_json(coefs, path)
    return models.saved_coefficients(spark, path)


def weekly_refresh(spark: SparkSession, data_dir: str, out: str | None = None,
                   weeks: int = 18, retrain: bool = False) -> DataFrame:
    """The weekly cycle: the newest fetched pages become staged facts next to
    the stored ones, their seasons are scored again and the newest season's panels
    rebuilt, and each player of that season gets a forecast for the week after its
    newest (none after the last). Scores, panels and forecasts are stored by season and
    category. Seasons without new pages are neither read nor written.

    Forecasts come from the models saved beside the results; ``retrain`` fits them anew."""
    base = out or output_dir(spark, f"weekly_refresh/{source_tag(data_dir)}")
    fresh = page_facts(spark, data_dir)
    # A handful of numbers: the seasons that pages were fetched for.
    touched = sorted({r.season for f in fresh.values() for r in f.select("season").distinct().collect() if r.season is not None})
    schema = "category string, player_id long, season int, week int, pred_points double"
    if not touched:
        return spark.createDataFrame([], schema)
    in_touched = F.col("season").isin(touched)
    scored = run_concurrently({c: (lambda c=c: materialize(score_category(
        weekly_table(spark, data_dir, c).where(in_touched).unionByName(fresh[c], allowMissingColumns=True), c)))
        for c in CATEGORIES})
    prior = materialize(known_priors(spark, data_dir).where(F.col("for_season").isin(touched)))
    coefs = current_models(spark, data_dir, f"{base}/models", retrain)
    newest, played = max((tuple(r) for r in (s.agg(F.max(F.struct("season", "week")).alias("m")).select("m.*").first()
                                            for s in scored.values()) if r[0] is not None), default=(0, 0))

    def forecast(cat: str) -> DataFrame:
        s = scored[cat]
        overwrite_partitions(s.withColumn("category", F.lit(cat)), f"{base}/scores/{cat}", ["season", "category"])
        # One open row per player for the next week of the season.
        last = s.where(F.col("season") == newest).groupBy("player_id", "season").agg(
            F.max_by("name", "week").alias("name"), F.max_by("team", "week").alias("team"))
        nxt = last.where(F.lit(played < weeks)).withColumns({"category": F.lit(cat), "week": F.lit(played + 1)})
        rows = s.where(F.col("season") == newest).unionByName(nxt, allowMissingColumns=True)
        how, measures, target = PANEL_SPECS[cat]
        panel = materialize(build_panel(rows, prior, cat, how, measures, target))
        overwrite_partitions(panel.withColumn("category", F.lit(cat)), f"{base}/panels/{cat}", ["season", "category"])
        open_rows = panel.where(F.col("week") == played + 1).withColumn(target, F.lit(0.0))
        design, _, _ = models.category_design_of(open_rows, cat)
        pred = linear_predictor(coefs[cat])
        return design.select(F.lit(cat).alias("category"), "player_id", "season", "week",
                             (pred if cat == "passing" else F.exp(pred) - 1.0).alias("pred_points"))

    forecasts = run_concurrently({c: (lambda c=c: forecast(c)) for c in CATEGORIES})
    result = materialize(reduce(DataFrame.unionByName, forecasts.values()))
    overwrite_partitions(result, f"{base}/forecasts", ["season", "category"])
    return result.select("category", "player_id", "season", "week", "pred_points")


def refetch_manifest(spark: SparkSession, data_dir: str, weeks: int = 17) -> DataFrame:
    """Weekly leader pages still to fetch for every season the requests cover:
    the first result page of each season, week and category and all later ones
    that were requested, if they have no successful fetch, and whether they were
    never requested or requested and not (yet) fetched."""
    req = request_checks(read_table(spark, data_dir, "page_requests")).where("valid")
    seasons = req.select(F.try_parse_url("url", F.lit("QUERY"), F.lit("season"))
                         .try_cast("int").alias("season")).where("season IS NOT NULL")
    manifest = fetch.weekly_manifest(seasons, weeks).withColumn("cat", F.lower("category"))
    page_key = ["season", "week", "cat", "page"]

    def key(df: DataFrame) -> DataFrame:
        u = F.trim("url")
        return df.select(
            F.try_parse_url(u, F.lit("QUERY"), F.lit("season")).try_cast("int").alias("season"),
            F.try_parse_url(u, F.lit("QUERY"), F.lit("week")).try_cast("int").alias("week"),
            F.lower(F.try_parse_url(u, F.lit("QUERY"), F.lit("showCategory"))).alias("cat"),
            F.coalesce(F.try_parse_url(u, F.lit("QUERY"), F.lit("page")).try_cast("int"),
                       F.lit(1)).alias("page")).distinct()

    fetched = key(read_table(spark, data_dir, "stat_pages")
                  .where((F.col("status") == 200) & F.col("html").isNotNull()))
    asked = key(req.select("url")).withColumn("asked", F.lit(True))
    pages = (manifest.select("season", "week", "cat", F.lit(1).alias("page"))
             .union(asked.select(*page_key)).distinct())
    todo = (manifest.join(pages, ["season", "week", "cat"])
            .withColumn("url", F.concat("url", F.lit("&page="), "page"))
            .withColumn("name", F.concat("name", F.lit("_p"), "page"))
            .join(fetched, page_key, "left_anti").join(asked, page_key, "left"))
    return todo.select("season", "week", "category", "url", "name",
                       F.when(F.col("asked"), "not fetched").otherwise("never requested")
                       .alias("reason"))


TOTALS_CATEGORIES = ("PASSING", "RUSHING", "RECEIVING")


def named_totals_pages(urls: DataFrame, *flags: F.Column) -> DataFrame:
    """Season, category and page of every ``url`` that names a season-totals
    page, with further columns."""
    u = F.trim("url")
    category = F.upper(url_param(u, "statisticCategory"))
    named = urls.select(url_int_param(u, "season").alias("season"), category.alias("category"),
                        url_int_param(u, "page").alias("page"), *flags,
                        F.lower(url_part(u, "PROTOCOL")).isin("http", "https").alias("_web"),
                        (F.length(url_part(u, "HOST")) > 0).alias("_host"),
                        (url_part(u, "PATH") == "/categorystats").alias("_path"))
    return (named.where(F.col("_web") & F.col("_host") & F.col("_path")
                        & F.col("category").isin(*TOTALS_CATEGORIES))
            .dropna(subset=["season", "page"]).drop("_web", "_host", "_path"))


def recap_fetch_manifest(spark: SparkSession, data_dir: str, n_pages: int = 3,
                         out: str | None = None) -> DataFrame:
    """Season-totals pages that the priors of every known season need, whether
    each was requested, and whether it is already fetched or loaded. The pages
    not done are stored as the next crawl's manifest."""
    yes, no = F.lit(True), F.lit(False)
    fetches = read_table(spark, data_dir, "stat_pages").select("url", "status", F.col("html").isNotNull().alias("body"))
    u = F.trim("url")
    crawled = (fetches.where(url_part(u, "PATH") == "/weekly")
               .select(url_int_param(u, "season").alias("season")).dropna())
    seasons = all_weekly(spark, data_dir, ["season"]).select("season").union(crawled).distinct()
    needed = fetch.paged_manifest(seasons.select((F.col("season") - 1).alias("season")), n_pages,
                                  TOTALS_CATEGORIES)
    fetched = F.coalesce((F.col("status") == 200) & F.col("body"), no)
    # Flags of each page are merged map-side, so repeated URLs cost nothing.
    seen = reduce(DataFrame.unionByName, [
        needed.select("season", "category", "page", yes.alias("wanted"), no.alias("requested"), no.alias("done")),
        named_totals_pages(read_table(spark, data_dir, "page_requests"),
                           yes.alias("wanted"), yes.alias("requested"), no.alias("done")),
        named_totals_pages(fetches, yes.alias("wanted"), no.alias("requested"), fetched.alias("done")),
        named_totals_pages(read_table(spark, data_dir, "season_recaps").select(F.col("source_url").alias("url")),
                           no.alias("wanted"), no.alias("requested"), yes.alias("done")),
    ])
    pages = seen.groupBy("season", "category", "page").agg(
        *[F.max(c).alias(c) for c in ("wanted", "requested", "done")]).where("wanted")
    url = F.format_string(fetch.TOTALS_URL, "season", "category", "page")
    listed = materialize(pages.select("season", "category", "page", url.alias("url"), "requested", "done"))
    store(listed.where("not done"), out or output_dir(spark, "recap_manifest"))
    return listed
