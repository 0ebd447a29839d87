"""Candidate models for passing points compared on seasons that they haven't seen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.linear import fit_logit, moments, ols_solve
from gridcast.plans.models import PASSING_TERMS, passing_design, shrunken_intercepts
from gridcast.session import materialize, run_concurrently

REGIME_AT = 5.0
RESULT = "season int, model string, n_train bigint, n_test bigint, rmse double, mae double"


def dot(beta: str) -> Column:
    """The design row's prediction by the coefficients in an array column."""
    return reduce(lambda total, t: total + F.get(beta, F.lit(t[0])) * F.col(t[1]), enumerate(PASSING_TERMS), F.lit(0.0))


def earlier_fits(design: DataFrame) -> list[tuple]:
    """For each season but the first its training rows and the coefficients of every model,
    fitted on earlier seasons only: ``ols``, and for the two-part model ``low``, ``high`` and
    ``logit``, or NULL where there is too little to fit.

    Least squares needs one aggregate over all rows: the moments of earlier seasons add up.
    The classifiers are independent and fitted side by side."""
    by_season = {k: m for k, m in moments(design.withColumn("high", F.col("y") >= REGIME_AT), "y", PASSING_TERMS,
                                          by=["season", "high"]).items()}
    seasons = sorted({s for s, _ in by_season})

    def solved(season: int, regimes: tuple) -> tuple[int, list[float] | None]:
        known = [m for (s, high), m in by_season.items() if s < season and high in regimes]
        n = sum(m.n for m in known)
        return n, [float(b) for b in ols_solve(reduce(lambda a, b: a + b, known))] if n >= len(PASSING_TERMS) else None

    def classifier(season: int) -> list[float] | None:
        rows = design.where(F.col("season") < season).withColumn("label", (F.col("y") >= REGIME_AT).cast("double"))
        fit = fit_logit(rows, "label", PASSING_TERMS)
        return [float(b) for b in fit.coef] if fit.converged else None

    least = {s: [solved(s, regimes) for regimes in ((False, True), (False,), (True,))] for s in seasons[1:]}
    two_part = [s for s, fits in least.items() if all(beta for _, beta in fits)]
    logits = run_concurrently({s: (lambda s=s: classifier(s)) for s in two_part})
    return [(s, fits[0][0], *(beta for _, beta in fits), logits.get(s)) for s, fits in least.items()]


def compare_passing_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-test of least squares (``ols``), least squares with a shrunken intercept for each
    player (``mixed``) and the two-part model (``two_part``): each season is predicted from
    all seasons before it. A later season never changes an earlier one's result."""
    design = materialize(passing_design(spark, data_dir))
    rows = earlier_fits(design)
    if not rows:
        return spark.createDataFrame([], RESULT)
    # A row for each season: small enough to broadcast at any size of the data.
    fits = F.broadcast(spark.createDataFrame(
        rows, "target int, n_train bigint, ols array<double>, low array<double>, high array<double>, logit array<double>"))
    targets = F.array(*[F.lit(r[0]) for r in rows])
    # Each row trains the player effects of all later seasons.
    training = design.withColumn("target", F.explode(F.filter(targets, lambda t: t > F.col("season"))))
    residuals = training.join(fits, "target").select("target", "player_id", (F.col("y") - dot("ols")).alias("resid"))
    effects = shrunken_intercepts(residuals.where("resid is not null"), "target").select(
        F.col("target").alias("season"), "player_id", "intercept")
    likely = 1.0 / (1.0 + F.exp(-dot("logit")))
    scored = (design.join(fits.withColumnRenamed("target", "season"), "season").join(effects, ["season", "player_id"], "left")
              .select("season", "n_train", *[(F.col("y") - p).alias(model) for model, p in (
                  ("ols", dot("ols")), ("mixed", dot("ols") + F.coalesce("intercept", F.lit(0.0))),
                  ("two_part", likely * dot("high") + (1.0 - likely) * dot("low")))]))
    errors = scored.unpivot(["season", "n_train"], ["ols", "mixed", "two_part"], "model", "e").where("e is not null")
    return errors.groupBy("season", "model", "n_train").agg(
        F.count("*").alias("n_test"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"), F.avg(F.abs("e")).alias("mae")
    ).select("season", "model", "n_train", "n_test", "rmse", "mae")
