"""Column profiles: moments, exact and approximate quartiles, equal-width
histograms, shares and kernel densities, computed with grouped aggregates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.quantiles import exact_quantiles
from gridcast.session import materialize


def long_form(df: DataFrame, columns: list[str], name: str = "column",
              value: str = "value") -> DataFrame:
    """One row per (input row, column) with the column name and its value as
    double."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], columns, name, value)


def stored_long_form(df: DataFrame, columns: list[str]) -> DataFrame:
    """The numbers of ``columns`` in long form. What is stored is the wide form: a row
    becomes one for each column only on its way into an aggregate."""
    return long_form(materialize(df.select(*columns)), columns).where(F.col("value").isNotNull() & ~F.isnan("value"))


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column over non-null values: count, mean, sample deviation, min,
    exact interpolated quartiles and max.

    The columns are stored once as they are (the moments, the quantile sketch and
    the quantile band each read them), so the input's lineage runs once."""
    lf = stored_long_form(df, columns)
    mom = lf.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    qs = exact_quantiles(lf, ["column"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    out = mom.join(qs.drop("n"), "column")
    return out.select("column", "count", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "mean", "min", "q25", "q50", "q75", "max").select(
        "column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def histograms(df: DataFrame, columns: list[str], bins: int = 20) -> DataFrame:
    """Equal-width histogram of each column between its min and max, one row
    per (column, bin 1..bins) including empty bins; the maximum falls in the
    last bin and a constant column puts every value in bin 1. The columns are
    stored once: the edges and the counts both read them."""
    lf = stored_long_form(df, columns)
    stats = lf.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # One row per column: bounded by the number of columns profiled.
    binned = lf.join(F.broadcast(stats), "column").select(
        "column", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")) + 1,
                    F.lit(bins))).cast("int").alias("bin"))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("column", "lo", "width",
                        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["column", "bin"], "left")
    return out.select("column", "bin",
                      (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                      (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def shares(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value and their share of all labelled rows."""
    c = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return c.select(label, "rows", (F.col("rows") / total).alias("share"))


def kernel_density(df: DataFrame, keys: list[str], value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on ``points`` even grid points
    between the group's min and max, bandwidth s * n^(-1/5).

    Values are first counted per distinct value (map-side), then each
    distinct value meets the group's grid through a join on the group keys;
    the grid side is ``points`` rows per group and is broadcast. Work is
    grid size x distinct values, linear in the data."""
    v = df.where(F.col(value).isNotNull() & ~F.isnan(value)).select(*keys, F.col(value).alias("v"))
    # Counted once per distinct value and stored: the statistics and the
    # kernel sums both read these counts, not the input's lineage.
    freq = materialize(v.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c")))
    # Weighted moments from the value counts: n, mean and sample deviation.
    stats = freq.groupBy(*keys).agg(
        F.sum("c").alias("n"), (F.sum(F.col("c") * F.col("v")) / F.sum("c")).alias("mu"),
        F.min("v").alias("lo"), F.max("v").alias("hi"))
    dev = freq.join(stats.select(*keys, "mu"), keys).groupBy(*keys).agg(
        F.sum(F.col("c") * (F.col("v") - F.col("mu")) ** 2).alias("ss"))
    stats = stats.join(dev, keys).withColumn(
        "s", F.when(F.col("n") >= 2, F.sqrt(F.col("ss") / (F.col("n") - 1))))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    grid = stats.select(*keys, "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
                        .alias("k"), "lo", step.alias("step"))
    grid = grid.withColumn("x", F.col("lo") + F.col("k") * F.col("step"))
    z = (F.col("x") - F.col("v")) / F.col("h")
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    pairs = freq.join(F.broadcast(grid), keys).select(
        *keys, "k", "x", "n", "h", (F.col("c") * F.lit(inv_sqrt_2pi) * F.exp(-0.5 * z * z))
        .alias("kern"))
    g = pairs.groupBy(*keys, "k", "x", "n", "h").agg(F.sum("kern").alias("ksum"))
    return g.select(*keys, F.col("k").cast("int").alias("k"), "x",
                    (F.col("ksum") / (F.col("n") * F.col("h"))).alias("density"))
