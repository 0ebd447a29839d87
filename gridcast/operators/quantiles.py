"""Exact and approximate quantiles per group.

Exact quantiles never sort a whole group in one task. A first pass builds a
mergeable quantile sketch per group (``percentile_approx``, combined
map-side) and takes, for each wanted level q, a bracket of values whose
ranks lie safely below and above q·(n-1). A second pass counts exactly the
rows under each bracket and keeps only the rows inside it (about
2·margin·n rows, plus ties). Those are counted per distinct value and
ranked, and the order statistics are read off with the exact offsets, then
linearly interpolated. Nothing is collected to the driver.

The brackets are stored, so that Spark knows how few they are and sends them to the
rows; joined in any other way, all rows of a group would be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import materialize


def value_ranks(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Distinct non-null values per group with their count ``c``, first and
    last 0-based position ``start``/``end`` in sorted order, and the group
    size ``n``."""
    freq = (df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy(*keys).orderBy(F.col(value))
    cum = F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (freq.withColumn("end", cum - 1)
            .withColumn("start", F.col("end") - F.col("c") + 1)
            .withColumn("n", F.sum("c").over(Window.partitionBy(*keys))))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, levels: dict[str, float],
                    accuracy: int = 10000, margin: float | None = None,
                    method: str = "band") -> DataFrame:
    """Per group: ``n`` and, for each name -> q, the q quantile linearly
    interpolated between order statistics at 0-based position q*(n-1).

    ``method='band'`` (any data): ``accuracy`` sizes the sketch that
    brackets each order statistic (rank error about n/accuracy); ``margin``
    (default 10/accuracy) widens the bracket beyond that error, so the band
    always holds the wanted ranks. ``method='distinct'``: ranks every
    distinct value of a group at once; two stages instead of six, and right
    when the value domain is bounded whatever the row count (fantasy points
    and their season totals lie on a 0.02 grid over a fixed range)."""
    if method == "distinct":
        return distinct_value_quantiles(df, keys, value, levels)
    if method != "band":
        raise ValueError("method must be 'band' or 'distinct'")
    margin = 10.0 / accuracy if margin is None else margin
    names = list(levels)
    v = (df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
         .select(*keys, F.col(value).cast("double").alias("__v")))
    # Bracket half-widths: the sketch margin, doubled until it spans [0, 1].
    # A group takes the narrowest one covering its sketch error plus two
    # ranks (2/n), so small groups get wide (still small) brackets.
    ladder = [margin * 2 ** i for i in range(64) if margin * 2 ** (i - 1) < 1.0]
    probes = sorted({min(max(q + s * d, 0.0), 1.0) for q in levels.values() for d in ladder
                     for s in (-1, 1)})
    stats = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                 F.percentile_approx("__v", probes, accuracy).alias("__b"))
    need = F.lit(2.0) / F.col("n") + F.lit(margin)
    bounds = {}
    for k, q in levels.items():
        lo, hi = F.lit(float("-inf")), F.lit(float("inf"))
        for d in reversed(ladder):
            lo_d = F.lit(float("-inf")) if q - d <= 0 else F.col("__b")[probes.index(q - d)]
            hi_d = F.lit(float("inf")) if q + d >= 1 else F.col("__b")[probes.index(q + d)]
            lo = F.when(F.lit(d) >= need, lo_d).otherwise(lo)
            hi = F.when(F.lit(d) >= need, hi_d).otherwise(hi)
        bounds[k] = (lo, hi)
    stats = materialize(stats.select(*keys, "n", *[e.alias(f"__{side}_{k}") for k, (lo, hi) in bounds.items()
                                                   for side, e in (("lo", lo), ("hi", hi))]))
    joined = v.join(stats, keys)
    below = joined.groupBy(*keys).agg(*[
        F.count(F.when(F.col("__v") < F.col(f"__lo_{k}"), 1)).alias(f"__below_{k}")
        for k in names])
    # A row joins the band of every level whose bracket holds it.
    in_band = F.array_compact(F.array(*[
        F.when((F.col("__v") >= F.col(f"__lo_{k}")) & (F.col("__v") <= F.col(f"__hi_{k}")),
               F.lit(k)) for k in names]))
    band = joined.select(*keys, "__v", F.explode(in_band).alias("__level"))
    ranks = value_ranks(band, keys + ["__level"], "__v")
    per_level = F.array(*[F.struct(F.lit(k).alias("__level"), F.col(f"__below_{k}").alias("__below"),
                                   F.lit(float(q)).alias("__q")) for k, q in levels.items()])
    targets = stats.select(*keys, "n").join(below, keys).select(*keys, "n", F.inline(per_level))
    pos = F.col("__q") * (F.col("n") - 1)
    targets = targets.select(*keys, "n", "__level", (F.floor(pos) - F.col("__below")).alias("__i0"),
                             (F.ceil(pos) - F.col("__below")).alias("__i1"),
                             (pos - F.floor(pos)).alias("__f"))
    j = ranks.drop("n").join(targets, keys + ["__level"])
    picked = j.groupBy(*keys, "__level").agg(
        F.max("n").alias("n"), F.max("__f").alias("__f"),
        F.max(F.when((F.col("start") <= F.col("__i0")) & (F.col("__i0") <= F.col("end")),
                     F.col("__v"))).alias("__lo"),
        F.max(F.when((F.col("start") <= F.col("__i1")) & (F.col("__i1") <= F.col("end")),
                     F.col("__v"))).alias("__hi"))
    value_col = F.col("__lo") + F.col("__f") * (F.col("__hi") - F.col("__lo"))
    wide = picked.groupBy(*keys).agg(
        F.max("n").alias("n"),
        *[F.max(F.when(F.col("__level") == k, value_col)).alias(k) for k in names])
    return wide.select(*keys, F.col("n").cast("bigint").alias("n"), *names)


def distinct_value_quantiles(df: DataFrame, keys: list[str], value: str,
                             levels: dict[str, float]) -> DataFrame:
    """Exact interpolated quantiles from the ranks of each group's distinct
    values (see ``exact_quantiles``)."""
    ranks = value_ranks(df, keys, value)
    aggs = [F.max("n").alias("n")]
    for name, q in levels.items():
        pos = F.lit(float(q)) * (F.col("n") - 1)
        for tag, idx in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            aggs.append(F.max(F.when((F.col("start") <= idx) & (idx <= F.col("end")),
                                     F.col(value))).alias(f"__{tag}_{name}"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"__f_{name}"))
    g = ranks.groupBy(*keys).agg(*aggs)
    return g.select(*keys, F.col("n").cast("bigint").alias("n"), *[
        (F.col(f"__lo_{k}") + F.col(f"__f_{k}") * (F.col(f"__hi_{k}") - F.col(f"__lo_{k}")))
        .alias(k) for k in levels])


def approx_quantiles(df: DataFrame, keys: list[str], value: str, levels: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Per group and level: an input value whose rank is within about
    1/accuracy of q*n (Greenwald-Khanna sketch, merged map-side), and the
    exact count ``n``. One row per (group, q)."""
    v = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    g = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [float(q) for q in levels], accuracy).alias("__vals"))
    qs = F.array(*[F.lit(float(q)) for q in levels])
    z = g.select(*keys, "n", F.arrays_zip(qs.alias("q"), F.col("__vals").alias("value")).alias("z"))
    return z.select(*keys, F.explode("z").alias("e"), "n").select(
        *keys, F.col("e.q").alias("q"), "n", F.col("e.value").alias("value"))
