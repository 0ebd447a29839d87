"""Mix a corpus's sources to target weights.

Raising the sources' token shares to an exponent below one (a temperature above
one) lifts small sources. The exponent isn't given but found by bisection: the
mixture reaches a wanted evenness, and no source is repeated more often than
allowed. The weights then become documents: a source's documents have fixed
random places, whole passes take all of them, and the last pass takes blocks in
that order up to the token budget, cutting only its last block by document.

Everything is DataFrame expressions. Documents are joined to a table with a row
for each source and never gathered by source.

Defined cases: documents without a source form a source of their own; a source
without a token is kept once; repeated rows share a place and are taken
together; an empty table gives an empty mixture; columns named like an added one
are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import discard, materialize

# Scripts that write words without spaces between them; their characters count one by one.
UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
# Runs of letters, of digits and of other signs: the units that tokenizers cut text into first.
PRE_TOKEN = (rf"[A-Za-z[\p{{L}}\p{{M}}&&[^{UNSPACED}]]]+|\p{{N}}+|[\p{{L}}\p{{M}}]|[^\s\p{{L}}\p{{M}}\p{{N}}]+")


def bisect(holds, low: float = 0.0, high: float = 1.0, steps: int = 20) -> float:
    """The point between ``low``, where ``holds`` is true, and ``high``, where it
    needn't be, up to which it is; ``high`` if it holds there."""
    if holds(high):
        return high
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if holds(middle) else (low, middle)
    return low


def tempered(exponent: float) -> Column:
    # In an array the exponent is data, so each step of a search runs the same code.
    return F.pow("share", F.get(F.array(F.lit(exponent)), F.lit(0)))


def choose_exponent(shares: DataFrame, evenness: float, max_copies: float, budget: float) -> float:
    """The largest exponent at which the weights have ``evenness`` of the entropy
    of equal weights; or, if that would repeat a source more than ``max_copies``
    times, the smallest that doesn't. ``budget`` is relative to the corpus."""

    def mixture(exponent: float) -> tuple[float, float]:
        w = tempered(exponent)
        total, mass, most, n = shares.agg(
            F.sum(w), F.sum(w * F.ln(w)), F.max(w / F.col("share")), F.count("*")).first()
        return (math.log(total) - mass / total) / math.log(n) if n > 1 else 1.0, budget * most / total

    if not shares.head(1):
        return 1.0
    even = bisect(lambda x: mixture(x)[0] >= evenness)
    if mixture(even)[1] <= max_copies:
        return even
    return 1 - bisect(lambda x: mixture(1 - x)[1] <= max_copies, 0.0, 1 - even)


def group(source: str) -> Column:
    """The source in a struct: unlike plain NULLs, structs of NULL are equal in joins."""
    return F.struct(F.col(source).alias("name"))


def place(keys: list[str], seed: int) -> Column:
    """A document's place in its source, from 0 to 1."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) / float(1 << 52)


def plan_mixture(sized: DataFrame, evenness: float, max_copies: float, budget: float,
                 block_tokens: int) -> DataFrame:
    """For each ``source`` of ``sized`` (source, place, tokens): its ``share``,
    ``weight``, whole passes (``copies``) and the place up to which its documents
    are taken once more (``upto``)."""
    totals = sized.groupBy("source").agg(F.sum("tokens").alias("total"))
    totals = materialize(totals.filter("total > 0").coalesce(1))
    corpus = totals.agg(F.sum("total")).first()[0] or 0
    shares = totals.withColumn("share", F.col("total") / F.lit(float(corpus or 1)))
    weight = tempered(choose_exponent(shares, evenness, max_copies, budget))
    mass = shares.agg(F.sum(weight)).first()[0] or 1.0
    quota = F.col("weight") * F.lit(float(budget * corpus))
    quotas = (shares.withColumn("weight", weight / F.lit(mass))
              .withColumn("copies", F.floor(quota / F.col("total") + 1e-9))
              .withColumn("rest", F.greatest(F.lit(0.0), quota - F.col("copies") * F.col("total")))
              .withColumn("blocks", F.ceil(F.col("total") / block_tokens)))
    placed = sized.join(quotas, "source").select(
        "source", "place", "tokens", "rest", F.floor(F.col("place") * F.col("blocks")).alias("block"))
    # Sum up blocks in order, then the documents of the block in which the rest ends.
    in_order = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    last = (placed.groupBy("source", "block").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
            .withColumn("before", F.sum("n").over(in_order) - F.col("n"))
            .filter("before <= rest and rest < before + n").select("source", "block", "before"))
    by_place = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (placed.join(last, ["source", "block"])
            .withColumn("reached", F.col("before") + F.sum("tokens").over(by_place))
            .filter("reached > rest").groupBy("source").agg(F.min("place").alias("upto")))
    plan = materialize(quotas.join(cuts, "source", "left").select(
        "source", "share", "weight", "copies", F.coalesce("upto", F.lit(0.0)).alias("upto")).coalesce(1))
    discard(totals)
    return plan


def mix_sources(docs: DataFrame, keys: list[str], source: str = "source", text: str = "text",
                evenness: float = 0.9, max_copies: float = 4.0, budget: float = 1.0,
                block_tokens: int = 1_000_000, seed: int = 17) -> DataFrame:
    """``docs`` in the mixture: every row as often as it is taken, with
    ``mix_copy`` (from 1), ``mix_weight`` (its source's) and ``mix_order``, which
    puts the blocks of each pass in a random order of its own.

    ``budget`` is the mixture's size relative to the corpus, in pre-tokens."""
    tokens = F.coalesce(F.regexp_count(text, F.lit(PRE_TOKEN)), F.lit(0)).cast("long")
    sized = materialize(docs.select(group(source).alias("source"), place(keys, seed).alias("place"), tokens.alias("tokens")))
    plan = plan_mixture(sized, evenness, max_copies, budget, block_tokens).select(
        F.col("source").alias("_mix_source"), F.col("weight").alias("mix_weight"),
        F.col("copies").alias("_mix_whole"), F.col("upto").alias("_mix_upto"))
    discard(sized)
    more = (F.col("_mix_place") < F.col("_mix_upto")).cast("long")
    copies = F.when(F.col("_mix_whole").isNull(), 1).otherwise(F.col("_mix_whole") + more).cast("int")
    rest = [c for c in docs.columns if c not in ("mix_copy", "mix_weight", "mix_order")]
    joined = docs.select(*rest).withColumn("_mix_place", place(keys, seed)).join(
        plan, group(source) == F.col("_mix_source"), "left")
    block = F.floor(F.col("_mix_place") * 1024)
    return (joined.withColumn("_mix_copies", copies).filter("_mix_copies > 0")
            .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))))
            .withColumn("mix_order", F.xxhash64(F.lit(seed), "mix_copy", source, block))
            .select(*rest, "mix_copy", "mix_weight", "mix_order"))
