"""Weakly supervised document quality.

Simple rules each vote a document good (1), bad (-1) or abstain (0). How far a
rule can be trusted is not set by hand: expectation-maximisation over the vote
patterns of the whole corpus estimates how often each rule casts each vote on
good documents and on those with each kind of fault, and every document gets the posterior probability
that it is good. A document is kept at a posterior of at least ``min_quality``
unless it fails one of two base limits (too short, too repetitive).

Everything is DataFrame expressions. Statistics are computed where a document
lies, without a shuffle; only counts per vote pattern (at most 3 ** rules rows)
are gathered.

Defined cases: a NULL or blank text has no words and fails the base limits;
repeated rows are judged alike; an empty table gives an empty table; columns
named like an added one are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.session import discard, materialize

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5
VOTES = (-1, 0, 1)
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutters",
              "n_upper")


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five consecutive words found twice or more."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def covered(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        starts = _let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: (x["g"] == F.get(s, k - 1)["g"])
                     | (x["g"] == F.get(s, k + 1)["g"])), lambda x: x["i"])))
        # A start covers five words, or those up to the next start if that is nearer.
        return F.aggregate(starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
                           lambda a, i: F.struct(i.alias("last"),
                                                 (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
                           lambda a: a["n"])

    some = _let(_let(hashes, windows), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(some)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the statistics that the rules read: words, code points in
    words, markup symbols, repeated lines, words in repeated five-word windows,
    words that repeat the one before and upper-case letters."""
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    by_words = _let(F.filter(F.split(t, SPACES), lambda w: w != ""), lambda w: F.struct(
        F.size(w).alias("n"), _repeated_words(w).alias("repeated"),
        F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).alias("stutters")))
    return (docs.withColumn("_words", by_words).withColumns({
        "n_words": F.col("_words.n").cast("long"),
        "word_chars": F.length(F.regexp_replace(t, SPACES, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(t, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("_words.repeated").cast("long"),
        "n_stutters": F.col("_words.stutters").cast("long"),
        "n_upper": F.length(F.regexp_replace(t, r"\P{Lu}+", "")).cast("long")}).drop("_words"))


def base_failed() -> Column:
    """The limits that no vote can outweigh."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """Votes over the statistics: 1 good, -1 bad, 0 abstain. Rules that look for
    one fault abstain where they don't find it: that a text isn't all markup
    says little about it otherwise."""
    words, never = F.col("n_words"), F.lit(False)

    def share(name: str, of: Column = words) -> Column:
        return F.try_divide(F.col(name), of)

    return {
        "length": _vote(words >= 20, words < 10),
        "word_length": _vote(share("word_chars").between(3, 9), ~share("word_chars").between(2, 12)),
        "capitals": _vote(share("n_upper", F.col("word_chars")) < 0.1,
                          share("n_upper", F.col("word_chars")) > 0.3),
        "symbols": _vote(never, share("n_symbols") > 0.1),
        "lines": _vote(never, share("n_dup_lines") > 0.03),
        "repetition": _vote(never, share("n_repeat_words") > 0.2),
        "stutter": _vote(never, share("n_stutters") > 0.2),
    }


def estimate_votes(patterns: DataFrame, n_rules: int, rounds: int = 12,
                   tolerance: float = 1e-3) -> list[list[float]]:
    """Expectation-maximisation over vote patterns (``votes``, and ``n``
    documents with them).

    The hidden kinds of document are the good ones and, for every rule, those
    with the fault that the rule looks for: most bad documents have one fault,
    which the other rules don't see. A rule that misfires shows as votes that
    the good kind explains as well. First, patterns without a bad vote are taken
    as good and the others as the fault of the rules that voted bad.

    Returns for each kind its log share, then the log probability of each vote
    (bad, abstain, good) of each rule."""
    bad = F.filter(F.transform("votes", lambda v, j: F.when(v < 0, j)), lambda j: j.isNotNull())
    kinds = F.array(F.when(F.size(bad) == 0, 0.95).otherwise(0.05), *[
        F.when(F.size(bad) == 0, 0.05 / n_rules)
        .otherwise(F.when(F.array_contains(bad, j), 0.95 / F.size(bad)).otherwise(0.0))
        for j in range(n_rules)])
    table: list[list[float]] = []
    for _ in range(rounds):
        counted = (patterns.coalesce(1).select("n", kinds.alias("kinds"), F.posexplode("votes").alias("rule", "vote"))
                   .groupBy("rule", "vote")
                   .agg(*[F.sum(F.col("n") * F.get("kinds", F.lit(c))).alias(f"k{c}")
                          for c in range(n_rules + 1)]).collect())
        if not counted:
            return [[0.0] * (1 + 3 * n_rules)] * (n_rules + 1)
        seen = {(r["rule"], r["vote"]): r for r in counted}
        sizes = [sum(r[f"k{c}"] for r in counted) / n_rules for c in range(n_rules + 1)]
        new = []
        for c, size in enumerate(sizes):
            row = [math.log((size + 0.01) / (sum(sizes) + 0.01 * len(sizes)))]
            row += [math.log(((seen[j, v][f"k{c}"] if (j, v) in seen else 0) + 0.01) / (size + 0.03))
                    for j in range(n_rules) for v in VOTES]
            new.append(row)
        moved = max((abs(math.exp(a) - math.exp(b)) for x, y in zip(new, table) for a, b in zip(x, y)),
                    default=1.0)
        table, kinds = new, kind_shares(new)
        if moved < tolerance:
            break
    return table


def kind_shares(table: list[list[float]]) -> Column:
    """Posterior probability of each kind given ``votes``."""
    rows = ", ".join(f"array({', '.join(f'{x!r}D' for x in row)})" for row in table)
    last = (len(table[0]) - 1) // 3 - 1
    logs = (f"transform(array({rows}), row -> aggregate(sequence(0, {last}), row[0], "
            "(sum, rule) -> sum + row[2 + 3 * rule + votes[rule]]))")
    return _let(F.expr(logs), lambda x: _let(F.transform(x, lambda v: F.exp(v - F.array_max(x))), lambda e:
                F.transform(e, lambda v: v / F.aggregate(e, F.lit(0.0), lambda s, y: s + y))))


def score_quality(docs: DataFrame, keys: list[str], text: str = "text",
                  rules: dict[str, Column] | None = None, min_quality: float = 0.5) -> DataFrame:
    """``keys`` of every document with its statistics, ``base_failed``,
    ``kept``, ``quality`` (posterior) and ``votes`` (in the order of ``rules``)."""
    votes = F.array(*[v.cast("int") for v in (rules or default_rules()).values()])
    narrow = docs.select(*keys, F.col(text).alias("_text"))
    voted = materialize(text_statistics(narrow, "_text").drop("_text").withColumn("votes", votes))
    patterns = materialize(voted.groupBy("votes").agg(F.count("*").alias("n")).coalesce(1))
    table = estimate_votes(patterns, len(rules or default_rules()))
    discard(patterns)
    return (voted.withColumn("base_failed", base_failed())
            .withColumn("quality", F.get(kind_shares(table), F.lit(0)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_quality))
            .select(*keys, *STATISTICS, "base_failed", "kept", "quality", "votes"))
