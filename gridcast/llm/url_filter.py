"""Allow or block web pages by URL.

Rules give a host (with all its subdomains) and the start of a path; the longest
that fits decides. For other pages the link graph decides per host: trust
spreads along links from hosts that rules mostly allow (personalised PageRank),
distrust spreads against the links from hosts that rules mostly block, because a
host that links to bad ones is suspect. Hosts with more distrust than trust are
blocked if enough of their links to other hosts lead to bad ones, directly or over
further hosts; a few bad links among many do not block a host.

Everything is DataFrame expressions. Links are summed up by pair of hosts before
the first iteration, so that their number follows the web's hosts, not its pages.

Defined cases: a NULL URL, or one without ``://``, has an empty host and path,
fits no rule and is allowed; NULL html has no links; repeated rows are judged
alike and their links count again.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import discard, materialize

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the path, query, fragment or end; ASCII in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")),
                       string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def rules_table(spark: SparkSession, block: list[str], allow: list[str]) -> DataFrame:
    """Rules written as ``host/path``, as a table with their verdicts."""
    rows = [(r, "block") for r in block] + [(r, "allow") for r in allow]
    return spark.createDataFrame(rows, "rule string, verdict string")


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` with its ``rules``, longest first; of two verdicts for the same rule, block."""
    cut = F.instr("rule", "/")
    parts = rules.select("rule", "verdict", F.when(cut > 0, F.expr("substring(rule, 1, instr(rule, '/') - 1)"))
                         .otherwise(F.col("rule")).alias("domain"),
                         F.when(cut > 0, F.expr("substring(rule, instr(rule, '/'))")).otherwise("").alias("start"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    entry = F.struct(F.length("rule").alias("size"), (F.col("verdict") == "block").alias("blocks"), "rule", "start", "verdict")
    return (hosts.select("host", F.explode(domains).alias("domain")).join(parts, "domain")
            .groupBy("host").agg(F.sort_array(F.collect_set(entry), asc=False).alias("rules")))


def host_links(pages: DataFrame, html: str) -> DataFrame:
    """Links by pair of hosts (``source``, ``target``, ``n``). A relative link stays on its host."""
    link = F.explode(F.regexp_extract_all(F.col(html), F.lit(LINK), F.lit(1)))
    found = pages.select("host", link.alias("link"))
    target = F.when(F.col("link").startswith("//"), host_of(F.concat(F.lit("http:"), "link"))).otherwise(
        F.when(F.col("link").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), host_of(F.col("link"))).otherwise(F.col("host")))
    return (found.select(F.col("host").alias("source"), target.alias("target"))
            .filter("source <> '' and target <> ''").groupBy("source", "target").agg(F.count("*").alias("n")))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 20,
           stored_every: int = 5) -> DataFrame:
    """Personalised PageRank of ``seeds`` (kind, host, seed) over ``links`` (kind,
    source, target, part), for all kinds at once: ``kind``, ``host``, ``score``."""
    total = seeds.groupBy("kind").agg(F.sum("seed").alias("all"))
    base = materialize(seeds.join(total, "kind").select("kind", "host", (F.col("seed") / F.col("all")).alias("seed")))
    scores, held = base.withColumnRenamed("seed", "score"), None
    for k in range(1, rounds + 1):
        passed = (links.join(scores.withColumnRenamed("host", "source"), ["kind", "source"])
                  .select("kind", F.col("target").alias("host"), (damping * F.col("part") * F.col("score")).alias("score")))
        given = base.select("kind", "host", ((1 - damping) * F.col("seed")).alias("score"))
        scores = passed.unionAll(given).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if k % stored_every == 0 or k == rounds:
            scores, before = materialize(scores), held
            if before is not None:
                discard(before)
            held = scores
    discard(base)
    return scores


def judge_urls(pages: DataFrame, rules: DataFrame, keys: list[str], url: str = "url", html: str = "html",
               damping: float = 0.85, rounds: int = 20, min_distrust: float = 0.5,
               min_bad_links: float = 0.1) -> DataFrame:
    """``keys`` of every page with ``host``, ``path``, ``rule``, ``verdict``
    (``allow`` or ``block``) and its host's ``trust`` and ``distrust``. Without a
    rule, a host is blocked whose distrust is more than ``min_distrust`` of both, and
    that leads to bad hosts as much as if ``min_bad_links`` of its links went to one."""
    parsed = pages.select(*keys, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    hosts = materialize(parsed.filter("host <> ''").groupBy("host").agg(F.count("*").alias("n")))
    by_host = materialize(rules_by_host(hosts, rules))
    fits = F.filter("rules", lambda r: F.col("path").startswith(r["start"]))
    judged = parsed.join(by_host, "host", "left").withColumn("fit", F.get(fits, F.lit(0)))

    def share(verdict: str) -> Column:
        return F.avg((F.coalesce(F.col("fit.verdict"), F.lit("")) == verdict).cast("double"))

    ruled = judged.filter("rules is not null").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    seeds = (ruled.select("host", F.explode(F.create_map(F.lit("trust"), F.col("trust"), F.lit("distrust"), F.col("distrust")))
                          .alias("kind", "seed")).filter("seed > 0.5"))
    links = materialize(host_links(pages.select(host_of(F.col(url)).alias("host"), html), html))
    both = links.select(F.lit("trust").alias("kind"), "source", "target", "n").unionAll(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "n"))
    out = both.groupBy("kind", "source").agg(F.sum("n").alias("all"))
    parts = materialize(both.join(out, ["kind", "source"]).select("kind", "source", "target", (F.col("n") / F.col("all")).alias("part")))
    # The same distrust, but a host takes it on by the share of its own links that lead there.
    away = links.filter("source <> target")
    leads = away.join(away.groupBy("source").agg(F.sum("n").alias("all")), "source").select(
        F.lit("exposure").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), (F.col("n") / F.col("all")).alias("part"))
    bad = seeds.filter("kind = 'distrust'")
    n_bad = bad.agg(F.sum("seed")).first()[0] or 0.0
    scores = spread(parts.unionByName(leads), seeds.unionByName(bad.withColumn("kind", F.lit("exposure"))), damping, rounds)
    discard(links, parts, hosts)
    standing = scores.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k)
                                            for k in ("trust", "distrust", "exposure")])
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    # One step to a bad host has a weight of damping * (1 - damping).
    exposed = F.col("exposure") * n_bad >= min_bad_links * damping * (1 - damping)
    by_links = F.when((distrust > min_distrust * (trust + distrust)) & exposed, "block").otherwise("allow")
    return judged.join(standing, "host", "left").select(
        *keys, "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), by_links).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))
