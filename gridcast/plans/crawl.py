"""A crawl replayed from an archive of responses, without a network.

The archive has a row for each GET of a URL, in order of its attempts. What a crawler
ends up with is worked out for all URLs at once: one aggregate finds the answer at which
it stops asking a URL, and a join for each permitted redirect follows the moved ones.
Page bodies stay out of these steps and are joined to the results at the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import materialize
from gridcast.sources.fetch import BUSY
from gridcast.sources.tables import read_table


def settle(responses: DataFrame, attempts: int) -> DataFrame:
    """For each ``url`` the first answer within ``attempts`` that isn't a busy server's,
    or else the last one; ``gets`` is how often the URL was asked."""
    busy = F.col("status").isNull() | F.col("status").isin(*BUSY)
    answer = F.struct("attempt", "response_id", "status", "location")
    found = responses.where(F.col("attempt") <= attempts).groupBy("url").agg(
        F.min(F.when(~busy, answer)).alias("firm"), F.max(answer).alias("last"))
    # A server that stays busy is asked to the end, also where the archive has no more answers.
    return found.select("url", F.coalesce("firm.attempt", F.lit(attempts)).alias("gets"), F.col("firm").isNull().alias("busy"),
                        F.coalesce("firm", "last").alias("answer")).select(
        "url", "gets", "busy", "answer.response_id", "answer.status", "answer.location")


def follow(urls: DataFrame, settled: DataFrame, redirects: int) -> DataFrame:
    """Where each ``url`` leads after at most ``redirects`` moves, with the GETs of the
    URLs on the way. One that is still moved after these runs in a circle or too far."""
    moves = settled.where("location IS NOT NULL").select(
        F.col("url").alias("final_url"), F.col("location").alias("next"), F.col("gets").alias("more"))
    at = urls.select("url", F.col("url").alias("final_url"), F.lit(0).alias("redirects"), F.lit(0).alias("gets"))
    for _ in range(redirects):
        at = at.join(moves, "final_url", "left").select(
            "url", F.coalesce("next", "final_url").alias("final_url"),
            (F.col("redirects") + F.col("next").isNotNull().cast("int")).alias("redirects"),
            (F.col("gets") + F.coalesce("more", F.lit(0))).alias("gets"))
    return at


def crawl(requests: DataFrame, responses: DataFrame, attempts: int = 4, redirects: int = 5) -> DataFrame:
    """Each request (``request_id``, ``url``) with the ``final_url`` it leads to, the
    number of ``redirects`` and ``gets`` it takes, the last ``status``, an ``outcome``
    and the ``html`` of fetched pages. Requests for one URL share its GETs.

    Outcomes: ``fetched``; ``refused`` (any other final status); ``busy`` to the last
    attempt; ``moved`` once more than allowed; ``silent``, with no answer on record."""
    settled = materialize(settle(responses, attempts))
    wanted = requests.select("request_id", F.trim("url").alias("url"))
    ends = follow(wanted.select("url").where("url IS NOT NULL").distinct(), settled, redirects)
    ends = ends.join(settled.withColumnsRenamed({"url": "final_url", "gets": "last_gets"}), "final_url", "left")
    outcome = (F.when(F.col("response_id").isNull(), "silent").when(F.col("busy"), "busy")
               .when(F.col("location").isNotNull(), "moved").when(F.col("status") == 200, "fetched").otherwise("refused"))
    ends = ends.withColumns({"outcome": outcome, "gets": F.col("gets") + F.coalesce("last_gets", F.lit(attempts))})
    bodies = responses.where("status = 200").select("response_id", F.col("body").alias("html"))
    return (wanted.join(ends, "url", "left").join(bodies, "response_id", "left")
            .select("request_id", "url", "final_url", "redirects", F.coalesce("gets", F.lit(0)).alias("gets"), "status",
                    F.coalesce("outcome", F.lit("silent")).alias("outcome"), "html"))


def replay_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page request as a crawler with retries and redirects would have answered it,
    replayed from the archived responses."""
    return crawl(read_table(spark, data_dir, "page_requests"), read_table(spark, data_dir, "page_responses"))
