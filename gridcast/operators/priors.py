"""Prior-season recaps typed into one prior per player, category and season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.text import parse_number
from gridcast.operators.current import latest_by

# Season length used to turn season totals into per-game rates. The recap's
# games-played column is deliberately not used: per-game priors divide by a
# fixed 16-game season.
SEASON_GAMES = 16.0

PRIOR_COLUMNS = ["category", "player_id", "season", "for_season", "yds_game", "tds", "ints",
                 "fums", "rate", "td_per_game", "int_per_game", "fum_per_game", "ppg"]


def recap_ppg(category: str | F.Column, yds_game, tds, ints, fums) -> F.Column:
    """Prior points per game: PASSING 0.04*yds/g + (4*td - int)/16, others
    0.1*yds/g + (6*td - fum)/16; NULL if an input is NULL."""
    g = F.lit(SEASON_GAMES)
    passing = F.lit(0.04) * yds_game + (F.lit(4.0) * tds - ints) / g
    other = F.lit(0.1) * yds_game + (F.lit(6.0) * tds - fums) / g
    cat = F.lit(category) if isinstance(category, str) else category
    return F.when(cat == "PASSING", passing).otherwise(other)


def typed_priors(recaps: DataFrame) -> DataFrame:
    """One typed prior per (category, season, player_id).

    Keeps the row with the latest ``loaded_at``, then the lowest page, then the
    greatest ``source_url``; ``for_season`` is the season the prior serves."""
    df = (recaps.select("category", "season", "player_id", "page", "source_url", "loaded_at",
                        "yds_per_game", "td", "ints", "fum", "rate")
          .where(F.col("player_id").isNotNull())
          .withColumn("category", F.upper(F.trim("category"))))
    cur = latest_by(df, ["category", "season", "player_id"],
                    ["loaded_at", -F.col("page"), "source_url"])
    is_pass = F.col("category") == "PASSING"
    null = F.lit(None).cast("double")
    typed = cur.select(
        "category", "player_id", "season", (F.col("season") + 1).alias("for_season"),
        parse_number("yds_per_game").alias("yds_game"),
        parse_number("td").alias("tds"),
        F.when(is_pass, parse_number("ints")).otherwise(null).alias("ints"),
        F.when(is_pass, null).otherwise(parse_number("fum")).alias("fums"),
        F.when(is_pass, parse_number("rate")).otherwise(null).alias("rate"),
    )
    g = F.lit(SEASON_GAMES)
    return typed.select(
        *PRIOR_COLUMNS[:9],
        (F.col("tds") / g).alias("td_per_game"),
        (F.col("ints") / g).alias("int_per_game"),
        (F.col("fums") / g).alias("fum_per_game"),
        recap_ppg(F.col("category"), F.col("yds_game"), F.col("tds"), F.col("ints"),
                  F.col("fums")).alias("ppg"),
    )
