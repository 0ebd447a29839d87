"""Typed, scored weekly facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.scoring import DEFAULT_RULES, ScoringRule, points, threshold_flag
from gridcast.functions.text import parse_number, strip_control
from gridcast.operators.current import current_weekly_rows

SCORED_COLUMNS = ["category", "player_id", "season", "week", "name", "team", "opp", "yds",
                  "td", "ints", "fum", "rate", "bonus_flag", "points"]


def score_rows(typed: DataFrame, rule: ScoringRule) -> DataFrame:
    """Add ``bonus_flag`` and ``points`` to typed rows (yds, td, ints, fum...)."""
    return typed.withColumns({
        "bonus_flag": threshold_flag(rule.yards, rule.threshold),
        "points": points(rule),
    })


def score_category(raw: DataFrame, category: str, rule: ScoringRule | None = None,
                   also: tuple[str, ...] = ()) -> DataFrame:
    """Current rows of one weekly table, cast and scored.

    Stat cells become doubles (junk becomes NULL); name, team and opponent
    lose control characters; ``ints`` and ``rate`` exist only for passing. ``also`` names
    further stat cells to keep."""
    rule = rule or DEFAULT_RULES[category]
    has = set(raw.columns)
    needed = ["player_id", "season", "source_url", "loaded_at", "name", "team", "opp", "yds",
              "td", "ints", "fum", "rate", *also]
    # Only the columns scoring reads reach the scan (and the current-row pick).
    cur = current_weekly_rows(raw.select(*[c for c in needed if c in has]))
    typed = cur.select(
        F.lit(category).alias("category"), "player_id", "season", "week",
        strip_control("name").alias("name"), strip_control("team").alias("team"),
        strip_control("opp").alias("opp"),
        *[(parse_number(c) if c in has else F.lit(None).cast("double")).alias(c)
          for c in ("yds", "td", "ints", "fum", "rate", *also)],
    )
    return score_rows(typed, rule).select(*SCORED_COLUMNS, *also)
