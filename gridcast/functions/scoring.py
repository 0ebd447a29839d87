"""Fantasy scoring rules as Column expressions.

Points are a weighted sum of the week's stats plus a bonus when yards reach a
threshold. The weights are parameters, so one expression covers every
category and both the default and the as-written rule sets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScoringRule:
    """Weights per stat column, a yardage bonus and its threshold."""

    weights: tuple[tuple[str, float], ...]
    bonus: float
    threshold: float
    yards: str = "yds"


# Passing: 0.04 per yard, 4 per touchdown, -1 per interception and per
# fumble, 3 more at 300 yards or over.
PASSING = ScoringRule(weights=(("yds", 0.04), ("td", 4.0), ("ints", -1.0), ("fum", -1.0)),
                      bonus=3.0, threshold=300.0)
# Rushing and receiving: 0.1 per yard, 6 per touchdown, -1 per fumble, 3 more
# at 100 yards or over.
RUSH_REC = ScoringRule(weights=(("yds", 0.1), ("td", 6.0), ("fum", -1.0)),
                       bonus=3.0, threshold=100.0)
# The legacy two-term rule, whose fumble and bonus terms
# were lost to a line break: 0.1 per yard and 6 per touchdown only.
RUSH_REC_AS_WRITTEN = ScoringRule(weights=(("yds", 0.1), ("td", 6.0)), bonus=0.0,
                                  threshold=100.0)

DEFAULT_RULES = {"passing": PASSING, "rushing": RUSH_REC, "receiving": RUSH_REC}


def threshold_flag(c: Column | str, at: float) -> Column:
    """1 when the value reaches ``at`` (>=), 0 below it, NULL when the value is
    NULL or NaN (Spark orders NaN above every number, so it is cleared first)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("int")) \
        .when(x >= F.lit(float(at)), F.lit(1)).otherwise(F.lit(0))


def points(rule: ScoringRule) -> Column:
    """Weighted sum in rule order, then the bonus; NULL if an input is NULL.
    A weight of -1 is a subtraction, so the sum reads as the rule is written."""
    total = None
    for name, weight in rule.weights:
        c = F.col(name)
        if total is None:
            total = F.lit(float(weight)) * c
        elif weight == -1.0:
            total = total - c
        else:
            total = total + F.lit(float(weight)) * c
    if rule.bonus:
        total = total + F.lit(float(rule.bonus)) * threshold_flag(rule.yards, rule.threshold)
    return total
