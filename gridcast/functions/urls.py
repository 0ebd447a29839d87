"""URL parameters of fetched pages and staged rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.functions.text import INTEGER_PATTERN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_param(url: Column | str, key: str) -> Column:
    """Raw value of a query parameter (first occurrence), NULL when absent or
    when the URL does not parse."""
    return F.try_parse_url(_col(url), F.lit("QUERY"), F.lit(key))


def url_part(url: Column | str, part: str) -> Column:
    """One component of a URL (PROTOCOL, HOST, PATH, QUERY, REF)."""
    return F.try_parse_url(_col(url), F.lit(part))


# The first ``week`` parameter of a URL's query (after '?', before '#').
QUERY_WEEK = r"^[^?#]*\?(?:[^#]*?&)??week=([^&#]*)"


def url_week(url: Column | str) -> Column:
    """The integer ``week`` parameter of a URL, NULL if absent or not an integer.

    Read with one regular expression over the query string: the same value
    ``try_parse_url(url, 'QUERY', 'week')`` gives for well-formed URLs, at a
    fraction of the cost of parsing every URL on hot paths."""
    u = _col(url)
    w = F.when(u.rlike(QUERY_WEEK), F.regexp_extract(u, QUERY_WEEK, 1))
    return F.when(w.rlike(INTEGER_PATTERN), w.try_cast("int"))


def url_int_param(url: Column | str, key: str) -> Column:
    v = url_param(url, key)
    return F.when(v.rlike(INTEGER_PATTERN), v.try_cast("int"))


# Category routing: ordered (category, URL substrings) rules, case-sensitive;
# a URL matching none is rushing.
CATEGORY_RULES = (
    ("passing", ("Passing", "PASSING")),
    ("receiving", ("Receiving", "RECEIVING")),
)
DEFAULT_CATEGORY = "rushing"


def category_from_url(url: Column | str, rules=CATEGORY_RULES,
                      default: str = DEFAULT_CATEGORY) -> Column:
    """Route a page to a category by the first rule whose substring the URL
    contains (case-sensitive), else ``default``."""
    u = _col(url)
    expr = None
    for category, needles in rules:
        cond = None
        for needle in needles:
            hit = u.contains(needle)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
