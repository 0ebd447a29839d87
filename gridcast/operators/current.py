"""Current versions of staged rows.

Staged tables repeat rows and restate corrected ones with a later load time.
The current row of a key is picked with a grouped ``max`` over a struct whose
leading fields are the ordering, so Spark combines map-side before the
shuffle: a key repeated a billion times costs one partial row per task, and
no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.urls import url_week


def latest_by(df: DataFrame, keys: list[str], order: list[Column | str],
              names: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest (NULL
    sorts lowest). Ties on the order are broken by the remaining columns, so
    the pick is deterministic. ``order`` may hold expressions (e.g. ``-page``
    for "lowest page wins")."""
    rest = [c for c in df.columns if c not in keys]
    order_cols = [(F.col(o) if isinstance(o, str) else o).alias(f"__o{i}")
                  for i, o in enumerate(order)]
    # A column that orders the rows is carried once, in its place in the order.
    place = {o: f"__o{i}" for i, o in enumerate(order) if isinstance(o, str) and o in rest}
    others = [c for c in rest if c not in place]
    picked = F.max(F.struct(*order_cols, *[F.col(c).alias(f"__c_{c}") for c in others]))
    out = df.groupBy(*keys).agg(picked.alias("__w"))
    cols = [F.col(k) for k in keys] + [F.col(f"__w.{place.get(c, f'__c_{c}')}").alias(c) for c in rest]
    out = out.select(*cols)
    if names is not None:
        out = out.select(*names)
    return out


def current_weekly_rows(raw: DataFrame) -> DataFrame:
    """Current row of each (player_id, season, week) of one weekly table.

    The week comes from the row's own ``source_url`` (the stored week column
    is not trusted); rows without a resolved player are left out. The latest
    ``loaded_at`` wins, then the greatest ``source_url``, then ``yds`` text,
    then the other columns of ``raw`` in order. Project ``raw`` to the
    columns a job needs first: the pick carries all of them."""
    df = (raw.where(F.col("player_id").isNotNull())
          .withColumn("week", url_week("source_url")))
    return latest_by(df, ["player_id", "season", "week"],
                     ["loaded_at", "source_url", "yds"])
