import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridcast.plans import weekly
from gridcast.session import materialize
from gridcast.sources.tables import read_table
from gridcast.streaming import panels


def _split_copy(src_dir, dst_dir, names, parts):
    """Copy tables as folders of ``parts`` files each, so a stream sees them
    arrive as several files; returns the written file paths per table."""
    written = {}
    for name in names:
        t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
        folder = os.path.join(dst_dir, f"{name}.parquet")
        os.makedirs(folder)
        step = -(-t.num_rows // parts)
        written[name] = []
        for i in range(parts):
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            written[name].append((path, t.slice(i * step, step)))
    return written


def _write(files, upto):
    for path, table in files[:upto]:
        if not os.path.exists(path):
            pq.write_table(table, path)


def test_streamed_panels_equal_a_full_rebuild(spark, odd, tmp_dir):
    names = ["passing_weekly", "rushing_weekly", "receiving_weekly"]
    data, out = os.path.join(tmp_dir, "data"), os.path.join(tmp_dir, "out")
    files = _split_copy(odd, data, names, 3)
    shutil.copy(os.path.join(odd, "season_recaps.parquet"), data)
    for name in names:  # the last part first: earlier weeks are late rows
        _write(files[name][::-1], 1)
    panels.stream_feature_panels(spark, data, out)
    for name in names:
        _write(files[name], 3)
    got = panels.stream_feature_panels(spark, data, out, max_files_per_trigger=1)
    jobs = {"passing": weekly.passing_panel, "rushing": weekly.rushing_panel, "receiving": weekly.receiving_panel}
    for category, job in jobs.items():
        target = weekly.PANEL_SPECS[category][2]
        want = job(spark, odd).withColumnRenamed(target, "points")
        columns = [c for c in got.columns if c in want.columns]
        rows = lambda df: sorted(map(str, df.select(*columns).collect()))
        own = got.where(F.col("category") == category)
        assert rows(own) == rows(want) and own.count() > 0
        assert own.select(*[F.count(c) for c in got.columns if c not in columns and c != "category"]).first() == tuple(
            0 for c in got.columns if c not in columns and c != "category")


def test_a_first_batch_is_not_stored_twice(spark, odd, tmp_dir, monkeypatch):
    kept = []
    monkeypatch.setattr(panels, "materialize", lambda df: kept.append(df.columns) or materialize(df))
    first = panels.stream_feature_panels(spark, odd, os.path.join(tmp_dir, "out"))
    assert first.count() > 0 and len(kept) == 1  # the priors
