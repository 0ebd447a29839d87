"""Session helpers: a tuned local session for tests and small runs, and the
shared folders that jobs write to."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.gridcast.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "gridcast") -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Whether all tasks run in this process, so that its own disk is shared."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that all executors share for intermediate data
    (``spark.checkpoint.dir`` or the context's checkpoint folder).

    Only a local session may go without one: it gets a private temporary
    folder. On a cluster such a folder would exist on one machine only, so a
    missing setting is an error there."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    path = tempfile.mkdtemp(prefix="gridcast-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def output_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """Folder for a job's stored tables.

    ``base`` wins; else the ``spark.gridcast.output.dir`` setting; else a
    ``gridcast`` folder inside the session's warehouse directory, which a
    cluster points at shared storage."""
    root = base or spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        wh = spark.conf.get("spark.sql.warehouse.dir")
        root = wh.rstrip("/") + "/gridcast"
    return root.rstrip("/") + "/" + name


# Folders that scratch_path() handed out in this process, with their sessions.
_scratch: dict[str, SparkSession] = {}


def scratch_path(spark: SparkSession, label: str = "table") -> str:
    """A new folder name under the shared checkpoint folder. ``discard``
    removes it; whatever is left goes when the process ends."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{root}/gridcast-{label}-{uuid.uuid4().hex}"
    if not _scratch:
        atexit.register(_discard_rest)
    _scratch[path] = spark
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the cluster's checkpoint folder and
    return it read back: later passes (iterations, sweeps, scoring) read the
    stored rows instead of recomputing their lineage, and a lost executor
    costs a re-read, not a recomputation. Pass the result to ``discard`` once
    nothing reads it any more."""
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.mode("errorifexists").parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    stored._gridcast_path = path
    return stored


def scratch_folders() -> set[str]:
    """Tables and folders of this process that nobody discarded yet."""
    return set(_scratch)


def discard(*stored: DataFrame | str) -> None:
    """Remove tables or folders made by ``materialize`` or ``scratch_path`` in
    this process; anything else is left alone."""
    for item in stored:
        path = item if isinstance(item, str) else getattr(item, "_gridcast_path", None)
        spark = _scratch.pop(path, None)
        if spark is not None:
            jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)


def _discard_rest() -> None:
    for path in list(_scratch):
        try:
            discard(path)
        except Exception:  # the JVM may be gone already
            _scratch.clear()


def run_concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent pieces of driver work (each submits its own Spark jobs)
    from a small thread pool, so the scheduler can fill the task slots one
    job leaves idle with the stages of another. Results keep the keys' order;
    the first failure is raised."""
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}
