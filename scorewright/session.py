"""Session settings and the shared working folder.

Jobs that cut lineage, keep model versions or hold streaming checkpoints write under
the folder the cluster names in ``spark.checkpoint.dir``. The library never picks a
machine-local folder itself: when the setting is missing it raises, and only local
tools (tests, benchmarks) set their own.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings a scorecard session should run with: AQE re-plans joins and splits skew,
# and streaming deduplication state (a watermark's worth of ledger ids) lives in
# RocksDB on local disk instead of executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "scorewright", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``); raises when unset."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark).rstrip("/"), "scorewright", purpose, uuid.uuid4().hex)


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and continue from the stored copy.

    Used before a table is scanned several times (ranks, medians, quartiles), so
    each pass reads stored rows instead of recomputing the upstream joins, and a
    lost executor costs a re-read, not a recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run independent driver-side steps in threads so their Spark jobs overlap.

    Each step usually ends in a small ``collect``; Spark schedules the jobs of all
    steps together. Results come back in the order of ``steps``.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


PUBLISHED_MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_state(spark: SparkSession, path: str) -> tuple | None:
    """Time, size and number of files of a path, which change when it is replaced; None if absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    held = fs.getContentSummary(p)
    return fs.getFileStatus(p).getModificationTime(), held.getLength(), held.getFileCount()


def publish_root(spark: SparkSession, root: str) -> str:
    """A new, empty version folder under ``root`` for one run's output.

    Output is never written over: each run writes its own version folder and marks it
    complete with :func:`mark_published`; readers take the newest complete version, so a
    rerun replaces what readers see without deleting earlier output.
    """
    import datetime as dt

    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"


def mark_published(spark: SparkSession, version: str) -> None:
    """Mark a version folder complete (written last)."""
    fs, marker = _fs(spark, f"{version}/{PUBLISHED_MARKER}")
    fs.create(marker, False).close()


def latest_published(spark: SparkSession, root: str) -> str:
    """The newest complete version folder under ``root``."""
    fs, base = _fs(spark, root)
    if not fs.exists(base):
        raise FileNotFoundError(root)
    done = sorted(
        s.getPath().getName()
        for s in fs.listStatus(base)
        if s.isDirectory() and s.getPath().getName().startswith("version=") and fs.exists(s.getPath().suffix(f"/{PUBLISHED_MARKER}"))
    )
    if not done:
        raise FileNotFoundError(f"no complete version under {root}")
    return f"{root.rstrip('/')}/{done[-1]}"
