"""Session settings and the shared work folder.

Jobs that store tables write under a *work root*.  On a cluster that is the
shared folder the cluster names in ``spark.checkpoint.dir``; the library
reads it from the session and never picks a machine-local folder itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that matter at any scale: adaptive execution re-plans joins and
# coalesces small shuffle partitions, skew-join handling splits hot keys,
# and a pinned UTC zone keeps instants stable across machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "paddock",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Inside, the session has another value of a setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Inside, the shuffle files of each query go when it ends.

    Otherwise they stay until the driver next collects garbage, and a chain of
    large writes holds the files of all of them.
    """
    with setting(spark, FREE_SHUFFLES, "true"):
        yield


OPEN_FILES, MOST_OPEN = "spark.sql.maxConcurrentOutputFileWriters", 32


@contextmanager
def written_unsorted(spark: SparkSession) -> Iterator[None]:
    """Inside, tasks write partitioned tables without sorting their rows by partition first.

    A task keeps the files of so many partitions open and sorts only the rows of
    further ones.  A sort would hold all its rows in memory, or spill them.
    """
    with setting(spark, OPEN_FILES, str(MOST_OPEN)):
        yield


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a job that stores tables must not
    fall back to a folder that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that store tables")
    return root.rstrip("/")


def new_work_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a storing job, under the shared root."""
    return f"{checkpoint_root(spark)}/paddock/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder of the session."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
