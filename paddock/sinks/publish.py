"""Publishing staged files: written once, moved into place by rename.

A writer stages new files in a hidden folder inside the table's folder.  To
publish them it first records the moves in a small file, then moves the
replaced files or partitions aside and the staged ones in.  If a job dies in
between, the record is still there, and the next reader or writer finishes the
moves before it looks at the table.  So a table holds its old rows until all
new ones are written, and is never lost.

Replaced files of this run are removed once the new ones are in place.  Files of
earlier runs stay in the table's ``_superseded`` folder, for the storage's own
clean-up rules: the library deletes nothing that it didn't make in the same run.

Renames are cheap on file systems such as HDFS; one writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

PLAN, DONE, SUPERSEDED = "_publish-", "_published-", "_superseded"

# Files and partition folders that this process published, by their full path.
_made: set[str] = set()


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it knows it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below a folder, if it exists."""
    fs, p = file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def is_data(name: str) -> bool:
    """Whether Spark reads a file or folder of this name as part of a table."""
    return not name.startswith((".", "_")) or (name.startswith("_") and "=" in name)


def data_names(spark: SparkSession, path: str) -> list[str]:
    """Data files and partition folders of a table, open publishing finished first."""
    names = child_names(spark, path)
    open_plans = [name for name in names if name.startswith(PLAN)]
    for plan in open_plans:
        _carry_out(spark, path, plan.removeprefix(PLAN))
    return [name for name in (child_names(spark, path) if open_plans else names) if is_data(name)]


def new_stage(path: str) -> str:
    """A hidden folder of the table for the files of one write."""
    return f"{path.rstrip('/')}/_stage-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, path: str, stage: str, replaced: Iterable[str],
            names: Iterable[str] | None = None) -> None:
    """Put the staged files and partitions in the place of the ``replaced`` ones.

    ``names`` are those to publish, if not all that are staged.
    """
    path = path.rstrip("/")
    fs, _ = file_system(spark, path)
    run = uuid.uuid4().hex[:12]
    staged = child_names(spark, stage) if names is None else names
    moves = {"stage": stage.removeprefix(f"{path}/"), "replaced": sorted(replaced),
             "new": [name for name in staged if is_data(name)]}
    _, draft = file_system(spark, f"{stage}/_moves")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(moves).encode()))
    out.close()
    fs.rename(draft, file_system(spark, f"{path}/{PLAN}{run}")[1])
    _carry_out(spark, path, run)
    _remove_own(spark, [stage, f"{path}/{DONE}{run}"])
    own = [name for name in moves["replaced"] if f"{path}/{name}" in _made]
    aside = f"{path}/{SUPERSEDED}/{run}"
    _remove_own(spark, [aside] if len(own) == len(moves["replaced"]) else [f"{aside}/{name}" for name in own])
    _made.difference_update(f"{path}/{name}" for name in moves["replaced"])
    _made.update(f"{path}/{name}" for name in moves["new"])


def set_aside(spark: SparkSession, folder: str) -> None:
    """Move everything in a folder to its ``_superseded`` folder."""
    names = [name for name in child_names(spark, folder) if name != SUPERSEDED]
    if not names:
        return
    fs, aside = file_system(spark, f"{folder}/{SUPERSEDED}/{uuid.uuid4().hex[:12]}")
    fs.mkdirs(aside)
    for name in names:
        _move(spark, f"{folder}/{name}", f"{aside}/{name}")
    _made.difference_update({made for made in _made if made.startswith(f"{folder.rstrip('/')}/")})


def _carry_out(spark: SparkSession, path: str, run: str) -> None:
    """Make the moves of a record; those already made are skipped."""
    fs, plan = file_system(spark, f"{path}/{PLAN}{run}")
    stream = fs.open(plan)
    moves = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    stream.close()
    stage, aside = f"{path}/{moves['stage']}", f"{path}/{SUPERSEDED}/{run}"
    gone, staged = set(child_names(spark, aside)), set(child_names(spark, stage))
    replaced = [name for name in moves["replaced"] if name not in gone]
    if replaced:
        fs.mkdirs(file_system(spark, aside)[1])
    new = set(moves["new"])
    for name in sorted(replaced, key=lambda name: name in new):
        _move(spark, f"{path}/{name}", f"{aside}/{name}")
        if name in staged and name in new:
            _move(spark, f"{stage}/{name}", f"{path}/{name}")
            staged.remove(name)
    for name in moves["new"]:
        if name in staged:
            _move(spark, f"{stage}/{name}", f"{path}/{name}")
    fs.rename(plan, file_system(spark, f"{path}/{DONE}{run}")[1])


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, old = file_system(spark, source)
    if not fs.rename(old, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not move {source} to {target}")


def remove_stage(spark: SparkSession, stage: str) -> None:
    """Remove what is left of a stage that this run wrote."""
    _remove_own(spark, [stage])


def _remove_own(spark: SparkSession, paths: Iterable[str]) -> None:
    """Remove files and folders that this module made in this run."""
    for path in paths:
        fs, p = file_system(spark, path)
        if fs.exists(p):
            fs.delete(p, True)
