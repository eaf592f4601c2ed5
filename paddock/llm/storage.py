"""Intermediate tables in the cluster's shared folder.

A stored table cuts the lineage of what reads it, is computed once, and
outlives lost executors.  Its file sizes are known to the planner, which then
broadcasts it below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it
above.  The folder named by ``spark.checkpoint.dir`` is the cluster's to clear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from paddock.session import new_work_root


def store(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame below the shared folder and return it as read from there."""
    path = new_work_root(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
