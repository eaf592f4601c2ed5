"""Within-drop cleaning: exact repeats, conflicting keys, one row per key.

All operators partition once by the first key column, then do their work
without another exchange: Spark's hash partitioning on a subset of the
columns already clusters exact repeats and every finer grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.entities import DROP_COL


HELD_COL = "_held"

# Rows are sorted in memory after a shuffle, where they take about 25 times the bytes that they do in files.
# So many bytes in files fit there, also when a task gets two or three times its share, as buckets are dealt out
# unevenly.  Tables of a few partitions are left to the session's settings.
PARTITION_BYTES, FEW_PARTITIONS = 4 * 2**20, 16
# Up to so many partitions, a shuffle writes rows as they come; beyond, it sorts them and may spill.
MOST_PARTITIONS = 200


def sort_partitions(df: DataFrame) -> int | None:
    """How many partitions a large table needs to be sorted without spilling to disk.

    None for small tables and rows that are not read from files.
    """
    if not df.inputFiles():
        return None
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    count = min(size // PARTITION_BYTES, MOST_PARTITIONS)
    return count if count > FEW_PARTITIONS else None


def partition_by(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Bring the rows of a key together, in ``partitions`` or as many as their size asks for."""
    partitions = partitions or sort_partitions(df)
    return df.repartition(partitions, key) if partitions else df.repartition(key)


def mark_conflicts(df: DataFrame, keys: Sequence[str],
                   within: Sequence[str] = (DROP_COL,), partitions: int | None = None,
                   gathered: bool = False) -> DataFrame:
    """Distinct rows, with ``_held`` true where a key has differing rows in a drop.

    Every row is shuffled once, by the first key column, and sorted once.  Copies
    are then neighbours of equal rank, of which the first stays; a key has
    differing rows if one of them ranks after the first.  Later steps per key,
    and reports per race, reuse the partitioning and the order.  Rows that are
    ``gathered`` by that column already are not shuffled.
    """
    others = [c for c in df.columns if c not in (*keys, *within)]
    per_drop = Window.partitionBy(*keys, *within)
    ordered = per_drop.orderBy(*(others or keys))
    distinct = ((df if gathered else partition_by(df, keys[0], partitions))
                .withColumns({"_rn": F.row_number().over(ordered), "_rank": F.rank().over(ordered)})
                .where(F.col("_rn") == F.col("_rank")))
    return distinct.withColumn(HELD_COL, F.max("_rank").over(per_drop) > 1).drop("_rn", "_rank")


def split_marked(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows to load and rows held back."""
    return (marked.where(~F.col(HELD_COL)).drop(HELD_COL),
            marked.where(F.col(HELD_COL)).drop(HELD_COL))


def split_conflicts(df: DataFrame, keys: Sequence[str],
                    within: Sequence[str] = (DROP_COL,)
                    ) -> tuple[DataFrame, DataFrame]:
    """Separate clean keys from conflicting ones inside each drop.

    Exact repeats count once.  A key with two or more *different* rows in
    the same drop is held back: those distinct rows form the quarantine,
    and the key is loaded from that drop by neither of them.

    Returns ``(clean, quarantined)``.
    """
    return split_marked(mark_conflicts(df, keys, within))


def first_per_key(df: DataFrame, keys: Sequence[str],
                  order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in the given total order.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated keys are thinned map-side.
    """
    tie_break = [F.col(c).asc_nulls_last() for c in df.columns
                 if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order, *tie_break)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))
