"""Keyed state after a sequence of drops, computed in one pass.

Applying drops one by one with "last write wins" upserts leaves, for each
key, the row of the latest drop that loaded it.  These operators state that
final table declaratively, so reports over "the table after all drops" run
as a single shuffle instead of replaying every drop through storage.  The
storing pipeline (``paddock.plans.pipeline``) gives the same rows; tests
check the two against each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.entities import DROP_COL, Entity
from paddock.operators.dedupe import HELD_COL, mark_conflicts, partition_by, split_marked


def upto(df: DataFrame, last_drop: str | None) -> DataFrame:
    """Rows of drops up to and including ``last_drop`` (all when None)."""
    if last_drop is None:
        return df
    return df.where(F.col(DROP_COL) <= F.lit(last_drop))


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   extra_order: Sequence[Column] = ()) -> DataFrame:
    """Row of the latest drop per key ("last write wins").

    ``row_number() = 1`` lets Spark cut each key to one row per task before
    the shuffle, so a key repeated across many drops is thinned map-side.
    """
    tie_break = [F.col(c).asc_nulls_last() for c in df.columns
                 if c not in keys and c != DROP_COL]
    w = Window.partitionBy(*keys).orderBy(F.col(DROP_COL).desc(),
                                          *extra_order, *tie_break)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def last_loaded(clean: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row of the latest drop per key, of rows that hold one per key and drop.

    Takes the order in which cleaning leaves the rows, so they are not sorted again.
    """
    newest = F.max(DROP_COL).over(Window.partitionBy(*keys))
    return clean.withColumn("_newest", newest).where(F.col(DROP_COL).eqNullSafe(F.col("_newest"))).drop("_newest")


def mark_drop_rows(raw: DataFrame, entity: Entity, place: str | None = None,
                   partitions: int | None = None, gathered: bool = False) -> DataFrame:
    """Distinct rows of each drop, with ``_held`` true on those it must hold back.

    Exact repeats count once.  Results keep the lowest ``resultId`` per race
    and driver; the other entities hold back keys that arrive with
    differing rows in one drop.

    The rows are partitioned once, and every per-key step after that (including
    ``last_loaded``) runs without another exchange.  ``place`` names a column that
    follows from the key: the rows are then partitioned by it, ready to be stored so.
    Tables that are combined later need the same number of ``partitions``; by default
    it follows from the size of the rows.  Rows that are ``gathered`` by the first of
    these columns already are not shuffled.
    """
    keys = [place, *entity.raw_keys] if place else list(entity.raw_keys)
    lowest = entity.extra.get("keep_lowest")
    if not lowest:
        return mark_conflicts(raw, keys, partitions=partitions, gathered=gathered)
    others = [c for c in raw.columns if c not in keys and c != DROP_COL
              and c != lowest]
    w = Window.partitionBy(*keys, DROP_COL).orderBy(
        F.col(lowest).asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in others])
    rows = raw if gathered else partition_by(raw, keys[0], partitions)
    return (rows.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn").withColumn(HELD_COL, F.lit(False)))


def clean_drop_rows(raw: DataFrame, entity: Entity,
                    partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``(clean, held)``: one clean row per key and drop, and the rows held back."""
    return split_marked(mark_drop_rows(raw, entity, partitions=partitions))


def effective_drops(fact_drops: Sequence[str], dim_drops: Sequence[str]
                    ) -> list[tuple[str, str]]:
    """For each fact drop, the dimension drop that is loaded at that time.

    A drop without rows for a dimension keeps the previous table, so the
    dimension in force at drop D is its latest drop at or before D.  Works
    on the (short) lists of drop dates only.
    """
    dims = sorted(dim_drops)
    out = []
    for d in sorted(fact_drops):
        before = [x for x in dims if x <= d]
        if before:
            out.append((d, before[-1]))
    return out
