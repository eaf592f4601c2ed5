"""Row-level changes as pure DataFrame functions.

These are the keyed merge, update and delete statements of a table format,
restated over plain DataFrames: each returns the new table contents and
leaves storing them to ``paddock.sinks``.  Keys match null-safely, so a NULL
key is an ordinary value and never silently duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_frame(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(k).alias(prefix + k) for k in keys])


def _match(left: DataFrame, right: DataFrame, keys: Sequence[str],
           prefix: str) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[prefix + k])
        cond = c if cond is None else cond & c
    return cond


def anti_join_keys(target: DataFrame, source: DataFrame,
                   keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is absent from the source (null-safe)."""
    s = _key_frame(source, keys, "_s_").dropDuplicates()
    return target.join(s, _match(target, s, keys, "_s_"), "left_anti")


def semi_join_keys(target: DataFrame, source: DataFrame,
                   keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is present in the source (null-safe)."""
    s = _key_frame(source, keys, "_s_").dropDuplicates()
    return target.join(s, _match(target, s, keys, "_s_"), "left_semi")


def upsert_rows(target: DataFrame, source: DataFrame,
                keys: Sequence[str]) -> DataFrame:
    """Replace target rows that share a key with the source; insert the rest.

    Never deletes.  The source must hold one row per key.
    """
    return anti_join_keys(target, source, keys).unionByName(
        source.select(*target.columns))


def upsert_columns(target: DataFrame, source: DataFrame,
                   keys: Sequence[str],
                   on_update: Mapping[str, Column],
                   on_insert: Mapping[str, Column]) -> DataFrame:
    """Column-wise merge.

    A matched key sets only the ``on_update`` columns (expressions over
    the source, referenced as ``src.<col>``) and keeps the others; an
    unmatched source row is inserted with the ``on_insert`` columns and
    NULL elsewhere.  Unmatched target rows stay as they are.
    """
    t = target.alias("tgt")
    s = source.alias("src").withColumn("_in_src", F.lit(True))
    t = t.withColumn("_in_tgt", F.lit(True))
    cond = None
    for k in keys:
        c = F.col(f"tgt.{k}").eqNullSafe(F.col(f"src.{k}"))
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "full_outer")
    in_t = F.coalesce(F.col("_in_tgt"), F.lit(False))
    in_s = F.coalesce(F.col("_in_src"), F.lit(False))
    out = []
    for name in target.columns:
        dtype = target.schema[name].dataType
        old = F.col(f"tgt.{name}")
        upd = on_update.get(name)
        ins = on_insert.get(name, F.lit(None))
        if name in keys:
            val = F.when(in_t, old).otherwise(F.col(f"src.{name}"))
        else:
            val = (F.when(in_t & in_s, upd if upd is not None else old)
                   .when(in_t, old)
                   .otherwise(ins))
        out.append(val.cast(dtype).alias(name))
    return joined.select(*out)


def insert_missing(target: DataFrame, source: DataFrame,
                   keys: Sequence[str]) -> DataFrame:
    """Insert-only merge: source rows whose key the target lacks."""
    missing = anti_join_keys(source.select(*target.columns), target, keys)
    return target.unionByName(missing)


def update_where(target: DataFrame, predicate: Column,
                 assignments: Mapping[str, Column]) -> DataFrame:
    """Rewrite columns where the predicate is true, from the old values."""
    cond = F.coalesce(predicate, F.lit(False))
    return target.withColumns({
        name: F.when(cond, expr).otherwise(F.col(name))
        .cast(target.schema[name].dataType)
        for name, expr in assignments.items()})


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; NULL keeps the row."""
    return target.where(~F.coalesce(predicate, F.lit(False)))
