"""Rebuilding race results from the current dimensions.

Weekly upserts leave old race results as they were written, so a renamed
team keeps its old name there and a late reference never joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import jobs
from paddock.plans.pipeline import Layout
from paddock.plans.presentation import (RACE_RESULT_COLUMNS, DropState, constructor_standings,
                                        driver_standings, widen_results)
from paddock.plans.quality import changed_columns
from paddock.session import new_work_root
from paddock.sinks.tables import read_table, write_full_refresh

KEYS = ["race_id", "driver_id"]


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Keys that were added, removed or changed, with the changed columns' names."""
    before = old.select(*keys, *[F.col(c).alias(f"old_{c}") for c in columns], F.lit(True).alias("_old"))
    after = new.select(*keys, *[F.col(c).alias(f"new_{c}") for c in columns], F.lit(True).alias("_new"))
    both = before.join(after, list(keys), "full")
    kind = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
            .otherwise("changed"))
    changed = both.select(*keys, kind.alias("change_type"),
                          changed_columns("old_", "new_", columns).alias("changed_columns"))
    is_change = F.col("change_type") == "changed"
    return (changed.where(~is_change | (F.size("changed_columns") > 0))
            .withColumn("changed_columns", F.when(is_change, F.col("changed_columns"))))


def republish(spark: SparkSession, state: DropState, layout: Layout) -> DataFrame:
    """Replace the stored race results and both standings; return what changed."""
    path = layout.table("race_results")
    new = widen_results(state.fact("results"), *(state.dimension(n) for n in (
        "races", "circuits", "drivers", "constructors")), state.clock)
    columns = [c for c in RACE_RESULT_COLUMNS if c not in (*KEYS, "created_date")]
    changes = write_full_refresh(spark, table_changes(read_table(spark, path), new, KEYS, columns),
                                 f"{new_work_root(spark, 'republished')}/changes")
    current = write_full_refresh(spark, new, path, ["race_year"])
    for name, standings in (("driver_standings", driver_standings),
                            ("constructor_standings", constructor_standings)):
        write_full_refresh(spark, standings(current), layout.table(name), ["race_year"])
    return changes


def republish_race_results(spark: SparkSession, root: str) -> DataFrame:
    """What a rebuild changes in the race results stored after all drops."""
    state = jobs.drop_state(spark, root)
    layout = Layout(new_work_root(spark, "republish"))
    write_full_refresh(spark, state.race_results(), layout.table("race_results"), ["race_year"])
    return republish(spark, state, layout)
