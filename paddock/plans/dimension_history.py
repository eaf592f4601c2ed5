"""Past states of the dimensions, with the drops between which each was valid."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.entities import DIMENSIONS, DROP_COL, ENTITIES, Entity
from paddock.operators.state import clean_drop_rows
from paddock.plans.ingest import shape
from paddock.session import new_work_root
from paddock.sinks import tables
from paddock.sources.drops import drop_dates, read_raw


def state_periods(spark: SparkSession, raw: DataFrame, entity: Entity) -> DataFrame:
    """One row per id and longest run of drops that left its state unchanged.

    An id missing from a drop ends its run.  ``valid_to`` is the first drop
    after the run.  Windows hold one id's drops.
    """
    dates = drop_dates(raw)
    drops = spark.createDataFrame(list(zip(dates, range(len(dates)), [*dates[1:], None])),
                                  f"{DROP_COL} string, _drop int, _next string")
    clean, _ = clean_drop_rows(raw, entity)
    # one row per drop: broadcast
    rows = shape(entity, clean).join(F.broadcast(drops), DROP_COL)
    columns = [c for c in rows.columns if c not in drops.columns]
    state = F.struct(*columns)
    by_drop = Window.partitionBy(*entity.keys).orderBy("_drop")
    goes_on = (F.lag("_drop").over(by_drop) == F.col("_drop") - 1) & state.eqNullSafe(F.lag(state).over(by_drop))
    runs = (rows.withColumn("_starts", F.when(goes_on, 0).otherwise(1))
            .withColumn("_run", F.sum("_starts").over(by_drop)))
    return (runs.groupBy(*columns, "_run")
            .agg(F.min(DROP_COL).alias("valid_from"), F.max_by("_next", "_drop").alias("valid_to"))
            .withColumn("is_current", F.col("valid_to").isNull()).drop("_run"))


def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Store one history table per dimension; list the periods of all of them."""
    work = new_work_root(spark, "dimension-history")
    listed = []
    for name in DIMENSIONS:
        entity = ENTITIES[name]
        periods = state_periods(spark, read_raw(spark, root, name), entity)
        stored = tables.write_full_refresh(spark, periods, f"{work}/{name}_history")
        listed.append(stored.select(F.lit(name).alias("entity"), F.col(entity.keys[0]).alias("id"),
                                    "valid_from", "valid_to", "is_current", "name"))
    return reduce(DataFrame.unionByName, listed)
