"""Drop profiling and change audits.

These jobs look at the raw drops themselves: how dirty each drop is,
which stored results a later drop changed, and which driver attributes
moved between consecutive drops.  Column-by-column comparisons are built
as one array expression per row, so they stay inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.entities import DROP_COL, ENTITIES, Entity
from paddock.operators.state import clean_drop_rows
from paddock.sources.drops import drop_dates

ORPHAN_CHECKED = ("results", "pit_stops", "lap_times", "qualifying")

WEEK_ANCHOR = "2021-03-14"


def changed_columns(left_prefix: str, right_prefix: str,
                    columns: Sequence[str]):
    """Sorted names of columns whose values differ (NULL equals NULL)."""
    flags = [F.when(~F.col(f"{left_prefix}{c}").eqNullSafe(F.col(f"{right_prefix}{c}")),
                    F.lit(c)) for c in sorted(columns)]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def key_profile(raw: DataFrame, entity: Entity) -> DataFrame:
    """Per drop: rows, repeats, rows with a NULL key and keys with differing rows.

    Distinct rows are counted once, then their keys; all figures follow from that.
    """
    keys = list(entity.raw_keys)
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct.groupBy(*keys, DROP_COL).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    any_null = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    return per_key.groupBy(DROP_COL).agg(
        F.sum("_rows").alias("rows"), F.sum(F.col("_rows") - F.col("_versions")).alias("repeat_rows"),
        F.sum(F.when(any_null, F.col("_rows")).otherwise(0)).alias("null_key_rows"),
        F.count_if(~any_null & (F.col("_versions") > 1)).alias("conflicting_keys")).withColumn("entity", F.lit(entity.name))


def orphan_rows(raws: dict[str, DataFrame]) -> DataFrame:
    """(entity, drop, orphan_rows): rows that refer to ids no drop knows.

    Rows are counted per drop and referenced ids before they meet the
    dimensions, so a driver with very many laps is a few rows there.
    """
    ids = {key: raws[name].select(F.col(key).alias(f"_{key}")).distinct()
           for name, key in (("races", "raceId"), ("drivers", "driverId"), ("circuits", "circuitId"))}

    def references(name: str, *keys: str) -> DataFrame:
        return (raws[name].groupBy(DROP_COL, *keys).agg(F.count(F.lit(1)).alias("_rows"))
                .withColumn("entity", F.lit(name)))

    known = lambda key: F.col(key) == F.col(f"_{key}")
    facts = (reduce(DataFrame.unionByName, [references(name, "raceId", "driverId") for name in ORPHAN_CHECKED])
             .join(ids["raceId"], known("raceId"), "left").join(ids["driverId"], known("driverId"), "left")
             .where(F.col("_raceId").isNull() | (F.col("driverId").isNotNull() & F.col("_driverId").isNull())))
    races = references("races", "circuitId").join(ids["circuitId"], known("circuitId"), "left_anti")
    columns = ["entity", DROP_COL, "_rows"]
    return (facts.select(columns).unionByName(races.select(columns))
            .groupBy("entity", DROP_COL).agg(F.sum("_rows").alias("orphan_rows")))


def drop_quality(raws: dict[str, DataFrame]) -> DataFrame:
    """Per entity and drop: rows, repeats, NULL keys, conflicting keys, orphans."""
    profile = reduce(DataFrame.unionByName, [key_profile(raws[name], entity) for name, entity in ENTITIES.items()])
    orphans = orphan_rows(raws).select(F.col("entity").alias("_entity"), F.col(DROP_COL).alias("_drop"), "orphan_rows")
    same = (F.col("entity") == F.col("_entity")) & F.col(DROP_COL).eqNullSafe(F.col("_drop"))
    return profile.join(orphans, same, "left").select(
        "entity", DROP_COL, "rows", "repeat_rows", "null_key_rows", "conflicting_keys",
        F.coalesce("orphan_rows", F.lit(0)).alias("orphan_rows"))


def changed_results(results_raw: DataFrame) -> DataFrame:
    """Stored results that a later drop replaced with different values.

    Each drop's surviving row per (race, driver) is compared with the row
    the key held before (the previous drop that loaded it).  The window
    is one key's history: a handful of rows.
    """
    entity = ENTITIES["results"]
    kept, _ = clean_drop_rows(results_raw, entity)
    raw_cols = [c for c in entity.raw_columns]
    w = Window.partitionBy("raceId", "driverId").orderBy(DROP_COL)
    prev = kept.select(
        "*", *[F.lag(c).over(w).alias(f"_p_{c}") for c in [*raw_cols, DROP_COL]])
    diff = changed_columns("", "_p_", raw_cols)
    out = prev.where(F.col(f"_p_{DROP_COL}").isNotNull()).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        F.col(DROP_COL), F.col(f"_p_{DROP_COL}").alias("previous_file_date"),
        diff.alias("changed_columns"))
    return out.where(F.size("changed_columns") > 0)


def driver_attribute_changes(spark: SparkSession, drivers_raw: DataFrame) -> DataFrame:
    """Drivers whose raw attributes changed between consecutive drops."""
    dates = drop_dates(drivers_raw)
    pairs = spark.createDataFrame(list(zip(dates[:-1], dates[1:])),
                                  "previous_file_date string, file_date string")
    rows = drivers_raw.dropDuplicates()
    cols = [c for c in ENTITIES["drivers"].raw_columns if c != "driverId"]
    cur = rows.alias("c")
    prev = rows.select(*[F.col(c).alias(f"_p_{c}") for c in rows.columns])
    # the pairs table has one row per drop: broadcast
    joined = (cur.join(F.broadcast(pairs), DROP_COL)
              .join(prev, (F.col("driverId") == F.col("_p_driverId"))
                    & (F.col("previous_file_date") == F.col(f"_p_{DROP_COL}"))))
    out = joined.select(F.col("driverId").alias("driver_id"), F.col(DROP_COL),
                        "previous_file_date",
                        changed_columns("", "_p_", cols).alias("changed_columns"))
    return out.where(F.size("changed_columns") > 0)


def weekly_batches(races_raw: DataFrame, results_raw: DataFrame,
                   anchor: str = WEEK_ANCHOR) -> DataFrame:
    """Races per weekly processing batch, named by the batch's end date.

    Windows are 168 hours long and start at 00:00 UTC on ``anchor`` plus
    whole weeks; each race counts once, at the date of its row in its
    latest drop.  Computed with date arithmetic, so it does not depend on
    the session time zone.
    """
    w = Window.partitionBy("raceId").orderBy(F.col(DROP_COL).desc())
    races = (races_raw.withColumn("_rn", F.row_number().over(w))
             .where(F.col("_rn") == 1).where(F.col("date").isNotNull()))
    week = F.floor(F.datediff(F.col("date"), F.lit(anchor).cast("date")) / 7)
    batch = F.date_add(F.lit(anchor).cast("date"), ((week + 1) * 7).cast("int"))
    placed = races.select("raceId", batch.alias("batch_date"))
    pairs = (results_raw.where(F.col("driverId").isNotNull())
             .select("raceId", "driverId").distinct())
    per_race = pairs.groupBy("raceId").agg(F.count(F.lit(1)).alias("_pairs"))
    return (placed.join(per_race, "raceId", "left")
            .groupBy("batch_date")
            .agg(F.count(F.lit(1)).alias("race_count"),
                 F.coalesce(F.sum("_pairs"), F.lit(0)).cast("long").alias("result_count")))
