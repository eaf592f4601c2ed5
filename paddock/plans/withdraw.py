"""Taking back a weekly drop, or putting it back, in all stored tables.

Later drops overwrite earlier ones, so a faulty drop can't be undone by deleting
its rows: those that it replaced must return.  The raw drops still hold them.
Fact tables are restated only in the partitions that the drop touched, standings
only for the seasons whose race results change.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.entities import DROP_COL, ENTITIES, RACE_BUCKET_WIDTH, Entity
from paddock.functions.columns import race_bucket
from paddock.operators.dedupe import split_marked
from paddock.operators.merge import anti_join_keys, semi_join_keys
from paddock.operators.state import clean_drop_rows, last_loaded, mark_drop_rows
from paddock.plans import jobs
from paddock.plans.ingest import BUCKET_COL, stored_rows
from paddock.plans.pipeline import PRESENTATION_TABLES, Layout
from paddock.plans.presentation import STANDINGS, DropState
from paddock.session import new_work_root, shuffles_freed, written_unsorted
from paddock.sinks.tables import (partition_condition, read_table, replace_partitions, table_exists,
                                  write_full_refresh)
from paddock.sources.drops import drop_dates, rows_of_drop

STAMPS = ("ingestion_date", "created_date", "updated_date")
KEYS = {**{name: entity.keys for name, entity in ENTITIES.items()},
        "race_results": ("race_id", "driver_id"), "calculated_race_results": ("race_id", "driver_id"),
        "driver_standings": ("race_year", "driver_name", "driver_nationality", "team"),
        "constructor_standings": ("race_year", "team")}


def differing_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose rows differ in more than stamps: ``before`` and ``after``, null where absent.

    Null keys equal each other, so rows are grouped, not joined.
    """
    row = F.struct(*[c for c in before.columns if c not in STAMPS])
    sides = (before.select(*keys, row.alias("before"), F.lit(None).alias("after"))
             .unionByName(after.select(*keys, F.lit(None).alias("before"), row.alias("after"))))
    return (sides.groupBy(*keys).agg(F.max("before").alias("before"), F.max("after").alias("after"))
            .where(~F.col("before").eqNullSafe(F.col("after"))).select("before", "after"))


def _bucketed(state: DropState, entity: Entity, races: DataFrame | None = None) -> DataFrame:
    """A fact after the drops of ``state``, partitioned by its bucket; all of it, or the rows of some first keys."""
    raw = state.raws[entity.name]
    raw = raw if races is None else semi_join_keys(raw, races, entity.raw_keys[:1])
    placed = raw.withColumn(BUCKET_COL, race_bucket(entity.raw_keys[0], RACE_BUCKET_WIDTH))
    clean, _ = split_marked(mark_drop_rows(placed, entity, BUCKET_COL))
    return stored_rows(entity, last_loaded(clean, [BUCKET_COL, *entity.raw_keys]), state.data_source, state.clock)


def store_tables(spark: SparkSession, state: DropState, layout: Layout) -> None:
    """Write every table as it stands after the drops of ``state``."""
    def store(name: str) -> None:
        if name in ENTITIES:
            entity = ENTITIES[name]
            fact = entity.mode == "upsert"
            rows = _bucketed(state, entity) if fact else state.dimension(name)
            place = BUCKET_COL if fact else entity.layout
        else:
            rows, place = getattr(state, name)(), "race_year"
        write_full_refresh(spark, rows, layout.table(name), [place] if place else None,
                           gathered=place == BUCKET_COL)

    state.prefetch(list(ENTITIES))
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(store, [*ENTITIES, *(name for name in PRESENTATION_TABLES if name not in STANDINGS)]))
    for name, standings in STANDINGS.items():
        write_full_refresh(spark, standings(read_table(spark, layout.table("race_results"))), layout.table(name), ["race_year"])


def restate_drop(spark: SparkSession, raws: dict[str, DataFrame], state: DropState, layout: Layout,
                 file_date: str) -> DataFrame:
    """Bring stored tables to ``state``, from which they differ by one drop of ``raws``.

    Returns per table the rows it has now, and how many keys were removed,
    restored or changed.
    """
    work = new_work_root(spark, "restated")

    def compare(name: str, before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The new rows and the differences, both stored, as ``before`` is about to be replaced."""
        new = write_full_refresh(spark, after.select(*before.columns), f"{work}/{name}")
        return new, write_full_refresh(spark, differing_rows(before, new, KEYS[name]), f"{work}/{name}_differences")

    def restate_fact(name: str) -> DataFrame:
        """Only races (the first key column) in the drop can change; other rows are copied where they lie.

        The races are stored first, so that the planner knows how few they are.
        """
        entity, path = ENTITIES[name], layout.table(name)
        delivered = rows_of_drop(raws[name], file_date)
        buckets = [row[0] for row in delivered.select(race_bucket(entity.raw_keys[0], RACE_BUCKET_WIDTH)).distinct().collect()]
        races = write_full_refresh(spark, delivered.select(entity.raw_keys[0]).distinct(), f"{work}/{name}_races")
        named = races.withColumnRenamed(entity.raw_keys[0], entity.keys[0])
        stored = read_table(spark, path).where(partition_condition(BUCKET_COL, buckets))
        new, differences = compare(name, semi_join_keys(stored, named, entity.keys[:1]),
                                   _bucketed(state, entity, races))
        if buckets:
            rows = anti_join_keys(stored, named, entity.keys[:1]).unionByName(new.hint("rebalance", F.col(BUCKET_COL)))
            replace_partitions(spark, rows, path, [BUCKET_COL], buckets, gathered=True)
        quarantine = f"{layout.processed}/_quarantine/{name}"
        if table_exists(spark, quarantine):
            _, held = clean_drop_rows(rows_of_drop(state.raws[name], file_date), entity)
            replace_partitions(spark, held, quarantine, [DROP_COL], [file_date])
        return differences

    def restate_dimension(name: str) -> DataFrame:
        path, place = layout.table(name), ENTITIES[name].layout
        new, differences = compare(name, read_table(spark, path), state.dimension(name))
        if not differences.isEmpty():
            write_full_refresh(spark, new, path, [place] if place else None)
        return differences

    def restate_results(name: str) -> tuple[DataFrame, list]:
        path = layout.table(name)
        new, differences = compare(name, read_table(spark, path), getattr(state, name)())
        seasons = [row[0] for row in differences.select(F.explode(F.array("before.race_year", "after.race_year")))
                   .distinct().collect()]
        if seasons:
            replace_partitions(spark, new.where(partition_condition("race_year", seasons)), path, ["race_year"], seasons)
        return differences, seasons

    def restate_entity(name: str) -> DataFrame:
        return (restate_fact if ENTITIES[name].mode == "upsert" else restate_dimension)(name)

    state.prefetch(list(ENTITIES))
    with written_unsorted(spark), ThreadPoolExecutor(max_workers=4) as pool:
        differences = dict(zip(ENTITIES, pool.map(restate_entity, ENTITIES)))
    differences["calculated_race_results"], _ = restate_results("calculated_race_results")
    differences["race_results"], seasons = restate_results("race_results")
    concerned = partition_condition("race_year", seasons)
    for name, standings in STANDINGS.items():
        path = layout.table(name)
        new, differences[name] = compare(name, read_table(spark, path).where(concerned),
                                         standings(read_table(spark, layout.table("race_results")).where(concerned)))
        if seasons:
            replace_partitions(spark, new, path, ["race_year"], seasons)
    before, after = F.col("before").isNotNull(), F.col("after").isNotNull()
    none = F.lit(0).cast("long")
    parts = [part for name, changes in differences.items() for part in (
        read_table(spark, layout.table(name)).agg(F.count(F.lit(1)).alias("row_count"), none.alias("removed"),
                                                  none.alias("restored"), none.alias("changed"))
        .withColumn("table_name", F.lit(name)),
        changes.agg(none.alias("row_count"), F.count_if(~after).alias("removed"), F.count_if(~before).alias("restored"),
                    F.count_if(before & after).alias("changed")).withColumn("table_name", F.lit(name)))]
    counts = ("row_count", "removed", "restored", "changed")
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name")
            .agg(*[F.sum(count).alias(count) for count in counts]))


def without_drop(raws: dict[str, DataFrame], file_date: str) -> dict[str, DataFrame]:
    return {name: raw.where(~F.col(DROP_COL).eqNullSafe(F.lit(file_date))) for name, raw in raws.items()}


def withdraw_drop(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Store the tables after all drops, then take one back (default: the last but one)."""
    raws = jobs.raw_tables(spark, root)
    if file_date is None:
        dates = drop_dates(raws["results"])
        file_date = dates[-2] if len(dates) > 1 else (dates[0] if dates else "")
    layout = Layout(new_work_root(spark, "withdraw"))
    state = DropState(spark, without_drop(raws, file_date), data_source=jobs.DATA_SOURCE)
    with shuffles_freed(spark):
        store_tables(spark, DropState(spark, raws, data_source=jobs.DATA_SOURCE), layout)
        return restate_drop(spark, raws, state, layout, file_date)
