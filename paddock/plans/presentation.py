"""Presentation tables: widened race results, standings, comparable scores.

Two ways to the same tables:

* ``DropState`` states the tables after a sequence of drops in one Spark
  plan over the raw drop tables (no intermediate storage).  Reports and
  analytics read these.
* ``update_*`` functions apply one drop to stored tables, rewriting only
  what the drop touched.  ``paddock.plans.pipeline`` drives them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.entities import DROP_COL, ENTITIES, FACTS
from paddock.functions.columns import score_from_position
from paddock.operators.dedupe import sort_partitions
from paddock.operators.merge import anti_join_keys, upsert_columns
from paddock.operators.ranking import points_and_wins, rank_by_points_then_wins
from paddock.operators.state import (clean_drop_rows, effective_drops,
                                     last_loaded, latest_per_key, upto)
from paddock.plans.ingest import shape
from paddock.sinks.tables import (partition_condition, read_table, replace_partitions,
                                  update_partitions, upsert_partitions)

RACE_RESULT_COLUMNS = [
    "race_id", "driver_id", "race_year", "race_name", "race_date",
    "circuit_location", "driver_name", "driver_number", "driver_nationality",
    "team", "grid", "fastest_lap", "race_time", "points", "position",
    "file_date", "created_date"]

CALCULATED_COLUMNS = [
    "driver_id", "race_id", "race_year", "team_name", "driver_name",
    "position", "points", "calculated_points", "created_date",
    "updated_date"]

CALCULATED_SCHEMA = (
    "driver_id bigint, race_id bigint, race_year int, team_name string, "
    "driver_name string, position int, points int, calculated_points int, "
    "created_date timestamp, updated_date timestamp")

TOP_TEN = (1, 10)


# -- shared widening ---------------------------------------------------------

DIM_TAGS = {"races": "_drop_races", "circuits": "_drop_circuits",
            "drivers": "_drop_drivers", "constructors": "_drop_constructors"}


def _tag(tagged: bool, name: str) -> list:
    """Join column pairing a result with the drop of one dimension."""
    return [DIM_TAGS[name]] if tagged else []


def _dims(races: DataFrame, circuits: DataFrame | None, drivers: DataFrame,
          constructors: DataFrame, tagged: bool):
    def drop_col(name):
        return [F.col(DROP_COL).alias(DIM_TAGS[name])] if tagged else []

    r = races.select("race_id", *drop_col("races"), "race_year",
                     F.col("name").alias("race_name"),
                     F.col("race_timestamp").alias("race_date"),
                     "circuit_id")
    c = None if circuits is None else circuits.select(
        "circuit_id", *drop_col("circuits"), F.col("location").alias("circuit_location"))
    d = drivers.select("driver_id", *drop_col("drivers"),
                       F.col("name").alias("driver_name"),
                       F.col("number").alias("driver_number"),
                       F.col("nationality").alias("driver_nationality"))
    k = constructors.select("constructor_id", *drop_col("constructors"),
                            F.col("name").alias("team"))
    return r, c, d, k


def widen_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                  drivers: DataFrame, constructors: DataFrame,
                  created_date: Column, tagged: bool = False) -> DataFrame:
    """Results inner-joined to race, circuit, driver and team.

    Results with a NULL or unknown reference drop out, as inner joins do.
    With ``tagged``, each result carries the drop of every dimension loaded
    at its own drop, and each dimension is joined on (id, drop): all drops
    of a dimension are read once, none is copied per result drop.
    Dimensions are joined without hints: the planner broadcasts them only
    when their measured size is under the broadcast threshold.
    """
    r, c, d, k = _dims(races, circuits, drivers, constructors, tagged)
    tags = [DIM_TAGS[n] for n in DIM_TAGS] if tagged else []
    res = results.select("race_id", "driver_id", "constructor_id", *tags,
                         "grid", "fastest_lap",
                         F.col("time").alias("race_time"), "points",
                         "position", DROP_COL)
    out = (res.join(r, ["race_id", *_tag(tagged, "races")])
           .join(c, ["circuit_id", *_tag(tagged, "circuits")])
           .join(d, ["driver_id", *_tag(tagged, "drivers")])
           .join(k, ["constructor_id", *_tag(tagged, "constructors")]))
    return out.select(*[c_ for c_ in RACE_RESULT_COLUMNS if c_ != "created_date"],
                      created_date.cast("timestamp").alias("created_date"))


def calculated_candidates(results: DataFrame, races: DataFrame,
                          drivers: DataFrame, constructors: DataFrame,
                          tagged: bool = False) -> DataFrame:
    """Results joined to race, driver and team (circuits are not needed)."""
    r, _, d, k = _dims(races, None, drivers, constructors, tagged)
    tr, td, tk = _tag(tagged, "races"), _tag(tagged, "drivers"), _tag(tagged, "constructors")
    res = results.select("race_id", "driver_id", "constructor_id", *tr, *td, *tk,
                         "position", "points", DROP_COL)
    out = (res.join(r.select("race_id", *tr, "race_year"), ["race_id", *tr])
           .join(d.select("driver_id", *td, "driver_name"), ["driver_id", *td])
           .join(k.select("constructor_id", *tk,
                          F.col("team").alias("team_name")),
                 ["constructor_id", *tk]))
    in_top = F.coalesce(F.col("position").between(*TOP_TEN), F.lit(False))
    return out.select(
        "driver_id", "race_id", "race_year", "team_name", "driver_name",
        "position", F.col("points").cast("int").alias("points"),
        score_from_position("position").alias("calculated_points"),
        in_top.alias("in_top_ten"), DROP_COL)


# -- state after drops (one plan) --------------------------------------------

class DropState:
    """Raw drop tables with helpers to state any table after drops.

    ``raws`` maps entity names to raw DataFrames (``sources.drops``);
    ``last_drop`` limits the drops applied.
    """

    def __init__(self, spark: SparkSession, raws: dict[str, DataFrame],
                 last_drop: str | None = None, data_source: str = "weekly_feed",
                 clock: Column | None = None):
        self.spark = spark
        self.raws = {n: upto(df, last_drop) for n, df in raws.items()}
        self.last_drop = last_drop
        self.data_source = data_source
        self.clock = clock if clock is not None else F.current_timestamp()
        self._drops: dict[str, list[str]] = {}

    @cached_property
    def partitions(self) -> int | None:
        """One number of partitions for all facts, so that they combine by race without a shuffle."""
        return max((sort_partitions(self.raws[name]) or 0 for name in FACTS if name in self.raws), default=0) or None

    def prefetch(self, names: Sequence[str]) -> None:
        """List the drop dates of several entities in one small job."""
        missing = [n for n in names if n not in self._drops]
        if not missing:
            return
        union = None
        for n in missing:
            part = self.raws[n].select(F.lit(n).alias("_entity"), DROP_COL).distinct()
            union = part if union is None else union.unionByName(part)
        listed = {n: [] for n in missing}
        for row in union.where(F.col(DROP_COL).isNotNull()).collect():
            listed[row[0]].append(row[1])
        self._drops.update({n: sorted(v) for n, v in listed.items()})

    def drops(self, name: str) -> list[str]:
        """Drop dates of one entity, ascending."""
        self.prefetch([name])
        return self._drops[name]

    def fact(self, name: str) -> DataFrame:
        """Stored fact table after the drops: one row per key."""
        entity = ENTITIES[name]
        clean, _ = clean_drop_rows(self.raws[name], entity, self.partitions)
        latest = last_loaded(clean, list(entity.raw_keys))
        from paddock.plans.ingest import stored_rows
        return stored_rows(entity, latest, self.data_source, self.clock)

    def fact_drop_rows(self, name: str) -> DataFrame:
        """Rows each drop stores for a fact (stored shape, all drops)."""
        entity = ENTITIES[name]
        clean, _ = clean_drop_rows(self.raws[name], entity, self.partitions)
        return shape(entity, clean)

    def dimension(self, name: str) -> DataFrame:
        """Stored dimension after the drops: its latest drop's rows."""
        entity = ENTITIES[name]
        dates = self.drops(name)
        raw = self.raws[name]
        if not dates:
            clean = raw.limit(0)
        else:
            clean, _ = clean_drop_rows(
                raw.where(F.col(DROP_COL) == F.lit(dates[-1])), entity)
        from paddock.plans.ingest import stored_rows
        return stored_rows(entity, clean, self.data_source, self.clock)

    def _tagged_inputs(self):
        """Each drop's results, tagged with the drop of every dimension
        loaded at that drop; the dimensions with all their drops."""
        self.prefetch(["results", *DIM_TAGS])
        fact_drops = self.drops("results")
        res = self.fact_drop_rows("results")
        for name, col in DIM_TAGS.items():
            mapping = effective_drops(fact_drops, self.drops(name))
            m = self.spark.createDataFrame(
                mapping or [("", "")], f"_fact_drop string, {col} string")
            # one row per drop date: a bounded table, broadcast
            res = res.join(F.broadcast(m), res[DROP_COL] == m["_fact_drop"]) \
                .drop("_fact_drop")
        dims = {}
        for name in DIM_TAGS:
            clean, _ = clean_drop_rows(self.raws[name], ENTITIES[name])
            dims[name] = shape(ENTITIES[name], clean)
        return res, dims

    def race_results(self) -> DataFrame:
        """Presentation race results after the drops.

        Each drop's stored results are widened with the dimensions loaded
        at that drop; per (race, driver) the latest drop that widened
        successfully wins, since a failed join leaves the earlier row.
        """
        res, dims = self._tagged_inputs()
        wide = widen_results(res, dims["races"], dims["circuits"],
                             dims["drivers"], dims["constructors"],
                             self.clock, tagged=True)
        return latest_per_key(wide, ["race_id", "driver_id"]) \
            .select(*RACE_RESULT_COLUMNS)

    def driver_standings(self) -> DataFrame:
        return driver_standings(self.race_results())

    def constructor_standings(self) -> DataFrame:
        return constructor_standings(self.race_results())

    def calculated_race_results(self) -> DataFrame:
        """Top-ten finishes with comparable scores after the drops.

        Per key, the drops' candidates form a sequence of upserts (top
        ten) and deletes (anything else).  The row alive at the end was
        inserted by the first upsert after the last delete; its position,
        points and score come from the last upsert, and it carries an
        updated stamp when a later drop matched it again.
        """
        res, dims = self._tagged_inputs()
        cand = calculated_candidates(res, dims["races"], dims["drivers"],
                                     dims["constructors"], tagged=True)
        keys = ["driver_id", "race_id"]
        w = Window.partitionBy(*keys).orderBy(DROP_COL)
        deletes = F.sum(F.when(~F.col("in_top_ten"), 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        lives = cand.withColumn("_life", deletes)
        lives = lives.withColumn(
            "_last_life", F.max("_life").over(Window.partitionBy(*keys)))
        alive = lives.where((F.col("_life") == F.col("_last_life"))
                            & F.col("in_top_ten"))
        agg = alive.groupBy(*keys).agg(
            F.min_by(F.struct("race_year", "team_name", "driver_name"),
                     F.col(DROP_COL)).alias("ins"),
            F.max_by(F.struct("position", "points", "calculated_points"),
                     F.col(DROP_COL)).alias("upd"),
            F.count(F.lit(1)).alias("_upserts"))
        return agg.select(
            *keys, "ins.race_year", "ins.team_name", "ins.driver_name",
            "upd.position", "upd.points", "upd.calculated_points",
            self.clock.cast("timestamp").alias("created_date"),
            F.when(F.col("_upserts") > 1, self.clock.cast("timestamp"))
            .alias("updated_date"))

    def affected_seasons(self, file_date: str) -> DataFrame:
        """Seasons of race results written by one drop."""
        rr = DropState(self.spark, self.raws, file_date, self.data_source,
                       self.clock).race_results()
        return affected_seasons(rr, file_date)


# -- pure table functions ----------------------------------------------------

def driver_standings(race_results: DataFrame) -> DataFrame:
    """Points, wins and rank per season, driver, nationality and team."""
    agg = points_and_wins(race_results, ["race_year", "driver_name",
                                         "driver_nationality", "team"])
    return rank_by_points_then_wins(agg)


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Points, wins and rank per season and team."""
    return rank_by_points_then_wins(
        points_and_wins(race_results, ["race_year", "team"]))


STANDINGS = {"driver_standings": driver_standings, "constructor_standings": constructor_standings}


def affected_seasons(race_results: DataFrame, file_date: str) -> DataFrame:
    """Distinct seasons among race results written by one drop."""
    return (race_results.where(F.col(DROP_COL) == F.lit(file_date))
            .select("race_year").distinct())


# -- applying one drop to stored tables ----------------------------------------

def drop_results(spark: SparkSession, processed: str, file_date: str,
                 buckets: Sequence | None = None) -> DataFrame:
    """Stored results written by one drop.

    With the drop's race buckets given, the scan reads only those
    partitions, so a weekly update costs the drop, not the whole table.
    """
    from paddock.plans.ingest import BUCKET_COL
    df = read_table(spark, f"{processed}/results")
    if buckets is not None:
        df = df.where(partition_condition(BUCKET_COL, list(buckets)))
    return df.where(F.col(DROP_COL) == F.lit(file_date)).drop(BUCKET_COL)


def update_race_results(spark: SparkSession, processed: str, out_path: str,
                        file_date: str, clock: Column | None = None,
                        buckets: Sequence | None = None) -> list:
    """Upsert one drop's widened results into stored race results.

    Returns the seasons that changed: those of the drop's races, and those that
    a race left.
    """
    from paddock.plans.ingest import read_processed
    stamp = clock if clock is not None else F.current_timestamp()
    res = drop_results(spark, processed, file_date, buckets)
    wide = widen_results(res, read_processed(spark, processed, "races"),
                         read_processed(spark, processed, "circuits"),
                         read_processed(spark, processed, "drivers"),
                         read_processed(spark, processed, "constructors"),
                         stamp)
    return upsert_partitions(spark, wide, out_path, ["race_id", "driver_id"], "race_year")


def refresh_standings(spark: SparkSession, race_results_path: str,
                      paths: Mapping[str, str], seasons: Sequence) -> None:
    """Recompute only the given seasons of the standings in ``paths``, replacing them whole."""
    scope = read_table(spark, race_results_path).where(partition_condition("race_year", seasons))
    for name, path in paths.items():
        replace_partitions(spark, STANDINGS[name](scope), path, ["race_year"], seasons)


def update_calculated(spark: SparkSession, processed: str, out_path: str,
                      file_date: str, clock: Column | None = None,
                      buckets: Sequence | None = None) -> None:
    """Column-wise merge of one drop's top-ten finishes.

    Creates the table if absent, updates position, points and score of
    matched keys (stamping ``updated_date``), inserts new keys, and removes
    keys the drop moved out of the top ten.
    """
    from paddock.plans.ingest import read_processed
    stamp = (clock if clock is not None else F.current_timestamp()).cast("timestamp")
    res = drop_results(spark, processed, file_date, buckets)
    cand = calculated_candidates(
        res, read_processed(spark, processed, "races"),
        read_processed(spark, processed, "drivers"),
        read_processed(spark, processed, "constructors"))
    keys = ["driver_id", "race_id"]

    def merge(target: DataFrame, candidates: DataFrame) -> DataFrame:
        target = anti_join_keys(target, candidates.where(~F.col("in_top_ten")), keys)
        return upsert_columns(
            target, candidates.where("in_top_ten"), keys,
            on_update={**{c: F.col(f"src.{c}") for c in ("position", "points", "calculated_points")},
                       "updated_date": stamp},
            on_insert={**{c: F.col(f"src.{c}") for c in CALCULATED_COLUMNS[2:8]}, "created_date": stamp})

    update_partitions(spark, cand, out_path, "race_year", merge, CALCULATED_SCHEMA, located_by="race_id")


__all__ = ["DropState", "driver_standings", "constructor_standings",
           "affected_seasons", "widen_results", "calculated_candidates",
           "update_race_results", "refresh_standings", "update_calculated"]
