"""Streaming aggregates that stay right when later drops correct earlier ones.

A plain streaming aggregation can only add: it cannot take back a pit stop
or a lap that a later drop re-sends with new values.  Here the state is
the processed table itself.  Each micro-batch is merged into it, and only
the slices of the aggregate that the batch touched (race days for pit-stop
windows, race buckets for leaders) are recomputed from that state and
published.  The stream's checkpoint records consumed files, so a restart
neither skips nor double-counts a drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.entities import DROP_COL, ENTITIES, RACE_BUCKET_WIDTH
from paddock.functions.columns import race_bucket, race_timestamp
from paddock.plans.ingest import BUCKET_COL
from paddock.sinks import tables
from paddock.streaming.drops import merge_batch, read_landed, run_until_caught_up


def latest_races(races_raw: DataFrame) -> DataFrame:
    """Race id and date from each race's row in its latest drop."""
    w = Window.partitionBy("raceId").orderBy(F.col(DROP_COL).desc())
    return (races_raw.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .select(F.col("raceId").alias("race_id"), F.col("date").alias("race_day")))


def pit_stop_windows(stops: DataFrame, races: DataFrame) -> DataFrame:
    """Hourly stop counts and mean durations by event time.

    Event time is the race day at the stop's time of day, in UTC; stops
    with an unknown race or unparsable time are left out.
    """
    ev = stops.join(races, "race_id").select(
        race_timestamp("race_day", "time").alias("event_time"), "milliseconds",
        "race_day")
    ev = ev.where(F.col("event_time").isNotNull())
    return ev.groupBy(F.window("event_time", "1 hour").alias("w"), "race_day").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("long").alias("sum_ms"),
        F.count("milliseconds").alias("n_ms")) \
        .select(F.col("w.start").alias("window_start"), "race_day", "stops",
                "sum_ms", "n_ms")


def stream_pit_stop_windows(spark: SparkSession, landing_root: str,
                            races_raw: DataFrame, work_root: str,
                            data_source: str = "weekly_feed") -> DataFrame:
    """Consume landed pit-stop drops; maintain hourly windows per race day."""
    entity = ENTITIES["pit_stops"]
    stops_path = f"{work_root}/processed/pit_stops"
    windows_path = f"{work_root}/presentation/pit_stop_windows"
    races = latest_races(races_raw)

    def on_batch(batch: DataFrame, _epoch: int) -> None:
        merge_batch(batch.sparkSession, batch, entity, stops_path, data_source)
        batch_races = batch.select(F.col("raceId").alias("race_id")).distinct()
        days = [r[0] for r in races.join(batch_races, "race_id")
                .select("race_day").distinct().collect()]
        if not days:
            return
        stored = tables.read_table(spark, stops_path)
        in_days = races.where(F.col("race_day").isin(days))
        fresh = pit_stop_windows(stored, in_days)
        tables.replace_partitions(spark, fresh, windows_path, ["race_day"], days)

    q = (read_landed(spark, landing_root, entity).writeStream
         .foreachBatch(on_batch)
         .option("checkpointLocation", f"{work_root}/_checkpoints/pit_stop_windows")
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    if not tables.table_exists(spark, windows_path):
        return spark.createDataFrame([], "window_start timestamp, stops bigint, mean_ms double")
    w = tables.read_table(spark, windows_path)
    return w.groupBy("window_start").agg(
        F.sum("stops").cast("long").alias("stops"),
        F.try_divide(F.sum("sum_ms"), F.sum("n_ms")).cast("double").alias("mean_ms"))


def race_leaders(laps: DataFrame) -> DataFrame:
    """Leader(s) at each race's furthest lap, with their total lap time."""
    cars = (laps.where(F.col("race_id").isNotNull()).groupBy("race_id", "driver_id")
            .agg(F.max("lap").alias("last_lap"), F.max_by("position", "lap").alias("_position"),
                 F.sum("milliseconds").cast("long").alias("leader_ms")))
    furthest = F.max("last_lap").over(Window.partitionBy("race_id"))
    return (cars.withColumn("_furthest", furthest)
            .where((F.col("last_lap") == F.col("_furthest")) & (F.col("_position") == 1) & F.col("driver_id").isNotNull())
            .select("race_id", "driver_id", "last_lap", "leader_ms"))


def stream_race_leaders(spark: SparkSession, landing_root: str, work_root: str,
                        data_source: str = "weekly_feed",
                        bucket_width: int = RACE_BUCKET_WIDTH) -> DataFrame:
    """Consume landed lap-time drops; keep each race's current leader."""
    entity = ENTITIES["lap_times"]
    laps_path = f"{work_root}/processed/lap_times"
    leaders_path = f"{work_root}/presentation/race_leaders"

    def on_batch(batch: DataFrame, _epoch: int) -> None:
        merge_batch(batch.sparkSession, batch, entity, laps_path, data_source,
                    bucket_width)
        buckets = [r[0] for r in batch.select(
            race_bucket("raceId", bucket_width).alias("b")).distinct().collect()]
        if not buckets:
            return
        stored = tables.read_table(spark, laps_path).where(F.col(BUCKET_COL).isin(buckets))
        fresh = race_leaders(stored).withColumn(
            BUCKET_COL, race_bucket("race_id", bucket_width))
        tables.replace_partitions(spark, fresh, leaders_path, [BUCKET_COL], buckets)

    q = (read_landed(spark, landing_root, entity).writeStream
         .foreachBatch(on_batch)
         .option("checkpointLocation", f"{work_root}/_checkpoints/race_leaders")
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    if not tables.table_exists(spark, leaders_path):
        return spark.createDataFrame(
            [], "race_id bigint, driver_id bigint, last_lap int, leader_ms bigint")
    return tables.read_table(spark, leaders_path).select(
        "race_id", "driver_id", "last_lap", "leader_ms")
