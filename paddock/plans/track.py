"""What happens on track: tyre wear within stints, cars running close together.

Functions take the processed lap and stop tables.  Windows hold one car's race
or one pair of cars in a race, whatever the number of races.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.pace import CAR, gap_to_leader_by_lap, slow_race_periods
from paddock.session import ensure_checkpoint_dir


def tyre_wear(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Milliseconds that each further lap on the same tyres adds, per race.

    A line is fitted to the clean laps of a race: one slope for all stints, a
    level for each.  Clean laps are timed, don't start or end a stint, and lie in
    no slow period of the race.  The slope is the sum of the stints' covariances
    of lap and time over that of their variances of lap, each weighted by laps.
    Races without stops on record are left out, as their stints are unknown.  The
    other races' times are checkpointed: stints and slow periods both read them.
    """
    ensure_checkpoint_dir(laps.sparkSession)
    laps = (laps.select(*CAR, "lap", "milliseconds")
            .join(stops.select("race_id").distinct(), "race_id", "left_semi").checkpoint())
    timed = laps.select(*CAR, "lap", "milliseconds", F.lit(1).alias("_timed"), F.lit(0).alias("_pit"))
    pits = stops.select(*CAR, "lap", F.lit(None).cast("int").alias("milliseconds"),
                        F.lit(0).alias("_timed"), F.lit(1).alias("_pit"))
    before = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    per_lap = (timed.unionByName(pits).groupBy(*CAR, "lap")
               .agg(F.max("milliseconds").alias("_ms"), F.max("_timed").alias("_timed"), F.max("_pit").alias("_pit"))
               .withColumn("_stint", F.coalesce(F.sum("_pit").over(before), F.lit(0)))
               .where(F.col("_timed") == 1))
    first = F.min("lap").over(Window.partitionBy(*CAR, "_stint"))
    inside = (per_lap.withColumn("_first", first)
              .where(F.col("_ms").isNotNull() & (F.col("_pit") == 0) & (F.col("lap") > F.col("_first"))))
    slow = slow_race_periods(laps).select(F.col("race_id").alias("_race"), "first_lap", "last_lap")
    clean = inside.join(slow, (F.col("race_id") == F.col("_race"))
                        & F.col("lap").between(F.col("first_lap"), F.col("last_lap")), "left_anti")
    held = F.count(F.lit(1))
    stints = (clean.groupBy(*CAR, "_stint")
              .agg(held.alias("_laps"), (held * F.covar_pop("lap", "_ms")).alias("_both"),
                   (held * F.var_pop("lap")).alias("_own")))
    slope = F.when(F.max("_laps") > 1, F.sum("_both") / F.nullif(F.sum("_own"), F.lit(0.0)))
    return stints.groupBy("race_id").agg(F.count(F.lit(1)).alias("stints"), F.sum("_laps").alias("laps"),
                                         slope.alias("wear_ms_per_lap"))


def close_pairs(elapsed: DataFrame, max_gap_ms: int) -> DataFrame:
    """Pairs of cars within ``max_gap_ms`` of each other after the same lap.

    Each car meets only those that follow it within the gap, in a window over
    the lap's field.  So the rows stay partitioned by race, as they come.
    ``lead_ms`` is how far the car with the smaller id is ahead.
    """
    following = (Window.partitionBy("race_id", "lap").orderBy("elapsed_ms")
                 .rangeBetween(Window.currentRow, max_gap_ms))
    close = F.collect_list(F.struct("driver_id", "elapsed_ms")).over(following)
    pairs = (elapsed.where(F.col("race_id").isNotNull() & F.col("elapsed_ms").isNotNull() & F.col("driver_id").isNotNull())
             .withColumn("_close", close)
             .select("race_id", "lap", F.col("driver_id").alias("_a"), F.col("elapsed_ms").alias("_a_ms"),
                     F.inline("_close").alias("_b", "_b_ms")))
    behind = F.col("_b_ms") - F.col("_a_ms")
    # cars level with each other meet twice, and each car meets itself
    return (pairs.where((behind > 0) | (F.col("_a") < F.col("_b")))
            .select("race_id", "lap", F.least("_a", "_b").alias("driver_id"), F.greatest("_a", "_b").alias("rival_id"),
                    F.when(F.col("_a") < F.col("_b"), behind).otherwise(-behind).alias("lead_ms")))


def track_battles(laps: DataFrame, max_gap_ms: int = 1000, min_laps: int = 3) -> DataFrame:
    """Runs of laps on which two cars stayed close, and how often they swapped places.

    Laps in a row share the difference between their number and their rank.  A
    swap is a change of the car in front since the last lap with a difference.
    """
    pair = Window.partitionBy("race_id", "driver_id", "rival_id").orderBy("lap")
    runs = (close_pairs(gap_to_leader_by_lap(laps), max_gap_ms)
            .withColumn("_run", F.col("lap") - F.row_number().over(pair)))
    run = Window.partitionBy("race_id", "driver_id", "rival_id", "_run").orderBy("lap")
    front = F.nullif(F.signum("lead_ms"), F.lit(0.0))
    earlier = F.last(front, ignorenulls=True).over(run.rowsBetween(Window.unboundedPreceding, -1))
    return (runs.withColumn("_swap", front != earlier)
            .groupBy("race_id", "driver_id", "rival_id", "_run")
            .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count(F.lit(1)).alias("laps"),
                 F.min(F.abs("lead_ms")).alias("least_gap_ms"), F.count_if("_swap").alias("swaps"))
            .where(F.col("laps") >= min_laps).drop("_run"))
