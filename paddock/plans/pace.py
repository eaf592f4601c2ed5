"""Race pace: what stops cost, gaps to the leader, slow spells, one-lap speed.

Functions take the processed lap, stop, result, race and qualifying tables.
Windows hold one car's race, one lap of a field or one race's laps, whatever
the number of races.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms

CAR = ["race_id", "driver_id"]


def pit_stop_loss(laps: DataFrame, stops: DataFrame, results: DataFrame,
                  races: DataFrame) -> DataFrame:
    """Time lost per pit stop, by season and team.

    A stop costs time on its own lap and on the next one.  Both are compared
    with the car's mean over the clean laps from three laps before to four
    laps after; clean laps are neither of the two for any stop.
    """
    timed = laps.select(*CAR, "lap", "milliseconds", F.lit(0).alias("_pit"))
    pits = stops.select(*CAR, "lap", F.lit(None).cast("int").alias("milliseconds"),
                        F.lit(1).alias("_pit"))
    known = F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()
    per_lap = (timed.unionByName(pits).where(known).groupBy(*CAR, "lap")
               .agg(F.max("milliseconds").alias("_ms"), F.max("_pit").alias("_pit")))
    by_lap = Window.partitionBy(*CAR).orderBy("lap")
    after_pit = F.coalesce(F.max("_pit").over(by_lap.rangeBetween(-1, -1)), F.lit(0))
    marked = per_lap.withColumn("_clean", F.when((F.col("_pit") == 0) & (after_pit == 0), F.col("_ms")))
    loss = (F.col("_ms") + F.max("_ms").over(by_lap.rangeBetween(1, 1))
            - 2 * F.avg("_clean").over(by_lap.rangeBetween(-3, 4)))
    measured = (marked.withColumn("_loss", F.when(F.col("lap").isNotNull(), loss))
                .where(F.col("_pit") == 1))
    teams = results.where(F.col("constructor_id").isNotNull()).select(*CAR, "constructor_id")
    seasons = races.where(F.col("race_year").isNotNull()).select("race_id", "race_year")
    return (measured.join(teams, CAR).join(seasons, "race_id")
            .groupBy("race_year", "constructor_id")
            .agg(F.count(F.lit(1)).alias("pit_laps"), F.count("_loss").alias("measured"),
                 F.avg("_loss").alias("mean_loss_ms"), F.median("_loss").alias("median_loss_ms")))


def qualifying_to_race_pace(qualifying: DataFrame, laps: DataFrame) -> DataFrame:
    """Median race lap of each driver against the best qualifying time."""
    best = F.least(lap_time_ms("q1"), lap_time_ms("q2"), lap_time_ms("q3"))
    fastest = (qualifying.select(*CAR, best.alias("_best")).where(F.col("_best").isNotNull())
               .groupBy(*CAR).agg(F.min("_best").cast("int").alias("qualifying_ms")))
    pace = (laps.where(F.col("milliseconds").isNotNull()).groupBy(*CAR)
            .agg(F.count(F.lit(1)).alias("laps"), F.median("milliseconds").alias("race_pace_ms")))
    ratio = F.when(F.col("qualifying_ms") != 0, F.col("race_pace_ms") / F.col("qualifying_ms"))
    return fastest.join(pace, CAR).select(
        *CAR, "qualifying_ms", "laps", "race_pace_ms", ratio.alias("pace_ratio"))


def gap_to_leader_by_lap(laps: DataFrame) -> DataFrame:
    """Elapsed time of each car after every lap, and its gap to the least one.

    A lap has an elapsed time only if every lap up to it was timed, that is if
    as many times as its number came so far.
    """
    so_far = (Window.partitionBy(*CAR).orderBy("lap")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    complete = F.count("milliseconds").over(so_far) == F.col("lap")
    elapsed = F.when(complete, F.sum("milliseconds").over(so_far)).cast("long")
    field = Window.partitionBy("race_id", "lap")
    return (laps.where(F.col("lap") >= 1).select(*CAR, "lap", elapsed.alias("elapsed_ms"))
            .withColumn("gap_ms", F.col("elapsed_ms") - F.min("elapsed_ms").over(field)))


def slow_race_periods(laps: DataFrame, percent: float = 15) -> DataFrame:
    """Runs of laps on which the whole field was slower than the race's pace.

    A lap's pace is the median over the cars, the race's pace the median over
    its laps.  Slow laps in a row share the difference between their number
    and their rank among the slow laps.
    """
    race = Window.partitionBy("race_id")
    paces = (laps.where(F.col("milliseconds").isNotNull() & F.col("lap").isNotNull())
             .groupBy("race_id", "lap").agg(F.median("milliseconds").alias("_pace"))
             .withColumn("_usual", F.median("_pace").over(race)))
    slow = paces.where(100 * F.col("_pace") > (100 + percent) * F.col("_usual"))
    runs = slow.withColumn("_run", F.col("lap") - F.row_number().over(race.orderBy("lap")))
    return (runs.groupBy("race_id", "_run")
            .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
                 F.count(F.lit(1)).alias("laps"),
                 F.sum(F.col("_pace") - F.col("_usual")).alias("lost_ms"))
            .drop("_run"))


def constructor_form_by_circuit(results: DataFrame, races: DataFrame, circuit_types: DataFrame,
                                first_season: int = 2010, last_season: int = 2020) -> DataFrame:
    """Results of each team per type of circuit, beside its overall mean.

    ``circuit_types`` has one row per ``circuit_id``; other circuits form a
    group without a type.  The overall mean comes from the groups' sums.
    """
    seasons = races.where(F.col("race_year").between(first_season, last_season))
    typed = seasons.join(circuit_types, "circuit_id", "left").select("race_id", "circuit_type")
    points = F.col("points").cast("double")
    groups = (results.join(typed, "race_id").groupBy("constructor_id", "circuit_type")
              .agg(F.count(F.lit(1)).alias("starts"),
                   F.count_if(F.col("position") == 1).alias("wins"),
                   F.count_if(F.col("position").between(1, 3)).alias("podiums"),
                   F.avg(points).alias("mean_points"),
                   F.sum(points).alias("_sum"), F.count(points).alias("_scored")))
    team = Window.partitionBy("constructor_id")
    scored = F.sum("_scored").over(team)
    overall = F.when(scored > 0, F.sum("_sum").over(team) / scored)
    return groups.withColumn("team_mean_points", overall).drop("_sum", "_scored")
