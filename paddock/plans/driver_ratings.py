"""Driver ratings with the strength of their team in each season taken out.

A result's score is the share of the race's other results that it beat.  Each
driver has one effect over all seasons and each team one effect per season;
together they fit the scores by ridge regression.  The scores are first summed
per driver and team season.  Team effects follow from driver effects, so only
the driver effects are solved for, by conjugate gradients whose every step is
two joins and two aggregations of those sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import ensure_checkpoint_dir


def finish_scores(results: DataFrame, races: DataFrame) -> DataFrame:
    """Share of a race's other results behind each one; equal ones count half.

    Results without a driver or a known race are left out, then races with a
    single result.  A missing ``position_order`` counts as last.
    """
    race = Window.partitionBy("race_id")
    behind = F.rank().over(race.orderBy(F.col("position_order").desc_nulls_first())) - 1
    level = F.count(F.lit(1)).over(Window.partitionBy("race_id", "position_order")) - 1
    return (results.where(F.col("driver_id").isNotNull())
            .select("race_id", "driver_id", "constructor_id", "position_order")
            .join(races.select("race_id", "race_year"), "race_id")
            .withColumn("_others", F.count(F.lit(1)).over(race) - 1)
            .where(F.col("_others") > 0)
            .select("driver_id", F.struct("constructor_id", "race_year").alias("team"),
                    ((behind + level / 2) / F.col("_others")).alias("score")))


def _through_teams(sums: DataFrame, amount: Column, penalty: float) -> DataFrame:
    """Spread an amount over team effects and add those up per driver."""
    teams = sums.groupBy("team").agg((F.sum(amount) / (F.sum("races") + penalty)).alias("_effect"))
    return (sums.join(teams, "team").groupBy("driver_id")
            .agg(F.sum(F.col("races") * F.col("_effect")).alias("_shared")))


def car_adjusted_driver_ratings(results: DataFrame, races: DataFrame, penalty: float = 10.0,
                                tolerance: float = 1e-6) -> DataFrame:
    """Races, mean score and rating (0.5 plus the driver's effect) per driver.

    The rows of the solved system sum to at least ``penalty``, so no rating is
    off by more than the largest residual divided by it; the iteration stops
    when that is below ``tolerance``.  Its state has one row per driver and is
    checkpointed at every step.
    """
    ensure_checkpoint_dir(results.sparkSession)
    sums = (finish_scores(results, races).groupBy("driver_id", "team")
            .agg(F.count(F.lit(1)).alias("races"), F.sum("score").alias("scores"))
            .withColumn("excess", F.col("scores") - F.col("races") / 2).checkpoint())
    weight, effect, residual, direction, image = map(
        F.col, ("weight", "effect", "residual", "direction", "image"))
    size = (F.max(F.abs(residual)), F.sum(residual * residual / weight))

    state = (sums.groupBy("driver_id")
             .agg(F.sum("races").alias("races"), F.sum("scores").alias("scores"), F.sum("excess").alias("excess"))
             .join(_through_teams(sums, F.col("excess"), penalty), "driver_id")
             .select("driver_id", "races", (F.col("scores") / F.col("races")).alias("mean_score"),
                     (F.col("races") + penalty).alias("weight"), F.lit(0.0).alias("effect"),
                     (F.col("excess") - F.col("_shared")).alias("residual"))
             .withColumn("direction", residual / weight).checkpoint())
    largest, energy = state.agg(*size).first()
    while largest is not None and largest > penalty * tolerance:
        moved = sums.join(state.select("driver_id", "direction"), "driver_id")
        shared = _through_teams(moved, F.col("races") * direction, penalty)
        state = (state.join(shared, "driver_id")
                 .withColumn("image", weight * direction - F.col("_shared")).drop("_shared").checkpoint())
        step = energy / state.agg(F.sum(direction * image)).first()[0]
        state = state.withColumns({"effect": effect + step * direction, "residual": residual - step * image})
        previous = energy
        largest, energy = state.agg(*size).first()
        state = state.withColumn("direction", residual / weight + energy / previous * direction).drop("image")
    return state.select("driver_id", "races", "mean_score", (effect + 0.5).alias("rating"))
