"""Podium model: the chance that a starter finishes in the top three.

Features use only what is known before the start: grid slot, qualifying
position, and the driver's and team's podium record in *earlier* seasons.
Season records are aggregated first (one row per driver or team and
season), so the cumulative windows run over compact tables, not results.
Training and scoring are Spark ML stages; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PITLANE_SLOT = 26
FEATURES = ["grid_slot", "inv_grid", "pitlane", "qual_slot", "inv_qual",
            "driver_prior_rate", "driver_prior_starts", "team_prior_rate"]


def _prior_rates(res: DataFrame, key: str, prefix: str) -> DataFrame:
    """Podium rate over strictly earlier seasons, per key and season."""
    season = res.groupBy(key, "race_year").agg(
        F.count(F.lit(1)).alias("_starts"),
        F.sum("label").alias("_podiums"))
    w = (Window.partitionBy(key).orderBy("race_year")
         .rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.sum("_starts").over(w), F.lit(0))
    podiums = F.coalesce(F.sum("_podiums").over(w), F.lit(0))
    return season.select(
        key, "race_year",
        ((podiums + 0.5) / (starts + 5.0)).alias(f"{prefix}_prior_rate"),
        F.log1p(starts.cast("double")).alias(f"{prefix}_prior_starts"))


def podium_features(results: DataFrame, races: DataFrame,
                    qualifying: DataFrame) -> DataFrame:
    res = results.join(races.select("race_id", "race_year"), "race_id").select(
        "result_id", "race_id", "driver_id", "constructor_id", "race_year",
        "grid", F.when(F.col("position").between(1, 3), 1.0).otherwise(0.0).alias("label"))
    qual = (qualifying.where(F.col("position").isNotNull())
            .groupBy("race_id", "driver_id").agg(F.min("position").alias("qual_pos")))
    drv = _prior_rates(res.where(F.col("driver_id").isNotNull()), "driver_id", "driver")
    team = _prior_rates(res.where(F.col("constructor_id").isNotNull()),
                        "constructor_id", "team")
    df = (res.join(qual, ["race_id", "driver_id"], "left")
          .join(drv, ["driver_id", "race_year"], "left")
          .join(team.drop("team_prior_starts"), ["constructor_id", "race_year"], "left"))
    slot = F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.lit(PITLANE_SLOT))
    qslot = F.coalesce(F.col("qual_pos"), slot)
    return df.select(
        "result_id", "race_id", "driver_id", "race_year", "label",
        slot.cast("double").alias("grid_slot"),
        (1.0 / slot).alias("inv_grid"),
        F.when(F.col("grid") <= 0, 1.0).otherwise(0.0).alias("pitlane"),
        qslot.cast("double").alias("qual_slot"),
        (1.0 / qslot).alias("inv_qual"),
        F.coalesce("driver_prior_rate", F.lit(0.1)).alias("driver_prior_rate"),
        F.coalesce("driver_prior_starts", F.lit(0.0)).alias("driver_prior_starts"),
        F.coalesce("team_prior_rate", F.lit(0.1)).alias("team_prior_rate"))


def podium_model(results: DataFrame, races: DataFrame, qualifying: DataFrame,
                 train_until: int = 2019, score_season: int = 2020) -> DataFrame:
    """Fit on seasons up to ``train_until``; score ``score_season`` results."""
    feats = podium_features(results, races, qualifying)
    train = feats.where(F.col("race_year") <= train_until)
    test = feats.where(F.col("race_year") == score_season)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label",
                           maxIter=50, regParam=0.001)])
    fitted = pipe.fit(train)
    scored = fitted.transform(test)
    return scored.select(
        "result_id", "race_id", "driver_id",
        vector_to_array("probability")[1].alias("probability"))
