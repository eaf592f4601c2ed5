"""Ranking operators against Spark's own single-window rank()."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.ranking import rank_over_aggregate
from paddock.plans.drivers import rank_desc_by_counts


def _data(spark, n=500, seed=7):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice(["a", "b", None]),
             None if rnd.random() < 0.05 else float(rnd.randint(0, 40)) / 4)
            for i in range(n)]
    return spark.createDataFrame(rows, "id int, grp string, v double")


def _brute(df, partition):
    w = (Window.partitionBy(*partition) if partition else Window).orderBy(
        F.col("v").desc_nulls_last())
    return {r.id: r.r for r in df.withColumn("r", F.rank().over(w)).collect()}


def test_rank_over_aggregate_matches_rank(spark):
    df = _data(spark)
    got = {r.id: r.r for r in rank_over_aggregate(df, "v", "r", buckets=8).collect()}
    assert got == _brute(df, [])


def test_rank_over_aggregate_within_groups(spark):
    df = _data(spark, seed=11)
    got = {r.id: r.r for r in rank_over_aggregate(df, "v", "r", ["grp"], buckets=5).collect()}
    assert got == _brute(df, ["grp"])


def test_rank_by_counts_matches_rank(spark):
    df = _data(spark, seed=3)
    got = {r.id: r.r for r in rank_desc_by_counts(df, ["grp"], "v", "r").collect()}
    assert got == _brute(df, ["grp"])
