"""Aggregates and rankings shared by standings and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import ensure_checkpoint_dir


def points_and_wins(df: DataFrame, keys: Sequence[str],
                    points: str = "points",
                    position: str = "position") -> DataFrame:
    """Total points (as double, NULLs ignored) and first places per group.

    Both aggregates are partial-aggregated map-side, so a hot group costs
    one row per task before the shuffle.
    """
    return df.groupBy(*keys).agg(
        F.sum(F.col(points).cast("double")).alias("total_points"),
        F.count_if(F.col(position) == 1).cast("long").alias("wins"))


def rank_in_partition(df: DataFrame, partition: Sequence[str],
                      order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``rank()`` within each partition: ties share, the next rank skips."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.rank().over(w).cast("int"))


def rank_by_points_then_wins(df: DataFrame, season: str = "race_year"
                             ) -> DataFrame:
    """Season rank by total points, then wins, both descending."""
    return rank_in_partition(
        df, [season],
        [F.col("total_points").desc_nulls_last(),
         F.col("wins").desc_nulls_last()])


def count_sum_avg(df: DataFrame, keys: Sequence[str],
                  measure: str) -> DataFrame:
    """Rows, sum and mean of one measure per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum(measure).cast("long").alias("total_points"),
        F.avg(measure).cast("double").alias("avg_points"))


def rank_over_aggregate(agg: DataFrame, order: str, name: str,
                        partition: Sequence[str] = (),
                        buckets: int = 64) -> DataFrame:
    """``rank()`` by ``order`` descending (NULLs last), without one-task sorts.

    The values are cut into ranges at approximate quantiles (a few dozen
    cut points reach the driver, whatever the row count).  Each row's rank
    is the number of rows in higher ranges, a prefix sum over per-range
    counts (a tiny table), plus its rank inside its own range, a window
    over one range.  Equal values always share a range, so ties share a
    rank exactly as ``rank()`` gives.  ``partition`` ranks within groups.

    The aggregate (one row per group) is checkpointed to the shared
    checkpoint folder first, so the cut points and the ranks read it
    instead of recomputing its upstream plan.
    """
    ensure_checkpoint_dir(agg.sparkSession)
    agg = agg.checkpoint(eager=True)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted({c for c in (agg.approxQuantile(order, probs, 0.001) or [])
                   if c is not None})
    v = F.col(order)
    # range index counted from the top: values above every cut are range 0
    idx = F.lit(0)
    for c in cuts:
        idx = idx + F.when(v <= F.lit(c), 1).otherwise(0)
    ranged = agg.withColumn("_range", F.when(v.isNull(), F.lit(len(cuts) + 1))
                            .otherwise(idx))
    counts = ranged.groupBy(*partition, "_range").agg(F.count(F.lit(1)).alias("_n"))
    higher = (Window.partitionBy(*partition).orderBy("_range")
              .rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(higher), F.lit(0)))
    local = Window.partitionBy(*partition, "_range").orderBy(v.desc_nulls_last())
    ranked = ranged.withColumn("_local", F.rank().over(local))
    offsets = counts.select(*[F.col(c).alias(f"_o_{c}") for c in (*partition, "_range")],
                            "_before")
    cond = [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in (*partition, "_range")]
    return (ranked.join(offsets, cond)
            .withColumn(name, (F.col("_before") + F.col("_local")).cast("int"))
            .drop("_range", "_local", "_before",
                  *[f"_o_{c}" for c in (*partition, "_range")]))


def top_k_by_rank(df: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Keep rank <= k; ties at k all stay, so there can be more than k."""
    return df.where(F.col(rank_col) <= k)
