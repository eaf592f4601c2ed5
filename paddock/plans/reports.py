"""Dominance reports over comparable top-ten scores.

All read the calculated race results: one row per top-ten finish with a
score of eleven minus position, so eras with different points systems
compare.  ``total_races`` counts top-ten finishes, not starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.merge import semi_join_keys
from paddock.session import ensure_checkpoint_dir
from paddock.operators.ranking import (count_sum_avg, rank_over_aggregate,
                                       top_k_by_rank)

SCORE = "calculated_points"


def dominance(calculated: DataFrame, by: str, min_races: int,
              rank_name: str) -> DataFrame:
    """Rank groups by average score among those with > ``min_races`` rows.

    The rank is taken after the threshold, over kept groups only.  The
    aggregate is partial-aggregated before its shuffle, and the rank is
    spread over value ranges rather than sorted on one task.
    """
    agg = count_sum_avg(calculated, [by], SCORE)
    kept = agg.where(F.col("total_races") > min_races)
    return rank_over_aggregate(kept, "avg_points", rank_name)


def dominance_by_era(calculated: DataFrame, by: str,
                     eras: Sequence[tuple[int, int, int]],
                     rank_name: str) -> DataFrame:
    """``dominance`` inside each inclusive season range, with its threshold.

    Eras may overlap: each is a separate slice of the same input, and the
    per-era results are unioned, ranked within their era.
    """
    parts = []
    for start, end, min_races in eras:
        part = (calculated.where(F.col("race_year").between(start, end))
                .groupBy(by).agg(
                    F.count(F.lit(1)).alias("total_races"),
                    F.sum(SCORE).cast("long").alias("total_points"),
                    F.avg(SCORE).cast("double").alias("avg_points"))
                .where(F.col("total_races") > min_races)
                .select(F.lit(start).alias("era_start"),
                        F.lit(end).alias("era_end"), "*"))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return rank_over_aggregate(out, "avg_points", rank_name,
                               partition=["era_start", "era_end"])


def dominant_drivers(calculated: DataFrame, min_races: int = 50) -> DataFrame:
    return dominance(calculated, "driver_name", min_races, "driver_rank")


def dominant_teams(calculated: DataFrame, min_races: int = 100) -> DataFrame:
    return dominance(calculated, "team_name", min_races, "team_rank")


def dominant_drivers_by_era(calculated: DataFrame,
                            eras: Sequence[tuple[int, int]] = ((2011, 2020), (2001, 2010)),
                            min_races: int = 50) -> DataFrame:
    return dominance_by_era(calculated, "driver_name",
                            [(a, b, min_races) for a, b in eras], "driver_rank")


def dominant_teams_by_era(calculated: DataFrame,
                          eras: Sequence[tuple[int, int, int]] = ((2010, 2020, 100), (2001, 2010, 10))
                          ) -> DataFrame:
    return dominance_by_era(calculated, "team_name", eras, "team_rank")


def trend(calculated: DataFrame, by: str, ranked: DataFrame,
          rank_name: str, k: int) -> DataFrame:
    """Per-season measures for the top-k groups of an all-time ranking.

    The top groups are a semi-join (null-safe), not an IN list brought to
    the driver, so any number of ties at rank k is handled.
    """
    top = top_k_by_rank(ranked, rank_name, k).select(by)
    rows = semi_join_keys(calculated, top, [by])
    return count_sum_avg(rows, ["race_year", by], SCORE) \
        .select("race_year", by, "total_races", "total_points", "avg_points")


def _reusable(calculated: DataFrame) -> DataFrame:
    """Checkpoint rows read twice (ranking and trend) to the shared folder."""
    ensure_checkpoint_dir(calculated.sparkSession)
    return calculated.checkpoint(eager=True)


def top_driver_trend(calculated: DataFrame, k: int = 10,
                     min_races: int = 50) -> DataFrame:
    calculated = _reusable(calculated)
    return trend(calculated, "driver_name",
                 dominant_drivers(calculated, min_races), "driver_rank", k)


def top_team_trend(calculated: DataFrame, k: int = 5,
                   min_races: int = 100) -> DataFrame:
    calculated = _reusable(calculated)
    return trend(calculated, "team_name",
                 dominant_teams(calculated, min_races), "team_rank", k)
