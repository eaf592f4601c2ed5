"""Driver and race look-ups: filters, rankings, name functions, joins.

Rankings over large groups (a nationality can hold a third of all
drivers) are computed from pre-aggregated counts: the heavy rows are
counted per distinct sort value first, the ordered window runs over that
compact table, and the ranks join back.  No task ever sorts a whole hot
group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import date_to_text, split_part


def rank_desc_by_counts(df: DataFrame, partition: Sequence[str], value: str,
                        name: str = "rank") -> DataFrame:
    """``rank()`` by ``value`` descending (NULLs last) within ``partition``.

    rank = 1 + rows of the partition with a strictly greater value; NULL
    values rank after all non-NULL ones.  Computed over (partition, value)
    counts, so the window sees each distinct value once.
    """
    keys = [*partition, value]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*partition)
         .orderBy(F.col(value).desc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranked = counts.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(name))
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return df.join(ranked, cond).select(*df.columns, name)


def youngest_drivers(drivers: DataFrame) -> DataFrame:
    latest = drivers.agg(F.max("dob").alias("dob"))
    return drivers.join(latest, "dob").select("driver_id", "name", "dob")


def nationality_counts(drivers: DataFrame, min_count: int = 100) -> DataFrame:
    return (drivers.groupBy("nationality")
            .agg(F.count(F.lit(1)).alias("driver_count"))
            .where(F.col("driver_count") > min_count))


def age_rank_by_nationality(drivers: DataFrame) -> DataFrame:
    base = drivers.select("driver_id", "nationality", "name", "dob")
    return rank_desc_by_counts(base, ["nationality"], "dob", "age_rank")


def driver_name_functions(drivers: DataFrame) -> DataFrame:
    return drivers.select(
        "driver_id",
        F.concat(F.col("driver_ref"), F.lit("-"), F.col("code")).alias("new_driver_reference"),
        split_part("name", " ", 0).alias("forename"),
        split_part("name", " ", 1).alias("surname"),
        date_to_text("dob").alias("dob_text"),
        F.date_add(F.col("dob"), 1).alias("dob_next_day"))


def drivers_by_nationality_and_birth(drivers: DataFrame, n1: str = "Arvenian",
                                     born_from: str = "1990-01-01",
                                     n2: str = "Corvanese") -> DataFrame:
    cond = (((F.col("nationality") == F.lit(n1))
             & (F.col("dob") >= F.lit(born_from).cast("date")))
            | (F.col("nationality") == F.lit(n2)))
    return drivers.where(cond).select(
        "driver_id", "name", "nationality", F.col("dob").alias("birth_date"))


def sorted_drivers(drivers: DataFrame) -> DataFrame:
    """1-based ordinal in (nationality asc NULLs first, dob desc NULLs last, id).

    The ordinal is assembled from offsets: rows in earlier nationalities,
    plus rows with a later birth date in the same nationality, plus the
    position by id among namesakes of the same date.  Each window runs
    over distinct values, not over all rows of a hot nationality.
    """
    base = drivers.select("driver_id", "name", "nationality", "dob")
    nat = base.groupBy("nationality").agg(F.count(F.lit(1)).alias("_nn"))
    nat = nat.withColumn("_nat_off", F.coalesce(F.sum("_nn").over(
        Window.orderBy(F.col("nationality").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    day = base.groupBy("nationality", "dob").agg(F.count(F.lit(1)).alias("_nd"))
    day = day.withColumn("_day_off", F.coalesce(F.sum("_nd").over(
        Window.partitionBy("nationality").orderBy(F.col("dob").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = base.withColumn("_rn", F.row_number().over(
        Window.partitionBy("nationality", "dob").orderBy("driver_id")))
    nat = nat.select(F.col("nationality").alias("_n_nat"), "_nat_off")
    day = day.select(F.col("nationality").alias("_d_nat"),
                     F.col("dob").alias("_d_dob"), "_day_off")
    out = within.join(nat, F.col("nationality").eqNullSafe(F.col("_n_nat")))
    out = out.join(day, F.col("nationality").eqNullSafe(F.col("_d_nat"))
                   & F.col("dob").eqNullSafe(F.col("_d_dob")))
    ordinal = (F.col("_nat_off") + F.col("_day_off") + F.col("_rn")).cast("long")
    return out.select("driver_id", "name", "nationality", "dob",
                      ordinal.alias("ordinal"))


def season_opening_races(races: DataFrame, year: int = 2019,
                         max_round: int = 5) -> DataFrame:
    return races.where((F.col("race_year") == year)
                       & (F.col("round") <= max_round)).select(
        "race_id", "race_year", "round", "circuit_id", "name", "race_timestamp")


# -- circuit / race joins ----------------------------------------------------------

CIRCUIT_COLUMNS = ["circuit_id", "circuit_name", "circuit_location",
                   "circuit_race_country"]
RACE_COLUMNS = ["race_id", "race_circuit_id", "race_name", "race_round"]


def circuit_race_sides(circuits: DataFrame, races: DataFrame,
                       year: int = 2019, max_circuit_id: int = 70):
    left = circuits.where(F.col("circuit_id") < max_circuit_id).select(
        "circuit_id", F.col("name").alias("circuit_name"),
        F.col("location").alias("circuit_location"),
        F.col("race_country").alias("circuit_race_country"))
    right = races.where(F.col("race_year") == year).select(
        "race_id", F.col("circuit_id").alias("race_circuit_id"),
        F.col("name").alias("race_name"), F.col("round").alias("race_round"))
    return left, right


def circuit_races(circuits: DataFrame, races: DataFrame, how: str,
                  year: int = 2019, max_circuit_id: int = 70) -> DataFrame:
    """Circuits joined to one season's races with any join type."""
    left, right = circuit_race_sides(circuits, races, year, max_circuit_id)
    if how == "cross":
        return left.crossJoin(right).select(*CIRCUIT_COLUMNS, *RACE_COLUMNS)
    cond = left["circuit_id"] == right["race_circuit_id"]
    if how in ("semi", "anti"):
        return left.join(right, cond, f"left_{how}").select(*CIRCUIT_COLUMNS)
    return left.join(right, cond, how).select(*CIRCUIT_COLUMNS, *RACE_COLUMNS)


SIDE_COLUMNS = ["driver_name", "team", "total_points", "wins", "rank"]


def compare_seasons(standings: DataFrame, year_a: int = 2018,
                    year_b: int = 2020, how: str = "full") -> DataFrame:
    """Two seasons' driver standings side by side on driver name."""
    def side(year: int, suffix: str) -> DataFrame:
        return standings.where(F.col("race_year") == year).select(
            *[F.col(c).alias(f"{c}_{suffix}") for c in SIDE_COLUMNS])

    a, b = side(year_a, "a"), side(year_b, "b")
    cols_a = [f"{c}_a" for c in SIDE_COLUMNS]
    cols_b = [f"{c}_b" for c in SIDE_COLUMNS]
    if how == "cross":
        return a.crossJoin(b).select(*cols_a, *cols_b)
    cond = a["driver_name_a"] == b["driver_name_b"]
    if how in ("semi", "anti"):
        kept = a.join(b, cond, f"left_{how}")
        nulls = [F.lit(None).cast(b.schema[c].dataType).alias(c) for c in cols_b]
        return kept.select(*cols_a, *nulls)
    return a.join(b, cond, how).select(*cols_a, *cols_b)


def filter_expr(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Filter by SQL text or a Column (conjunctions, disjunctions, ranges)."""
    return df.where(predicate)
