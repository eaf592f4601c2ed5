"""Race analytics over the processed tables after all drops.

Every function takes stored-shape DataFrames (as ``DropState`` or the
storing pipeline yields them) and returns a DataFrame.  Aggregations are
written so Spark partial-aggregates before each shuffle; per-race and
per-driver windows only run on compact, pre-aggregated inputs or on
partitions bounded by one race or one driver-season.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms


def _races_year(races: DataFrame) -> DataFrame:
    return races.select("race_id", "race_year")


def results_in_races(results: DataFrame, races: DataFrame,
                     require_driver: bool = True) -> DataFrame:
    """Results whose race is known, with the race's season."""
    res = results.where(F.col("driver_id").isNotNull()) if require_driver else results
    return res.join(_races_year(races), "race_id")


# -- laps --------------------------------------------------------------------

def driver_lap_summary(laps: DataFrame) -> DataFrame:
    return laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps_timed"),
        F.count("milliseconds").alias("laps_with_ms"),
        F.min("milliseconds").cast("int").alias("best_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.sum("milliseconds").cast("long").alias("total_ms"))


def fastest_lap_per_race(laps: DataFrame) -> DataFrame:
    """Every (race, driver, lap) that set its race's least lap time.

    The window holds one race's laps and takes them in the order in which
    cleaning leaves them, so they are neither shuffled nor sorted again.
    """
    best = F.min("milliseconds").over(Window.partitionBy("race_id"))
    return (laps.where(F.col("milliseconds").isNotNull() & F.col("race_id").isNotNull())
            .withColumn("_best", best).where(F.col("milliseconds") == F.col("_best"))
            .select("race_id", "driver_id", "lap",
                    F.col("milliseconds").cast("int")))


def lap_position_changes(laps: DataFrame) -> DataFrame:
    out = laps.groupBy("race_id", "driver_id").agg(
        F.min("lap").alias("first_lap"),
        F.min_by("position", "lap").alias("first_position"),
        F.max("lap").alias("last_lap"),
        F.max_by("position", "lap").alias("last_position"),
        F.count_if(F.col("position") == 1).cast("long").alias("laps_led"))
    return out.select(
        "race_id", "driver_id", "first_lap", "first_position", "last_lap",
        "last_position",
        (F.col("first_position") - F.col("last_position")).cast("int")
        .alias("places_gained"), "laps_led")


def approx_lap_time_quantiles(laps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile lap time per race, approximately.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges summaries across tasks, so a long race costs constant memory.
    With ``accuracy`` a the rank error is at most n / a.
    """
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return (laps.where(F.col("milliseconds").isNotNull())
            .groupBy("race_id")
            .agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
            .select("race_id", "laps",
                    F.col("_q")[0].cast("int").alias("p50_ms"),
                    F.col("_q")[1].cast("int").alias("p90_ms")))


def stint_lengths(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Stints between pit stops, per race and driver.

    Pit laps and timed laps are merged into one stream per race and
    driver; a running count of pit laps strictly before each timed lap
    numbers its stint (a pit lap sorts after the timed lap of the same
    number).  The window holds one driver's race, a few dozen rows.
    """
    pit = (stops.select("race_id", "driver_id", "lap").distinct()
           .select("race_id", "driver_id", "lap", F.lit(1).alias("_pit"),
                   F.lit(None).cast("int").alias("milliseconds")))
    timed = laps.select("race_id", "driver_id", "lap", F.lit(0).alias("_pit"),
                        "milliseconds")
    events = timed.unionByName(pit)
    w = (Window.partitionBy("race_id", "driver_id")
         .orderBy("lap", "_pit")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = events.withColumn("stint", (F.sum("_pit").over(w) + 1).cast("int"))
    return (numbered.where(F.col("_pit") == 0)
            .groupBy("race_id", "driver_id", "stint")
            .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
                 F.count(F.lit(1)).alias("laps"),
                 F.avg("milliseconds").alias("mean_ms")))


# -- pit stops -----------------------------------------------------------------

def pit_stop_summary(stops: DataFrame, results: DataFrame,
                     races: DataFrame) -> DataFrame:
    team = results.select("race_id", "driver_id", "constructor_id")
    return (stops.join(team, ["race_id", "driver_id"])
            .join(_races_year(races), "race_id")
            .groupBy("race_year", "constructor_id")
            .agg(F.count(F.lit(1)).alias("stops"),
                 F.avg("milliseconds").alias("mean_ms"),
                 F.min("milliseconds").cast("int").alias("fastest_ms"),
                 F.count_distinct("driver_id").alias("drivers")))


# -- results -------------------------------------------------------------------

def grid_to_finish(results: DataFrame, races: DataFrame) -> DataFrame:
    counted = results_in_races(results, races).where(
        (F.col("grid") > 0) & F.col("position").isNotNull())
    gain = F.col("grid") - F.col("position")
    return counted.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("races"), F.avg(gain).alias("mean_gain"),
        F.max(gain).cast("int").alias("best_gain"))


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Head-to-head of drivers sharing a team in a race.

    A self-join on (race, team) pairs the cars a team entered in one race,
    a handful per group; the pairs are then aggregated per season.
    """
    base = results_in_races(results, races).select(
        "race_id", "race_year", "constructor_id", "driver_id", "position_order")
    a = base.alias("a")
    b = base.select("race_id", "constructor_id",
                    F.col("driver_id").alias("b_driver"),
                    F.col("position_order").alias("b_order")).alias("b")
    pairs = a.join(b, ["race_id", "constructor_id"]).where(
        F.col("driver_id") < F.col("b_driver"))
    return pairs.groupBy(
        "race_year", "constructor_id",
        F.col("driver_id").alias("driver_a"),
        F.col("b_driver").alias("driver_b")).agg(
        F.count_distinct("race_id").alias("races_together"),
        F.count_if(F.col("position_order") < F.col("b_order")).cast("long").alias("a_ahead"),
        F.count_if(F.col("b_order") < F.col("position_order")).cast("long").alias("b_ahead"))


def _with_race_date(results: DataFrame, races_dated: DataFrame) -> DataFrame:
    return results.where(F.col("driver_id").isNotNull()).join(
        races_dated.select("race_id", "race_year", "race_day"), "race_id")


def points_progression(results: DataFrame, races_dated: DataFrame) -> DataFrame:
    """Running season total per driver, race by race (race date, then id).

    A driver's season can be long, so the running sum is built in two
    levels: month totals are prefix-summed over a driver-season's months
    (a dozen rows), and each month adds its own running sum on top.  No
    window ever holds more than one driver-month.  NULL points add nothing.
    """
    df = _with_race_date(results, races_dated).withColumn(
        "_pts", F.coalesce(F.col("points").cast("double"), F.lit(0.0))
    ).withColumn("_month", F.trunc("race_day", "month"))
    season = ["driver_id", "race_year"]
    months = df.groupBy(*season, "_month").agg(F.sum("_pts").alias("_month_pts"))
    before = (Window.partitionBy(*season).orderBy(F.col("_month").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
    months = months.withColumn(
        "_offset", F.coalesce(F.sum("_month_pts").over(before), F.lit(0.0)))
    within = (Window.partitionBy(*season, "_month")
              .orderBy(F.col("race_day").asc_nulls_first(), "race_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = df.withColumn("_run", F.sum("_pts").over(within))
    out = running.join(months, [*season, "_month"], "left")
    return out.select("race_id", "driver_id", "race_year",
                      (F.coalesce(F.col("_offset"), F.lit(0.0)) + F.col("_run"))
                      .alias("cumulative_points"))


def rolling_form(results: DataFrame, races_dated: DataFrame,
                 window_races: int = 5) -> DataFrame:
    """Mean points over a driver's last ``window_races`` results.

    Careers are split into month blocks.  Each block is computed on its
    own, preceded by a *halo*: the last ``window_races - 1`` results before
    it, taken from the tails of the preceding blocks (every block holds at
    least one result, so that many blocks always suffice).  The windows
    therefore never hold more than one block plus a few rows, whatever a
    driver's career length.  NULL points are ignored by the mean.
    """
    k = window_races - 1
    df = _with_race_date(results, races_dated).withColumn(
        "_block", F.trunc("race_day", "month"))
    order = [F.col("race_day").asc_nulls_first(), F.col("race_id")]
    desc_in_block = Window.partitionBy("driver_id", "_block").orderBy(
        F.col("race_day").desc_nulls_last(), F.col("race_id").desc())
    row = F.struct("race_day", "race_id", F.col("points").cast("double").alias("p"))
    tails = (df.withColumn("_r", F.row_number().over(desc_in_block))
             .where(F.col("_r") <= k)
             .groupBy("driver_id", "_block")
             .agg(F.collect_list(row).alias("_tail")))
    prev = (Window.partitionBy("driver_id").orderBy(F.col("_block").asc_nulls_first())
            .rowsBetween(-k, -1))
    halos = tails.select(
        "driver_id", "_block",
        F.flatten(F.collect_list("_tail").over(prev)).alias("_halo"))
    halo_rows = (halos.select("driver_id", "_block", F.explode("_halo").alias("h"))
                 .select("driver_id", "_block", F.col("h.race_day").alias("race_day"),
                         F.col("h.race_id").alias("race_id"),
                         F.col("h.p").alias("_p"), F.lit(True).alias("_halo")))
    own = df.select("driver_id", "_block", "race_day", "race_id",
                    F.col("points").cast("double").alias("_p"),
                    F.lit(False).alias("_halo"))
    w = (Window.partitionBy("driver_id", "_block").orderBy(*order)
         .rowsBetween(-k, Window.currentRow))
    both = own.unionByName(halo_rows).withColumn("form", F.avg("_p").over(w))
    return both.where(~F.col("_halo")).select("race_id", "driver_id", "form")


def constructor_reliability(results: DataFrame, races: DataFrame) -> DataFrame:
    out = results.join(_races_year(races), "race_id").groupBy(
        "race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count("position").alias("classified"))
    return out.withColumn(
        "dnf_rate", 1.0 - F.col("classified") / F.col("starts"))


def driver_career_summary(results: DataFrame, qualifying: DataFrame,
                          races: DataFrame) -> DataFrame:
    res = results_in_races(results, races)
    career = res.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == 1).cast("long").alias("wins"),
        F.count_if(F.col("position").between(1, 3)).cast("long").alias("podiums"),
        F.sum(F.col("points").cast("double")).alias("points"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"))
    poles = (qualifying.where(F.col("position") == 1)
             .groupBy("driver_id").agg(F.count(F.lit(1)).alias("poles")))
    return career.join(poles, "driver_id", "left").select(
        "driver_id", "starts", "wins", "podiums", "points",
        F.coalesce("poles", F.lit(0)).cast("long").alias("poles"),
        "first_season", "last_season")


def race_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """One line per race; ties of winner, pole or fastest go to the smallest id."""
    r = races.select("race_id", "race_year", F.col("name").alias("race_name"))

    def smallest_where(cond):
        return F.min(F.when(cond & F.col("driver_id").isNotNull(), F.col("driver_id")))

    agg = results.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("starters"),
        F.count("position").alias("finishers"),
        smallest_where(F.col("position") == 1).alias("winner_id"),
        smallest_where(F.col("grid") == 1).alias("pole_id"),
        smallest_where(F.col("rank") == 1).alias("fastest_lap_id"))
    return agg.join(r, "race_id").select(
        "race_id", "race_year", "race_name", "starters", "finishers",
        "winner_id", "pole_id", "fastest_lap_id")


def circuit_winners(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit: races held, distinct winners and the most frequent winner.

    Wins are first counted per (circuit, driver), a compact table, then
    reduced per circuit with ``min_by`` over (most wins, smallest id).
    """
    wins = (results.where((F.col("position") == 1) & F.col("driver_id").isNotNull())
            .join(races.select("race_id", "circuit_id"), "race_id"))
    per_driver = wins.groupBy("circuit_id", "driver_id").agg(
        F.count(F.lit(1)).alias("w"), F.count_distinct("race_id").alias("_r"))
    top = per_driver.groupBy("circuit_id").agg(
        F.min_by("driver_id", F.struct(-F.col("w"), F.col("driver_id"))).alias("top_winner_id"),
        F.max("w").alias("top_winner_wins"),
        F.count(F.lit(1)).alias("distinct_winners"))
    held = wins.groupBy("circuit_id").agg(F.count_distinct("race_id").alias("races_held"))
    return held.join(top, "circuit_id").select(
        "circuit_id", "races_held", "distinct_winners", "top_winner_id",
        "top_winner_wins")


def team_changes_mid_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """Drivers with two or more teams in a season.

    Teams are first made distinct per (season, driver, team), so the
    collected set per group is bounded by the teams a driver drove for.
    """
    res = results_in_races(results, races)
    races_per = res.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("races"))
    teams = (res.where(F.col("constructor_id").isNotNull())
             .select("race_year", "driver_id", "constructor_id").distinct()
             .groupBy("race_year", "driver_id")
             .agg(F.sort_array(F.collect_list("constructor_id")).alias("teams")))
    return (teams.where(F.size("teams") >= 2)
            .join(races_per, ["race_year", "driver_id"])
            .select("race_year", "driver_id", "teams", "races"))


def approx_distinct_drivers(results: DataFrame, races: DataFrame,
                            rsd: float = 0.01) -> DataFrame:
    """Distinct drivers per season by HyperLogLog++, plus exact result counts.

    The sketch is merged across tasks, so memory per season is fixed
    whatever the number of results.
    """
    res = results_in_races(results, races)
    return res.groupBy("race_year").agg(
        F.approx_count_distinct("driver_id", rsd).alias("drivers"),
        F.count(F.lit(1)).alias("results"))


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    best = F.least(lap_time_ms("q1"), lap_time_ms("q2"), lap_time_ms("q3"))
    q = qualifying.select("qualify_id", "race_id", "driver_id",
                          best.alias("best_ms"))
    pole = q.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    return q.join(pole, "race_id", "left").select(
        "qualify_id", "race_id", "driver_id", "best_ms",
        F.col("pole_ms").cast("int"),
        (F.col("best_ms") - F.col("pole_ms")).cast("int").alias("gap_ms"))


# -- presentation-based --------------------------------------------------------

def wins_by_nationality_decade(race_results: DataFrame) -> DataFrame:
    wins = race_results.where(F.col("position") == 1)
    decade = (F.col("race_year") - F.pmod(F.col("race_year"), F.lit(10))).cast("int")
    return wins.groupBy(decade.alias("decade"), "driver_nationality").agg(
        F.count(F.lit(1)).alias("wins"),
        F.count_distinct("driver_id").alias("winners"))


def season_driver_points(race_results: DataFrame,
                         years: Sequence[int] = (2019, 2020)) -> DataFrame:
    agg = (race_results.where(F.col("race_year").isin(list(years)))
           .groupBy("race_year", "driver_name")
           .agg(F.sum(F.col("points").cast("double")).alias("total_points"),
                F.count_distinct("race_name").alias("number_of_races")))
    w = Window.partitionBy("race_year").orderBy(F.col("total_points").desc_nulls_last())
    return agg.withColumn("rank", F.rank().over(w).cast("int"))


def race_results_counts(race_results: DataFrame,
                        years: Sequence[int] = (2019, 2020),
                        driver: str = "Elio Marrovanti") -> DataFrame:
    rr = race_results.where(F.col("race_year").isin(list(years)))
    mine = F.col("driver_name") == F.lit(driver)
    return rr.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("race_name").alias("race_name_count"),
        F.count_distinct("race_name").alias("distinct_race_names"),
        F.sum(F.when(mine, F.col("points").cast("double"))).alias("driver_points"),
        F.count_distinct(F.when(mine, F.col("race_name"))).alias("driver_races"))


def season_champions(driver_standings: DataFrame,
                     constructor_standings: DataFrame) -> DataFrame:
    """Rank-1 drivers and teams per season; ties give several champions."""
    d = (driver_standings.where(F.col("rank") == 1).groupBy("race_year")
         .agg(F.sort_array(F.collect_list("driver_name")).alias("driver_champions"),
              F.max("total_points").alias("champion_points")))
    t = (constructor_standings.where(F.col("rank") == 1).groupBy("race_year")
         .agg(F.sort_array(F.collect_list("team")).alias("team_champions")))
    seasons = driver_standings.select("race_year").unionByName(
        constructor_standings.select("race_year")).distinct()
    return (seasons.join(d, "race_year", "left").join(t, "race_year", "left")
            .select("race_year",
                    F.coalesce("driver_champions", F.array().cast("array<string>")).alias("driver_champions"),
                    F.coalesce("team_champions", F.array().cast("array<string>")).alias("team_champions"),
                    "champion_points"))


def unmatched_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                      drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Stored results the presentation inner joins would drop, with why."""
    r = races.select("race_id", F.lit(True).alias("_race"),
                     F.col("circuit_id").alias("_circuit_id"))
    c = circuits.select(F.col("circuit_id").alias("_circuit_id"),
                        F.lit(True).alias("_circuit"))
    d = drivers.select("driver_id", F.lit(True).alias("_driver"))
    k = constructors.select("constructor_id", F.lit(True).alias("_team"))
    df = (results.select("race_id", "driver_id", "constructor_id")
          .join(r, "race_id", "left").join(c, "_circuit_id", "left")
          .join(d, "driver_id", "left").join(k, "constructor_id", "left"))
    missing_race = F.col("_race").isNull()
    out = df.select(
        "race_id", "driver_id",
        missing_race.alias("missing_race"),
        (~missing_race & F.col("_circuit").isNull()).alias("missing_circuit"),
        F.col("_driver").isNull().alias("missing_driver"),
        F.col("_team").isNull().alias("missing_constructor"))
    return out.where(F.col("missing_race") | F.col("missing_circuit")
                     | F.col("missing_driver") | F.col("missing_constructor"))


def lap_overtakes(laps: DataFrame) -> DataFrame:
    """Places gained and lost lap on lap, per race and driver.

    Each timed lap is compared with the same driver's previous timed lap
    in the race (by lap number); a lower position is places gained, a
    higher one places lost.  The window is one driver's race.
    """
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    delta = F.lag("position").over(w) - F.col("position")
    moves = laps.select("race_id", "driver_id", "lap", delta.alias("_d"))
    return moves.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.coalesce(F.sum(F.when(F.col("_d") > 0, F.col("_d"))), F.lit(0))
        .cast("long").alias("places_gained"),
        F.coalesce(F.sum(F.when(F.col("_d") < 0, -F.col("_d"))), F.lit(0))
        .cast("long").alias("places_lost"),
        F.count_if(F.col("_d") != 0).cast("long").alias("position_changes"))


def lap_time_consistency(laps: DataFrame, within_percent: int = 107) -> DataFrame:
    """How even a driver's laps were in a race.

    Per race and driver: the sample standard deviation of lap times, and
    the share of timed laps within ``within_percent`` of the driver's best lap
    (slow pit, safety-car and incident laps fall outside).  The window holds
    one driver's race.  The comparison is in integers, so a lap exactly at
    the limit counts.
    """
    known = F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()
    best = F.min("milliseconds").over(Window.partitionBy("race_id", "driver_id"))
    return (laps.where(known & F.col("milliseconds").isNotNull()).withColumn("_best", best)
            .groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("laps_with_ms"),
                 F.stddev_samp("milliseconds").alias("stddev_ms"),
                 (F.count_if(F.col("milliseconds").cast("long") * 100
                             <= F.col("_best").cast("long") * within_percent)
                  / F.count(F.lit(1))).alias("share_near_best")))
