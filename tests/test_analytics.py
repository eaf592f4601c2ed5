"""Analytics checked against brute force, exact counts and held-out accuracy."""

from __future__ import annotations

import inspect
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.entities import ENTITIES
from paddock.plans import dimension_history, history_jobs, jobs, republish, spellings, stored_jobs, withdraw
from tests.conftest import data_dir


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.race_id: r for r in jobs.approx_lap_time_quantiles(spark, sf001).collect()}
    laps = jobs.drop_state(spark, sf001).fact("lap_times") \
        .where("milliseconds IS NOT NULL").select("race_id", "milliseconds").toPandas()
    assert set(got) == set(laps.race_id.unique())
    for race_id, grp in laps.groupby("race_id"):
        values = np.sort(grp.milliseconds.values)
        n = len(values)
        row = got[race_id]
        assert row.laps == n
        for q, v in ((0.5, row.p50_ms), (0.9, row.p90_ms)):
            target = math.ceil(q * n)
            lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_drivers_within_five_percent(spark, sf001):
    got = {r.race_year: r for r in jobs.approx_distinct_drivers(spark, sf001).collect()}
    st = jobs.drop_state(spark, sf001)
    exact = (st.fact("results").where("driver_id IS NOT NULL")
             .join(st.dimension("races").select("race_id", "race_year"), "race_id")
             .groupBy("race_year").agg(F.count_distinct("driver_id").alias("d"),
                                       F.count(F.lit(1)).alias("n")).collect())
    for r in exact:
        assert abs(got[r.race_year].drivers - r.d) <= 0.05 * r.d
        assert got[r.race_year].results == r.n


def test_stints_brute_force(spark, sf0001):
    st = jobs.drop_state(spark, sf0001)
    laps = st.fact("lap_times").select("race_id", "driver_id", "lap", "milliseconds").toPandas()
    stops = st.fact("pit_stops").select("race_id", "driver_id", "lap").toPandas()
    pit = {k: sorted(set(g.lap)) for k, g in stops.groupby(["race_id", "driver_id"])}
    want = {}
    for r in laps.itertuples():
        below = sum(1 for p in pit.get((r.race_id, r.driver_id), []) if p < r.lap)
        want.setdefault((r.race_id, r.driver_id, below + 1), []).append(r.lap)
    got = {(r.race_id, r.driver_id, r.stint): (r.first_lap, r.last_lap, r.laps)
           for r in jobs.stint_lengths(spark, sf0001).collect()}
    assert got == {k: (min(v), max(v), len(v)) for k, v in want.items()}


def test_podium_model_beats_base_rate(spark):
    root = data_dir("sf0.1")
    scored = jobs.podium_model(spark, root)
    st = jobs.drop_state(spark, root)
    label = st.fact("results").select(
        "result_id", F.when(F.col("position").between(1, 3), 1).otherwise(0).alias("y"))
    pdf = scored.join(label, "result_id").toPandas()
    y, p = pdf.y.values, pdf.probability.values
    assert ((p >= 0) & (p <= 1)).all()
    order = np.argsort(p)
    ranks = np.empty(len(p))
    ranks[order] = np.arange(1, len(p) + 1)
    pos = y.sum()
    auc = (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * (len(y) - pos))
    train = (st.fact("results").join(st.dimension("races").select("race_id", "race_year"), "race_id")
             .where("race_year <= 2019"))
    rate = train.select(F.avg(F.when(F.col("position").between(1, 3), 1.0).otherwise(0.0))).first()[0]
    eps = 1e-9
    model_loss = -np.mean(y * np.log(p + eps) + (1 - y) * np.log(1 - p + eps))
    base_loss = -np.mean(y * np.log(rate) + (1 - y) * np.log(1 - rate))
    assert auc >= 0.7 and model_loss < base_loss


HELPERS = ("raw_tables", "drop_state", "races_dated", "circuit_races", "ingest_entity_job")
# rebuild_all_drops runs all that these do
IN_REBUILD = (*(f"ingest_{name}" for name in ENTITIES), "ingest_drop", "process_drop", "race_results",
              "calculated_race_results", "refresh_standings")
ODD_JOBS = {f"{module.__name__.rsplit('.', 1)[1]}.{name}": job for module in (jobs, stored_jobs, history_jobs, republish, dimension_history, spellings, withdraw)
            for name, job in vars(module).items()
            if inspect.isfunction(job) and job.__module__ == module.__name__
            and list(inspect.signature(job).parameters)[:2] == ["spark", "root"] and not name.startswith("_")
            and name not in (*HELPERS, *IN_REBUILD, "podium_model")}


@pytest.mark.parametrize("job", ODD_JOBS.values(), ids=ODD_JOBS)
def test_runs_on_odd_tables(spark, job):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    job(spark, odd).write.format("noop").mode("overwrite").save()
