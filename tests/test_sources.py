"""Raw drop files round-trip through the typed scanners; dirty input stays tolerant."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from paddock.functions.columns import lap_time_ms, race_timestamp, split_part
from paddock.sources.drops import read_raw
from tests.builders import circuit, driver, race, write_table


def _drop_folder():
    root = tempfile.mkdtemp(prefix="raw-")
    os.makedirs(os.path.join(root, "2021-03-21", "lap_times"))
    os.makedirs(os.path.join(root, "2021-03-21", "qualifying"))
    return root, os.path.join(root, "2021-03-21")


def test_column_helpers(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 3, 14), "14:05:00", "Ana Maria  Lind", "1:02.345"),
         (dt.date(2021, 3, 14), "TBC", "Solo", "62.345"),
         (dt.date(2021, 3, 14), "\\N", None, "")],
        "d date, t string, name string, lap string")
    out = df.select(race_timestamp("d", "t").cast("string").alias("ts"),
                    split_part("name", " ", 0).alias("f"),
                    split_part("name", " ", 1).alias("s"),
                    lap_time_ms("lap").alias("ms")).collect()
    assert [tuple(r) for r in out] == [
        ("2021-03-14 14:05:00", "Ana", "Maria", 62345),
        (None, "Solo", None, None),
        (None, None, None, None)]


def test_read_raw_types_and_drop_filter_pushdown(spark):
    folder = tempfile.mkdtemp(prefix="typed-")
    write_table(spark, folder, "races", [race(1, 2020, 1, 1, "2021-03-21"),
                                         race(1, 2020, 1, 1, "2021-03-28")])
    df = read_raw(spark, folder, "races").where(F.col("file_date") == "2021-03-28")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-03-28)]" in plan
    assert df.count() == 1
