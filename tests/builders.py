"""Small raw drop tables built by the tests themselves.

All names, teams and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paddock.entities import DRIVER_UPDATES_SCHEMA, ENTITIES


def raw_schema(name: str) -> T.StructType:
    if name == "driver_updates":
        return DRIVER_UPDATES_SCHEMA
    return T.StructType([*ENTITIES[name].raw_schema.fields,
                         T.StructField("file_date", T.StringType())])


def write_table(spark: SparkSession, folder: str, name: str, rows: list[tuple]) -> DataFrame:
    df = spark.createDataFrame(rows, raw_schema(name))
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return df


def circuit(cid, fd, name="Test Ring"):
    return (cid, f"ring_{cid}", name, "Townsville", "Testland", 1.0, 2.0, 10, "u", fd)


def race(rid, year, rnd, cid, fd, date=None, time="12:00:00"):
    return (rid, year, rnd, cid, f"Race {rid}", date or dt.date(year, 3, rnd), time, "u", fd)


def driver(did, fore, sur, fd, nat="Testish", dob=dt.date(1990, 1, 1)):
    return (did, f"ref{did}", did, f"D{did:02d}", (fore, sur), dob, nat, "u", fd)


def team(tid, name, fd):
    return (tid, f"team{tid}", name, "Testish", "u", fd)


def result(res_id, race_id, driver_id, team_id, position, points, fd, grid=1):
    return (res_id, race_id, driver_id, team_id, driver_id, grid, position,
            str(position) if position else "R", position or 20, float(points), 50,
            "\\N", None, None, None, "\\N", "\\N", 1, fd)


DROP1, DROP2 = "2021-03-21", "2021-03-28"


def hand_checked(spark: SparkSession, folder: str) -> str:
    """Two drops: race 1 in 2020, races 2 and 3 in 2021 (see the test)."""
    dims = {"circuits": [], "races": [], "drivers": [], "constructors": []}
    for fd in (DROP1, DROP2):
        dims["circuits"].append(circuit(1, fd))
        dims["races"] += [race(1, 2020, 1, 1, fd), race(2, 2021, 1, 1, fd),
                          race(3, 2021, 2, 1, fd)]
        dims["drivers"] += [driver(1, "Ana", "Lind", fd), driver(2, "Bo", "Berg", fd),
                            driver(3, "Cy", "Dahl", fd), driver(4, "Di", "Ek", fd)]
        dims["constructors"] += [team(1, "Aster", fd), team(2, "Boreal", fd)]
    for name, rows in dims.items():
        write_table(spark, folder, name, rows)
    write_table(spark, folder, "results", [
        result(1, 1, 1, 1, 1, 25, DROP1), result(2, 1, 2, 1, 2, 18, DROP1),
        result(3, 1, 3, 2, 10, 1, DROP1), result(4, 1, 4, 2, None, 0, DROP1),
        result(5, 2, 1, 1, 2, 9, DROP1), result(6, 2, 2, 1, 1, 12.5, DROP1),
        result(7, 2, 3, 2, 11, 0, DROP1), result(8, 2, 4, 2, None, 0, DROP1),
        result(9, 2, 2, 1, 12, 0, DROP1),
        result(5, 2, 1, 1, 3, 9, DROP2), result(10, 3, 1, 1, 8, 3.5, DROP2),
        result(11, 3, 2, 2, 1, 25, DROP2), result(12, 3, 99, 2, 3, 15, DROP2),
    ])
    for name in ("pit_stops", "lap_times", "qualifying"):
        write_table(spark, folder, name, [])
    write_table(spark, folder, "driver_updates", [])
    return folder
