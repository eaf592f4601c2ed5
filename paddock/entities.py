"""Declarative specs of the eight raw entities.

Each spec carries what the ingestion job needs: the declared raw schema,
the raw file layout, how raw names map to stored snake-case names, the
upsert key and the load mode.  One generic loader (``plans.ingest``) runs
all eight from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

DROP_COL = "file_date"

NAME_STRUCT = T.StructType([
    T.StructField("forename", T.StringType()),
    T.StructField("surname", T.StringType()),
])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, D, F, DT = (T.StringType(), T.LongType(), T.IntegerType(),
                     T.DoubleType(), T.FloatType(), T.DateType())


@dataclass(frozen=True)
class Entity:
    """How one raw entity is read, renamed, keyed and stored."""

    name: str
    raw_schema: T.StructType
    # raw column -> stored column; raw columns absent here are dropped
    renames: dict[str, str]
    raw_keys: tuple[str, ...]
    mode: str                      # "replace" (dimension) or "upsert" (fact)
    file_format: str               # layout of the raw drop files
    file_pattern: str              # file or glob below raw/<file_date>/
    header: bool = False
    multiline: bool = False
    # how a stored table is laid out: a column name, or "race_bucket"
    layout: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(self.renames[k] for k in self.raw_keys)

    @property
    def raw_columns(self) -> list[str]:
        return [f.name for f in self.raw_schema.fields]


CIRCUITS = Entity(
    name="circuits",
    raw_schema=_schema(("circuitId", L), ("circuitRef", S), ("name", S),
                       ("location", S), ("country", S), ("lat", D),
                       ("lng", D), ("alt", I), ("url", S)),
    renames={"circuitId": "circuit_id", "circuitRef": "circuit_ref",
             "name": "name", "location": "location",
             "country": "race_country", "lat": "latitude",
             "lng": "longitude", "alt": "altitude"},
    raw_keys=("circuitId",), mode="replace", file_format="csv",
    file_pattern="circuits.csv", header=True)

RACES = Entity(
    name="races",
    raw_schema=_schema(("raceId", L), ("year", I), ("round", I),
                       ("circuitId", L), ("name", S), ("date", DT),
                       ("time", S), ("url", S)),
    renames={"raceId": "race_id", "year": "race_year", "round": "round",
             "circuitId": "circuit_id", "name": "name"},
    raw_keys=("raceId",), mode="replace", file_format="csv",
    file_pattern="races.csv", header=True, layout="race_year")

CONSTRUCTORS = Entity(
    name="constructors",
    raw_schema=_schema(("constructorId", L), ("constructorRef", S),
                       ("name", S), ("nationality", S), ("url", S)),
    renames={"constructorId": "constructor_id",
             "constructorRef": "constructor_ref", "name": "name",
             "nationality": "nationality"},
    raw_keys=("constructorId",), mode="replace", file_format="json",
    file_pattern="constructors.json")

DRIVERS = Entity(
    name="drivers",
    raw_schema=_schema(("driverId", L), ("driverRef", S), ("number", I),
                       ("code", S), ("name", NAME_STRUCT), ("dob", DT),
                       ("nationality", S), ("url", S)),
    renames={"driverId": "driver_id", "driverRef": "driver_ref",
             "number": "number", "code": "code", "name": "name",
             "dob": "dob", "nationality": "nationality"},
    raw_keys=("driverId",), mode="replace", file_format="json",
    file_pattern="drivers.json")

RESULTS = Entity(
    name="results",
    raw_schema=_schema(("resultId", L), ("raceId", L), ("driverId", L),
                       ("constructorId", L), ("number", I), ("grid", I),
                       ("position", I), ("positionText", S),
                       ("positionOrder", I), ("points", F), ("laps", I),
                       ("time", S), ("milliseconds", I), ("fastestLap", I),
                       ("rank", I), ("fastestLapTime", S),
                       ("fastestLapSpeed", S), ("statusId", I)),
    renames={"resultId": "result_id", "raceId": "race_id",
             "driverId": "driver_id", "constructorId": "constructor_id",
             "number": "number", "grid": "grid", "position": "position",
             "positionText": "position_text",
             "positionOrder": "position_order", "points": "points",
             "laps": "laps", "time": "time", "milliseconds": "milliseconds",
             "fastestLap": "fastest_lap", "rank": "rank",
             "fastestLapTime": "fastest_lap_time",
             "fastestLapSpeed": "fastest_lap_speed"},
    raw_keys=("raceId", "driverId"), mode="upsert", file_format="json",
    file_pattern="results.json", layout="race_bucket",
    extra={"keep_lowest": "resultId"})

PIT_STOPS = Entity(
    name="pit_stops",
    raw_schema=_schema(("raceId", L), ("driverId", L), ("stop", I),
                       ("lap", I), ("time", S), ("duration", S),
                       ("milliseconds", I)),
    renames={"raceId": "race_id", "driverId": "driver_id", "stop": "stop",
             "lap": "lap", "time": "time", "duration": "duration",
             "milliseconds": "milliseconds"},
    raw_keys=("raceId", "driverId", "stop"), mode="upsert",
    file_format="json", file_pattern="pit_stops.json", multiline=True,
    layout="race_bucket")

LAP_TIMES = Entity(
    name="lap_times",
    raw_schema=_schema(("raceId", L), ("driverId", L), ("lap", I),
                       ("position", I), ("time", S), ("milliseconds", I)),
    renames={"raceId": "race_id", "driverId": "driver_id", "lap": "lap",
             "position": "position", "time": "time",
             "milliseconds": "milliseconds"},
    raw_keys=("raceId", "driverId", "lap"), mode="upsert",
    file_format="csv", file_pattern="lap_times/lap_times_split*.csv",
    layout="race_bucket")

QUALIFYING = Entity(
    name="qualifying",
    raw_schema=_schema(("qualifyId", L), ("raceId", L), ("driverId", L),
                       ("constructorId", L), ("number", S), ("position", I),
                       ("q1", S), ("q2", S), ("q3", S)),
    renames={"qualifyId": "qualify_id", "raceId": "race_id",
             "driverId": "driver_id", "constructorId": "constructor_id",
             "number": "number", "position": "position", "q1": "q1",
             "q2": "q2", "q3": "q3"},
    raw_keys=("qualifyId",), mode="upsert", file_format="json",
    file_pattern="qualifying/qualifying_split*.json", multiline=True,
    layout="race_bucket")

ENTITIES: dict[str, Entity] = {e.name: e for e in (
    CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES,
    QUALIFYING)}

DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")

# Day-by-day driver feed used by keyed merges.
DRIVER_UPDATES_SCHEMA = _schema(("driverId", L), ("dob", DT),
                                ("name", NAME_STRUCT), ("batch_date", DT))

# Ids per range bucket of race_id in stored fact tables.  New drops touch
# the newest races, so a range (not hash) bucket keeps an upsert's rewrite
# to a few folders.
RACE_BUCKET_WIDTH = 1000
