"""Raw drops stored as one table per entity with a ``file_date`` column.

A *drop* is the set of rows that one weekly delivery brought: the rows of
an entity table with one ``file_date``.  Readers project the declared raw
columns with their declared types, so a scan reads only what a job needs
and a change of physical type upstream cannot leak into the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.entities import DRIVER_UPDATES_SCHEMA, DROP_COL, ENTITIES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All drops of one raw entity, typed by its declared schema."""
    entity = ENTITIES[name]
    df = spark.read.parquet(table_path(root, name))
    cols = [F.col(f.name).cast(f.dataType).alias(f.name)
            for f in entity.raw_schema.fields]
    return df.select(*cols, F.col(DROP_COL).cast("string").alias(DROP_COL))


def read_driver_updates(spark: SparkSession, root: str) -> DataFrame:
    """The day-by-day driver feed, typed."""
    df = spark.read.parquet(table_path(root, "driver_updates"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in DRIVER_UPDATES_SCHEMA.fields])


def read_circuit_types(spark: SparkSession, root: str) -> DataFrame:
    """Type of each circuit in the last drop; unknown types are NULL."""
    types = spark.read.parquet(table_path(root, "circuit_types"))
    latest = types.where(F.col(DROP_COL) == F.lit(last_drop(types)))
    return latest.select(F.col("circuitId").alias("circuit_id"),
                         F.nullif(F.col("circuitType"), F.lit("\\N")).alias("circuit_type")).distinct()


def drop_dates(df: DataFrame, column: str = DROP_COL) -> list:
    """Distinct drop dates in ascending order.

    The result has one value per delivery (a handful per month), so
    bringing it to the driver is bounded whatever the table size.
    """
    rows = (df.select(column).where(F.col(column).isNotNull())
            .distinct().orderBy(column).collect())
    return [r[0] for r in rows]


def all_drop_dates(spark: SparkSession, root: str,
                   names: tuple[str, ...] | None = None) -> list[str]:
    """Drop dates present in any of the given raw entities."""
    union = None
    for name in names or tuple(ENTITIES):
        dates = read_raw(spark, root, name).select(DROP_COL)
        union = dates if union is None else union.unionByName(dates)
    return drop_dates(union)


def last_drop(df: DataFrame) -> str | None:
    row = df.agg(F.max(DROP_COL)).first()
    return row[0] if row else None


def rows_of_drop(df: DataFrame, file_date: str) -> DataFrame:
    """Rows that one drop delivered; the filter reaches the Parquet scan."""
    return df.where(F.col(DROP_COL) == F.lit(file_date))
