"""Ingestion jobs: raw drops into typed, snake-case processed tables.

Dimensions (circuits, races, constructors, drivers) are replaced whole by
each drop.  Facts (results, pit stops, lap times, qualifying) are cleaned
inside the drop and upserted by key into tables laid out by a range bucket of
the key's first column (``race_id``, or ``qualify_id`` for qualifying), so a
weekly drop rewrites a few folders, not the table, and no key changes folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.entities import (DROP_COL, ENTITIES, RACE_BUCKET_WIDTH,
                              Entity)
from paddock.functions.columns import (full_name, race_bucket,
                                       race_timestamp, with_lineage)
from paddock.operators.dedupe import HELD_COL, sort_partitions
from paddock.operators.state import clean_drop_rows, mark_drop_rows
from paddock.session import shuffles_freed, written_unsorted
from paddock.sinks.publish import new_stage, remove_stage
from paddock.sinks.tables import (add_once, path_exists, read_table, replace_staged, table_exists,
                                  upsert_staged, write_full_refresh)
from paddock.sources.drops import rows_of_drop

BUCKET_COL = "race_bucket"
# Smaller tables take little disk while they are loaded, so they aren't sliced.
SLICED_PARTITIONS = 32


def shape(entity: Entity, df: DataFrame) -> DataFrame:
    """Raw columns to stored columns, with entity-specific derivations.

    Races gain their UTC start instant and lose date, time and url;
    drivers collapse the nested name into ``forename surname``.  Extra
    columns present on ``df`` (such as a drop tag) are carried along.
    """
    out = []
    for raw, stored in entity.renames.items():
        if entity.name == "drivers" and raw == "name":
            out.append(full_name("name").alias("name"))
        else:
            out.append(F.col(raw).alias(stored))
    if entity.name == "races":
        out.append(race_timestamp("date", "time").alias("race_timestamp"))
    extras = [c for c in df.columns
              if c not in entity.raw_columns and c != DROP_COL]
    return df.select(*out, F.col(DROP_COL), *extras)


def stored_rows(entity: Entity, clean_raw: DataFrame, data_source: str,
                ingestion_date: Column | None = None) -> DataFrame:
    """Clean raw rows as stored rows: shaped and stamped with lineage."""
    return with_lineage(shape(entity, clean_raw), data_source, ingestion_date)


@dataclass
class LoadCounts:
    entity: str
    rows_read: int
    rows_stored: int
    rows_quarantined: int


def ingest_entity(spark: SparkSession, raw: DataFrame, entity: Entity,
                  file_date: str, data_source: str, processed_root: str,
                  bucket_width: int = RACE_BUCKET_WIDTH,
                  with_counts: bool = True, slices: int = 1) -> LoadCounts:
    """Load one entity of one drop into its processed table.

    A drop with no rows for the entity leaves the table unchanged.  With
    ``with_counts`` False the load skips the counting jobs.  A large fact is
    loaded in so many ``slices``.
    """
    path = f"{processed_root}/{entity.name}"
    rows = rows_of_drop(raw, file_date)
    read = rows.count() if with_counts else int(bool(rows.limit(1).count()))
    held_count = 0
    if read and entity.mode == "replace":
        clean, _ = clean_drop_rows(rows, entity)
        write_full_refresh(spark, stored_rows(entity, clean, data_source), path,
                           [entity.layout] if entity.layout else None)
    elif read:
        held_count = _upsert_drop(spark, rows, entity, data_source, processed_root, bucket_width, slices)
    total = 0
    if with_counts and table_exists(spark, path):
        total = read_table(spark, path).count()
    return LoadCounts(entity.name, read, total, held_count)


def _upsert_drop(spark: SparkSession, rows: DataFrame, entity: Entity, data_source: str,
                 processed_root: str, bucket_width: int, slices: int) -> int:
    """Upsert a drop's rows of a fact; returns how many it held back."""
    loaded_at = F.lit(datetime.now(timezone.utc))  # one instant for all slices
    placed = rows.withColumn(BUCKET_COL, race_bucket(entity.raw_keys[0], bucket_width))
    marked = stored_rows(entity, mark_drop_rows(placed, entity, BUCKET_COL), data_source, loaded_at)
    return upsert_marked(spark, marked, entity,
                         f"{processed_root}/{entity.name}", f"{processed_root}/_quarantine/{entity.name}",
                         slices=slices if slices > 1 and (sort_partitions(rows) or 0) >= SLICED_PARTITIONS else 1)


def upsert_marked(spark: SparkSession, rows: DataFrame, entity: Entity, path: str, quarantine: str,
                  replaced: Sequence | None = None, slices: int = 1) -> int:
    """Upsert marked rows in stored shape, with their bucket; returns how many are held back.

    One pass cleans the rows and writes them next to the table, where those to
    load and those to hold back lie apart.  If they are all there is of some
    buckets, these are ``replaced`` whole.  With ``slices``, each takes its share of
    the buckets: the rows are read as often, but only one slice at a time lies in
    shuffle files.
    """
    schema = rows.drop(HELD_COL).schema
    stage = new_stage(path)
    slice_of = F.coalesce(F.pmod(BUCKET_COL, F.lit(slices)), F.lit(0))
    for number in range(slices):
        part = rows.where(slice_of == number) if slices > 1 else rows
        part.write.mode("append").partitionBy(HELD_COL, BUCKET_COL).parquet(stage)
    held_count = 0
    if path_exists(spark, f"{stage}/{HELD_COL}=true"):
        held = spark.read.schema(schema).parquet(f"{stage}/{HELD_COL}=true")
        held_count = held.count()
        # entities that hold rows back store all their raw columns
        raw = [F.col(stored).alias(name) for name, stored in entity.renames.items()]
        add_once(spark, held.select(*raw, DROP_COL), quarantine, DROP_COL)
    loaded = f"{stage}/{HELD_COL}=false"
    if replaced is None:
        upsert_staged(spark, loaded, path, entity.keys, BUCKET_COL, schema)
    else:
        replace_staged(spark, loaded, path, BUCKET_COL, replaced, schema)
    remove_stage(spark, stage)
    return held_count


def read_processed(spark: SparkSession, processed_root: str,
                   name: str) -> DataFrame:
    """A stored processed table without its layout-only column."""
    return read_table(spark, f"{processed_root}/{name}").drop(BUCKET_COL)


def processed_columns(name: str) -> list[str]:
    """Column order of a stored processed table."""
    entity = ENTITIES[name]
    cols = list(entity.renames.values())
    if name == "races":
        cols.append("race_timestamp")
    return cols + ["data_source", DROP_COL, "ingestion_date"]


def ingest_all(spark: SparkSession, raws: dict[str, DataFrame],
               file_date: str, data_source: str, processed_root: str,
               bucket_width: int = RACE_BUCKET_WIDTH,
               with_counts: bool = True, slices: int = 1) -> list[LoadCounts]:
    """Load all eight entities of one drop.

    The entities do not depend on each other, so their Spark jobs are
    submitted concurrently from a small thread pool and share the cluster.
    """
    def load(name: str) -> LoadCounts:
        return ingest_entity(spark, raws[name], ENTITIES[name], file_date,
                             data_source, processed_root, bucket_width,
                             with_counts, slices)

    names = [n for n in ENTITIES if n in raws]
    with shuffles_freed(spark), written_unsorted(spark), ThreadPoolExecutor(max_workers=len(names)) as pool:
        return list(pool.map(load, names))
