"""Jobs whose point is to store tables: ingestion, presentation upkeep,
in-place changes and catalog objects.

Each run works in a fresh folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``), reads its raw drops from ``root`` and
returns the stored result read back from storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.entities import DIMENSIONS, DROP_COL, ENTITIES, RACE_BUCKET_WIDTH
from paddock.functions.columns import race_bucket, score_from_position
from paddock.operators.merge import delete_where, update_where
from paddock.plans import jobs
from paddock.plans.ingest import (BUCKET_COL, ingest_all, ingest_entity, processed_columns,
                                  read_processed)
from paddock.plans import pipeline
from paddock.plans.pipeline import Layout, counts_frame, replay, table_counts
from paddock.plans.presentation import (CALCULATED_COLUMNS,
                                        RACE_RESULT_COLUMNS)
from paddock.session import ensure_checkpoint_dir, new_work_root
from paddock.sinks import tables
from paddock.sources.drops import all_drop_dates, drop_dates, read_raw
from paddock.sources.files import create_external_table

DATA_SOURCE = jobs.DATA_SOURCE


def _unique(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:10]}"


def _default_drop(spark: SparkSession, root: str, name: str,
                  file_date: str | None) -> str:
    if file_date is not None:
        return file_date
    dates = drop_dates(read_raw(spark, root, name))
    return dates[-1] if dates else ""


# -- ingestion ---------------------------------------------------------------------

def ingest_entity_job(spark: SparkSession, root: str, name: str,
                      file_date: str | None = None,
                      data_source: str = DATA_SOURCE,
                      work_root: str | None = None) -> DataFrame:
    """Load an entity as a weekly run would, and return the stored table.

    Dimensions are replaced by drop ``file_date`` (default: the last);
    facts are upserted from every drop up to it, in date order.
    """
    entity = ENTITIES[name]
    raw = read_raw(spark, root, name)
    layout = Layout(work_root or new_work_root(spark, f"ingest-{name}"))
    d = _default_drop(spark, root, name, file_date)
    dates = [d] if entity.mode == "replace" else [
        x for x in drop_dates(raw) if x <= d]
    for x in dates:
        ingest_entity(spark, raw, entity, x, data_source, layout.processed,
                      with_counts=False)
    if not tables.table_exists(spark, layout.table(name)):
        st = jobs.drop_state(spark, root)
        empty = st.fact(name) if entity.mode == "upsert" else st.dimension(name)
        return empty.limit(0).select(*processed_columns(name))
    return read_processed(spark, layout.processed, name).select(*processed_columns(name))


def ingest_circuits(spark: SparkSession, root: str) -> DataFrame:
    return ingest_entity_job(spark, root, "circuits")


def ingest_races(spark: SparkSession, root: str) -> DataFrame:
    return ingest_entity_job(spark, root, "races")


def ingest_constructors(spark: SparkSession, root: str) -> DataFrame:
    return ingest_entity_job(spark, root, "constructors")


def ingest_drivers(spark: SparkSession, root: str) -> DataFrame:
    return ingest_entity_job(spark, root, "drivers")


def ingest_results(spark: SparkSession, root: str) -> DataFrame:
    return ingest_entity_job(spark, root, "results")


def ingest_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    return ingest_entity_job(spark, root, "pit_stops")


def ingest_lap_times(spark: SparkSession, root: str) -> DataFrame:
    return ingest_entity_job(spark, root, "lap_times")


def ingest_qualifying(spark: SparkSession, root: str) -> DataFrame:
    return ingest_entity_job(spark, root, "qualifying")


def ingest_drop(spark: SparkSession, root: str, file_date: str | None = None,
                work_root: str | None = None) -> DataFrame:
    """Per-entity counts of loading one drop after the earlier ones.

    ``work_root`` holds tables with the earlier drops already loaded; without
    it, they are loaded into a fresh folder first.
    """
    raws = jobs.raw_tables(spark, root)
    dates = all_drop_dates(spark, root)
    d = file_date or (dates[-1] if dates else "")
    layout = Layout(work_root or new_work_root(spark, "ingest-drop"))
    for x in [x for x in dates if x < d and work_root is None]:
        ingest_all(spark, raws, x, DATA_SOURCE, layout.processed, with_counts=False)
    return counts_frame(spark, ingest_all(spark, raws, d, DATA_SOURCE,
                                          layout.processed))


def raw_drop_tables(spark: SparkSession, root: str,
                    file_date: str | None = None) -> DataFrame:
    """Name each raw entity of one drop as a SQL table; count its rows.

    The full raw table is laid in place as an external table with its
    declared schema; the drop's table is a view over it restricted to the
    drop.  Once counted, the tables are dropped, which keeps the data.
    """
    dates = all_drop_dates(spark, root)
    d = file_date or (dates[-1] if dates else "")
    rows, names = None, []
    for name, entity in ENTITIES.items():
        schema = T.StructType([*entity.raw_schema.fields,
                               T.StructField(DROP_COL, T.StringType())])
        ext = _unique(f"raw_{name}")
        create_external_table(spark, ext, schema,
                              f"{root.rstrip('/')}/{name}.parquet", "parquet")
        view = f"{ext}_drop"
        names.append((ext, view))
        spark.table(ext).where(F.col(DROP_COL) == d).select(entity.raw_columns).createOrReplaceTempView(view)
        first = entity.raw_columns[0]
        part = spark.table(view).agg(
            F.lit(name).alias("entity"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(first).isNull()).cast("long").alias("null_key_rows"))
        rows = part if rows is None else rows.unionByName(part)
    counts = spark.createDataFrame(rows.collect(), rows.schema)     # one row per entity
    for ext, view in names:
        spark.catalog.dropTempView(view)
        spark.sql(f"DROP TABLE {ext}")
    return counts


# -- presentation upkeep ---------------------------------------------------------------

def _replayed(spark: SparkSession, root: str, *outputs: str,
              inputs: Sequence[str] = (*DIMENSIONS, "results")) -> Layout:
    """Replay every drop through storage, for the presentation tables in ``outputs`` alone."""
    raws = {name: df for name, df in jobs.raw_tables(spark, root).items() if name in inputs}
    layout = Layout(new_work_root(spark, outputs[0]))
    replay(spark, raws, layout, all_drop_dates(spark, root, tuple(raws)), DATA_SOURCE, outputs=outputs)
    return layout


def race_results(spark: SparkSession, root: str) -> DataFrame:
    """Race results after replaying every drop through storage."""
    layout = _replayed(spark, root, "race_results")
    return tables.read_table(spark, layout.table("race_results")).select(*RACE_RESULT_COLUMNS)


def calculated_race_results(spark: SparkSession, root: str) -> DataFrame:
    layout = _replayed(spark, root, "calculated_race_results", inputs=("races", "constructors", "drivers", "results"))
    return tables.read_table(spark, layout.table("calculated_race_results")) \
        .select(*CALCULATED_COLUMNS)


def refresh_standings(spark: SparkSession, root: str) -> DataFrame:
    """Driver standings kept current by refreshing touched seasons only."""
    layout = _replayed(spark, root, "driver_standings", "constructor_standings")
    return tables.read_table(spark, layout.table("driver_standings")).select(
        "race_year", "driver_name", "driver_nationality", "team",
        "total_points", "wins", "rank")


def affected_seasons(spark: SparkSession, root: str,
                     file_date: str | None = None) -> DataFrame:
    d = _default_drop(spark, root, "results", file_date)
    return jobs.drop_state(spark, root, d).affected_seasons(d)


def process_drop(spark: SparkSession, root: str, file_date: str | None = None,
                 work_root: str | None = None) -> DataFrame:
    """Process one drop after the earlier ones; row counts of all tables.

    ``work_root`` holds tables with the earlier drops already processed;
    without it, they are replayed into a fresh folder first.
    """
    dates = all_drop_dates(spark, root)
    d = file_date or (dates[-1] if dates else "")
    raws = jobs.raw_tables(spark, root)
    layout = Layout(work_root or new_work_root(spark, "process-drop"))
    if work_root is None:
        replay(spark, raws, layout, [x for x in dates if x < d], DATA_SOURCE)
    pipeline.process_drop(spark, raws, layout, d, DATA_SOURCE)
    return table_counts(spark, layout)


def rebuild_all_drops(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Empty both layers below ``work_root`` and replay every drop in date order.

    Without ``work_root``, the layers are built in a fresh folder.
    """
    layout = Layout(work_root or new_work_root(spark, "rebuild"))
    pipeline.reset_layers(spark, layout)
    replay(spark, jobs.raw_tables(spark, root), layout, all_drop_dates(spark, root), DATA_SOURCE)
    return table_counts(spark, layout)


# -- in-place changes on stored tables ------------------------------------------------

def _stored_results(spark: SparkSession, root: str, label: str) -> str:
    """Results after all drops, stored by race bucket in a fresh folder."""
    path = f"{new_work_root(spark, label)}/results"
    state = jobs.drop_state(spark, root).fact("results")
    tables.write_full_refresh(
        spark, state.withColumn(BUCKET_COL, race_bucket("race_id", RACE_BUCKET_WIDTH)),
        path, [BUCKET_COL])
    return path


RESULT_CHANGE_COLUMNS = ["race_id", "driver_id", "result_id", "position", "points"]


def update_where_points(spark: SparkSession, root: str, base: int = 11) -> DataFrame:
    """Rewrite points of top-ten finishes as ``base - position`` in place."""
    path = _stored_results(spark, root, "update-points")
    stored = tables.read_table(spark, path)
    changed = update_where(stored, F.col("position").between(1, 10),
                           {"points": score_from_position("position", base)})
    tables.write_full_refresh(spark, changed, path, [BUCKET_COL])
    return tables.read_table(spark, path).select(*RESULT_CHANGE_COLUMNS)


def delete_where_results(spark: SparkSession, root: str) -> DataFrame:
    """Delete results classified below tenth; a second delete is a no-op.

    Only partitions holding such rows are rewritten; a partition left
    empty is removed.
    """
    path = _stored_results(spark, root, "delete-results")
    pred = F.col("position") > 10
    for _ in range(2):
        stored = tables.read_table(spark, path)
        touched = [r[0] for r in stored.where(pred).select(BUCKET_COL)
                   .distinct().collect()]
        if touched:
            scope = stored.where(F.col(BUCKET_COL).isin(touched))
            tables.replace_partitions(spark, delete_where(scope, pred), path,
                                      [BUCKET_COL], touched)
    return tables.read_table(spark, path).select(*RESULT_CHANGE_COLUMNS)


def partition_profile(spark: SparkSession, root: str) -> DataFrame:
    """Partitions of the stored races table with their row counts."""
    work = new_work_root(spark, "partition-profile")
    ingest_entity_job(spark, root, "races", work_root=work)
    stored = tables.read_table(spark, f"{work}/processed/races")
    return stored.groupBy("race_year").agg(F.count(F.lit(1)).alias("row_count"))


# -- catalog objects --------------------------------------------------------------------

WRITE_PATH_COLUMNS = ["race_id", "driver_id", "result_id", "position", "points",
                      "file_date"]


def write_path_then_register(spark: SparkSession, root: str) -> DataFrame:
    """Write results as files laid out by race bucket, then name the path."""
    path = _stored_results(spark, root, "registered-results")
    name = _unique("results_files")
    return tables.register_path(spark, name, path, partitioned=True) \
        .select(*WRITE_PATH_COLUMNS)


MANAGED_COLUMNS = ["driver_id", "driver_ref", "number", "code", "name", "dob",
                   "nationality", "file_date"]


def managed_table_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Save drivers as a managed table, read back, fail on re-save, drop.

    The read-back rows are checkpointed to the shared checkpoint folder
    before the drop, since dropping a managed table deletes its files.
    """
    drivers = jobs.drop_state(spark, root).dimension("drivers").select(*MANAGED_COLUMNS)
    name = _unique("drivers_managed")
    tables.write_managed_table(drivers, name)
    try:
        tables.write_managed_table(drivers, name)
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
    else:
        raise AssertionError("saving over an existing managed table must fail")
    ensure_checkpoint_dir(spark)
    kept = spark.table(name).checkpoint(eager=True)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}") \
        .where(F.col("col_name") == "Location").first()[1]
    spark.sql(f"DROP TABLE {name}")
    if tables.path_exists(spark, location):
        raise AssertionError("a dropped managed table must lose its files")
    return kept


EXTERNAL_COLUMNS = ["race_id", "driver_id", "race_year", "driver_name", "team",
                    "points", "position"]


def external_table_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Save race results at a chosen location, drop the name, re-register."""
    rr = jobs.drop_state(spark, root).race_results().select(*EXTERNAL_COLUMNS)
    location = f"{new_work_root(spark, 'external')}/race_results"
    name = _unique("race_results_ext")
    tables.write_external_table(rr, name, location)
    spark.sql(f"DROP TABLE {name}")
    if not tables.path_exists(spark, location):
        raise AssertionError("dropping an external table must keep its files")
    return tables.register_path(spark, name, location)


CTAS_COLUMNS = ["race_id", "driver_id", "race_year", "race_name", "driver_name",
                "team", "points", "position"]


def create_table_as_select(spark: SparkSession, root: str,
                           year: int = 2020) -> DataFrame:
    rr = jobs.drop_state(spark, root).race_results()
    query = rr.where(F.col("race_year") == year).select(*CTAS_COLUMNS)
    return tables.create_table_as_select(spark, _unique("race_results_season"), query)


INSERT_COLUMNS = [
    ("race_year", "int"), ("race_name", "string"), ("race_date", "timestamp"),
    ("circuit_location", "string"), ("driver_name", "string"),
    ("driver_number", "int"), ("driver_nationality", "string"),
    ("team", "string"), ("grid", "int"), ("fastest_lap", "int"),
    ("race_time", "string"), ("points", "float"), ("position", "int"),
    ("created_date", "timestamp")]


def declare_table(spark: SparkSession, name: str,
                  columns: Sequence[tuple[str, str]], location: str) -> None:
    ddl = ", ".join(f"`{c}` {t}" for c, t in columns)
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")


def insert_select_results(spark: SparkSession, root: str, year: int = 2020,
                          runs: int = 1) -> DataFrame:
    """Declare a table, then append one season's race results by position."""
    rr = jobs.drop_state(spark, root).race_results()
    name = _unique("race_results_insert")
    declare_table(spark, name, INSERT_COLUMNS,
                  f"{new_work_root(spark, 'insert-select')}/{name}")
    rows = rr.where(F.col("race_year") == year).select(*[c for c, _ in INSERT_COLUMNS])
    for _ in range(runs):
        tables.insert_select(rows, name)
    return spark.table(name)


# -- views ----------------------------------------------------------------------------

VIEW_COLUMNS = ["race_year", "driver_name", "team", "total_points", "wins", "rank"]


def temp_view_standings(spark: SparkSession, root: str, year: int = 2018) -> DataFrame:
    standings = jobs.drop_state(spark, root).driver_standings()
    standings.createOrReplaceTempView("v_driver_standings")
    return spark.sql(
        "SELECT race_year, driver_name, team, total_points, wins, rank "
        "FROM v_driver_standings WHERE race_year = :y", args={"y": year})


def global_view_standings(spark: SparkSession, root: str, year: int = 2018) -> DataFrame:
    """Query through an application-wide view, from a second session."""
    standings = jobs.drop_state(spark, root).driver_standings()
    standings.createOrReplaceGlobalTempView("gv_driver_standings")
    other = spark.newSession()
    return other.sql(
        "SELECT race_year, driver_name, team, total_points, wins, rank "
        "FROM global_temp.gv_driver_standings WHERE race_year = :y",
        args={"y": year})


def permanent_view_standings(spark: SparkSession, root: str, year: int = 2018) -> DataFrame:
    """A stored view over a stored standings table, read from a new session."""
    path = f"{new_work_root(spark, 'standings-table')}/driver_standings"
    tables.write_full_refresh(spark, jobs.drop_state(spark, root).driver_standings(),
                              path, ["race_year"])
    table = _unique("driver_standings")
    tables.register_path(spark, table, path, partitioned=True)
    view = _unique("pv_driver_standings")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT race_year, driver_name, "
              f"team, total_points, wins, rank FROM {table} WHERE race_year = {int(year)}")
    return spark.newSession().table(view)
