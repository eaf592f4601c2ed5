"""Loading drops continuously as they land.

A landing folder receives one sub-folder per drop and entity
(``<landing>/<entity>/<file_date>/``) holding the raw rows with their
``file_date``.  A file-source stream picks up new files; each micro-batch
is merged into the processed table with ``foreachBatch``, and the
checkpoint records which files were consumed, so a restart after a stop
loads no drop twice.  Weeks without a drop simply produce no batch.

Drops may land in any order and in parts, so a *ledger* keeps every row seen,
beside the table: the rows of a key always follow from all that has arrived for
it.  A late old drop cannot undo a newer correction, and a drop in two files
gives the same tables as in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paddock.entities import DROP_COL, ENTITIES, RACE_BUCKET_WIDTH, Entity
from paddock.functions.columns import race_bucket, with_lineage
from paddock.operators.dedupe import HELD_COL, partition_by
from paddock.operators.state import clean_drop_rows, mark_drop_rows
from paddock.plans.ingest import BUCKET_COL, processed_columns, shape, stored_rows, upsert_marked
from paddock.sinks import tables


def landed_schema(entity: Entity) -> T.StructType:
    return T.StructType([*entity.raw_schema.fields,
                         T.StructField(DROP_COL, T.StringType())])


def landing_path(landing_root: str, entity: str) -> str:
    return f"{landing_root.rstrip('/')}/{entity}"


def read_landed(spark: SparkSession, landing_root: str, entity: Entity,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over every drop folder of one entity."""
    reader = spark.readStream.schema(landed_schema(entity)).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(f"{landing_path(landing_root, entity.name)}/*")


SEEN_COL = "part"
LINEAGE = ("ingestion_date", "data_source")


def record_seen(spark: SparkSession, batch: DataFrame, entity: Entity, table_path: str, data_source: str,
                bucket_width: int) -> tuple[DataFrame, list]:
    """Add a micro-batch to the ledger of rows seen for a table.

    Facts are laid out by the bucket of their key, dimensions by drop.  A batch
    that runs again adds copies, which count once.  Returns the ledger and the
    parts of it that the batch touched.
    """
    part = F.col(DROP_COL) if entity.mode == "replace" else race_bucket(entity.raw_keys[0], bucket_width)
    rows = with_lineage(batch.withColumn(SEEN_COL, part), data_source)
    path = f"{table_path}__seen"
    tables.write_append(rows, path, [SEEN_COL])
    parts = [r[0] for r in rows.select(SEEN_COL).distinct().collect()]
    return spark.read.schema(rows.schema).parquet(path), parts


def load_parts(spark: SparkSession, seen: DataFrame, parts: list, entity: Entity, table_path: str) -> None:
    """Load buckets of a fact anew from all that was seen of them.

    One shuffle brings a bucket's rows together; nothing stored is looked up.
    Rows keep the lineage of the last batch that brought their key.
    """
    of_key = Window.partitionBy(BUCKET_COL, *entity.raw_keys)
    rows = seen.where(tables.partition_condition(SEEN_COL, parts)).withColumnRenamed(SEEN_COL, BUCKET_COL)
    rows = partition_by(rows, BUCKET_COL).withColumn("_last", F.max(F.struct(*LINEAGE)).over(of_key)).drop(*LINEAGE)
    marked = mark_drop_rows(rows, entity, BUCKET_COL, gathered=True)
    newest = F.max(F.when(~F.col(HELD_COL), F.col(DROP_COL))).over(of_key)
    kept = (marked.withColumn("_newest", newest)
            .where(F.col(HELD_COL) | F.col(DROP_COL).eqNullSafe(F.col("_newest"))).drop("_newest"))
    upsert_marked(spark, shape(entity, kept).select("*", "_last.*").drop("_last"), entity, table_path,
                  f"{table_path}__quarantine", parts)


def merge_batch(spark: SparkSession, batch: DataFrame, entity: Entity,
                table_path: str, data_source: str,
                bucket_width: int = RACE_BUCKET_WIDTH) -> None:
    """Merge one micro-batch (drops or parts of drops) into a processed table.

    The batch's keys get the rows that everything seen of them gives, so drops
    may arrive in any order and in any number of parts: two parts that disagree
    on a key hold it back, and its row of an earlier drop returns.
    """
    seen, parts = record_seen(spark, batch, entity, table_path, data_source, bucket_width)
    if entity.mode == "upsert":
        if parts:
            load_parts(spark, seen, parts, entity, table_path)
        return
    newest = max(tables.partition_values(spark, f"{table_path}__seen", SEEN_COL) - {tables.HIVE_NULL}, default=None)
    if newest in parts:
        clean, _ = clean_drop_rows(seen.where(F.col(SEEN_COL) == newest).drop(SEEN_COL, *LINEAGE), entity)
        tables.write_full_refresh(spark, stored_rows(entity, clean, data_source), table_path,
                                  [entity.layout] if entity.layout else None)


def start_entity_stream(spark: SparkSession, landing_root: str, entity: str,
                        table_path: str, checkpoint: str,
                        data_source: str = "weekly_feed",
                        available_now: bool = True) -> StreamingQuery:
    """Stream one entity's drops into its processed table."""
    ent = ENTITIES[entity]

    def on_batch(batch: DataFrame, _epoch: int) -> None:
        merge_batch(batch.sparkSession, batch, ent, table_path, data_source)

    writer = (read_landed(spark, landing_root, ent).writeStream
              .foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint)
              .queryName(f"drops_{entity}_{abs(hash(table_path)) % 10**8}"))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an available-now stream has consumed what has landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_results(spark: SparkSession, landing_root: str, work_root: str,
                   data_source: str = "weekly_feed") -> DataFrame:
    """Consume every landed results drop; return the processed table."""
    table = f"{work_root}/processed/results"
    q = start_entity_stream(spark, landing_root, "results", table,
                            f"{work_root}/_checkpoints/results", data_source)
    run_until_caught_up(q)
    return tables.read_table(spark, table).select(*processed_columns("results"))


def stream_all(spark: SparkSession, landing_root: str, work_root: str,
               data_source: str = "weekly_feed") -> dict[str, str]:
    """One stream per entity, each with its own checkpoint; run until caught up."""
    paths = {}
    queries = []
    for name in ENTITIES:
        table = f"{work_root}/processed/{name}"
        paths[name] = table
        queries.append(start_entity_stream(
            spark, landing_root, name, table, f"{work_root}/_checkpoints/{name}",
            data_source))
    for q in queries:
        run_until_caught_up(q)
    return paths
