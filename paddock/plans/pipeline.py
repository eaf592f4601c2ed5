"""End-to-end processing of weekly drops into stored tables.

Layout under a caller-given ``root``::

    root/processed/<entity>          eight processed tables
    root/processed/_quarantine/...   rows held back for conflicting keys
    root/presentation/race_results   upserted by (race_id, driver_id), by season
    root/presentation/driver_standings, constructor_standings
                                     seasons replaced whole when touched
    root/presentation/calculated_race_results
                                     column-wise merged, by season

Drops must be processed in ascending date order: the last write wins, so
replaying an old drop after a newer one would undo corrections.
"""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.entities import DROP_COL, ENTITIES, RACE_BUCKET_WIDTH
from paddock.plans import presentation
from paddock.functions.columns import race_bucket
from paddock.plans.ingest import LoadCounts, ingest_all
from paddock.sinks.publish import set_aside
from paddock.sinks.tables import read_table, table_exists

PRESENTATION_TABLES = ("race_results", "driver_standings",
                       "constructor_standings", "calculated_race_results")


@dataclass(frozen=True)
class Layout:
    root: str

    @property
    def processed(self) -> str:
        return f"{self.root}/processed"

    @property
    def presentation(self) -> str:
        return f"{self.root}/presentation"

    def table(self, name: str) -> str:
        if name in PRESENTATION_TABLES:
            return f"{self.presentation}/{name}"
        return f"{self.processed}/{name}"


def drop_exists(raws: dict[str, DataFrame], file_date: str) -> bool:
    """Whether any raw entity holds a row of this drop (one small job)."""
    probes = [df.where(F.col(DROP_COL) == F.lit(file_date)).select(DROP_COL).limit(1)
              for df in raws.values()]
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    return bool(union.limit(1).count())


def transform_drop(spark: SparkSession, layout: Layout, file_date: str,
                   clock: Column | None = None, buckets: list | None = None,
                   outputs: Collection[str] = PRESENTATION_TABLES) -> None:
    """Update presentation tables from one ingested drop: all, or only the ``outputs``.

    The calculated merge reads the processed tables, as race results do, so its
    jobs run beside those of race results and standings.
    """
    def calculated() -> None:
        presentation.update_calculated(spark, layout.processed, layout.table("calculated_race_results"),
                                       file_date, clock, buckets)

    def results_and_standings() -> None:
        seasons = presentation.update_race_results(spark, layout.processed, layout.table("race_results"),
                                                   file_date, clock, buckets)
        standings = {name: layout.table(name) for name in outputs if name in presentation.STANDINGS}
        presentation.refresh_standings(spark, layout.table("race_results"), standings, seasons)

    updates = [calculated] * ("calculated_race_results" in outputs)
    updates += [results_and_standings] * bool({"race_results", *presentation.STANDINGS}.intersection(outputs))
    with ThreadPoolExecutor(max_workers=2) as pool:
        for update in [pool.submit(update) for update in updates]:
            update.result()


def process_drop(spark: SparkSession, raws: dict[str, DataFrame], layout: Layout,
                 file_date: str, data_source: str,
                 bucket_width: int = RACE_BUCKET_WIDTH,
                 outputs: Collection[str] = PRESENTATION_TABLES) -> list[LoadCounts] | None:
    """Ingest one drop, then update presentation tables; skip absent drops.

    ``raws`` names the entities to load: all eight for a full run, or only those
    that the presentation tables in ``outputs`` read.
    """
    if not drop_exists(raws, file_date):
        return None
    counts = ingest_all(spark, raws, file_date, data_source, layout.processed,
                        bucket_width, with_counts=False)
    transform_drop(spark, layout, file_date,
                   buckets=drop_buckets(raws["results"], file_date, bucket_width), outputs=outputs)
    return counts


def drop_buckets(results_raw: DataFrame, file_date: str, bucket_width: int) -> list:
    """Race buckets a results drop touches (a short list of partition ids)."""
    rows = (results_raw.where(F.col(DROP_COL) == F.lit(file_date))
            .select(race_bucket("raceId", bucket_width).alias("b")).distinct().collect())
    return [r[0] for r in rows]


def table_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Row count of every stored table (0 for a table not yet created)."""
    rows = []
    for name in (*ENTITIES, *PRESENTATION_TABLES):
        path = layout.table(name)
        rows.append((name, read_table(spark, path).count() if table_exists(spark, path) else 0))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def reset_layers(spark: SparkSession, layout: Layout) -> None:
    """Empty both layers: every table, quarantine and index in them is set aside."""
    for layer in (layout.processed, layout.presentation):
        set_aside(spark, layer)


def replay(spark: SparkSession, raws: dict[str, DataFrame], layout: Layout,
           file_dates: list[str], data_source: str,
           bucket_width: int = RACE_BUCKET_WIDTH, outputs: Collection[str] = PRESENTATION_TABLES) -> None:
    """Process drops in ascending date order."""
    for d in sorted(file_dates):
        process_drop(spark, raws, layout, d, data_source, bucket_width, outputs)


def counts_frame(spark: SparkSession, counts: list[LoadCounts]) -> DataFrame:
    return spark.createDataFrame(
        [(c.entity, c.rows_read, c.rows_stored, c.rows_quarantined) for c in counts],
        "entity string, rows_read bigint, rows_stored bigint, rows_quarantined bigint")
