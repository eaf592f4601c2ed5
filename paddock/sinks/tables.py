"""Storing tables as Parquet folders, safely.

Rules every writer follows:

* New rows are written once, to a stage, and moved into place when all of them
  are there (``publish``).  A plan may read the table that it replaces.
* Upserts and refreshes rewrite only the partitions a batch touches.
* An upsert finds the stored rows of its keys through a small index from key to
  partition, not by reading the table.

Publishing is atomic per partition, not across partitions; one writer per
table is assumed, as with one batch running at a time.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.operators.merge import anti_join_keys, semi_join_keys, upsert_rows
from paddock.sinks.publish import data_names, file_system, new_stage, publish


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path with wildcards."""
    fs, p = file_system(spark, pattern)
    return bool(fs.globStatus(p))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been published at a path, with or without rows."""
    return bool(data_names(spark, path))


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored table; with a schema, a table never written reads empty."""
    exists = table_exists(spark, path)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path) if exists else spark.createDataFrame([], schema)


HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def _partition_text(value) -> str:
    return HIVE_NULL if value is None else str(value)


def _partition_folders(names: Sequence[str], col: str) -> dict[str, str]:
    """Folder name of each partition value."""
    prefix = f"{col}="
    return {unquote(name[len(prefix):]): name for name in names if name.startswith(prefix)}


def partition_values(spark: SparkSession, path: str, col: str) -> set[str]:
    """Partition values present under a folder, read from folder names."""
    return set(_partition_folders(data_names(spark, path), col))


# -- writers ---------------------------------------------------------------

def _writer(df: DataFrame, partition_by: Sequence[str] | None, gathered: bool = False):
    """Parquet writer; partitioned output is first clustered by partition.

    Clustering gathers each partition value into few files, and splits a
    value with many rows over several tasks.  Rows that are ``gathered``
    already are written where they lie, without a shuffle.
    """
    if partition_by and not gathered:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    w = df.write.format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def _write(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] | None,
           replaced=lambda stored, staged: stored, gathered: bool = False) -> DataFrame:
    """Stage rows and publish them in the place of ``replaced(stored names, staged names)``.

    A table left without rows still stores its columns.
    """
    stage = new_stage(path)
    _writer(df, partition_by, gathered).save(stage)
    stored, staged = data_names(spark, path), data_names(spark, stage)
    gone = set(replaced(stored, staged))
    if not staged and gone.issuperset(stored):
        df.limit(0).write.mode("append").parquet(stage)
    publish(spark, path, stage, gone)
    return spark.read.parquet(path)


def write_full_refresh(spark: SparkSession, df: DataFrame, path: str,
                       partition_by: Sequence[str] | None = None, gathered: bool = False) -> DataFrame:
    """Replace all rows of the table at ``path``."""
    _forget_places(spark, path)
    return _write(spark, df, path, partition_by, gathered=gathered)


def write_append(df: DataFrame, path: str,
                 partition_by: Sequence[str] | None = None) -> None:
    """Append rows, creating the table on first use."""
    _writer(df, partition_by).mode("append").save(path)


def replace_partitions(spark: SparkSession, df: DataFrame, path: str,
                       partition_by: Sequence[str],
                       touched: Sequence | None = None, gathered: bool = False) -> DataFrame:
    """Replace only the partitions present in ``df``.

    ``touched`` names partitions that the rows of ``df`` replace: one without
    new rows is removed.
    """
    _forget_places(spark, path)
    return _replace_partitions(spark, df, path, partition_by, touched or (), gathered)


def _replace_partitions(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str],
                        touched: Sequence, gathered: bool = False) -> DataFrame:
    [col] = partition_by

    def replaced(stored: list[str], staged: list[str]) -> list[str]:
        folders = _partition_folders(stored, col)
        emptied = [folders[text] for text in map(_partition_text, touched) if text in folders]
        # a file beside the partitions holds the columns of a table without rows
        without_rows = [name for name in stored if staged and name not in folders.values()]
        return [*emptied, *without_rows, *(name for name in staged if name in stored)]

    return _write(spark, df, path, partition_by, replaced, gathered)


def add_once(spark: SparkSession, df: DataFrame, path: str, partition_col: str) -> None:
    """Add rows that the table doesn't hold yet; a repeated load adds nothing.

    Only the partitions of the new rows are read and rewritten.
    """
    if table_exists(spark, path):
        values = [r[0] for r in df.select(partition_col).distinct().collect()]
        df = df.unionByName(_in_partitions(spark.read.schema(df.schema).parquet(path), partition_col, values))
    replace_partitions(spark, df.distinct(), path, [partition_col])


# -- where the rows of a key are stored --------------------------------------

PLACE_BLOCK = 100_000


def _places(path: str) -> str:
    return f"{path.rstrip('/')}__places"


def _forget_places(spark: SparkSession, path: str) -> None:
    """Empty the index of a table whose rows change in another way than by upserts."""
    if table_exists(spark, _places(path)):
        stage = new_stage(_places(path))
        file_system(spark, stage)[0].mkdirs(file_system(spark, stage)[1])
        publish(spark, _places(path), stage, data_names(spark, _places(path)))


def _key_places(rows: DataFrame, key: str, partition_col: str) -> DataFrame:
    """(key, place, block): the partitions that hold rows of each key."""
    return rows.select(F.col(key).alias("key"), F.col(partition_col).alias("place"),
                       F.floor(F.col(key) / PLACE_BLOCK).alias("block")).distinct()


def touched_partitions(spark: SparkSession, source: DataFrame, path: str,
                       partition_col: str, located_by: str | None = None) -> list:
    """Partitions that an upsert of ``source`` must rewrite.

    Those of the new rows, plus those where stored rows of the same keys lie: a
    key may move between partitions, as a race changing season.  These come
    from an index of the integer key column ``located_by``, which may name a
    partition too many but none too few; new places are recorded before the
    rows are stored.  Without ``located_by`` the partition is a function of the
    key.  Only partition values reach the driver.
    """
    if located_by is None:
        return [r[0] for r in source.select(partition_col).distinct().collect()]
    index, new = _places(path), _key_places(source, located_by, partition_col)
    if not table_exists(spark, path):
        _write(spark, new, index, ["block"])
        return [r[0] for r in source.select(partition_col).distinct().collect()]
    if not table_exists(spark, index):
        _write(spark, _key_places(spark.read.parquet(path), located_by, partition_col), index, ["block"])
    blocks = [r[0] for r in new.select("block").distinct().collect()]
    known = _in_partitions(spark.read.schema(new.schema).parquet(index), "block", blocks)
    places = semi_join_keys(known, new, ["key"]).select("place").unionByName(new.select("place"))
    touched = [r[0] for r in places.distinct().collect()]
    write_append(anti_join_keys(new, known, ["key", "place"]), index, ["block"])
    return touched


def update_partitions(spark: SparkSession, source: DataFrame, path: str, partition_col: str,
                      merge: Callable[[DataFrame, DataFrame], DataFrame], schema: StructType | str,
                      located_by: str | None = None) -> list:
    """Rewrite the partitions that ``source`` touches as ``merge(stored rows, source)``.

    Only those partitions are read.  Creates the table with ``schema`` when
    absent; returns the partitions rewritten.
    """
    # the batch feeds both the partition listing and the merge: keep it
    # rather than recompute its joins (recomputed from lineage if lost)
    source = source.persist()
    try:
        touched = touched_partitions(spark, source, path, partition_col, located_by)
        stored = _in_partitions(read_table(spark, path, schema), partition_col, touched)
        _replace_partitions(spark, merge(stored, source), path, [partition_col], touched)
        return touched
    finally:
        source.unpersist()


def upsert_partitions(spark: SparkSession, source: DataFrame, path: str,
                      keys: Sequence[str], partition_col: str, partition_from_key: bool = False) -> list:
    """Keyed upsert into a partitioned Parquet table; returns the partitions rewritten.

    Stored rows whose key the batch lacks stay, and the batch is added.  Never
    deletes a key.  Unless the partition is a function of the key, the first key
    column must hold integers, as it locates stored rows.
    """
    return update_partitions(spark, source, path, partition_col, lambda stored, new: upsert_rows(stored, new, keys),
                             source.schema, None if partition_from_key else keys[0])


# From so many files on, a partition's rows are gathered again when it is written to.
MANY_FILES = 16


def upsert_staged(spark: SparkSession, stage: str, path: str, keys: Sequence[str], partition_col: str,
                  schema: StructType) -> None:
    """Keyed upsert of rows staged below ``path``, by an integer partition that follows from the key.

    New partitions are moved into place as they are.  Rows of which no key is
    stored are added to their partitions.  Only partitions that hold a key of the
    batch are rewritten, and there the rows of other races (the first key column)
    are copied where they lie, without a shuffle.
    """
    new = _partition_folders(data_names(spark, stage), partition_col)
    stored = _partition_folders(data_names(spark, path), partition_col)
    if not new:
        if not table_exists(spark, path):
            spark.createDataFrame([], schema).write.mode("append").parquet(path)
        return
    source = spark.read.schema(schema).parquet(stage)
    shared = _partition_numbers(new.keys() & stored.keys())
    if shared:
        table = _in_partitions(spark.read.schema(schema).parquet(path), partition_col, shared)
        near = semi_join_keys(table, source, keys[:1])
        hit = {row[0] for row in semi_join_keys(near, source, keys).select(partition_col).distinct().collect()}
        files = Counter(file.rsplit("/", 2)[-2] for file in table.inputFiles())
        full = _partition_numbers(text for text in new.keys() & stored.keys() if files[stored[text]] >= MANY_FILES)
        hit.update(full)
        added = [number for number in shared if number not in hit]
        if hit:
            far = anti_join_keys(_in_partitions(table, partition_col, [*hit]), source, keys[:1])
            moved = (anti_join_keys(_in_partitions(near, partition_col, [*hit]), source, keys)
                     .unionByName(_in_partitions(source, partition_col, [*hit]))
                     .unionByName(_in_partitions(far, partition_col, full)))
            rows = far.where(~partition_condition(partition_col, full)).unionByName(
                moved.hint("rebalance", F.col(partition_col)))
            merged = new_stage(path)
            rows.write.partitionBy(partition_col).parquet(merged)
            publish(spark, path, merged, [stored[_partition_text(number)] for number in hit])
        if added:
            write_append(_in_partitions(source, partition_col, added), path, [partition_col])
    fresh = [new[text] for text in new.keys() - stored.keys()]
    if fresh:
        # a file beside the partitions holds the columns of a table without rows
        without_rows = [name for name in data_names(spark, path) if "=" not in name]
        publish(spark, path, stage, without_rows, fresh)


def replace_staged(spark: SparkSession, stage: str, path: str, partition_col: str, values: Sequence,
                   schema: StructType) -> None:
    """Put the rows staged below ``path`` in the place of all rows of some partitions."""
    names, new = data_names(spark, path), data_names(spark, stage)
    stored = _partition_folders(names, partition_col)
    gone = [stored[text] for text in map(_partition_text, values) if text in stored]
    if not new and len(gone) == len(names):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
    # a file beside the partitions holds the columns of a table without rows
    without_rows = [name for name in names if new and "=" not in name]
    publish(spark, path, stage, [*gone, *without_rows], new)


def _partition_numbers(texts) -> list[int | None]:
    return [None if text == HIVE_NULL else int(text) for text in texts]


def upsert_table(spark: SparkSession, source: DataFrame, path: str,
                 keys: Sequence[str], partition_col: str, partition_from_key: bool = False) -> DataFrame:
    """Keyed upsert (see ``upsert_partitions``); returns the stored table."""
    upsert_partitions(spark, source, path, keys, partition_col, partition_from_key)
    return spark.read.parquet(path)


def partition_condition(col: str, values: Sequence):
    """Whether a partition column has one of the values, null included."""
    non_null = [v for v in values if v is not None]
    cond = F.col(col).isin(non_null) if non_null else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return F.coalesce(cond, F.lit(False))


def _in_partitions(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    return df.where(partition_condition(col, values))


# -- catalog-facing sinks ------------------------------------------------------

def write_managed_table(df: DataFrame, name: str) -> None:
    """Catalog-managed table; fails if the name exists."""
    df.write.format("parquet").mode("errorifexists").saveAsTable(name)


def write_external_table(df: DataFrame, name: str, path: str) -> None:
    """Table at a caller-chosen location; dropping it keeps the files."""
    df.write.format("parquet").mode("errorifexists") \
        .option("path", path).saveAsTable(name)


def register_path(spark: SparkSession, name: str, path: str,
                  partitioned: bool = False) -> DataFrame:
    """Name existing Parquet files as a table, discovering partitions."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def create_table_as_select(spark: SparkSession, name: str,
                           query: DataFrame) -> DataFrame:
    """Store a query result as a new parquet table."""
    view = f"_ctas_src_{uuid.uuid4().hex[:8]}"
    query.createOrReplaceTempView(view)
    spark.sql(f"CREATE TABLE {name} USING parquet AS SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(name)


def insert_select(df: DataFrame, name: str) -> None:
    """Append by column position into a declared table."""
    df.write.insertInto(name, overwrite=False)
