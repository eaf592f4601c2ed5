"""One spelling for names that differ only in case or white space."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import jobs
from paddock.plans.pipeline import Layout
from paddock.session import new_work_root
from paddock.sinks.tables import read_table, write_full_refresh

# Columns of stored tables, by the vocabulary that they share.
VOCABULARIES = {
    "nationality": [("drivers", "nationality"), ("constructors", "nationality")],
    "country": [("circuits", "race_country")],
    "location": [("circuits", "location")],
    "circuit": [("circuits", "name")],
}


def tidy(text: Column) -> Column:
    """Text without white space at its ends, and with one space for each run of it inside."""
    return F.regexp_replace(F.regexp_replace(text, r"(?U)\s+", " "), "^ | $", "")


def respellings(tables: dict[str, DataFrame]) -> DataFrame:
    """Values to change: (entity, column_name, old_value, new_value, row_count).

    Variants of a value have the same tidy text in lower case.  All of them take
    the tidy text that most rows have; on ties the least by code points.  Null,
    blank text and the marker for missing values stay.  Values are counted
    before they are compared, so a frequent one costs a single row.
    """
    counts = reduce(DataFrame.unionByName, [
        tables[entity].groupBy(F.col(column).alias("old_value")).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(vocabulary).alias("_vocabulary"), F.lit(entity).alias("entity"),
                F.lit(column).alias("column_name"), "old_value", "row_count")
        for vocabulary, columns in VOCABULARIES.items() for entity, column in columns])
    values = (counts.withColumn("_tidy", tidy(F.col("old_value")))
              .where((F.col("_tidy") != "") & (F.col("old_value") != "\\N"))
              .withColumn("_folded", F.lower("_tidy")))
    usual = (values.groupBy("_vocabulary", "_folded", "_tidy").agg(F.sum("row_count").alias("_rows"))
             .groupBy("_vocabulary", "_folded")
             .agg(F.min(F.struct(-F.col("_rows"), F.col("_tidy").alias("text"))).alias("_usual")))
    return (values.join(usual, ["_vocabulary", "_folded"])
            .select("entity", "column_name", "old_value", F.col("_usual.text").alias("new_value"), "row_count")
            .where(F.col("old_value") != F.col("new_value")))


def respell(table: DataFrame, changes: DataFrame, column: str) -> DataFrame:
    """A table with one column's values replaced as ``changes`` says."""
    new = (changes.where(F.col("column_name") == column)
           .select(F.col("old_value").alias(column), F.col("new_value").alias("_new")))
    return (table.join(new, column, "left").withColumn(column, F.coalesce("_new", column))
            .select(*table.columns))


def conform_stored(spark: SparkSession, layout: Layout) -> DataFrame:
    """Rewrite the stored dimensions that hold variants; return what changed.

    The changes are stored first, as the tables they come from are replaced.
    """
    columns = [pair for pairs in VOCABULARIES.values() for pair in pairs]
    tables = {entity: read_table(spark, layout.table(entity)) for entity, _ in columns}
    changes = write_full_refresh(spark, respellings(tables), f"{new_work_root(spark, 'respelled')}/changes")
    for entity in {row[0] for row in changes.select("entity").distinct().collect()}:
        own = changes.where(F.col("entity") == entity)
        new = reduce(lambda table, pair: respell(table, own, pair[1]),
                     [pair for pair in columns if pair[0] == entity], tables[entity])
        write_full_refresh(spark, new, layout.table(entity))
    return changes


def conform_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Store the last drop's dimensions, then bring their names to one spelling."""
    state, layout = jobs.drop_state(spark, root), Layout(new_work_root(spark, "spellings"))
    for entity in ("circuits", "constructors", "drivers"):
        write_full_refresh(spark, state.dimension(entity), layout.table(entity))
    return conform_stored(spark, layout)
