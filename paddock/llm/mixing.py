"""Mixing sources to target weights by systematic sampling.

Every source has a target size, its weight's share of all sizes but at most
``most`` times its own size; what a cap leaves over is shared again among the
other sources by weight.  A document's expected number of copies is its
source's target over the source's size.  Within a source the expected copies
are summed along the documents, one random offset is added, and a document is
emitted once per integer boundary that its interval crosses: the expectation
rounded down or up, never more than ``most``.  Documents run in order of size,
so every stretch of boundaries takes its fair part of short and long texts and
the words taken come close to the target.

Running positions come from counts per size and per hash bucket, so no task
holds a source: only rows equal in source, size and bucket are numbered
together.

Edge cases: null text has size 0; sources of size 0 have target 0, and their
documents are not taken; a null source is a source of its own, the last;
repeated rows are sampled one by one.  The same rows and seed give the same mix
whatever their layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixing_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, size), a row per source or part of it.

    Sources take the weights in turn, in code-point order.  With sources in
    ascending order of cap over weight, the capped ones come first: the level
    is the total left by the first sources over the weights of the others, at
    the first place where it doesn't exceed the next source's own ratio.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ratio = most * F.col("source_size") / F.col("weight")
    ascending = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = ascending.rowsBetween(Window.unboundedPreceding, -1)
    onwards = ascending.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0))
    levels = (per_source.withColumn("weight", turn).withColumn("ratio", ratio)
              .withColumn("level", left / F.sum("weight").over(onwards)))
    level = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least(
        most * F.col("source_size").cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 1,
                id_col: str = "doc_id", source_col: str = "source", size: Column | None = None,
                buckets: int = 4096) -> DataFrame:
    """(row, size, source_size, target, copies): ``row`` is a struct of each row's own columns.

    ``size`` defaults to the words of the column ``text``.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(source_col).alias("source"), F.col(id_col).alias("id"),
                       (word_count("text") if size is None else size).alias("size"))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(buckets)))
    held = rows.groupBy("source", "size", "bucket").agg(F.count("*").alias("n"))
    targets = mixing_targets(held.select("source", (F.col("size") * F.col("n")).alias("size")), weights, most)

    # Documents before each bucket: those of smaller sizes, then earlier buckets.
    by_size = held.groupBy("source", "size").agg(F.sum("n").alias("n"))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    smaller = by_size.select("source", "size", F.coalesce(
        F.sum("n").over(earlier("source").orderBy("size")), F.lit(0)).alias("smaller"))
    inside = held.select("source", "size", "bucket", F.coalesce(
        F.sum("n").over(earlier("source", "size").orderBy("bucket")), F.lit(0)).alias("inside"))
    same = lambda a, b, *keys: [a[key].eqNullSafe(b[key]) for key in keys]
    starts = inside.join(smaller, same(inside, smaller, "source", "size"), "left").select(
        inside["source"], inside["size"], "bucket", (F.col("smaller") + F.col("inside")).alias("start"))
    starts = starts.join(targets, same(starts, targets, "source"), "left").drop(targets["source"])

    order = Window.partitionBy("source", "size", "bucket").orderBy("id")
    placed = rows.withColumn("place", F.row_number().over(order))
    placed = placed.join(starts, same(placed, starts, "source", "size", "bucket"), "left").select(
        "row", placed["size"], placed["source"], "source_size", "target", (F.col("start") + F.col("place")).alias("place"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor(F.col("place") * share + offset) - F.floor((F.col("place") - 1) * share + offset)
    return placed.select("row", "size", "source_size", "target", F.least(crossed, F.lit(most)).alias("copies"))


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: each document as often as it was taken."""
    return (mix_sources(docs, **how).filter("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
