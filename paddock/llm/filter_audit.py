"""How quality filters interact: what each removes, in every order of applying them.

Each filter has a letter and a bit, and a document's failures form a bit
combination.  Filters on single texts are conditions.  The last filter fails
copies: a left semi join of the documents with themselves, on hash, exact text
and smaller id, lists them.  Their ids and the other failures are united and
folded into one combination for each document, and the counts of combinations
answer for all orders at once.

Only texts whose hash repeats are joined, against one row for each text with
its least id, so a text that a third of all rows share costs one comparison a
row; that side is stored first, which lets Spark split the other one.

Edge cases: null text counts as empty, null part as an empty string; a null id
is no smaller than another and has no smaller one; rows repeated under one id
count each but aren't copies of each other; a document is good or toxic if any
of its labels says so; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import store

SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: str = "text", least_words: int = 50, distinct_percent: int = 65,
                  capital_percent: int = 5, symbols: str = "#$%&*|") -> dict[str, Column]:
    """Failure conditions: few words (A), repetitive (B), many capitals (C), symbols (D)."""
    words = F.array_remove(F.split(text, SPACE), "")
    return {"A": F.size(words) < least_words,
            "B": 100 * F.size(F.array_distinct(words)) < distinct_percent * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > capital_percent * F.char_length(text),
            "D": F.col(text).rlike(f"[{symbols}]")}


def failure_combinations(docs: DataFrame, failures: dict[str, Column]) -> DataFrame:
    """(id, part, print, failed, n): the filters that the n rows of a document fail.

    ``docs`` has id, part and text.  Filter k has bit k, in the order of
    ``failures``; copies come last.
    """
    bits = [F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(failures.values())]
    print_ = F.xxhash64("text").alias("print")
    rows = store(docs.select("id", "part", print_, sum(bits, F.lit(0)).alias("failed")), "filter-failures")
    repeated = store(rows.groupBy("print").agg(F.count("*").alias("n")).filter("n > 1").select("print"), "repeated-texts")
    suspects = docs.select("id", "part", "text", print_).join(repeated, "print", "left_semi")
    first = store(suspects.groupBy("print", "text").agg(F.min("id").alias("first_id")), "first-texts")
    copies = suspects.alias("l").join(
        first.alias("r"), F.expr("l.print = r.print and l.text = r.text and r.first_id < l.id"), "left_semi")
    copies = copies.select("id", "part", "print", F.lit(1 << len(failures)).alias("failed"), F.lit(0).alias("n"))
    return (rows.withColumn("n", F.lit(1)).unionByName(copies)
            .groupBy("id", "part", "print").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n")))


def audit_filters(docs: DataFrame, labels: DataFrame, failures: dict[str, Column] | None = None, copies: str = "E",
                  id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Counts of documents for each part, order of the filters and step.

    ``labels`` has id_col, quality and toxic.  ``failures`` maps letters to
    conditions on the column ``text``; ``copies`` is the letter of the filter
    against copies.  All n! orders are reported, so n should stay small.

    Returns (part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley).  ``redundant`` documents fail the step's
    filter but were removed earlier; ``shapley`` sums what the filter removes
    over all orders.
    """
    failures = text_failures() if failures is None else failures
    letters = [*failures, copies]
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = (failure_combinations(docs, failures).join(marks, "id", "left").groupBy("part", "failed")
              .agg(F.sum("n").alias("n"), *[F.sum(F.coalesce(c, F.lit(0)) * F.col("n")).alias(c) for c in ("good", "toxic")]))

    orders = F.lit(["".join(order) for order in permutations(letters)])
    place = {letter: F.instr("filter_order", letter) for letter in letters}
    steps = (counts.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.lit([*range(1, len(letters) + 1)]))))
    bits = lambda kept: sum((F.when(kept(at), 1 << k).otherwise(0) for k, at in enumerate(place.values())), F.lit(0))
    failed, own, earlier = F.col("failed"), F.col("own"), F.col("earlier")
    steps = steps.select("*", bits(lambda at: at == F.col("step")).alias("own"),
                         bits(lambda at: at < F.col("step")).alias("earlier"))
    fails, passed = failed.bitwiseAND(own) != 0, failed.bitwiseAND(earlier) == 0
    total = lambda condition, number="n": F.sum(F.when(condition, F.col(number)).otherwise(0)).cast("long")
    first_in = F.expr(f"n * ({factorial(len(letters))} div bit_count(failed))")  # orders where it is the first to fail
    return steps.groupBy("part", "filter_order", F.col("step").cast("int").alias("step")).agg(
        total(~fails & passed).alias("kept"), total(fails & passed).alias("removed"),
        total(fails & ~passed).alias("redundant"), total(failed == own).alias("unique_fails"),
        total(fails & passed, "good").alias("good_lost"), total(fails & passed, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, first_in).otherwise(0)).cast("long").alias("shapley"))
