"""Exact duplicates through a compressed exchange of fingerprints.

Texts are equal when identical after deleting every space, tab, line feed,
vertical tab, form feed and carriage return.

1. Each partition fingerprints its texts (64 bits), sorts the distinct
   fingerprints of each batch and sends each hash range, Golomb-Rice coded, to
   the range's owner: a few bytes a document instead of its text.  A bit tells
   whether a fingerprint repeated in its batch, so a text in a third of all rows
   costs its owner one value a batch.
2. Each owner decodes what it received and answers every sender with a bitmap
   of the fingerprints that occur more than once.
3. Only the texts of those suspects are compared, byte by byte, as grouping
   keys.  Copies collapse before the shuffle, so a text repeated in a third of
   all rows sends one row per partition.

The suspects' fingerprints reach the texts by a join which the planner turns
into a broadcast when their stored table is small enough.

Edge cases: null text counts as empty, and empty texts equal each other;
repeated rows (same id and text) are one document, which counts each of its
rows in ``group_size``; ids may be null, and any id precedes null; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import store

WHITE_SPACE = " \t\n\x0b\x0c\r"


def golomb_encode(values: np.ndarray) -> tuple[int, bytes]:
    """Rice parameter and bits of sorted unsigned values (gaps are coded).

    Each gap is written as its quotient by 2**parameter in unary, ended by a
    zero bit, then its remainder in ``parameter`` bits.
    """
    gaps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    parameter = max(0, int(np.log2(float(gaps.mean()) + 1)))
    quotients = (gaps >> np.uint64(parameter)).astype(np.int64)
    ends = np.cumsum(quotients + 1 + parameter)
    bits = np.zeros(ends[-1], np.uint8)
    stops = ends - parameter - 1
    # Unary ones fill each code up to its stop bit.
    change = np.zeros(ends[-1] + 1, np.int8)
    np.add.at(change, stops - quotients, 1)
    np.add.at(change, stops, -1)
    bits |= np.cumsum(change[:-1], dtype=np.int8).astype(np.uint8)
    for k in range(parameter):
        bits[stops + 1 + k] = (gaps >> np.uint64(parameter - 1 - k)) & np.uint64(1)
    return parameter, np.packbits(bits).tobytes()


def golomb_decode(parameter: int, count: int, coded: bytes) -> np.ndarray:
    """The sorted values that ``golomb_encode`` wrote."""
    bits = np.unpackbits(np.frombuffer(coded, np.uint8))
    zeros = np.flatnonzero(bits == 0).tolist()
    stops, at, z = np.empty(count, np.int64), 0, 0
    for i in range(count):
        while zeros[z] < at:
            z += 1
        stops[i] = zeros[z]
        at = zeros[z] + 1 + parameter
    begins = np.concatenate([[0], stops[:-1] + 1 + parameter])
    gaps = (stops - begins).astype(np.uint64) << np.uint64(parameter)
    for k in range(parameter):
        gaps |= bits[stops + 1 + k].astype(np.uint64) << np.uint64(parameter - 1 - k)
    return np.cumsum(gaps, dtype=np.uint64)


def range_start(owner: int, owners: int) -> np.uint64:
    """Least fingerprint of an owner's range; codes count from there."""
    return np.uint64((-(-(owner << 32) // owners)) << 32)


def coded_ranges(prints: DataFrame, owners: int) -> DataFrame:
    """(sender, owner, n, parameter, coded, repeats): each batch's distinct prints, sorted."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        sender = TaskContext.get().partitionId()
        for part, batch in enumerate(batches):
            values, counts = np.unique(batch["print"].to_numpy().astype(np.uint64), return_counts=True)
            owner = (values >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)
            cuts = np.flatnonzero(np.diff(owner)) + 1
            rows = []
            for at, copies in zip(np.split(values, cuts), np.split(counts, cuts)) if len(values) else []:
                first = int(at[0] >> np.uint64(32)) * owners >> 32
                rows.append((f"{sender}-{part}", first, len(at), *golomb_encode(at - range_start(first, owners)),
                             np.packbits(copies > 1).tobytes()))
            yield pd.DataFrame(rows, columns=["sender", "owner", "n", "parameter", "coded", "repeats"])

    return prints.mapInPandas(send, "sender string, owner int, n int, parameter int, coded binary, repeats binary")


def unpacked(bitmap: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8), count=count).astype(bool)


def duplicate_bitmaps(coded: DataFrame) -> DataFrame:
    """(sender, owner, bitmap): which of a sender's prints occur more than once."""

    def answer(received: pd.DataFrame) -> pd.DataFrame:
        lists = [golomb_decode(*row) for row in zip(received["parameter"], received["n"], received["coded"])]
        _, inverse, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        counts[inverse[np.concatenate([*map(unpacked, received["repeats"], received["n"])])]] = 2
        repeated = np.split(counts[inverse] > 1, np.cumsum([len(x) for x in lists])[:-1])
        return pd.DataFrame({"sender": received["sender"], "owner": received["owner"],
                             "bitmap": [np.packbits(x).tobytes() if x.any() else None for x in repeated]})

    return coded.groupBy("owner").applyInPandas(answer, "sender string, owner int, bitmap binary").dropna()


def marked_prints(coded: DataFrame, bitmaps: DataFrame, owners: int) -> DataFrame:
    """The distinct fingerprints that the bitmaps mark."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                values = golomb_decode(row.parameter, row.n, row.coded)[unpacked(row.bitmap, row.n)]
                yield pd.DataFrame({"print": (values + range_start(row.owner, owners)).astype(np.int64)})

    return coded.join(bitmaps, ["sender", "owner"]).mapInPandas(read, "print bigint").distinct()


def _normalised(text: str | Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prints_per_owner: int = 1_000_000) -> DataFrame:
    """(id_col, keep_id, group_size, kept, text_sha256): one row per document.

    Of equal texts the one with the most code points stays, then the one with
    the least id.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    prints = store(docs.withColumn("norm", _normalised("text")).select(
        "id", F.xxhash64("norm").alias("print"), F.unhex(F.sha2("norm", 256)).alias("digest")), "text-prints")
    owners = 1 + prints.count() // prints_per_owner
    coded = store(coded_ranges(prints.select("print"), owners), "coded-prints")
    suspects = store(marked_prints(coded, duplicate_bitmaps(coded), owners), "suspect-prints")

    lengths = (docs.withColumn("norm", _normalised("text"))
               .withColumn("print", F.xxhash64("norm")).join(suspects, "print", "left_semi")
               .groupBy("norm", F.char_length("text").alias("length"))
               .agg(F.min("id").alias("id"), F.count("*").alias("n")))
    groups = (lengths.select(F.unhex(F.sha2("norm", 256)).alias("digest"), "length", "id", "n")
              .groupBy("digest").agg(F.min(F.struct(-F.col("length"), F.col("id").isNull(), "id")).alias("best"),
                                     F.sum("n").alias("n")))
    return (prints.select("id", "digest").distinct().join(groups, "digest", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("best")["id"]).alias("keep_id"),
                    F.coalesce("n", F.lit(1)).alias("group_size"), F.lower(F.hex("digest")).alias("text_sha256"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
            .select(id_col, "keep_id", "group_size", "kept", "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; of repeated rows, one."""
    kept = exact_duplicates(docs, id_col, text_col).filter("kept").select(
        F.struct(F.col(id_col), F.col("text_sha256")).alias("__kept"))
    key = F.struct(F.col(id_col), F.sha2(_normalised(text_col), 256).alias("text_sha256"))
    longest = Window.partitionBy("__key").orderBy(F.char_length(text_col).desc())
    return (docs.withColumn("__key", key).join(kept, F.col("__key") == F.col("__kept"), "left_semi")
            .withColumn("__copy", F.row_number().over(longest)).filter("__copy = 1").drop("__key", "__copy"))
