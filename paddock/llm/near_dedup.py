"""Near-duplicate groups: banded MinHash candidates, Bayesian pruning, exact checks.

Two documents are linked when the Jaccard similarity of their word-shingle
sets (see ``shingles``) reaches a threshold; a group is a connected component
of links.  The work runs in these steps:

1. Documents with equal sets form one class, named by its least id.
2. Classes that agree on all values of a signature band share a bucket.
   Buckets with the same members are kept once.
3. Within a bucket, signatures are compared batch by batch.  After each batch,
   pairs whose posterior probability of reaching the threshold has fallen
   below ``miss`` are dropped (similarity uniform beforehand).  Survivors are
   checked on their full sets.  Pairs already known to be connected are
   skipped, so a large group costs about one check per member, not per pair.
4. A bucket above ``block_shingles`` is cut into blocks.  A few hub members
   join every block, which connects the bulk of a large group; then members
   outside the bucket's largest group are checked against all blocks.

No pair that shares a band is skipped unless it is connected otherwise, so
groups miss a link only with the probability of sharing no band (below 1e-4
at similarity 0.8 with 24 bands of 5 values) or of ``miss``.

Edge cases: empty and null texts have the empty set and are linked with
nothing; repeated rows and rows sharing an id are one document; a row without
an id is its own group and is kept; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.shingles import MinHasher, WordHashes, shingle_set
from paddock.llm.storage import store

BAND_SHIFT = 58  # a bucket key holds its band number above this bit


@dataclass(frozen=True)
class NearDuplicates:
    """What counts as near, and how candidates are searched."""

    percent: int = 80
    width: int = 5
    bands: int = 24
    rows: int = 5
    miss: float = 1e-6
    batch: int = 30
    block_shingles: int = 4_000_000
    hubs: int = 64

    @property
    def size(self) -> int:
        return self.bands * self.rows

    def is_near(self, shared: np.ndarray, a: int, b: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * (a + b - shared)

    def least_matches(self, compared: int) -> int:
        """Fewest equal values among ``compared`` that keep a pair in play.

        With m equal values the posterior is Beta(m + 1, compared - m + 1),
        whose upper tail at t equals P(Binomial(compared + 1, t) <= m).
        """
        near, tail = self.percent / 100, 0.0
        for matches in range(compared + 1):
            tail += comb(compared + 1, matches) * near**matches * (1 - near)**(compared + 1 - matches)
            if tail >= self.miss:
                return matches
        return compared


def shingle_profiles(docs: DataFrame, rule: NearDuplicates) -> DataFrame:
    """(id, n_shingles, set_key, buckets) of each text of ``docs`` (id, text)."""

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, hasher = WordHashes(), MinHasher(rule.size)
        band = np.arange(rule.bands, dtype=np.uint64) << np.uint64(BAND_SHIFT)
        for batch in batches:
            sizes, keys, buckets = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text, hashes, rule.width)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                rows = hasher.signature(shingles).reshape(rule.bands, rule.rows)
                drawn = [xxhash.xxh3_64_intdigest(row.tobytes()) for row in rows] if len(shingles) else []
                drawn = np.array(drawn, np.uint64) >> np.uint64(64 - BAND_SHIFT)
                buckets.append((drawn | band[:len(drawn)]).astype(np.int64))
            yield pd.DataFrame({"id": batch["id"], "n_shingles": sizes, "set_key": keys, "buckets": buckets})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(profile, f"id {kind}, n_shingles bigint, set_key binary, buckets array<bigint>")


def pack(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each hash, which still tell the shingles of two texts apart."""
    return (shingles >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def id_bitmap(ids: DataFrame, most_bits: int = 1 << 29) -> np.ndarray:
    """Bits of the hashed ids, about 16 per id and at most 64 MB in all.

    Merged on the executors in pieces of 64 Kbit, so a single copy reaches the
    driver.  More ids than the size was made for only let more others pass.
    """
    bits = min(most_bits, 1 << max(16, (16 * ids.count()).bit_length()))

    def merge(piece: pd.DataFrame) -> pd.DataFrame:
        marks = np.zeros(1 << 16, bool)
        marks[piece["bit"] & 0xFFFF] = True
        return pd.DataFrame({"piece": piece["piece"].iloc[:1], "marks": [np.packbits(marks).tobytes()]})

    pieces = (ids.select(_bit(ids.columns[0], bits)).distinct().withColumn("piece", F.shiftright("bit", 16))
              .groupBy("piece").applyInPandas(merge, "piece bigint, marks binary").collect())
    bitmap = np.zeros((bits >> 16, 1 << 13), np.uint8)
    for number, marks in pieces:
        bitmap[number] = np.frombuffer(marks, np.uint8)
    return bitmap.ravel()


def _bit(id_col: str, bits: int) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(bits)).alias("bit")


def full_sets(docs: DataFrame, ids: DataFrame, rule: NearDuplicates) -> DataFrame:
    """(node, signature, shingles) of the texts of ``docs`` (id, text) with one of ``ids``, and of few others.

    A bitmap picks them during the scan, so that no text is shuffled.
    """
    bitmap = id_bitmap(ids)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, hasher, bitmap = WordHashes(), MinHasher(rule.size), shared.value
        for batch in batches:
            at = batch["bit"].to_numpy()
            batch = batch[(bitmap[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)]
            found = [shingle_set(text, hashes, rule.width) for text in batch["text"]]
            yield pd.DataFrame({"node": batch["id"], "signature": [hasher.signature(s).tobytes() for s in found],
                                "shingles": [pack(s) for s in found]})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.filter("id is not null").select("id", "text", _bit("id", 8 * len(bitmap))).mapInPandas(
        sets, f"node {kind}, signature binary, shingles binary")


def links_in_group(nodes: np.ndarray, groups: np.ndarray, signatures: np.ndarray,
                   sets: list[np.ndarray], band: int, rule: NearDuplicates) -> list[tuple]:
    """Links that connect the groups among one bucket's members.

    Pairs that already share an earlier band are left to that band's bucket.
    """
    groups, links = groups.copy(), []
    sizes = np.array([len(s) for s in sets])
    terms, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    steps = [(end, rule.least_matches(end)) for end in range(rule.batch, rule.size + 1, rule.batch)]
    marked = np.zeros(len(terms), bool)
    for i in range(len(nodes) - 1):
        rest = i + 1 + np.flatnonzero(groups[i + 1:] != groups[i])
        if band and len(rest):
            earlier = (signatures[rest, :band * rule.rows] == signatures[i, :band * rule.rows])
            rest = rest[~earlier.reshape(len(rest), band, rule.rows).all(axis=2).any(axis=1)]
        matches, done = np.zeros(len(rest), int), 0
        for end, least in steps:
            matches = matches + (signatures[rest, done:end] == signatures[i, done:end]).sum(axis=1)
            rest, matches, done = rest[matches >= least], matches[matches >= least], end
        if not len(rest):
            continue
        own = flat[starts[i]:starts[i + 1]]
        marked[own] = True
        shared = np.array([np.count_nonzero(marked[flat[starts[j]:starts[j + 1]]]) for j in rest])
        marked[own] = False
        for j in rest[rule.is_near(shared, sizes[i], sizes[rest])]:
            if groups[j] != groups[i]:
                links.append((nodes[i], nodes[j]))
                groups[groups == groups[j]] = groups[i]
    return links


def _links(members: DataFrame, sets: DataFrame, rule: NearDuplicates) -> DataFrame:
    """Links inside each (bucket, i, j) of ``members`` (bucket, i, j, node, grp)."""
    kind = members.schema["node"].dataType.simpleString()

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        signatures = np.frombuffer(b"".join(group["signature"]), np.uint32).reshape(len(group), rule.size)
        found = links_in_group(group["node"].to_numpy(), pd.factorize(group["grp"])[0], signatures,
                               [unpack(s) for s in group["shingles"]],
                               int(group["bucket"].iloc[0]) >> BAND_SHIFT, rule)
        return pd.DataFrame(found, columns=["a", "b"])

    return (members.join(sets, "node").groupBy("bucket", "i", "j")
            .applyInPandas(compare, f"a {kind}, b {kind}"))


def _block(column: str, count: str) -> Column:
    return F.pmod(F.xxhash64(column), F.col(count)).cast("int")


def _blocked(members: DataFrame, everywhere: Column) -> DataFrame:
    """Deal members to blocks (i, j): each to its own i for all j, and those
    chosen by ``everywhere`` also to their own j for all i."""
    spread = members.withColumn("everywhere", everywhere)
    own = spread.withColumn("i", _block("node", "i_blocks")).withColumn(
        "j", F.explode(F.sequence(F.lit(0), F.col("j_blocks") - 1)))
    extra = spread.filter("everywhere").withColumn("j", _block("node", "j_blocks")).withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.col("i_blocks") - 1))).filter(F.col("i") != _block("node", "i_blocks"))
    columns = ["bucket", "i", "j", "node", "grp"]
    return own.select(columns).unionByName(extra.select(columns))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    rule: NearDuplicates = NearDuplicates()) -> DataFrame:
    """(id_col, n_shingles, component_id, kept): one row per document.

    ``component_id`` is the least id of the document's group; the document of
    that id is the one kept.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    profiles = store(shingle_profiles(docs, rule), "shingle-profiles")
    classes = store(profiles.filter("n_shingles > 0 and id is not null").groupBy("set_key")
                    .agg(F.min("id").alias("node")), "shingle-sets-once")
    named = store(profiles.drop("buckets").join(classes, "set_key", "left")
                  .select("id", "n_shingles", F.coalesce("node", "id").alias("node")).distinct(), "shingle-classes")

    members = (profiles.join(classes.withColumnRenamed("node", "id"), ["set_key", "id"], "left_semi")
               .select(F.col("id").alias("node"), "n_shingles", F.explode("buckets").alias("bucket")).distinct())
    buckets = (members.groupBy("bucket")
               .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("weight"),
                    F.bit_xor(F.xxhash64("node")).alias("x"),
                    F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
               .filter("n > 1").groupBy("n", "weight", "x", "y").agg(F.min("bucket").alias("bucket"))
               .select("bucket", "n", F.ceil(F.col("weight") / rule.block_shingles).cast("int").alias("i_blocks")))
    members = store(members.select("node", "bucket").join(buckets, "bucket")
                    .withColumn("j_blocks", F.lit(1)).withColumn("grp", F.col("node")), "bucket-members")

    sets = store(full_sets(docs, members.select("node").distinct(), rule), "shingle-sets")
    hub = F.pmod(F.xxhash64("node", F.lit(2)), F.greatest(F.lit(1), F.floor(F.col("n") / rule.hubs))) == 0
    links = store(_links(_blocked(members, hub & (F.col("i_blocks") > 1)), sets, rule), "near-links")
    groups = connected_components(links)

    split = _with_groups(members.filter("i_blocks > 1"), groups)
    if not split.isEmpty():
        links = links.unionByName(_links(_outsiders(split), sets, rule))
        groups = connected_components(links)

    return (named.join(groups, "node", "left")
            .withColumn("component_id", F.coalesce("component", "node"))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    (F.col("id").isNull() | (F.col("id") == F.col("component_id"))).alias("kept")))


def _with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    return (members.drop("grp").join(groups, "node", "left")
            .withColumn("grp", F.coalesce("component", "node")).drop("component"))


def _outsiders(split: DataFrame) -> DataFrame:
    """Blocks that compare members outside a bucket's largest group with all."""
    counts = split.groupBy("bucket", "grp").agg(F.count("*").alias("held"))
    largest = counts.groupBy("bucket").agg(F.max_by("grp", "held").alias("main"), F.count("*").alias("groups"))
    split = split.join(largest.filter("groups > 1"), "bucket")
    outside = split.filter("grp != main").groupBy("bucket").agg(F.count("*").alias("outside"))
    split = split.drop("j_blocks").join(outside, "bucket").withColumn(
        "j_blocks", F.ceil(F.col("i_blocks") * F.col("outside") / F.col("n")).cast("int"))
    return _blocked(split, F.col("grp") != F.col("main"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         rule: NearDuplicates = NearDuplicates()) -> DataFrame:
    """The documents that stay, with all their columns."""
    dropped = near_duplicates(docs, id_col, text_col, rule).filter(~F.col("kept")).select(
        F.col(id_col).alias("__dropped"))
    return docs.join(store(dropped, "near-copies"), F.col(id_col) == F.col("__dropped"), "left_anti")
