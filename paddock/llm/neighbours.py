"""Approximate nearest neighbours by inner product: one small-world graph per shard.

Distinct vectors are dealt evenly to shards of about ``shard_rows``.  Each
shard builds a hierarchical navigable small-world graph: nodes enter in random
order and link to diverse near nodes among the earlier ones, and every level
holds a random part of the one below.  The graphs are stored as rows of flat
neighbour arrays.  Every query walks every shard's graph from the top level
down, the best nodes are scored again on the original vectors in double
precision, and the shards' results are merged.

Inner products become a metric by one more component that gives all vectors of
a shard the same length.  Equal vectors are one node, which keeps its smallest
ids: as ties go to smaller ids, the rest can't be among the nearest.

The cost of a search grows with queries times shards.  Larger shards make searches
cheaper, but building one compares all its vectors: four times the ``shard_rows``
took seven times as long, and a shard of a million vectors would need several GB.

Edge cases: vectors that are null, empty, zero, or hold a null or non-finite component
take no part, neither do null ids; only vectors of equal length are compared; rows
that share an id are one item, at its best score; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import store


@dataclass
class Level:
    """Nodes of one level in ascending order, and their neighbours' places in it."""

    nodes: np.ndarray
    links: np.ndarray  # -1: none


def _diverse(vectors: np.ndarray, near: np.ndarray, scores: np.ndarray, width: int) -> np.ndarray:
    """Up to ``width`` of each row's candidates (nearest first, -1: none).

    A candidate comes first if it is nearer to the row's node than to any
    candidate taken before; the others fill the places left.
    """
    between = np.einsum("bpd,bqd->bpq", vectors[near], vectors[near])
    taken = np.zeros(near.shape, bool)
    for p in range(near.shape[1]):
        rival = np.where(taken[:, :p], between[:, p, :p], -np.inf).max(axis=1, initial=-np.inf)
        taken[:, p] = (near[:, p] >= 0) & (scores[:, p] > rival)
    rank = np.argsort(np.where(near < 0, 2, ~taken), axis=1, kind="stable")[:, :width]
    return np.take_along_axis(near, rank, axis=1)


def link_nodes(vectors: np.ndarray, width: int, pool: int = 48, block: int = 256) -> np.ndarray:
    """Neighbour lists (2 * width) of nodes that enter in the given order."""
    n = len(vectors)
    ends, starts, scores = [], [], []
    for begin in range(0, n, block):
        end = min(n, begin + block)
        found = vectors[begin:end] @ vectors[:end].T
        found[np.arange(end)[None] >= np.arange(begin, end)[:, None]] = -np.inf
        near = np.argsort(-found, axis=1)[:, :pool] if end <= pool else np.argpartition(-found, pool - 1, axis=1)[:, :pool]
        score = np.take_along_axis(found, near, axis=1)
        order = np.argsort(-score, axis=1, kind="stable")
        near, score = np.take_along_axis(near, order, axis=1), np.take_along_axis(score, order, axis=1)
        near = np.where(np.isfinite(score), near, -1)
        chosen = _diverse(vectors, near, score, width)
        row, column = np.nonzero(chosen >= 0)
        starts.append(row + begin)
        ends.append(chosen[row, column])
        scores.append(found[row, chosen[row, column]])
    a, b, score = (np.concatenate(x) for x in (starts, ends, scores))
    # Links run both ways; of too many, the diverse near ones stay.
    a, b, score = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([score, score])
    order = np.lexsort((-score, a))
    a, b, score = a[order], b[order], score[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    kept = place < pool
    near, near_score = np.full((n, pool), -1), np.full((n, pool), -np.inf, np.float32)
    near[a[kept], place[kept]], near_score[a[kept], place[kept]] = b[kept], score[kept]
    return np.concatenate([_diverse(vectors, near[at:at + block], near_score[at:at + block], 2 * width)
                           for at in range(0, n, block)])


def lengthened(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component that makes them equally long."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(0, squares.max() - squares))]).astype(np.float32)


def build_graph(vectors: np.ndarray, width: int = 16, seed: int = 1) -> list[Level]:
    """Levels from the bottom up; each node reaches level l with chance width**-l."""
    draw, vectors = np.random.default_rng(seed), lengthened(vectors)
    height = np.floor(-np.log(1 - draw.random(len(vectors))) / np.log(width)).astype(int)
    levels = []
    for level in range(height.max() + 1):
        nodes = np.flatnonzero(height >= level)
        entering = draw.permutation(len(nodes))
        links = link_nodes(vectors[nodes[entering]], width)
        placed = np.full((len(nodes), links.shape[1]), -1)
        placed[entering] = np.where(links >= 0, entering[links], -1)
        levels.append(Level(nodes, placed))
    return levels


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int,
          step: int = 4) -> np.ndarray:
    """The best ``width`` nodes (-1: none) of one level that each query reaches from its entries."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)  # the last column stands for -1
    seen[:, -1] = True
    best = np.full((len(queries), width), -1)
    score = np.full(best.shape, -np.inf, np.float32)
    open_ = np.zeros(best.shape, bool)
    new = entry
    while True:
        fresh = ~seen[rows, new]
        order = np.argsort(np.where(fresh, new, -1), axis=1, kind="stable")
        new, fresh = np.take_along_axis(new, order, axis=1), np.take_along_axis(fresh, order, axis=1)
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        seen[rows, new] = True
        value = np.where(fresh, np.einsum("qd,qnd->qn", queries, vectors[new]), -np.inf)
        score, best = np.hstack([score, value]), np.hstack([best, np.where(fresh, new, -1)])
        open_ = np.hstack([open_, fresh])
        top = np.argsort(-score, axis=1, kind="stable")[:, :width]
        score, best, open_ = (np.take_along_axis(x, top, axis=1) for x in (score, best, open_))
        if not open_.any():
            return best
        next_ = np.argsort(~open_, axis=1, kind="stable")[:, :step]
        chosen = np.where(np.take_along_axis(open_, next_, axis=1), np.take_along_axis(best, next_, axis=1), -1)
        np.put_along_axis(open_, next_, False, axis=1)
        new = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(queries), -1)


def search_graph(vectors: np.ndarray, levels: list[Level], queries: np.ndarray, beam: int = 96,
                 block: int = 256) -> np.ndarray:
    """The ``beam`` best nodes found for each query (-1: none), best first."""
    vectors = lengthened(vectors)
    queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
    found = []
    for at in range(0, len(queries), block):
        part = queries[at:at + block]
        top = levels[-1]
        entry = np.argsort(-(part @ vectors[top.nodes].T), axis=1)[:, :16]
        for level, below in zip(levels[::-1], [*levels[-2::-1], None]):
            reached = _walk(vectors[level.nodes], level.links, part, entry, beam if below is None else 16)
            nodes = np.where(reached >= 0, level.nodes[reached], -1)
            if below is not None:
                entry = np.where(nodes >= 0, np.searchsorted(below.nodes, nodes), -1)
        found.append(nodes)
    return np.concatenate(found)


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector, dim) of the rows that take part."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return (table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda x: x != 0))
            .withColumn("dim", F.size("vector")))


def graph_shards(vectors: DataFrame, neighbours: int, shard_rows: int, width: int) -> DataFrame:
    """(dim, shard, level, node, neighbours, vector, ids): a row per node and level."""
    first = Window.partitionBy("vector").orderBy("id")
    nodes = store(vectors.distinct().withColumn("place", F.row_number().over(first))
                  .filter(F.col("place") <= neighbours + 1)
                  .groupBy("dim", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    shards = 1 + nodes.count() // shard_rows

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("ids", key=lambda ids: ids.str[0]).reset_index(drop=True)
        rows = []
        for number, level in enumerate(build_graph(np.stack(shard["vector"]), width)):
            none = [None] * len(level.nodes)
            rows.append(pd.DataFrame({
                "level": number, "node": level.nodes, "neighbours": list(level.links.astype(np.int32)),
                "vector": none if number else shard["vector"], "ids": none if number else shard["ids"]}))
        return pd.concat(rows).assign(dim=shard["dim"].iloc[0], shard=shard["shard"].iloc[0])[
            ["dim", "shard", "level", "node", "neighbours", "vector", "ids"]]

    kind = vectors.schema["id"].dataType.simpleString()
    return store(nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
                 .groupBy("dim", "shard").applyInPandas(
                     build, "dim int, shard int, level int, node int, neighbours array<int>, "
                            f"vector array<double>, ids array<{kind}>"), "graph-shards")


def nearest_neighbours(table: DataFrame, queries: DataFrame, neighbours: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", shard_rows: int = 8192, width: int = 16,
                       beam: int = 96, query_rows: int = 4096) -> DataFrame:
    """(query_id, rank, id_col, score): the nearest rows of ``table`` found for each of ``queries``.

    Both tables have the columns id_col and vector_col; a row of the query's own id doesn't count.
    """
    graphs = graph_shards(usable_vectors(table, id_col, vector_col), neighbours, shard_rows, width)
    asked = store(usable_vectors(queries, id_col, vector_col).distinct(), "query-vectors")
    blocks = 1 + asked.count() // query_rows
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    shards = graphs.select(F.col("dim").alias("length"), F.col("shard").alias("part")).distinct()
    asked = asked.join(shards, F.col("dim") == F.col("length"))
    spread = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(graph: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(graph) or not len(queries):
            return pd.DataFrame(columns=["query_id", "id", "score"])
        graph = graph.sort_values(["level", "node"])
        levels = [Level(part["node"].to_numpy(), np.stack(part["neighbours"])) for _, part in graph.groupby("level")]
        bottom = graph[graph["level"] == 0]
        vectors, ids, found = np.stack(bottom["vector"]), bottom["ids"].tolist(), []
        asked = np.stack(queries["vector"])
        for query, vector, nodes in zip(queries["id"], asked, search_graph(vectors, levels, asked, max(beam, neighbours + 1))):
            nodes = nodes[nodes >= 0][:neighbours + 1]
            rows = [(-score, other) for node, score in zip(nodes, vectors[nodes] @ vector)
                    for other in ids[node] if other != query]
            found += [(query, other, -score) for score, other in sorted(rows)[:neighbours]]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    kind = graphs.schema["ids"].dataType.elementType.simpleString()
    found = spread.groupBy("dim", "shard", "block").cogroup(asked.groupBy("dim", "part", "block")).applyInPandas(
        search, f"query_id {kind}, id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
