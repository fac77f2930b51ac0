"""Approximate nearest neighbours by small-world graphs.

Vectors are dealt into shards of bounded size. Each shard has a hierarchical
navigable small-world graph: every vector is on the ground level, ever fewer on
the levels above, and flat arrays hold each one's nearest neighbours per level.
A search starts at the top and walks towards the query; the shards' results are
merged. Equal vectors are one node with several ids, so crowds of copies cannot
cut a graph into islands.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsight.llm.staging import staged

LINKS = 16
WIDTH_BUILD = 64
WIDTH_SEARCH = 128
BATCH = 256


class SmallWorldGraph:
    """``vectors`` (one row each) and, per level, ``nodes`` and the flat array
    of their neighbours' rows, -1 where there are fewer."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray], neighbours: list[np.ndarray]):
        self.vectors, self.levels, self.neighbours = vectors, levels, neighbours
        self.norms = np.einsum("ij,ij->i", vectors, vectors)

    @classmethod
    def build(cls, vectors: np.ndarray, links: int = LINKS, width: int = WIDTH_BUILD,
              seed: int = 42) -> SmallWorldGraph:
        """Insert the vectors in batches that double up to ``BATCH``; those of a
        batch are compared with each other directly."""
        vectors = np.ascontiguousarray(vectors, dtype=np.float32)
        count = len(vectors)
        top = np.floor(-np.log(1 - np.random.default_rng(seed).random(count)) / np.log(links)).astype(int)
        levels, neighbours = [], []
        for level in range(top.max(initial=-1) + 1):
            levels.append(np.flatnonzero(top >= level))
            neighbours.append(np.full((count if level == 0 else len(levels[-1]), links * (2 if level == 0 else 1)),
                                      -1, dtype=np.int32))
        graph = cls(vectors, levels, neighbours)
        place = [np.full(count, -1, dtype=np.int32) for _ in levels]
        for level, nodes in enumerate(levels):
            place[level][nodes] = np.arange(len(nodes))
        graph.place = place
        order = np.argsort(-top, kind="stable")  # the upper levels first: every search can start at the first node
        at = 0
        while at < count:
            new = order[at:at + max(1, min(at, BATCH))]
            near = np.full(len(new), order[0], dtype=np.int64)[:, None]
            for level in range(len(levels) - 1, -1, -1):
                own = top[new] >= level
                if at:
                    near = graph._walk(vectors[new], near[:, :1] if level >= top[order[0]] else near, level,
                                       width if own.any() else 1)
                if own.any():
                    graph._connect(new[own], near[own] if at else near[own][:, :0], level)
            at += len(new)
        return graph

    def _distances(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Squared distance of each query to its own rows; infinite for -1."""
        dots = np.einsum("qd,qrd->qr", queries, self.vectors[rows])
        return np.where(rows < 0, np.inf, self.norms[rows] - 2 * dots)

    def _walk(self, queries: np.ndarray, entries: np.ndarray, level: int, width: int) -> np.ndarray:
        """For each query the ``width`` nearest rows found from ``entries`` on,
        nearest first, -1 where there are fewer. All queries take their steps
        together."""
        count, every = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((count, len(self.vectors) + 1), dtype=bool)  # the last column takes the -1s
        seen[:, -1] = True
        best = np.full((count, width), -1, dtype=np.int64)
        entries = entries[:, :width]
        best[:, :entries.shape[1]] = entries
        seen[every, entries] = True
        far = self._distances(queries, best)
        done = best < 0
        active = np.arange(count)
        while len(active):
            # the nearest row whose neighbours haven't been looked at
            waiting = np.where(done[active], np.inf, far[active])
            pick = waiting.argmin(axis=1)
            going = np.isfinite(waiting[np.arange(len(active)), pick])
            active, pick = active[going], pick[going]
            if not len(active):
                break
            done[active, pick] = True
            rows = self.neighbours[level][self.place[level][best[active, pick]]].astype(np.int64)
            rows = np.where(seen[active[:, None], rows], -1, rows)
            seen[active[:, None], rows] = True
            merged = np.concatenate([far[active], self._distances(queries[active], rows)], axis=1)
            keep = np.argpartition(merged, width - 1, axis=1)[:, :width] if merged.shape[1] > width else (
                np.tile(np.arange(merged.shape[1]), (len(active), 1)))
            far[active] = np.take_along_axis(merged, keep, 1)
            best[active] = np.take_along_axis(np.concatenate([best[active], rows], axis=1), keep, 1)
            done[active] = np.take_along_axis(np.concatenate(
                [done[active], rows < 0], axis=1), keep, 1) | ~np.isfinite(far[active])
        order = np.argsort(far, axis=1, kind="stable")
        return np.where(np.isfinite(np.take_along_axis(far, order, 1)), np.take_along_axis(best, order, 1), -1)

    def _diverse(self, node_vectors: np.ndarray, rows: np.ndarray, limit: int) -> np.ndarray:
        """Of each node's candidates, nearest first, those nearer to the node
        than to any chosen before; filled up with the nearest others."""
        far = self._distances(node_vectors, rows) + np.einsum("ij,ij->i", node_vectors, node_vectors)[:, None]
        vectors = self.vectors[rows]
        between = self.norms[rows][:, :, None] + self.norms[rows][:, None, :] - 2 * np.einsum(
            "nid,njd->nij", vectors, vectors)
        chosen = np.zeros(rows.shape, dtype=bool)
        for at in range(rows.shape[1]):
            blocked = (chosen & (between[:, at, :] < far[:, at, None])).any(axis=1)
            chosen[:, at] = (rows[:, at] >= 0) & ~blocked & (chosen.sum(axis=1) < limit)
        rank = np.where(rows < 0, 2, np.where(chosen, 0, 1))
        order = np.argsort(rank, axis=1, kind="stable")[:, :limit]
        return np.take_along_axis(rows, order, 1)

    def _connect(self, new: np.ndarray, found: np.ndarray, level: int) -> None:
        """Link new nodes with what their walk found and with each other, both
        ways; a node with too many links keeps a diverse selection."""
        links = self.neighbours[level]
        limit = links.shape[1]
        mates = np.where(np.eye(len(new), dtype=bool), -1, new[None, :])
        rows = np.concatenate([found, mates], axis=1)
        far = self._distances(self.vectors[new], rows)
        order = np.argsort(far, axis=1, kind="stable")[:, :4 * LINKS]
        chosen = self._diverse(self.vectors[new], np.take_along_axis(rows, order, 1), min(limit, LINKS))
        links[self.place[level][new], :chosen.shape[1]] = chosen
        # the way back, grouped by the older node
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, sizes = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(nodes), sizes.max(initial=0)), -1, dtype=np.int64)
        back[np.repeat(np.arange(len(nodes)), sizes), np.arange(len(target)) - np.repeat(first, sizes)] = source
        for at in range(0, len(nodes), BATCH):
            some = nodes[at:at + BATCH]
            old = links[self.place[level][some]].astype(np.int64)
            extra = np.where((back[at:at + BATCH, :, None] == old[:, None, :]).any(axis=2), -1, back[at:at + BATCH])
            rows = np.concatenate([old, extra], axis=1)
            order = np.argsort(self._distances(self.vectors[some], rows), axis=1, kind="stable")
            rows = np.take_along_axis(rows, order, 1)
            rows = rows[:, :max(1, int((rows >= 0).sum(axis=1).max()))]
            full = (rows >= 0).sum(axis=1) > limit
            kept = np.full((len(some), limit), -1, dtype=np.int64)
            kept[:, :min(limit, rows.shape[1])] = rows[:, :limit]
            if full.any():
                kept[full] = self._diverse(self.vectors[some[full]], rows[full][:, :4 * limit], limit)
            links[self.place[level][some]] = kept

    def search(self, queries: np.ndarray, width: int = WIDTH_SEARCH) -> np.ndarray:
        """Rows near each query, nearest first, -1 where there are fewer."""
        queries = np.ascontiguousarray(queries, dtype=np.float32)
        out = []
        for at in range(0, len(queries), BATCH):
            some = queries[at:at + BATCH]
            near = np.full((len(some), 1), self.levels[-1][0], dtype=np.int64)
            for level in range(len(self.levels) - 1, -1, -1):
                near = self._walk(some, near, level, width if level == 0 else 1)
            out.append(near)
        return np.concatenate(out) if out else np.zeros((0, width), dtype=np.int64)

    def to_row(self) -> dict:
        return {"vectors": self.vectors.tobytes(), "size": len(self.vectors),
                "levels": [x.astype(np.int32).tobytes() for x in self.levels],
                "neighbours": [x.tobytes() for x in self.neighbours]}

    @classmethod
    def from_row(cls, row) -> SmallWorldGraph:
        vectors = np.frombuffer(row["vectors"], dtype=np.float32).reshape(row["size"], -1)
        levels = [np.frombuffer(x, dtype=np.int32) for x in row["levels"]]
        flat = [np.frombuffer(x, dtype=np.int32).reshape(len(nodes), -1)
                for x, nodes in zip(row["neighbours"], levels)]
        graph = cls(vectors, levels, flat)
        graph.place = []
        for nodes in levels:
            place = np.full(len(vectors), -1, dtype=np.int32)
            place[nodes] = np.arange(len(nodes))
            graph.place.append(place)
        return graph


def usable_vector(vector: Column) -> Column:
    """Whether a vector has finite components only, and not just zeros."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_graphs(vectors: DataFrame, copies: int, shard_rows: int = 8192) -> DataFrame:
    """One row per shard: its graph and, for each node, up to ``copies`` ids (the
    smallest) of the rows with that vector. ``vectors`` has ``id`` and ``vector``."""
    order = Window.partitionBy("vector").orderBy("id")
    nodes = staged(vectors.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= copies)
                   .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "vector-nodes")
    shards = 1 + (nodes.count() - 1) // shard_rows

    def build(batch: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for _, rows in batch.groupby(batch["vector"].str.len()):  # vectors of another length are far from all others
            rows = rows.sort_values("ids", key=lambda ids: ids.str[0])
            graph = SmallWorldGraph.build(np.stack(rows["vector"].to_list()))
            parts.append({"shard": int(batch["shard"].iloc[0]), "ids": rows["ids"].to_list(),
                          "exact": np.stack(rows["vector"].to_list()).astype(np.float64).tobytes(), **graph.to_row()})
        return pd.DataFrame(parts)

    schema = ("shard int, ids array<array<long>>, exact binary, vectors binary, size int, levels array<binary>, "
              "neighbours array<binary>")
    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(max(shards, 1))).cast("int"))
    return staged(dealt.groupBy("shard").applyInPandas(build, schema), "vector-graphs")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 8192,
                    queries_per_block: int = 16_384) -> DataFrame:
    """The ``k`` nearest found of ``vectors`` (``id, vector``) for each row of
    ``queries`` (same columns), by Euclidean distance and then id, without the
    query's own id: ``query_id, rank, id, score``.

    Null vectors, those of zeros only and those with null or non-finite
    components take no part. Distances are computed on the original vectors in
    double precision. Repeated rows count once; vectors of different lengths are
    not compared; fewer than ``k`` candidates are all returned.
    """
    vectors, queries = (df.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>")
                                  .alias("vector")).where(usable_vector(F.col("vector")))
                        for df in (vectors, queries))
    graphs = build_graphs(vectors, k + 1, shard_rows)
    queries = staged(queries.distinct(), "vector-queries")
    blocks = 1 + queries.count() // queries_per_block
    shards = graphs.select("shard").distinct()
    # every block of queries visits every shard
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.lit([r[0] for r in shards.collect()]).cast("array<int>"))))
    index = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(graphs: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, row in graphs.iterrows():
            graph = SmallWorldGraph.from_row(row)
            exact = np.frombuffer(row["exact"]).reshape(row["size"], -1)
            some = asked[asked["vector"].str.len() == exact.shape[1]]
            if not len(some):
                continue
            points = np.stack(some["vector"].to_list())
            for query, point, rows in zip(some["id"], points, graph.search(points)):
                rows = rows[rows >= 0]
                far = np.sqrt(((exact[rows] - point) ** 2).sum(axis=1))
                pairs = sorted((d, i) for d, r in zip(far.tolist(), rows) for i in row["ids"][r] if i != query)
                found += [(query, i, d) for d, i in pairs[:k]]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    near = (index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
            .applyInPandas(search, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))

