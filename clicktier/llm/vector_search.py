"""Exact top-k inner products by searching a tree of queries against a tree of vectors.

Each node of a cover tree holds points within its covering radius of a centre;
its children's centres lie farther than half that radius from each other, and
there are at most CHILDREN of them, since vectors of many dimensions are nearly
all far apart. Two nodes are passed over when no pair of their points can beat the worst k-th score
among the node's queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEAF = 256
CHILDREN = 64
BLOCK_ROWS = 4096
TOP = 5
SCALE = 256
QUERY_EVERY = 50
NO_SCORE = np.iinfo(np.int64).min


@dataclass
class Node:
    """Points (row numbers) within ``radius`` of row ``centre``, and the centres and radii of the children."""

    points: np.ndarray
    centre: int
    radius: float
    children: list[Node] = field(default_factory=list)
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


def _distances(vectors: np.ndarray, squares: np.ndarray, points: np.ndarray, centre: int) -> np.ndarray:
    """Distances of points to a centre, rounded up."""
    squared = squares[points] + squares[centre] - 2 * (vectors[points] @ vectors[centre])
    return np.sqrt(np.maximum(squared, 0) + 1e-9 * (squares[points] + squares[centre]))


def cover_tree(vectors: np.ndarray, squares: np.ndarray, points: np.ndarray, centre: int) -> Node:
    """Cover tree of the given rows around row ``centre``."""
    nearest = _distances(vectors, squares, points, centre)
    node = Node(points, centre, float(nearest.max()))
    if len(points) <= LEAF or node.radius ** 2 <= 1e-6 * squares[centre]:
        return node
    member, chosen = np.zeros(len(points), int), [centre]
    while len(chosen) < CHILDREN and nearest.max() > node.radius / 2:
        far = int(points[nearest.argmax()])
        distance = _distances(vectors, squares, points, far)
        closer = distance < nearest
        nearest[closer], member[closer] = distance[closer], len(chosen)
        chosen.append(far)
    groups = np.split(points[np.argsort(member, kind="stable")], np.cumsum(np.bincount(member, minlength=len(chosen)))[:-1])
    node.children = [cover_tree(vectors, squares, g, c) for g, c in zip(groups, chosen) if len(g)]
    node.centres = np.array([c.centre for c in node.children])
    node.radii = np.array([c.radius for c in node.children])
    return node


class DualSearch:
    """The best ``top`` vectors so far of each query, while node pairs are visited in order of their bound."""

    def __init__(self, queries, query_ids, vectors, ids, top):
        self.whole, self.ids, self.top = (queries, vectors), (query_ids, ids), top
        self.plain = queries.astype(float), vectors.astype(float)
        self.squares = tuple((p * p).sum(axis=1) for p in self.plain)
        # Products below 2^53 are exact in floating point, where they are faster.
        self.exact = self.plain if self.squares[0].max() * self.squares[1].max() < 2.0 ** 104 else self.whole
        self.scores = np.full((len(queries), top), NO_SCORE)
        self.found = np.full((len(queries), top), np.iinfo(np.int64).max)

    def bounds(self, asked: Node, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """No inner product of a query of ``asked`` and a point within the radii of the centres is higher."""
        norm, norms = np.sqrt(self.squares[0][asked.centre]), np.sqrt(self.squares[1][centres])
        most = (self.plain[1][centres] @ self.plain[0][asked.centre]
                + asked.radius * norms + radii * norm + asked.radius * radii)
        return most + 1e-9 * (norm + asked.radius) * (norms + radii) + 1e-6

    def worst(self, asked: Node) -> int:
        """The lowest k-th score among the node's queries."""
        return self.scores[asked.points, -1].min()

    def compare(self, asked: Node, points: np.ndarray) -> None:
        """Score every query of a node against the given vectors."""
        rows = asked.points
        scores = (self.exact[0][rows] @ self.exact[1][points].T).astype(np.int64)
        near = np.broadcast_to(self.ids[1][points], scores.shape)
        scores = np.where(near == self.ids[0][rows][:, None], NO_SCORE, scores)
        able = np.flatnonzero((scores >= self.scores[rows, -1][:, None]).any(axis=1))
        scores = np.concatenate([self.scores[rows[able]], scores[able]], axis=1)
        near = np.concatenate([self.found[rows[able]], near[able]], axis=1)
        first = np.lexsort((near, ~scores), axis=1)[:, :self.top]
        self.scores[rows[able]] = np.take_along_axis(scores, first, 1)
        self.found[rows[able]] = np.take_along_axis(near, first, 1)

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Visit node pairs, the highest bound first, until no pair can add a result."""
        roots = [cover_tree(p, s, np.arange(len(p)), 0) for p, s in zip(self.plain, self.squares)]
        order, agenda = count(), []

        def visit(asked: Node, nodes: list[Node], bounds: np.ndarray) -> None:
            able = np.flatnonzero(bounds >= self.worst(asked))
            able = able[np.argsort(-bounds[able])]
            leaves = [nodes[i].points for i in able if not nodes[i].children] if not asked.children else []
            if leaves:
                self.compare(asked, np.concatenate(leaves))
            for i in able:
                if asked.children or nodes[i].children:
                    heappush(agenda, (-bounds[i], next(order), asked, nodes[i]))

        one = lambda asked, held: self.bounds(asked, np.array([held.centre]), np.array([held.radius]))
        visit(roots[0], [roots[1]], one(*roots))
        while agenda:
            negative, _, asked, held = heappop(agenda)
            if -negative < self.worst(asked):
                continue
            if asked.children and (not held.children or asked.radius >= held.radius):
                for child in asked.children:
                    visit(child, [held], one(child, held))
            else:
                visit(asked, held.children, self.bounds(asked, held.centres, held.radii))
        return self.scores, self.found


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
           top: int = TOP) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the best ``top`` vectors of each query, ties to the smaller id, its own id left out.

    Vectors are integers whose inner products fit 64 bits; places without a
    result hold NO_SCORE.
    """
    return DualSearch(queries, query_ids, vectors, ids, top).run()


def whole_vectors(vectors: DataFrame, *keep: str) -> DataFrame:
    """(vec_id, ``keep``, v): components as floor(256 x); vectors that are null or hold a null or non-finite component are left out."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).where(finite).select(
        "vec_id", *keep, F.transform(x, lambda c: F.floor(c * SCALE)).alias("v"))


def nearest(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """The ``top`` vectors with the highest inner product for each query, among vectors of its length.

    Vectors and queries are dealt into blocks of about BLOCK_ROWS rows; each pair
    of blocks is searched by itself and the best of all blocks are ranked.
    """
    rows = vectors.withColumn("asked", is_query)
    sizes = rows.agg(F.count("*"), F.sum(F.col("asked").cast("long"))).first()
    blocks, query_blocks = (-(-(n or 1) // BLOCK_ROWS) for n in sizes)
    place = F.xxhash64("vec_id", "v")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.select("vec_id", "v", F.lit(False).alias("asked"), F.pmod(place, F.lit(blocks)).cast("int").alias("block"),
                       every(query_blocks).alias("query_block"))
    asked = rows.where("asked").select("vec_id", "v", "asked", every(blocks).alias("block"),
                                       F.pmod(place, F.lit(query_blocks)).cast("int").alias("query_block"))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        queries, others = group[group.asked], group[~group.asked]
        if not len(queries) or not len(others):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        scores, ids = search(np.stack(queries.v), queries.vec_id.to_numpy(), np.stack(others.v), others.vec_id.to_numpy(), top)
        out = pd.DataFrame({"query_id": np.repeat(queries.vec_id.to_numpy(), top), "vec_id": ids.ravel(), "score": scores.ravel()})
        return out[out.score != NO_SCORE]

    parts = held.unionByName(asked).groupBy("block", "query_block", F.size("v")).applyInPandas(
        run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return parts.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return nearest(vectors, F.col("vec_id") % QUERY_EVERY == 0)
