"""Hard negatives for contrastive training, found through summaries of vector segments.

A vector is cut into segments, each summed up by its mean and its deviation from
it. The inner product of two segments is the product of their means, plus or
minus at most the product of their deviations. These bounds, on ever finer
segments, leave few vectors whose exact scores have to be worked out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktier.llm.ranking import Leaders
from clicktier.llm.vector_search import whole_vectors
from clicktier.session import work_area

POSITIVES, NEGATIVES = 5, 10
# A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
SEGMENTS = (1, 4, 16)
ANCHOR_ROWS, TILE_ROWS = 2048, 1024
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
EXACT = 2.0**53


class Vectors:
    """Whole-number vectors of one length with ids and labels, and the summaries of their segments."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, whole: np.ndarray):
        self.ids, self.labels, self.whole, self.plain = ids, labels, whole, whole.astype(float)
        self.norms = np.sqrt((self.plain**2).sum(axis=1))
        self.levels = [segment_summaries(self.plain, n) for n in SEGMENTS if n < whole.shape[1]]


def segment_summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, times the root of its length, so that their products bound inner products."""
    starts = np.arange(segments) * vectors.shape[1] // segments
    lengths = np.diff(np.append(starts, vectors.shape[1]))
    means = np.add.reduceat(vectors, starts, axis=1) / np.sqrt(lengths)
    return means, np.sqrt(np.maximum(np.add.reduceat(vectors**2, starts, axis=1) - means**2, 0))


def any_range(low: np.ndarray, high: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Whether scores between ``least`` and ``most`` (anchors x rows) may fall into a range [low, high] (anchors x ranges)."""
    return reduce(np.logical_or, ((most >= low[:, [k]]) & (least <= high[:, [k]]) for k in range(low.shape[1])))


def compete(leaders: Leaders, anchors: Vectors, rows: Vectors, low: np.ndarray, high: np.ndarray, same: bool) -> int:
    """Let rows with an anchor's label (``same``), or another one, compete in its score ranges [low, high].

    Returns how many pairs were left for exact scoring.
    """
    able = ((anchors.labels[:, None] == rows.labels) == same) & (anchors.ids[:, None] != rows.ids)
    low = np.maximum(low, leaders.worst.reshape(low.shape))
    asked, held = np.arange(len(anchors.ids)), np.arange(len(rows.ids))
    for (means, spreads), (other_means, other_spreads) in zip(anchors.levels, rows.levels):
        middle, reach = means[asked] @ other_means[held].T, spreads[asked] @ other_spreads[held].T
        reach += 1e-9 * np.outer(anchors.norms[asked], rows.norms[held]) + 1e-6
        able &= any_range(low[asked], high[asked], middle - reach, middle + reach)
        kept = np.flatnonzero(able.any(axis=1)), np.flatnonzero(able.any(axis=0))
        able, asked, held = able[np.ix_(*kept)], asked[kept[0]], held[kept[1]]
    if not len(asked):
        return 0
    # Floating point is faster, and exact for products below EXACT.
    exact = anchors.norms.max() * rows.norms.max() < EXACT
    scores = (anchors.plain[asked] @ rows.plain[held].T).astype(np.int64) if exact else anchors.whole[asked] @ rows.whole[held].T
    for k in range(low.shape[1]):
        a, b = np.nonzero(able & any_range(low[asked][:, [k]], high[asked][:, [k]], scores, scores))
        leaders.add(asked[a] * low.shape[1] + k, scores[a, b], rows.ids[held[b]])
    return int(able.sum())


def vectors_of(batch: pa.RecordBatch) -> Vectors:
    """Rows (vec_id, label, v) of an Arrow batch."""
    return Vectors(*(batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label")),
                   batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1))


def best_rows(rows: DataFrame, anchors: Vectors, low: np.ndarray, high: np.ndarray, same: bool, top: int) -> DataFrame:
    """(place, rank, vec_id, score): the ``top`` rows in each score range of each anchor; place counts ranges anchor by anchor."""
    def run(batches):
        leaders = Leaders(low.size, top, LOWEST)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_ROWS):
                compete(leaders, anchors, vectors_of(batch.slice(start, TILE_ROWS)), low, high, same)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (leaders.groups, leaders.ids, leaders.scores)],
                                         names=["place", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "vec_id"))
    found = rows.mapInArrow(run, "place long, vec_id long, score long")
    return found.withColumn("rank", rank).where(F.col("rank") <= top)


def anchor_blocks(rows: DataFrame) -> Iterator[tuple[DataFrame, Vectors]]:
    """Anchors in blocks of bounded size, each with the rows whose vectors are as long."""
    for (length,) in rows.where("anchor").select(F.size("v")).distinct().collect():
        alike = rows.where(F.size("v") == length)
        for block in batched(alike.where("anchor").toLocalIterator(), ANCHOR_ROWS):
            ids, labels, whole = (np.array([r[c] for r in block], np.int64) for c in ("vec_id", "label", "v"))
            yield alike.select("vec_id", "label", "v"), Vectors(ids, labels, whole)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST_PERCENT, most: int = MOST_PERCENT) -> DataFrame:
    """For each anchor and each of its nearest ``positives`` of the same label, the best ``negatives`` of other labels.

    ``vectors`` holds (vec_id, embedding, label). A negative scores between
    ``least`` and ``most`` percent of the positive. Higher scores come first, ties by
    smaller vec_id. Rows without a label, or whose vector is null, empty or holds a
    null or non-finite component, take no part; vectors are compared with those of
    their own length. Rows that repeat an anchor's id are never its partners.

    Anchors are handed to all tasks in blocks of ANCHOR_ROWS, and each block takes
    two passes over the vectors.
    """
    path = work_area(vectors.sparkSession, "labelled-vectors")
    whole_vectors(vectors.where("label IS NOT NULL").withColumn("anchor", F.coalesce(is_anchor, F.lit(False))), "label", "anchor").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "anchor", "v").write.parquet(
        path, mode="overwrite")
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    parts = [vectors.sparkSession.createDataFrame([], ", ".join(f"{n} {'int' if n == 'rank' else 'long'}" for n in names))]
    for rows, anchors in anchor_blocks(vectors.sparkSession.read.parquet(path)):
        everything = np.full((len(anchors.ids), 1), LOWEST), np.full((len(anchors.ids), 1), HIGHEST)
        near = best_rows(rows, anchors, *everything, same=True, top=positives).toPandas()
        low, high = np.full((len(anchors.ids), positives), HIGHEST), np.full((len(anchors.ids), positives), LOWEST)
        spot = near.place.to_numpy(), near["rank"].to_numpy() - 1
        low[spot], high[spot] = -(-least * near.score.to_numpy() // 100), most * near.score.to_numpy() // 100
        pairs = vectors.sparkSession.createDataFrame(
            [(int(p * positives + r), int(anchors.ids[p]), v, s) for p, r, v, s in zip(*spot, near.vec_id.tolist(), near.score.tolist())],
            "place long, anchor_id long, positive_id long, positive_score long")
        found = best_rows(rows, anchors, low, high, same=False, top=negatives).withColumnsRenamed(
            {"vec_id": "negative_id", "score": "negative_score"})
        parts.append(found.join(F.broadcast(pairs), "place").select(*names))
    return reduce(DataFrame.unionByName, parts)
