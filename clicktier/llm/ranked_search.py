"""Ranked lexical search by dense blocked multiplication.

The terms of a block of items form a compact vocabulary. Documents are turned
into tiles of term impacts over it, and a tile times the items' term weights
scores all its documents for all items at once. Impacts and weights are whole
numbers whose partial sums stay below 2^53, so floating point adds them exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clicktier.llm.ranking import Leaders
from clicktier.llm.texts import hash_words, text_blocks

TOP = 10
BLOCK_ITEMS, BLOCK_TERMS = 1024, 1 << 16
TILE_TERMS, TILE_DOCS = 1024, 1024
LENGTH_PERCENT = 75
# No impact reaches this many points, and floating point holds whole numbers up to EXACT.
MOST_IMPACT, EXACT = 10**6, 2**53
# ASCII letters, lower-cased, digits and all bytes of other characters form terms; the rest separates them.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

# The same ranking stated over the tables documents and benchmark.
RANKED_SEARCH_SQL = r"""
WITH doc_terms AS (
  SELECT doc_id, term, count(*) AS tf FROM (
    SELECT doc_id, unnest(regexp_extract_all(
      translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents) GROUP BY ALL),
item_terms AS (
  SELECT item_id, term, count(*) AS repeats FROM (
    SELECT item_id, unnest(regexp_extract_all(
      translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark) GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM doc_terms GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes),
weights AS (
  SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * df + 1)))::BIGINT AS w
  FROM (SELECT term, count(*) AS df FROM doc_terms GROUP BY term), totals),
scores AS (
  SELECT item_id, doc_id,
         sum(repeats * w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // terms))))::BIGINT AS score
  FROM item_terms JOIN doc_terms USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals
  GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def term_counts(texts: list[bytes], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, place in the sorted ``codes`` and occurrences of each known term, and the number of all terms of each text."""
    terms, sizes = hash_words([t.translate(TERM_BYTES) for t in texts])
    place = np.minimum(np.searchsorted(codes, terms), len(codes) - 1)
    known = codes[place] == terms
    owner = np.repeat(np.arange(len(texts)), sizes)[known]
    keys, times = np.unique(owner * len(codes) + place[known], return_counts=True)
    return keys // len(codes), keys % len(codes), times, sizes.astype(np.int64)


@dataclass
class ItemBlock:
    """Items of bounded number and length: their ids, vocabulary, and how often (times) an item holds a term."""

    ids: list
    codes: np.ndarray
    item: np.ndarray
    term: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, rows: list) -> ItemBlock | None:
        """The block of (id, text) rows; None if they hold no term."""
        texts = [(text or "").encode() for _, text in rows]
        codes = np.unique(hash_words([t.translate(TERM_BYTES) for t in texts])[0])
        return cls([i for i, _ in rows], codes, *term_counts(texts, codes)[:3]) if len(codes) else None


def item_blocks(items: DataFrame) -> Iterator[ItemBlock]:
    """Items in blocks of at most BLOCK_ITEMS rows and about BLOCK_TERMS terms, or one longer item."""
    held, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        terms = len((row.text or "").encode().translate(TERM_BYTES).split())
        if held and (len(held) == BLOCK_ITEMS or size + terms > BLOCK_TERMS):
            yield ItemBlock.of(held)
            held, size = [], 0
        held.append(tuple(row))
        size += terms
    if held:
        yield ItemBlock.of(held)


def collection_counts(docs: DataFrame, codes: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the documents that hold each of the ``codes``."""
    def run(batches):
        held, total, found = 0, 0, np.zeros(len(codes), np.int64)
        for _, texts in text_blocks(batches):
            _, term, _, sizes = term_counts(texts, codes)
            held, total = held + np.count_nonzero(sizes), total + sizes.sum()
            found += np.bincount(term, minlength=len(codes))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, len(codes))), pa.array(np.append([held, total], found))],
                                         names=["place", "number"])

    summed = docs.select("text").mapInArrow(run, "place long, number long").groupBy("place").agg(F.sum("number").alias("number"))
    numbers = np.zeros(len(codes) + 2, np.int64)
    for place, number in summed.toLocalIterator():
        numbers[place + 2] = number
    return int(numbers[0]), int(numbers[1]), numbers[2:]


def tile_weights(block: ItemBlock, weights: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """First and last place and (terms x items) weights of each vocabulary tile, whole numbers where sums may pass EXACT."""
    for first in range(0, len(block.codes), TILE_TERMS):
        last = min(first + TILE_TERMS, len(block.codes))
        inside = (block.term >= first) & (block.term < last)
        tile = np.zeros((last - first, len(block.ids)), np.int64)
        tile[block.term[inside] - first, block.item[inside]] = block.times[inside] * weights[block.term[inside]]
        yield first, last, tile.astype(float) if tile.sum(axis=0).max() * MOST_IMPACT < EXACT else tile


def rank_block(docs: DataFrame, block: ItemBlock, id_type, top: int) -> DataFrame:
    """The ``top`` documents of each item of a block."""
    held, total, found = collection_counts(docs, block.codes)
    weights = np.array([floor(1000 * log((2 * held + 2) / (2 * n + 1))) for n in found.tolist()], np.int64)
    names = pa.array(block.ids, to_arrow_type(id_type))

    def run(batches):
        leaders, tiles = Leaders(len(block.ids), top, 1), list(tile_weights(block, weights))
        for batch, texts in text_blocks(batches):
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            doc, term, times, sizes = term_counts(texts, block.codes)
            lengths = 100 - LENGTH_PERCENT + LENGTH_PERCENT * sizes * held // max(total, 1)
            impacts = 10**9 * times // (1000 * times + 8 * lengths[doc])
            for start in range(0, len(texts), TILE_DOCS):
                rows = slice(*np.searchsorted(doc, [start, start + TILE_DOCS]))
                scores = np.zeros((min(TILE_DOCS, len(texts) - start), len(block.ids)), np.int64)
                for first, last, tile in tiles:
                    inside = (term[rows] >= first) & (term[rows] < last)
                    dense = np.zeros((len(scores), last - first), tile.dtype)
                    dense[doc[rows][inside] - start, term[rows][inside] - first] = impacts[rows][inside]
                    scores += (dense @ tile).astype(np.int64)
                row, item = np.nonzero(scores >= leaders.worst)
                leaders.add(item, scores[row, item], doc_ids[start + row])
        yield pa.RecordBatch.from_arrays(
            [pa.array(leaders.groups), names.take(pa.array(leaders.groups)), pa.array(leaders.ids), pa.array(leaders.scores)],
            names=["item", "item_id", "doc_id", "score"])

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    found = named.mapInArrow(run, f"item long, item_id {id_type.simpleString()}, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of each item by the summed impacts of its terms, ties to the smaller doc_id.

    Null and empty texts match nothing. Documents without an id count in the
    statistics but have no rank; repeated rows are ranked one by one. Every block
    of items takes two passes over the texts.
    """
    id_type = items.schema["item_id"].dataType
    parts = [rank_block(docs, block, id_type, top) for block in item_blocks(items) if block]
    nothing = docs.sparkSession.createDataFrame([], f"item_id {id_type.simpleString()}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, parts) if parts else nothing


def benchmark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return ranked_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
