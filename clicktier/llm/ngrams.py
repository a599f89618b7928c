"""Hashed word n-gram models: how much likelier a text is in a target corpus than in raw text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktier.llm.texts import hash_words, runs, sums, text_blocks

BUCKET_BITS = 16
SMOOTHING = 1.0


def labelled_sample(labels: DataFrame, condition, rows: int) -> DataFrame:
    """At most ``rows`` distinct ids of labelled rows that meet ``condition``, chosen by hash of the id."""
    ids = labels.where(condition).where(F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def word_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of all texts, and the text that each belongs to."""
    words, counts = hash_words([t.lower() for t in texts])
    owner = np.repeat(np.arange(len(texts)), counts)
    pairs, at = runs(words, owner, 2)
    codes = np.concatenate([words, pairs]) >> np.uint64(64 - BUCKET_BITS)
    return codes.astype(np.int64), np.concatenate([owner, owner[at]])


@dataclass
class NgramRatio:
    """Log ratio, per bucket, of a target multinomial and a raw-text multinomial."""

    weights: np.ndarray

    def totals(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Summed log ratio of each text and its number of n-grams."""
        codes, owner = word_buckets(texts)
        return sums(owner, len(texts), self.weights[codes]), sums(owner, len(texts))

    def means(self, texts: list[bytes]) -> np.ndarray:
        """Log ratio per n-gram; 0 for a text without words."""
        total, count = self.totals(texts)
        return total / np.maximum(count, 1)


def fit_ratio(docs: DataFrame, target_ids: DataFrame) -> NgramRatio:
    """Count n-grams over all documents (raw) and over those in ``target_ids`` (target).

    ``target_ids`` holds a bounded number of ids. Tasks add their counts up before
    the shuffle, and the driver receives one row per bucket.
    """
    size = 1 << BUCKET_BITS
    marked = docs.select("doc_id", "text").join(
        F.broadcast(target_ids.select("doc_id", F.lit(True).alias("target"))), "doc_id", "left")

    def count(batches):
        raw, target = np.zeros(size), np.zeros(size)
        for batch, texts in text_blocks(batches):
            codes, owner = word_buckets(texts)
            chosen = batch.column("target").is_valid().to_numpy(zero_copy_only=False)
            raw += np.bincount(codes, minlength=size)
            target += np.bincount(codes[chosen[owner]], minlength=size)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])],
                                         names=["bucket", "raw", "target"])

    counted = marked.mapInArrow(count, "bucket long, raw double, target double")
    rows = counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.zeros(size), np.zeros(size)
    raw[rows.bucket], target[rows.bucket] = rows.raw, rows.target
    share = [(c + SMOOTHING) / (c.sum() + SMOOTHING * size) for c in (target, raw)]
    return NgramRatio(np.log(share[0]) - np.log(share[1]))
