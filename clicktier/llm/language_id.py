"""Language identification with bit-sliced Bloom filters of character n-grams.

Each filter cell is a bit mask over languages, so that one lookup of an n-gram
tells every language that contains it. A text's language is the one that holds
most of its n-grams after the filter's false positives are taken off.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktier.llm.texts import Tally, fold_of, score_rows, sums, text_blocks
from clicktier.session import work_area

GRAM_BYTES = 4
CELL_BITS = 21
HASHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
# The least share of a language's n-grams that an n-gram of the language makes up, which bounds
# a language to 100,000 of them, and the least share of its highest rate in any language.
MIN_SHARE = 1e-5
MIN_OF_HIGHEST = 0.2
UNKNOWN = "und"
BLANKS = 0x20202020
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
LETTER = regex.compile(r"\p{L}")
HELD_OUT_FOLDS = 5


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the n-grams of letters and blanks of all texts, and the text that each belongs to."""
    padded = [b" " + t.translate(FOLD) + b" " for t in texts]
    data = np.frombuffer(b"".join(padded), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in padded])
    last = len(data) - GRAM_BYTES + 1
    if last <= 0:
        return np.zeros(0, np.uint32), np.zeros(0, np.int32)
    codes = data[:last].copy()
    for k in range(1, GRAM_BYTES):
        codes |= data[k:k + last] << np.uint32(8 * k)
    inside = (owner[:last] == owner[GRAM_BYTES - 1:]) & (codes != BLANKS)
    return codes[inside], owner[:last][inside]


def cells(codes: np.ndarray) -> list[np.ndarray]:
    """The filter cells of each n-gram, one array per hash function."""
    return [((codes.astype(np.uint64) + np.uint64(1)) * h >> np.uint64(64 - CELL_BITS)).astype(np.int64) for h in HASHES]


@dataclass
class LanguageFilter:
    """Languages in order of training documents, and masks of 64 languages per layer."""

    languages: list[str]
    layers: list[np.ndarray]

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text: the share of its language in all corrected hits."""
        codes, owner = grams(texts)
        found = cells(codes)
        asked = sums(owner, len(texts))
        hits = np.zeros((len(self.languages), len(texts)))
        for layer, masks in enumerate(self.layers):
            held = masks[found[0]] & masks[found[1]] & masks[found[2]]
            for bit, row in enumerate(range(64 * layer, min(64 * layer + 64, len(self.languages)))):
                one = np.uint64(1 << bit)
                false_rate = np.mean((masks & one) != 0) ** len(HASHES)
                counted = sums(owner, len(texts), (held & one) != 0)
                hits[row] = np.maximum(counted - false_rate * asked, 0) / (1 - false_rate + 1e-9)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = hits.argmax(axis=0)
        total = hits.sum(axis=0)
        score = np.divide(hits.max(axis=0), total, out=np.zeros(len(texts)), where=total > 0)
        known = np.array([bool(LETTER.search(t.decode("utf-8", "replace"))) for t in texts], bool)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0)


def gram_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each n-gram per language, added up in the tasks before the shuffle."""
    def rows(lang, tally):
        codes, counts = tally.take()
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)),
                                           pa.array(counts.astype(np.int64))], names=["lang", "gram", "n"])

    def count(batches):
        tallies = {}
        for batch, texts in text_blocks(batches):
            codes, owner = grams(texts)
            names = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(names):
                tally = tallies.setdefault(lang, Tally())
                if tally.add(codes[(names == lang)[owner]]):
                    yield rows(lang, tally)
        for lang, tally in tallies.items():
            yield rows(lang, tally)

    return docs.where("lang IS NOT NULL").select("lang", "text").mapInArrow(
        count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_filter(docs: DataFrame, min_share: float = MIN_SHARE) -> LanguageFilter:
    """Learn the filter from every document with a language.

    N-grams rarer than ``min_share`` of a language's are left out of it, so the
    driver receives at most 1 / ``min_share`` of them per language, and one row per
    language. Repeated rows count each time.
    """
    path = work_area(docs.sparkSession, "gram-counts")
    gram_counts(docs).write.mode("overwrite").parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(totals, "lang").withColumn("rate", F.col("n") / F.col("total")).where(F.col("rate") >= min_share)
    highest = F.max("rate").over(Window.partitionBy("gram"))
    chosen = rates.withColumn("highest", highest).where(F.col("rate") >= MIN_OF_HIGHEST * F.col("highest")).select("lang", "gram").toPandas()
    languages = [row.lang for row in totals.orderBy(F.desc("total"), "lang").collect()]
    layers = [np.zeros(1 << CELL_BITS, np.uint64) for _ in range((len(languages) + 63) // 64)]
    for i, lang in enumerate(languages):
        for found in cells(chosen.gram[chosen.lang == lang].to_numpy(np.uint32)):
            layers[i // 64][found] |= np.uint64(1 << i % 64)
    return LanguageFilter(languages, layers)


def identify(docs: DataFrame, model: LanguageFilter, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``lang_pred`` and ``score``.

    A text that is null or has no letter is ``und`` with score 0. A text without
    any known n-gram gets the commonest language with score 0.
    """
    return score_rows(docs, keep, "lang_pred string, score double", lambda texts: list(model.predict(texts)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", "lang", (fold_of("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"))
    return identify(docs, fit_filter(docs.where("NOT held_out")), ["doc_id", "held_out"])
