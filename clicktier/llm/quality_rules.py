"""Quality rules: base measures of a text, then a likelihood ratio of trusted and raw text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktier.llm.ngrams import NgramRatio, fit_ratio, labelled_sample
from clicktier.llm.texts import hash_words, keep_rows, runs, score_rows, sums

SYMBOLS = b"#*$%&|<>"
NOT_IN_WORDS = b"\x09\x0a\x0b\x0c\x0d\x20" + bytes(range(0x80, 0xC0))
TRUSTED_ROWS = 20_000
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
MIN_RATIO = -0.1
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """Per text, the words inside three-word windows that occur twice or more in it."""
    windows, at = runs(words, owner, 3)
    _, inverse, times = np.unique(windows ^ (owner[at].astype(np.uint64) << np.uint64(40)),
                                  return_inverse=True, return_counts=True)
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[at[times[inverse] > 1] + shift] = True
    return sums(owner[inside], count)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measures(texts: list[bytes]) -> list[np.ndarray]:
    """The columns of MEASURES for each text."""
    words, counts = hash_words(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    return [counts.astype(np.int64),
            np.array([len(t.translate(None, NOT_IN_WORDS)) for t in texts], np.int64),
            np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64),
            np.array([repeated_lines(t) for t in texts], np.int64),
            repeated_words(words, owner, len(texts)).astype(np.int64)]


def judge(texts: list[bytes], model: NgramRatio) -> list[np.ndarray]:
    """Measures, whether the base rules reject the text, whether it is kept, and its mean log ratio."""
    found = measures(texts)
    failed = (found[0] < MIN_WORDS) | (100 * found[4] > MAX_REPEATED_PERCENT * found[0])
    ratio = model.means(texts)
    return [*found, failed, ~failed & (ratio >= MIN_RATIO), ratio]


def fit_trusted(docs: DataFrame, labels: DataFrame, rows: int = TRUSTED_ROWS) -> NgramRatio:
    """Model of trusted text (at most ``rows`` documents labelled good) against all documents."""
    return fit_ratio(docs, labelled_sample(labels, F.col("quality") == 1, rows))


def rate_quality(docs: DataFrame, model: NgramRatio) -> DataFrame:
    """One row per document with its measures and verdict.

    A null or empty text has no words and fails the base rules. Repeated rows each
    get a row; other columns of ``docs`` are left out.
    """
    return score_rows(docs, ["doc_id"], MEASURES + ", base_failed boolean, kept boolean, log_ratio double",
                      lambda texts: judge(texts, model))


def keep_good(docs: DataFrame, model: NgramRatio) -> DataFrame:
    """The documents, with all columns, that the rules keep."""
    return keep_rows(docs, lambda texts: judge(texts, model)[6])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return rate_quality(docs, fit_trusted(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
