"""Toxicity from a weighted lexicon, found in folded text with an Aho-Corasick automaton.

Folding undoes disguises: letters that look like Latin ones and digits that
stand for letters become those letters, and everything else separates words.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktier.llm.ngrams import labelled_sample
from clicktier.llm.texts import fold_of, keep_rows, score_rows, text_blocks
from clicktier.session import work_area

# Letters of other scripts, digits and signs that stand for a Latin letter.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁɡαβεικνορτυχ0134578@", "abekmhopctyxijsdgabeikvoptuxoieastba"))
SAMPLE_ROWS = 5_000
HELD_OUT_FOLDS = 5
MIN_CONTEXTS = 3
MIN_ODDS = 20.0
LENGTH_OFFSET = 50
PLACE_TYPES = [pa.string(), pa.string(), pa.string(), pa.int32()]


class Folding(dict):
    """Translation table that works out each character once."""

    def __missing__(self, code: int) -> str:
        letter = unicodedata.normalize("NFKD", chr(code))[0].lower()
        letter = LOOKALIKES.get(letter, letter)
        self[code] = letter if letter.isalnum() else "" if unicodedata.category(chr(code)) in ("Mn", "Cf") else " "
        return self[code]


FOLDING = Folding()


def fold(text: bytes) -> str:
    """Lower-case words of plain letters, each between single blanks."""
    return f" {' '.join(text.decode('utf-8', 'replace').lower().translate(FOLDING).split())} "


@dataclass
class Lexicon:
    """Weights of words, innocent phrases of two words with the words they excuse, and the logistic scale of a score."""

    words: dict[str, float]
    exceptions: dict[str, set[str]]
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        """All words and phrases, each between blanks: a word has a weight, a phrase tells how far before its end excused words end."""
        found = ahocorasick.Automaton()
        for word, weight in self.words.items():
            found.add_word(f" {word} ", (weight, ()))
        for phrase, excused in self.exceptions.items():
            first, last = phrase.split(" ")
            found.add_word(f" {phrase} ", (0.0, (len(last) + 1,) * (first in excused) + (0,) * (last in excused)))
        if len(found):
            found.make_automaton()
        return found

    def densities(self, texts: list[bytes]) -> np.ndarray:
        """Summed weight of the words of each text that no phrase excuses, over the root of its length in words."""
        automaton, out = self.automaton(), np.zeros(len(texts))
        if not len(automaton):
            return out
        for i, text in enumerate(texts):
            folded, weights, excused = fold(text), {}, set()
            for end, (weight, before) in automaton.iter(folded):
                if weight:
                    weights[end] = weight
                excused.update(end - back for back in before)
            out[i] = sum(w for end, w in weights.items() if end not in excused) / np.sqrt(folded.count(" ") + LENGTH_OFFSET)
        return out

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Likelihood, 0 to 1, that a text is labelled toxic."""
        return 1 / (1 + np.exp(-(self.slope * self.densities(texts) + self.offset)))


def word_contexts(labelled: DataFrame) -> DataFrame:
    """Each folded word of the labelled texts with its neighbours, once per different place."""
    def run(batches):
        for batch, texts in text_blocks(batches):
            places = set()
            for text, toxic in zip(texts, batch.column("toxic").to_pylist()):
                words = fold(text).split(" ")
                places.update((w, a, b, toxic) for a, w, b in zip(words, words[1:], words[2:]))
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in places], kind) for i, kind in enumerate(PLACE_TYPES)],
                                             names=["word", "before", "after", "toxic"])

    return labelled.select("text", "toxic").mapInArrow(
        run, "word string, before string, after string, toxic int").distinct()


def fit_lexicon(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn from at most ``rows`` labelled documents of each class, which bounds the size of the lexicon.

    Words are counted by the different places they stand in, so that copies of a
    document or passage count once. A word enters the lexicon if it is MIN_ODDS
    times as frequent in toxic text; a phrase with such a word that is commoner
    in clean text becomes an exception.
    """
    classes = [labelled_sample(labels, F.col("toxic") == value, rows).withColumn("toxic", F.lit(value)) for value in (0, 1)]
    chosen = F.broadcast(classes[0].unionByName(classes[1]).groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    labelled = docs.select("doc_id", "text").join(chosen, "doc_id")
    path = work_area(docs.sparkSession, "word-places")
    word_contexts(labelled).write.mode("overwrite").parquet(path)
    places = docs.sparkSession.read.parquet(path)
    sizes = places.groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    clean_size, toxic_size = int(sizes.get(0, 0)), int(sizes.get(1, 0))
    if not toxic_size:
        return Lexicon({}, {}, 1.0, -5.0)
    counts = [F.sum((F.col("toxic") == value).cast("long")).alias(name) for value, name in ((1, "bad"), (0, "good"))]
    odds = ((F.col("bad") + 0.5) / toxic_size) / ((F.col("good") + 0.5) / max(clean_size, 1))
    terms = places.groupBy("word").agg(*counts).where(F.col("bad") >= MIN_CONTEXTS).withColumn("odds", odds)
    lexicon = terms.where(F.col("odds") >= MIN_ODDS)
    words = {r.word: float(np.log(r.odds)) for r in lexicon.toLocalIterator()}
    phrases = places.join(lexicon.select("word"), "word").select("word", "toxic", F.explode(F.array(
        F.concat_ws(" ", "before", "word"), F.concat_ws(" ", "word", "after"))).alias("phrase"))
    innocent = phrases.groupBy("word", "phrase").agg(*counts).where("good >= 3 AND good > bad")
    exceptions = {}
    for row in innocent.toLocalIterator():
        if row.phrase.strip() != row.word:
            exceptions.setdefault(row.phrase, set()).add(row.word)
    plain = Lexicon(words, exceptions)
    known = score_rows(labelled, ["toxic"], "density double", lambda texts: [plain.densities(texts)]).toPandas()
    slope, offset = fit_logistic(known.density.to_numpy(), known.toxic.to_numpy())
    return Lexicon(words, exceptions, slope, offset)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method; both classes weigh the same."""
    weight = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y != 1).sum(), 1))
    inputs, found = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-inputs @ found))
        slope = inputs.T @ (weight * (p - y)) + penalty * found
        curve = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + penalty * np.eye(2)
        found = found - np.linalg.solve(curve, slope)
    return float(found[0]), float(found[1])


def rate_toxicity(docs: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``score`` and ``predicted``; empty and null texts score as texts without any term."""
    def score(texts):
        scores = lexicon.scores(texts)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return score_rows(docs, keep, "score double, predicted int", score)


def keep_civil(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The documents, with all columns, that score below one half."""
    return keep_rows(docs, lambda texts: lexicon.scores(texts) < 0.5)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels of the four fifths of documents that may be learned from."""
    return labels.where(fold_of("doc_id", HELD_OUT_FOLDS) != 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    lexicon = fit_lexicon(docs, training_labels(spark.read.parquet(f"{data_dir}/labels.parquet")))
    marked = docs.select("doc_id", "text", (fold_of("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"))
    return rate_toxicity(marked, lexicon, ["doc_id", "held_out"])
