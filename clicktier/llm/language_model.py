"""A hidden Markov language model over words, with exact sequence likelihoods.

Words are counted over the whole corpus. Common words are symbols of their own;
all others, unseen ones included, share one symbol, and a further one ends each
text. Latent states emit symbols, and within its symbol a word has its share of
the unigram model. The log likelihood of a text is therefore its unigram log
likelihood plus what the states gain over the unigram model of the symbols.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktier.llm.texts import Tally, fold_of, hash_words, score_rows, sums, text_blocks
from clicktier.session import work_area

STATES = 8
ROUNDS = 4
PIECE = 256
ALPHA = 0.1
# Words above these shares of all tokens are kept by every task: at most 2^21 counts and 2^14 symbols.
COUNTED_SHARE = 2.0 ** -21
SYMBOL_SHARE = 2.0 ** -14
HELD_OUT_FOLDS = 10
SCORE_BLOCK = 16 << 20
END = np.uint64(0)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text and its END, and the number of tokens of each text."""
    words, counts = hash_words([t.lower() for t in texts])
    words[words == END] = 1
    return np.insert(words, np.cumsum(counts), END), counts + 1


def count_tokens(docs: DataFrame) -> DataFrame:
    """(token, c) over all documents, added up in the tasks before the shuffle."""
    def run(batches):
        tally = Tally()

        def rows():
            keys, counts = tally.take()
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))],
                                              names=["token", "c"])

        for _, texts in text_blocks(batches):
            if tally.add(tokens(texts)[0]):
                yield rows()
        yield rows()

    return docs.select("text").mapInArrow(run, "token long, c long").groupBy("token").agg(F.sum("c").alias("c"))


@dataclass
class Vocabulary:
    """Counts of common tokens, sorted by hash, and the size of the whole training corpus."""

    tokens: np.ndarray
    counts: np.ndarray
    total: int
    types: int

    def __post_init__(self):
        chosen = (self.counts >= SYMBOL_SHARE * self.total) | (self.tokens == END)
        self.symbols = np.where(chosen, np.cumsum(chosen), 0)
        self.size = int(chosen.sum()) + 1
        known = self.unigram(self.counts[chosen])
        self.rates = np.append(max(1 - known.sum(), 1e-12), known)

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Smoothed unigram probability of a token seen ``counts`` times; unseen tokens are one type."""
        return (counts + ALPHA) / (self.total + ALPHA * (self.types + 1))

    def look_up(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 if not common) and symbol of each token."""
        if not len(self.tokens):
            return np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
        at = np.minimum(np.searchsorted(self.tokens, found), len(self.tokens) - 1)
        same = self.tokens[at] == found
        return np.where(same, self.counts[at], 0), np.where(same, self.symbols[at], 0)


@dataclass
class Hmm:
    """Start, transition and emission probabilities; emissions are relative to the symbols' unigram rates."""

    start: np.ndarray
    moves: np.ndarray
    gains: np.ndarray

    def likelihood(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log gain of each sequence over the unigram rates, by the scaled forward recursion."""
        order = np.argsort(-lengths, kind="stable")
        begins, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        out, state = np.zeros(len(lengths)), np.repeat(self.start[None], len(lengths), axis=0)
        running = np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0))), side="left")
        for step, left in enumerate(running.tolist()):
            if step:
                state = state[:left] @ self.moves
            state = state * self.gains[symbols[begins[:left] + step]]
            scale = state.sum(axis=1)
            out[:left] += np.log(scale)
            state /= scale[:, None]
        result = np.empty(len(lengths))
        result[order] = out
        return result

    def expected(self, pieces: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions of equally long pieces (steps x pieces) of symbols."""
        steps, count = pieces.shape
        forward, scales = np.empty((steps, count, STATES), np.float32), np.empty((steps, count, 1), np.float32)
        state = np.repeat(self.start[None], count, axis=0).astype(np.float32)
        moves, gains = self.moves.astype(np.float32), self.gains.astype(np.float32)
        for t in range(steps):
            state = (state @ moves if t else state) * np.where(valid[t][:, None], gains[pieces[t]], 1)
            scales[t] = state.sum(axis=1, keepdims=True)
            state = state / scales[t]
            forward[t] = state
        back, moved = np.ones((count, STATES), np.float32), np.zeros((STATES, STATES))
        emitted = np.zeros((STATES, len(gains)))
        for t in range(steps - 1, -1, -1):
            posterior = forward[t] * back * valid[t][:, None]
            for s in range(STATES):
                emitted[s] += np.bincount(pieces[t], posterior[:, s], len(gains))
            if t:
                ahead = back * np.where(valid[t][:, None], gains[pieces[t]], 1) / scales[t]
                moved += (forward[t - 1] * valid[t][:, None]).T @ ahead
                back = ahead @ moves.T
        return posterior.sum(axis=0), moved * self.moves, emitted


def start_model(vocabulary: Vocabulary, seed: int = 3) -> Hmm:
    """States that stay likely and emit randomly perturbed unigram rates."""
    gains = np.exp(np.random.default_rng(seed).normal(0, 1, (vocabulary.size, STATES)))
    moves = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    return Hmm(np.full(STATES, 1 / STATES), moves, gains / (vocabulary.rates @ gains))


def train_round(docs: DataFrame, vocabulary: Vocabulary, model: Hmm) -> Hmm:
    """One Baum-Welch round over every document, cut into pieces of PIECE tokens.

    Tasks add up expected counts; the driver receives one row per parameter.
    """
    size = STATES * (1 + STATES + vocabulary.size)

    def run(batches):
        total = np.zeros(size)
        for _, texts in text_blocks(batches):
            found, lengths = tokens(texts)
            symbols = vocabulary.look_up(found)[1]
            counts = -(-lengths // PIECE)
            first = np.repeat(np.cumsum(lengths) - lengths, counts) + PIECE * (
                np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
            last = np.minimum(first + PIECE, np.repeat(np.cumsum(lengths), counts))
            places = first[None] + np.arange(int((last - first).max()))[:, None]
            parts = model.expected(symbols[np.minimum(places, len(symbols) - 1)], places < last[None])
            total += np.concatenate([p.ravel() for p in parts])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["parameter", "n"])

    rows = docs.select("text").mapInArrow(run, "parameter long, n double").groupBy("parameter").agg(
        F.sum("n").alias("n")).toPandas()
    total = np.zeros(size)
    total[rows.parameter] = rows.n
    starts, moves, emitted = np.split(total, [STATES, STATES * (1 + STATES)])
    moves = moves.reshape(STATES, STATES) + 1e-3
    emitted = emitted.reshape(STATES, -1).T + vocabulary.rates[:, None] * 10
    return Hmm((starts + 1e-3) / (starts + 1e-3).sum(), moves / moves.sum(axis=1, keepdims=True),
               emitted / emitted.sum(axis=0) / vocabulary.rates[:, None])


def fit(docs: DataFrame, rounds: int = ROUNDS) -> tuple[Vocabulary, Hmm, DataFrame]:
    """Count all tokens, then train the states; also returns the stored counts of all tokens."""
    spark, path = docs.sparkSession, work_area(docs.sparkSession, "token-counts")
    count_tokens(docs).write.mode("overwrite").parquet(path)
    counts = spark.read.parquet(path)
    total, types = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("c") >= COUNTED_SHARE * total).toPandas()
    keys = common.token.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    vocabulary = Vocabulary(keys[order], common.c.to_numpy(np.int64)[order], total, types)
    model = start_model(vocabulary)
    for _ in range(rounds if total else 0):
        model = train_round(docs, vocabulary, model)
    return vocabulary, model, counts


def score(docs: DataFrame, vocabulary: Vocabulary, model: Hmm, counts: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with token counts, the unigram score and the model's score, both as log10.

    A null or empty text is its end alone. Common tokens are looked up in the
    tasks; the others meet their counts in a join, as one row per document and token.
    """
    def run(texts):
        found, lengths = tokens(texts)
        seen, symbols = vocabulary.look_up(found)
        owner = np.repeat(np.arange(len(texts)), lengths)
        gain = model.likelihood(symbols, lengths) / np.log(10)
        base = sums(owner, len(texts), np.where(seen > 0, np.log10(vocabulary.unigram(seen)), 0))
        rare = np.flatnonzero(seen == 0)
        ends = np.searchsorted(owner[rare], np.arange(len(texts) + 1))
        words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[rare].view(np.int64)))
        return [lengths.astype(np.int64), sums(owner, len(texts), seen > 0).astype(np.int64), base, gain, words]

    path = work_area(docs.sparkSession, "token-scores")
    score_rows(docs, keep, "n_tokens long, common long, common_score double, gain double, rare array<bigint>", run,
               limit=SCORE_BLOCK).withColumn("row", F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    unigram = F.log10((F.coalesce("c", F.lit(0)) + ALPHA) / (vocabulary.total + ALPHA * (vocabulary.types + 1)))
    rare = scored.select("row", F.explode("rare").alias("token")).join(counts, "token", "left").groupBy("row").agg(
        F.count("c").alias("seen"), F.sum(unigram).alias("rare_score"))
    base = F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        *keep, "n_tokens", (F.col("common") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log likelihood of every document; a tenth of the documents is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", (fold_of("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"))
    return score(docs, *fit(docs.where("NOT held_out")), ["doc_id", "held_out"])
