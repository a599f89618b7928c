"""Encode and decode text with a merge-type SentencePiece vocabulary.

Adjacent symbols of a segment are merged in order of the score of the piece they
make, the leftmost first among equals. No piece spans the start of a word or a
line, so segments are encoded one by one and remembered. What is new in an
Arrow batch is checked against the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from clicktier.llm.texts import score_rows

BLANK = "▁"
SEGMENT = regex.compile(rf"\n[^{BLANK}\n]*|{BLANK}+[^{BLANK}\n]*")
SHORT = 64
FIRST_CHARACTER = 1 << 20
# Segments remembered and bytes of text encoded at once, which bound a worker's memory.
REMEMBERED, BLOCK_BYTES = 600_000, 1 << 20
MODEL = "piece_bpe_32k.model"


class PieceEncoder:
    """A vocabulary with byte fallback and the segments encoded so far."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = range(self.library.get_piece_size())
        self.ids = {self.library.id_to_piece(i): i for i in size if not (
            self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))}
        self.costs = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(BLANK in piece.lstrip(BLANK) or "\n" in piece for piece in self.ids):
            raise ValueError("the vocabulary has pieces that span words or lines")
        self.ends = [np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id())]
        self.known: dict[str, bytes] = {}
        self._pair_table()

    def _pair_table(self) -> None:
        """Every pair of symbols that makes a piece, as sorted keys with the piece's cost and id."""
        single = {c for piece in self.ids for c in piece}
        symbols = self.ids | {c: len(self.costs) + FIRST_CHARACTER + ord(c) for c in single - self.ids.keys()}
        self.symbol_of = np.arange(0x110000, dtype=np.int64) + len(self.costs) + FIRST_CHARACTER
        for c in single & self.ids.keys():
            self.symbol_of[ord(c)] = self.ids[c]
        pairs = sorted((symbols[piece[:k]] << 32 | symbols[piece[k:]], self.costs[piece], i)
                       for piece, i in self.ids.items() for k in range(1, len(piece))
                       if piece[:k] in symbols and piece[k:] in symbols)
        self.pair_keys, self.pair_costs, self.pair_ids = (np.array(c) for c in zip(*pairs))

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost and id of the piece that each pair makes; an infinite cost if it makes none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_costs[at], np.inf), self.pair_ids[at]

    def merge_short(self, segments: list[str]) -> list[np.ndarray]:
        """Symbols of many segments at once; each round takes the best pair off every segment's agenda."""
        if not segments:
            return []
        out = [None] * len(segments)
        symbols = self.symbol_of[np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(segments)), [len(s) for s in segments])
        cost, made = self._pairs(symbols, np.append(symbols[1:], 0))
        cost[np.append(owner[1:] != owner[:-1], True)] = np.inf
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            best = np.minimum.reduceat(cost, starts)
            done = best == np.inf
            for at, size in zip(starts[done].tolist(), sizes[done].tolist()):
                out[owner[at]] = symbols[at:at + size]
            place = np.flatnonzero((cost == np.repeat(best, sizes)) & (cost < np.inf))
            place = place[np.append(True, owner[place[1:]] != owner[place[:-1]])] if len(place) else place
            symbols[place] = made[place]
            cost[place] = np.where(owner[np.minimum(place + 2, len(owner) - 1)] == owner[place], 0, np.inf)
            cost[place[place + 2 >= len(owner)]] = np.inf
            stay = np.repeat(~done, sizes)
            stay[place + 1] = False
            place = (np.cumsum(stay) - 1)[place]
            symbols, owner, cost, made = symbols[stay], owner[stay], cost[stay], made[stay]
            again = place[cost[place] == 0]
            before = place[(place > 0)]
            before = before[owner[before - 1] == owner[before]] - 1
            for spots in (again, before):
                cost[spots], made[spots] = self._pairs(symbols[spots], symbols[spots + 1])
        return out

    def merge_long(self, segment: str) -> list[str]:
        """Pieces of a segment of any length; its agenda is a heap of pairs by cost and place."""
        symbols, costs = list(segment), self.costs
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda = [(cost, i, pair) for i, pair in enumerate(map("".join, zip(symbols, symbols[1:])))
                  if (cost := costs.get(pair)) is not None]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if not symbols[left] or right >= len(symbols) or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < len(symbols):
                before[following] = left
                made = pair + symbols[following]
                if (cost := costs.get(made)) is not None:
                    heappush(agenda, (cost, left, made))
            if (previous := before[left]) >= 0:
                made = symbols[previous] + pair
                if (cost := costs.get(made)) is not None:
                    heappush(agenda, (cost, previous, made))
        return [s for s in symbols if s]

    def segment_ids(self, segments: list[str]) -> list[list[int]]:
        """Ids of each segment; characters without a piece become bytes."""
        short = [i for i, s in enumerate(segments) if len(s) <= SHORT]
        out: list = [None] * len(segments)
        first = len(self.costs) + FIRST_CHARACTER
        for i, symbols in zip(short, self.merge_short([segments[i] for i in short])):
            ids = symbols.tolist()
            if max(ids) >= first:
                ids = [b for s in ids for b in ([s] if s < first else map(self.bytes.__getitem__, chr(s - first).encode()))]
            out[i] = ids
        for i, segment in enumerate(segments):
            if out[i] is None:
                out[i] = [b for symbol in self.merge_long(segment) for b in (
                    [self.ids[symbol]] if symbol in self.ids else map(self.bytes.__getitem__, symbol.encode()))]
        return out

    def learn(self, keys: set[str]) -> None:
        """Encode new segments and compare them with the library's ids, which must be equal."""
        segments = [key if key[:1] == "\n" else BLANK + key for key in keys]
        # Behind a line break the library adds no blank, so each segment is checked behind one.
        expected = self.library.encode(["\n" + s for s in segments], num_threads=1)
        lead = len(self.library.encode("\n"))
        for key, segment, own, checked in zip(keys, segments, self.segment_ids(segments), expected):
            if own != checked[lead:]:
                raise ValueError(f"segment {segment!r} is encoded as {own}, not {checked[lead:]}")
            self.known[key] = array("I", own).tobytes()

    @staticmethod
    def keys(text: str) -> list[str]:
        """Segments of a text: a line break and the word behind it, or a word without its first blank."""
        if not text:
            return []
        keys = text.replace("\n", " \n").split(" ")
        if "" in keys or " \n" in text or BLANK in text:
            found = SEGMENT.findall(BLANK + text.replace(" ", BLANK))
            keys = [s if s[0] == "\n" else s[1:] for s in found]
        return keys

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text with begin and end ids, as little-endian 32-bit integers."""
        split = [self.keys(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := set().union(*split) - self.known.keys():
            self.learn(new)
        first, last = self.ends
        return [first + b"".join(map(self.known.__getitem__, s)) + last for s in split]

    def decode(self, ids: bytes) -> str:
        """Text of encoded ids."""
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    """One encoder per Python worker."""
    return PieceEncoder(model_file)


def round_trip(docs: DataFrame, model_file: str, keep: list[str]) -> DataFrame:
    """Columns ``keep``, the number of ids of each text, and digests of the ids and of the decoded text.

    A null text counts as empty and has the begin and end ids only.
    """
    def run(texts):
        own = encoder(model_file)
        ids = own.encode([t.decode("utf-8", "replace") for t in texts])
        return [np.array([len(i) // 4 for i in ids], np.int64), [hashlib.sha256(i).hexdigest() for i in ids],
                [hashlib.sha256(own.decode(i).encode()).hexdigest() for i in ids]]

    return score_rows(docs, keep, "n_tokens long, ids_sha256 string, decoded_sha256 string", run, limit=BLOCK_BYTES)


def encode_documents(docs: DataFrame, model_file: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and the ids of each text; ``restored`` tells whether they decode to that text."""
    def run(texts):
        own, plain = encoder(model_file), [t.decode("utf-8", "replace") for t in texts]
        ids = own.encode(plain)
        ends = np.cumsum([0] + [len(i) // 4 for i in ids])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        return [np.diff(ends).astype(np.int64), lists, [own.decode(i) == t for i, t in zip(ids, plain)]]

    return score_rows(docs, keep, "n_tokens long, ids array<int>, restored boolean", run, limit=BLOCK_BYTES)


def document_pieces(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Encode and decode every document; ``vocabularies`` is a folder that every executor can read."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, MODEL), ["doc_id"])
