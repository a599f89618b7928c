"""Whole texts in blocks of bounded size, and 64-bit hashes of their words.

A word is a run of bytes other than ASCII white space. Every function takes
UTF-8 bytes; a null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
WINDOW_BYTES = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE, MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def fold_of(id_column: str, folds: int) -> Column:
    """Stable fold number of a row: crc32 of its id as text; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % folds


def text_blocks(batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES,
                text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of Arrow batches whose texts hold about ``limit`` bytes, or one longer text."""
    for batch in batches:
        column, first = batch.column(text).cast(pa.binary()), 0
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        while first < len(ends):
            held = ends[first - 1] if first else 0
            stop = max(first + 1, int(np.searchsorted(ends, held + limit, "right")))
            # Only this block's texts are copied out of the batch.
            yield batch.slice(first, stop - first), [t or b"" for t in column.slice(first, stop - first).to_pylist()]
            first = stop


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2^64."""
    out = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


def _window_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of ``data``, which cuts no word."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = (data <= 32) & ((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(max(WINDOW_BYTES * 2, 1 << int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=total[1:])
    return starts, mixed((total[ends] - total[starts]) * inverse[starts])


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts in order, and the number of words of each text."""
    joined = b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = at + WINDOW_BYTES
        while end < len(data) and not IS_SPACE[data[end - 1]]:
            more = np.flatnonzero(IS_SPACE[data[end:end + WINDOW_BYTES]])
            end += int(more[0]) + 1 if len(more) else WINDOW_BYTES
        found, codes = _window_words(data[at:end])
        starts.append(found + at)
        hashes.append(codes)
        at = end
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(starts), begins))


def runs(values: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first position of every run of ``length`` values within one owner."""
    if len(values) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(values) - length + 1
    out = np.zeros(last, np.uint64)
    for k in range(length):
        out = out * np.uint64(BASE) + values[k:k + last]
    whole = np.flatnonzero(owner[:last] == owner[length - 1:])
    return mixed(out[whole]), whole


def sums(owner: np.ndarray, count: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Number, or sum of weights, of the entries of each owner."""
    return np.bincount(owner, weights, count)


class Tally:
    """Weights summed by 64-bit key within a task, in memory of bounded size."""

    def __init__(self, limit: int = 1 << 20):
        self.limit, self.parts, self.held = limit, [], 0

    def add(self, keys: np.ndarray, weights: np.ndarray | None = None) -> bool:
        """Add weights (1 each by default); True when the tally should be taken."""
        keys, inverse = np.unique(keys, return_inverse=True)
        self.parts.append((keys, np.bincount(inverse, weights, len(keys))))
        self.held += len(keys)
        if self.held > 4 * self.limit:
            self._merge()
        return self.held > self.limit and len(self.parts) == 1

    def _merge(self) -> None:
        keys = np.concatenate([k for k, _ in self.parts])
        keys, inverse = np.unique(keys, return_inverse=True)
        self.parts = [(keys, np.bincount(inverse, np.concatenate([w for _, w in self.parts]), len(keys)))]
        self.held = len(keys)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys with their sums; the tally is empty afterwards."""
        if not self.parts:
            return np.zeros(0, np.uint64), np.zeros(0)
        self._merge()
        (out,), self.parts, self.held = self.parts, [], 0
        return out


def score_rows(docs, keep: list[str], schema: str, score, text: str = "text", limit: int = BLOCK_BYTES):
    """Columns ``keep`` of each document and the columns of ``schema`` that ``score(texts)`` returns.

    ``score`` gets the UTF-8 texts of a block and returns one array or list per new column.
    """
    kept = docs.select(*keep, text) if text not in keep else docs.select(*keep)
    fields = kept.select(*keep).schema.simpleString()[len("struct<"):-1]

    def run(batches):
        for batch, texts in text_blocks(batches, limit, text):
            columns = [batch.column(name) for name in keep] + [c if isinstance(c, pa.Array) else pa.array(c) for c in score(texts)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = keep + [part.split()[0] for part in schema.split(", ")]
    return kept.mapInArrow(run, f"{fields.replace(',', ', ')}, {schema}")


def keep_rows(docs, verdict, text: str = "text"):
    """The documents, with all their columns, for which ``verdict(texts)`` is true."""
    def run(batches):
        for batch, texts in text_blocks(batches, text=text):
            yield batch.filter(pa.array(np.asarray(verdict(texts), bool)))

    return docs.mapInArrow(run, docs.schema)
