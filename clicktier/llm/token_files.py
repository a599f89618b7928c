"""Token files with directly addressable codes: any token is read without decoding a block.

An id is cut into bytes, lowest first. Level 0 holds the first byte of every id,
level 1 the second byte of the ids that need one, and so on. A bitmap per level
tells which ids go on, and a directory of set bits per 512 places finds an id's
place on the next level.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicktier.llm.texts import text_blocks
from clicktier.session import work_area

MAGIC = b"DAC1"
RANK_BITS = 512
END_ID = 1
SEGMENT_TOKENS = 1 << 20
REMEMBERED, JOINED_WORDS = 1_200_000, 1000
BREAK = "<|endoftext|>"
VOCABULARY = "word_bpe_49k.json"
SEGMENT_SCHEMA = "part int, segment int, docs long, tokens long, content binary"


def pack_codes(ids: np.ndarray) -> bytes:
    """Ids as levels of bytes, each with its continuation bitmap and rank directory."""
    rest, out = ids.astype(np.uint32), [MAGIC, struct.pack("<Q", len(ids))]
    while len(rest):
        goes_on = rest > 255
        padded = np.append(goes_on, np.zeros(-len(goes_on) % RANK_BITS, bool))
        ranks = np.cumsum(np.append(0, padded.reshape(-1, RANK_BITS).sum(axis=1)))[:-1]
        out += [rest.astype(np.uint8).tobytes(), np.packbits(padded, bitorder="little").tobytes(),
                ranks.astype("<u8").tobytes()]
        rest = rest[goes_on] >> np.uint32(8)
    return b"".join(out)


class Codes:
    """Random access to packed ids."""

    def __init__(self, content: bytes):
        if content[:4] != MAGIC:
            raise ValueError("not a token file segment")
        size, at, self.levels = struct.unpack_from("<Q", content, 4)[0], 12, []
        self.size = size
        while size:
            blocks = -(-size // RANK_BITS)
            chunks = np.frombuffer(content, np.uint8, size, at)
            bits = np.frombuffer(content, np.uint8, blocks * RANK_BITS // 8, at + size)
            ranks = np.frombuffer(content, "<u8", blocks, at + size + len(bits))
            self.levels.append((chunks, bits, ranks))
            at += size + len(bits) + 8 * blocks
            last = (blocks - 1) * RANK_BITS // 8
            size = int(ranks[-1]) + int(np.unpackbits(bits[last:]).sum())

    @staticmethod
    def _rank(bits: np.ndarray, ranks: np.ndarray, place: int) -> int:
        """Set bits before ``place``."""
        block = min(place // RANK_BITS, len(ranks) - 1)
        inside = np.unpackbits(bits[block * RANK_BITS // 8:-(-place // 8)], bitorder="little")
        return int(ranks[block]) + int(inside[:place - block * RANK_BITS].sum())

    def __getitem__(self, place: int) -> int:
        """The id at one place."""
        return int(self.between(place, place + 1)[0])

    def between(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``: one range of each level."""
        out, going = np.zeros(stop - start, np.uint32), np.arange(stop - start)
        for depth, (chunks, bits, ranks) in enumerate(self.levels):
            if not len(going):
                break
            out[going] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * depth)
            held = np.unpackbits(bits[start // 8:-(-stop // 8)], bitorder="little")[start % 8:][:stop - start]
            going = going[held.astype(bool)]
            start, stop = self._rank(bits, ranks, start), self._rank(bits, ranks, stop)
        return out


class WordEncoder:
    """The tokenizers library behind a memory of the words encoded so far.

    The vocabulary drops white space and no token spans it, so a text's ids are
    those of its words.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(vocabulary)
        self.known: dict[str, bytes] = {}

    def ids(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word; the library gets many words as one text, between special tokens that it never joins with others."""
        joined = [BREAK.join(words[at:at + JOINED_WORDS]) + BREAK for at in range(0, len(words), JOINED_WORDS)]
        for found in self.library.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(ids == self.library.token_to_id(BREAK)).tolist()
            yield from (ids[first:last].tobytes() for first, last in zip([0, *(end + 1 for end in ends)], ends))

    def learn(self, words: set[str]) -> None:
        """Encode new words; a single mark behind a plain letter is a token of its own."""
        cut = {w: (w[:-1], w[-1]) for w in words if w[-1:] in (".", ",") and w[:-1].isalpha() and is_plain(w[-2])}
        new = (words - cut.keys()) | {part for pair in cut.values() for part in pair} - self.known.keys()
        special = {w for w in new if "<|" in w}
        plain = list(new - special)
        self.known.update(zip(plain, self.ids(plain)))
        for word in special:
            self.known[word] = np.array(self.library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        for word, (stem, mark) in cut.items():
            self.known[word] = self.known[stem] + self.known[mark]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text and END_ID, as little-endian 32-bit integers."""
        # Lower-casing ASCII first changes no id, unless it would spell a special token.
        plain = [(t if b"<|" in t else t.lower()).decode("utf-8", "replace").replace("\n", " ") for t in texts]
        split = pc.split_pattern(pa.array(plain, pa.string()), " ")
        coded = split.values.dictionary_encode()
        words, places = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if len(self.known) > REMEMBERED:
            # Words that occur here too are the likeliest to come again.
            self.known = {word: self.known[word] for word in words if word in self.known}
        self.learn(set(words) - self.known.keys())
        # Each word's ids are copied from where they lie among the ids of all different words.
        ids = [self.known[word] for word in words]
        sizes = np.array([len(i) // 4 for i in ids], np.int64)
        starts, taken = np.cumsum(sizes) - sizes, sizes[places]
        ends = np.cumsum(taken)
        found = np.frombuffer(b"".join(ids), "<u4")[np.repeat(starts[places] - ends + taken, taken) + np.arange(taken.sum())]
        stops = np.append(0, ends)[split.offsets.to_numpy()].tolist()
        last = np.array([END_ID], "<u4").tobytes()
        return [found[a:b].tobytes() + last for a, b in zip(stops, stops[1:])]


@lru_cache(maxsize=1 << 16)
def is_plain(letter: str) -> bool:
    """Whether a letter stays one without marks when it is composed and lower-cased."""
    return unicodedata.normalize("NFC", letter).lower().isalpha()


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> WordEncoder:
    """One encoder per Python worker."""
    return WordEncoder(vocabulary)


def segment_content(doc_ids: list, ids: list[bytes]) -> bytes:
    """A segment: how many documents, their ids (with a bitmap of nulls) and lengths, then all codes."""
    nulls = np.packbits([d is None for d in doc_ids]).tobytes()
    return b"".join([struct.pack("<Q", len(doc_ids)), nulls, np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
                     np.array([len(i) // 4 for i in ids], "<u8").tobytes(), pack_codes(np.frombuffer(b"".join(ids), "<u4"))])


def open_segment(content: bytes) -> tuple[list, np.ndarray, Codes]:
    """Document ids of a segment, their lengths in tokens, and the codes."""
    count = struct.unpack_from("<Q", content)[0]
    at = 8 + -(-count // 8)
    nulls = np.unpackbits(np.frombuffer(content, np.uint8, at - 8, 8))[:count].tolist()
    doc_ids = np.frombuffer(content, "<i8", count, at).tolist()
    return ([None if gone else d for d, gone in zip(doc_ids, nulls)],
            np.frombuffer(content, "<u8", count, at + 8 * count).astype(np.int64), Codes(content[at + 16 * count:]))


def write_tokens(docs: DataFrame, vocabulary: str, path: str) -> None:
    """Write all documents' ids in ascending document order, null ids first, equal ids by a hash of the text.

    Rows of the written table are segments in order (part, segment), each a token
    file of its own. A null text is an END_ID alone.
    """
    def run(batches):
        part, number, held, doc_ids, ids = TaskContext.get().partitionId(), 0, 0, [], []

        def row():
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([len(doc_ids)]),
                 pa.array([held // 4]), pa.array([segment_content(doc_ids, ids)])],
                names=["part", "segment", "docs", "tokens", "content"])

        for batch, texts in text_blocks(batches):
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encoder(vocabulary).encode(texts)):
                doc_ids.append(doc_id)
                ids.append(found)
                held += len(found)
                if held >= 4 * SEGMENT_TOKENS:
                    yield row()
                    number, held, doc_ids, ids = number + 1, 0, [], []
        if doc_ids:
            yield row()

    # The hash spreads repeated or missing ids; the sample that sets the ranges holds no text.
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("place"))
    ordered = keyed.repartitionByRange("doc_id", "place").sortWithinPartitions("doc_id", "place")
    ordered.mapInArrow(run, SEGMENT_SCHEMA).write.mode("overwrite").parquet(path)


def read_documents(segments: DataFrame) -> DataFrame:
    """One row per document of written segments: where its ids start, how many there are, and their crc32."""
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                doc_ids, lengths, codes = open_segment(batch.column("content")[i].as_py())
                starts = np.cumsum(np.append(0, lengths))[:-1]
                sums = [zlib.crc32(codes.between(a, a + n).astype("<u4").tobytes())
                        for a, n in zip(starts.tolist(), lengths.tolist())]
                spot = [pa.array(np.full(len(doc_ids), batch.column(c)[i].as_py(), np.int32)) for c in ("part", "segment")]
                yield pa.RecordBatch.from_arrays(
                    [*spot, pa.array(doc_ids, pa.int64()), pa.array(starts), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["part", "segment", "doc_id", "inside", "n_tokens", "ids_crc32"])

    in_part = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before_part = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = segments.select("part", "segment", F.coalesce(F.sum("tokens").over(in_part), F.lit(0)).alias("before")).join(
        parts.select("part", F.coalesce(before_part, F.lit(0)).alias("part_start")), "part")
    rows = segments.select("part", "segment", "content").mapInArrow(
        run, "part int, segment int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return rows.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("part_start") + F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Write the token files of all documents and read them back."""
    path = work_area(spark, "token-files")
    vocabulary = os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], VOCABULARY)
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary, path)
    return read_documents(spark.read.parquet(path))
