"""HyperMinHash signatures of word shingles: small registers that estimate Jaccard similarity.

A shingle falls into one bucket by its hash. The bucket keeps the smallest hash
as its number of leading zeros and the bits behind the first one, in 16 bits.
"""

from __future__ import annotations

import numpy as np

from clicktier.llm.texts import hash_words, mixed, runs

SHINGLE = 5
BANDS, BAND_ROWS = 40, 6
REGISTERS = BANDS * BAND_ROWS
MANTISSA_BITS = 10
FEW = 24
EMPTY = np.uint64(2**64 - 1)
# The order in which each register looks at all registers, and the turn of a register (first) in the order of another.
ORDER = np.argsort(mixed(np.arange(1, REGISTERS**2 + 1, dtype=np.uint64)).reshape(REGISTERS, REGISTERS), axis=1)
TURNS = np.argsort(ORDER, axis=1).T.astype(np.int16)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, grouped by text, and the number per text.

    Letters A-Z are lower-cased. A text of fewer words than a shingle is one
    shingle; a text without words has none.
    """
    words, counts = hash_words([t.lower() for t in texts])
    owner = np.repeat(np.arange(len(texts)), counts)
    found, at = runs(words, owner, SHINGLE)
    owners = [owner[at]]
    hashes = [found]
    for size in range(1, SHINGLE):
        few = counts[owner] == size
        found, at = runs(words[few], owner[few], size)
        hashes.append(mixed(found + np.uint64(size)))
        owners.append(owner[few][at])
    hashes, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(texts))


def registers(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compressed registers (texts x REGISTERS, 16 bits); 0 marks an empty bucket."""
    owner = np.repeat(np.arange(len(counts)), counts)
    bucket = ((hashes >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
    lowest = np.full(len(counts) * REGISTERS, EMPTY)
    value = mixed(hashes ^ np.uint64(0xA5A5A5A5)) >> np.uint64(1)
    np.minimum.at(lowest, owner * REGISTERS + bucket, value)
    used = lowest != EMPTY
    exponent = np.frexp((lowest >> np.uint64(10)).astype(float))[1]
    shift = np.maximum(exponent + 10 - 1 - MANTISSA_BITS, 0).astype(np.uint64)
    mantissa = (lowest >> shift) & np.uint64((1 << MANTISSA_BITS) - 1)
    code = np.uint64(1) + ((64 - exponent).astype(np.uint64) % np.uint64(63) << np.uint64(MANTISSA_BITS)) + mantissa
    return np.where(used, code & np.uint64(0xFFFF), 0).astype(np.uint16).reshape(len(counts), REGISTERS)


def filled(codes: np.ndarray) -> np.ndarray:
    """Registers whose empty buckets borrow the value of a used one, so each is equal as often as the sets are similar.

    Without this, short texts that share a single passage would agree on whole
    bands that hold nothing else. Every bucket has its own order of the others
    (ORDER) and borrows from the first used one, so buckets fall back independently
    however few are used.
    """
    out = codes.copy()
    used = codes != 0
    few = used.sum(axis=1) <= FEW
    texts, places = np.nonzero(~used & ~few[:, None])
    for draw in range(REGISTERS):
        if not len(texts):
            break
        value = codes[texts, ORDER[places, draw]]
        out[texts, places] = value
        texts, places = texts[value == 0], places[value == 0]
    # With few used registers, it is quicker to go through those.
    texts, sources = np.nonzero(used & few[:, None])
    nth = np.arange(len(texts)) - np.searchsorted(texts, texts)
    best = np.full(codes.shape, REGISTERS, np.int16)
    for k in range(FEW):
        at = texts[nth == k]
        best[at] = np.minimum(best[at], TURNS[sources[nth == k]])
    rows = np.flatnonzero(few & used.any(axis=1))
    borrowed = codes[rows[:, None], ORDER[np.arange(REGISTERS), best[rows]]]
    out[rows] = np.where(used[rows], codes[rows], borrowed)
    return out


def band_keys(codes: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of registers (texts x BANDS); 0 marks a text without any shingle."""
    bands = filled(codes).reshape(len(codes), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(codes), axis=0)
    for k in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(31) + bands[:, :, k] + np.uint64(1))
    return np.where(bands.any(axis=2), keys | np.uint64(1), 0)


def estimate(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity of pairs of signatures, corrected for registers equal by chance, and its standard error."""
    used = np.maximum(((a != 0) | (b != 0)).sum(axis=1), 1)
    equal = ((a == b) & (a != 0)).sum(axis=1)
    # Two different smallest hashes share their leading zeros with odds 1/3 and then all mantissa bits.
    chance = 1 / (3 * 2 ** MANTISSA_BITS)
    return np.maximum(equal / used - chance, 0) / (1 - chance), 0.5 / np.sqrt(used)


def set_keys(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit keys that are equal for equal sets of shingles."""
    ends = np.cumsum(counts)
    totals = []
    for salt in (0x51, 0xE7):
        running = np.append(np.uint64(0), np.cumsum(mixed(hashes + np.uint64(salt))))
        totals.append((running[ends] - running[ends - counts]).view(np.int64))
    return totals[0], totals[1]
