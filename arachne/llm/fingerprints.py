"""SimHash fingerprints of texts, computed in Arrow batches.

A text's shingles are runs of consecutive words, joined by single spaces and
hashed to 64 bits; a fingerprint bit is set where more than half of the
hashes have it set. Texts that share most shingles differ in few bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SEED = 42

#: Rows that can be added up in one byte-wide counter without overflow.
_LANE_ROWS = 255


def _lane_table() -> np.ndarray:
    """For each byte value, eight one-byte counters packed into a 64-bit
    word, one per bit of the value: adding table entries counts bits."""
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    return np.ascontiguousarray(bits).view(np.uint64).ravel()


_LANES = _lane_table()


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """Unsigned XXH64 values of every shingle of ``words`` words, repeats
    included. A text with fewer words is one shingle; one without words has
    none. ASCII letters are lower-cased and ASCII white space separates."""
    tokens = text.encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    count = max(1, len(tokens) - words + 1)
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if count > 1 or len(tokens) == words \
        else iter([b" ".join(tokens)])
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``."""
    if not len(hashes):
        return 0
    lanes = _LANES[hashes.view(np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), _LANE_ROWS), axis=0)
    counts = sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash(text: Column, words: int) -> Column:
    """The fingerprint of ``text`` as a signed long with the same 64 bits; a
    null text counts as empty, whose fingerprint is zero."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = [majority_bits(shingle_hashes(t or "", words)) for t in texts]
            yield pd.Series(np.array(values, np.uint64).view(np.int64))

    return fingerprint(text)
