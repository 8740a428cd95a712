"""Packing tokenised texts into training sequences."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

END_OF_TEXT = 0

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

#: Marks a text's end where a text spells it out.
END_MARK = "<|endoftext|>"

#: A run of Unicode white space that is too long for the pattern's look-ahead.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

#: Pieces a task holds to choose from while it fills sequences.
_POOL = 1024

#: Texts tokenised together; bounds what a task holds of very long texts.
_TEXTS = 256

_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()),
                     ("loss_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


@lru_cache(maxsize=1)
def byte_level_encoding(ranks: str) -> tiktoken.Encoding:
    """The encoding of a rank file's contents. The mark of a text's end is
    the first free id, also where a text spells it out, which gives the ids
    that ``tokenizers`` gives for the same vocabulary."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=table,
                             special_tokens={END_MARK: len(table)})


def encoded(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of ``text``. A very long run of white space is encoded by
    itself, but for its last character, which belongs to what follows."""
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        last = run.end() == len(text) or text.startswith(END_MARK, run.end())
        end = run.end() if last else run.end() - 1
        for part in (text[at:run.start()], text[run.start():end]):
            ids += encoding.encode(part, allowed_special="all")
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


@dataclass(frozen=True)
class Limits:
    """The most that one sequence holds."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


def fill_sequence(demands: np.ndarray, free: np.ndarray) -> list[int]:
    """Choose the pieces of one sequence. ``demands`` has a row per piece and
    a column per limit, as shares of that limit. Of the pieces that fit all
    limits, the one whose demands have the largest dot product with what is
    still free goes in next: large pieces first, and those that use what the
    sequence has most of."""
    left, room, chosen = free.copy(), np.ones(demands.shape[1]), []
    while True:
        fits = left & (demands <= room + 1e-9).all(axis=1)
        if not fits.any():
            return chosen
        best = int(np.argmax(np.where(fits, demands @ room, -1.0)))
        left[best] = False
        room -= demands[best]
        chosen.append(best)


class _Packer:
    """Fills sequences from a pool of pieces and numbers them."""

    def __init__(self, limits: Limits, first_sequence: int):
        self._most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self._pieces: list[tuple] = []
        self._full: list[tuple] = []
        self._next = first_sequence

    def add(self, piece: tuple) -> None:
        """Take in (doc_id, start, doc_tokens, ids, loss_tokens). A piece as
        long as a sequence is one."""
        if len(piece[3]) == 4 * self._most[0]:
            self._full.append((*piece, self._next, 0))
            self._next += 1
        else:
            self._pieces.append(piece)

    def sequences(self, keep: int) -> Iterator[tuple]:
        """Rows of filled sequences until at most ``keep`` pieces are left."""
        yield from self._full
        self._full, pieces = [], self._pieces
        if len(pieces) <= keep:
            return
        demands = np.array([(len(ids) // 4, 1, loss) for *_, ids, loss in pieces]) / self._most
        free = np.ones(len(pieces), bool)
        while free.sum() > keep:
            offset = 0
            for i in fill_sequence(demands, free):
                free[i] = False
                yield (*pieces[i], self._next, offset)
                offset += len(pieces[i][3]) // 4
            self._next += 1
        self._pieces = [p for p, f in zip(pieces, free) if f]


def pack(docs: DataFrame, ranks: str | None = None, limits: Limits = Limits()) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences: one row per piece with
    doc_id, start (ids of its document before it), doc_tokens, ids
    (little-endian unsigned 32-bit numbers), loss_tokens, sequence_id and
    offset (its place there, in ids).

    ``docs`` has doc_id, text and, for instruction data, an optional string
    column prompt. The ids of a document are those of the prompt, of the text
    and an end mark 0; all but the prompt's bear loss. ``ranks`` is the
    path of a byte-level BPE rank file, by default byte_bpe_50k.tiktoken in
    the folder named by TOKENIZER_DIR.

    A document longer than a sequence may hold is cut into full pieces and a
    rest. Sequences are filled by vector bin packing: a task keeps a pool of
    pieces and puts them under the limits on tokens, segments and
    loss-bearing tokens at once, by the dot product of demand and room. Tasks
    pack what they read, so nothing is shuffled, and each leaves no more than
    its last few sequences partly filled.

    Null texts and prompts count as empty: such a document is its end mark.
    Repeated rows and null doc_ids are packed like any others; further
    columns are ignored. Each id lies in exactly one piece.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    width = min(limits.tokens, limits.loss_tokens)
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(shared.value)
        packer = _Packer(limits, TaskContext.get().partitionId() << 40)

        def encode(text: str) -> bytes:
            return np.array(encoded(encoding, text), "<u4").tobytes()

        def filled(keep: int) -> pa.RecordBatch:
            columns = list(zip(*packer.sequences(keep))) or [[]] * len(_SCHEMA)
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)

        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                for doc_id, prompt, text in zip(*(c.to_pylist() for c in batch.slice(at, _TEXTS).columns)):
                    prompt = encode(prompt)
                    ids = prompt + encode(text) + end
                    for i in range(0, len(ids), 4 * width):
                        piece = ids[i:i + 4 * width]
                        quiet = min(max(0, len(prompt) - i), len(piece))
                        packer.add((doc_id, i // 4, len(ids) // 4, piece, (len(piece) - quiet) // 4))
                yield filled(_POOL)
        yield filled(0)

    prompt = F.col("prompt") if "prompt" in docs.columns else F.lit("")
    texts = docs.select("doc_id", F.coalesce(prompt, F.lit("")).alias("prompt"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, from_arrow_schema(_SCHEMA))
