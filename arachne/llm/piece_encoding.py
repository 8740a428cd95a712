"""Encoding to and decoding from the pieces of a SentencePiece model."""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: Stands for a space inside pieces; a marked word starts with it.
MARK = "▁"

#: Marked words, and pairs of pieces, that a task remembers, and texts it takes in at once.
_REMEMBERED, _TEXTS = 700_000, 256


class PieceEncoder:
    """Encodes marked words by a forward pass over a trie of them.

    Sorted words are the trie in depth-first order: each word keeps the
    forward states of the prefix it shares with the word before it, and only
    its own rest is computed.

    With a unigram model, the state of a prefix is the best sum of scores of
    pieces that make it up, and the last of these pieces (Viterbi). With a BPE
    model, a prefix has one encoding, and that ends in the one piece which may
    follow the encoding of what is before it. So there the last piece is
    enough, found from those of shorter prefixes.
    """

    def __init__(self, model: bytes):
        """``model``: the contents of a model file. It has to be a BPE or
        unigram model that takes texts as they are, with byte fallback, whose
        pieces never join a word to the next."""
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(pieces.vocab_size())
        special = {i for i in ids if pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i)}
        self._score = {pieces.id_to_piece(i): pieces.get_score(i) for i in ids if i not in special}
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self._score):
            raise ValueError("the model has pieces that span words")
        #: BPE models number their pieces, unigram models give log probabilities.
        self._unigram = not all(score.is_integer() for score in self._score.values())
        #: The score of a character that is no piece, as the models' library sets it.
        self._unknown = min(self._score.values()) - 10
        self._id = {pieces.id_to_piece(i): i for i in ids if i not in special}
        self._byte = [pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._bytes = [b"" if i in special else pieces.id_to_piece(i).replace(MARK, " ").encode() for i in ids]
        for value, i in enumerate(self._byte):
            self._bytes[i] = bytes([value])
        lengths = defaultdict(set)
        for piece in self._score:
            lengths[piece[-3:]].add(len(piece))
        #: By their last three characters, the lengths that pieces have.
        self._lengths = {end: sorted(found) for end, found in lengths.items()}
        self._follows: dict[tuple[str, str], bool] = {}
        self._words: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """The pieces of a text by the definition of BPE: join the neighbours
        that make the best-scored piece, the first of equals, until none are
        left to join. Pairs wait in a queue, so long texts take little more
        than proportional time; a pair that has changed meanwhile is passed
        over."""
        score, parts, end = self._score, list(text), len(text)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(-score[p], i, p) for i, p in enumerate(map("".join, zip(parts, parts[1:]))) if p in score]
        heapify(queue)
        while queue:
            _, i, piece = heappop(queue)
            j = after[i]
            if j == end or not parts[i] or parts[i] + parts[j] != piece:
                continue
            parts[i], parts[j], after[i] = piece, "", after[j]
            if after[i] < end:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < end and (pair := parts[left] + parts[after[left]]) in score:
                    heappush(queue, (-score[pair], left, pair))
        return [p for p in parts if p]

    def _may_follow(self, before: str, piece: str) -> bool:
        """Whether BPE leaves ``piece`` whole and apart after ``before``."""
        known = self._merged(before + piece) == ([before, piece] if before else [piece])
        self._follows[before, piece] = known
        return known

    def _ids(self, pieces: Iterable[str]) -> bytes:
        found = []
        for piece in pieces:
            i = self._id.get(piece)
            found += [i] if i is not None else [self._byte[b] for b in piece.encode()]
        return array("i", found).tobytes()

    def _remember(self, word: str, last: list[str]) -> None:
        """Remember the ids of ``word``, given the last piece of each prefix."""
        pieces, end = [], len(word)
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        self._words[word] = self._ids(reversed(pieces))

    def _learn_unigram(self, words: list[str]) -> None:
        """Remember the best-scored encodings of ``words``. Of equal ones, the
        one with the longer last piece counts."""
        best, last, previous = [0.0], [""], ""
        score, lengths = self._score, self._lengths
        for word in sorted(words):
            shared = len(os.path.commonprefix((word, previous)))
            del best[shared + 1:], last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                found = (best[end - 1] + score.get(word[end - 1], self._unknown), 1)
                for length in (*lengths.get(word[max(end - 3, 0):end], ()), 2):
                    if length <= end and (piece := word[end - length:end]) in score:
                        found = max(found, (best[end - length] + score[piece], length))
                best.append(found[0])
                last.append(word[end - found[1]:end])
            self._remember(word, last)
            previous = word

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of ``words`` by BPE."""
        last, previous = [""], ""
        score, follows, lengths = self._score, self._follows, self._lengths
        for word in sorted(words):
            shared = len(os.path.commonprefix((word, previous)))
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for length in (*lengths.get(word[end - 3:end] if end > 3 else word[:end], ()), 2, 1):
                    start = end - length
                    piece = word[start:end] if start >= 0 else ""
                    if piece in score or length == 1:
                        known = follows.get((last[start], piece))
                        if known or known is None and self._may_follow(last[start], piece):
                            last.append(piece)
                            break
            self._remember(word, last)
            previous = word

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers."""
        if len(self._words) > _REMEMBERED:
            self._words.clear()
        if len(self._follows) > _REMEMBERED:
            self._follows.clear()
        marked = []
        for text in texts:
            words = text.replace(MARK, " ").split(" ") if text else []
            if "" in words:
                words = re.findall(" +[^ ]*", " " + text.replace(MARK, " "))
                marked.append([w.replace(" ", MARK) for w in words])
            else:
                marked.append([MARK + w for w in words])
        new = {w for words in marked for w in words} - self._words.keys()
        if self._unigram:
            self._learn_unigram(list(new))
            return [b"".join([self._words[w] for w in words]) for words in marked]
        spaced = [w for w in new if w[1:2] == MARK]
        self._words.update((w, self._ids(self._merged(w))) for w in spaced)
        self._learn(list(new.difference(spaced)))
        return [b"".join([self._words[w] for w in words]) for words in marked]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``: pieces and bytes joined, without the mark
        that encoding put first."""
        return b"".join([self._bytes[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """A worker's encoder, which keeps what it remembers between tasks."""
    return PieceEncoder(model)


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])


def with_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) of ``docs``: the piece ids of each whole text,
    and the text they decode to again.

    ``model`` is the path of a SentencePiece BPE or unigram model, by default
    piece_bpe_32k.model in the folder named by TOKENIZER_DIR. Ids equal those
    of the model's own library. Each task encodes the distinct words of what
    it reads, so nothing is shuffled. Null texts count as empty and have no
    ids. Repeated rows are encoded alike; other columns are left out."""
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                found = [np.frombuffer(ids, "i4") for ids in encoder.encode(part.column(1).to_pylist())]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, np.concatenate(found))
                decoded = pa.array([encoder.decode(x.tolist()) for x in found], pa.string())
                yield pa.record_batch([part.column(0), ids, decoded], schema=_SCHEMA)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, from_arrow_schema(_SCHEMA))
