"""Packing tokenized examples into training sequences of fixed length.

Each example is a vector: its tokens, one segment, and its tokens that bear
loss.  A sequence is a bin with a limit on each.  The next example for a bin is
the fitting one whose vector has the largest dot product with the bin's
remaining room, so examples that use what the bin has left most come first.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.byte_bpe import SPLIT_PATTERN, ByteBpe

#: Examples that a task holds back to choose from.
POOL = 1024

#: Rows that a task gives back at once.
ROWS_OUT = 2048

# White space that the fast tokenizer's pattern matcher has no stack for, at several times this length.
_LONG_SPACE = re.compile(r"\s{100000}")


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class VectorPacker:
    """Packs a stream of examples, holding at most ``POOL`` of them back.

    An example is (key, start, packed ids, loss-bearing tokens).  Where no
    example fits and room for tokens is left, ``cut`` allows one to be cut there.
    """

    def __init__(self, limits: Limits, cut: bool, first_id: int):
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.cut, self.next_id = cut, first_id
        self.size, self.items = np.zeros((0, 3)), []

    def add(self, key: object, start: int, ids: bytes, loss: int) -> Iterator[tuple]:
        """Take one example; gives the pieces of sequences that are ready, if any."""
        limit = int(self.room[0])
        if self.cut:
            while len(ids) >= 4 * limit and loss == len(ids) // 4 and self.room[2] >= limit:
                yield key, start, ids[: 4 * limit], self._new_id(), 0
                start, ids, loss = start + limit, ids[4 * limit :], loss - limit
        if not ids:
            return
        if not self.cut and ((len(ids) // 4, 1, loss) > self.room).any():
            raise ValueError(f"an example of {len(ids) // 4} tokens, {loss} with loss, exceeds a sequence")
        self.items.append((key, start, ids, loss))
        if len(self.items) >= 2 * POOL:
            yield from self._close(POOL)

    def finish(self) -> Iterator[tuple]:
        yield from self._close(0)

    def _new_id(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def _close(self, leave: int) -> Iterator[tuple]:
        """Fill sequences until ``leave`` examples are left."""
        items = self.items
        size = np.array([(len(x[2]) // 4, 1, x[3]) for x in items], float).reshape(-1, 3)
        free = np.ones(len(items), bool)
        left = len(items)
        while left > leave:
            room, chosen = self.room.copy(), []
            while left:
                fits = free & (size <= room).all(axis=1)
                score = np.where(fits, (size / self.room) @ (room / self.room), -1)
                best = int(score.argmax())
                if score[best] < 0:
                    break
                free[best] = False
                left -= 1
                room -= size[best]
                chosen.append(items[best])
            if self.cut and left and room[0] > 0 and room[1] > 0 and room[2] > 0:
                i = int(np.argmax(np.where(free, size[:, 0], -1)))
                take = int(min(room[0], room[2], size[i, 0] - 1))
                key, start, ids, loss = items[i]
                if loss == len(ids) // 4:
                    chosen.append((key, start, ids[: 4 * take], take))
                    items[i] = (key, start + take, ids[4 * take :], loss - take)
                    size[i] -= (take, 0, take)
                    room -= (take, 1, take)
            yield from self._lay_out(chosen, padded=room[0] > 0)
        self.items = [x for x, f in zip(items, free, strict=True) if f]

    def _lay_out(self, chosen: list[tuple], padded: bool) -> Iterator[tuple]:
        """Give the examples of one sequence their places.

        A sequence with room left is cut into sequences whose lengths are powers
        of two where cutting is allowed, as those need no padding.
        """
        total = sum(len(x[2]) // 4 for x in chosen)
        part = 1 << total.bit_length() - 1 if padded and self.cut else total
        sequence, offset = self._new_id(), 0
        for key, start, ids, _ in chosen:
            while ids:
                if offset == part:
                    total -= part
                    part, sequence, offset = 1 << total.bit_length() - 1, self._new_id(), 0
                piece = ids[: 4 * (part - offset)]
                yield key, start, piece, sequence, offset
                start, offset, ids = start + len(piece) // 4, offset + len(piece) // 4, ids[len(piece) :]


def _byte_of_symbol() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order,
    are written as the characters from code point 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [i for i in range(256) if i not in plain]
    return {chr(i): i for i in plain} | {chr(256 + k): i for k, i in enumerate(others)}


@lru_cache(maxsize=1)
def _ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a byte-level tokenizer file with their ids."""
    symbols = _byte_of_symbol()
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {token["content"] for token in spec["added_tokens"]}
    return {bytes(symbols[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}


@lru_cache(maxsize=1)
def _worker_tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level file, run by the faster of the two libraries that give its ids."""
    return tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(path), special_tokens={})


@lru_cache(maxsize=1)
def _worker_long_tokenizer(path: str) -> ByteBpe:
    return ByteBpe(_ranks(path))


def encode(text: str, path: str) -> list[int]:
    """A text's ids by the tokenizer file, whatever its length."""
    if len(text) >= 100_000 and _LONG_SPACE.search(text):
        return _worker_long_tokenizer(path).encode(text)
    return _worker_tokenizer(path).encode_ordinary(text)


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    end_id: int = 1,
    limits: Limits = Limits(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of tokenized documents laid out in sequences, one row per piece.

    Columns: the id, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  ``end_id`` follows every
    document, so a null or empty text has one token.  All tokens of a document
    bear loss and documents may be cut, so sequences are full; what a task has
    left at its end fills sequences whose lengths are powers of two.

    Tokens are packed in the task that reads them, so nothing is shuffled.
    Repeated rows are packed each.
    """
    path = tokenizer_path or default_tokenizer_path()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = VectorPacker(limits, cut=True, first_id=TaskContext.get().partitionId() << 32)
        rows = []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = array("I", encode(text.as_py() or "", path))
                ids.append(end_id)
                rows.extend(packer.add((doc, len(ids)), 0, ids.tobytes(), len(ids)))
                if len(rows) >= ROWS_OUT:
                    yield _as_batch(rows, batch.schema.field(0).type)
                    rows = []
        rows.extend(packer.finish())
        if rows:
            yield _as_batch(rows, batch.schema.field(0).type)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    columns = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return source.mapInArrow(pack, columns).withColumnRenamed("id", id_col)


def _as_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array([r[0][0] for r in rows], kind),
            pa.array([r[1] for r in rows], pa.int64()),
            pa.array([len(r[2]) // 4 for r in rows], pa.int64()),
            pa.array([r[2] for r in rows], pa.binary()),
            pa.array([r[0][1] for r in rows], pa.int64()),
            pa.array([r[3] for r in rows], pa.int64()),
            pa.array([r[4] for r in rows], pa.int64()),
        ],
        ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
    )
