"""Byte-level byte-pair encoding and decoding with a given vocabulary.

Merges are taken from a queue made for small integer ranks: one bucket of
linked-list positions per merge rank, and a two-level bitmap of the buckets in
use, whose lowest set bit names the next rank.  Positions that an earlier merge
made stale are skipped when their bucket comes up.  One queue serves all
pre-tokens of a batch, since merges in one never touch another, so a bucket is
merged as one array operation and a very long pre-token costs no more per byte
than short ones.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.units import Remembered

#: How the vocabulary's texts were split into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BLOCK_BITS = 8
#: Bytes of pre-tokens merged with one queue.
_QUEUE_BYTES = 500_000
#: Characters of text encoded at once.
_TEXT_CHARS = 500_000


class RankQueue:
    """Arrays of positions waiting for a merge, handed out by rank."""

    def __init__(self) -> None:
        self.summary = 0
        self.blocks: dict[int, int] = {}
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        starts = [0, *cuts.tolist()]
        for rank, low, high in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)], strict=True):
            bucket = self.buckets.get(rank)
            if bucket is not None:
                bucket.append(positions[low:high])
                continue
            self.buckets[rank] = [positions[low:high]]
            block = rank >> _BLOCK_BITS
            self.blocks[block] = self.blocks.get(block, 0) | 1 << (rank & (1 << _BLOCK_BITS) - 1)
            self.summary |= 1 << block

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank in use and its positions in order, each once."""
        block = (self.summary & -self.summary).bit_length() - 1
        bits = self.blocks[block]
        rank = block << _BLOCK_BITS | (bits & -bits).bit_length() - 1
        self.blocks[block] = bits & bits - 1
        if not self.blocks[block]:
            self.summary &= self.summary - 1
        bucket = self.buckets.pop(rank)
        positions = np.sort(bucket[0] if len(bucket) == 1 else np.concatenate(bucket))
        return rank, positions[np.append(True, positions[1:] != positions[:-1])] if len(positions) > 1 else positions


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.border = max(self.tokens) + 1  # stands between pre-tokens and merges with nothing
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = [
            (left * (self.border + 1) + right, rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None
        ]
        keys, merged = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
        self.pair_keys, self.pair_ranks = np.append(keys, np.iinfo(np.int64).max), np.append(merged, -1)
        parts = np.concatenate(np.divmod(keys, self.border + 1))
        #: Tokens that can merge on at a lower rank than their own; their merges go one by one.
        self.early = set(parts[np.concatenate((merged, merged)) < parts].tolist())

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two tokens merge, or -1."""
        keys = left * (self.border + 1) + right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of each pre-token: always merge the pair of lowest rank, of equal ones the leftmost."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
        ends = np.cumsum(sizes)
        token = self.byte_ids[np.frombuffer(b"\0".join([b"", *pieces, b""]), np.uint8)]
        token[0] = token[ends] = self.border
        after = np.arange(1, len(token) + 1)
        before = after - 2
        waiting = np.append(self._rank(token[:-1], token[1:]), -1)  # the rank at which a position's pair merges
        piece_of = np.repeat(np.arange(len(pieces) + 1), [*sizes, 1]) if self.early else None
        queue = RankQueue()
        first = np.flatnonzero(waiting >= 0)
        if len(first):
            queue.push(waiting[first], first)
        while queue.summary:
            rank, at = queue.pop()
            at = at[waiting[at] == rank]
            if not len(at):
                continue
            if len(at) > 1:
                at = self._leftmost(rank, at, after, piece_of, queue)
            gone = after[at]
            end = after[gone]
            token[at] = rank
            token[gone] = waiting[gone] = -1
            after[at], before[end] = end, at
            left = before[at]
            changed = np.concatenate((at, left))
            new = self._rank(token[changed], token[np.concatenate((end, at))])
            waiting[changed] = new
            found = new >= 0
            if found.any():
                queue.push(new[found], changed[found])
        alive = token >= 0
        kept = np.cumsum(alive)
        ids = token[alive].astype("<i4")
        return [ids[i : j - 1] for i, j in zip(kept[np.append(0, ends[:-1])].tolist(), kept[ends].tolist(), strict=True)]

    def _leftmost(
        self, rank: int, at: np.ndarray, after: np.ndarray, piece_of: np.ndarray | None, queue: RankQueue
    ) -> np.ndarray:
        """Of pairs with one rank, those that merge now; of overlapping ones every other, from the left."""
        if rank in self.early:
            now = np.append(True, np.diff(piece_of[at]) > 0)
            if not now.all():
                queue.push(np.full((~now).sum(), rank), at[~now])
            return at[now]
        overlaps = np.append(False, after[at[:-1]] == at[1:])
        if not overlaps.any():
            return at
        index = np.arange(len(at))
        run_start = np.maximum.accumulate(np.where(overlaps, 0, index))
        return at[(index - run_start) % 2 == 0]

    def encode_many(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as packed 32-bit integers, special tokens read as ordinary text."""
        pieces = [[p.encode("utf-8") for p in self.split(text)] for text in texts]
        known = {p: None for some in pieces for p in some}
        for piece in known:
            whole = self.ranks.get(piece)
            if whole is not None:
                known[piece] = whole.to_bytes(4, "little")
        batch, size = [], 0
        for piece in [*(p for p, ids in known.items() if ids is None), None]:
            if batch and (piece is None or size > _QUEUE_BYTES):
                known.update((p, ids.tobytes()) for p, ids in zip(batch, self.merge(batch), strict=True))
                batch, size = [], 0
            if piece is not None:
                batch.append(piece)
                size += len(piece)
        return [b"".join(map(known.__getitem__, some)) for some in pieces]

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_many([text])[0], "<i4").tolist()

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a rank file with their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _worker_bpe(path: str) -> tuple[ByteBpe, Remembered]:
    bpe = ByteBpe(read_ranks(path))
    return bpe, Remembered(bpe.encode_many)


@lru_cache(maxsize=2)
def _worker_tokens(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _in_parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str]]]:
    """The ids and texts of a batch, few enough at once for their size."""
    start, size, texts = 0, 0, []
    for text in batch.column(1):
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size > _TEXT_CHARS:
            yield batch.column(0).slice(start, len(texts)), texts
            start, size, texts = start + len(texts), 0, []
    if texts:
        yield batch.column(0).slice(start, len(texts)), texts


def encode_documents(
    docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """The id and ``ids`` (array of int) of every row's whole text.

    Null and empty texts have an empty array; repeated rows are encoded each.
    ``ranks_path`` names a rank file that every executor can open.  With
    ``decoded``, the bytes that the ids stand for follow, found in the same pass.
    """
    path = ranks_path or default_ranks_path()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, known = _worker_bpe(path)
        for batch in batches:
            for keys, texts in _in_parts(batch):
                packed = known.encode(texts)
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
                columns = [keys, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)]
                if decoded:
                    columns.append(pa.array([bpe.decode(np.frombuffer(p, "<i4").tolist()) for p in packed], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded"][: len(columns)])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    columns = f"id {kind}, ids array<int>" + ", decoded binary" * decoded
    return source.mapInArrow(encode, columns).withColumnRenamed("id", id_col)


def decode_documents(
    encoded: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """The id, ``ids`` and ``decoded`` (the bytes they stand for) of every row; null ids decode to no bytes."""
    path = ranks_path or default_ranks_path()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _worker_tokens(path).__getitem__
        for batch in batches:
            ids = batch.column(1)
            decoded = pa.array([b"".join(map(token, x.values.to_numpy().tolist())) if x.is_valid else b"" for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, decoded], ["id", "ids", "decoded"])

    source = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(decode, f"id {kind}, ids array<int>, decoded binary").withColumnRenamed("id", id_col)
