"""Passages that documents repeat from earlier ones, found and cut out by the byte.

A byte goes if a string of ``length`` bytes over it also starts in a document with
a smaller id.  Suffix arrays find these strings.  So that all places of a string
meet in one array without moving every suffix, the strings are dealt out by an
anchor: the rarest short piece in them, by a table of how common the pieces of the
whole corpus are, and of equally rare ones that with the smallest hash.  It is the
same wherever the string stands, and a phrase that very many documents use is no
anchor where rarer words stand beside it.

1. The pieces of all texts are counted by parts of their hashes.
2. Every document's anchors are hashed; those that only one document has are done.
3. The stretches around shared anchors go to the shard of their anchor.  A shard
   sorts its suffixes by induced sorting and compares each with the one before it.
4. The stretches found in smaller documents are cut out of the texts.

Stretches that are equal within one task are settled there, and one goes on, so a
passage in very many documents costs one stretch per task.  A task sends the
stretches for one shard as one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.suffix_array import suffix_array

#: Bytes of an anchor; shorter ones are more often shared by chance, longer ones more numerous.
ANCHOR = 16
#: Bytes of text that one group of hashes and one shard of stretches come from, about.
_HASH_GROUP = 32_000_000
_SHARD = 3_000_000
#: Bytes of text handled at once in a task.
_CHUNK = 2_500_000
#: Bytes of text for each counter of pieces, about, and the least and most counters, as powers of two.
_COUNTED = 30_000
_COUNTERS = (20, 24)
#: Bits of a hash's order that tell how common its piece is.
_LEVEL_BITS = 3

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from each position, by doubling."""
    with np.errstate(over="ignore"):
        power, size, hashed, at, out = _BASE, 1, data.astype(np.uint64) + np.uint64(1), 0, None
        while width:
            if width & 1:
                part = hashed[at:]
                out = part if out is None else out[: len(part)] * power + part[: len(out)]
                at += size
            width >>= 1
            if width:
                hashed = hashed[: len(hashed) - size] * power + hashed[size:]
                power, size = power * power, size * 2
        out = (out ^ (out >> np.uint64(31))) * _MIX
        return out ^ (out >> np.uint64(29))


def _counter(hashes: np.ndarray, counters: int) -> np.ndarray:
    """The counter that each hash falls to; their number is a power of two."""
    return (hashes & np.uint64(counters - 1)).astype(np.int64)


def commonness(docs: DataFrame, total: int) -> np.ndarray:
    """For every counter, how common its pieces of ``ANCHOR`` bytes are: 0 up to four times the mean, then 1 more for each doubling.

    A task reports its counters that are well above its own mean, so a common piece is
    missed at most where it is rare.  Less than a quarter of the counters, whose number
    is bounded, can be above four times the mean; these come to the driver.
    """
    least, most = _COUNTERS
    counters = 1 << min(max((total // _COUNTED).bit_length(), least), most)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(counters, np.int32)
        for batch in batches:
            for _, texts in _chunks(batch):
                joined = b"".join(texts)
                for at in range(0, len(joined) - ANCHOR + 1, _CHUNK):
                    part = np.frombuffer(joined[at : at + _CHUNK + ANCHOR - 1], np.uint8)
                    seen += np.bincount(_counter(_window_hashes(part, ANCHOR), counters), minlength=counters).astype(np.int32)
        above = np.flatnonzero(seen > 2 * seen.mean() + 3)
        yield pa.RecordBatch.from_arrays([pa.array(above, pa.int64()), pa.array(seen[above], pa.int64())], ["counter", "n"])

    mean = total / counters
    sums = docs.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    common = sums.where(F.col("n") >= 4 * mean).toArrow()
    levels = np.zeros(counters, np.uint8)
    times = common["n"].to_numpy() / max(mean, 1e-9)
    levels[common["counter"].to_numpy()] = np.clip(np.log2(times) - 1, 0, (1 << _LEVEL_BITS) - 1)
    return levels


def stretches(texts: list[bytes], length: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a list of texts: text number, anchor hash, first string's start, number of strings.

    Each string of ``length`` bytes belongs to one anchor; the strings of an
    anchor start one after the other.  ``common`` is a table by :func:`commonness`.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none.astype(np.uint64), none, none
    hashes = _window_hashes(data, ANCHOR)
    span = length - ANCHOR + 1
    low = np.uint64((1 << 24) - 1)  # positions within a chunk, so that equal hashes take the first place
    level = common[_counter(hashes, len(common))].astype(np.uint64) << np.uint64(64 - _LEVEL_BITS)
    least = ((level | hashes >> np.uint64(_LEVEL_BITS)) & ~low) | np.arange(len(hashes), dtype=np.uint64)
    done = 1
    while done < span:
        step = min(done, span - done)
        least = np.minimum(least[: len(least) - step], least[step:])
        done += step
    counts = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    anchor = (least[begins[text] + start] & low).astype(np.int64)
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))[: len(anchor)])
    return text[first], hashes[anchor[first]], start[first], np.diff(np.append(first, len(anchor)))


def _packed_ids(ids: np.ndarray) -> bytes:
    """Ids in rising order as the first one and the steps between them, each in as few bytes as the widest takes."""
    steps = np.diff(ids.astype(np.uint64))
    narrow = steps.astype(np.min_scalar_type(steps.max(initial=0)))
    return ids[:1].astype("<i8").tobytes() + bytes([narrow.itemsize]) + narrow.tobytes()


def _packed(places: np.ndarray) -> bytes:
    """Places in texts, which are shorter than 4 GB."""
    return places.astype("<u4").tobytes()


def _unpacked_ids(packed: bytes) -> np.ndarray:
    if len(packed) < 9:
        return np.zeros(0, np.int64)
    steps = np.frombuffer(packed, f"<u{packed[8]}", offset=9).astype(np.uint64)
    return np.cumsum(np.append(np.frombuffer(packed[:8], "<u8"), steps), dtype=np.uint64).view(np.int64)


def _chunks(batch: pa.RecordBatch, column: int = 1) -> Iterator[tuple[list[int], list[bytes]]]:
    """Row numbers and UTF-8 texts in chunks of bounded size; a text longer than a chunk is cut by the caller."""
    rows, texts, size = [], [], 0
    for i, text in enumerate(batch.column(column)):
        raw = text.as_buffer().to_pybytes() if text.is_valid else b""
        if texts and size + len(raw) > _CHUNK:
            yield rows, texts
            rows, texts, size = [], [], 0
        rows.append(i)
        texts.append(raw)
        size += len(raw)
    if texts:
        yield rows, texts


def _pieces(texts: list[bytes], length: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`stretches` for texts of any length: long ones are cut with an overlap that loses no string."""
    numbers, offsets, parts = [], [], []
    for i, text in enumerate(texts):
        for at in range(0, max(len(text) - length + 1, 1), _CHUNK):
            numbers.append(i)
            offsets.append(at)
            parts.append(text[at : at + _CHUNK + length - 1])
    found = []
    group, size, begin = [], 0, 0
    for k, part in enumerate([*parts, None]):
        if group and (part is None or size + len(part) > 2 * _CHUNK):
            text, anchor, start, count = stretches(group, length, common)
            found.append((np.array(numbers)[begin + text], anchor, np.array(offsets)[begin + text] + start, count))
            group, size, begin = [], 0, k
        if part is not None:
            group.append(part)
            size += len(part)
    return tuple(np.concatenate(columns) for columns in zip(*found, strict=True))


def _shared_anchors(docs: DataFrame, length: int, total: int, common: np.ndarray) -> DataFrame:
    """``id``, ``anchors``: the hashes of each document's anchors that another document has too.

    32 bits of a hash are compared within a group that other bits choose.  Anchors
    that share them by chance only add stretches for the suffix arrays to refute.
    """
    groups = max(1, -(-total // _HASH_GROUP))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, texts in _chunks(batch):
                text, anchor, _, _ = _pieces(texts, length, common)
                order = np.lexsort((text, anchor))
                text, anchor = text[order], anchor[order]
                new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))[: len(text)]
                text, anchor = text[new], anchor[new]
                first = np.append(True, anchor[1:] != anchor[:-1])[: len(text)]
                shared = ~first
                shared[:-1] |= ~first[1:]
                doc = ids[np.array(rows)[text]].astype(np.int64)
                group = (anchor % np.uint64(groups)).astype(np.int64)
                # those known here pass the next step as they are; the first of each still tells the others
                known = np.flatnonzero(shared)[np.argsort(doc[shared], kind="stable")]
                out = [(-1 - int(ids[rows[0]] or 0) % groups, doc[known], anchor[known])]
                doc, anchor, group = doc[first], anchor[first], group[first]
                order = np.lexsort((doc, group))
                cuts = np.searchsorted(group[order], np.arange(groups + 1))
                out += [(g, doc[order[i:j]], anchor[order[i:j]]) for g, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)) if i < j]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([g for g, _, _ in out], pa.int64()),
                        pa.array([_packed_ids(d) for _, d, _ in out], pa.binary()),
                        pa.array([(a >> np.uint64(32)).astype("<u4").tobytes() for _, _, a in out], pa.binary()),
                    ],
                    ["grp", "docs", "anchors"],
                )

    def unpacked(docs: pa.Array, anchors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        doc = np.concatenate([np.zeros(0, np.int64), *map(_unpacked_ids, docs)])
        anchor = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(a, "<u4") for a in anchors)]).astype(np.int64)
        return doc, anchor

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        doc, anchor = unpacked(group["docs"], group["anchors"])
        if group["grp"].iloc[0] < 0:
            return pd.DataFrame({"id": doc, "anchor": anchor})
        order = np.argsort(anchor, kind="stable")
        equal = anchor[order][1:] == anchor[order][:-1]
        shared = np.zeros(len(order), bool)
        shared[1:] |= equal
        shared[:-1] |= equal
        return pd.DataFrame({"id": doc[order[shared]], "anchor": anchor[order[shared]]})

    packed = docs.mapInArrow(hashed, "grp long, docs binary, anchors binary")
    shared = packed.groupBy("grp").applyInPandas(meet, "id long, anchor long")
    return shared.groupBy("id").agg(F.collect_set("anchor").alias("anchors"))


def _words(data: np.ndarray, most: int) -> tuple[int, np.ndarray]:
    """Up to eight bytes, but no more than ``most``, from each position as one number, and how many they are."""
    width, words = 1, data.astype(np.uint64)
    while width < 8 and 2 * width <= most:
        words = words[: len(words) - width] << np.uint64(8 * width) | words[width:]
        width *= 2
    return width, words


def _earlier(doc: np.ndarray, count: np.ndarray, texts: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """(stretch, first string, end) of the runs of strings that a smaller document in the shard has too."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    owner = np.full(len(data), -1, np.int64)
    at = np.repeat(begins - np.cumsum(count) + count, count) + np.arange(count.sum())
    owner[at] = np.repeat(np.arange(len(texts)), count)
    order = suffix_array(data, length)
    order = order[owner[order] >= 0]
    previous = np.full(len(data), -1, np.int64)  # the suffix before each one, by place in the text
    previous[order[1:]] = order[:-1]
    open_at = at[previous[at] >= 0]
    same = np.zeros(len(data), bool)
    width, words = _words(data, length)
    before = previous[open_at]
    for offset in [*range(0, length - width, width), length - width]:  # permuted common prefixes, as far as they matter
        equal = words[open_at + offset] == words[before + offset]
        open_at, before = open_at[equal], before[equal]
    same[open_at] = True
    starts = np.flatnonzero(~same[order])
    least = np.minimum.reduceat(doc[owner[order]], starts)
    least = np.repeat(least, np.diff(np.append(starts, len(order))))
    covered = np.zeros(len(data) + 1, bool)
    covered[order] = least < doc[owner[order]]
    edges = np.flatnonzero(covered[at] & ~(np.append(False, covered[at][:-1]) & np.append(False, owner[at][1:] == owner[at][:-1])))
    lasts = np.flatnonzero(covered[at] & ~(np.append(covered[at][1:], False) & np.append(owner[at][1:] == owner[at][:-1], False)))
    which = owner[at[edges]]
    return list(zip(which.tolist(), (at[edges] - begins[which]).tolist(), (at[lasts] - begins[which] + 1).tolist(), strict=True))


def _repeats(docs: DataFrame, length: int, total: int) -> DataFrame:
    """``id``, ``start``, ``end`` of stretches of bytes that are repeated from smaller documents."""
    shards = max(1, -(-total // _SHARD))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, texts in _chunks(batch):
                text, anchor, start, count = _pieces(texts, length, common)
                low = (anchor >> np.uint64(32)).astype(np.int64)
                keep = np.zeros(len(text), bool)
                ends = np.searchsorted(text, np.arange(len(texts) + 1))
                for i, row in enumerate(rows):
                    part = slice(ends[i], ends[i + 1])
                    keep[part] = np.isin(low[part], batch.column(2)[row].values.to_numpy())
                which = np.flatnonzero(keep)
                doc = ids[np.array(rows)[text[which]]].astype(np.int64)
                order = np.argsort(doc, kind="stable")
                which, doc = which[order], doc[order]
                begin, end = start[which], start[which] + count[which] + length - 1
                stretches = [texts[t][i:j] for t, i, j in zip(text[which].tolist(), begin.tolist(), end.tolist(), strict=True)]
                first: dict[bytes, int] = {}
                owner = np.fromiter((first.setdefault(x, k) for k, x in enumerate(stretches)), np.int64, len(stretches))
                known = doc[owner] != doc
                out = []
                if known.any():  # repeats that follow one another are one
                    begins, ends, of = begin[known], end[known], text[which[known]]
                    new = np.append(True, (of[1:] != of[:-1]) | (begins[1:] > ends[:-1]))
                    last = np.append(new[1:], True)
                    out.append((-1 - int(doc[0]) % shards, _packed_ids(doc[known][new]), _packed(begins[new]), _packed(ends[last]), None))
                sent = np.flatnonzero(~known)
                shard = low[which[sent]] % shards
                order = np.argsort(shard, kind="stable")
                sent, shard = sent[order], shard[order]
                cuts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])[: len(shard)]).tolist()
                for i, j in zip(cuts, [*cuts[1:], len(shard)], strict=True):
                    part = sent[i:j]
                    joined = b"".join([stretches[k] for k in part.tolist()])
                    out.append((int(shard[i]), _packed_ids(doc[part]), _packed(begin[part]), _packed(end[part]), joined))
                if out:
                    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
                    columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["shard", "docs", "starts", "ends", "stretches"])

    def settle(shard: pd.DataFrame) -> pd.DataFrame:
        ids = np.concatenate([_unpacked_ids(x) for x in shard["docs"]])
        start, end = (np.frombuffer(b"".join(shard[c]), "<u4").astype(np.int64) for c in ("starts", "ends"))
        if shard["shard"].iloc[0] < 0:
            return pd.DataFrame({"id": ids, "start": start, "end": end})
        # equal stretches are sorted once, for the smallest document that has them
        joined, cuts = b"".join(shard["stretches"]), np.cumsum(end - start).tolist()
        which, stretches = pd.factorize(np.array([joined[i:j] for i, j in zip([0, *cuts[:-1]], cuts, strict=True)], object))
        least = np.full(len(stretches), np.iinfo(np.int64).max)
        np.minimum.at(least, which, ids)
        count = np.fromiter(map(len, stretches), np.int64, len(stretches)) - length + 1
        later = ids > least[which]
        whole = pd.DataFrame({"id": ids[later], "start": start[later], "end": end[later]})
        found = pd.DataFrame(_earlier(least, count, list(stretches), length), columns=["which", "low", "high"], dtype="int64")
        part = pd.DataFrame({"which": which[~later], "id": ids[~later], "start": start[~later]}).merge(found, on="which")
        part["end"] = part["start"] + part["high"] + length - 1
        part["start"] += part["low"]
        return pd.concat((whole, part[["id", "start", "end"]]))

    common = commonness(docs, total)
    shared = _shared_anchors(docs, length, total, common)
    rows = docs.join(shared.hint("merge"), "id").mapInArrow(around, "shard long, docs binary, starts binary, ends binary, stretches binary")
    return rows.groupBy("shard").applyInPandas(settle, "id long, start long, end long")


def cut_text(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """A text without the given stretches, and how many runs of bytes that removes."""
    parts, at, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not runs:
            parts.append(text[at:start])
            runs += 1
        at = max(at, end)
    return b"".join(parts) + text[at:], runs


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Texts are UTF-8 bytes and null ones are empty; strings never span documents
    and are judged on the input.  A string repeated within one document stays.
    Ids are integers; rows without one are returned whole.  Rows that repeat an id
    count as one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    named, unnamed = texts.where("id IS NOT NULL"), texts.where("id IS NULL")
    spans = _repeats(named, length, total).groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                kept, runs = cut_text(raw, [(s["start"], s["end"]) for s in spans or ()])
                rows.append((kept, len(raw), len(raw) - len(kept), runs))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "kept", "n_bytes", "n_removed", "n_spans"])

    # the texts are joined by id twice in one plan, so Spark shuffles them once
    result = named.join(spans.hint("merge"), "id", "left")
    result = result.union(unnamed.withColumn("spans", F.lit(None).cast(result.schema["spans"].dataType)))
    return result.mapInArrow(cut, "id long, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("id", id_col)
