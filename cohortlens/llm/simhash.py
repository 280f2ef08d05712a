"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, and documents link when few of them differ.  Cut into
k // 2 + 1 segments, two fingerprints that differ in at most k bits have a
segment that differs in at most one bit.  So each fingerprint is indexed by its
segments with one bit left out at a time: two segments that differ in at most
one bit share such a variant, an equality join finds the pair, and the whole
fingerprints verify it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.work import WorkTables

BITS = 64
SEED = 42

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Shingles whose bits are counted at once, which bounds the memory for one long text.
_BLOCK = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z is lower-cased; words are runs without ASCII white space.  A bit is set
    if it is set in over half of the shingles' hashes, repeats included.  Fewer
    words than a shingle takes are one shingle; no words give zero.
    """
    parts = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words, len(parts))
    starts, ends = starts[: len(parts) - size + 1], ends[size - 1 :]
    counts, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), _BLOCK):
        spans = zip(starts[at : at + _BLOCK].tolist(), ends[at : at + _BLOCK].tolist(), strict=True)
        hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fp`` for every row."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col)).alias("fp"))


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the segments, of which one differs in at most one bit."""
    count = max_bits // 2 + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:], strict=False)]


def _mask(low: int, width: int) -> int:
    """The bits of a segment as a signed 64-bit integer."""
    return int(np.uint64(((1 << width) - 1) << low).astype(np.int64))


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of ``node`` whose fingerprints ``fp`` differ in at most ``max_bits`` bits, each once.

    A pair can share many variants.  It is taken from one of them only: in the
    first segment that differs in at most one bit, at that bit, or at the
    segment's first bit where it doesn't differ.

    The index has 64 rows for each fingerprint.  Spark estimates its size without
    them and would broadcast it, so the join asks for a merge join.
    """
    cuts = segments(max_bits)
    variants = F.array(
        *(
            F.struct(
                F.lit(bit).alias("bit"),
                F.col("fp").bitwiseAND(F.lit(_mask(low, width) & ~_mask(bit, 1))).alias("key"),
            )
            for low, width in cuts
            for bit in range(low, low + width)
        )
    )
    index = distinct.select("node", "fp", F.inline(variants))
    a, b = index.alias("a"), index.alias("b")
    differing = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    at = F.lit(False)
    earlier = F.lit(True)
    for low, width in cuts:
        within = differing.bitwiseAND(F.lit(_mask(low, width)))
        here = F.col("a.bit").between(low, low + width - 1)
        own_bit = (within != 0) | (F.col("a.bit") == low)
        at = at | (earlier & here & own_bit)
        earlier = earlier & (F.bit_count(within) > 1)
    return a.join(
        b.hint("merge"),
        (F.col("a.bit") == F.col("b.bit"))
        & (F.col("a.key") == F.col("b.key"))
        & (F.col("a.node") < F.col("b.node"))
        & (F.bit_count(differing) <= max_bits)
        & at,
    ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def simhash_groups(
    docs: DataFrame, words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: the id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Documents with one fingerprint are one node, so copies never meet
    in pairs.  Null and empty texts have fingerprint zero and link like others.
    Repeated rows are returned as often as they occur.  A fingerprint that only
    rows without an id have links with nothing and has a null component.
    """
    tables = WorkTables(docs.sparkSession, "simhash")
    rows = tables.store(with_fingerprints(docs, words, id_col, text_col), "fingerprints")
    distinct = tables.store(rows.groupBy("fp").agg(F.min("id").alias("node")), "distinct")
    found = connected_components(fingerprint_links(distinct, max_bits), tables)
    named = distinct.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component"))
    return rows.join(tables.store(named, "components"), "fp").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
