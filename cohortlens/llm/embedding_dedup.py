"""Near-duplicate embeddings through an inverted multi-index.

Vectors are cut in half and each half is quantised by a codebook of its own; the
pairs of codewords are the cells of a grid, so two small codebooks make a fine
partition.  A vector's neighbours are searched in the cells nearest to it, taken
in order of summed distance, until the cells hold the wanted share of neighbours.
That stopping distance is measured once, on vectors moved as far as a link
allows.  Every pair found is verified by its cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.work import WorkTables

#: Vectors that the codebooks and the stopping distance are fitted to, at most.
SAMPLE = 20_000
#: Codewords in the codebook of each half.
CODEWORDS = 32
#: Share of neighbours whose cell a search must reach.
RECALL = 0.995
#: Vectors of one cell that are compared with one block of searching vectors at a time.
BLOCK = 2048


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of the two halves and the summed distance at which a search stops."""

    first: np.ndarray
    second: np.ndarray
    reach: float

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each vector's halves to the codewords, less the nearest one's."""
        half = self.first.shape[1]
        out = []
        for part, book in ((vectors[:, :half], self.first), (vectors[:, half:], self.second)):
            far = (part**2).sum(1)[:, None] - 2 * part @ book.T + (book**2).sum(1)
            out.append(far - far.min(1, keepdims=True))
        return out[0], out[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        one, two = self.distances(vectors)
        return one.argmin(1) * len(self.second) + two.argmin(1)


def nearest_cells(one: np.ndarray, two: np.ndarray, reach: float) -> list[int]:
    """Multi-sequence traversal: grid cells by rising sum of both halves' distances, up to ``reach``."""
    order_one, order_two = np.argsort(one, kind="stable"), np.argsort(two, kind="stable")
    a, b = one[order_one].tolist(), two[order_two].tolist()
    rows, columns, width = order_one.tolist(), order_two.tolist(), len(two)
    queue, out, depth = [(a[0] + b[0], 0, 0)], [], [0] * (len(a) + 1)
    while queue and queue[0][0] <= reach:
        far, i, j = heappop(queue)
        out.append(rows[i] * width + columns[j])
        depth[i] = j + 1
        if i + 1 < len(a) and depth[i + 1] == j:
            heappush(queue, (a[i + 1] + b[j], i + 1, j))
        if j + 1 < width and (i == 0 or depth[i - 1] > j + 1):
            heappush(queue, (a[i] + b[j + 1], i, j + 1))
    return out


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Plain k-means; a codeword that loses all its points moves to a random one."""
    book = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(15):
        nearest = ((book**2).sum(1) - 2 * points @ book.T).argmin(1)
        counts = np.bincount(nearest, minlength=len(book))
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, points)
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], points[rng.integers(len(points), size=len(book))])
    return book


def fit_index(sample: np.ndarray, cosine: float, recall: float = RECALL, codewords: int = CODEWORDS) -> MultiIndex:
    """Codebooks of unit vectors, and the reach that finds ``recall`` of neighbours at the least cosine."""
    rng = np.random.default_rng(7)
    half = max(1, sample.shape[1] // 2)
    index = MultiIndex(_codebook(sample[:, :half], codewords, rng), _codebook(sample[:, half:], codewords, rng), 0.0)
    noise = rng.normal(size=sample.shape)
    noise -= (noise * sample).sum(1, keepdims=True) * sample
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    one, two = index.distances(cosine * sample + np.sqrt(1 - cosine**2) * noise)
    row, column = np.divmod(index.cells(sample), len(index.second))
    at = np.arange(len(sample))
    return MultiIndex(index.first, index.second, float(np.quantile(one[at, row] + two[at, column], recall)))


def _unit(embeddings: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, and whether each has a direction."""
    width = max((len(e) for e in embeddings if e is not None), default=0)
    rows = np.full((len(embeddings), width), np.nan)
    for i, e in enumerate(embeddings):
        if e is not None and len(e) == width:
            rows[i] = np.array(e, dtype=float)
    scale = np.abs(rows).max(axis=1, keepdims=True, initial=0)
    with np.errstate(all="ignore"):
        rows = rows / scale
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows, np.isfinite(rows).all(axis=1) & (width > 0)


def _stars(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join the vectors of a comparison as its pairs do, one for each vector at most."""
    used_left, used_right = near.any(1), near.any(0)
    near, left, right = near[used_left][:, used_right], left[used_left], right[used_right]
    label = left.copy()
    while len(left):
        across = np.where(near, label[:, None], np.iinfo(np.int64).max).min(0)
        across = np.minimum(across, right)
        following = np.minimum(label, np.where(near, across[None, :], np.iinfo(np.int64).max).min(1))
        if (following == label).all():
            yield from zip(left.tolist(), label.tolist(), strict=True)
            yield from zip(right.tolist(), across.tolist(), strict=True)
            return
        label = following


def similar_embeddings(
    vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per distinct id and vector: the id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts other rows with a cosine of at least ``cosine``;
    ``component_id`` is the smallest id reachable over links, and that row is
    kept.  Vectors that are null, zero or hold null or non-finite components link
    with nothing.  All vectors that can link must have one length; others count
    as null.  Rows that repeat an id with its vector are one row.
    """
    spark = vectors.sparkSession
    tables = WorkTables(spark, "embeddings")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).dropDuplicates(["id", "v"])
    widths = rows.where("v IS NOT NULL").groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    width = widths[0]["width"] if widths else 0
    usable = (F.size("v") == width) & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = usable & F.exists("v", lambda x: x != 0)
    rows = tables.store(rows.select("id", F.when(usable, F.col("v").cast("array<double>")).alias("v")), "rows")

    #: Equal vectors search once, for all of them.
    distinct = rows.where("v IS NOT NULL").groupBy("v").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    distinct = tables.store(distinct, "distinct")
    sample = distinct.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("v").toPandas()["v"]
    if len(sample):
        links = tables.store(_search(distinct, fit_index(_unit(sample)[0], cosine), cosine), "found")
        degree = links.where("other IS NULL").groupBy("node").agg(F.sum("links").alias("links"))
        edges = links.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b"))
        found = connected_components(edges, tables)
        named = distinct.join(degree, "node", "left").join(found, "node", "left").select(
            "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
        )
    else:
        named = distinct.select("v", F.lit(0).cast("long").alias("n_links"), F.col("node").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(tables.store(named, "named"), "v", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def _search(distinct: DataFrame, index: MultiIndex, cosine: float) -> DataFrame:
    """``node``, ``links`` (rows linked with it in one cell) and ``node``, ``other`` (links that join components).

    Every vector lies in its own cell and searches the cells within reach.  A
    pair that both of its vectors reach is counted by the one with the smaller
    id, so nothing has to be compared afterwards.  Cells are cut into blocks, and
    each block meets every searching vector of its cell in a task of its own, so
    a crowded cell is spread over many tasks.
    """

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"cell": index.cells(_unit(batch["v"])[0])})

    sizes = distinct.select("v").mapInPandas(cells, "cell long").groupBy("cell").count().collect()
    blocks = np.ones(len(index.first) * len(index.second), np.int64)  # bounded by the grid, whatever the input
    for row in sizes:
        blocks[row["cell"]] = -(-row["count"] // BLOCK)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                yield dealt(batch.iloc[at : at + BLOCK])

    def dealt(batch: pd.DataFrame) -> pd.DataFrame:
        """A row for every vector in its cell, and one in each cell that it searches."""
        unit, nodes = _unit(batch["v"])[0], batch["node"].to_numpy()
        one, two = index.distances(unit)
        reached = [nearest_cells(a, b, index.reach) for a, b in zip(one, two, strict=True)]
        at = np.concatenate((np.arange(len(batch)), np.repeat(np.arange(len(batch)), [len(r) for r in reached])))
        cell = np.concatenate([index.cells(unit), *reached]).astype(np.int64)
        searches = np.arange(len(at)) >= len(batch)
        times = blocks[cell]
        own = np.repeat(nodes[at] % times, times)  # the part of its cell that a vector belongs to
        other = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        at, cell, searches = (np.repeat(x, times) for x in (at, cell, searches))
        return pd.DataFrame(
            {
                "cell": cell,
                "block": np.where(searches, other, own),
                "part": np.where(searches, own, other),
                "searches": searches,
                "node": nodes[at],
                "copies": batch["copies"].to_numpy()[at],
                "u": np.array([*(u.tobytes() for u in unit), None], dtype=object)[at],
            }
        )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        members, searching = rows[~rows["searches"]], rows[rows["searches"]]
        counts: dict[int, int] = {}
        edges: list[tuple[int, int]] = []
        if len(members) and len(searching):
            x = np.frombuffer(b"".join(members["u"]), float).reshape(len(members), -1)
            ids, copies = members["node"].to_numpy(), members["copies"].to_numpy()
            member_one, member_two = index.distances(x)
            for at in range(0, len(searching), BLOCK):
                some = searching.iloc[at : at + BLOCK]
                q = np.frombuffer(b"".join(some["u"]), float).reshape(len(some), -1)
                own, own_copies = some["node"].to_numpy(), some["copies"].to_numpy()
                near = (q @ x.T >= cosine) & (own[:, None] != ids)
                i, j = np.nonzero(near & (own[:, None] > ids))
                row, column = np.divmod(index.cells(q), len(index.second))
                also = member_one[j, row[i]] + member_two[j, column[i]] <= index.reach
                near[i[also], j[also]] = False
                for nodes, n in ((own, near @ copies), (ids, own_copies @ near)):
                    for k in np.flatnonzero(n):
                        counts[int(nodes[k])] = counts.get(int(nodes[k]), 0) + int(n[k])
                edges += [e for e in _stars(near, own, ids) if e[0] != e[1]]
        nodes = [*counts, *(a for a, _ in edges)]
        return pd.DataFrame(
            {
                "node": pd.Series(nodes, dtype="Int64"),
                "links": pd.Series([*counts.values(), *[None] * len(edges)], dtype="Int64"),
                "other": pd.Series([*[None] * len(counts), *(b for _, b in edges)], dtype="Int64"),
            }
        )

    columns = "cell long, block long, part long, searches boolean, node long, copies long, u binary"
    compared = distinct.mapInPandas(deal, columns).groupBy("cell", "block", "part")
    return compared.applyInPandas(compare, "node long, links long, other long")
