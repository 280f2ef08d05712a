"""A Merkle tree over a dataset's documents, and the check of a received copy against it.

Every document is a leaf.  The leaves of a source form a tree of its own, and the
roots of these trees form the tree of the dataset.  A document's proof is the
digests of the nodes beside its way to the root: who knows the root alone can
check one document with it, without the others.

The tree is built a few levels at a time.  A stored node row holds the digests of
the levels below it and the link to the row above, and a recursive query climbs
from all leaves at once, gathering siblings and folding the received document's
digest into the root it leads to.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.work import WorkTables

#: Consecutive nodes that share a parent.
ARITY = 3

#: Levels of the tree in one stored row, and the nodes at the lowest of them.
DEPTH = 3
WIDE = ARITY**DEPTH

#: Bytes of a digest; digests are stored as bytes and hashed as lower-case hex text.
WIDTH = 32

#: What a leaf's digest covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: The number of the tree above all sources; those of the sources are 0 or more.
TOP = -1

#: Leaves that meet one copy of a node row, so that the rows near the root are no hot keys.
SPREAD = 10_000

# Stored steps of a tree are numbered below this, so that step and place make one node number.
STEPS = 64

CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT place, up_tree, up_node, slot, received AS folded, 0 AS step, X'' AS siblings FROM {{leaves}}
  UNION ALL
  SELECT place, next_tree, next_node, next_slot,
    aggregate(way, folded, (below, beside) -> unhex(sha2(lower(hex(concat(beside.left, below, beside.right))), 256))),
    step + 1,
    aggregate(way, X'', (before, beside) -> concat(before, beside.left, beside.right))
  FROM (
    SELECT climb.place, climb.folded, climb.step,
      nodes.up_tree AS next_tree, nodes.up_node AS next_node, nodes.slot AS next_slot,
      transform(transform(nodes.levels, (digests, i) -> struct(digests, climb.slot div array({", ".join(str(ARITY**i) for i in range(DEPTH))})[i] AS at)),
        level -> struct(
          substring(level.digests, {WIDTH} * (level.at - level.at % {ARITY}) + 1, {WIDTH} * (level.at % {ARITY})) AS left,
          substring(level.digests, {WIDTH} * (level.at + 1) + 1, {WIDTH} * ({ARITY - 1} - level.at % {ARITY})) AS right
        )) AS way
    FROM climb JOIN {{nodes}} nodes
      ON nodes.tree = climb.up_tree AND nodes.node = climb.up_node AND nodes.copy = climb.place div {SPREAD}
  )
)
SELECT place, step, siblings, CASE WHEN up_tree IS NULL THEN folded END AS folded FROM climb WHERE step > 0 OR up_tree IS NULL
"""


def digest_text(digest: Column) -> Column:
    """A stored digest as lower-case hex text."""
    return F.lower(F.hex(digest))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of a record: each field as its UTF-8 length, a colon and its value, or ``-`` when null."""
    values = [f.cast("string") for f in fields]
    return _digest(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)))


def _numbered(tables: WorkTables, rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` in order: ``place`` over all, ``tree`` (first place of their group), ``idx`` in it and its ``size``.

    Rows are sorted over all tasks, so a group of any size spreads; only the row
    counts of each task and group are summed up to find where its rows begin.
    """
    in_order = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    sorted_rows = tables.store(
        in_order.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), name
    )
    stretches = sorted_rows.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    parts = stretches.groupBy("part").agg(F.min("first").alias("part_first"), F.sum("n").alias("part_n"))
    parts = parts.withColumn("shift", F.sum("part_n").over(Window.orderBy("part")) - F.col("part_n") - F.col("part_first"))
    whole = Window.partitionBy(group)
    stretches = stretches.join(parts, "part").select(
        F.col(group).alias("_group"),
        F.col("part").alias("_part"),
        F.col("shift").alias("_shift"),
        F.min(F.col("first") + F.col("shift")).over(whole).alias("tree"),
        F.sum("n").over(whole).alias("size"),
    )
    stretches = tables.store(stretches, f"{name}-stretches")
    placed = sorted_rows.join(stretches, F.col(group).eqNullSafe(F.col("_group")) & (F.col("part") == F.col("_part")))
    placed = placed.withColumn("place", F.col("row") + F.col("_shift")).withColumn("idx", F.col("place") - F.col("tree"))
    return placed.drop("_group", "_part", "_shift", "part", "row")


def _parents(digests: Column) -> Column:
    """The digests of the nodes above consecutive ones."""
    run = ARITY * WIDTH
    starts = F.sequence(F.lit(0), F.ceil(F.length(digests) / run).cast("int") - 1)
    return F.aggregate(
        starts, F.lit(b""), lambda done, i: F.concat(done, _digest(digest_text(F.substring(digests, i * run + 1, F.lit(run)))))
    )


def _steps(tables: WorkTables, leaves: DataFrame, name: str) -> list[DataFrame]:
    """The trees over ``leaves``, as rows that each hold the digests of up to ``DEPTH`` levels.

    Gives one table per step up, the leaves first: tree, idx, size, step, digest,
    the levels below and the first and last place of the leaves under them.
    """
    none = F.lit(None).cast("array<binary>")
    made = [leaves.select("tree", "idx", "size", F.lit(0).alias("step"), "digest", none.alias("levels"), "first", "last")]
    while not made[-1].where("size > 1").isEmpty():
        runs = made[-1].where("size > 1").groupBy("tree", F.expr(f"idx div {WIDE}").alias("idx"), "size")
        lowest = F.sort_array(F.collect_list(F.struct(F.col("idx").alias("at"), "digest")))["digest"]
        above = runs.agg(
            F.aggregate(lowest, F.lit(b""), lambda a, b: F.concat(a, b)).alias("level0"), F.min("first").alias("first"), F.max("last").alias("last")
        )
        for i in range(1, DEPTH):
            above = above.withColumn(f"level{i}", F.when(F.col("size") > ARITY**i, _parents(F.col(f"level{i - 1}"))))
        levels = [F.col(f"level{i}") for i in range(DEPTH)]
        above = above.select(
            "tree",
            "idx",
            F.expr(f"(size + {WIDE - 1}) div {WIDE}").alias("size"),
            F.lit(len(made)).alias("step"),
            _parents(F.coalesce(*reversed(levels))).alias("digest"),
            F.array_compact(F.array(*levels)).alias("levels"),
            "first",
            "last",
        )
        made.append(tables.store(above, f"{name}-{len(made)}"))
    return made


def _linked(nodes: DataFrame, place: Column, tree: Column, step: Column) -> DataFrame:
    """``nodes`` with the tree and number of the row above them and their slot in it."""
    return nodes.withColumns(
        {
            "up_tree": tree.cast("long"),
            "up_node": F.floor(place / WIDE) * STEPS + step + 1,
            "slot": (place % WIDE).cast("int"),
        }
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


@contextmanager
def _any_row_count(spark: SparkSession) -> Iterator[None]:
    """Recursive queries may return as many rows as there are; Spark stops them at a million by default."""
    key = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "-1")
    try:
        yield
    finally:
        spark.conf.set(key, before) if before is not None else spark.conf.unset(key)


def verify_received(docs: DataFrame, received_col: str = "received_text") -> DataFrame:
    """One row per document: its proof, and whether its received text leads to the dataset's root.

    ``docs`` has the columns of ``FIELDS`` and the text as received.  Returns
    ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``proof_sha256``
    (of all sibling digests on the way up, left to right), ``folded_root`` (what
    the received text leads to) and ``verified``.

    Sources are ordered by name, null first; a source's leaves by id, rows that
    repeat an id by their digest.  A source of one document has that leaf as its
    root.  Rows without an id come first.  An empty table gives no rows.

    A source may hold any share of the documents: leaves are numbered by a sort
    over all tasks, and each climb step is a join of all leaves with the nodes
    above them, of which those near the root are stored in copies.  Texts are
    read once and never moved.
    """
    spark, tables = docs.sparkSession, WorkTables(docs.sparkSession, "merkle")
    text, received = F.col(FIELDS[-1]), F.col(received_col)
    leaf = leaf_digest([F.col(f) for f in FIELDS])
    copy = leaf_digest([*(F.col(f) for f in FIELDS[:-1]), received])
    digests = docs.select("doc_id", "source", leaf.alias("digest"), F.when(~text.eqNullSafe(received), copy).alias("changed"))
    digests = tables.store(digests, "digests")  # sorting samples its input first, which would read the texts twice
    leaves = _numbered(tables, digests, "source", ["doc_id", "digest"], "leaves")
    tables.drop("digests")
    if leaves.isEmpty():
        none = F.lit(None).cast("string")
        return leaves.select(
            "doc_id", *(none.alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")), F.lit(False).alias("verified")
        )

    steps = _steps(tables, leaves.withColumns({"first": F.col("place"), "last": F.col("place")}), "step")
    subroots = _union(steps).where("size = 1").select(F.col("tree").alias("own_tree"), F.col("step").alias("own_step"), "digest", "levels", "first", "last")
    subroots = _numbered(tables, subroots.withColumn("all", F.lit(0)), "all", ["own_tree"], "sources").withColumn("tree", F.lit(TOP).cast("long"))
    top = _steps(tables, subroots, "top")
    root = bytes(top[-1].where("size = 1").first()["digest"])

    # the row above a subroot stands in the tree of the sources; the root has none
    own, to_top = F.col("tree"), F.when(F.col("size") > 1, F.lit(TOP))
    inner = [_linked(x.where("size > 1"), F.col("idx"), own, F.col("step")) for x in steps[1:] + top[1:]]
    ends = _linked(subroots.where("own_step > 0"), F.col("idx"), to_top, F.lit(0))
    inner.append(ends.withColumns({"tree": F.col("own_tree"), "idx": F.lit(0), "step": F.col("own_step")}))
    inner.append(_linked(top[-1].where("step > 0"), F.col("idx"), F.lit(None), F.col("step")))
    copies = F.explode(F.sequence(F.floor(F.col("first") / SPREAD), F.floor(F.col("last") / SPREAD)))
    number = (F.col("idx") * STEPS + F.col("step")).alias("node")
    nodes = tables.store(_union([x.select("tree", number, copies.alias("copy"), "levels", "up_tree", "up_node", "slot") for x in inner]), "nodes")

    sources = subroots.select(
        F.col("own_tree").alias("tree"), F.col("digest").alias("subroot"), F.col("idx").alias("source_idx"), F.col("size").alias("n_sources")
    )
    placed, alone = leaves.join(sources, "tree"), F.col("size") == 1
    way_up = F.when(~alone, own).when(F.col("n_sources") > 1, F.lit(TOP))
    placed = _linked(placed, F.when(alone, F.col("source_idx")).otherwise(F.col("idx")), way_up, F.lit(0))
    starts = placed.select("place", "up_tree", "up_node", "slot", F.coalesce("changed", "digest").alias("received"))
    with _any_row_count(spark):
        climbed = tables.store(spark.sql(CLIMB, leaves=starts, nodes=nodes), "climb")

    way = F.sort_array(F.collect_list(F.struct("step", "siblings")))["siblings"]
    ways = climbed.groupBy("place").agg(way.alias("way"), F.max("folded").alias("folded"))
    proof = F.sha2(digest_text(F.aggregate("way", F.lit(b""), lambda a, b: F.concat(a, b))), 256)
    return placed.select("place", "doc_id", "digest", "subroot").join(ways, "place").select(
        "doc_id",
        digest_text(F.col("digest")).alias("leaf"),
        digest_text(F.col("subroot")).alias("subroot"),
        F.lit(root.hex()).alias("root"),
        proof.alias("proof_sha256"),
        digest_text(F.col("folded")).alias("folded_root"),
        (F.col("folded") == F.lit(root)).alias("verified"),
    )
