"""Mixing the sources of a corpus to target weights by a low-discrepancy schedule.

A training mix is a sequence of slots, each of the same number of words.  Slot
``i`` is mapped to the i-th van der Corput point (its binary digits reversed
behind the point); the sources divide the unit interval by their shares of the
mix, and the source whose part holds the point fills the slot.  These points
spread evenly at every length, so each stretch of the mix has nearly the shares
of the whole, and a rerun gives the same mix.

The slots of a source are ranked, and the k-th one takes the k-th block of the
source's shuffled documents.  The blocks go round: a source that is wanted more
than once starts again with its first document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.work import WorkTables

#: What a text's size counts: runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: The sources' weights in the order of their names, repeating.
WEIGHTS = (5, 2, 1)

#: Words of the mix for each word of the documents.
SHARE = 1.5

#: How often a source may be gone through.
REPEATS = 2

#: Words of a slot.
BLOCK = 1024

#: Slots or documents that one task ranks together.
CHUNK = 10_000

# Binary digits of a point.
_BITS = 48


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """Words that the mix takes of each source (``target``), with the source's number in the order of names.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources take
    the weights in the order of their names (by code point, null last) and divide
    the mix by them.  A source stops at ``repeats`` times its own size, and the
    others divide what it leaves by their weights.

    So a target is the lesser of this limit and the weight times a level that all
    share.  With sources sorted by limit per weight, the level is what the earlier
    limits leave, divided among the rest, at the first source that can take it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    known = sizes.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn("limit", F.col("source_size") * float(repeats))
    known = known.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("source_no") % len(weights) + 1))
    known = known.withColumn("full_at", F.col("limit") / F.col("weight"))
    by_fill, everything = Window.orderBy("full_at", "source_no"), Window.partitionBy()
    used = F.coalesce(F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    known = known.withColumn("level", (F.sum("source_size").over(everything) * share - used) / rest)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return known.select("source", "source_no", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def _sum_before(rows: DataFrame, amount: str, key: str, chunk: str, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with the sum of ``amount`` over the earlier rows of the same ``key``, by chunk and ``order``.

    Earlier chunks count as wholes, and rows are sorted within their chunk only,
    so a key with any share of the rows spreads over many tasks.
    """
    chunks = rows.groupBy(key, chunk).agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(key, chunk, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(key, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return summed.join(chunks, [key, chunk]).withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside")


def slot_schedule(spark: SparkSession, wanted: DataFrame) -> DataFrame:
    """Which block of which source each slot takes: ``slot``, ``source_no``, ``block``.

    ``wanted`` has the number of ``slots`` of each ``source_no``.  Point by point,
    a source gets its number of slots but for a few; the slots that one has too
    many go to those that lack some.
    """
    by_number = Window.orderBy("source_no")
    parts = wanted.where("slots > 0").withColumn("_end", F.sum("slots").over(by_number)).withColumn("_start", F.col("_end") - F.col("slots"))
    total, n_parts = parts.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count("*")).first()
    # parts are looked up by cells of the interval, as many as there are parts
    width = max(1, total // max(1, n_parts))
    cells = F.explode(F.sequence(F.expr(f"_start div {width}"), F.expr(f"(_end - 1) div {width}"))).alias("_cell")
    parts = parts.select("source_no", "slots", "_start", "_end", cells)
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), _BITS, "0")), 2, 10).cast("double") / float(1 << _BITS)
    slots = spark.range(total).select(F.col("id").alias("slot"), F.floor(point * total).alias("_at"), F.lit(1).alias("_one"))
    slots = slots.withColumns({"_cell": F.expr(f"_at div {width}"), "_chunk": F.expr(f"slot div {CHUNK}")})
    slots = slots.join(parts, "_cell").where("_at >= _start AND _at < _end")
    ranked = _sum_before(slots, "_one", "source_no", "_chunk", ["slot"], "block")

    spare = ranked.where("block >= slots").select("slot", F.row_number().over(Window.orderBy("slot")).alias("_nth"))
    filled = ranked.groupBy("source_no").agg(F.count("*").alias("_filled"))
    lacking = wanted.join(filled, "source_no", "left").withColumn("_filled", F.coalesce("_filled", F.lit(0))).where("slots > _filled")
    lacking = lacking.select("source_no", F.explode(F.sequence(F.col("_filled"), F.col("slots") - 1)).alias("block"))
    lacking = lacking.withColumn("_nth", F.row_number().over(Window.orderBy("source_no", "block")))
    columns = ("slot", "source_no", "block")
    return ranked.where("block < slots").select(*columns).unionByName(spare.join(lacking, "_nth").select(*columns))


class SourceMix:
    """A mix of the sources of ``docs``.

    ``documents`` has one row per document with its number ``row``, its size in
    words, its source's size and target.  ``pieces`` has one row for each stretch
    of a document in the mix: ``slot``, ``offset`` (words before it in the slot),
    ``row``, ``doc_id``, ``start`` (words before it in its document) and ``length``.

    The words taken of a source are its target, rounded; a document is taken as
    often as its source is gone through, ``repeats`` times at most.  Null and empty texts
    have no words and no pieces.  Documents without a source form one; rows that
    repeat an id count each.  An empty table gives an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
        weights: Sequence[int] = WEIGHTS,
        share: float = SHARE,
        repeats: int = REPEATS,
        block: int = BLOCK,
    ):
        spark, tables = docs.sparkSession, WorkTables(docs.sparkSession, "mix")
        sized = docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(id_col, text_col).alias("_shuffled"),
        )
        sized = tables.store(sized, "sizes")
        sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_n"))
        n_docs = sizes.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
        sources = source_targets(sizes.drop("_n"), weights, share, repeats)
        sources = sources.withColumn("words", F.round("target").cast("long")).withColumn("slots", F.expr(f"(words + {block - 1}) div {block}"))
        sources = tables.store(sources, "sources")
        named = sources.withColumnRenamed("source", "_source")
        self.documents = sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

        # each source's documents in shuffled order, end to end, as often as the mix goes through them
        chunked = self.documents.where("size > 0").withColumn("_chunk", F.pmod("_shuffled", F.lit(1 + n_docs // CHUNK)))
        in_line = _sum_before(chunked, "size", "source_no", "_chunk", ["_shuffled", "row"], "_place")
        rounds = F.explode(F.sequence(F.lit(0), F.expr("(words - 1) div source_size")))
        in_line = in_line.where("words > 0").withColumn("_round", rounds).withColumn("_from", F.expr("_place + _round * source_size"))
        in_line = in_line.withColumn("_to", F.least(F.col("_from") + F.col("size"), "words")).where("_from < _to")
        cut = in_line.withColumn("block", F.explode(F.sequence(F.expr(f"_from div {block}"), F.expr(f"(_to - 1) div {block}"))))
        begin, end = F.greatest("_from", F.col("block") * block), F.least("_to", (F.col("block") + 1) * block)
        blocks = cut.select(
            "source_no",
            "block",
            (begin - F.col("block") * block).alias("offset"),
            "row",
            "doc_id",
            (begin - F.col("_from")).alias("start"),
            (end - begin).alias("length"),
        )
        schedule = tables.store(slot_schedule(spark, sources.select("source_no", "slots")), "schedule")
        self.pieces = schedule.join(blocks, ["source_no", "block"]).select("slot", "offset", "row", "doc_id", "start", "length")

    def taken(self) -> DataFrame:
        """One row per document: ``doc_id``, ``size``, ``source_size``, ``target`` and the words ``taken``, repeats counted."""
        words = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        return self.documents.join(words, "row", "left").select(
            "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
        )
