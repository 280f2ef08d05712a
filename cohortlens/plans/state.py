"""A restart-safe table made of a base and appended parts, with commit records.

A version is a base folder plus a list of part folders.  Applying a change
batch writes only that batch's rows as a new part and then a small commit
record naming the base, the parts and the batches applied so far; reading a
version merges its base and parts with the table's merge rule.  Because the
merge rules used here (keep the first arrival, keep the newest export) are
idempotent and do not depend on order, merge-on-read gives the same table as
rewriting it on every batch, while a commit costs only the batch's size.
A first version may be such a part too: rows that reading merges anyway need no
merge before they are stored.  Every ``compact_every`` parts are merged into one
larger part, and every ``compact_every`` of these with the base into a new base,
so a large table is seldom rewritten.  Tables stored by folder write a new base
each time, as parts have no folders.

Every folder is written once, under a name of its own, and in use only from the
commit record on.  A step that stops half-way thus leaves the last version as it
was, and at most a folder that nothing names; the retry writes another one.
Readers and restarts use the newest commit record, and earlier versions stay
readable.  Files are handled through Hadoop's FileSystem API, so the same code
runs against local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"

#: First letters of folder names: whole tables, the rows of one batch, and those of several.
BASE, PART, MERGED = "v", "p", "m"

#: Folder column of bases that are stored by a hash, and how many folders they have.
BUCKET = "_bucket"
BUCKETS = 64


@dataclass(frozen=True)
class Commit:
    version: int
    batches: tuple[str, ...]
    base: str
    parts: tuple[str, ...]
    schema: str


class VersionedTable:
    """Versions of one table under ``root``.

    A version without a base has an empty name for it.  ``merge`` turns the union of a base and its parts into the table; it must
    be idempotent and insensitive to order and grouping.  With ``folders_by``,
    bases are stored in a folder for each value of that column, each in as many
    files as its size needs, and reads for some values open only their folders.
    With ``hash_by``, the folders are ranges of a hash of these columns, and a read
    for some keys opens only those that can hold them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = 16,
        folders_by: str | None = None,
        hash_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merge = merge
        self.compact_every = compact_every
        self.folders_by = BUCKET if hash_by else folders_by
        self.hash_by = tuple(hash_by)
        self._commits: list[Commit] | None = None

    # ---- file system ------------------------------------------------------

    def _jpath(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self):
        return self._jpath(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _read_text(self, jpath) -> str:
        jvm = self.spark.sparkContext._jvm
        stream = self._fs().open(jpath)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine()
        finally:
            stream.close()

    def _write_text(self, path: str, text: str) -> None:
        """Write a file that appears whole or not at all, and never in place of another one."""
        fs, target, draft = self._fs(), self._jpath(path), self._jpath(f"{path}.{uuid.uuid4().hex}.draft")
        stream = fs.create(draft, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if fs.exists(target) or not fs.rename(draft, target):
            fs.delete(draft, False)
            raise FileExistsError(f"{path} was committed by another run")

    # ---- commit records ---------------------------------------------------

    def commits(self) -> list[Commit]:
        """All commit records, oldest first (read from storage once, then kept up to date)."""
        if self._commits is None:
            fs, folder = self._fs(), self._jpath(f"{self.root}/{COMMITS}")
            found = []
            if fs.exists(folder):
                for status in fs.listStatus(folder):
                    if status.getPath().getName().endswith(".json"):
                        r = json.loads(self._read_text(status.getPath()))
                        found.append(Commit(int(r["version"]), tuple(r["batches"]), r["base"], tuple(r["parts"]), r["schema"]))
            self._commits = sorted(found, key=lambda c: c.version)
        return list(self._commits)

    def latest(self) -> Commit | None:
        commits = self.commits()
        return commits[-1] if commits else None

    def applied_batches(self) -> set[str]:
        return {b for c in self.commits() for b in c.batches}

    def _record(self, commit: Commit) -> Commit:
        self._write_text(f"{self.root}/{COMMITS}/{commit.version:08d}.json", json.dumps(asdict(commit)))
        self.commits()
        self._commits = [c for c in self._commits if c.version != commit.version] + [commit]
        self._commits.sort(key=lambda c: c.version)
        return commit

    # ---- reading and writing ----------------------------------------------

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.hash_by), F.lit(BUCKETS)).cast("int")

    def read(self, version: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The table at ``version`` (default: newest), its parts merged into its base.

        With ``keys`` (rows with the ``hash_by`` columns), only folders of the base
        that can hold them are read; the result has these keys' rows and others.
        """
        commits = {c.version: c for c in self.commits()}
        if not commits:
            raise FileNotFoundError(f"no committed version under {self.root}")
        c = commits[max(commits) if version is None else version]
        schema = T.StructType.fromJson(json.loads(c.schema))
        if not c.base:
            return self._merged(self._parts(c.parts, schema))
        stored = T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())]) if self.hash_by else schema
        df = self.spark.read.schema(stored).parquet(f"{self.root}/{c.base}")
        if keys is not None:
            # at most one number per folder reaches the driver
            touched = [r[0] for r in keys.select(self._bucket()).distinct().collect()]
            df = df.where(F.col(BUCKET).isin(touched))
        df = df.select(*schema.fieldNames())
        return self._merged(df.unionByName(self._parts(c.parts, schema))) if c.parts else df

    def _parts(self, names: Iterable[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{name}" for name in names))

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows) if self.merge else rows

    def _write(self, df: DataFrame, kind: str, version: int) -> str:
        """Write rows to a new folder and return its name.  Only bases are stored by ``folders_by``."""
        name = f"{kind}{version:08d}-{uuid.uuid4().hex[:8]}"
        if self.folders_by is None or kind != BASE:
            df.write.parquet(f"{self.root}/{name}", compression="zstd")
            return name
        if self.hash_by:
            df = df.withColumn(BUCKET, self._bucket())
        # rows are dealt by folder, large ones to several tasks and small ones together, so files follow size
        df.hint("rebalance", F.col(self.folders_by)).write.partitionBy(self.folders_by).parquet(
            f"{self.root}/{name}", compression="zstd"
        )
        return name

    def commit(self, df: DataFrame, version: int, batches: Iterable[str]) -> Commit:
        """Write ``df`` as the whole table (a new base) and record it."""
        name = self._write(df, BASE, version)
        applied = tuple(self.latest().batches) if self.latest() else ()
        return self._record(Commit(version, applied + tuple(b for b in batches if b not in applied), name, (), df.schema.json()))

    def start(self, rows: DataFrame) -> Commit:
        """Record rows that are not merged yet as the first version; reading it merges them."""
        return self._record(Commit(0, (), "", (self._write(rows, MERGED, 0),), rows.schema.json()))

    def replace(self, df: DataFrame, batches: Iterable[str] = ()) -> Commit:
        """Write ``df`` as the next version; readers see the one before until it is complete."""
        last = self.latest()
        return self.commit(df, 0 if last is None else last.version + 1, batches)

    def append(self, rows: DataFrame, batches: Iterable[str]) -> Commit:
        """Add one batch's rows as a part of the next version; merge parts when they pile up."""
        last = self.latest()
        if last is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        version = last.version + 1
        name = self._write(rows, PART, version)
        commit = self._record(Commit(version, last.batches + tuple(batches), last.base, last.parts + (name,), last.schema))
        return self._gather() if sum(p.startswith(PART) for p in commit.parts) >= self.compact_every else commit

    def _gather(self) -> Commit:
        """Merge the parts of single batches into one larger part, or all into a new base when those pile up."""
        last = self.latest()
        large = tuple(p for p in last.parts if not p.startswith(PART))
        if self.folders_by or len(large) >= self.compact_every:
            return self.compact()
        small = self._parts((p for p in last.parts if p.startswith(PART)), T.StructType.fromJson(json.loads(last.schema)))
        name = self._write(self._merged(small), MERGED, last.version + 1)
        return self._record(Commit(last.version + 1, last.batches, last.base, (*large, name), last.schema))

    def compact(self) -> Commit:
        """Write the merged table as a new base, unless it is one already."""
        last = self.latest()
        return self.commit(self.read(last.version), last.version + 1, ()) if last.parts else last

    def advance(self, step: Callable[[DataFrame], DataFrame], batches: Iterable[str]) -> Commit:
        """Apply ``step`` to the newest table and commit the result as a new base."""
        last = self.latest()
        if last is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.commit(step(self.read(last.version)), last.version + 1, batches)
