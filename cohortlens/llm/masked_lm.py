"""Documents scored by a masked language model over a window of words.

A small network sees the words on both sides of a place and predicts the one in
it.  Summed over all places, the log-probabilities are a document's pseudo
log-likelihood: fluent text scores high, shuffled or garbled text low.

The network knows the most frequent words by themselves and the others by classes.
A word of a class has the class's probability times the word's share of all
occurrences of the class, from a table of the counts of every word in the corpus.
Tasks have the shares of common words at hand; those of rare ones are joined.

Every task trains the network on all of its documents, hiding and predicting every word
once, from the same first weights, and the results are averaged by the words they have seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, compress, islice, repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.work import WorkTables

#: A word's id has two digits of this base; the network predicts one after the other.
BASE = 32
#: Ids for the most frequent words; the others fall into one class for each id left, by their checksum.
FREQUENT = 800
CLASSES = BASE * BASE - FREQUENT
#: Every task knows the shares of words that occur at least once in so many words, so there are no more of them than this.
COMMON = 500_000
#: Words seen on either side.
WINDOW = 2
UNITS = 16
_BATCH = 4096
_RATE = 0.5
#: Trained networks averaged by one task at a time.
_FAN_IN = 64


@dataclass
class WindowNetwork:
    """Weights of the network; ``context`` has a table of word vectors for each place around the gap."""

    context: np.ndarray
    bias: np.ndarray
    first: np.ndarray
    given: np.ndarray
    second: np.ndarray

    @staticmethod
    def fresh() -> WindowNetwork:
        rng = np.random.default_rng(11)
        shapes = ((2 * WINDOW, BASE * BASE + 1, UNITS), (UNITS,), (UNITS + 1, BASE), (BASE, UNITS), (UNITS + 1, BASE))
        return WindowNetwork(*(rng.normal(0, 0.1, s).astype(np.float32) for s in shapes))

    def arrays(self) -> list[np.ndarray]:
        return [self.context, self.bias, self.first, self.given, self.second]

    def packed(self) -> bytes:
        return b"".join(a.tobytes() for a in self.arrays())

    @staticmethod
    def unpacked(weights: bytes) -> WindowNetwork:
        flat, at, out = np.frombuffer(weights, np.float32), 0, []
        for a in WindowNetwork.fresh().arrays():
            out.append(flat[at : at + a.size].reshape(a.shape).copy())
            at += a.size
        return WindowNetwork(*out)

    def _hidden(self, around: np.ndarray) -> np.ndarray:
        """The units of every place; one row for each unit, so that sums over units or digits run along the places."""
        total = self.context[0].take(around[0], axis=0)
        for table, ids in zip(self.context[1:], around[1:], strict=True):
            total += table.take(ids, axis=0)
        total += self.bias
        return np.tanh(np.ascontiguousarray(total.T))

    @staticmethod
    def _digits(weights: np.ndarray, units: np.ndarray) -> np.ndarray:
        """What speaks for each digit at every place, less the most that speaks for any."""
        x = weights[:-1].T @ units
        x += weights[-1][:, None]
        x -= x.max(0)
        return x

    def log_probabilities(self, around: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The log-probability of each word given those around it."""
        high, low = np.divmod(word, BASE)
        at, h = np.arange(len(word)), self._hidden(around)
        one = self._digits(self.first, h)
        two = self._digits(self.second, h + self.given.take(high, axis=0).T)
        chosen = one[high, at] + two[low, at]
        return chosen - np.log(np.exp(one, out=one).sum(0)) - np.log(np.exp(two, out=two).sum(0))

    def learn(self, around: np.ndarray, word: np.ndarray, rate: float) -> None:
        """One step of gradient ascent on the mean log-probability."""
        high, low = np.divmod(word, BASE)
        at, h = np.arange(len(word)), self._hidden(around)
        g = h + self.given.take(high, axis=0).T
        one, two = self._digits(self.first, h), self._digits(self.second, g)
        for x, digit in ((one, high), (two, low)):
            np.exp(x, out=x)
            x /= -x.sum(0)
            x.reshape(-1)[digit * len(word) + at] += 1
        back_two = self.second[:-1] @ two
        back = (self.first[:-1] @ one + back_two) * (1 - h * h)
        scale = np.float32(rate / len(word))
        self.first += scale * np.vstack((h @ one.T, one.sum(1)))
        self.second += scale * np.vstack((g @ two.T, two.sum(1)))
        _add_rows(self.given, high, back_two.astype(float), scale)
        self.bias += scale * back.sum(1)
        back = back.astype(float)
        for table, ids in zip(self.context, around, strict=True):
            _add_rows(table, ids, back, scale * 8)


def _add_rows(table: np.ndarray, ids: np.ndarray, columns: np.ndarray, scale: float) -> None:
    """Add each column to the table's row of its id."""
    sums = np.array([np.bincount(ids, column, len(table)) for column in columns], np.float32)
    sums *= np.float32(scale)
    table += sums.T


def _word_ids(words: list[str], known: dict[str, int]) -> np.ndarray:
    """The ids of words: those of frequent ones are known, any other word gets the id of its class."""
    ids = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
    other = ids < 0
    encoded = "\n".join(compress(words, other.tolist())).encode("utf-8", "replace").split(b"\n")  # no word has a line break
    if other.any():
        ids[other] = FREQUENT + np.fromiter(map(crc32, encoded), np.int64, len(encoded)) % CLASSES
    return ids


def _words(texts: list[str]) -> list[list[str]]:
    return [text.lower().split() for text in texts]


def _gaps(words: list[list[str]], known: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the words of all texts: the ids around each word, its own id, and the number of words of each text."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.full(int(sizes.sum()) + WINDOW * (len(words) + 1), BASE * BASE)  # the edge of a text
    place = np.arange(sizes.sum()) + WINDOW * (np.repeat(np.arange(len(words)), sizes) + 1)
    flat[place] = _word_ids(list(chain.from_iterable(words)), known)
    around = np.stack([flat[place + k] for k in range(-WINDOW, WINDOW + 1) if k])
    return around, flat[place], sizes


def _in_parts(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Lists of whole texts with about a million characters each."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size > 1_000_000:
            yield part
            part, size = [], 0
    if part:
        yield part


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences, of every lower-cased word of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in _in_parts(batch.column(0).to_pylist()):
                found = Counter(chain.from_iterable(_words(texts)))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> list[str]:
    """The most frequent words, most frequent first."""
    return [row["word"] for row in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]


def _others(counts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """The words outside the vocabulary with their classes."""
    return counts.where(~F.col("word").isin(vocabulary)).withColumn("class", F.crc32(F.col("word").cast("binary")) % CLASSES)


def class_totals(counts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``class`` and ``total``, all occurrences of its words."""
    return _others(counts, vocabulary).groupBy("class").agg(F.sum("n").alias("total"))


def class_shares(counts: DataFrame, totals: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``word``, ``n`` and ``log_share``, the logarithm of its share of its class, of every word outside the vocabulary."""
    others = _others(counts, vocabulary).join(F.broadcast(totals), "class")
    return others.select("word", "n", F.log(F.col("n") / F.col("total")).alias("log_share"))


def train(docs: DataFrame, vocabulary: list[str], tables: WorkTables, text_col: str = "text") -> WindowNetwork:
    """A network trained on every word of every text."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, network, seen = dict(zip(vocabulary, range(len(vocabulary)), strict=True)), WindowNetwork.fresh(), 0
        rng = np.random.default_rng(5)
        for batch in batches:
            for texts in _in_parts(batch["text"]):
                around, word, _ = _gaps(_words(texts), known)
                order = rng.permutation(len(word))
                for at in range(0, len(order), _BATCH):
                    some = order[at : at + _BATCH]
                    network.learn(around.take(some, axis=1), word[some], _RATE * min(1.0, len(some) / _BATCH))
                seen += len(word)
        if seen:
            yield pd.DataFrame({"task": [TaskContext.get().partitionId()], "seen": [seen], "weights": [network.packed()]})

    def average(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(w, np.float32) * np.float64(n) for w, n in zip(group["weights"], group["seen"], strict=True))
        seen = int(group["seen"].sum())
        weights = (total / seen).astype(np.float32).tobytes()
        return pd.DataFrame({"task": [int(group["task"].iloc[0]) // _FAN_IN], "seen": [seen], "weights": [weights]})

    columns = "task long, seen long, weights binary"
    fitted = tables.store(docs.select(F.col(text_col).alias("text")).mapInPandas(fit, columns), "networks-0")
    level, most = 0, fitted.agg(F.max("task")).first()[0]
    while most is not None and (most > 0 or not level):
        level, most = level + 1, most // _FAN_IN
        grouped = fitted.groupBy(F.floor(F.col("task") / _FAN_IN).alias("group"))
        fitted = tables.store(grouped.applyInPandas(average, columns), f"networks-{level}")
    trained = fitted.first()
    return WindowNetwork.unpacked(trained["weights"]) if trained else WindowNetwork.fresh()


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_words``, ``log_likelihood`` (summed) and ``mean_log_likelihood`` of every row's whole text.

    Texts without words, null ones included, have a sum of 0 and a null mean.
    """
    tables = WorkTables(docs.sparkSession, "masked-lm")
    counts = tables.store(count_words(docs, text_col), "word-counts")
    vocabulary = frequent_words(counts)
    weights = train(docs, vocabulary, tables, text_col).packed()
    totals = tables.store(class_totals(counts, vocabulary), "class-totals")
    shares = class_shares(counts, totals, vocabulary)
    is_common = F.col("n") * COMMON >= (totals.agg(F.sum("total")).first()[0] or 0)
    common = {row["word"]: row["log_share"] for row in shares.where(is_common).collect()}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, network = dict(zip(vocabulary, range(len(vocabulary)), strict=True)), WindowNetwork.unpacked(weights)
        for batch in batches:
            done = 0
            for texts in _in_parts(batch.column(1).to_pylist()):
                words = _words(texts)
                around, word, sizes = _gaps(words, known)
                parts = [network.log_probabilities(around[:, i : i + _BATCH], word[i : i + _BATCH]) for i in range(0, len(word), _BATCH)]
                each, other = np.concatenate([np.zeros(0), *parts]), word >= FREQUENT
                in_class = list(compress(chain.from_iterable(words), other.tolist()))
                share = np.fromiter(map(common.get, in_class, repeat(np.nan)), float, len(in_class))
                rare = np.isnan(share)
                each[other] += np.where(rare, 0, share)
                other[other] = rare
                ends, at = np.append(0.0, np.cumsum(each)), np.cumsum(np.append(0, sizes))
                rare_words = compress(in_class, rare.tolist())
                others = [Counter(islice(rare_words, n)) for n in np.diff(np.append(0, np.cumsum(other))[at]).tolist()]
                starts = pa.array(np.cumsum([0, *map(len, others)]), pa.int32())
                names = pa.array(list(chain.from_iterable(others)), pa.string())
                times = pa.array(list(chain.from_iterable(c.values() for c in others)), pa.int32())
                pairs = pa.StructArray.from_arrays([names, times], ["word", "times"])
                columns = [pa.array(sizes), pa.array(ends[at[1:]] - ends[at[:-1]]), pa.ListArray.from_arrays(starts, pairs)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), *columns], ["id", "n_words", "known", "others"])
                done += len(texts)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    columns = f"id {id_type}, n_words long, known double, others array<struct<word: string, times: int>>"
    scored = source.mapInArrow(score, columns).withColumn("row", F.monotonically_increasing_id())
    scored = tables.store(scored, "scored")  # ids may repeat, so rows keep a number of their own
    rare = scored.select("row", F.inline("others")).join(shares.where(~is_common), "word")
    rare = rare.groupBy("row").agg(F.sum(F.col("times") * F.col("log_share")).alias("shares"))
    total = F.col("known") + F.coalesce("shares", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"),
    )
