"""Toxicity scores from a learned lexicon, misspellings included.

Terms are learned from labelled documents.  They form a trie, and the Levenshtein
automata of its terms are run over it together: the states that a word's letters
can be in, each a trie node with the edits spent, are followed as one set and
remembered, so most words end after a letter or two.  A term that starts a word
matches it, which covers inflected and compound forms.  Digits and symbols beside
letters are also read as part of the word, as in disguised spellings.

Every match is weighed by the words around it: one inside quotation marks or
beside a word of mention counts less, one near other matches counts more.  The
weights of a document give its score through a logistic curve fitted to the
labelled documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.work import WorkTables

#: Most labelled documents of each class that the lexicon and the curve are fitted to.
SAMPLE_TOXIC = 2000
SAMPLE_CLEAN = 4000

#: Letters that a term has at least and at most.
TERM_LETTERS = (4, 10)
#: A term with fewer letters is matched as written only.
FUZZY_LETTERS = 5
#: A term with fewer letters keeps its first letter, unless a digit or symbol stands for it.
FIRST_LETTERS = 6
#: Words on either side of a match that are its context.
WINDOW = 5
#: Letters of a word that are remembered with whether a term can start so.
START = 5

MENTIONS = frozenset("word words term terms called quote quoted quotes said says wrote slur meaning means phrase".split())
#: How a word differs from its term: not at all, by a letter after the first, at the first, or by a digit or symbol.
WRITTEN, EDITED, FIRST, DISGUISED = range(4)
_WORD = re.compile(r"[^\W\d_]+")
_MARK_INSIDE = re.compile(r"(?<![^\W\d_])(?=([^\W\d_]++(?:(?:[^\w\s]|[\d_])[^\W\d_]++|[\d@$*#+|])))[^\W\d_]++")
_MARK_BEFORE = re.compile(r"[\d@$*#+|!][^\W\d_]++")
_QUOTES = re.compile(r"[\"“”„«»‹›]")


class LexiconAutomaton:
    """Finds the term that a word starts with, allowing one edit.

    ``fuzzy`` terms may differ by a letter after the first and ``first`` ones at the
    first; any term that is long enough may have a digit or symbol in it.
    """

    def __init__(self, terms: list[str], fuzzy: frozenset[str], first: frozenset[str] = frozenset()):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.allowed = {
            WRITTEN: frozenset(terms),
            EDITED: fuzzy,
            FIRST: first,
            DISGUISED: frozenset(t for t in terms if len(t) >= FUZZY_LETTERS),
        }
        self.may: dict[int, set[int]] = {change: set() for change in self.allowed}
        for term in terms:
            node = 0
            for letter in term:
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                for change, changeable in self.allowed.items():
                    if term in changeable:
                        self.may[change].add(node)
            self.ends[node] = term
        self.states: dict[frozenset, int] = {frozenset({(0, WRITTEN)}): 0}
        self.sets = [frozenset({(0, WRITTEN)})]
        self.steps: list[dict[str, int]] = [{}]
        self.found: list[tuple[str, int] | None] = [None]
        self.starts = _Starts(self)

    def _step(self, state: int, letter: str) -> int:
        """The state after a letter, worked out at its first use; -1 if no term is left."""
        after = set()
        for node, change in self.sets[state]:
            children = self.children[node]
            if letter in children and children[letter] in self.may[change]:
                after.add((children[letter], change))
            if change != WRITTEN:
                continue
            change = DISGUISED if not letter.isalpha() else EDITED if node else FIRST
            may = self.may[change]
            if node in may or not node and may:
                after.add((node, change))  # a letter too many
                for child in children.values():
                    if child in may:
                        after.add((child, change))  # another letter
                        if self.children[child].get(letter) in may:
                            after.add((self.children[child][letter], change))  # a letter missing
        key = frozenset(after)
        if not key:
            target = -1
        elif key in self.states:
            target = self.states[key]
        else:
            target = self.states[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
            hits = [(change, self.ends[n]) for n, change in key if n in self.ends and self.ends[n] in self.allowed[change]]
            self.found.append((min(hits)[1], min(hits)[0]) if hits else None)
        self.steps[state][letter] = target
        return target

    def match(self, word: str) -> tuple[str, int] | None:
        """The term and how the word differs from it, as written if possible."""
        state, best = 0, None
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state < 0:
                break
            hit = self.found[state]
            if hit and (best is None or hit[1] < best[1]):
                best = hit
                if not hit[1]:
                    break
        return best

    def can_start(self, start: str) -> bool:
        """Whether a word with these first letters can match."""
        state = 0
        for letter in start:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state < 0 or self.found[state]:
                break
        return state >= 0


class _Starts(dict):
    """First letters of words and whether a match can start so, worked out when asked for."""

    def __init__(self, automaton: LexiconAutomaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, start: str) -> bool:
        known = self[start] = self.automaton.can_start(start)
        return known


def matches(text: str, automaton: LexiconAutomaton) -> list[tuple[str, int, float]]:
    """(term, how it is changed, weight in its context) of every match in a text."""
    text = text.lower()
    can_start = automaton.starts.__getitem__
    spellings = {*_WORD.findall(text), *_MARK_INSIDE.findall(text), *_MARK_BEFORE.findall(text)}
    likely = {w for w in spellings if can_start(w[:START])}
    found = {w: hit for w in likely if (hit := automaton.match(w))}
    if not found:
        return []
    words = [(m.group(), m.start()) for m in _WORD.finditer(text)]
    marked = {m.start() + 1: found[m.group()] for m in _MARK_BEFORE.finditer(text) if m.group() in found}
    marked |= {m.start(): found[m[1]] for m in _MARK_INSIDE.finditer(text) if m[1] in found}
    hits = [(i, hit) for i, (w, start) in enumerate(words) if (hit := found.get(w) or marked.get(start))]
    quotes = np.array([m.start() for m in _QUOTES.finditer(text)])
    at = [i for i, _ in hits]
    out = []
    for k, (i, (term, change)) in enumerate(hits):
        low, high = max(0, i - WINDOW), min(len(words), i + WINDOW + 1)
        weight = 1.0
        begin, end = words[low][1], words[high - 1][1] + len(words[high - 1][0])
        near = quotes[(quotes >= begin - 1) & (quotes <= end)] if len(quotes) else quotes
        if (near < words[i][1]).any() and (near > words[i][1]).any():
            weight *= 0.4
        if any(w in MENTIONS for w, _ in words[low:high]):
            weight *= 0.5
        if (k and at[k - 1] >= low) or (k + 1 < len(at) and at[k + 1] < high):
            weight *= 1.5
        out.append((term, change, weight))
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Terms, those also matched with an edit after the first letter and at the first, and the curve's weights."""

    terms: tuple[str, ...]
    fuzzy: frozenset[str]
    first: frozenset[str]
    weights: tuple[float, float, float]

    def score(self, found: list[tuple[str, int, float]]) -> float:
        bias, written, edited = self.weights
        x = bias + written * log1p(sum(w for _, e, w in found if not e)) + edited * log1p(sum(w for _, e, w in found if e))
        return 1 / (1 + exp(-max(-30.0, min(30.0, x))))


def _sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """``text``, ``toxic`` of a bounded number of labelled documents, chosen by a hash of their ids."""
    order = F.xxhash64(F.col(id_col).cast("string"))
    chosen = [
        labels.where(F.col(label_col) == value).select(F.col(id_col).alias("id"), F.lit(value).alias("toxic")).orderBy(order).limit(most)
        for value, most in ((1, SAMPLE_TOXIC), (0, SAMPLE_CLEAN))
    ]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").select("text", "toxic")


def _term_counts(sample: DataFrame) -> DataFrame:
    """For every start of a word, after how many different words it stands in toxic and in clean documents.

    Copies of a document repeat a word in the same place, so they count once.
    """
    shortest, longest = TERM_LETTERS

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = _WORD.findall(text.as_py().lower())
                seen = {(b, a) for a, b in zip(["", *words], words, strict=False) if len(b) >= shortest}
                terms = {(b[:n], a) for b, a in seen for n in range(shortest, min(len(b), longest) + 1)}
                columns = [pa.array([t for t, _ in terms], pa.string()), pa.array([a for _, a in terms], pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([toxic] * len(terms), pa.int32())], ["term", "before", "toxic"])

    places = sample.select("text", F.col("toxic").cast("int")).mapInArrow(starts, "term string, before string, toxic int")
    return places.distinct().groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))


def _least_support(candidates: int, share: float) -> float:
    """In how many toxic places a term must stand so that chance hardly gives any of so many candidates as many."""
    return max(3.0, log(max(candidates, 1) * 20) / -log(min(share, 0.5)))


def _choose_terms(bad: dict[str, int]) -> list[str]:
    """Of terms and their toxic places, the longest that lose no support, without those that start with another one."""
    longer = defaultdict(int)
    for term, n in bad.items():
        longer[term[:-1]] = max(longer[term[:-1]], n)
    terms: set[str] = set()
    for term in sorted(bad, key=len):
        if longer[term] < 0.9 * bad[term] and not any(term[:n] in terms for n in range(1, len(term))):
            terms.add(term)
    return sorted(terms)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a light penalty, by Newton's method.

    The penalty draws the weight of changed terms to that of written ones, so they
    count alike where the labelled documents have none.
    """
    x = np.column_stack((np.ones(len(x)), x))
    weights, penalty = np.zeros(3), np.array([[1e-3, 0, 0], [0, 2e-2, -1e-2], [0, -1e-2, 1e-2]])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model to documents whose label is 0 or 1; other labels and unlabelled documents are ignored.

    At most ``SAMPLE_TOXIC`` and ``SAMPLE_CLEAN`` documents are used.  Without
    labels of both kinds the lexicon is empty and every score is below a half.
    """
    tables = WorkTables(docs.sparkSession, "toxicity")
    sample = tables.store(_sample(docs, labels, id_col, text_col, label_col), "sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel((), frozenset(), frozenset(), (-5.0, 0.0, 0.0))
    share = sizes[1] / (sizes[0] + sizes[1])
    candidates = tables.store(_term_counts(sample).where("bad >= 3 AND good <= 0.02 * bad"), "candidates")
    supported = candidates.where(F.col("bad") >= _least_support(candidates.count(), share))
    terms = _choose_terms({r["term"]: r["bad"] for r in supported.collect()})
    fuzzy, first = (frozenset(t for t in terms if len(t) >= least) for least in (FUZZY_LETTERS, FIRST_LETTERS))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(terms, fuzzy, first)
        kind = pa.list_(pa.struct([("term", pa.string()), ("change", pa.int32()), ("weight", pa.float64())]))
        for batch in batches:
            hits = [[dict(zip(("term", "change", "weight"), m, strict=True)) for m in matches(t.as_py(), automaton)] for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(hits, kind)], ["toxic", "hits"])

    rows = sample.select("text", F.col("toxic").cast("int")).mapInArrow(
        found, "toxic int, hits array<struct<term: string, change: int, weight: double>>"
    )
    rows = [(r["toxic"], [tuple(h) for h in r["hits"]]) for r in rows.collect()]
    ordinary = {(term, change) for toxic, hits in rows if not toxic for term, change, _ in hits}
    fuzzy = frozenset(t for t in fuzzy if (t, EDITED) not in ordinary)
    first = frozenset(t for t in first if (t, FIRST) not in ordinary)
    kept = {WRITTEN: terms, EDITED: fuzzy, FIRST: first, DISGUISED: terms}
    rows = [(toxic, [h for h in hits if h[0] in kept[h[1]]]) for toxic, hits in rows]
    x = np.array([[log1p(sum(w for _, e, w in h if bool(e) == edited)) for edited in (False, True)] for _, h in rows])
    return ToxicityModel(tuple(terms), fuzzy, first, _fit_curve(x, np.array([toxic for toxic, _ in rows], float)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The score (0 to 1) of a whole text; null texts score like empty ones."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = LexiconAutomaton(list(model.terms), model.fuzzy, model.first)
        for texts in batches:
            yield pd.Series([model.score(matches(t or "", automaton)) for t in texts], dtype="float64")

    return score(text)
