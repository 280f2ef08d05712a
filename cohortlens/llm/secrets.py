"""Credentials left in texts: known formats and random-looking strings.

Three formats are matched as written.  Beside them, long unbroken strings are
searched with a sliding window whose character counts are updated one step at a
time; a window with as much entropy as random characters have marks the whole
string as a key of unknown format.  Strings known to be harmless are passed over.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile
from math import log2

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = ("password", "passwd", "secret", "token", "api")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_UNBROKEN = re.compile(r"[A-Za-z0-9]{20,}")
_SEPARATORS = "+/_-"
#: Parts of paths and names, and UUIDs; a key can stand before or after them.
_NAME = re.compile(
    r"(?<![A-Za-z0-9+])(?:[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}|[A-Z]?[a-z]{4,}|[A-Z]{4,}|[0-9]{4,8})(?![A-Za-z0-9+])"
)


@dataclass(frozen=True)
class CharacterClass:
    """Strings made of some characters, and the entropy in bits a character of random ones.

    Of random strings as long as the window, 99 in 100 reach it; longer ones have more windows that can.
    """

    name: str
    members: re.Pattern
    window: int
    entropy: float


#: From the narrowest to the widest; a candidate is measured by the first that it fits.
CLASSES = (
    CharacterClass("hexadecimal", re.compile(r"[0-9A-Fa-f]+"), 20, 2.9),
    CharacterClass("upper case and digits", re.compile(r"[0-9A-Z]+"), 20, 3.34),
    CharacterClass("lower case and digits", re.compile(r"[0-9a-z]+"), 20, 3.4),
    CharacterClass("letters and digits", re.compile(r"[0-9A-Za-z]+"), 20, 3.64),
    CharacterClass("base64", re.compile(r"[0-9A-Za-z+/_=-]+"), 20, 3.64),
)

#: One or more words written together, such as ``HTTPServerName``; random letters seldom alternate so slowly.
_JOINED = r"[A-Z]*[a-z]{2,}(?:(?:[A-Z][a-z])?[A-Z]+[a-z]{2,})*[A-Z]*"
_PART = rf"(?:{_JOINED}|[A-Z]+|[A-Za-z]{{1,3}}|[0-9]{{1,8}})"

#: Strings that look random and are no secrets.
ALLOWED = (
    re.compile(r"[0-9]+"),  # numbers
    re.compile(rf"{_JOINED}[0-9]{{0,4}}|[A-Z]+"),  # words, joined ones and numbered ones
    re.compile(r"[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}"),  # UUIDs
    re.compile(rf"[-_/=+]*{_PART}(?:[-_/=+]+{_PART})*[-_/=+]*"),  # names, dates and paths
    re.compile(r".*(?:example|sample|placeholder|abcdefgh|01234567|xxxx).*", re.IGNORECASE),  # stand-ins
)


def has_random_window(text: str, window: int, least: float) -> bool:
    """Whether a window of the text has at least ``least`` bits a character.

    Sliding by one character changes two counts, so each step costs the same
    whatever the window's length.
    """
    if len(text) < window:
        return False
    part = [0.0, *(-n / window * log2(n / window) for n in range(1, window + 1))]
    counts: dict[str, int] = {}
    total = 0.0
    for i, c in enumerate(text):
        if i >= window:
            old = text[i - window]
            n = counts[old]
            counts[old] = n - 1
            total += part[n - 1] - part[n]
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += part[n + 1] - part[n]
        if i >= window - 1 and total >= least - 1e-9:
            return True
    return False


def _looks_random(run: str) -> bool:
    """Whether the run, or a stretch of letters and digits in it, is as random as its class can be."""
    for part in {run, *_UNBROKEN.findall(run)}:
        kind = next(c for c in CLASSES if c.members.fullmatch(part))
        if has_random_window(part, kind.window, kind.entropy):
            return True
    return False


def _runs(text: str, start: int, end: int, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The stretches of a candidate between the names of a path and the secrets already known.

    Known secrets do not overlap and the first is last; those before the candidate are removed.
    """
    breaks = [m.span() for m in _NAME.finditer(text, start, end)]
    while known and known[-1][1] <= start:
        known.pop()
    breaks += takewhile(lambda span: span[0] < end, reversed(known))
    at = start
    for a, b in [*sorted(breaks), (end, end)]:
        low, high = at, a
        while low < high and at > start and text[low] in _SEPARATORS:
            low += 1
        while low < high and a < end and text[high - 1] in _SEPARATORS:
            high -= 1
        if low < high:
            yield low, high
        at = max(at, b)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, by start and then in the order of ``KINDS``."""
    spans = [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    known: list[tuple[int, int]] = []
    for _, start, end in sorted(spans, key=lambda span: span[1:]):
        if known and start < known[-1][1]:
            start, end = known[-1][0], max(end, known.pop()[1])
        known.append((start, end))
    known.reverse()
    for m in _CANDIDATE.finditer(text):
        for start, end in _runs(text, *m.span(), known):
            run = text[start:end]
            if _looks_random(run) and not any(allowed.fullmatch(run) for allowed in ALLOWED):
                spans.append(("entropy", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``secrets`` of every row: an array of (kind, start, end), ends exclusive, in code points.

    Kinds: ``assign`` (a value given to a name like password), ``access`` (access
    key ids), ``hex`` (24 or more lower-case hexadecimal digits) and ``entropy``
    (random-looking strings that overlap none of the others).  Null and empty
    texts have an empty array.  Every row has its result, repeated ones too; time
    grows with a text's length.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [
                [{"kind": k, "start": i, "end": j} for k, i, j in find_secrets(text.as_py() or "")]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "secrets"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    columns = f"id {id_type}, secrets array<struct<kind: string, start: long, end: long>>"
    return source.mapInArrow(scan, columns).withColumnRenamed("id", id_col)


def redact(text: str | None) -> str | None:
    """A text with every secret replaced by ``[kind]``; overlapping secrets become one mark."""
    parts, at = [], 0
    for kind, start, end in find_secrets(text or ""):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with every secret in the text replaced; null texts stay null."""

    @F.pandas_udf("string")
    def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(redact, na_action="ignore")

    return docs.withColumn(text_col, redacted(F.col(text_col)))
