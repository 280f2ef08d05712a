"""Reading times written in several text layouts.

A layout is written like a date pattern (``dd/MM/yyyy HH:mm``).  From it come
a regular expression that the whole text must match and the position of each
field.  Fixed-width layouts read their fields with ``substring``; layouts
whose fields may have one or two digits split the text once on the
separators.  The value is built with ``try_make_timestamp_ntz``, so impossible
dates (31/02, month 13) and impossible times give NULL, and no time zone is
ever involved.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.cache import per_context
from cohortlens.functions.text import col

_FIELD_LETTERS = {"y": "y", "M": "M", "d": "d", "H": "H", "m": "m", "s": "s"}


@dataclass(frozen=True)
class Layout:
    """A time layout such as ``yyyy-MM-dd HH:mm:ss``.

    With ``flexible`` the two-letter fields accept one or two digits (the year
    always has four).  Any other character must appear literally.
    """

    form: str
    flexible: bool = False

    @cached_property
    def tokens(self) -> list[tuple[str, int]]:
        """(letter or literal, run length) in order."""
        return [(m.group(0)[0], len(m.group(0))) for m in re.finditer(r"(.)\1*", self.form)]

    @cached_property
    def fields(self) -> tuple[str, ...]:
        return tuple(ch for ch, _ in self.tokens if ch in _FIELD_LETTERS)

    @property
    def fixed(self) -> bool:
        return not self.flexible

    def _regex(self, group: bool) -> str:
        out = []
        for ch, n in self.tokens:
            if ch in _FIELD_LETTERS:
                width = "{%d}" % n if (self.fixed or n != 2) else "{1,2}"
                out.append(("([0-9]%s)" if group else "[0-9]%s") % width)
            else:
                # Separators (- / : space T) are not special in a regular expression.
                out.append(ch * n)
        return "^" + "".join(out) + r"\z"

    @cached_property
    def pattern(self) -> str:
        """Regular expression the whole text must match (Java syntax, ``\\z`` = end of text)."""
        return self._regex(group=False)

    @cached_property
    def capture_pattern(self) -> str:
        """The same expression with one capture group per field, in field order."""
        return self._regex(group=True)

    @cached_property
    def positions(self) -> dict[str, tuple[int, int]]:
        """1-based start and length of each field (fixed-width layouts only)."""
        pos, out = 1, {}
        for ch, n in self.tokens:
            if ch in _FIELD_LETTERS:
                out[ch] = (pos, n)
            pos += n
        return out


# Layouts of the SQL preset's open time: two-digit fields, untrimmed text.
SQL_OPENED_LAYOUTS: tuple[Layout, ...] = (
    Layout("yyyy-MM-dd HH:mm:ss"),
    Layout("dd/MM/yyyy HH:mm"),
    Layout("MM-dd-yyyy"),
    Layout("yyyy/MM/dd HH:mm"),
    Layout("yyyy-MM-dd"),
)

# Layouts of the SQL preset's resolve time: the day-first dash layout, or an
# ISO date optionally followed by a space or T and a time with or without seconds.
SQL_RESOLVED_LAYOUTS: tuple[Layout, ...] = (
    Layout("dd-MM-yyyy HH:mm"),
    Layout("yyyy-MM-dd"),
    Layout("yyyy-MM-dd HH:mm"),
    Layout("yyyy-MM-dd HH:mm:ss"),
    Layout("yyyy-MM-ddTHH:mm"),
    Layout("yyyy-MM-ddTHH:mm:ss"),
)

# Layouts of the export preset, tried in this order; one- or two-digit fields.
EXPORT_LAYOUTS: tuple[Layout, ...] = (
    Layout("yyyy-MM-dd HH:mm:ss", flexible=True),
    Layout("dd/MM/yyyy HH:mm", flexible=True),
    Layout("MM-dd-yyyy", flexible=True),
    Layout("yyyy/MM/dd HH:mm", flexible=True),
    Layout("yyyy-MM-dd", flexible=True),
    Layout("dd/MM/yyyy", flexible=True),
)


def digit_runs(c: str | Column) -> Column:
    """The runs of digits in a time text, in order (input for flexible layouts)."""
    return F.split(col(c), "[^0-9]+")


def _fields(c: Column, layout: Layout, runs: Column | None) -> dict[str, Column]:
    if layout.fixed:
        return {f: F.substring(c, p, n).try_cast("int") for f, (p, n) in layout.positions.items()}
    parts = digit_runs(c) if runs is None else runs
    return {f: F.element_at(parts, i + 1).try_cast("int") for i, f in enumerate(layout.fields)}


def parse_layout(c: str | Column, layout: Layout, runs: str | Column | None = None) -> Column:
    """Timestamp for text that matches ``layout`` exactly and is a real date and time.

    ``runs`` may name a column holding ``digit_runs`` of the text, computed in an
    earlier projection so the split is done once for all flexible layouts.
    """
    c = col(c)
    got = _fields(c, layout, None if runs is None else col(runs))
    zero = F.lit(0)
    y, mo, d = got["y"], got["M"], got["d"]
    h, mi, s = got.get("H", zero), got.get("m", zero), got.get("s", zero)
    # make_timestamp rolls second 60 over to the next minute; such text is invalid here.
    valid_time = (h < 24) & (mi < 60) & (s < 60)
    built = F.try_make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(8,6)"))
    return F.when(c.rlike(layout.pattern), F.when(valid_time, built))


def parse_first(c: str | Column, layouts: Sequence[Layout], runs: str | Column | None = None) -> Column:
    """The first layout that reads the text as a valid time wins; none gives NULL."""
    if isinstance(c, str) and (runs is None or isinstance(runs, str)):
        return _parse_first_named(c, tuple(layouts), runs)
    return F.coalesce(*(parse_layout(c, lay, runs) for lay in layouts))


@per_context
def _parse_first_named(c: str, layouts: tuple[Layout, ...], runs: str | None) -> Column:
    return F.coalesce(*(parse_layout(c, lay, runs) for lay in layouts))


def _second_of_day(c: Column) -> Column:
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier).

    Times have no zone, so the difference is taken on the wall clock: whole
    days between the dates plus the difference of the times of day.  (A
    difference through zoned timestamps would shift a wall-clock time that
    falls in a daylight-saving gap of the session's zone.)
    """
    a, b = col(start), col(end)
    return F.datediff(F.to_date(b), F.to_date(a)).cast("long") * 86400 + (_second_of_day(b) - _second_of_day(a))
