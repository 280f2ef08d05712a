"""Odd pages and texts: nothing shown is lost, and time and size grow with length only.

All pages and credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import time

import pytest

from cohortlens.llm.html_text import visible_text
from cohortlens.llm.secrets import KINDS, find_secrets

COSTLY = {
    "unclosed tags": "<a " * 300_000,
    "end marks in quotes": '<a x=">"' * 100_000,
    "end tags of nothing": "<span>" * 50_000 + "</b>" * 50_000,
    "headings in spans": "<p><td>" + "<span>" * 50_000 + "<h1>x</h1>" * 50_000,
    "nested quotes": "<blockquote>x" * 60_000,
    "nested lists": "<ul><li>x" * 60_000,
    "nested tables": "<table><tr><td>x" * 40_000,
    "one long cell": "<table>" + "<tr><td>a<td>b" * 20_000 + f"<tr><td>{'long ' * 60_000}<td>b</table>",
    "many columns and lines": "<table><tr>" + "<td>a" * 30_000 + "<td>" + "b<br>" * 30_000,
    "wide cells": "<table>" + "<tr><td colspan=1000>a<td>b" * 20_000,
    "a style without end": "<style>" + ".a{display:none}" * 30_000 + "x" * 500_000,
    "a long reference": "&#" + "1" * 500_000 + ";",
}


@pytest.mark.parametrize("name", COSTLY)
def test_pages_cost_time_and_space_by_length(name):
    start = time.process_time()
    text = visible_text(COSTLY[name])
    assert time.process_time() - start < 15
    assert len(text) < 45 * len(COSTLY[name])


def test_long_cells_lose_no_text():
    long = "word " * 2000
    page = f"<table><tr><td>{long}<td>b</tr>" + "<tr><td>a<td>b</tr>" * 50 + "<tr><td>c<br>d<td>e</table>"
    assert visible_text(page) == "\n".join([f"{long.strip()}  b", *["a  b"] * 50, "c", "d", "e"])


def test_cells_over_several_columns():
    page = "<table><tr><td colspan=2>ab<td>c<tr><td>one<td>two<td>three<tr><td colspan=3>a wide one, wider than all</table>"
    assert visible_text(page) == "ab        c\none  two  three\na wide one, wider than all"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<style>.no, p#x {display: none} b{visibility:hidden}</style><i class='a no'>1</i><p id=x>2</p><b>3</b>4", "4"),
        ("<style>@media print {.a {display: none}} .b .a {display: none}</style><i class=a>1</i>", "1"),
        ("<style>.a{display:none} i.a{display:inline}</style><i class=a>1</i><b class=a>2</b>", "1"),
        ("<style>.a{display:none}</style><i class=a style='display:inline'>1</i>", "1"),
        ("<div style='visibility:hidden'>1<b style='visibility: visible'>2</b>3</div>", "2"),
        ("<svg><title>no</title><text>one</text><text>two</text></svg>", "one\ntwo"),
        ("1 < 2 <b", "1 < 2 <b"),
        ('<a title="a > b">x</a><i ">y', "xy"),
    ],
)
def test_what_is_shown(page, text):
    assert visible_text(page) == text


def test_many_secrets_take_time_by_their_number():
    rng = random.Random(5)
    text = " ".join("".join(rng.choices("0123456789abcdef", k=32)) for _ in range(150_000))
    start = time.process_time()
    found = find_secrets(text)
    assert time.process_time() - start < 20
    assert found == [("hex", 33 * i, 33 * i + 32) for i in range(150_000)]


def test_found_strings_overlap_no_known_secret():
    """Against a plain comparison of every pair of spans."""
    rng = random.Random(6)
    parts = ["token=", "AKIA", "/", "-", " ", "0123456789abcdef01234567", "Xq7Zp2Lx9Vb4Nc8Rt1Wd6Ks3", "ABCDEFGHIJKLMNOP"]
    some = 0
    for _ in range(2000):
        spans = find_secrets("".join(rng.choices(parts, k=12)))
        assert spans == sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))
        known = [s for s in spans if s[0] != "entropy"]
        new = [s for s in spans if s[0] == "entropy"]
        assert not any(a < d and c < b for _, a, b in new for _, c, d in known)
        some += bool(known and new)
    assert some > 100
