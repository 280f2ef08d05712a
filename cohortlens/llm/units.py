"""Cutting a text at spaces where a tokenizer's own split always cuts.

Byte-level tokenizers split a text by a pattern in which a single space joins
the word after it and white space before a word is otherwise a token run of its
own.  Such a split has a border before every space, except inside a run of white
space.  Pieces between these borders can be encoded apart and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable

_RUN = re.compile(r"\s (?:\s|\Z)")


def split_units(text: str) -> tuple[str, list[str]]:
    """The text before the first border, and the pieces after it without their leading space.

    ``first + "".join(" " + piece for piece in rest)`` is the text.
    """
    first, *rest = text.split(" ")
    if not _RUN.search(text):
        return first, rest
    units, run = [], [first]
    after_space = first[-1:].isspace()
    for piece in rest:
        if after_space and (not piece or piece[0].isspace()):
            run.append(piece)
        else:
            units.append(" ".join(run))
            run = [piece]
        after_space = not piece or piece[-1].isspace()
    units.append(" ".join(run))
    return units[0], units[1:]


class Remembered:
    """Encodes texts by their pieces, each new piece once.

    ``encode_many`` gives the packed ids of a list of texts.  When ``size``
    pieces are known, the older half is kept aside and dropped at the next such
    time unless a text asked for it again.  Pieces of more than ``longest``
    characters are known for the current texts only.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], size: int = 200_000, longest: int = 100):
        self.encode_many, self.size, self.longest = encode_many, size, longest
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [split_units(text) for text in texts]
        if len(self.new) > self.size:
            self.old, self.new = self.new, {}
        new, old = self.new, self.old
        missing = set()
        for _, rest in cut:
            missing.update(rest)
        missing.difference_update(new)
        for piece in missing.intersection(old):
            new[piece] = old[piece]
        ask = list(missing.difference(old))
        del missing
        new.update(zip(ask, self.encode_many([" " + piece for piece in ask]), strict=True))
        firsts = self.encode_many([first for first, _ in cut])
        packed = [first + b"".join(map(new.__getitem__, rest)) for first, (_, rest) in zip(firsts, cut, strict=True)]
        for piece in ask:
            if len(piece) > self.longest:
                del new[piece]
        return packed
