"""Clean tickets for publishing: callers under pseudonyms, no free text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FREE_TEXT = ("number", "short_description", "close_notes")


def pseudonym(value: str, secret: bytes) -> Column:
    """A keyed digest (HMAC-SHA-256) of a text, NULL for NULL.

    Equal texts have equal pseudonyms under one secret.  Without the secret,
    trying out all possible texts reveals nothing.  The secret is part of the
    query's plan, so do not publish plans or event logs.
    """
    if not 32 <= len(secret) <= 64:
        raise ValueError("the secret must have 32 to 64 bytes")
    inner, outer = (bytes(b ^ pad for b in secret.ljust(64, b"\0")) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(F.lit(inner), F.encode(F.col(value), "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer), digest), 256)


def publishable_tickets(clean_export: DataFrame, secret: bytes) -> DataFrame:
    """The export preset's clean tickets with ``caller`` in place of the user id and without free text."""
    kept = [c for c in clean_export.columns if c not in FREE_TEXT and c != "ingest_seq"]
    return clean_export.select(*(pseudonym(c, secret).alias("caller") if c == "user_id" else F.col(c) for c in kept))
