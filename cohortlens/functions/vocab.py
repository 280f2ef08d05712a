"""Fixed vocabularies the cleaning rules depend on.

The values below decide which raw spellings count as which label, which texts
mean "missing", and which text layouts are understood as times.  They are kept
together, in the order the rules list them, so a reader can check them at a
glance.
"""

from __future__ import annotations

import sys
from functools import lru_cache

# Priority aliases: trimmed, upper-cased raw text -> priority label.
PRIORITY_ALIASES: dict[str, str] = {
    "1 - CRITICAL": "1 - Critical",
    "CRITICAL": "1 - Critical",
    "P1": "1 - Critical",
    "2 - HIGH": "2 - High",
    "HIGH": "2 - High",
    "P2": "2 - High",
    "3 - MODERATE": "3 - Moderate",
    "P3": "3 - Moderate",
    "4 - LOW": "4 - Low",
    "LOW": "4 - Low",
}

# State aliases: trimmed, lower-cased raw text -> state label.
STATE_ALIASES: dict[str, str] = {
    "resolved": "Resolved",
    "closed": "Closed",
    "in progress": "In Progress",
    "new": "New",
    "on hold": "On Hold",
}

# Breach flag: trimmed, upper-cased raw text -> flag.  Anything else is NULL.
SLA_FLAG_ALIASES: dict[str, str] = {"YES": "Yes", "NO": "No"}

# Label given to a priority or state that matches no alias.
UNKNOWN_LABEL = "Unknown"

# Defaults the SQL preset gives to missing dimension values.
CATEGORY_DEFAULT = "Unknown"  # upper-cased afterwards, so it reads UNKNOWN
DIMENSION_DEFAULT = "Unknown"

# States that mean the ticket was worked to an end.
DONE_STATES: tuple[str, ...] = ("Resolved", "Closed")

# Texts the SQL preset reads as "no resolve time" (after trimming spaces).
SQL_RESOLVED_NULL_TOKENS: tuple[str, ...] = ("", "NULL", "null", "N/A", "n/a")

# Texts the export preset reads as missing in every column (after stripping).
EXPORT_NULL_TOKENS: tuple[str, ...] = ("", "NULL", "null", "N/A", "n/a", "NA", "na", "None", "TBD")

# The 17 text columns of a raw ticket record, in export order.
TICKET_TEXT_COLUMNS: tuple[str, ...] = (
    "incident_id",
    "number",
    "user_id",
    "cohort_month",
    "months_since_onboard",
    "opened_at",
    "resolved_at",
    "priority",
    "state",
    "category",
    "assignment_group",
    "location",
    "resolution_hrs",
    "sla_breached",
    "reopen_count",
    "short_description",
    "close_notes",
)

# Full raw record: arrival position first, then the text columns.
RAW_COLUMNS: tuple[str, ...] = ("ingest_seq",) + TICKET_TEXT_COLUMNS

# Retention horizon: ages 0 to 11 months are tracked.
FIRST_AGE = 0
LAST_AGE = 11

ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@lru_cache(maxsize=1)
def unicode_whitespace() -> str:
    """Every character Python's ``str.strip()`` removes, as one string.

    The export preset strips values the way Python does, so the set is taken
    from Python's own definition of white space rather than typed out.
    """
    return "".join(chr(i) for i in range(sys.maxunicode + 1) if chr(i).isspace())
