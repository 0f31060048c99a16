"""Search-term matching on titles and labels.

Search terms are SQL LIKE patterns matched without regard to case: ``%``
matches any run of characters, ``_`` any one character, and an empty term
matches every non-NULL text.  Terms are passed to Spark as literals, never
spliced into SQL text, so quotes in a term are harmless.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased title patterns that mark a sepsis diagnosis: the title contains
# "sepsis" or "septicemia", or starts with "septic".
SEPSIS_TITLE_PATTERNS = ("%sepsis%", "%septicemia%", "septic%")

# Item label prefix that marks a mechanical-ventilation event, lower-cased.
VENTILATION_LABEL_PATTERN = "vent%"

# Item category pattern that marks a vital-sign item.
VITAL_SIGNS_CATEGORY_PATTERN = "%vital signs%"

def clean_pattern(pattern: str) -> str:
    """Normalise backslash escapes so that Spark accepts the pattern.

    A backslash escapes ``%``, ``_`` or another backslash, which then match
    literally.  Before any other character it means nothing and is dropped
    (Spark would reject it); a trailing lone backslash matches a backslash.
    """
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch != "\\":
            out.append(ch)
            i += 1
        elif i + 1 < len(pattern) and pattern[i + 1] in "%_\\":
            out.append(pattern[i : i + 2])
            i += 2
        elif i + 1 < len(pattern):
            i += 1
        else:
            out.append("\\\\")
            i += 1
    return "".join(out)


def contains_pattern(term: str | None) -> str:
    """The LIKE pattern for "contains ``term``"; ``None`` searches for everything."""
    return "%" + clean_pattern(term or "") + "%"


def ilike(column: Column | str, pattern: str) -> Column:
    """Case-insensitive LIKE of ``column`` against a literal pattern."""
    col = F.col(column) if isinstance(column, str) else column
    return F.lower(col).like(clean_pattern(pattern).lower())


def contains_term(column: Column | str, term: str | None) -> Column:
    """True where the text contains ``term`` ignoring case; NULL text never matches."""
    return ilike(column, contains_pattern(term))


def is_sepsis_title(column: Column | str = "long_title") -> Column:
    """True for diagnosis titles that name sepsis, septicemia or start with "septic"."""
    out = None
    for pattern in SEPSIS_TITLE_PATTERNS:
        test = ilike(column, pattern)
        out = test if out is None else (out | test)
    return out
