"""Text column rules shared by cleaning, curation and search.

All rules are native Spark expressions, so they stay inside whole-stage code
generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The placeholder the landing store uses for missing text.
NOT_GIVEN = "Not Given"

# Code points that Python's str.strip() removes: tab to carriage return,
# the four information separators 0x1C-0x1F, space, NEL (0x85) and every
# Unicode space, line and paragraph separator (general category Z).
WHITESPACE_CLASS = r"[\t-\r\x1c-\x20\x85\p{Z}]"
_EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip``."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def tidy_lines(col: Column) -> Column:
    """Split on ``\\n``, strip each line, drop blank lines and rejoin with ``\\n``.

    White space only text becomes ``""``; inner runs of spaces, ``\\r`` inside a
    line and HTML entities are kept.
    """
    lines = F.transform(F.split(col, "\n", -1), strip_unicode)
    return F.array_join(F.filter(lines, lambda line: line != F.lit("")), "\n")


def clean_text(col: Column, default: str = NOT_GIVEN) -> Column:
    """Clean one text field of a raw article.

    NULL and ``""`` give ``default``; anything else goes through
    :func:`tidy_lines`.
    """
    return F.when(col.isNull() | (col == F.lit("")), F.lit(default)).otherwise(tidy_lines(col))


def upper_title(col: Column) -> Column:
    """Full Unicode upper-casing (``ß`` becomes ``SS``)."""
    return F.upper(col)


def lower_text(col: Column) -> Column:
    """Lower-case a text that may have been upper-cased before.

    Spark drops the upper-casing from ``lower(upper(x))``, although that turns
    ``ß`` into ``ss``.  The empty text in between keeps both.
    """
    return F.lower(F.concat(col, F.lit("")))


def lower_code(col: Column) -> Column:
    """Lower-case a country code, the join key of the country lookup."""
    return F.lower(col)


def default_unmatched(col: Column, default: str = NOT_GIVEN) -> Column:
    """Fill the looked-up value when the lookup found no row."""
    return F.coalesce(col, F.lit(default))


def search_text(query: str) -> str:
    """Validate a search text: 3 to 100 characters, taken as given."""
    if query is None or not 3 <= len(query) <= 100:
        raise ValueError("search text must be 3 to 100 characters long")
    return query


def join_authors(col: Column, sep: str = ",") -> Column:
    """Join an authors list with a bare separator; ``[]`` gives ``""`` and NULL stays NULL."""
    return F.array_join(col, sep)
