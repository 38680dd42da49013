"""Text clean-up expressions for member and event fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end of a value ((?U) makes \s match all of it).
_OUTER_SPACE = r"(?U)^\s+|\s+$"
# Runs of Unicode white space inside a value.
_INNER_SPACE = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware); null stays null."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def collapse_spaces(c: Column | str) -> Column:
    """Strip outer white space and turn each inner run of white space into one space."""
    return F.regexp_replace(strip_spaces(c), _INNER_SPACE, " ")


def handle_key(c: Column | str) -> Column:
    """Case- and padding-insensitive key of a login handle."""
    return F.lower(strip_spaces(c))


def normalized_action(c: Column | str) -> Column:
    """A change-event action trimmed and lower-cased, or null unless it is add or remove."""
    a = F.lower(strip_spaces(c))
    return F.when(a.isin("add", "remove"), a)
