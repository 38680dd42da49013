"""Id parsing and the degree rank order, as built-in Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with code point 0..32 (controls and the ASCII space) are dropped from both
# ends of an id field before it is checked.
_OUTER_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"
# An id is an optional sign followed by ASCII digits only.
_SIGNED_DIGITS = r"^[+-]?[0-9]+$"


def parse_id(field: Column) -> Column:
    """Parse a text field as a signed 64-bit id, or null when it is not one.

    Leading and trailing characters of code point <= 32 are ignored; what remains must be
    an optional ``+``/``-`` and ASCII digits that fit in a signed 64-bit integer. Anything
    else (empty, letters, full-width digits, ``NULL``, overflow) gives null.
    """
    trimmed = F.regexp_replace(field, _OUTER_CONTROL, "")
    return F.when(trimmed.rlike(_SIGNED_DIGITS), trimmed.try_cast("long"))


def rank_before(a_degree: Column | str, a: Column | str, b_degree: Column | str, b: Column | str) -> Column:
    """True when node ``a`` comes before node ``b`` in the rank order (degree, then id)."""
    ad, av, bd, bv = (F.col(c) if isinstance(c, str) else c for c in (a_degree, a, b_degree, b))
    return (ad < bd) | ((ad == bd) & (av < bv))



def utc_day(ts: Column | str) -> Column:
    """Calendar day of a UTC timestamp (stored without zone, as UTC wall-clock time)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(t.cast("timestamp_ntz"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s.cast("timestamp_ntz"), e.cast("timestamp_ntz"))
