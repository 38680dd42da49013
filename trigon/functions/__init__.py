"""Column expressions shared by the operators."""

from trigon.functions.ids import micros_between, parse_id, rank_before, utc_day
from trigon.functions.text import collapse_spaces, handle_key, normalized_action, strip_spaces

__all__ = [
    "collapse_spaces",
    "handle_key",
    "micros_between",
    "normalized_action",
    "parse_id",
    "rank_before",
    "strip_spaces",
    "utc_day",
]
