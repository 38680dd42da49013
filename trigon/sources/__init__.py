"""Readers: tables by name and edge lists from text."""

from trigon.sources.edge_text import bad_edge_lines, parse_edge_lines, read_edge_list
from trigon.sources.tables import read_table

__all__ = ["bad_edge_lines", "parse_edge_lines", "read_edge_list", "read_table"]
