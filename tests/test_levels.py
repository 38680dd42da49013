"""Levels settle to the right values, and late rounds deal with few groups."""

from __future__ import annotations

import itertools

import pytest

from conftest import arcs_df
from trigon.operators.truss import truss_numbers
from trigon.session import Scratch


class Watched(Scratch):
    """Notes how many groups each round takes up."""

    def __init__(self, spark):
        super().__init__(spark, "watched")
        self.groups = []

    def keep(self, df):
        table = super().keep(df)
        if "u_sinks" in table.columns:
            self.groups.append(table.count())
        return table


def test_truss_numbers_take_up_only_the_triangles_of_sinking_edges(spark, monkeypatch):
    taken, keep = [], Scratch.keep

    def watched(self, df):
        table = keep(self, df)
        if "a_sinks" in table.columns:
            taken.append(table.count())
        return table

    monkeypatch.setattr(Scratch, "keep", watched)
    ids = [[100 + 7 * row + column for column in range(7)] for row in range(7)]  # a net that comes undone from its rim
    net = [(ids[r][c], ids[r + dr][c + dc]) for r in range(7) for c in range(7) for dr, dc in ((0, 1), (1, 0), (1, -1))
           if r + dr < 7 and 0 <= c + dc < 7]
    edges = [*itertools.combinations(range(5), 2), *net]
    found = {(r.u, r.v): r.truss for r in truss_numbers(arcs_df(spark, edges)).collect()}
    assert found == {edge: 5 if edge[1] < 5 else 3 for edge in edges}
    assert taken[0] == 10 + 72 and len(taken) > 2 and max(taken[2:]) < 72
