"""Component labelling of chains, stars and frequent nodes."""

from __future__ import annotations

import pytest

from leadlake.operators import components
from leadlake.operators.components import connected_components


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}


@pytest.mark.parametrize("frequent_one_in", [1, 50])
def test_components_with_frequent_nodes(spark, monkeypatch, frequent_one_in):
    """A node with very many links on both sides, whichever way its rows are joined."""
    monkeypatch.setattr(components, "FREQUENT_ONE_IN", frequent_one_in)
    links = [(500, i) for i in range(1, 1000, 2)] + [(i, i + 1) for i in range(2000, 2010)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 1 for i in [500, *range(3, 1000, 2)]} | {i: 2000 for i in range(2001, 2011)}
