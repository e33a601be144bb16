"""Test connected components against expected results computed in plain Python."""

import random
from itertools import pairwise

import numpy as np
import pytest

from farehouse.operators.components import connected_components
from farehouse.sources.scratch import create_local_df
from tests.compare import to_multiset


@pytest.mark.parametrize(
    ("session", "links_per_task"), [("spark", 1000), ("spread_spark", 100)]
)
def test_connected_components_on_long_chains_stars_and_cycles(
    request, monkeypatch, session, links_per_task
):
    monkeypatch.setattr("farehouse.operators.components.LINKS_PER_TASK", links_per_task)
    nodes = random.Random(0).sample([f"n{n}" for n in range(400)], 400)
    chain = nodes[:200]
    star = nodes[200:350]
    cycle = ["\U0001f695", "～", "～\0a", "～\0b"]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle * 2),
    ]
    edges += [("alone", "alone"), ("alone", None)]
    edges_df = create_local_df(
        request.getfixturevalue(session), edges, {"one": "string", "other": "string"}
    )
    expected = to_multiset(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    )
    assert to_multiset(connected_components(edges_df)) == expected
