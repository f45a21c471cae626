"""Connected components: paths, hubs and odd links against union-find."""

from __future__ import annotations

import random

import pytest

from costscope.operators.linked import connected_components


def union_find(pairs):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a is None or b is None:
            continue
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent) if root(x) != x}


def path(n, seed):
    order = list(range(n))
    random.Random(seed).shuffle(order)
    return list(zip(order, order[1:]))


CASES = {
    "ordered path": [(i, i + 1) for i in range(300)],
    "shuffled path": path(300, 1),
    "hub": [(7, i) for i in range(2000)],
    "odd links": [(1, 1), (2, 3), (3, 2), (2, 3), (None, 4), (5, None)],
    "random": [(random.Random(i).randrange(900), random.Random(-i).randrange(900)) for i in range(500)],
}


@pytest.mark.parametrize("name", CASES)
def test_components_match_union_find(spark, name):
    rows = connected_components(spark.createDataFrame(CASES[name], "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == union_find(CASES[name])
    assert len(rows) == len({r.node for r in rows})


def test_no_links_give_no_rows(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
