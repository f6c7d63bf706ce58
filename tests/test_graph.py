import random

import pytest

from tramline.operators.graph import connected_components


def components(spark, nodes, edges):
    table = connected_components(spark.createDataFrame([(n,) for n in nodes], "id long"), spark.createDataFrame(edges, "src long, dst long"))
    return {r["id"]: r["component"] for r in table.collect()}


def brute(nodes, edges):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    assert components(spark, range(300), edges) == brute(range(300), edges)


def test_a_chain_of_thousands_needs_few_rounds(spark):
    order = list(range(4000))
    random.Random(3).shuffle(order)
    edges = list(zip(order, order[1:]))
    assert set(components(spark, order, edges).values()) == {0}


def test_no_edges_and_loops(spark):
    assert components(spark, [5, 6], []) == {5: 5, 6: 6}
    assert components(spark, [5, 6], [(5, 5)]) == {5: 5, 6: 6}
