from __future__ import annotations

import random

import pytest

from cairnflow.llm.components import components


def smallest_reachable(links):
    low = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


@pytest.mark.parametrize("links_per_task", [15, 1000])
def test_every_node_gets_the_smallest_it_reaches(spark, links_per_task):
    rng = random.Random(5)
    chain = list(range(100, 140))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(7, n) for n in range(8, 30)] + [(50, 51), (51, 50), (50, 51), (-3, 60)]
    rng.shuffle(links)
    edges = spark.createDataFrame(links, "a bigint, b bigint").repartition(5)
    got = components(edges, links_per_task).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == smallest_reachable(links)
    assert components(edges.where("a > 1000"), links_per_task).count() == 0
