"""Connected components against a walk over the same pairs."""

import random

import pytest

from labelscope.llm.shared import components


def expected(pairs):
    near = {}
    for a, b in pairs:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


@pytest.mark.parametrize("by_node", [False, True])
def test_chains_stars_and_repeated_pairs(spark, by_node):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1400)]
    star = [(7, n) for n in range(2000, 2300)]
    loose = [(rng.randrange(-500, 500), rng.randrange(-500, 500)) for _ in range(300)]
    pairs = [*chain, *star, *loose, *loose[:20], (5000, 5000)]
    rng.shuffle(pairs)
    found = components(spark.createDataFrame(pairs, "a long, b long").repartition(9), by_node).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == expected(pairs)


def test_no_pairs(spark):
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
