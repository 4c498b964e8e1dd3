"""Connected components against a plain union of sets."""

import random

from quotelake.llm.components import components


def _expected(edges):
    root = {}
    for pair in edges:
        for node in pair:
            root.setdefault(node, node)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            least = min(root[a], root[b])
            if root[a] != least or root[b] != least:
                root[a] = root[b] = least
                changed = True
    return root


def test_paths_stars_and_random_graphs(spark):
    draw = random.Random(5)
    path = [(i, i + 1) for i in range(100, 140)]
    star = [(300, i) for i in range(200, 260)]
    sparse = [(draw.randrange(1000, 1200), draw.randrange(1000, 1200)) for _ in range(110)]
    edges = [e for e in path + star + sparse + star[:3] if e[0] != e[1]]
    draw.shuffle(edges)
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == _expected(edges)


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
