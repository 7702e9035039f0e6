"""Connected groups against a union-find over the same edges, long chains included."""

from __future__ import annotations

import random


from punchcard.operators import graph
from punchcard.plans import roster_queries


def _union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def test_groups_equal_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(1000, 1000 + i) for i in range(1, 300)]
    got = graph.linked_groups(spark.createDataFrame(edges, "a long, b long"))
    expected = _union_find([e for e in edges if e[0] != e[1]])
    assert {r.node: r.component for r in got.collect()} == expected


def test_a_long_chain_is_one_group(spark):
    order = list(range(301))
    random.Random(1).shuffle(order)
    chain = list(zip(order, order[1:]))
    rows = graph.linked_groups(spark.createDataFrame(chain, "a long, b long")).collect()
    assert len(rows) == 301 and {r.component for r in rows} == {0}


def test_no_edges_give_no_groups(spark):
    assert graph.linked_groups(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_identity_components_equal_union_find(spark, tiny):
    got = roster_queries.identity_components(spark, tiny)
    rows = got.select("cohort", "kind", "value", "component").collect()
    nodes, edges = graph.identity_edges(
        spark.read.parquet(f"{tiny}/student_roster.parquet"), spark.read.parquet(f"{tiny}/punch_log.parquet")
    )
    expected = _union_find([((e.cohort, e.a), (e.cohort, e.b)) for e in edges.collect()])
    mark = {"no": graph.NUMBER_RANK, "name": graph.NAME_RANK}
    assert len(rows) == nodes.select("cohort", "node").distinct().count()
    for r in rows:
        key = (r.cohort, mark[r.kind] + r.value)
        _, label = expected.get(key, key)
        assert r.component == (label[1:] if label[0] == graph.NUMBER_RANK else f"name:{label[1:]}")
