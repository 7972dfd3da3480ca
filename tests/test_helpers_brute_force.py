"""Distributed helpers checked against brute-force answers on small generated rows."""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from winback.operators.identity import identity_groups
from winback.operators.ranking import rank_within_groups, top_k_per_group

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 400), st.integers(-50, 50)),
    min_size=1,
    max_size=120,
    unique_by=lambda t: (t[0], t[1]),
)


def _frame(spark, rows):
    return spark.createDataFrame([(g, f"p{i:04d}", v) for g, i, v in rows], "g string, p string, v long")


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, k=st.integers(1, 7))
def test_top_k_matches_sorting(spark, rows, k):
    df = _frame(spark, rows)
    got = {(r.g, r.rank, r.p) for r in top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("p").asc()], k, ["p"], buckets=4).collect()}
    want = set()
    by = defaultdict(list)
    for g, i, v in rows:
        by[g].append((-v, f"p{i:04d}"))
    for g, items in by.items():
        for rank, (_, p) in enumerate(sorted(items)[:k], start=1):
            want.add((g, rank, p))
    assert got == want


@settings(max_examples=5, deadline=None)
@given(rows=rows_strategy)
def test_rank_within_groups_matches_sorting(spark, rows):
    df = _frame(spark, rows).repartition(5)
    got = {(r.g, r.p, r.rank) for r in rank_within_groups(df, ["g"], [F.col("v").desc(), F.col("p").asc()]).collect()}
    by = defaultdict(list)
    for g, i, v in rows:
        by[g].append((-v, f"p{i:04d}"))
    want = {(g, p, n) for g, items in by.items() for n, (_, p) in enumerate(sorted(items), start=1)}
    assert got == want


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, p in edges:
        parent[find(("user", u))] = find(("player", p))
    groups = defaultdict(set)
    for node in list(parent):
        groups[find(node)].add(node)
    out = {}
    for members in groups.values():
        label = min(v for k, v in members if k == "user")
        for node in members:
            out[node] = (label, len(members))
    return out


def test_identity_components_match_union_find(spark):
    # A long chain u0-p0-u1-p1-...-u29 plus a small separate pair (made-up ids).
    edges = [(f"u{i:02d}", f"p{i:02d}") for i in range(30)] + [(f"u{i + 1:02d}", f"p{i:02d}") for i in range(29)]
    edges += [("x1", "q1"), ("x2", "q1")]
    df = spark.createDataFrame(edges, "user_id string, player_id string")
    got = {(r.kind, r.node): (r.component, r.size) for r in identity_groups(df).collect()}
    assert got == _union_find(edges)


def test_identity_chain_of_thousands_is_one_component(spark):
    edges = [(f"u{i:04d}", f"p{i - i % 2:04d}") for i in range(3000)] + [(f"u{i:04d}", f"p{i:04d}x") for i in range(1, 3000, 2)]
    edges += [(f"u{i + 1:04d}", f"p{i:04d}x") for i in range(1, 2999, 2)]
    df = spark.createDataFrame(edges, "user_id string, player_id string")
    got = {(r.kind, r.node): (r.component, r.size) for r in identity_groups(df).collect()}
    assert got == _union_find(edges) and len({c for c, _ in got.values()}) == 1
