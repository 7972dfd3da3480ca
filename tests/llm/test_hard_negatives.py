import math

import numpy as np
import pyarrow as pa
import pytest

from winback.llm import hard_negatives as hn


def brute_force(rows):
    """Every anchor against every row in plain Python."""
    rows = {(i, l, tuple(math.floor(256 * x) for x in v), a) for i, v, l, a in rows if None not in (i, v, l) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for i, label, vector, anchor in rows:
        if not anchor:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), j, l) for j, l, v, _ in rows if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(s, j) for s, j, l in scored if l != label and 30 * -p <= 100 * -s <= 90 * -p]
            out |= {(i, positive, r, j, -p, -s) for r, (s, j) in enumerate(fit[:10], 1)}
    return out


def made_up_rows(size, seed=3):
    """Random vectors, with copies, ties, nulls, non-finite values and a rare label."""
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(0, 0.3, 6).tolist(), int(rng.integers(4)), i % 10 == 0) for i in range(size)]
    rows += [(size + i, rows[0][1], i % 3, i % 10 == 0) for i in range(60)]
    rows += [(5000, None, 1, True), (5001, [1.0, None], 1, True), (5002, [math.nan] * 6, 1, True), (5003, [math.inf] * 6, 1, True)]
    return rows + [(5004, [0.5], None, True), (5005, [0.5, 0.1], 9, True), (5006, [], 1, True), (5007, [0.0] * 6, 2, None), *rows[:15]]


@pytest.fixture
def small_blocks(monkeypatch):
    for name, value in {"BLOCK_ROWS": 16, "BATCH_ANCHORS": 20}.items():
        monkeypatch.setattr(hn, name, value)


def test_negatives_equal_brute_force(spark, small_blocks):
    rows = made_up_rows(250)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, anchor boolean").selectExpr("*", "1 as rank", "2 as part")
    rows = [tuple(r)[:4] for r in table.collect()]
    found = [tuple(r) for r in hn.hard_negatives(table).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(rows)


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int, anchor boolean")
    assert hn.hard_negatives(table).collect() == []


def test_bounds_hold_and_curve_keeps_neighbours():
    rng = np.random.default_rng(0)
    vectors, others = rng.integers(-99, 99, (50, 5)), rng.integers(-99, 99, (30, 5))
    least, most = hn.score_bounds(vectors, others.min(0), others.max(0))
    scores = hn.products(vectors, others)
    assert (least <= scores.min(1)).all() and (scores.max(1) <= most).all()
    # Consecutive places of a Hilbert curve differ by one step along one axis.
    grid = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = hn.hilbert_keys(grid, 3)
    path = grid[sorted(range(len(grid)), key=keys.__getitem__)]
    assert len(set(keys)) == len(grid)
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_products_beyond_floating_point():
    a = np.array([[1 << 30, 1]])
    assert hn.products(a, a).tolist() == [[(1 << 60) + 1]]


def test_a_task_that_overflows_keeps_the_best_rows(monkeypatch):
    rng = np.random.default_rng(1)
    blocks = [(rng.permutation(40) + 40 * k, rng.integers(3, size=40), rng.integers(-9, 9, (40, 4))) for k in range(5)]
    anchors = np.arange(0, 40, 4), np.zeros(10, int), rng.integers(-9, 9, (10, 4))
    lows, highs = np.tile([[-50, 0]], (10, 1)), np.tile([[60, 90]], (10, 1))
    columns = [[*map(np.ravel, (i, l, [False] * 40, v, v.min(0), v.max(0)))] for i, l, v in blocks]
    batch = pa.RecordBatch.from_pydict({"part": [0] * 5} | {n: [c[k].tolist() for c in columns] for k, n in enumerate(hn._BLOCKS.names[1:])}, hn._BLOCKS)

    def found():
        return [b.to_pylist() for b in hn.Windows(*anchors, lows, highs, False, 3).search(iter([batch]))]

    whole = found()
    monkeypatch.setattr(hn, "_MAX_HITS", 5)
    monkeypatch.setattr(hn, "_ANCHORS_AT_ONCE", 3)
    assert whole[0] and found() == whole
