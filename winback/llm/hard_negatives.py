"""Hard negatives: rows of other labels that score nearly as high for an anchor as its positives.

Rows are stored in blocks along a Hilbert curve, so a block's vectors lie close together in every
dimension.  Each block has a zone map, the least and greatest value of each dimension.  An anchor's inner
product with any row of a block lies between bounds that interval arithmetic gives from the zone map,
so a search reads the files, and compares the blocks, whose bounds reach into its score window.

Anchors take part in batches of bounded size, each compared with all blocks its windows reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.llm.staging import new_folder, stored
from winback.plans.store import brief_shuffles

SCALE = 256
BLOCK_ROWS = 1024
BATCH_ANCHORS = 16_384
CURVE_BITS = 2
# Anchors compared with a block at once, and the hits a task gathers before it keeps the best.
_ANCHORS_AT_ONCE = 512
_MAX_HITS = 2_000_000
_LISTS = pa.list_(pa.int64())
_BLOCKS = pa.schema(
    [("part", pa.int32()), ("ids", _LISTS), ("labels", _LISTS), ("anchors", pa.list_(pa.bool_())), ("vectors", _LISTS), ("lows", _LISTS), ("highs", _LISTS)]
)
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, anchor, vector) of rows without nulls and non-finite components, scaled to whole numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.coalesce(F.col("anchor"), F.lit(False)).alias("anchor"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
    )


def hilbert_keys(points: np.ndarray, bits: int) -> list[bytes]:
    """Places of points (one row each, coordinates below 2**bits) along a Hilbert curve, as sortable bytes."""
    x = points.astype(np.int64).T.copy()
    for level in reversed(range(1, bits)):
        below = (1 << level) - 1
        for axis in x:
            # The upper half of an axis turns the lower halves around; else the axis swaps with the first.
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(1, bits):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    planes = np.concatenate([(x >> level) & 1 for level in reversed(range(bits))])
    return [row.tobytes() for row in np.packbits(planes.T.astype(np.uint8), axis=1)]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(column), width), np.int64)
    lengths = np.diff(column.offsets.to_numpy())
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def store_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` of ``usable`` in blocks along the curve, one folder for each stretch of it.

    Exact repeats of a row count once.
    """
    size = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    width, reach = int(size[0] or 0), int(size[1] or 0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = (_matrix(batch.column("vector"), width) + reach) * (1 << CURVE_BITS) // (2 * reach + 1)
            keys = hilbert_keys(points, CURVE_BITS) if width else [b""] * len(batch)
            yield batch.append_column("place", pa.array(keys, pa.binary()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        ids, labels, anchors, vectors = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool), np.zeros((0, width), np.int64)

        def block(*columns):
            vectors = columns[-1]
            values = [*columns[:-1], vectors.ravel(), vectors.min(0), vectors.max(0)]
            arrays = [pa.array([part], pa.int32()), *(pa.array([v.tolist()], t.type) for v, t in zip(values, list(_BLOCKS)[1:]))]
            return pa.RecordBatch.from_arrays(arrays, schema=_BLOCKS)

        for batch in batches:
            ids = np.append(ids, batch.column("vec_id").to_numpy())
            labels = np.append(labels, batch.column("label").to_numpy())
            anchors = np.append(anchors, batch.column("anchor").to_numpy(zero_copy_only=False))
            vectors = np.concatenate([vectors, _matrix(batch.column("vector"), width)])
            new = np.append(True, (ids[1:] != ids[:-1]) | (labels[1:] != labels[:-1]) | (vectors[1:] != vectors[:-1]).any(1))[: len(ids)]
            ids, labels, anchors, vectors = ids[new], labels[new], anchors[new], vectors[new]
            # The last row stays, so that its repeats in the next batch are seen.
            while len(ids) > BLOCK_ROWS:
                yield block(*(x[:BLOCK_ROWS] for x in (ids, labels, anchors, vectors)))
                ids, labels, anchors, vectors = (x[BLOCK_ROWS:] for x in (ids, labels, anchors, vectors))
        if len(ids):
            yield block(ids, labels, anchors, vectors)

    placed = rows.mapInArrow(place, "vec_id long, label long, anchor boolean, vector array<bigint>, place binary")
    # The table is read twice, to find the bounds and to deal the rows, which is cheaper than to store it.
    dealt = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id", "label", "vector")
    schema = "part int, ids array<bigint>, labels array<bigint>, anchors array<boolean>, vectors array<bigint>, lows array<bigint>, highs array<bigint>"
    path = new_folder(rows.sparkSession, "vector-blocks")
    with brief_shuffles(rows.sparkSession):
        dealt.mapInArrow(pack, schema).write.partitionBy("part").parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def _blocks(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[list[np.ndarray]]:
    """The named columns of each block as arrays, vectors as rows."""
    for batch in batches:
        for k in range(len(batch)):
            values = [batch.column(c)[k].values.to_numpy(zero_copy_only=False) for c in columns]
            yield [v.reshape(len(values[0]), -1) if c == "vectors" else v for c, v in zip(columns, values)]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows; floating point is used where it is exact."""
    most = a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    if most < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def score_bounds(vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each vector with any vector between ``lows`` and ``highs``."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    ends = np.stack([lows, highs]).astype(np.int64)
    up, down = products(up, ends), products(down, ends)
    return up[:, 0] + down[:, 1], up[:, 1] + down[:, 0]


class Windows:
    """Score windows of a batch of anchors: for each anchor and slot the least and greatest score wanted.

    ``same`` tells whether rows of the anchor's own label are wanted or those of all others.
    """

    def __init__(self, ids, labels, vectors, lows, highs, same: bool, best: int):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lows, self.highs = lows, highs
        self.same, self.best = same, best

    def reach(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Anchors with a window that rows between ``lows`` and ``highs`` may fall into."""
        least, most = score_bounds(self.vectors, lows, highs)
        return np.flatnonzero(((most[:, None] >= self.lows) & (least[:, None] <= self.highs)).any(1))

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of these blocks for each window: (anchor, slot, vec_id, score)."""
        floors = self.lows.copy()
        hits, found = [], 0
        for ids, labels, vectors, lows, highs in _blocks(batches, ["ids", "labels", "vectors", "lows", "highs"]):
            near = self.reach(lows, highs)
            for start in range(0, len(near), _ANCHORS_AT_ONCE):
                some = near[start : start + _ANCHORS_AT_ONCE]
                scores = products(self.vectors[some], vectors)
                wanted = (self.labels[some, None] == labels) == self.same
                wanted &= self.ids[some, None] != ids
                for slot in range(floors.shape[1]):
                    anchor, row = np.nonzero(wanted & (scores >= floors[some, slot, None]) & (scores <= self.highs[some, slot, None]))
                    hits.append(np.stack([some[anchor], np.full(len(row), slot), ids[row], scores[anchor, row]]))
                    found += len(row)
                if found > _MAX_HITS:
                    hits = [self._best(np.concatenate(hits, axis=1), floors)]
                    found = hits[0].shape[1]
        if hits:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in self._best(np.concatenate(hits, axis=1), floors)], ["anchor", "slot", "vec_id", "score"])

    def _best(self, hits: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """The first ``best`` hits of each window; a full window's floor rises to its last one."""
        anchor, slot, ids, scores = hits
        hits = hits[:, np.lexsort((ids, -scores, slot, anchor))]
        window = hits[0] * floors.shape[1] + hits[1]
        firsts = np.flatnonzero(np.append(True, window[1:] != window[:-1])[: len(window)])
        rank = np.arange(len(window)) - np.repeat(firsts, np.diff(np.append(firsts, len(window))))
        last = hits[:, rank == self.best - 1]
        floors[last[0], last[1]] = last[3]
        return hits[:, rank < self.best]


def _search(blocks: DataFrame, windows: Windows) -> DataFrame:
    """The best rows of all blocks for each window: (anchor, slot, rank, vec_id, score)."""

    def reached(batches):
        for batch in batches:
            zones = _blocks(iter([batch]), ["lows", "highs"])
            parts = [p for p, zone in zip(batch.column("part").to_pylist(), zones) if len(windows.reach(*zone))]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32())], ["part"])

    # The zone maps tell which files have to be read; there is one number for each file.
    parts = [r.part for r in blocks.select("part", "lows", "highs").mapInArrow(reached, "part int").distinct().collect()]
    found = blocks.where(F.col("part").isin(parts)).mapInArrow(windows.search, "anchor long, slot long, vec_id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= windows.best)


def _anchors(blocks: DataFrame, positives: int) -> DataFrame:
    """Anchors in batches along the curve, each with a score that its last positive reaches at least.

    That score comes from the anchor's own block, where its closest rows tend to lie.
    """

    def find(batches):
        part, number = TaskContext.get().partitionId(), 0
        for ids, labels, anchors, vectors in _blocks(batches, ["ids", "labels", "anchors", "vectors"]):
            own = np.flatnonzero(anchors)
            scores = products(vectors[own], vectors)
            scores[(labels[own, None] != labels) | (ids[own, None] == ids)] = _LEAST
            floor = np.partition(scores, -positives, axis=1)[:, -positives] if len(ids) >= positives else np.full(len(own), _LEAST)
            columns = [np.full(len(own), part), np.arange(number, number + len(own)), ids[own], labels[own], floor]
            number += len(own)
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(vectors[own].tolist(), _LISTS)], ["part", "number", "vec_id", "label", "floor", "vector"])

    found = stored(blocks.mapInArrow(find, "part long, number long, vec_id long, label long, floor long, vector array<bigint>"), "anchors")
    # One row for each task that read blocks.
    sizes = found.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", before.alias("start"))
    return found.join(starts, "part").withColumn("batch", F.floor((F.col("start") + F.col("number")) / BATCH_ANCHORS))


def hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """Hard negatives of each anchor and positive.

    ``vectors`` holds vec_id (unique), label, embedding and anchor (boolean; null: no anchor); other
    columns are ignored.  Rows with a null or non-finite value take no part, and exact repeats count once;
    shorter vectors end in zeros.  Components are floor(256 * x), scores exact inner products, which have
    to fit a long.  An anchor's positives are its best ``positives`` other rows of its label.  Its
    negatives for each are the best ``negatives`` rows of other labels that score ``least`` to ``most``
    percent of the positive; equal scores go by vec_id.  Returns (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score); pairs without such rows have none.
    """
    spark = vectors.sparkSession
    blocks = store_blocks(usable(vectors))
    anchors = stored(_anchors(blocks, positives), "anchor-batches")
    path = new_folder(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    # Bounded batches: only one batch of anchors is on the driver, and sent to the tasks, at a time.
    for batch in range((anchors.agg(F.max("batch")).first()[0] or 0) + 1):
        own = anchors.where(F.col("batch") == batch).select("vec_id", "label", "floor", "vector").toArrow().combine_chunks()
        if not len(own):
            continue
        ids, labels, floors = (own[c].to_numpy() for c in ("vec_id", "label", "floor"))
        matrix = own["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        search = Windows(ids, labels, matrix, floors[:, None], np.full((len(ids), 1), _MOST), True, positives)
        with brief_shuffles(spark):
            best = _search(blocks, search).toArrow()
        # A window is empty until its positive is known.
        scores, partners = np.zeros((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
        lows, highs = np.full_like(scores, _MOST), np.full_like(scores, _LEAST)
        at = best["anchor"].to_numpy(), best["rank"].to_numpy() - 1
        scores[at], partners[at] = best["score"].to_numpy(), best["vec_id"].to_numpy()
        lows[at], highs[at] = -(-least * scores[at] // 100), most * scores[at] // 100
        found = _search(blocks, Windows(ids, labels, matrix, lows, highs, False, negatives))

        def name(batches, ids=ids, partners=partners, scores=scores):
            for b in batches:
                pair = b.column("anchor").to_numpy(), b.column("slot").to_numpy()
                columns = [pa.array(ids[pair[0]]), pa.array(partners[pair]), b.column("rank"), b.column("vec_id"), pa.array(scores[pair]), b.column("score")]
                yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

        with brief_shuffles(spark):
            found.mapInArrow(name, schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
