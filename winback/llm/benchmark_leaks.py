"""Benchmark passages in a corpus, also when their parts were put in another order.

A document that shares a run of ``MIN_TILE`` words with a benchmark item (a seed) is compared with
that item by greedy string tiling: the longest common run of unmarked words is marked in both, again
and again, until no run of ``MIN_TILE`` words is left.  The item has leaked if the tiles cover
enough of it; the order of the tiles does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.llm.shingles import shingle_hashes, word_hashes

MIN_TILE = 5
MIN_COVERAGE = 0.5
# The benchmark is held against all documents in blocks of about this many characters, so what a
# task gets is bounded however long the benchmark is.
BLOCK_CHARS = 20_000_000
_BASE = 0x9E3779B97F4A7C15


class Items:
    """Words and seeds of a block of benchmark items."""

    def __init__(self, ids: list, texts: list[str | None], min_tile: int):
        self.ids = ids
        self.words = [word_hashes(t) for t in texts]
        self.min_tile = min_tile
        # Items shorter than a tile are matched as a whole.
        self.widths = sorted({min(min_tile, len(w)) for w in self.words if len(w)})
        self.seeds = {}
        for width in self.widths:
            own = [(shingle_hashes(w, min_tile), i) for i, w in enumerate(self.words) if min(min_tile, len(w)) == width]
            hashes = np.concatenate([h for h, _ in own])
            items = np.concatenate([np.full(len(h), i) for h, i in own])
            order = np.argsort(hashes, kind="stable")
            self.seeds[width] = hashes[order], items[order]

    def coverages(self, text: str | None) -> dict[int, float]:
        """Share of each item (by position) that the tiles in ``text`` cover; items without a seed are left out."""
        words = word_hashes(text)
        out = {}
        for width in self.widths:
            if len(words) < width:
                continue
            seeds, items = self.seeds[width]
            found = shingle_hashes(words, width)
            at = np.searchsorted(seeds, found)
            hits = np.flatnonzero(seeds[np.minimum(at, len(seeds) - 1)] == found)
            if not len(hits):
                continue
            # Only words within a seed can be part of a tile.
            near = np.zeros(len(words), bool)
            for k in range(width):
                near[hits + k] = True
            kept = np.flatnonzero(near)
            last = np.searchsorted(seeds, found[hits], side="right")
            shared = {int(i) for a, b in set(zip(at[hits].tolist(), last.tolist())) for i in items[a:b]}
            breaks = np.concatenate([[True], np.diff(kept) > 1])
            for item in shared:
                out[item] = tiled_share(self.words[item], words[kept], breaks, width)
        return out


def tiled_share(item: np.ndarray, text: np.ndarray, breaks: np.ndarray, min_tile: int) -> float:
    """Share of ``item`` that greedy string tiling covers with runs of ``text``.

    ``breaks`` marks words of ``text`` that do not follow the one before them.
    """
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    item_sums, text_sums = _running(item), _running(text)
    no_breaks = np.zeros(len(item), bool)

    def is_common(length: int) -> bool:
        (i, own), (j, other) = windows(length)
        _, a, b = np.intersect1d(own, other, return_indices=True)
        return any(np.array_equal(item[x : x + length], text[y : y + length]) for x, y in zip(i[a].tolist(), j[b].tolist()))

    def windows(length: int):
        return _windows(item_sums, free_item, no_breaks, length), _windows(text_sums, free_text, breaks, length)

    def mark(length: int) -> None:
        (own_starts, own), (starts, values) = windows(length)
        shared = np.isin(values, own)
        at: dict[int, list[int]] = {}
        for j, value in zip(starts[shared][::-1].tolist(), values[shared][::-1].tolist()):
            at.setdefault(value, []).append(j)
        # Tiles are at least this long, so one that overlaps a window covers its first or last word.
        free = lambda words, k: words[k] and words[k + length - 1]
        for i, value in zip(own_starts.tolist(), own.tolist()):
            places = at.get(value, [])
            # A place once marked stays so, hence each is looked at once, however often a window repeats.
            while places and not free(free_text, places[-1]):
                places.pop()
            if places and free(free_item, i) and np.array_equal(item[i : i + length], text[places[-1] : places[-1] + length]):
                j = places.pop()
                free_item[i : i + length] = free_text[j : j + length] = False

    longest = min(len(item), len(text))
    while True:
        low, high = min_tile - 1, longest
        while low < high:  # if a run of some length is common, so are shorter ones
            middle = (low + high + 1) // 2
            low, high = (middle, high) if is_common(middle) else (low, middle - 1)
        if low < min_tile:
            return float(1 - free_item.mean())
        mark(low)
        longest = low


def _running(words: np.ndarray) -> np.ndarray:
    """Sums of word * base^position, from which the hash of any window follows by subtraction."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_BASE, len(words)), dtype=np.uint64)])


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _windows(sums: np.ndarray, free: np.ndarray, breaks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and Karp-Rabin hashes of the windows of unmarked, adjacent words."""
    count = len(free) - length + 1
    if count <= 0:
        return np.zeros(0, int), np.zeros(0, np.uint64)
    marked = np.concatenate([[0], np.cumsum(~free)])
    broken = np.concatenate([[0], np.cumsum(breaks)])
    starts = np.arange(count)
    starts = starts[(marked[starts + length] == marked[starts]) & (broken[starts + length] == broken[starts + 1])]
    shifts = _powers(pow(_BASE, -1, 1 << 64), count)
    return starts, (sums[starts + length] - sums[starts]) * shifts[starts]


def _blocks(benchmark: DataFrame, min_tile: int) -> Iterator[Items]:
    """The benchmark's items in blocks of bounded size; items without words are left out."""
    ids, texts, held = [], [], 0
    for row in benchmark.select("item_id", F.col("text").cast("string").alias("text")).where(r"text rlike '[^\\x20\\x09-\\x0D]'").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        held += len(row.text)
        if held >= BLOCK_CHARS:
            yield Items(ids, texts, min_tile)
            ids, texts, held = [], [], 0
    if ids:
        yield Items(ids, texts, min_tile)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_tile: int = MIN_TILE, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage) for every document and item of which it holds at least ``min_coverage``.

    Reads doc_id and text of ``docs``, item_id and text of ``benchmark``.  Texts that are null or
    have no words match nothing.  Repeated documents or items give a row each.
    """
    types = [f.dataType.simpleString() for f in (docs.schema["doc_id"], benchmark.schema["item_id"])]
    schema = f"doc_id {types[0]}, item_id {types[1]}, coverage double"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark, min_tile):

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, ids, shares = [], [], []
                for k, text in enumerate(batch.column("text")):
                    for item, share in items.coverages(text.as_py()).items():
                        if share >= min_coverage:
                            rows.append(k)
                            ids.append(items.ids[item])
                            shares.append(share)
                if rows:
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), pa.array(ids), pa.array(shares)], ["doc_id", "item_id", "coverage"])

        found = found.unionByName(docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(search, schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_tile: int = MIN_TILE, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; each row is judged by its own text."""
    for items in _blocks(benchmark, min_tile):

        def clean(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("text")
                yield batch.filter(pa.array([max(items.coverages(t.as_py()).values(), default=0) < min_coverage for t in texts], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
