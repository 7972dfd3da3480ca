"""Groups of near copies: an exact Jaccard join of word-shingle sets.

Two texts link when their sets of shingles share at least ``percent`` of their union.  The join
finds every link that decides a group without comparing all texts:

1. Texts with equal sets form one class at once.
2. Under any one order of all shingles, two linked texts share a shingle in their prefixes (the
   first ``n - percent * n + 1`` shingles).  Orders that put rare shingles first leave nearly all
   texts without a partner there.  Counts are taken anew among the texts that remain, so each
   count is another order, and a candidate has to pass under every one of them.
3. Remaining pairs share a prefix shingle under one order (an equi-join) and under a second one
   (an overlap test) before their whole sets are compared.
4. Large groups are joined through hubs first; afterwards only pairs of different groups are
   compared, so copies are never expanded into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.llm.shingles import shingle_hashes, word_hashes
from winback.llm.staging import stored, working_tables
from winback.operators.components import connected_components, with_roots

# Shingles are kept as 48-bit numbers: two different shingles of a pair of 10,000-word texts
# coincide with a chance below one in a million.
_BITS = 48
_BYTES = _BITS // 8
# Texts of more shingles take part with those whose hash lies in the lowest SAMPLED share of all
# hashes; that share always holds a common one, as it has more shingles than may differ.
_SHORT = 200
_SAMPLED = 0.3
_RECOUNTS = 2
_HUB_ROUNDS = 4
# Row numbers, 8 bytes each, that may be sent to every executor.
_BROADCAST_ROWS = 4_000_000

_SETS = "row long, doc_id {id}, n_shingles long, set_key binary, shingles binary, spare array<int>"


def near_copies(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text, any others).

    ``component_id`` is the smallest doc_id reachable by links, itself included.  Null and empty
    texts have no shingles and link with nothing; a text of fewer words than a shingle is one
    shingle.  Rows may repeat, and each is returned.  Null ids are passed over when the smallest
    is taken, so a group without any id has a null one.
    """
    sets = stored(_shingle_sets(docs, percent, shingle_words), "shingle-sets")
    classes = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("row").alias("node"))
    members = stored(
        sets.select("row", "doc_id", "n_shingles", "set_key", "spare")
        .join(classes, "set_key", "left")
        .select("row", "doc_id", "n_shingles", "spare", F.coalesce("node", "row").alias("node")),
        "shingle-classes",
    )
    labels = _linked_classes(sets, members, percent)
    labelled = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component").select("doc_id", "n_shingles", "component_id")


def drop_near_copies(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near copies: that with the smallest doc_id.

    Rows that share a doc_id count as one document; rows without one always stay.
    """
    with working_tables(docs.sparkSession):
        groups = near_copies(docs, percent, shingle_words)
        surplus = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "surplus-copies", lasting=True)
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def _may_differ(n, percent: int):
    """How many of ``n`` shingles can be missing from a linked text."""
    return n - (n * percent + 99) // 100


def _shingle_sets(docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    schema = _SETS.format(id=docs.schema["doc_id"].dataType.simpleString())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, blobs, spares = [], [], [], []
            for text in batch.column("text"):
                found = np.unique(shingle_hashes(word_hashes(text.as_py()), shingle_words))
                kept = np.unique(found >> np.uint64(64 - _BITS))
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                blobs.append(kept.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_BYTES].tobytes())
                spares.append(_spare(kept, percent))
            columns = [batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(blobs, pa.binary()), pa.array(spares, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_shingles", "set_key", "shingles", "spare"])

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text")).mapInArrow(build, schema)


def _unpack(blob: bytes) -> np.ndarray:
    packed = np.frombuffer(blob, np.uint8).reshape(-1, _BYTES)
    out = np.zeros((len(packed), 8), np.uint8)
    out[:, :_BYTES] = packed
    return out.view("<u8").ravel()


def _sampled(shingles: np.ndarray) -> np.ndarray:
    return shingles[shingles < np.uint64(int(_SAMPLED * 2**_BITS))]


def _spare(shingles: np.ndarray, percent: int) -> list[int | None]:
    """For all shingles and for the sampled share: how many can be without a partner before the prefix is.

    Null where the text takes no part.  Linked texts both take part with all shingles, or both
    with the sampled ones: short texts do the first, long ones the second, and those between, as
    well as texts whose sample is smaller than their prefix, do both.
    """
    n = len(shingles)
    prefix = _may_differ(n, percent) + 1
    sampled = len(_sampled(shingles))
    whole = n - prefix if 0 < n <= _SHORT or 0 < sampled < prefix or n and not sampled else None
    return [whole, sampled - prefix if n * 100 >= _SHORT * percent else None]


def _tokens(sets: DataFrame) -> DataFrame:
    """(part, token): each set's shingles, for all shingles and for the sampled share apart."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                parts, tokens = [], []
                rows = batch.slice(start, 500)
                for row, blob, spare in zip(*(rows.column(c).to_pylist() for c in ("row", "shingles", "spare"))):
                    shingles = _unpack(blob)
                    for k, found in ((0, shingles), (1, _sampled(shingles))):
                        if spare[k] is not None:
                            parts.append(np.full(len(found), row * 2 + k, np.int64))
                            tokens.append((found * np.uint64(2) + np.uint64(k)).astype(np.int64))
                if parts:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(parts)), pa.array(np.concatenate(tokens))], ["part", "token"])

    return sets.where("n_shingles > 0").select("row", "shingles", "spare").mapInArrow(build, "part long, token long")


def _shared(tokens: DataFrame) -> DataFrame:
    """The rows whose token occurs in another set too."""
    repeated = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    return tokens.join(repeated, "token").select("part", "token", "sets")


def _recounted(shared: DataFrame, parts: DataFrame) -> DataFrame:
    """``shared`` (part, token, sets) without the parts that cannot have a partner, and counted anew without them."""
    for _ in range(_RECOUNTS):
        open_parts = shared.groupBy("part").agg(F.count(F.lit(1)).alias("found")).join(parts, "part").where("found > spare").select("part")
        shared = stored(_shared(shared.drop("sets").join(open_parts, "part", "left_semi")), "shared-shingles")
    return shared


def _linked_classes(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the classes that link with another."""
    firsts = members.where("row = node and n_shingles > 0")
    parts = firsts.select("node", F.posexplode("spare").alias("k", "spare")).where("spare is not null")
    parts = stored(parts.select((F.col("node") * 2 + F.col("k")).alias("part"), "spare"), "shingle-parts")
    shared = _recounted(stored(_shared(_tokens(sets)), "shared-shingles"), parts)

    # What is left is compared again with all its shingles, under the orders of their own counts.
    nodes = stored(shared.select(F.shiftright("part", 1).alias("row")).distinct(), "near-copy-nodes")
    if nodes.count() <= _BROADCAST_ROWS:
        nodes = F.broadcast(nodes)  # else all sets are moved to find the few that are left
    left = sets.select("row", "n_shingles", "shingles").join(nodes, "row").withColumn("spare", F.array((F.col("n_shingles") - _may_differ_in(percent) - 1).cast("int"), F.lit(None)))
    left = stored(left, "near-copy-candidates")
    parts = left.select((F.col("row") * 2).alias("part"), F.col("row").alias("node"), "n_shingles", F.get("spare", F.lit(0)).alias("spare"))
    shared = _recounted(stored(_shared(_tokens(left)), "shared-shingles"), parts)

    blocks, active = _prefixes(shared, parts, left, percent)
    labels = active.select("node", F.col("node").alias("component"))
    joined = labels.limit(0)
    for turn in range(_HUB_ROUNDS):
        found = stored(_verified(_candidates(blocks.join(labels, "node"), turn, True, percent), active, percent), "near-copy-links")
        if found.isEmpty():
            break
        joined = _merged(joined, found)
        labels = active.select("node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    found = stored(_verified(_candidates(blocks.join(labels, "node"), 0, False, percent), active, percent), "near-copy-links")
    return joined if found.isEmpty() else _merged(joined, found)


def _merged(joined: DataFrame, found: DataFrame) -> DataFrame:
    """The components (node, component) after the links ``found`` (a, b) have joined some of them."""
    links = found.unionByName(joined.select(F.col("node").alias("a"), F.col("component").alias("b")))
    return with_roots(connected_components(links, "a", "b"))


def _may_differ_in(percent: int):
    return F.col("n_shingles") - F.expr(f"(n_shingles * {percent} + 99) div 100")


def _prefixes(shared: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Blocks (token, node, size, place, alone) under one order, and the nodes in them with their sets and second prefix."""
    own = Window.partitionBy("part")
    ranked = (
        shared.join(parts, "part")
        .withColumn("found", F.count(F.lit(1)).over(own))
        .withColumn("first", F.row_number().over(own.orderBy("sets", "token")))
        .withColumn("second", F.row_number().over(own.orderBy("sets", F.xxhash64("token"))))
        .withColumn("length", F.col("found") - F.col("spare"))
        .where("first <= length or second <= length")
    )
    ranked = stored(ranked.withColumn("place", _may_differ_in(percent) + F.col("first") - F.col("length")), "shingle-prefixes")
    alone = ((_may_differ_in(percent) + 1 - F.col("length")) / F.col("n_shingles")).alias("alone")
    blocks = ranked.where("first <= length").select("token", "node", F.col("n_shingles").alias("size"), "place", alone)
    second = ranked.where("second <= length").groupBy("node").agg(F.collect_list("token").alias("second"))
    active = second.join(sets.select(F.col("row").alias("node"), "n_shingles", "shingles"), "node")
    return blocks, stored(active, "near-copy-sets")


def _candidates(blocks: DataFrame, turn: int, through_hubs: bool, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of different components that share a block.

    Each block has one hub: first the text with the smallest share of shingles that no other text
    has, as it is the closest to the rest of its group, and in later turns a random one.  With
    ``through_hubs`` members are paired with it alone.  Otherwise
    all pairs across components are formed; as one of the two is then outside the hub's component,
    the members of a large group are not paired with each other.
    """
    closest = F.col("alone") if turn == 0 else F.lit(0.0)
    hub = F.min(F.struct(closest.alias("closest"), F.xxhash64("node", F.lit(turn)).alias("draw"), "node", "size", "place", "component"))
    hubs = blocks.groupBy("token").agg(hub.alias("hub"), F.min("component").alias("least"), F.max("component").alias("most"))
    hubs = hubs.where("least <> most").select("token", *[F.col(f"hub.{c}").alias(f"other_{c}") for c in ("node", "size", "place", "component")])
    outside = blocks.join(hubs, "token").where("component <> other_component")
    if not through_hubs:
        others = blocks.select("token", *[F.col(c).alias(f"other_{c}") for c in ("node", "size", "place")], F.col("component").alias("other_group"))
        outside = outside.drop("other_node", "other_size", "other_place").join(others, "token")
        outside = outside.where("component <> other_group and (other_group = other_component or component < other_group)")
    # Shingles before the first common one are in one text only, which bounds what the two can share.
    most = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    reachable = most * 100 >= (F.col("size") + F.col("other_size") - most) * percent
    return outside.where(reachable).select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def _verified(pairs: DataFrame, active: DataFrame, percent: int) -> DataFrame:
    """The pairs that link, by their whole sets."""
    side = lambda name: active.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("second", "n_shingles", "shingles")])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right, n, m in zip(*(batch.column(c) for c in ("a_shingles", "b_shingles", "a_n_shingles", "b_n_shingles"))):
                common = len(np.intersect1d(_unpack(left.as_py()), _unpack(right.as_py()), assume_unique=True))
                keep.append(100 * common >= percent * (n.as_py() + m.as_py() - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    candidates = pairs.join(side("a"), "a").join(side("b"), "b").where(F.arrays_overlap("a_second", "b_second"))
    return candidates.select("a", "b", "a_shingles", "b_shingles", "a_n_shingles", "b_n_shingles").mapInArrow(compare, "a long, b long")
