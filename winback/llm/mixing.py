"""Mixing sources to target weights.

The documents of each source are cut into blocks by a keyed hash; documents that are long for their
source are blocks of their own.  A source's target fixes which of its blocks the mix takes; a splitting tree then deals those quotas out to the output shards:
each node gives its left half a multivariate hypergeometric draw of the blocks it holds, so every
shard gets a random sample without replacement and the totals stay exact.  Shards draw their blocks
from a keyed permutation, each block once, and shuffle their documents locally.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.llm.staging import stored

# Hashed blocks over all sources together, and also long documents, but for one block and LONG_SHARE
# documents more for each source.  This bounds the tables that the driver plans with and that tasks
# get whole, whatever the size of the corpus.
MAX_BLOCKS = 50_000
# A document is long if it holds more words than a block, or than this part of its source.
LONG_SHARE = 1_000
# Words that a block holds at least, if its source has as many.
MIN_BLOCK_WORDS = 20_000


def source_targets(sizes: Sequence[float], weights: Sequence[float], total: float, most_passes: float) -> np.ndarray:
    """Share ``total`` by weight; no source gets over ``most_passes`` times its size.

    What a source cannot take is shared again among the others by weight, until none is above.
    """
    caps = np.asarray(sizes, float) * most_passes
    weights = np.asarray(weights, float)
    targets, free = np.zeros(len(caps)), np.ones(len(caps), bool)
    while free.any():
        share = (total - caps[~free].sum()) * weights / weights[free].sum()
        over = free & (share > caps)
        if not over.any():
            targets[free] = share[free]
            break
        free &= ~over
    targets[~free] = caps[~free]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); columns add up to ``quotas``.

    A node of the tree holds the quotas of a run of shards, and splits them in proportion to the
    number of shards on either side.
    """
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    rng = np.random.default_rng([seed, shards])
    held = int(quotas.sum())
    # numpy's "marginals" method takes populations of any size.
    drawn = rng.multivariate_hypergeometric(quotas, round(held * left / shards), method="marginals")
    return np.vstack([split_quotas(drawn, left, seed * 2 + 1), split_quotas(quotas - drawn, shards - left, seed * 2 + 2)])


def sized(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with ``size`` (words of the text, 0 for null) and ``draw``, its place in all random orders."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return docs.withColumns({"size": F.size(words).cast("long"), "draw": F.xxhash64(F.lit(seed), "doc_id", text)})


def mix(rows: DataFrame, weights: Sequence[float] = (3, 1, 2), epochs: float = 1.5, most_passes: int = 2, shards: int = 16, seed: int = 0, sizes: DataFrame | None = None) -> DataFrame:
    """``rows`` (source, size, draw, any others; see ``sized``) with what the mix takes of each.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``epochs`` times
    all words.  Adds source_size, target (its source's words in the mix) and shards, an array with
    one shard number for each time the row is taken; it is empty for rows left out.  Rows without
    words count for nothing and are taken as often as the rest of their block.  The last block of
    a source is taken in part, so the words taken stay below the target by less than a thousandth of
    the source, unless it has too few short documents to fill what its long ones leave.
    The same input gives the same mix.  ``rows`` is read several times; where that is dear, ``sizes`` can
    hold its source, size and draw as a stored table to plan with.

    There is one weight for each source, so the sources are planned on the driver.
    """
    # Packed, so that no other column can clash with those made here; old ones of these names are replaced.
    added = ["source_size", "target", "shards"]
    names = [c for c in rows.columns if c not in added]
    rows = rows.select("source", "size", "draw", F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    columns = [*[F.col(f"row.`{c}`") for c in names], *added]
    planned = rows if sizes is None else sizes
    sources = planned.groupBy("source").agg(F.sum("size").alias("words")).collect()
    sources.sort(key=lambda r: (r.source is None, (r.source or "").encode("utf-8", "surrogatepass")))
    spark = rows.sparkSession
    totals = np.array([r.words for r in sources], np.int64)
    if not len(totals):
        empty = {"source_size": F.lit(0).cast("long"), "target": F.lit(0.0), "shards": F.array().cast("array<int>")}
        return rows.withColumns(empty).select(*columns)
    targets = source_targets(totals, np.resize(np.asarray(weights, float), len(totals)), epochs * totals.sum(), most_passes)
    block_words = max(MIN_BLOCK_WORDS, int(totals.sum()) // MAX_BLOCKS)
    counts = np.maximum(1, totals // block_words)

    longest = np.minimum(block_words, totals // LONG_SHARE)
    plan = [(r.source, i, int(n), int(m), int(s), float(t)) for i, (r, n, m, s, t) in enumerate(zip(sources, counts, longest, totals, targets))]
    plan = spark.createDataFrame(plan, "planned_source string, source_no int, blocks int, longest long, source_size long, target double")
    same = F.col("source").cast("string").eqNullSafe(F.col("planned_source"))
    # Long documents have negative blocks.
    alone = F.least("draw", F.bitwise_not("draw"))
    block = F.when(F.col("size") > F.col("longest"), alone).otherwise(F.pmod("draw", "blocks"))
    blocked = rows.join(F.broadcast(plan), same).withColumn("block", block)
    words = planned.join(F.broadcast(plan), same).withColumn("block", block).groupBy("source_no", "block").agg(F.sum("size").alias("words"), F.max("size").alias("longest")).toPandas()

    taken = _deal_blocks(words, totals, targets, shards, seed)
    schema = "source_no int, block long, shards array<int>, part_shard int, part_words double"
    dealt = blocked.join(F.broadcast(spark.createDataFrame(taken, schema)), ["source_no", "block"])

    whole = dealt.where("part_shard is null")
    partial = _fill(dealt.where("part_shard is not null"))
    return whole.select(*columns).unionByName(partial.select(*columns))


def _fill(partial: DataFrame, turns: int = 3) -> DataFrame:
    """Take documents of the block that a target ends in, in random order, while they fit.

    A document that is too long for what is left is passed over, and shorter ones fill the gap in
    the next turn.
    """
    block = Window.partitionBy("source_no", "block")
    order = block.orderBy(F.xxhash64("draw"), "draw").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = partial.withColumns({"left": F.col("part_words"), "took": F.lit(False)})
    for _ in range(turns):
        fits = ~F.col("took") & (F.col("size") <= F.col("left"))
        filled = filled.withColumn("upto", F.sum(F.when(fits, F.col("size")).otherwise(0)).over(order))
        filled = filled.withColumn("new", fits & (F.col("upto") <= F.col("left")))
        filled = filled.withColumn("left", F.col("left") - F.sum(F.when(F.col("new"), F.col("size")).otherwise(0)).over(block))
        filled = filled.withColumn("took", F.col("took") | F.col("new"))
    return filled.withColumn("shards", F.when(F.col("took"), F.array_append("shards", F.col("part_shard"))).otherwise(F.col("shards")))


def _long_taken(sizes: np.ndarray, left: float, total: float, rng: np.random.Generator) -> np.ndarray:
    """Which documents of ``sizes``, longest first, to take for ``left`` of ``total`` words.

    Each is taken at random in proportion, but never if it is too long for what is left, and always
    if all that follows could not fill what is left.
    """
    taken = np.zeros(len(sizes), bool)
    for k, (size, draw) in enumerate(zip(sizes, rng.random(len(sizes)))):
        taken[k] = size <= left and (left > total - size or draw * total < left)
        left -= size if taken[k] else 0
        total -= size
    return taken


def _deal_blocks(words, sizes: np.ndarray, targets: np.ndarray, shards: int, seed: int) -> list[tuple]:
    """(source_no, block, shards, part_shard, part_words) for every block."""
    draws, rest = [], []
    for source, own in words.sort_values(["source_no", "block"]).groupby("source_no"):
        size, target = sizes[source], targets[source]
        passes = int(target // size) if size else 0
        rng = np.random.default_rng([seed, source])
        left = target - passes * size
        long = own[own.block < 0].sort_values(["words", "block"], ascending=[False, True])
        long_taken = _long_taken(long.words.to_numpy(), left, size, rng)
        left -= long.words[long_taken].sum()
        short = own[own.block >= 0]
        short = short.iloc[rng.permutation(len(short))]
        ends = short.words.cumsum().to_numpy()
        full = int(np.searchsorted(ends, left, side="right")) if left > 0 else 0
        draws.append(np.concatenate([np.tile(own.block.to_numpy(), passes), long.block[long_taken], short.block[:full]]).astype(np.int64))
        part = left - (ends[full - 1] if full else 0)
        # What stays open is shorter than the longest document of the block taken in part.
        unused = pd.concat([short[full:], long[~long_taken]])
        enough = unused[unused.words >= part].sort_values("longest", kind="stable")
        rest.append((int(enough.block.iloc[0]), float(part)) if len(enough) and part > 0 else None)
    quotas = split_quotas(np.array([len(d) for d in draws], np.int64), shards, seed)
    out = []
    for source, (drawn, part) in enumerate(zip(draws, rest)):
        # Shards take their quotas one after another from the permuted blocks.
        of = {int(b): [] for b in words.block[words.source_no == source]}
        for block, shard in zip(drawn, np.repeat(np.arange(shards), quotas[:, source])):
            of[int(block)].append(int(shard))
        for block, dealt in of.items():
            last = part is not None and part[0] == block
            out.append((source, block, dealt, (source + seed) % shards if last else None, part[1] if last else None))
    return out


def mixed_documents(docs: DataFrame, shards: int = 16, seed: int = 0, **options) -> DataFrame:
    """The mix itself: each taken document with its ``mix_shard``, as often as it is taken, shuffled within the shard."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    whole = sized(docs.select("doc_id", "source", "text", F.struct(*columns).alias("document")), seed).drop("text", "doc_id")
    # Sizes are stored for the plan; the documents themselves are read where they lie.
    sizes = stored(whole.select("source", "size", "draw"), "document-sizes")
    dealt = mix(whole, shards=shards, seed=seed, sizes=sizes, **options)
    copies = dealt.select("document", "draw", F.posexplode("shards").alias("copy", "shard"))
    spread = copies.withColumn("order", F.xxhash64("draw", "copy", F.lit(seed)))
    # A shard is as large as the corpus makes it, so its rows are sorted in ranges, not in one task.
    ordered = spread.repartitionByRange("shard", "order").sortWithinPartitions("shard", "order")
    return ordered.select(*[F.col(f"document.`{c}`") for c in docs.columns if c != "mix_shard"], F.col("shard").alias("mix_shard"))
