"""Collocations: phrases whose words stand together more often than chance has it.

1. A first pass counts hashes of words and word pairs.  A phrase occurs at most as often as any pair in
   it, so pairs below the least count rule out almost all phrases.  What is left is kept as a bitmap of
   fixed size; its false hits cost time only.
2. A second pass counts the phrases left.  Each shard grows an acyclic automaton, whose states are
   beginnings of phrases with their counts, and hands out its phrases sorted and packed by prefix range.
3. Each range adds up the shards' counts and builds, from the sorted sums, a minimal automaton that maps
   phrases to counts.  There are the more ranges the larger the corpus, so their size stays bounded.
4. The parts of each phrase are looked up in the automaton of their range.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.llm.staging import stored
from winback.operators.ranking import top_k_per_group

MAX_WORDS = 5
# Bits of the map of frequent words and pairs, and the words that a task gathers before it counts them.
MAP_BITS = 1 << 26
SHARD_WORDS = 500_000
# Characters of the corpus for each prefix range, and the words by which phrases are dealt to ranges.
RANGE_CHARS = 16_000_000
PREFIX_WORDS = 3
# Phrases that a range gathers before it adds them up.
_FOLD = 1_000_000
_SEGMENT = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BREAK = b"\xff"  # in no UTF-8 text
_TO_WORDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", _BREAK * 10 + b" ")


_COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


def _rows(lang: str, found: list[tuple[str, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "phrase": [p for p, _ in found], "n": [n for _, n in found]}, _COUNTED)


class CountTransducer:
    """Minimal acyclic automaton over words that maps phrases to counts.

    Phrases are added in sorted order.  Only the last phrase's path can still change, so a state that
    a new phrase leaves is closed and shared with an equal earlier one.  A control character sorts
    before the space between words, so a later phrase can come back to a closed state: it is opened again.
    """

    def __init__(self) -> None:
        self.states: list[tuple[int, dict[str, int]]] = []
        self._known: dict[tuple, int] = {}
        self._path: list[tuple[str, int, dict[str, int]]] = [("", 0, {})]
        self.size = 0

    def add(self, phrase: str, weight: int) -> None:
        words = phrase.split(" ") if phrase else []
        same = 0
        while same < min(len(words), len(self._path) - 1) and self._path[same + 1][0] == words[same]:
            same += 1
        self._close(same)
        for word in words[same:]:
            closed = self._path[-1][2].get(word)
            weight_now, arcs = (0, {}) if closed is None else self.states[closed]
            self._path.append((word, weight_now, dict(arcs)))
        self._path[-1] = (self._path[-1][0], weight, self._path[-1][2])
        self.size += 1

    def _close(self, depth: int) -> None:
        while len(self._path) > depth + 1:
            word, weight, arcs = self._path.pop()
            self._path[-1][2][word] = self._state(weight, arcs)

    def _state(self, weight: int, arcs: dict[str, int]) -> int:
        key = (weight, *arcs.items())
        if key not in self._known:
            self._known[key] = len(self.states)
            self.states.append((weight, arcs))
        return self._known[key]

    def dump(self) -> bytes:
        self._close(0)
        root = self._state(*self._path[0][1:])
        return pickle.dumps((self.states, root))


def weight_of(automaton: tuple, phrase: str) -> int:
    """Count of a phrase, 0 if the automaton lacks it."""
    states, state = automaton
    for word in phrase.split(" ") if phrase else []:
        state = states[state][1].get(word)
        if state is None:
            return 0
    return states[state][0]


def paths(automaton: tuple) -> Iterator[tuple[str, int]]:
    """All phrases with their counts."""
    states, root = automaton
    stack = [(root, "")]
    while stack:
        state, phrase = stack.pop()
        weight, arcs = states[state]
        if weight:
            yield phrase, weight
        stack += [(child, f"{phrase} {word}" if phrase else word) for word, child in arcs.items()]


def _seed(lang: str) -> int:
    return xxhash.xxh3_64_intdigest(lang.encode("utf-8", "surrogatepass"))


class _Shard:
    """Words of one language, numbered as they come; number 0 ends a piece."""

    def __init__(self, lang: str):
        self.seed = _seed(lang)
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.numbers[_BREAK]
        self.parts: list[np.ndarray] = []
        self.size = 0

    def read(self, text: str) -> None:
        data = text.encode("utf-8", "surrogatepass").lower().translate(_TO_WORDS)
        start = 0
        while start < len(data):
            # Long texts are cut at spaces, so their words never all exist at once as objects.
            end = data.find(b" ", start + _SEGMENT)
            end = len(data) if end < 0 else end
            words = data[start:end].replace(_BREAK, b" \xff ").split()
            self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
            self.size += len(words)
            start = end
        self.parts.append(np.zeros(1, np.int64))

    def sequence(self) -> np.ndarray:
        self.parts = [np.concatenate(self.parts)]
        return self.parts[0]

    def hashes(self) -> np.ndarray:
        return np.fromiter((xxhash.xxh3_64_intdigest(w, self.seed) for w in self.numbers), np.uint64, len(self.numbers))


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    value = (first * _ODD) ^ second
    return (value ^ (value >> np.uint64(31))) * _ODD


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Shard]]:
    """Shards of about SHARD_WORDS words."""
    shards: dict[str, _Shard] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            lang = lang.as_py()
            shards.setdefault(lang, _Shard(lang)).read(text.as_py())
            if shards[lang].size > SHARD_WORDS:
                yield lang, shards.pop(lang)
    yield from shards.items()


def _gram_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and count of every word and pair of a shard."""
    for _, shard in _shards(batches):
        words, hashes = shard.sequence(), shard.hashes()
        singles = np.bincount(words, minlength=len(hashes))[1:]
        pairs = (words[:-1] << 32) | words[1:]
        pairs = np.sort(pairs[(words[:-1] > 0) & (words[1:] > 0)])
        firsts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else np.zeros(0, np.int64)
        counts = np.diff(np.append(firsts, len(pairs)))
        pairs = pairs[firsts]
        gram = np.concatenate([hashes[1:], _pair_hashes(hashes[pairs >> 32], hashes[pairs & 0xFFFFFFFF])])
        yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(np.concatenate([singles, counts]))], ["gram", "n"])


def frequent_map(texts: DataFrame, least: int) -> np.ndarray:
    """Bitmap of the hashes of words and pairs that occur ``least`` times or more."""
    grams = texts.mapInArrow(_gram_hashes, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.pmod("gram", F.lit(MAP_BITS))
    # At most MAP_BITS / 64 rows, whatever the corpus.
    cells = grams.select((bit / 64).cast("int").alias("cell"), F.expr(f"shiftleft(1L, cast(pmod(gram, {MAP_BITS}) % 64 as int))").alias("bits"))
    rows = cells.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(MAP_BITS // 64, np.int64)
    bits[rows["cell"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(MAP_BITS - 1)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def shard_phrases(shard: _Shard, bits: np.ndarray, ranges: int) -> pa.Table:
    """(range, phrase, n) of a shard, sorted by range and phrase; the empty phrase stands for all words.

    States are numbered depth by depth: a state is its parent's number and its last word.
    """
    words, hashes = shard.sequence(), shard.hashes()
    names = pa.array([w.decode("utf-8", "replace") for w in shard.numbers], pa.large_string())
    at = np.flatnonzero(words > 0)
    found = [(np.zeros(1, np.uint64), pa.array([""], pa.large_string()), np.array([len(at)]))]
    at = at[_marked(bits, hashes)[words[at]]]
    state = np.zeros(len(at), np.int64)
    for depth in range(MAX_WORDS):
        if depth:
            # Every shard ends with a break, so a next word exists.
            last, following = words[at + depth - 1], words[at + depth]
            kept = (following > 0) & _marked(bits, _pair_hashes(hashes[last], hashes[following]))
            at, state = at[kept], state[kept]
        keys, state, counts = np.unique((state << 32) | words[at + depth], return_inverse=True, return_counts=True)
        parent, word = keys >> 32, keys & 0xFFFFFFFF
        if depth:
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(parent)), names.take(pa.array(word)), pa.scalar(" ", pa.large_string()))
            prefix = _pair_hashes(prefix[parent], hashes[word]) if depth < PREFIX_WORDS else prefix[parent]
        else:
            phrases, prefix = names.take(pa.array(word)), hashes[word]
        found.append((prefix % np.uint64(ranges), phrases, counts))
    where, phrases, counts = zip(*found)
    table = pa.table({"range": np.concatenate(where).astype(np.int64), "phrase": pa.chunked_array(phrases), "n": np.concatenate(counts)})
    return table.sort_by([("range", "ascending"), ("phrase", "ascending")])


def range_of(lang: str, phrase: str, ranges: int) -> int:
    """The range to which shards deal a phrase."""
    seed, prefix = _seed(lang), None
    for word in phrase.split(" ")[:PREFIX_WORDS]:
        own = np.array([xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"), seed)], np.uint64)
        prefix = own if prefix is None else _pair_hashes(prefix, own)
    return int(prefix[0]) % ranges


def _packed(run: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, run.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(run)
    return out.getvalue().to_pybytes()


def _summed(runs: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(runs).group_by("phrase", use_threads=False).aggregate([("n", "sum")]).rename_columns(["phrase", "n"])


def phrase_counts(texts: DataFrame, least: int, ranges: int) -> DataFrame:
    """Automata of all phrases that occur ``least`` times or more: (lang, range, automaton)."""
    bits = frequent_map(texts, least)

    def count_phrases(batches):
        for lang, shard in _shards(batches):
            found = shard_phrases(shard, bits, ranges)
            present, starts = np.unique(found["range"].to_numpy(), return_index=True)
            for where, start, end in zip(present.tolist(), starts.tolist(), [*starts[1:].tolist(), len(found)]):
                run = _packed(found.slice(start, end - start).select(["phrase", "n"]))
                yield pa.RecordBatch.from_pydict({"lang": [lang], "range": [where], "run": [run]})

    def unite(runs: pa.Table) -> pa.Table:
        total, gathered = [], 0
        for run in runs["run"]:
            total.append(pa.ipc.open_stream(run.as_buffer()).read_all())
            gathered += len(total[-1])
            if gathered > _FOLD:
                total, gathered = [_summed(total)], 0
        summed = _summed(total)
        kept = summed.filter((pc.field("n") >= least) | (pc.field("phrase") == "")).sort_by("phrase")
        automaton = CountTransducer()
        for phrase, n in zip(kept["phrase"].to_pylist(), kept["n"].to_pylist()):
            automaton.add(phrase, n)
        return pa.table({"lang": runs["lang"][:1], "range": runs["range"][:1], "automaton": pa.array([automaton.dump()], pa.binary())})

    counted = texts.mapInArrow(count_phrases, "lang string, range long, run binary")
    return stored(counted.groupBy("lang", "range").applyInArrow(unite, "lang string, range long, automaton binary"), "phrase-ranges")


def look_up(parts: DataFrame, automata: DataFrame, ranges: int) -> DataFrame:
    """(lang, phrase, f) for distinct (lang, phrase) rows, each from the automaton of its range."""

    def route(batches):
        for b in batches:
            found = [range_of(lang, p, ranges) for lang, p in zip(b["lang"].to_pylist(), b["phrase"].to_pylist())]
            yield pa.RecordBatch.from_arrays([b["lang"], b["phrase"], pa.array(found, pa.int64())], ["lang", "phrase", "range"])

    def compose(wanted: pa.Table, automata: pa.Table) -> pa.Table:
        automaton = pickle.loads(automata["automaton"][0].as_py()) if len(automata) else ([(0, {})], 0)
        weights = [weight_of(automaton, p) for p in wanted["phrase"].to_pylist()]
        return pa.table({"lang": wanted["lang"], "phrase": wanted["phrase"], "f": pa.array(weights, pa.int64())})

    routed = parts.select("lang", "phrase").mapInArrow(route, "lang string, phrase string, range long")
    return routed.groupBy("lang", "range").cogroup(automata.groupBy("lang", "range")).applyInArrow(compose, "lang string, phrase string, f long")


def _phrases(automata: DataFrame) -> DataFrame:
    """(lang, phrase, a) of all automata."""

    def spell(batches):
        for b in batches:
            for lang, automaton in zip(b["lang"].to_pylist(), b["automaton"]):
                yield _rows(lang, list(paths(pickle.loads(automaton.as_py()))))

    return automata.select("lang", "automaton").mapInArrow(spell, "lang string, phrase string, n long").withColumnRenamed("n", "a")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language among phrases of 2 to 5 words found ``least`` times or more.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends; phrases lie within
    pieces.  Of a phrase's cuts in two, that with the lowest score decides, then the shortest first part:
    score = floor(1000 * a * n / (l * r)) with the counts of the phrase, all words, and both parts.
    Phrases inside a longer one that is as frequent are dropped.  Returns (lang, rank, phrase, a, l, r,
    n, score).  Null languages count as ``und``; null and empty texts add nothing; repeated rows count
    each; other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ranges = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // RANGE_CHARS
    automata = phrase_counts(texts, least, ranges)
    spelled = stored(_phrases(automata), "phrases")
    totals = spelled.where("phrase = ''").select("lang", F.col("a").alias("n"))
    candidates = spelled.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.expr("slice(words, 1, k)"), " ").alias("first"), F.array_join(F.expr("slice(words, k + 1, size(words))"), " ").alias("rest"))
    parts = cuts.select("lang", F.explode(F.array("first", "rest")).alias("phrase")).distinct()
    found = stored(look_up(parts, automata, ranges), "phrase-parts")
    left = found.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = found.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    # Counts stay below 10^15, so the products fit the decimals and the division is exact.
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(totals, "lang").withColumn(
        "score", F.expr("(cast(1000 * a as decimal(19)) * cast(n as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    )
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), s -> transform(sequence(1, size(words) - s + 1), i -> array_join(slice(words, i, s), ' '))))")
    inside = candidates.where(F.size("words") > 2).select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("a")))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    return top_k_per_group(kept, ["lang"], order, top, ["phrase"]).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
