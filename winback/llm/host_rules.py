"""Quality rules whose strictness depends on the host a document comes from.

Every document is measured by simple rules.  Those that fail a basic rule go.  The share of
documents of a host that fail any rule is then shrunk towards what is usual (a beta prior fitted
to all hosts), so that a host with few documents is not judged by chance.  On hosts whose shrunk
share is high, documents that fail one of the stricter rules go too.  A document that passes all
rules stays, whatever its host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winback.llm.staging import stored

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Stricter rules, for hosts that fail often: shares of the words or lines of a text.
STRICT_REPEATED_PERCENT = 15
STRICT_SYMBOLS_PER_WORD_PERCENT = 10
STRICT_DUPLICATE_LINES_PER_WORD_PERCENT = 2
# A host fails often if over this share of its documents break a rule.
MAX_HOST_RATE = 0.4

_SPACES = r"[\x20\x09-\x0D]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _SPACES), lambda w: w != "")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found at least twice in the text."""

    def count(windows: Column) -> Column:
        # Equal windows stand side by side once sorted; each of them covers the words up to the next.
        ordered = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def starts(rows: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(rows, i)["w"] == F.get(rows, j)["w"], F.lit(False))
            kept = F.filter(rows, lambda r, i: same(i, i - 1) | same(i, i + 1))
            return F.array_sort(F.transform(kept, lambda r: r["i"]))

        def covered(found: Column) -> Column:
            step = lambda i: F.least(F.lit(WINDOW), F.coalesce(F.get(found, i + 1) - F.get(found, i), F.lit(WINDOW)))
            return F.aggregate(F.transform(found, lambda s, i: step(i)), F.lit(0), lambda a, x: a + x)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(_let(ordered, starts), covered))

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < WINDOW, 0).otherwise(_let(_let(hashed, windows), count))


def _measures(text: Column) -> Column:
    """All measures of one text, as a struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))

    def of(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    return _let(_words(text), of)


def measured(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with the struct ``rules`` of its text's measures.

    A null text counts as an empty one: no words, and all measures are 0.
    """
    return docs.select(*keep, _measures(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("rules"))


def judged(rows: DataFrame) -> DataFrame:
    """``rows`` (source, rules, any others) with the struct ``verdict``.

    Its fields are base_failed, strict_failed, host_docs, host_rate (shrunk share of failing
    documents of the source) and kept.  Rows without a source are one host.  ``rows`` is read
    twice.  A third of all rows may come from one host: hosts are
    counted by partial aggregation, and their verdicts come back by a join that can be split.
    """
    r = lambda name: F.col(f"rules.{name}")
    base = (r("n_words") < MIN_WORDS) | (100 * r("n_repeat_words") > MAX_REPEATED_PERCENT * r("n_words"))
    strict = (
        base
        | (100 * r("n_repeat_words") > STRICT_REPEATED_PERCENT * r("n_words"))
        | (100 * r("n_symbols") > STRICT_SYMBOLS_PER_WORD_PERCENT * r("n_words"))
        | (100 * r("n_dup_lines") > STRICT_DUPLICATE_LINES_PER_WORD_PERCENT * r("n_words"))
    )
    hosts = stored(
        rows.groupBy(F.col("source").alias("host")).agg(F.count(F.lit(1)).alias("host_docs"), F.count_if(strict).alias("host_failed")),
        "host-failures",
    )
    alpha, beta = beta_prior(hosts)
    rates = hosts.withColumn("host_rate", (F.col("host_failed") + alpha) / (F.col("host_docs") + alpha + beta))
    rates = rates.select(F.struct("host").alias("_host"), F.struct("host_docs", "host_rate").alias("_rate"))
    verdict = F.struct(
        base.alias("base_failed"),
        strict.alias("strict_failed"),
        F.col("_rate.host_docs").alias("host_docs"),
        F.col("_rate.host_rate").alias("host_rate"),
        (~F.when(F.col("_rate.host_rate") > MAX_HOST_RATE, strict).otherwise(base)).alias("kept"),
    )
    joined = rows.join(rates, F.struct(F.col("source").alias("host")).eqNullSafe(F.col("_host")), "left")
    return joined.select(*[F.col(c) for c in rows.columns], verdict.alias("verdict"))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Alpha and beta of the failure rates of all hosts (host_docs, host_failed), by their moments.

    The spread between hosts is what remains of the variance of their rates without the part that
    chance explains.  If nothing remains, or there are under two hosts, the prior weighs as much
    as the mean host has documents.
    """
    rate = F.col("host_failed") / F.col("host_docs")
    row = hosts.agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum("host_failed") / F.sum("host_docs")).alias("mean"),
        F.var_pop(rate).alias("spread"),
        F.avg(1 / F.col("host_docs")).alias("inverse"),
        F.avg("host_docs").alias("size"),
    ).first()
    if not row.n:
        return 1.0, 1.0
    mean = min(max(row.mean, 1e-3), 1 - 1e-3)
    chance = mean * (1 - mean)
    between = row.spread - chance * row.inverse
    weight = chance / between - 1 if row.n > 1 and 0 < between < chance else row.size
    weight = min(max(weight, 2.0), max(row.size, 2.0))
    return mean * weight, (1 - mean) * weight


def reject_poor_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.

    Documents are measured twice, for their hosts' verdicts and for their own, so no copy of them is stored.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    kept = judged(measured(docs.withColumn("document", whole), ["document", "source"])).where("verdict.kept")
    return kept.select(*[F.col(f"document.`{c}`") for c in docs.columns])
