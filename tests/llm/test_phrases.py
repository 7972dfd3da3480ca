import random
import re
from collections import Counter, defaultdict

from winback.llm import phrases


def brute_force(rows, least, top):
    """Collocations counted phrase by phrase in plain Python."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        rows = []
        for p, a in frequent.items():
            longer = (q for q in frequent if len(q) > len(p) and frequent[q] >= a)
            if any(q[i : i + len(p)] == p for q in longer for i in range(len(q) - len(p) + 1)):
                continue
            score, _, l, r = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        rows.sort()
        out |= {(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(rows[:top], 1)}
    return out


def made_up_rows():
    """Random words of a small vocabulary, with odd letters, marks and repeated rows."""
    draw = random.Random(5)
    words = ["the", "The", "of", "é", "É", "a\x01", "a", "naïve", "x-y", "日本", "\x00", "b"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ? "]
    rows = [(draw.choice(["en", "de", None]), "".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randrange(60)))) for _ in range(120)]
    return rows + [rows[0]] * 40 + [("en", None), (None, ""), ("xx", " .,\n"), ("en", "of the " * 3000)]


def test_collocations_equal_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    # Small ranges, so that lookups reach into other ranges.
    monkeypatch.setattr(phrases, "RANGE_CHARS", 3000)
    monkeypatch.setattr(phrases, "_FOLD", 50)
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as phrase", "2 as a", "3 as n")
    for least, top in ((12, 1000), (40, 5)):
        found = [tuple(r) for r in phrases.collocations(docs.repartition(5), least, top).collect()]
        assert len(found) == len(set(found))
        assert set(found) == brute_force(rows, least, top)


def test_no_documents(spark, no_documents):
    docs = no_documents.selectExpr("*", "'en' as lang")
    assert phrases.collocations(docs).collect() == []


def test_transducer_keeps_counts_and_shares_ends():
    automaton = phrases.CountTransducer()
    counts = {"": 9, "a b c": 2, "a\x01 b c": 2, "a": 4, "a d": 1, "z b c": 2}
    for phrase in sorted(counts):
        automaton.add(phrase, counts[phrase])
    states = phrases.pickle.loads(automaton.dump())
    assert dict(phrases.paths(states)) == counts
    assert phrases.weight_of(states, "a b") == 0 and phrases.weight_of(states, "q") == 0
    # "b c" ends alike after "a\x01" and "z": one chain of states serves both.
    assert states[0][states[1]][1]["a\x01"] == states[0][states[1]][1]["z"]
