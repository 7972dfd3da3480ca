import random

import numpy as np

from winback.llm import quality, queries
from tests.conftest import data_dir


def made_up_texts(count, seed):
    """(text, good): made-up sentences, and the same spoilt by marks, capitals or repeats."""
    draw = random.Random(seed)
    words = ["river", "stone", "walked", "slowly", "under", "the", "a", "bright", "house", "and", "sang"]
    spoil = [lambda w: f"{w}&&&", lambda w: f"{w.upper()}!!", lambda w: " ".join([w] * 9)]
    out = []
    for _ in range(count):
        text, good = [draw.choice(words) for _ in range(draw.randrange(20, 90))], draw.random() < 0.7
        change = draw.choice(spoil)
        out.append((" ".join(text if good else map(change, text)).capitalize() + ".", good))
    return out


def test_bad_texts_are_told_apart_without_bad_examples():
    texts = made_up_texts(700, 1)
    model = quality.train([t for t, good in texts[:300] if good], [t for t, _ in texts[300:]])
    assert 0.55 < model.prior < 0.85
    unseen = made_up_texts(300, 2)
    scores = np.array([model.score(t) for t, _ in unseen])
    good = np.array([g for _, g in unseen])
    assert scores[good].mean() > 0.8 and np.mean(scores[good] >= 0.5) > 0.95
    assert np.mean(scores[~good] >= 0.5) < 0.1


def test_odd_texts_and_missing_samples(spark, odd_documents, no_documents):
    texts = made_up_texts(80, 3)
    for model in (quality.train([t for t, g in texts if g], [t for t, _ in texts]), quality.train([], ["a"]), quality.train(["a"], [])):
        scores = quality.scored(odd_documents, model).collect()
        assert len(scores) == odd_documents.count() and all(0 <= r.score <= 1 for r in scores)
        assert quality.scored(no_documents, model).collect() == []
    labels = spark.createDataFrame([(0, 1), (2, None), (4, 0)], "doc_id long, quality int")
    trusted, unlabelled = quality.training_sample(odd_documents, labels)
    assert len(trusted) <= 1 and len(unlabelled) >= len(trusted)


def test_held_out_documents(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").dropna()
    rows = queries.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good, bad = (np.array([r.score for r in rows if r.quality == q]) for q in (1, 0))
    assert np.mean(good[:, None] > bad) > 0.98
    assert np.mean(good >= queries.GOOD_SCORE) > 0.95 and np.mean(bad >= queries.GOOD_SCORE) < 0.5
