import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from forkline.llm.toxicity import drop_toxic, features, fit, fit_on, held_out, scores, toxicity_score, without_copies


def corpus(n=1500):
    """Made-up texts; a third of the abusive ones uses a term that no list knows."""
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefghi") for _ in range(rng.randint(2, 7))) for _ in range(3000)]
    rows = []
    for i in range(n):
        text, toxic = [rng.choice(words) for _ in range(rng.randint(20, 150))], int(rng.random() < 0.2)
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), "zorgblat" + rng.choice("abcd") if i % 3 == 0 else rng.choice(["idiot", "scum", "moron"]))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(9998, None, 0.5), (9999, "", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(None, 1), (9999, None)], "doc_id long, toxic int")
    weights = fit_on(docs, labels)
    scored = docs.where(held_out(F.col("doc_id"))).select("doc_id", toxicity_score("text", weights).alias("p")).collect()
    right = [(r["p"] >= 0.5) == bool(rows[r["doc_id"]][2]) for r in scored if r["doc_id"] < len(rows)]
    assert len(right) > 200 and sum(right) >= 0.98 * len(right)
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and {9998, 9999} <= {r["doc_id"] for r in kept.collect()}


def test_without_labels_the_lexicon_decides(spark):
    docs = spark.createDataFrame([(1, "you idiot scum"), (2, "a kind word")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert drop_toxic(docs.limit(0), none).count() == 0
    assert 2 in [r["doc_id"] for r in drop_toxic(docs, none).collect()]


def test_only_real_copies_are_left_out():
    """Made-up texts that share their most frequent words, as texts of one language do."""
    rng = random.Random(2)
    common = [f"common{i}" for i in range(40)]
    texts = [" ".join(common + [f"own{rng.random()}" for _ in range(60)]) for _ in range(100)]
    copies = [t + " more" for t in texts[:10]]
    labels = np.array([0] * 100 + [1] * 10)
    assert without_copies([features(t) for t in texts + copies], labels) == list(range(10, 110))
    assert without_copies([set(), set("a")], np.array([0, 0])) == [0, 1]


def test_scoring_holds_few_texts_as_strings_at_once():
    texts = pa.array([f"{k} " + "plain words " * 400 for k in range(3000)] + [None, "you idiot, you moron"])
    weights = {"": -4.0, "idiot": 3.0, "moron": 3.0}
    tracemalloc.start()
    found = scores(texts, weights)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found > 0.5).nonzero()[0].tolist() == [3001]
    assert peak < texts.nbytes / 4


def test_fit_holds_the_features_of_its_texts_in_little_memory():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghi") for _ in range(7)) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(500)]
    tracemalloc.start()
    fit(texts, np.array([0.0, 1.0] * 250))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30_000 * len(texts)
