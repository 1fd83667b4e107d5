"""Class bigram model: exact base scores, a proper distribution, and a gain on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from macrotide.llm.brown import CLASSES, best_classes, exchange, fit, score_documents, score_held_out

SCHEMA = "doc_id long, text string, n long, word string"


def check_base(rows, got):
    held = {i: zlib.crc32(b"" if i is None else str(i).encode()) % 7 == 2 for i, _ in rows}
    words = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    counts = Counter(w for i, _ in rows if not held[i] for w in words[i])
    total, room = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    for r in got:
        said = words[r["doc_id"]]
        want = sum(math.log10((counts[w] + 1) / room) for w in said)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held[r["doc_id"]], len(said), sum(counts[w] > 0 for w in said), total)
        assert math.isclose(r["base_score"], want, rel_tol=1e-9, abs_tol=1e-9) and r["score"] < 0


def test_real_documents(spark, more_tables, monkeypatch):
    import macrotide.llm.brown as brown

    monkeypatch.setattr(brown, "KNOWN_WORDS", 3000)  # most words' counts are joined
    docs = spark.read.parquet(f"{more_tables}/documents.parquet")
    got = score_held_out(docs).collect()
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert len(got) == len(rows)
    check_base(rows, got)
    held = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "one"), (4, "One two " * 9000), (None, "two"), (5, "new é")]
    check_base(rows, score_held_out(spark.createDataFrame([(*r, 1, "w") for r in rows], SCHEMA)).collect())
    assert score_held_out(spark.createDataFrame([], SCHEMA)).collect() == []


def test_exchange_finds_alternating_classes():
    rng = random.Random(2)
    pairs = np.zeros((21, 21))
    for _ in range(20_000):  # words 1-10 are always followed by words 11-20
        a, b = rng.randrange(1, 11), rng.randrange(11, 21)
        pairs[a, b] += 1
        pairs[b, rng.randrange(1, 11)] += 1
    of = exchange(pairs, 3)  # one class is for ends
    assert len(set(of[1:11])) == len(set(of[11:])) == 1 and of[1] != of[11]


def test_words_outside_the_head_get_the_class_of_their_neighbours(spark, monkeypatch):
    import macrotide.llm.brown as brown

    monkeypatch.setattr(brown, "HEAD_WORDS", 20)
    rng = random.Random(5)
    # Made-up words of two kinds that always alternate; their endings tell nothing.
    kinds = [[f"{kind}{k}{rng.choice('abcdefgh')}{rng.choice('abcdefgh')}" for k in range(300)] for kind in "pq"]
    pick = lambda words: words[min(int(rng.paretovariate(0.6)) - 1, 299)]
    rows = [(i, " ".join(pick(kinds[k % 2]) for k in range(60)), 1, "w") for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("held_out", F.col("doc_id") % 5 == 0)
    train = docs.where("not held_out")
    total = lambda moves: score_documents(docs, fit(train, moves)).where("held_out").agg(F.sum("score")).first()[0]
    assert total(2) > total(0) + 500


def test_best_class_against_every_choice():
    rng = np.random.default_rng(3)
    table, around = rng.integers(1, 90, (CLASSES, CLASSES)) + 0.5, rng.integers(0, 4, (30, 2 * CLASSES))
    for row, got in zip(around, best_classes(around, table), strict=True):
        n = np.log(table.sum(axis=1))
        said = [sum(row[c] * (math.log(table[k, c]) - n[k]) + row[CLASSES + c] * (math.log(table[c, k]) - n[k]) for c in range(CLASSES)) for k in range(1, CLASSES)]
        assert got == 1 + int(np.argmax(said))


def test_scores_are_probabilities(spark):
    words = [(0, "a b a c"), (3, "b a"), (4, "c b a")]
    train = spark.createDataFrame([(*r, 1, "w") for r in words], SCHEMA)
    model = fit(train)
    # Every step's choices, an unseen word in each class included, sum to one.
    step = 10 ** model.transition
    assert np.allclose(step.sum(axis=1), 1)
    held = np.bincount(model.classes, model.counts + 1, CLASSES) + 1
    assert np.allclose(held, 10 ** model.within)
