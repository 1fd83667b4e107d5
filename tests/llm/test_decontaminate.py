"""Benchmark overlaps: what must be found, what must not, and the reach of the masks."""

import itertools
import random
import re

import numpy as np

from macrotide.llm.decontaminate import LEAST_WORDS, MASKS, SAME_PERCENT, benchmark_overlaps, longest_overlap

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id string"


def test_masks_reach_every_overlap():
    """Longer runs hold a run of 13 to 25 words with no greater share of changes."""
    for size in range(LEAST_WORDS, 2 * LEAST_WORDS):
        places = [sum(1 << at + k for k, used in enumerate(m) if used == "1") for m in MASKS for at in range(size - len(m) + 1)]
        for n in range(size * (100 - SAME_PERCENT) // 100 + 1):
            for changed in itertools.combinations([1 << k for k in range(size)], n):
                assert not all(p & sum(changed) for p in places), (size, changed)


def test_longest_overlap_equals_all_spans():
    rng = np.random.default_rng(3)
    for _ in range(200):
        same = rng.random(rng.integers(1, 30)) < 0.7
        spans = [b - a for a in range(len(same)) for b in range(a + 1, len(same) + 1) if 5 * same[a:b].sum() >= 4 * (b - a)]
        first, end = longest_overlap(same)
        assert end - first == max(spans, default=0)


def test_planted_passages(spark):
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    items = [(i, text(30), "x") for i in range(4)] + [(4, text(8), None), (5, "too short", None), (6, None, None), (7, "", None)]
    changed = items[1][1].split()
    for k in (3, 11, 17, 25):
        changed[k] = "other"
    docs = [(0, text(50) + " " + items[0][1].upper().replace(" ", ", ") + " " + text(50), None), (1, text(20) + " " + " ".join(changed), None),
            (2, text(9) + " " + " ".join(items[2][1].split()[5:18]) + " " + text(9), None), (3, " ".join(items[3][1].split()[:9]) + " " + text(40), None),
            (4, text(5) + " " + items[4][1] + " " + text(5), None), (5, "too short", None), (6, None, None), (7, "", None), (8, text(30_000) + " " + items[0][1], None),
            (4, text(5) + " " + items[4][1], None), (None, items[0][1], None)]
    got = benchmark_overlaps(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["item_id"], r["n_words"]) for r in got) == [
        (-1, 0, 30), (0, 0, 30), (1, 1, 30), (2, 2, 16), (4, 4, 8), (8, 0, 30)]
    assert {r["doc_id"]: r["doc_word"] for r in got}[0] == 50
    for d, i in (([], items), (docs, [])):
        assert benchmark_overlaps(spark.createDataFrame(d, DOCS), spark.createDataFrame(i, ITEMS)).collect() == []


def test_real_documents(spark, tables):
    docs, items = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark"))
    words = lambda t: " " + " ".join(re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) + " "
    passages = {r["item_id"]: words(r["text"]) for r in items.collect()}
    whole = {(r["doc_id"], i) for r in docs.collect() for i, p in passages.items() if p in words(r["text"])}
    got = {(r["doc_id"], r["item_id"]) for r in benchmark_overlaps(docs, items).collect()}
    assert whole and whole <= got and len(got) <= 1.2 * len(whole) + 2
