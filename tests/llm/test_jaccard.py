"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pytest

from macrotide.llm import jaccard
from macrotide.llm.jaccard import near_duplicates

SCHEMA = "doc_id long, text string, source string, set_id long"


def brute(rows, size, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        n = min(size, len(w))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set()
    of = {i: i for i in sets}

    def root(i):
        while of[i] != i:
            i = of[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                of[high] = low
    return sorted((i, len(sets[i]), root(i)) for i in ids)


def made_up_rows(seed):
    """Texts with copies that differ in more and more words, and odd ones."""
    rng, rows = random.Random(seed), []
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    for length in (3, 5, 8, 14, 25, 60, 150, 400):
        for _ in range(3):
            base = [word() for _ in range(length)]
            for edits in (0, 0, 1, 1, 2, 3, 5, 8):
                text = base[:]
                for _ in range(edits):
                    text[rng.randrange(len(text))] = word()
                rows.append(" ".join(text))
            rows.append(" ".join(base[: length * 9 // 10]).upper())
    rows += [None, "", " \t\n", "one", "One", "one two three", "a " * 3000, "A b", "a b a b a b a b"]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    rows = made_up_rows(size)
    got = near_duplicates(spark.createDataFrame([(i, t, "s", 1) for i, t in rows], SCHEMA), size, percent)
    assert sorted(map(tuple, got.collect())) == brute(rows, size, percent)


@pytest.mark.parametrize("seed", range(6))
def test_small_tables_lose_no_link(spark, seed):
    """Few short texts, so that often no first candidate survives the bound."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") * 3
    base = [word() for _ in range(40)]
    rows = []
    for _ in range(19):
        text = base[:]
        for _ in range(rng.randrange(4)):
            text[rng.randrange(40)] = word()
        rows.append(" ".join(text[rng.randrange(3):]))
    rows = list(enumerate(rows))
    assert sorted(map(tuple, near_duplicates(spark.createDataFrame([(i, t, "s", 1) for i, t in rows], SCHEMA), 4, 85).collect())) == brute(rows, 4, 85)


def test_texts_just_below_the_threshold_make_few_pairs(spark, monkeypatch):
    """A large group whose members are all a little too different, and two that aren't."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    base, rows = [word() for _ in range(200)], []
    for _ in range(300):
        text = base[:]
        for k in range(7, 200, 25):
            text[k] = word()
        rows.append(" ".join(text))
    rows.append(rows[0] + " more")
    rows, compared = list(enumerate(rows)), []
    verified = jaccard._verified
    monkeypatch.setattr(jaccard, "_verified", lambda pairs, *rest: (compared.append(pairs.count()), verified(pairs, *rest))[1])
    monkeypatch.setattr(jaccard, "BLOCK", 50)
    got = near_duplicates(spark.createDataFrame([(i, t, "s", 1) for i, t in rows], SCHEMA), 4, 85)
    assert sorted(map(tuple, got.collect())) == brute(rows, 4, 85)
    assert sum(compared) < 3 * len(rows)


def test_only_cells_with_sets_that_have_not_met_are_searched(spark):
    """Cell 1 has two sets, which have met; cells 2 and 3 have the same members."""
    met = [(1, 5, 6, 9, 9), (2, 5, 6, 9, 9), (2, 5, 7, 9, 9), (3, 5, 6, 9, 9), (3, 5, 7, 9, 9), (4, 5, 6, 9, 9), (4, 5, 8, 9, 9)]
    left = jaccard._crowded(spark.createDataFrame(met, "cell long, a long, b long, n_a int, n_b int"))
    assert sorted((r["cell"], r["b"]) for r in left.collect()) == [(2, 6), (2, 7), (4, 6), (4, 8)]


def test_tree_finds_all_points_within_the_bound():
    rng = np.random.default_rng(3)
    points = rng.poisson(rng.choice([1, 3, 6], (700, 1)), (700, jaccard.COORDINATES)).astype(np.int16)
    sizes = points.sum(axis=1).astype(np.int64)
    tree = jaccard.CountTree(points, sizes)
    for i in range(0, 700, 20):
        most = np.minimum(points, points[i]).sum(axis=1)
        assert sorted(tree.near(points[i], sizes[i], 60)) == np.flatnonzero(160 * most >= 60 * (sizes + sizes[i])).tolist()


def test_real_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, near_duplicates(docs, 4, 85).collect())) == brute(rows, 4, 85)


def test_empty_table_and_missing_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    text = "the same few words here once more"
    rows = [(None, text, "s", 1), (7, text, "s", 1), (7, text, "s", 1), (None, None, None, None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 3, 7), (7, 3, 7), (7, 3, 7), (None, 0, None)], key=str)
