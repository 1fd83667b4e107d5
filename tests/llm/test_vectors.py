"""Near vectors against a comparison of all pairs."""

import numpy as np
import pyarrow as pa

import macrotide.llm.vectors as vectors
from macrotide.llm.vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, unit string, weight int"


def brute(rows, least=0.9):
    sound = [(i, np.array(v, np.float64)) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    ids, units = [i for i, _ in sound], np.stack([v / np.linalg.norm(v) for _, v in sound])
    near = units @ units.T >= least
    np.fill_diagonal(near, False)
    low = np.array(ids)
    while True:
        new = np.minimum(low, np.where(near, low[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (new == low).all():
            break
        low = new
    out = {i: (0, i) for i, _ in rows}
    return out | {i: (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), low, strict=True)}


def made_up_rows():
    rng, rows = np.random.default_rng(1), []
    for size in (1, 1, 2, 5, 40, 90):
        center = rng.normal(size=16)
        rows += [(center + rng.normal(size=16) * 0.12).astype(np.float32).tolist() for _ in range(size)]
        rows += [center.astype(np.float32).tolist()] * (size // 2)
    rows += [rng.normal(size=16).astype(np.float32).tolist() for _ in range(150)]
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    return list(enumerate(rows))


def recall(got, want):
    links = sum(n for n, _ in want.values())
    return sum(min(got[i][0], want[i][0]) for i in want) / links if links else 1.0


def test_links_of_made_up_vectors(spark, monkeypatch):
    rows = made_up_rows()
    want = brute(rows)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(spark.createDataFrame([(*r, "u", 1) for r in rows], SCHEMA)).collect()}
    assert got.keys() == want.keys() and all(got[i][0] <= want[i][0] for i in want) and recall(got, want) > 0.9
    monkeypatch.setattr(vectors, "BLOCK", 16)  # lists cut into blocks find the same links
    again = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(spark.createDataFrame([(*r, "u", 1) for r in rows], SCHEMA)).collect()}
    assert again == got


def test_links_near_the_threshold_with_thousands_of_pivots(spark):
    rng, pairs = np.random.default_rng(4), 2000
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one, other = unit(rng.normal(size=(pairs, 64))), rng.normal(size=(pairs, 64))
    other = unit(other - (other * one).sum(axis=1, keepdims=True) * one)
    cosine = rng.uniform(0.9001, 0.92, size=(pairs, 1))
    rows = np.concatenate([one, cosine * one + np.sqrt(1 - cosine ** 2) * other, rng.normal(size=(20_000, 64))])
    table = pa.table({"vec_id": np.arange(len(rows)), "embedding": pa.array(list(rows), pa.list_(pa.float64()))})
    found = near_vectors(spark.createDataFrame(table), pivots=4096).where("n_links > 0").count()
    assert 0.93 * 2 * pairs <= found <= 2 * pairs, found


def test_real_vectors(spark, more_tables):
    data = spark.read.parquet(f"{more_tables}/embeddings.parquet")
    want = brute([(r["vec_id"], r["embedding"]) for r in data.collect()])
    rows = near_vectors(data).collect()
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in rows}
    assert recall(got, want) >= 0.95 and all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows)


def test_tables_without_links(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    one = near_vectors(spark.createDataFrame([(3, [1.0, 0.0], None, None), (None, None, None, None)], SCHEMA)).collect()
    assert sorted(map(tuple, one), key=str) == sorted([(3, 0, 3, True), (None, 0, None, True)], key=str)
