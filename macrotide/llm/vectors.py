"""Near-duplicate vectors through an index of pivot permutations.

Each vector is described by its nearest reference points (pivots), in order. An inverted list per
pivot holds the vectors that have it among their nearest. Two vectors of a list are compared by
cosine if they share enough pivots. A long list is cut into blocks and its pairs of blocks are dealt
over tasks, so no list is capped and none has to fit into one task. Links are counted where they are
found and never written out pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.llm.components import components, written

#: Pivots kept per vector, and how many of them two vectors must share to be compared. Asking for more
#: than two loses links near the threshold once there are thousands of pivots.
NEAREST, SHARED = 8, 2
MOST_PIVOTS = 4096
#: Vectors of a list compared at a time.
BLOCK = 1024

_INDEXED = "vec long, weight long, unit array<double>, pivots array<int>"
_FOUND = "a long, b long, links long"


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(dtype, copy=False) if len(column) else np.zeros((0, 1), dtype)


def fit_pivots(vectors: DataFrame, count: int, seed: int = 7) -> np.ndarray:
    """Up to ``count`` pivots from a sample of four times as many vectors, none close to another."""
    total = max(1, vectors.count())
    sample = vectors.select("unit").sample(min(1.0, 6 * count / total), seed).limit(4 * count).toPandas()["unit"]
    kept: list[np.ndarray] = []
    for unit in sample:
        if len(kept) < count and (not kept or (np.stack(kept) @ unit).max() < 0.8):
            kept.append(np.asarray(unit))
    return np.stack(kept) if kept else np.zeros((0, 1))


def _index(pivots: np.ndarray) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = np.argsort(-(_matrix(batch.column("unit"), np.float64) @ pivots.T), axis=1, kind="stable")[:, :NEAREST]
                lists = pa.ListArray.from_arrays(np.arange(0, near.size + 1, near.shape[1], dtype=np.int32), near.ravel().astype(np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec", "weight", "unit", "pivots"])
    return run


def _links(block: list[pa.Table], pivot: int, same: bool, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of two blocks that are linked and whose first common pivot is this list's."""
    (one, near_one), (two, near_two) = ((_matrix(t["unit"].combine_chunks(), np.float64), _matrix(t["pivots"].combine_chunks(), np.int32)) for t in block)
    known, at = np.unique(np.concatenate([near_one.ravel(), near_two.ravel()]), return_inverse=True)
    held = np.zeros((len(one) + len(two), len(known)), np.float32)
    held[np.repeat(np.arange(len(held)), near_one.shape[1]), at.ravel()] = 1
    shared = held[:len(one)] @ held[len(one):].T
    a, b = np.nonzero(shared >= min(SHARED, near_one.shape[1]))
    if same:
        a, b = a[a < b], b[a < b]
    for k in range(0, len(a), 100_000):
        x, y = a[k: k + 100_000], b[k: k + 100_000]
        near = np.einsum("ij,ij->i", one[x], two[y]) >= least
        x, y = x[near], y[near]
        both = (near_one[x][:, :, None] == near_two[y][:, None, :]).any(axis=2)
        first = np.where(both, near_one[x], np.iinfo(np.int32).max).min(axis=1) == pivot  # each link counts in one list
        yield x[first], y[first]


def _forest(a: np.ndarray, b: np.ndarray) -> set[tuple[int, int]]:
    """Links that connect the same vectors as all of (a, b)."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y, low = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        new = low.copy()
        np.minimum.at(new, x, low[y])
        np.minimum.at(new, y, low[x])
        new = new[new]
        if (new == low).all():
            return {(int(n), int(m)) for n, m in zip(nodes, nodes[low], strict=True) if n != m}
        low = new


def _compare(least: float) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by (pivot, pair of blocks, side); a pair of blocks is held at a time."""
        held: list[pa.Table] = []

        def found() -> pa.RecordBatch:
            table = pa.concat_tables(held)
            pivot, x, y = (table[c][0].as_py() for c in ("pivot", "x", "y"))
            side = table["side"].to_numpy()
            blocks = [table.filter(pa.array(side == x)), table.filter(pa.array(side == y))]
            ids, weights = ([t[c].to_numpy() for t in blocks] for c in ("vec", "weight"))
            counts: dict[int, int] = {}
            ends: list[tuple[np.ndarray, np.ndarray]] = []
            for a, b in _links(blocks, pivot, x == y, least):
                for at, other, mine, weight in ((a, b, ids[0], weights[1]), (b, a, ids[1], weights[0])):
                    n = np.bincount(at, weights=weight[other], minlength=len(mine)).astype(np.int64)
                    for k in np.flatnonzero(n):
                        counts[int(mine[k])] = counts.get(int(mine[k]), 0) + int(n[k])
                ends.append((ids[0][a], ids[1][b]))
            rows = [(v, v, n) for v, n in counts.items()]
            if counts:
                rows += [(v, w, 0) for v, w in _forest(*(np.concatenate(e) for e in zip(*ends, strict=True)))]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["a", "b", "links"])

        last = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = np.stack([batch.column(c).to_numpy() for c in ("pivot", "x", "y")], axis=1)
            cuts = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if b > a:
                    if held and tuple(keys[a]) != last:
                        yield found()
                        held.clear()
                    last = tuple(keys[a])
                    held.append(table.slice(a, b - a))
        if held:
            yield found()
    return run


def near_vectors(embeddings: DataFrame, cosine: float = 0.9, pivots: int | None = None) -> DataFrame:
    """Links between vectors whose cosine is at least ``cosine``.

    ``embeddings`` needs ``vec_id`` and ``embedding``; other columns are ignored. The number of
    pivots grows with the square root of the number of vectors (at most 4096) unless given. Equal
    vectors are compared once and count by their number. Returns one row per row: vec_id, n_links,
    component_id (smallest vec_id reachable, itself included) and kept (whether that is itself). A
    vector that is null, empty, zero, has null or non-finite components or another length than most
    links with nothing. All links found are exact; a link is missed if the two share fewer than 2 of
    their 8 nearest pivots.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    sound = F.coalesce((norm > 0) & (norm < float("inf")) & ~F.isnan(norm), F.lit(False))
    rows = rows.withColumn("norm", norm).withColumn("sound", sound)
    length = rows.where("sound").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sound = F.col("sound") & (F.size("v") == length["n"])
    unit = F.when(sound, F.transform("v", lambda x: x / F.col("norm")))
    rows = written(rows.select("vec_id", unit.alias("unit")).withColumn("same", F.when(F.col("unit").isNotNull(), F.xxhash64("unit"))), "vectors")
    # One vector stands for all equal ones; it goes by the hash of its components.
    distinct = rows.where("unit is not null").groupBy(F.col("same").alias("vec")).agg(F.count("*").alias("weight"), F.min("unit").alias("unit"))
    distinct = written(distinct, "distinct-vectors")
    total = distinct.count()
    found = fit_pivots(distinct, pivots or min(MOST_PIVOTS, max(16, int(4 * total ** 0.5))))
    indexed = written(distinct.select("vec", "weight", "unit").mapInArrow(_index(found), _INDEXED), "pivot-index")
    entries = indexed.withColumn("pivot", F.explode("pivots"))
    sizes = indexed.select(F.explode("pivots").alias("pivot")).groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    side = F.pmod(F.xxhash64("vec", "pivot"), F.col("blocks")).cast("int")
    dealt = entries.join(F.broadcast(sizes), "pivot").withColumn("side", side)  # a row for each pivot only
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("x", F.least("side", "other")).withColumn("y", F.greatest("side", "other"))
    ordered = dealt.repartition("pivot", "x", "y").sortWithinPartitions("pivot", "x", "y")
    links = written(ordered.select("pivot", "x", "y", "side", "vec", "weight", "unit", "pivots").mapInArrow(_compare(cosine), _FOUND), "links")
    counts = links.where("a = b").groupBy(F.col("a").alias("same")).agg(F.sum("links").alias("others"))
    groups = components(links.where("a <> b").select("a", "b")).select(F.col("node").alias("same"), F.col("component").alias("of"))
    told = rows.where("unit is not null").drop("unit").join(counts, "same", "left").join(groups, "same", "left").join(
        distinct.select(F.col("vec").alias("same"), "weight"), "same").withColumn("of", F.coalesce("of", "same"))
    smallest = told.groupBy("of").agg(F.min("vec_id").alias("component_id"))
    linked = told.join(smallest, "of").select("vec_id", (F.coalesce("others", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    alone = rows.where("unit is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all vectors linked by a cosine of 0.9 or more."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
