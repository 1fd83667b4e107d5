"""Near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

The shingles of a document are hashed into groups, and the counts of its groups make it a point.
Three facts about two sets that are similar enough drive the join:

* They differ in few shingles, so whatever order all shingles are put in, the first few of both sets
  have one in common. With the rarest shingles first, an equi-join on them ("cells") finds every
  similar pair, and passages that many documents share bring hardly any others together.
* Their overlap is at most the sum of the smaller count of each group, which discards most other
  pairs before any set is compared.
* What survives is compared shingle by shingle.

Only connected groups of documents are asked for, so the members of a cell are first compared with
its first member alone, then those left apart with a few drawn members, and two members with each
other only if they are still apart. Equal sets count once throughout. A group of thousands of copies
thus costs thousands of comparisons, not millions, and no link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.llm.components import bounded_batches, components, written
from macrotide.llm.words import mix, shingles, word_hashes
from macrotide.session import bounded_broadcast

#: Coordinates of a point: groups whose counts bound the overlap of two sets.
COORDINATES = 256
#: Size of the table of shingle frequencies; it doesn't grow with the data.
FREQUENCY_SLOTS = 1 << 18
#: Members compared with one first member in a task; more are dealt over several tasks.
MEMBERS_PER_TASK = 500
#: Members of a cell in one R-tree, entries of one of its boxes, and the count at which a coordinate stops.
BLOCK, FANOUT, FULL = 2000, 16, 32767
#: Members drawn from a cell for those that its first set left apart.
DRAWN = 4

_POINTS = ("doc_id long, text_key long, n_shingles long, set_id long, counts array<short>, cells array<long>")
_PAIR = "a long, b long"


def set_hash(members: np.ndarray) -> int:
    """One number for a whole set of shingle hashes."""
    return int(mix(mix(members).sum(keepdims=True) + np.uint64(len(members))).view(np.int64)[0])


def _slots(members: np.ndarray) -> np.ndarray:
    return (members >> np.uint64(20)).astype(np.int64) & (FREQUENCY_SLOTS - 1)


def _count_slots(size: int):
    """(slot, n) for the shingles of all sets in a task, copies counted once."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(FREQUENCY_SLOTS, np.int64), set()
        for batch in batches:
            for _, hashes, at in word_hashes(batch.column("text")):
                for i in range(len(at) - 1):
                    members = shingles(hashes[at[i]: at[i + 1]], size)
                    if len(members) and (key := set_hash(members)) not in seen:
                        seen.add(key)
                        counts[_slots(members)] += 1
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(counts[held])], ["slot", "n"])
    return run


def shingle_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """About how many texts hold a shingle, by the slot that it is hashed to.

    The table has the same size for any input. It only decides which shingles come first, so shared
    slots cost time but no links.
    """
    counted = texts.select("text").mapInArrow(_count_slots(size), "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(FREQUENCY_SLOTS, np.int64)
    frequencies[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    return frequencies


def rare_members(members: np.ndarray, frequencies: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, so many that any similar set has one of them among its own.

    A similar set shares at least ``percent`` in a hundred of the shingles, so at most the rest can
    be missing there; one more is taken.
    """
    shared = -(-percent * len(members) // 100)
    order = np.lexsort((members, frequencies[_slots(members)]))
    return members[order[: len(members) - shared + 1]]


def _lists(parts: list[np.ndarray | None], kind: pa.DataType) -> pa.Array:
    """A list column from one array per row."""
    sizes = [0 if x is None else len(x) for x in parts]
    full = [x for x in parts if x is not None and len(x)]
    values = np.concatenate(full) if full else np.zeros(0, np.int64)
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    mask = pa.array([x is None for x in parts], pa.bool_())
    if kind == pa.int64():
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind), mask=mask)


def _describe(size: int, percent: int, frequencies: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start, hashes, at in word_hashes(batch.column("text")):
                n, ids, counts, held = [], [], [], []
                for i in range(len(at) - 1):
                    members = shingles(hashes[at[i]: at[i + 1]], size)
                    n.append(len(members))
                    if not len(members):
                        ids.append(None), counts.append(None), held.append(None)
                        continue
                    set_id = set_hash(members)
                    ids.append(set_id)
                    new = set_id not in seen  # copies within a task add no cells
                    seen.add(set_id)
                    point = np.bincount((members & np.uint64(COORDINATES - 1)).astype(np.int64), minlength=COORDINATES)
                    counts.append(np.minimum(point, FULL).astype(np.int16) if new else None)
                    held.append(rare_members(members, frequencies, percent) if new else None)
                rows = batch.slice(start, len(n))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_key"), pa.array(n, pa.int64()), pa.array(ids, pa.int64()),
                     _lists(counts, pa.int16()), _lists(held, pa.int64())],
                    ["doc_id", "text_key", "n_shingles", "set_id", "counts", "cells"])
    return run


def _meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair every set of a cell with the cell's first set; rows come ordered by cell and set."""
    last_cell = first_set = first_size = last_set = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cell, held, size = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        new = np.r_[cell[0] != last_cell, cell[1:] != cell[:-1]]
        at = np.maximum.accumulate(np.where(new, np.arange(len(cell)), 0))
        first, of_first = held[at], size[at]
        if not new[0]:
            run = int(np.argmax(new)) if new.any() else len(new)
            first[:run], of_first[:run] = first_set, first_size
        met = (first != held) & (new | np.r_[held[0] != last_set, held[1:] != held[:-1]])  # copies seen by several tasks count once
        last_cell, first_set, first_size, last_set = cell[-1], first[-1], of_first[-1], held[-1]
        yield pa.RecordBatch.from_arrays([pa.array(x[met]) for x in (cell, first, held, of_first, size)], ["cell", "a", "b", "n_a", "n_b"])


def _sizes_fit(x: str, y: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough: the smaller one is all that they could share."""
    return 100 * F.least(x, y) >= percent * F.greatest(x, y)


def _crowded(met: DataFrame) -> DataFrame:
    """The cells where sets may be left that haven't met: those of three sets or more.

    A passage that the same sets share makes many cells with the same members; one of them is enough.
    """
    members = [F.bit_xor(F.xxhash64("b", F.lit(k))).alias(f"members_{k}") for k in range(2)]
    cells = met.groupBy("cell").agg(F.count("*").alias("n"), *members).where("n > 1")
    return met.join(cells.groupBy("n", "members_0", "members_1").agg(F.min("cell").alias("cell")).select("cell"), "cell")


def _within_bound(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose group counts leave no room for the overlap that they need."""
    side = lambda x: points.select(F.col("set_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("counts").alias(f"c_{x}"))
    most = F.aggregate(F.zip_with("c_a", "c_b", lambda x, y: F.least(x, y).cast("long")), F.lit(0).cast("long"),
                       lambda total, x: total + x)
    room = (100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))
    full = F.array_max("c_a") == FULL  # counts stop there
    return pairs.join(side("a"), "a").join(side("b"), "b").where(room | full).select("a", "b")


def _shingled(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column("set_id").to_pylist()
            for start, hashes, at in word_hashes(batch.column("text")):
                rows, members = [], []
                for i in range(len(at) - 1):
                    if keys[start + i] not in seen:
                        seen.add(keys[start + i])
                        rows.append(start + i)
                        members.append(shingles(hashes[at[i]: at[i + 1]], size))
                kept = batch.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([kept.column("set_id"), kept.column("places"), _lists(members, pa.int64())],
                                                 ["set_id", "places", "members"])
    return run


def _compare(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by place, the place's first set ahead of those compared with it."""
        first_id, first = None, np.zeros(0, np.uint64)
        for batch in batches:
            a, b, members = batch.column("a").to_pylist(), batch.column("b").to_pylist(), batch.column("members")
            at, values = members.offsets.to_numpy(), members.values.to_numpy().view(np.uint64)
            linked = []
            for i in range(len(a)):
                held = values[at[i]: at[i + 1]]
                if a[i] == b[i]:
                    first_id, first = a[i], held.copy()
                elif first_id == a[i]:
                    shared = int((first[np.minimum(np.searchsorted(first, held), len(first) - 1)] == held).sum())
                    if 100 * shared >= percent * (len(first) + len(held) - shared):
                        linked.append(i)
            yield pa.RecordBatch.from_arrays([pa.array([a[i] for i in linked], pa.int64()),
                                              pa.array([b[i] for i in linked], pa.int64())], ["a", "b"])
    return run


def _verified(pairs: DataFrame, texts: DataFrame, points: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough.

    The sets are made again from the texts of the documents concerned. Those to compare with one
    set meet it in one place, or in several if they are many.
    """
    many = pairs.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK).alias("parts"))
    dealt = pairs.join(many, "a").withColumn("part", F.pmod(F.xxhash64("b"), "parts"))
    place = lambda b: F.struct("a", "part", F.col(b).alias("b"))
    places = dealt.select(F.col("b").alias("set_id"), place("b").alias("place")).union(
        dealt.select(F.col("a").alias("set_id"), place("a").alias("place")).distinct())
    places = places.groupBy("set_id").agg(F.collect_list("place").alias("places"))
    wanted = written(points.select("set_id", "text_key").join(places, "set_id"), "places")
    found = texts.join(bounded_broadcast(wanted), "text_key").select("set_id", "places", "text")
    sets = found.mapInArrow(_shingled(size), "set_id long, places array<struct<a:long,part:long,b:long>>, members array<long>")
    met = sets.select(F.explode("places").alias("p"), "members").select("p.a", "p.part", "p.b", "members")
    ordered = met.repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("b"))
    return ordered.select("a", "b", "members").mapInArrow(_compare(percent), _PAIR)


def _labelled(nodes: DataFrame, groups: DataFrame, name: str) -> DataFrame:
    """Add the component of column ``name`` as ``of_<name>``; a set without links is its own."""
    known = groups.select(F.col("node").alias(name), F.col("component").alias("of"))
    return nodes.join(known, name, "left").withColumn(f"of_{name}", F.coalesce("of", name)).drop("of")


def _strays(met: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members (cell, b, of_b) that are apart from their cell's first set, and all members by cell."""
    told = _labelled(_labelled(met, groups, "a"), groups, "b")
    return told.where("of_a <> of_b").select("cell", F.col("b").alias("s"), F.col("of_b").alias("of_s"), F.col("n_b").alias("n_s")), \
        told.select("cell", "b", "of_b", "n_b")


def _drawn(met: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of each stray with a few members drawn from each of its cells.

    A stray of a large group nearly always has a link to one of them, so this settles most strays
    at a cost in proportion to their number.
    """
    strays, members = _strays(met, groups)
    drawn = members.groupBy("cell").agg(F.array(*[
        F.min(F.struct(F.xxhash64("cell", "b", F.lit(k)).alias("h"), "b", "of_b", "n_b")) for k in range(DRAWN)]).alias("drawn"))
    pairs = strays.join(drawn, "cell").select("s", "of_s", "n_s", F.explode("drawn").alias("d")).select("s", "of_s", "n_s", "d.b", "d.of_b", "d.n_b")
    return _other_groups(pairs.where(_sizes_fit("n_s", "n_b", percent)))


class CountTree:
    """An R-tree over points of group counts. Its boxes need an upper corner only: that bounds what they share with a point."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        order = np.argsort(sizes, kind="stable")
        order = np.concatenate([part[np.lexsort(points[part][:, :4].T)] for part in np.array_split(order, max(1, len(order) // FANOUT**2))])
        self.order, self.levels = order, [(points[order], sizes[order])]
        while len(self.levels[-1][0]) > FANOUT:
            corners, least = self.levels[-1]
            at = np.arange(0, len(corners), FANOUT)
            self.levels.append((np.maximum.reduceat(corners, at), np.minimum.reduceat(least, at)))

    def near(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Points whose summed coordinate minima leave room for the overlap that similar sets need."""
        found = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, least = self.levels[depth]
            most = np.minimum(corners[found], point).sum(axis=1, dtype=np.int64)
            full = point.max() == FULL  # counts stop there
            found = found[full | ((100 + percent) * most >= percent * (least[found] + size))]
            if depth:
                found = (found[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                found = found[found < len(self.levels[depth - 1][0])]
        return self.order[found]


def _search(percent: int):
    """Look up strays in the tree of their block; a block's members come ahead of its strays."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, tree = None, [], None
        for batch in batches:
            pairs = set()
            told = [batch.column(c).to_pylist() for c in ("cell", "block", "stray", "set_id", "of", "n_shingles")]
            counts = batch.column("counts")
            points = counts.flatten().to_numpy().reshape(-1, COORDINATES)
            for i, (cell, part, stray, set_id, of, n) in enumerate(zip(*told, strict=True)):
                if (cell, part) != block:
                    block, held, tree = (cell, part), [], None
                if not stray:
                    held.append((set_id, of, n, points[i].copy()))
                elif held:
                    tree = tree or CountTree(np.stack([h[3] for h in held]), np.array([h[2] for h in held], np.int64))
                    for k in tree.near(points[i], n, percent):
                        other, of_other = held[k][:2]
                        if of_other != of:
                            pairs.add((min(set_id, other), max(set_id, other)))
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])
    return run


def _apart(met: DataFrame, groups: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Pairs of a stray with members of its cells that it is still apart from, if their counts leave room for a link.

    A cell's members are cut into blocks, each with an R-tree of their counts, and every stray visits all
    blocks. Boxes and pairs without room are dropped there, so only pairs worth comparing become rows.
    """
    strays, members = _strays(met, groups)
    sizes = members.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")) \
        .join(strays.select("cell").distinct(), "cell")
    held = members.join(sizes, "cell").select("cell", F.pmod(F.xxhash64("b"), "blocks").cast("int").alias("block"), F.lit(False).alias("stray"),
                                              F.col("b").alias("set_id"), F.col("of_b").alias("of"))
    asked = strays.join(sizes, "cell").select("cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("stray"),
                                              F.col("s").alias("set_id"), F.col("of_s").alias("of"))
    rows = held.union(asked).join(points.select("set_id", "n_shingles", "counts"), "set_id")
    return rows.repartition("cell", "block").sortWithinPartitions("cell", "block", "stray").mapInArrow(_search(percent), _PAIR).distinct()


def _other_groups(pairs: DataFrame) -> DataFrame:
    return pairs.where("s <> b and of_s <> of_b").select(F.least("s", "b").alias("a"), F.greatest("s", "b").alias("b")).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A set is the distinct
    runs of ``shingle_words`` lower-cased words, or all words as one run if there are fewer. Two
    documents are linked when their sets' Jaccard similarity is at least ``percent`` / 100.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``
    (smallest doc_id reachable by links, itself included). A null, empty or blank text has no
    shingles and links with nothing. Rows that repeat a doc_id each count; one without a doc_id
    takes its group's smallest, if there is any.
    """
    bounded_batches(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    known = written(texts.mapInArrow(_describe(shingle_words, percent, shingle_frequencies(texts, shingle_words)), _POINTS), "shingle-sets")
    points = known.where("cells is not null").groupBy("set_id").agg(
        F.min("text_key").alias("text_key"), F.min("n_shingles").alias("n_shingles"), F.min("counts").alias("counts"))
    cells = known.select(F.explode("cells").alias("cell"), "set_id", F.col("n_shingles").cast("int").alias("n"))
    met = written(cells.repartition("cell").sortWithinPartitions("cell", "set_id").mapInArrow(
        _meet, "cell long, a long, b long, n_a int, n_b int"), "cells")
    links = _linked(met, texts, points, shingle_words, percent)
    # Each group's smallest id is worked out on sets, so a group of many documents is no group of many rows.
    sets = known.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    sets = _labelled(sets, links, "set_id")
    smallest = sets.groupBy("of_set_id").agg(F.min("doc_id").alias("component_id"))
    named = sets.join(smallest, "of_set_id").select("set_id", "component_id")
    whole = known.select("doc_id", "n_shingles", "set_id")
    return whole.where("set_id is not null").join(named, "set_id").select("doc_id", "n_shingles", "component_id").union(
        whole.where("set_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _linked(met: DataFrame, texts: DataFrame, points: DataFrame, size: int, percent: int) -> DataFrame:
    """Components (node, component) of the linked sets.

    Every set is first compared with the first one of each of its cells, then with a few others, then
    with all that it is still apart from. A round without candidates doesn't end the search.
    """
    none = met.sparkSession.createDataFrame([], "node long, component long")
    crowded = written(_crowded(met), "crowded-cells")
    rounds = (lambda groups: _within_bound(met.where(_sizes_fit("n_a", "n_b", percent)).select("a", "b").distinct(), points, percent),
              lambda groups: _within_bound(_drawn(crowded, groups, percent), points, percent),
              lambda groups: _apart(crowded, groups, points, percent))
    groups = none
    for candidates in rounds if not met.isEmpty() else ():
        pairs = written(candidates(groups), "pairs")
        if not pairs.isEmpty():
            links = _verified(pairs, texts, points, size, percent)
            groups = written(components(links.union(groups.select("node", "component"))), "groups")
    return groups


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, similarity of 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=4, percent=85)
