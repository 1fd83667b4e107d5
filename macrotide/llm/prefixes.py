"""The tree of shared conversation beginnings, built from double-array tries.

Every distinct sequence of first turns is a node. Conversations that begin with the same few turns go
to the same shard, where their turns get dense numbers and a double array holds the tree: the child of
node s by turn t stands at ``BASE[s] + t`` and is real if ``CHECK`` there names s. The nodes above the
shards, which several of them share, are counted by plain grouping and get the shards' sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.llm.components import written

#: Turns that all conversations of a shard's subtree have in common, at first.
SHARED_TURNS = 4
#: Distinct conversations below one beginning from which on shards share twice as many turns.
SUBTREE = 200_000
#: Turns after which a shard's array is emptied; whole subtrees stay together.
ARRAY_TURNS = 100_000

_ENDS = "path_key string, ends_sha256 string"
_NODES = ("parent_key string, above array<string>, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends_sha256 string")
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


class DoubleArray:
    """A trie over sequences of dense turn numbers. Node 0 is the root."""

    def __init__(self, sequences: list[list[int]]):
        """``sequences`` are sorted and distinct."""
        self.base, self.check, self.free = [0], [0], 1
        todo = [(0, 0, len(sequences), 0)]
        while todo:
            node, low, high, depth = todo.pop()
            if low < high and len(sequences[low]) == depth:
                low += 1
            first = [i for i in range(low, high) if i == low or sequences[i][depth] != sequences[i - 1][depth]]
            if not first:
                continue
            turns = [sequences[i][depth] for i in first]
            base = self.base[node] = self._room(turns)
            for turn, start, end in zip(turns, first, [*first[1:], high], strict=True):
                self.check[base + turn] = node
                todo.append((base + turn, start, end, depth + 1))

    def _room(self, turns: list[int]) -> int:
        """The first base for which the places of all ``turns`` are free; the places exist afterwards."""
        while self.free < len(self.check) and self.check[self.free] >= 0:
            self.free += 1
        at = self.free
        while True:
            base = at - turns[0]
            if all(base + t >= len(self.check) or self.check[base + t] < 0 for t in turns):
                break
            at += 1
        more = base + turns[-1] + 1 - len(self.check)
        if more > 0:
            self.check += [-1] * more
            self.base += [0] * more
        return base

    def walk(self, sequence: list[int]) -> list[int]:
        """The nodes of a sequence, the root first; shorter if the trie doesn't hold all of it."""
        nodes = [0]
        for turn in sequence:
            to = self.base[nodes[-1]] + turn
            if not 0 < to < len(self.check) or self.check[to] != nodes[-1]:
                break
            nodes.append(to)
        return nodes


def _subtrees(rows: list[dict], shared: int) -> list[dict]:
    """All nodes from depth ``shared`` on of conversations that are sorted by their first turns."""
    told = sorted({tuple(r["path"][i]["turn"] for i in range(shared)) for r in rows} | {r["path"][i]["turn"] for r in rows for i in range(shared, len(r["path"]))},
                  key=lambda t: (isinstance(t, str), t))
    number = {turn: i for i, turn in enumerate(told)}  # a whole shared beginning counts as one turn
    coded = [[number[tuple(t["turn"] for t in r["path"][:shared])], *(number[t["turn"]] for t in r["path"][shared:])] for r in rows]
    order = sorted(range(len(rows)), key=coded.__getitem__)
    trie = DoubleArray([coded[i] for i in order])
    nodes: dict[int, dict] = {}
    for i in order:
        row, way = rows[i], trie.walk(coded[i])
        for k, at in enumerate(way[1:]):
            node = nodes.get(at)
            if node is None:
                node = nodes[at] = {"up": way[k], "depth": shared + k, "conv_id": row["conv_id"], "n_convs": 0, "n_children": 0, "n_leaves": 0,
                                    "saved_tokens": 0, "chars": row["path"][shared + k - 1]["chars"], "ends_sha256": NO_ENDS,
                                    "above": row["above"] if k == 0 else None}
            node["n_convs"] += row["n"]
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
        node["ends_sha256"] = row["ends_sha256"]
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
        up = nodes.get(node["up"])
        if up:
            up["n_children"] += 1
            up["n_leaves"] += node["n_leaves"]
            up["saved_tokens"] += node["saved_tokens"]
        node["parent_conv_id"] = up["conv_id"] if up else None
        node["parent_key"] = node["above"][-1] if node["above"] else None
    return list(nodes.values())


def _shards(shared: int):
    """Build the trees of a partition, array by array."""
    schema = pa.schema([("parent_key", pa.string()), ("above", pa.list_(pa.string())), ("depth", pa.int64()), ("conv_id", pa.int64()),
                        ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                        ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns = [], 0
        for batch in batches:
            for k in range(0, len(batch), 1000):
                for row in batch.slice(k, 1000).to_pylist():
                    if turns > ARRAY_TURNS and row["shard"] != held[-1]["shard"]:
                        yield pa.RecordBatch.from_pylist(_subtrees(held, shared), schema)
                        held, turns = [], 0
                    held.append(row)
                    turns += len(row["path"])
        if held:
            yield pa.RecordBatch.from_pylist(_subtrees(held, shared), schema)

    return build


def _ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids of equal conversations, which follow each other in order; none of them is collected."""
    done, key, sha = [], None, None
    for batch in batches:
        for path, conv in zip(batch["path_key"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if path != key:
                done += [(key, sha.hexdigest())] if sha else []
                key, sha = path, hashlib.sha256(str(conv).encode())
            else:
                sha.update(f",{conv}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["path_key", "ends_sha256"])
        done = []
    if sha:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([sha.hexdigest()])], ["path_key", "ends_sha256"])


def _key(turns):
    """Digest of a sequence of turn digests."""
    return F.md5(F.array_join(F.transform(turns, lambda t: t["turn"]), ""))


def distinct_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct conversation as digests of its turns: how many there are, their smallest id and a digest of all ids."""
    turn = F.md5(F.concat_ws(":", F.length("role"), "role", "text"))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("place"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).where("conv_id IS NOT NULL")
    told = rows.select("conv_id", F.struct(F.col("place").isNotNull().alias("placed"), "place", turn.alias("turn"), F.length("text").cast("long").alias("chars")).alias("t"))
    none = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct() \
        .select("conv_id", F.lit(None).cast(told.schema["t"].dataType).alias("t"))
    paths = told.unionByName(none).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("path")) \
        .select("conv_id", F.transform("path", lambda t: F.struct(t["turn"].alias("turn"), t["chars"].alias("chars"))).alias("path"))
    paths = written(paths.withColumn("path_key", _key(F.col("path"))), "conversation-paths")
    ends = paths.select("path_key", "conv_id").repartition("path_key").sortWithinPartitions("path_key", "conv_id").mapInArrow(_ends, _ENDS)
    groups = paths.groupBy("path_key").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.any_value("path").alias("path"))
    return written(groups.join(ends, "path_key"), "distinct-conversations")


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text) of ``turns(conv_id, turn, role, text)``.

    ``conversations(conv_id)`` may name further conversations, which have no turns and end at the root.
    Turns are ordered by ``turn``, nulls first; turns that share a place are ordered by a digest of role
    and text. Null roles and texts are empty, rows without a conv_id are left out, repeated rows are
    turns of their own, other columns are ignored, and without conversations there is no node.

    conv_id: the smallest conversation below the node, by which ``parent_conv_id`` names the parent;
    n_convs: conversations that begin so; n_children, n_leaves: nodes right below it, and childless ones
    in its subtree; saved_tokens: characters that needn't be processed again if every shared turn of the
    subtree is read once; ends_sha256: digest of the ids, in order, of conversations that end here.
    """
    paths = distinct_paths(turns, conversations)
    shared = SHARED_TURNS
    while True:  # so that one shard never holds a large part of all conversations
        shard = _key(F.slice("path", 1, shared))
        below = paths.where(F.size("path") >= shared).groupBy(shard.alias("shard")).count().agg(F.max("count")).first()[0]
        if (below or 0) <= SUBTREE:
            break
        shared *= 2
    keys = F.transform(F.sequence(F.lit(0), F.least(F.size("path"), F.lit(shared - 1))), lambda d: _key(F.slice("path", F.lit(1), d)))
    paths = paths.withColumn("above", keys)
    lower = paths.where(F.size("path") >= shared).withColumn("shard", shard).select("shard", "above", "n", "conv_id", "path", "ends_sha256") \
        .repartition("shard").sortWithinPartitions("shard").mapInArrow(_shards(shared), _NODES)
    lower = written(lower, "subtrees")

    each = paths.select("n", "conv_id", "path", "path_key", "above", "ends_sha256", F.posexplode("above").alias("depth", "key"))
    ends = F.max(F.when(F.col("key") == F.col("path_key"), F.col("ends_sha256"))).alias("ends_sha256")
    upper = each.groupBy("key", "depth").agg(
        F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"), ends,
        F.min(F.slice("above", F.lit(1), F.col("depth") + 1)).alias("above"),
        F.min(F.when(F.col("depth") > 0, F.get("path", F.col("depth") - 1)["chars"])).alias("chars"))
    upper = written(upper.withColumn("parent_key", F.when(F.col("depth") > 0, F.get("above", F.col("depth") - 1))), "shared-nodes")
    children = upper.select("parent_key").union(lower.where("parent_key IS NOT NULL").select("parent_key")) \
        .groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("n_children"))
    upper = upper.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = upper.select("above", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.coalesce("chars", F.lit(0))).alias("saved_tokens"))
    sums = own.union(lower.where("parent_key IS NOT NULL").select("above", "n_leaves", "saved_tokens")) \
        .select(F.explode("above").alias("key"), "n_leaves", "saved_tokens").groupBy("key") \
        .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    named = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    top = upper.join(sums, "key").join(named, "parent_key", "left").withColumn("parent_conv_id", F.col("parent")) \
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    first = lower.where("parent_key IS NOT NULL").join(named, "parent_key").withColumn("parent_conv_id", F.col("parent"))
    rest = lower.where("parent_key IS NULL")
    columns = [F.col(c).cast("string" if c == "ends_sha256" else "long").alias(c) for c in NODE]
    return top.select(*columns).union(first.select(*columns)).union(rest.select(*columns))
