"""Trees of conversation beginnings against a plain dictionary of all of them. All turns are made up for the tests."""

import hashlib
import random

import macrotide.llm.prefixes as P

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def expected(data, known):
    of = {c: [] for c in known}
    for conv, turn, role, text, _ in data:
        if conv is not None:
            digest = hashlib.md5(f"{len(role or '')}:{role or ''}:{text or ''}".encode()).hexdigest()
            of.setdefault(conv, []).append((turn is not None, turn or 0, digest, role or "", text or ""))
    paths = {c: tuple(t[3:] for t in sorted(turns)) for c, turns in of.items()}
    below = {}
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            below.setdefault(path[:d], []).append(conv)
    children = {}
    for node in below:
        if node:
            children.setdefault(node[:-1], []).append(node)
    out = []
    for node, convs in below.items():
        tree = [n for n in below if n[:len(node)] == node]
        ends = sorted(c for c in convs if paths[c] == node)
        out.append((min(convs), len(node), min(below[node[:-1]]) if node else None, len(convs), len(children.get(node, ())),
                    sum(n not in children for n in tree), sum((len(below[n]) - 1) * len(n[-1][1]) for n in tree if n),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=repr)


def made(seed, n=80):
    pick = random.Random(seed)
    rows = []
    for c in range(n):
        for i in range(pick.choice([0, 1, 3, 6, 9])):
            rows.append((c, i, "user" if i % 2 == 0 else "assistant", f"says {pick.randrange(1 if i < 5 else 3)} é😀", 7))
    return rows + [(200, None, None, "no turn", 7), (200, 1, "user", None, 7), (200, 1, "user", None, 7), (None, 1, "user", "no id", 7)]


def nodes(df):
    assert df.columns == P.NODE
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_all_nodes(spark, monkeypatch):
    data = made(1)
    known = list(range(85))
    turns, conversations = spark.createDataFrame(data, SCHEMA), spark.range(85).toDF("conv_id")
    want = expected(data, known)
    assert nodes(P.prefix_tree(turns, conversations)) == want
    monkeypatch.setattr(P, "SUBTREE", 10)  # deeper shards
    monkeypatch.setattr(P, "SHARED_TURNS", 1)
    assert nodes(P.prefix_tree(turns, conversations)) == want


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert P.prefix_tree(none, none).collect() == []


def test_arrays_hold_exactly_what_went_in():
    pick = random.Random(2)
    held = sorted({tuple(pick.randrange(9) for _ in range(pick.randrange(6))) for _ in range(400)})
    trie = P.DoubleArray([list(s) for s in held])
    begun = {s[:d] for s in held for d in range(len(s) + 1)}
    assert len({trie.walk(list(s))[-1] for s in begun}) == len(begun)
    for _ in range(2000):
        s = tuple(pick.randrange(9) for _ in range(pick.randrange(6)))
        assert (len(trie.walk(list(s))) == len(s) + 1) == (s in begun)


def test_full_arrays_are_emptied_between_subtrees(spark, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(P, "ARRAY_TURNS", 5)
    turn = lambda t: {"turn": t, "chars": 1}
    rows = [{"shard": str(s), "above": ["r"], "n": 1, "conv_id": 10 * s + i, "path": [turn(f"{s}"), turn(f"{i}"), turn("x")], "ends_sha256": "e"}
            for s in range(4) for i in range(3)]
    got = [r for b in P._shards(1)([pa.RecordBatch.from_pylist(rows)]) for r in b.to_pylist()]
    assert len(got) == 4 * (1 + 3 + 3) and {r["n_convs"] for r in got if r["depth"] == 1} == {3}
