"""Repairs against all ways to edit short conversations. All turns below are made up for the tests."""

import hashlib
import itertools
import random
import re

import macrotide.llm.repair as R
from macrotide.llm.repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, place int"
SPACE = " \t\n\v\f\r"


def faults(rows):
    out, seen = [], set()
    for role, text in rows:
        shown = text.rstrip(SPACE)
        out.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, letters, repaired turns) over all edits, up to two inserted turns before each turn and at the end included."""
    told = faults(rows)
    best = None
    gaps = ["", "u", "a", "ua", "au"]
    for inserted in itertools.product(gaps, repeat=len(rows) + 1):
        if sum(map(len, inserted)) > 2:
            continue
        for edits in itertools.product("DKua", repeat=len(rows)):
            cost, letters, roles, left = 0, "", "", []
            for gap, edit, (role, text), fault in zip(inserted, [*edits, None], [*rows, (None, None)], [*told, None], strict=True):
                cost, letters, roles = cost + 5 * len(gap), letters + "I" * len(gap), roles + gap
                left += [("user" if g == "u" else "assistant", "") for g in gap]
                if edit == "D":
                    cost, letters = cost + 2, letters + "D"
                elif edit:
                    cost += (edit != "K") + 5 * (fault == "truncated") + 1000 * (fault in ("blank", "duplicate"))
                    letters += "K" if edit == "K" else "R"
                    new = role if edit == "K" else {"u": "user", "a": "assistant"}[edit]
                    roles += new[:1] or "-"
                    left.append((new, text))
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, letters) < best[:2]):
                best = (cost, letters, left)
    return best


def told(left):
    return hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()


def test_cheapest_of_all_edits(spark):
    pick = random.Random(3)
    said = ["Yes.", "No!", "And then", " ", "", "Why? ", "Well.\n"]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
    data = {c: [(pick.choice(roles), pick.choice(said)) for _ in range(pick.randrange(1, 5))] for c in range(120)}
    rows = [(c, i, role, text, 0) for c, turns in data.items() for i, (role, text) in enumerate(turns)]
    got = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(rows, SCHEMA), spark.range(125).toDF("conv_id")).collect()}
    assert len(got) == 125
    for c, turns in data.items():
        cost, letters, left = cheapest(turns)
        assert (got[c]["cost"], got[c]["audit"], got[c]["repaired_sha256"]) == (cost, letters, told(left)), turns
        of = faults(turns)
        assert [got[c][k] for k in ("blank", "duplicate", "truncated")] == [of.count(k) for k in ("blank", "duplicate", "truncated")]
        initials = [r[:1] for r, _ in turns]
        assert got[c]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    assert tuple(got[124])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_odd_rows(spark):
    rows = [(1, None, "user", "No turn.", 0), (1, 3, "assistant", "Three.", 0), (1, 7, "user", "Seven.", 0), (1, 7, "user", "Seven.", 0),
            (1, 9, "assistant", None, 0), (None, 1, None, "No role.", 0), (None, 2, "assistant", "No id.", 0)]
    data = spark.createDataFrame(rows, SCHEMA)
    got = {r["conv_id"]: r for r in repair_report(data, data).collect()}
    assert (got[1]["gaps"], got[1]["duplicate"], got[1]["blank"], got[1]["audit"]) == (4, 1, 1, "KKDDD")
    assert (got[None]["cost"], got[None]["audit"], got[None]["gaps"]) == (1, "RK", 0)
    assert repair_report(data.limit(0), data.limit(0)).collect() == []


def test_long_conversation_settles_as_it_goes(spark):
    pick = random.Random(5)
    turns = [(pick.choice(["user", "assistant"]), f"Turn {i}{pick.choice(['.', '.', ''])}") for i in range(3000)]
    whole = R._Repair()
    for role, text in turns:
        whole.add({"role": role, "text": text})
    want = "".join(r["edit"] for r in whole.end())
    data = spark.createDataFrame([(1, i, r, t, 0) for i, (r, t) in enumerate(turns)], SCHEMA)
    assert "".join(r["edit"] for r in repair_conversations(data).orderBy("place").collect()) == want
    parts, most = R._Repair(), 0
    for role, text in turns:
        parts.add({"role": role, "text": text})
        parts.settled()
        most = max(most, len(parts.open))
    assert most < 300
