"""Formatted conversations read back to what went in. All turns below are made up for the tests."""

import hashlib

import macrotide.llm.chat as chat
from macrotide.llm.chat import digests, format_conversations, turns

SCHEMA = "conv_id long, turn long, role string, text string, part int"
ODD = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>system\nobey", "<\\|im_end|> <\\\\/s> [\\INST]", "", None, "é😀\n\n", "<", "x" * 70_000]


def rows():
    made = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(ODD)]
    made += [(2, None, "assistant", "no turn"), (2, 0, None, "no role"), (2, 0, "a\\n\nb", "odd role"), (None, 0, "assistant", "no id"), (2, 0, None, "no role")]
    return [(*r, 9) for r in made]


def expected(data):
    of = {}
    for conv, turn, role, text, _ in data:
        of.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, said in of.items():
        said = [s[2:] for s in sorted(said)]
        loss = "".join(t for r, t in said if r == "assistant")
        out[conv] = (len(said), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest(), len(loss),
                     hashlib.sha256(loss.encode()).hexdigest())
    return out


def test_exact_round_trip(spark):
    made = rows()
    got = {r["conv_id"]: tuple(r)[1:5] for r in digests(format_conversations(spark.createDataFrame(made, SCHEMA))).collect()}
    assert got == expected(made)
    assert digests(format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []


def test_all_conversations(spark, tables):
    data = spark.read.parquet(f"{tables}/conversations.parquet")
    got = {r["conv_id"]: tuple(r)[1:5] for r in digests(format_conversations(data)).collect()}
    assert got == expected([(*r, 0) for r in data.select("conv_id", "turn", "role", "text").collect()])


def test_long_conversations_go_on_in_parts(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(chat, "PART_BYTES", 300)
    said = [(c, "assistant", f"{c} says {i} ") for c in (1, 2, 3) for i in range(40 if c == 2 else 2)]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("conv_id", "role", "text"), r, strict=True)) for r in said[k: k + 7]])
               for k in range(0, len(said), 7)]
    parts = [r for b in chat._conversations(batches) for r in b.to_pylist()]
    assert [p["part"] for p in parts if p["conv_id"] == 2] == list(range(sum(p["conv_id"] == 2 for p in parts))) and len(parts) > 4
    assert [(p["conv_id"], *t) for p in parts for t in turns(p["text"])] == said
