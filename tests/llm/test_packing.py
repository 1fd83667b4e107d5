"""Packed documents put together again, and full windows of related texts. Texts marked so are made up for the tests."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import macrotide.llm.packing as P

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# made up: control strings, letters that change when lower-cased, combining marks, every kind of white space
ODD = ["", None, "  \n\t ", "ΟΔΟΣ İstanbul ẞ", "a <|endoftext|> b<|startoftext|>", "é ́x  y z \x1c w\x85v", "don't WE'LL 123abc", "x" * 30_000, "é" * 200]


def ids_of(texts):
    return [t.ids for t in Tokenizer.from_file(FILE).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_are_the_tokenizers(spark, tables, monkeypatch):
    monkeypatch.setattr(P, "KNOWN_WORDS", 5000)
    texts = ODD + [r[0] for r in spark.read.parquet(f"{tables}/documents.parquet").select("text").collect()]
    words = P.WordIds(open(FILE, encoding="utf-8").read())
    for k in range(0, len(texts), 50):
        ids, at = words.encode(pa.array(texts[k: k + 50], pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == ids_of(texts[k: k + 50])


def test_words_of_letters_are_not_split_one_by_one(monkeypatch):
    words, split = P.WordIds(open(FILE, encoding="utf-8").read()), []
    pieces = words._pieces
    monkeypatch.setattr(words, "_pieces", lambda word: (split.append(word), pieces(word))[1])
    texts = ["Über ÀÉÎ Ÿ ſt ŉa Œuvre plain Words", "it's 4 a×b"]
    ids, at = words.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == ids_of(texts)
    assert sorted(split) == ["4", "a×b", "it's"]


def check(rows, texts, window):
    """Every id in one piece, no gaps in sequences, no padding."""
    of, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        of.setdefault(r["doc_id"], []).append((r["start"], ids, r["doc_tokens"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc, ids in zip(texts, ids_of(texts.values())):
        pieces = sorted(of.pop(doc))
        assert sum((p[1] for p in pieces), []) == ids + [2] and {p[2] for p in pieces} == {len(ids) + 1}
        assert [p[0] for p in pieces] == np.cumsum([0] + [len(p[1]) for p in pieces])[:-1].tolist()
    assert not of
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == np.cumsum([0] + [p[1] for p in pieces])[:-1].tolist()
        total = sum(p[1] for p in pieces)
        assert total <= window and total & total - 1 == 0
    return sequences


@pytest.mark.parametrize("window", [64, 4096])
def test_round_trip(spark, tables, window, monkeypatch):
    monkeypatch.setattr(P, "SHARD_TOKENS", 20_000)
    data = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(ODD)], data.schema)
    data = data.union(odd)
    check(P.pack_documents(data, FILE, window).collect(), {r[0]: r[1] for r in data.collect()}, window)
    assert P.pack_documents(data.limit(0), FILE).collect() == []


def test_rows_without_an_id_or_with_the_same_one(spark):
    data = spark.createDataFrame([(1, "one two", 5), (1, "one two", 5), (1, "three", 5), (None, None, 5)], "doc_id long, text string, length int")
    rows = P.pack_documents(data, FILE).collect()
    assert sum(r["length"] for r in rows) == 3 + 3 + 2 + 1


def test_windows_hold_related_documents():
    pick = np.random.default_rng(4)
    topics = [np.arange(100 * t, 100 * t + 100) for t in range(20)]
    kinds = pick.integers(0, 20, 600)
    docs = [np.concatenate([pick.choice(topics[k], 40), pick.integers(5000, 5050, 60)]).astype(np.uint16) for k in kinds]
    holders = np.zeros(P.VOCABULARY, np.int64)
    for d in docs:
        holders[np.unique(d)] += 1
    idf = np.log1p((600 - holders + 0.5) / (holders + 0.5))
    alike = [np.mean(kinds[[d for d, _, _ in row]] == kinds[row[0][0]]) for row in P.fill_windows(docs, idf, 100, 1000)]
    assert np.mean(alike) > 0.8
