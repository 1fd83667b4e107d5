"""Slot maps, near-equal shards and their edits."""

import zlib

from macrotide.llm.shards import SlotMap, balanced, shard_documents
from macrotide.session import fresh_dir


def test_every_document_has_one_place(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    got = shard_documents(docs, SlotMap(spark, fresh_dir(spark, "map")), 16).toPandas()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert sorted(got["doc_id"]) == sorted(texts)
    for row in got.itertuples():
        data = (texts[row.doc_id] or "").encode()
        assert row.size == len(data) + 1 and row.text_crc32 == zlib.crc32(data)
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    loads = got.groupby("shard")["size"].sum()
    assert len(loads) == 16 and loads.max() - loads.min() <= got["size"].max()


def test_an_edit_moves_few_slots():
    loads = {slot: 1000 + slot % 7 for slot in range(1024)}
    first = balanced(loads, 8)
    loads[3] += 5000
    second = balanced(loads, 8, first)
    moved = [s for s in loads if first[s] != second[s]]
    totals = [sum(loads[s] for s in loads if second[s] == shard) for shard in range(8)]
    assert 0 < len(moved) < 20 and max(totals) <= 1.01 * sum(totals) / 8
    grown = balanced(loads, 9, second)
    assert all(grown[s] == 8 for s in loads if grown[s] != second[s])


def test_versions_stay_readable(spark):
    slot_map = SlotMap(spark, fresh_dir(spark, "map"), slots=4)
    assert slot_map.latest() == -1
    loads = spark.createDataFrame([(0, 10), (1, 10), (2, 10)], "virtual_slot int, bytes long")
    assert slot_map.rebalance(loads, 2) == 0
    before = sorted(map(tuple, slot_map.read(0).collect()))
    assert slot_map.rebalance(loads.where("virtual_slot < 1"), 3) == 1 and slot_map.latest() == 1
    assert sorted(map(tuple, slot_map.read(0).collect())) == before


def test_odd_rows(spark):
    schema = "doc_id long, text string, shard string, size string"
    rows = [(None, None, "x", "y"), (1, "", None, None), (1, "", None, None), (2, "é" * 50000, "x", "y")]
    got = shard_documents(spark.createDataFrame(rows, schema), SlotMap(spark, fresh_dir(spark, "map")), 2).collect()
    assert sorted(r["size"] for r in got) == [1, 1, 1, 100001]
    assert len({(r["shard"], r["slot"]) for r in got}) == 4
    assert shard_documents(spark.createDataFrame([], schema), SlotMap(spark, fresh_dir(spark, "map")), 2).collect() == []
