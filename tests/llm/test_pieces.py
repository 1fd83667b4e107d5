"""Piece ids against the SentencePiece library, for both kinds of model."""

import os
import random
import tracemalloc

import pyarrow as pa
import sentencepiece

from macrotide.llm import pieces
from macrotide.llm.pieces import BYTE_PAIR, UNIGRAM, Model, decode, encode, segment_words

SCHEMA = "doc_id long, text string, ids string, decoded int"


def models():
    """The model file as it is, and read as a unigram model (field 3 of its trainer settings)."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        data = file.read()
    at = data.rindex(b"\x18\x02")
    return {BYTE_PAIR: data, UNIGRAM: data[:at] + b"\x18\x01" + data[at + 2:]}


def test_ids_equal_the_library(spark, tables):
    data = models()[BYTE_PAIR]
    model, library = Model.read(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    rng = random.Random(4)
    odd = [None, "", " ", "  two  spaces ", "\n\n a\n", "é😀 漢字かな 𝔘", "x" * 300, "ab" * 5000, "tab\tand\r\n", "".join(chr(rng.randrange(33, 1000)) for _ in range(500))]
    texts = odd + [r[0] for r in spark.read.parquet(f"{tables}/documents.parquet").select("text").collect()]
    got = decode(encode(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA), model), model)
    rows = {r["doc_id"]: r for r in got.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i]["decoded"] == text
        assert rows[i]["ids"] == (None if text is None else library.encode(text)), text[:80]


def test_long_and_short_words_merge_alike():
    model, rng = Model.read(models()[BYTE_PAIR]), random.Random(5)
    for _ in range(3000):
        word = "▁" + "".join(rng.choice("aeinrstß漢😀") for _ in range(rng.randrange(pieces.SHORT_WORD)))
        assert model._merged_in_place(word) == model._merged(word), word


def test_a_task_needs_little_memory():
    """Many different words, of which a task keeps few, in batches of long texts."""
    model, rng = Model.read(models()[BYTE_PAIR]), random.Random(6)
    texts = [" ".join("".join(rng.choice("abcdefgh") for _ in range(9)) for _ in range(200)) for _ in range(500)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    tracemalloc.start()
    decoded = [text for out in pieces._decode(model)(pieces._encode(model, {})([batch])) for text in out.column("decoded").to_pylist()]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert decoded == texts and most < 12 << 20


def test_checked_ids_take_one_python_worker_a_task(spark, tables):
    model, docs = Model.read(models()[BYTE_PAIR]), spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    checked = pieces.encode_and_check(docs, model)
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    apart = decode(encode(docs, model), model).select("doc_id", "ids")
    assert sorted(checked.where("exact").select("doc_id", "ids").collect()) == sorted(apart.collect())


def test_unigram_path_is_the_best_of_all():
    model = Model.read(models()[UNIGRAM])
    scores = {i: s for i, s in model.pieces.values()}

    def best(word):
        return max((model.pieces[word[:k]][1] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in model.pieces), default=-1e9) if word else 0

    for word in ("▁the", "▁thereath,", "▁einkeit", "▁mentoses", "▁▁two"):
        assert sum(scores[i] for i in model.segment(word)) == best(word)


def test_folds_equal_the_small_segmenter(spark, tables):
    words = {"▁" + w for r in spark.read.parquet(f"{tables}/documents.parquet").limit(50).collect() for w in (r["text"] or "").split()}
    for data in models().values():
        model = Model.read(data)
        got = segment_words(spark.createDataFrame([(w,) for w in words], "word string"), model).collect()
        assert len(got) > 0.9 * len(words) and all(r["ids"] == model.segment(r["word"]) for r in got)


def test_empty_table(spark):
    model = Model.read(models()[BYTE_PAIR])
    assert encode(spark.createDataFrame([], SCHEMA), model).collect() == []
