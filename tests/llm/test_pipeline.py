"""The pipeline's stages on small tables."""

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES, run


def test_every_stage_hands_on_documents(spark, more_tables):
    docs = spark.read.parquet(f"{more_tables}/documents.parquet").cache()
    kept = [docs.count()]
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, more_tables).cache()
        assert tuple(docs.columns) == COLUMNS
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] > kept[3] == kept[4] > 0.5 * kept[0]
    ids = corpus_pipeline.encode_pieces(spark, docs, more_tables)
    assert ids.count() == kept[4] and ids.where("not exact").isEmpty()


def test_one_document_of_each_group_stays(spark):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(40))
    rows = [(1, text(1)), (1, text(1)), (None, text(2)), (None, text(2)), (3, text(3)), (4, text(3)), (4, text(4)), (None, text(3)),
            (5, None), (5, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    want = [(1, text(1)), (None, text(2)), (3, text(3)), (4, text(4)), (5, None), (5, None), (None, "")]
    assert sorted(kept, key=str) == sorted(want, key=str)


def test_odd_documents_pass(spark, more_tables, tmp_path):
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{more_tables}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    schema = "doc_id long, text string, lang string, source string, n_chars long, text_key string, ids int"
    for rows in ([], [(None, None, None, None, None, "x", 1), (1, "", "en", "s", 0, None, 2), (1, "", "en", "s", 0, None, 2)]):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
        assert run(spark, str(tmp_path)).count() <= len(rows)
