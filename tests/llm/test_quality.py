"""Quality classifier: held-out accuracy, and rows that it must not stumble over."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from macrotide.llm.quality import fit, score_quality, text_view
from macrotide.llm.words import text_bytes


def test_held_out_accuracy(spark, most_tables):
    docs, labels = (spark.read.parquet(f"{most_tables}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(3)) == 0
    scored = score_quality(docs, fit(docs, labels.where(~held)))
    assert scored.count() == docs.count()
    got = scored.join(labels.where(held).select("doc_id", "quality"), "doc_id").toPandas()
    good, bad = got[got["quality"] == 1], got[got["quality"] == 0]
    assert good["keep"].mean() > 0.97 and bad["keep"].mean() < 0.25


def test_odd_rows(spark, more_tables):
    docs, labels = (spark.read.parquet(f"{more_tables}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(docs, labels)
    schema = "doc_id long, text string, lang string, source string, score string, quality int"
    rows = [(None, None, None, None, "x", 1), (1, "", "en", "s", None, 0), (1, "", "en", "s", None, 0), (2, "word " * 60_000, None, "s", "x", 1), (3, "é", "", "", "", None)]
    got = score_quality(spark.createDataFrame(rows, schema), model)
    assert got.columns == ["doc_id", "text", "lang", "source", "quality", "text_score", "metadata_score", "score", "keep"]
    assert len(got.collect()) == 5 and got.where("score is null or isnan(score)").isEmpty()
    assert score_quality(spark.createDataFrame([], schema), model).isEmpty()


def test_without_labels_all_are_kept(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    for few in (labels.limit(0), labels.where("quality = 1")):
        assert score_quality(docs, fit(docs, few)).where("keep").count() == docs.count()


def test_a_text_is_described_the_same_beside_any_others():
    texts = ["one word", "", "ab", "another text, a longer one", "é", "xyz"]
    told = {t: text_view(*text_bytes(pa.array([t])))[0] for t in texts}
    for order in (texts, texts[::-1]):
        for text, row in zip(order, text_view(*text_bytes(pa.array(order))), strict=True):
            assert np.allclose(row, told[text])
