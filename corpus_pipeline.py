"""From raw documents to token ids: five stages, each written before the next one starts.

``STAGES`` lists (name, function). A function takes (spark, docs, root), where docs has the columns
of table ``documents`` and root is the folder of all tables, and returns the documents that stay; the
last one returns their token ids. Null doc_ids, null and empty texts pass through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.llm import decontaminate, jaccard, pieces, quality, surrogates
from macrotide.llm.components import written
from macrotide.session import bounded_broadcast

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the co-trained classifier takes for poor."""
    model = quality.fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality.score_quality(docs.select(*COLUMNS), model).where("keep").select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows are told apart by a key of their own, so ids may be missing or repeated. A row without an id
    is kept only if its whole group has none.
    """
    keyed = written(docs.select(*COLUMNS).withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    groups = jaccard.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), shingle_words=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group"))
    told = written(groups.join(keyed.select("row_key", "doc_id"), "row_key"), "document-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    kept = told.groupBy("group").agg(first, F.count("*").alias("n")).where("n > 1").select("group", F.col("first.row_key").alias("kept"))
    others = told.join(bounded_broadcast(written(kept, "kept-documents")), "group").where("row_key <> kept").select("row_key")
    return keyed.join(bounded_broadcast(written(others, "duplicates")), "row_key", "left_anti").select(*COLUMNS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    key = F.xxhash64("text")  # so that documents without an id can be told apart
    found = decontaminate.benchmark_overlaps(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    found = written(found.select(F.col("doc_id").alias("text_key")).distinct(), "contaminated")
    return docs.select(*COLUMNS).withColumn("text_key", key).join(bounded_broadcast(found), "text_key", "left_anti").select(*COLUMNS)


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets."""
    new = surrogates.replace_entities(docs.select(*COLUMNS), surrogates.surrogate_key(spark))
    return new.withColumn("n_chars", F.when(F.col("n_replaced") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, by the model in the folder that TOKENIZER_DIR names."""
    return pieces.encode_and_check(docs, pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to table ``documents`` below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, root), "pipeline")
    return docs
