"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.session import fresh_dir

BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work root and read it back.

    Later stages then start from files that every executor can reach, so a lost executor costs
    only its own tasks.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_batches(spark: SparkSession) -> None:
    """From now on, hand rows to Python workers in batches of a few megabytes.

    By default a batch has 10,000 rows. Of whole documents that is tens of megabytes, several times over
    in the words and numbers made from them, and a worker keeps the memory that it once took.
    """
    if int(spark.conf.get(BATCH_SETTING)) > BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node around it.

    The large star moves neighbours above the node, the small star those below it.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if large else both.where("b < a")
    lowest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    met = around.join(lowest, "a")
    if large:
        return met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    moved = met.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
        lowest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Alternates large and small stars until every node points at its component's smallest node; the
    number of turns grows with the logarithm of the longest chain. Links of a node to itself and
    links with a null end are ignored. Every turn is written to the shared work root.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    seen = None
    while True:
        links = written(_star(_star(links, large=True), large=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
