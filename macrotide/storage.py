"""Small files on the file system that holds the tables, through Spark's own file-system clients."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _file(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders right below ``folder``; none if it doesn't exist."""
    fs, path = _file(spark, folder)
    return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _file(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file in one step, complete or not at all; False if there already is one of that name.

    Of several writers at once, one succeeds. That needs a file system whose rename refuses to replace
    a file in one step, as HDFS does; on a local disk a hard link does the same.
    """
    jvm = spark.sparkContext._jvm
    folder, name = path.rsplit("/", 1)
    fs, draft = _file(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    target = jvm.org.apache.hadoop.fs.Path(path)
    try:
        if fs.getScheme() == "file":
            local = [jvm.java.io.File(p.toUri().getPath()).toPath() for p in (target, draft)]
            jvm.java.nio.file.Files.createLink(*local)
        else:
            kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
            context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
            context.rename(fs.makeQualified(draft), fs.makeQualified(target), spark.sparkContext._gateway.new_array(kind, 0))
        return True
    except Exception as error:
        if "AlreadyExists" in str(error):
            return False
        raise
    finally:
        fs.delete(draft, False)  # only the draft written above


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process has just created."""
    fs, hpath = _file(spark, path)
    fs.delete(hpath, True)
