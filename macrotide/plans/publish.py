"""Publishing a job's rows: the run's snapshot, its latest marker and its side outputs.

The snapshot root is the session setting ``spark.macrotide.snapshot.root`` when present (a
shared, long-lived folder), otherwise a fresh folder under the session's work folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from macrotide.plans.sinks import SnapshotStore
from macrotide.session import fresh_dir

SNAPSHOT_ROOT_CONF = "spark.macrotide.snapshot.root"


def snapshot_root(spark: SparkSession) -> str:
    root = spark.conf.get(SNAPSHOT_ROOT_CONF, None)
    return root.rstrip("/") if root else fresh_dir(spark, "snapshots")


def run_id_now() -> str:
    """A run id stamped with the UTC time, yyyyMMdd_HHmmss, and a suffix that makes it unique."""
    return f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, df: DataFrame, source: str, run_id: str | None = None,
            root: str | None = None) -> DataFrame:
    """Write ``df`` as the source's snapshot for a run, mark it latest after the write, and
    return the rows of that run read back (the input's columns only).

    An empty input writes nothing and returns no rows.
    """
    store = SnapshotStore(spark, root or snapshot_root(spark))
    run = run_id or run_id_now()
    if store.write(df, source, run) == 0:
        return df.limit(0)
    return store.read(source, run, add_source=False).select(*df.columns)


def write_side_table(df: DataFrame, root: str, name: str, source: str, run_id: str) -> None:
    """A small per-run side output (such as missing symbols) next to the snapshots."""
    df.write.mode("overwrite").parquet(f"{root}/_{name}/source={source}/run_id={run_id}")
