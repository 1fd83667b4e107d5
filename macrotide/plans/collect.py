"""A whole collection run: every allowed source normalised, written and summarised.

Sources are isolated: one source's failure is recorded in its status row and the others still
run. Each source is one Spark write job, which gathers the source's status figures as it writes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.operators.series import DEFAULT_AS_OF
from macrotide.plans.combine import Landed, conform, run_summary, source_jobs
from macrotide.plans.sinks import SnapshotStore

STATUS_SCHEMA = ("source string, status string, rows bigint, first_date date, last_date date, "
                 "error string")


def allowed_sources(sources: Iterable[str] | None, known: Iterable[str]) -> list[str]:
    """Known sources filtered by an optional allow-list (lower-cased; none or empty means all)."""
    wanted = {s.lower() for s in sources} if sources else None
    return [s for s in known if wanted is None or s in wanted]


def collect_all(spark: SparkSession, landed: Landed, out_root: str, run_id: str,
                sources: Iterable[str] | None = None,
                as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Run each allowed source; return (status rows, run summary over what was written)."""
    store = SnapshotStore(spark, out_root)
    jobs = source_jobs(landed, as_of)
    status, written = [], []
    for source in allowed_sources(sources, jobs):
        try:
            found = store.write_observed(jobs[source](), source, run_id, F.min("date").alias("first"), F.max("date").alias("last"))
            if found["rows"]:
                status.append((source, "ok", found["rows"], found["first"], found["last"], None))
                written.append(conform(source, store.read(source, run_id)))
            else:
                status.append((source, "empty", 0, None, None, None))
        except Exception as exc:  # isolate the failure; the run goes on
            status.append((source, "failed", 0, None, None, f"{type(exc).__name__}: {exc}"))
    status_df = spark.createDataFrame(status, STATUS_SCHEMA)
    if written:
        combined = written[0]
        for part in written[1:]:
            combined = combined.unionByName(part)
    else:
        combined = spark.createDataFrame([], "source string, symbol string, metric string, date date, value double")
    # the run's status and summary rows are kept beside the snapshots
    summary_path, status_path = f"{out_root}/_summary/run_id={run_id}", f"{out_root}/_status/run_id={run_id}"
    run_summary(combined).coalesce(1).write.mode("overwrite").parquet(summary_path)
    status_df.coalesce(1).write.mode("overwrite").parquet(status_path)
    return spark.read.parquet(status_path), spark.read.parquet(summary_path)
