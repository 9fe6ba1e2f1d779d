"""Writing loader audit events.

A run appends a ``running`` event when it starts and one ``success`` or ``failed`` event when
it ends, with the same ``run_id`` and ``start_time``. Events are append-only Parquet; runs are
rebuilt from them by ``finlake.plans.audit.collapse_runs``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

EVENT_DDL = ("run_id string, source_id string, layer string, status string, rows_processed bigint, "
             "start_time timestamp, end_time timestamp, error_message string, cluster_id string, "
             "notebook_path string")


@dataclass
class Run:
    run_id: str
    source_id: str
    layer: str
    start_time: dt.datetime
    load_id: int | None = None


class AuditLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _append(self, rows: list[tuple]) -> None:
        if rows:
            self.spark.createDataFrame(rows, EVENT_DDL).coalesce(1).write.mode("append").parquet(self.path)

    def start(self, source_id: str, layer: str, load_ids: list[int | None]) -> list[Run]:
        """Open one run per load and record their ``running`` events."""
        now = dt.datetime.now(dt.timezone.utc)
        app = self.spark.sparkContext.applicationId
        runs = [Run(f"{source_id}-{'x' if k is None else k}-{uuid.uuid4().hex[:12]}", source_id, layer, now, k)
                for k in load_ids]
        self._append([(r.run_id, r.source_id, r.layer, "running", None, r.start_time, None, None, app, None)
                      for r in runs])
        return runs

    def finish(self, runs: list[Run], status: str, rows: dict[int | None, int] | None = None,
               error: str | None = None) -> None:
        """Close runs with ``success`` (and rows per load) or ``failed`` (and the error text)."""
        now = dt.datetime.now(dt.timezone.utc)
        app = self.spark.sparkContext.applicationId
        self._append([(r.run_id, r.source_id, r.layer, status,
                       (rows or {}).get(r.load_id, 0) if status == "success" else None,
                       r.start_time, now, error, app, None) for r in runs])

    def read(self) -> DataFrame:
        return self.spark.read.schema(EVENT_DDL).parquet(self.path)
