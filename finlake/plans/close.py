"""The scheduled daily run: raw loads, then silver builds and checks, then gold rollups.

A run works in its own folder. Each step writes its outputs there and then a completion marker;
rerunning the same run folder after a failure skips every step that has a marker and resumes
at the step that failed, so no completed work is redone and no output is written twice. Each
stage is one audit run (layer bronze, silver or gold) with the rows its steps produced.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from finlake.sources.audit_log import AuditLog

RESULT_DDL = "stage string, step string, status string, rows bigint, seconds double"


class StepFailed(RuntimeError):
    """A step of the daily run failed; rerun the same run folder to resume."""


@dataclass
class Step:
    name: str
    run: Callable[[SparkSession], DataFrame]


@dataclass
class Stage:
    name: str
    layer: str
    steps: list[Step]


class DailyClose:
    def __init__(self, spark: SparkSession, run_dir: str, stages: list[Stage], audit: AuditLog | None = None):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        self.stages = stages
        self.audit = audit or AuditLog(spark, f"{self.run_dir}/audit")

    def _marker(self, stage: str, step: str):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.run_dir}/_done/{stage}/{step}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def done(self, stage: str, step: str) -> bool:
        path, fs = self._marker(stage, step)
        return fs.exists(path)

    def _mark(self, stage: str, step: str, rows: int) -> None:
        path, fs = self._marker(stage, step)
        out = fs.create(path, True)
        try:
            out.write(bytearray(str(rows).encode()))
        finally:
            out.close()

    def run(self, fail_at: str | None = None) -> DataFrame:
        """Run every stage in order; ``fail_at`` ("stage:step") injects a failure for drills."""
        results = []
        for stage in self.stages:
            pending = [s for s in stage.steps if not self.done(stage.name, s.name)]
            results += [(stage.name, s.name, "already_done", None, 0.0) for s in stage.steps if s not in pending]
            if not pending:
                continue
            runs = self.audit.start(stage.name, stage.layer, [None])
            rows_total = 0
            for step in pending:
                t0 = time.perf_counter()
                try:
                    if fail_at == f"{stage.name}:{step.name}":
                        raise StepFailed(f"injected failure at {fail_at}")
                    rows = step.run(self.spark).count()
                except Exception as exc:
                    self.audit.finish(runs, "failed", error=f"{type(exc).__name__}: {exc}")
                    raise StepFailed(f"{stage.name}:{step.name} failed: {exc}") from exc
                self._mark(stage.name, step.name, rows)
                rows_total += rows
                results.append((stage.name, step.name, "done", rows, round(time.perf_counter() - t0, 3)))
            self.audit.finish(runs, "success", {None: rows_total})
        return self.spark.createDataFrame(results, RESULT_DDL)
