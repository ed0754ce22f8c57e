"""Tables written run by run: a run's tables appear all at once, once, or not at all.

Every attempt at a run writes to a folder of its own. Only when all tables are written is one row
added to the list of runs, and readers follow that list alone. So a run that fails halfway
leaves nothing visible, a repeated run adds nothing, and nothing is ever deleted or overwritten.
If two attempts at one run finish together, the list's first row for it counts.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RUNS = "run_id string, position bigint, attempt string, schemas map<string,string>"


@dataclass(frozen=True)
class Run:
    run_id: str
    position: int
    attempt: str
    schemas: dict[str, str]


class Attempt:
    """Collects one run's tables. Each is written once and read back, so later tables can build on it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.schemas = spark, path, {}

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{name}")
        self.schemas[name] = df.schema.json()
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}").select(df.columns)

    def write_lines(self, name: str, lines: DataFrame) -> None:
        """One text column as lines of text files, for readers outside Spark."""
        lines.write.text(f"{self.path}/{name}")


class RunStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def runs(self) -> list[Run]:
        """All finished runs in the order in which they finished; one row each, kept by the driver."""
        try:
            rows = self.spark.read.schema(RUNS).json(f"{self.root}/runs").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        first: dict[str, Run] = {}
        for r in sorted(rows, key=lambda r: (r.position, r.attempt)):
            first.setdefault(r.run_id, Run(r.run_id, r.position, r.attempt, r.schemas))
        return list(first.values())

    def publish(self, run_id: str, write: Callable[[Attempt], None]) -> bool:
        """Let ``write`` fill the run's tables and make them visible; False if the run is already there."""
        done = self.runs()
        if any(r.run_id == run_id for r in done):
            return False
        name = uuid.uuid4().hex
        attempt = Attempt(self.spark, f"{self.root}/data/{name}")
        write(attempt)
        row = self.spark.createDataFrame([(run_id, len(done), name, attempt.schemas)], RUNS)
        row.coalesce(1).write.mode("append").json(f"{self.root}/runs")
        return True

    def _read(self, runs: list[Run], name: str) -> DataFrame:
        schema = StructType.fromJson(json.loads(runs[-1].schemas[name]))
        paths = [f"{self.root}/data/{r.attempt}/{name}" for r in runs]
        # each run's folder is read by itself, so that its partition columns are found
        frames = [self.spark.read.schema(schema).parquet(p).select(schema.names) for p in paths]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def latest(self, name: str, default: DataFrame | None = None) -> DataFrame | None:
        """The table as the newest run that wrote it left it, for snapshots; ``default`` before the first."""
        runs = [r for r in self.runs() if name in r.schemas]
        return self._read(runs[-1:], name) if runs else default

    def appended(self, name: str, base: DataFrame | None = None) -> DataFrame | None:
        """The rows of all runs, after those of ``base``, for logs. Nothing is copied."""
        runs = [r for r in self.runs() if name in r.schemas]
        if not runs:
            return base
        added = self._read(runs, name)
        return added if base is None else base.unionByName(added)
