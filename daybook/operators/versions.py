"""Tables whose parts are replaced together, by one switch.

A run writes the parts it changes to new folders and then adds one small file that
names them. Readers take the newest folder of each part. So a crash at any point
leaves the old parts or the new ones whole, also across several tables, and readers
are never disturbed. Replaced folders stay until their owner removes them. One run
at a time may write.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.tables import append_rows, read_or_empty

SWITCH_SCHEMA = "name STRING, part STRING, run STRING, number BIGINT"


class VersionedTables:
    """Tables below ``path``, each split by a text column ``part``, such as the day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.run = spark, path, uuid.uuid4().hex
        newest = F.max_by("run", "number").alias("run")
        switches = read_or_empty(spark, f"{path}/switches", SWITCH_SCHEMA)
        # One row per part: as many as there are days, not records.
        self.runs = {(r["name"], r["part"]): r["run"] for r in switches.groupBy("name", "part").agg(newest).collect()}
        self.number = (switches.agg(F.max("number")).first()[0] or 0) + 1
        self.written = []

    def read(self, name: str, schema: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Current rows of a table, of the given parts only if there are any."""
        folders = [f"{self.path}/{name}/run={run}/part={part}" for (table, part), run in self.runs.items()
                   if table == name and (parts is None or part in parts)]
        if not folders:
            return self.spark.createDataFrame([], f"{schema}, part STRING")
        reader = self.spark.read.schema(f"{schema}, part STRING, run STRING").option("basePath", f"{self.path}/{name}")
        return reader.parquet(*folders).drop("run")

    def write(self, name: str, rows: DataFrame) -> None:
        """Write new parts, in few files each. This object reads them at once, others after ``switch``."""
        folder = f"{self.path}/{name}/run={self.run}"
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        for row in self.spark.read.schema(rows.schema).parquet(folder).select("part").distinct().collect():
            self.runs[name, row["part"]] = self.run
            self.written.append((name, row["part"], self.run, self.number))

    def switch(self) -> None:
        """Make all parts written by this object the current ones."""
        if self.written:
            append_rows(self.spark.createDataFrame(self.written, SWITCH_SCHEMA).coalesce(1), f"{self.path}/switches")
            self.written = []
