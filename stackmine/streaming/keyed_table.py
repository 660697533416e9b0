"""A keyed Parquet table of which a streaming batch rewrites only the partitions it touches.

Rows are dealt into partitions by a hash of their key.  A batch writes the partitions that hold
its keys into a folder of its own, named by the batch id, and then a commit file that lists, for
every partition, the batch that last wrote it.  A batch that is run again after a failure
overwrites its own folder, so replays neither lose nor duplicate rows, and readers only ever see
committed partitions.  Choose ``parts`` so that one partition is quick to rewrite; it is fixed
for the life of a table.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], parts: int = 32):
        self.spark, self.path, self.parts = spark, path.rstrip("/"), parts
        self.part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        root = self._Path(self.path)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _version_dir(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def _marker(self, version: int):
        return self._Path(f"{self.path}/_commits/{version:012d}")

    def committed_versions(self) -> list[int]:
        commits = self._Path(f"{self.path}/_commits")
        if not self._fs.exists(commits):
            return []
        return sorted(int(s.getPath().getName()) for s in self._fs.listStatus(commits))

    def written_by(self, before: int | None = None) -> dict[int, int]:
        """For each partition the version that last wrote it (older than ``before`` when given)."""
        versions = [v for v in self.committed_versions() if before is None or v < before]
        if not versions:
            return {}
        stream = self._fs.open(self._marker(versions[-1]))
        try:
            return {int(part): version for part, version in json.loads(stream.readUTF()).items()}
        finally:
            stream.close()

    def read(self, before: int | None = None, parts: list[int] | None = None) -> DataFrame | None:
        """The committed rows, of some partitions when given; None if there are none."""
        folders = [f"{self._version_dir(version)}/part={part}" for part, version in self.written_by(before).items()
                   if parts is None or part in parts]
        return self.spark.read.parquet(*folders) if folders else None

    def merge(self, batch: DataFrame, version: int, merged: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Replace the partitions of the batch's keys by ``merged(their rows, batch)`` and commit.

        The batch is written down first, so its stream is evaluated once.
        """
        arrived = f"{self.path}/_arrived/{version:012d}"
        batch.write.mode("overwrite").parquet(arrived)
        batch = self.spark.read.schema(batch.schema).parquet(arrived)
        touched = [r.part for r in batch.select(self.part.alias("part")).distinct().collect()]
        if touched:
            rows = merged(self.read(version, touched), batch)
            (rows.withColumn("part", self.part).hint("rebalance", "part").write.mode("overwrite")
             .partitionBy("part").parquet(self._version_dir(version)))
        stream = self._fs.create(self._marker(version), True)
        stream.writeUTF(json.dumps(self.written_by(version) | dict.fromkeys(touched, version)))
        stream.close()
