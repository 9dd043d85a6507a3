"""Tables kept as whole versions, with a log that says which one is current.

A job that changes such a table writes a new folder and then one line to the log, so readers
never see half a table, and a job that failed in between can simply run again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from innsight.sources.control import table_exists

COMMIT_SCHEMA = "version bigint, path string, stream string, batch_id bigint"


class VersionedTable:
    """The table under ``root``; until its first version it reads ``initial_path``, if given.

    One job at a time may publish. Earlier versions stay until their owner deletes them.
    """

    def __init__(self, spark: SparkSession, root: str, initial_path: str | None = None):
        self.spark = spark
        self.root = root
        self.initial_path = initial_path
        self.log = os.path.join(root, "_commits")

    def commits(self) -> DataFrame:
        """One row per version, with the stream and batch that wrote it, if any did."""
        if not table_exists(self.spark, self.log):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log)

    def latest(self) -> tuple[int, str | None]:
        """Number and folder of the current version; 0 before the first."""
        row = self.commits().orderBy(F.desc("version")).select("version", "path").first()
        return (row.version, row.path) if row else (0, self.initial_path)

    def holds(self, stream: str, batch_id: int) -> bool:
        """Whether this batch of this stream is already in the table."""
        return not self.commits().where((F.col("stream") == stream) & (F.col("batch_id") == batch_id)).isEmpty()

    def publish(self, frame: DataFrame, partition_by: tuple[str, ...] = (),
                stream: str | None = None, batch_id: int | None = None) -> str:
        """Write ``frame`` as a new version, make it the current one and return its folder."""
        version = self.latest()[0] + 1
        path = os.path.join(self.root, f"version={version:012d}-{uuid.uuid4().hex}")
        frame.write.partitionBy(*partition_by).parquet(path)
        self.spark.createDataFrame([(version, path, stream, batch_id)], COMMIT_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.log)
        return path

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """The current version; before the first, an empty table of ``schema``."""
        path = self.latest()[1]
        if path is None and schema is not None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)
