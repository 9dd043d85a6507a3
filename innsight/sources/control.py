"""The control table of high-water marks: an append-only Parquet table.

Each row is ``(tablename, start_time)``. The current mark of a source is its latest
``start_time``; advancing a mark appends a row, so history is kept and a failed run
leaves the previous mark in force. Parquet has no UPDATE, and none is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

MARK_SCHEMA = StructType([
    StructField("tablename", StringType()),
    StructField("start_time", TimestampNTZType()),
])
# The seed mark: a source seeded with it has everything extracted on its first load.
SEED_TIME = dt.datetime(1900, 1, 1, 0, 0, 0)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be read at ``path`` (a missing folder is the
    only error taken to mean no)."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


class ControlTable:
    """Append-only mark table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return table_exists(self.spark, self.path)

    def create(self, initial: DataFrame | None = None) -> bool:
        """Create the table if absent, optionally with ``initial`` rows. Returns
        whether it was created."""
        if self.exists():
            return False
        rows = initial if initial is not None else self.spark.createDataFrame([], MARK_SCHEMA)
        rows.select(*[F.col(f.name).cast(f.dataType) for f in MARK_SCHEMA.fields]) \
            .write.mode("errorifexists").parquet(self.path)
        return True

    def read(self) -> DataFrame:
        return self.spark.read.schema(MARK_SCHEMA).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        rows.select("tablename", "start_time").write.mode("append").parquet(self.path)

    def current(self, name: str) -> dt.datetime | None:
        """The latest mark of ``name`` (exact text), or None when it has none."""
        row = (self.read().where(F.col("tablename") == F.lit(name))
               .agg(F.max("start_time").alias("m")).collect()[0])
        return row["m"]
