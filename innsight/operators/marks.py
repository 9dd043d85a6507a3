"""High-water marks: current marks, seeding new sources and the next mark."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.sources.control import MARK_SCHEMA, SEED_TIME


def current_marks(marks: DataFrame) -> DataFrame:
    """The latest ``start_time`` per exact ``tablename``."""
    return marks.groupBy("tablename").agg(F.max("start_time").alias("start_time"))


def mark_of(marks: DataFrame, name: str) -> dt.datetime | None:
    """The current mark of one source as a Python value (one row is collected)."""
    return (marks.where(F.col("tablename") == F.lit(name))
            .agg(F.max("start_time").alias("m")).collect()[0]["m"])


def missing_seeds(spark: SparkSession, marks: DataFrame, names: Iterable[str],
                  seed: dt.datetime = SEED_TIME) -> DataFrame:
    """Seed rows for the names that carry no mark yet (exact text)."""
    wanted = spark.createDataFrame([(n, seed) for n in names], MARK_SCHEMA)
    known = marks.select("tablename").distinct()
    return wanted.join(known, "tablename", "left_anti")


def next_mark(previous: dt.datetime | None, extracted_max: dt.datetime | None) -> dt.datetime | None:
    """The mark after a load: the latest extracted time, never moving backwards."""
    if extracted_max is None:
        return previous
    if previous is None:
        return extracted_max
    return max(previous, extracted_max)


def mark_row(spark: SparkSession, name: str, when: dt.datetime) -> DataFrame:
    return spark.createDataFrame([(name, when)], MARK_SCHEMA)
