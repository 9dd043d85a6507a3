"""Incremental loads of weather readings from the message log into the stored weather.

A load takes the messages enqueued at or after the mark, sets those that cannot be decoded
cleanly apart, appends the readings that are not stored yet and only then advances the mark.
A reading that is stored already is never added, so a load that failed anywhere, or a mark set back,
does no harm: the same call again leaves the same table.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from innsight.operators import marks as mk
from innsight.operators import readings as rd
from innsight.operators import upsert as up
from innsight.session import checkpoint_root, run_folder
from innsight.sources import message_log
from innsight.sources.control import ControlTable, table_exists
from innsight.sources.tables import read_table, table_path
from innsight.sources.versions import VersionedTable

SOURCE = "weather_log"


@dataclass
class WeatherTable:
    """The stored weather: what was there before, and a folder that loads append to."""

    spark: SparkSession
    before: str
    added: str

    def read(self) -> DataFrame:
        stored = self.spark.read.parquet(self.before)
        return stored.unionByName(self.spark.read.parquet(self.added)) if table_exists(self.spark, self.added) else stored


@dataclass
class WeatherLoad:
    mark_before: dt.datetime | None
    mark_after: dt.datetime | None
    messages: int
    decoded: int
    quarantined: int


def load_readings(log: DataFrame, table: WeatherTable, quarantine: VersionedTable, control: ControlTable,
                  name: str = SOURCE) -> WeatherLoad:
    """Add the readings in ``log`` since the mark of ``name`` to ``table``, each once.

    Without a mark every message counts. Late readings are loaded like others. Messages are
    decoded once, and counted while they are. The new mark is the latest enqueue time taken.
    """
    checkpoint_root(table.spark)  # the shared folder must be set before a checkpoint
    mark = control.current(name)
    seen = Observation(f"{name}_load")
    bad = F.col("problem").isNotNull()
    checked = rd.checked_log(message_log.from_time(log, mark)).observe(
        seen, F.count(F.lit(1)).alias("messages"), F.count(F.when(rd.has_any_field() & ~bad, 1)).alias("decoded"),
        F.count(F.when(bad, 1)).alias("quarantined"), F.max("enqueued_time").alias("latest")).checkpoint()
    stats = seen.get
    if stats["quarantined"]:
        apart = checked.where(bad).select("seq_no", "partition_id", "enqueued_time", "body", "problem")
        held = quarantine.read(apart.schema)
        quarantine.publish(up.upsert(held, apart, ("seq_no",)))
    rd.new_readings(checked.where(~bad), table.read()).write.mode("append").parquet(table.added)
    after = mk.next_mark(mark, stats["latest"])
    if stats["messages"]:
        control.append(mk.mark_row(table.spark, name, after))
    return WeatherLoad(mark, after, stats["messages"], stats["decoded"], stats["quarantined"])


def weather_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """The weather table after the messages since the mark were added to it."""
    folder = run_folder(spark, "weather_incremental_load")
    control = ControlTable(spark, os.path.join(folder, "control"))
    control.create(initial=read_table(spark, root, "load_marks"))
    table = WeatherTable(spark, table_path(root, "weather"), os.path.join(folder, "weather"))
    load_readings(read_table(spark, root, "weather_log"), table, VersionedTable(spark, os.path.join(folder, "quarantine")), control)
    return table.read()
