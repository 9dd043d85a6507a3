"""Booking export files as a stream, each micro-batch upserted into the warehouse.

Every micro-batch publishes a new version of the warehouse table, marked with the stream's
own id and the batch number. A batch replayed after a crash is recognised by both, so
restarts neither lose nor repeat a batch, and several streams can feed one table in turn.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innsight.operators import upsert as up
from innsight.session import run_folder
from innsight.sources.tables import stream_location, table_path
from innsight.sources.versions import VersionedTable


def latest_files_rows(arrived: DataFrame, keys=("id", "hotel_id")) -> DataFrame:
    """For each key, the rows of the last file that carries it (``_file``: time and path)."""
    last = F.max("_file").over(Window.partitionBy(*keys))
    return arrived.withColumn("_last", last).where("_file = _last").drop("_file", "_last")


def start_upsert_stream(spark: SparkSession, source_dir: str, table: VersionedTable,
                        checkpoint: str, keys=("id", "hotel_id"), file_glob: str | None = None,
                        schema=None, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert every micro-batch of arriving export files into ``table``.

    A later file replaces the keys of an earlier one, whether or not they arrive in the same
    batch; rows of one file that share a key all survive. All waiting files are merged at
    once, as each batch rewrites the table; ``max_files_per_trigger`` bounds their number.
    """
    schema = schema or spark.read.parquet(source_dir if file_glob is None
                                          else os.path.join(source_dir, file_glob)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    file = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    arriving = reader.parquet(source_dir).select("*", file.alias("_file"))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        stream = json.loads(spark.read.text(os.path.join(checkpoint, "metadata")).first()[0])["id"]
        if table.holds(stream, batch_id):
            return
        current = table.read()
        merged = up.upsert(current, latest_files_rows(batch, keys).select(*current.columns), keys)
        table.publish(merged, stream=stream, batch_id=batch_id)

    writer = arriving.writeStream.foreachBatch(upsert_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def booking_stream_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse table after upserting the arriving booking export files."""
    folder = run_folder(spark, "booking_stream_incremental_load")
    table = VersionedTable(spark, os.path.join(folder, "warehouse"),
                           table_path(root, "bookings_dw"))
    source, glob = stream_location(spark, root, "bookings")
    q = start_upsert_stream(spark, source, table, os.path.join(folder, "checkpoint"), file_glob=glob)
    q.awaitTermination()
    return table.read()

