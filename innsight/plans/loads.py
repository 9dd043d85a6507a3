"""Incremental booking loads: staging, marks, extraction by mark, keyed upsert
into the warehouse table, and the checks around them.

A load runs in this order, so that a failure at any step leaves a state a re-run
repairs:

1. stage the export as a new version of the source table;
2. read the current mark of the source;
3. extract the rows saved at or after the mark (minus an optional lookback),
   reading in key ranges with the mark pushed into each scan;
4. merge: the extracted rows plus the warehouse rows they do not replace, published
   as a new version of the warehouse table;
5. only after that write succeeds, append the new mark: the latest extracted time,
   or the old mark when nothing was extracted. The mark never moves backwards.

A crash before step 5 leaves the old mark, so the same delta is extracted again
and the merge gives the same rows.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from innsight.functions.dates import format_timestamp, parse_timestamp
from innsight.functions.coordinates import missing_coordinates
from innsight.operators import hotels as ht
from innsight.operators import marks as mk
from innsight.operators import upsert as up
from innsight.session import run_folder
from innsight.sources.control import ControlTable
from innsight.sources.ranges import range_index, read_range_partitions
from innsight.sources.tables import read_table, table_path
from innsight.sources.versions import VersionedTable

SOURCE = "bookings"
KEYS = ("id", "hotel_id")
# Key ranges of the parallel extract: 10 ranges of equal stride between the bounds;
# the outer ranges are open, so keys outside the bounds are still read.
ID_RANGES = ("id", 10, 495944, 10)
RANGE_COLUMN = "id_range"
LOOKBACK = dt.timedelta(days=45)
# Sources seeded by init_marks.
SOURCES = ("bookings", "hotels", "weather_log", "weather")


@dataclass
class LoadResult:
    mark_before: dt.datetime | None
    mark_after: dt.datetime | None
    delta_rows: int
    table_path: str


def stage_bookings_table(bookings: DataFrame, path: str, ranges=ID_RANGES) -> None:
    """Replace the source table at ``path`` with the export, with ``date_time`` typed, stored in one
    folder per id range (``id_range=0`` to ``9``). Each task writes its rows to
    their range folders, so staging needs no shuffle, and a range read opens only
    its own folder."""
    column, lower, upper, partitions = ranges
    typed = bookings.withColumn("date_time", parse_timestamp("date_time"))
    staged = typed.withColumn(RANGE_COLUMN, range_index(column, lower, upper, partitions))
    VersionedTable(bookings.sparkSession, path).publish(staged, partition_by=(RANGE_COLUMN,))


def read_source(spark: SparkSession, source_path: str) -> DataFrame:
    """The staged source table without its range folder column."""
    return VersionedTable(spark, source_path).read().drop(RANGE_COLUMN)


def extract_changed(spark: SparkSession, source_path: str, since: dt.datetime,
                    ranges=ID_RANGES, time_col: str = "date_time") -> DataFrame:
    """Rows of the source table at or after ``since``, read range by range (one
    pruned scan per id-range folder, the mark pushed into each), with the time
    given back as export text."""
    partitions = ranges[3]
    staged = VersionedTable(spark, source_path).read()
    delta = read_range_partitions(staged, RANGE_COLUMN, partitions,
                                  where=F.col(time_col) >= up.mark_literal(since))
    return delta.withColumn(time_col, format_timestamp(time_col))


def load_increment(spark: SparkSession, source_path: str, table: VersionedTable, control: ControlTable,
                   name: str = SOURCE, keys=KEYS,
                   lookback: dt.timedelta = dt.timedelta(0), ranges=ID_RANGES,
                   time_col: str = "date_time",
                   advance_to: dt.datetime | None = None, mark_idle: bool = True) -> LoadResult:
    """Upsert the rows changed since the mark of ``name`` into ``table``, publish the
    merged rows as its new version and then advance the mark. After a failure at any
    point, the same call again gives the same table.

    The new mark is the latest extracted time, or ``advance_to`` when given (for
    instance a clock reading taken before the extract); either way it never moves
    backwards. The extracted row count and latest time are gathered by an
    observation on the write itself, so the delta is not scanned a second time. With
    ``mark_idle`` a load that extracts nothing appends the old mark again.
    """
    mark = control.current(name)
    if mark is None:
        raise ValueError(f"no mark for {name!r}; seed the control table first")
    delta = extract_changed(spark, source_path, mark - lookback, ranges, time_col)
    seen = Observation(f"{name}_delta")
    observed = delta.observe(seen, F.count(F.lit(1)).alias("rows"),
                             F.max(parse_timestamp(time_col)).alias("latest"))
    target = table.read()
    cols = target.columns
    merged = observed.select(*cols).unionByName(up.unmatched(target, delta, keys).select(*cols))
    path = table.publish(merged)
    stats = seen.get
    after = mk.next_mark(mark, advance_to if advance_to is not None else stats.get("latest"))
    if mark_idle or stats.get("rows"):
        control.append(mk.mark_row(spark, name, after))
    return LoadResult(mark, after, int(stats.get("rows", 0)), path)


def _prepare(spark: SparkSession, root: str, job: str):
    folder = run_folder(spark, job)
    control = ControlTable(spark, os.path.join(folder, "control"))
    control.create(initial=read_table(spark, root, "load_marks"))
    source = os.path.join(folder, "source_bookings")
    stage_bookings_table(read_table(spark, root, "bookings"), source)
    return folder, control, source


def _run_load(spark: SparkSession, root: str, job: str, lookback: dt.timedelta):
    folder, control, source = _prepare(spark, root, job)
    table = VersionedTable(spark, os.path.join(folder, "warehouse"), table_path(root, "bookings_dw"))
    result = load_increment(spark, source, table, control, lookback=lookback)
    return result, control


def booking_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse table after one load by mark, read back from its new folder."""
    result, _ = _run_load(spark, root, "booking_incremental_load", dt.timedelta(0))
    return spark.read.parquet(result.table_path)


def successive_loads(exports: Iterable[DataFrame], source_path: str, table: VersionedTable,
                     control: ControlTable) -> list[LoadResult]:
    """Load ``exports`` one after another into ``table``.

    Each replaces the staged source table, its rows since the mark replace the table's rows of
    the same keys, and the next load continues from the mark that this one left. Readers find
    the table at the same place after every load. One mark is appended for each load that
    extracted rows. A source without a mark is loaded from its beginning.
    """
    seed_marks(table.spark, control, [SOURCE])
    results = []
    for export in exports:
        stage_bookings_table(export, source_path)
        results.append(load_increment(table.spark, source_path, table, control, mark_idle=False))
    return results


def warehouse_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Bookings that the export and the freshly loaded warehouse table don't hold alike."""
    loaded = booking_incremental_load(spark, root)
    return up.differences(read_table(spark, root, "bookings"), loaded, KEYS)


def keep_history(versions: DataFrame, history_path: str, unreadable_path: str) -> None:
    """Write every version in ``versions`` with its period, and apart the rows whose time can't be read."""
    versions.where(parse_timestamp("date_time").isNull()).write.parquet(unreadable_path)
    up.history(versions, KEYS).write.parquet(history_path)


def booking_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each booking that the export or the warehouse knows, with the period in which it held."""
    folder = run_folder(spark, "booking_history")
    path = os.path.join(folder, "history")
    versions = read_table(spark, root, "bookings").unionByName(read_table(spark, root, "bookings_dw"))
    keep_history(versions, path, os.path.join(folder, "unreadable"))
    return spark.read.parquet(path)


def incremental_load_lookback(spark: SparkSession, root: str) -> DataFrame:
    """As the load by mark, but re-extracting from 45 days before the mark so that
    rows saved late are still caught."""
    result, _ = _run_load(spark, root, "incremental_load_lookback", LOOKBACK)
    return spark.read.parquet(result.table_path)


def advance_mark(spark: SparkSession, root: str) -> DataFrame:
    """The control table after a load: the new mark appended after the write."""
    _, control = _run_load(spark, root, "advance_mark", dt.timedelta(0))
    return control.read()


def stage_bookings(spark: SparkSession, root: str) -> DataFrame:
    """The export copied to a new source table with ``date_time`` typed."""
    path = os.path.join(run_folder(spark, "stage_bookings"), "source_bookings")
    stage_bookings_table(read_table(spark, root, "bookings"), path)
    return read_source(spark, path)


def changed_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Bookings saved at or after the current mark, extracted from the staged source
    table in 10 id ranges with the mark pushed into each scan."""
    _, control, source = _prepare(spark, root, "changed_bookings")
    return extract_changed(spark, source, control.current(SOURCE))


def init_marks(spark: SparkSession, root: str) -> DataFrame:
    """The control table after seeding every known source without a mark."""
    control = ControlTable(spark, os.path.join(run_folder(spark, "init_marks"), "control"))
    control.create(initial=read_table(spark, root, "load_marks"))
    seed_marks(spark, control, SOURCES)
    return control.read()


def seed_marks(spark: SparkSession, control: ControlTable, names) -> int:
    """Append a 1900-01-01 mark for each name without one; returns rows added.
    A second run adds nothing."""
    control.create()
    seeds = mk.missing_seeds(spark, control.read(), names).collect()
    if seeds:
        control.append(spark.createDataFrame(seeds, control.read().schema))
    return len(seeds)


def current_marks(spark: SparkSession, root: str) -> DataFrame:
    return mk.current_marks(read_table(spark, root, "load_marks"))


def _delta(spark: SparkSession, root: str) -> tuple[DataFrame, dt.datetime]:
    mark = mk.mark_of(read_table(spark, root, "load_marks"), SOURCE)
    return up.changed_since(read_table(spark, root, "bookings"), mark), mark


def unmatched_target(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows the current delta does not replace."""
    delta, _ = _delta(spark, root)
    return up.unmatched(read_table(spark, root, "bookings_dw"), delta)


def late_bookings_missed(spark: SparkSession, root: str) -> DataFrame:
    """Bookings saved before the mark yet absent from the warehouse: a load by mark
    never picks them up."""
    mark = mk.mark_of(read_table(spark, root, "load_marks"), SOURCE)
    early = up.before(read_table(spark, root, "bookings"), mark)
    return up.unmatched(early, read_table(spark, root, "bookings_dw"))


def _count(df: DataFrame, stage: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")


def booking_merge_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows at each stage of the upsert, in one aggregation over tagged rows."""
    delta, _ = _delta(spark, root)
    target = read_table(spark, root, "bookings_dw")
    kept = up.unmatched(target, delta)
    tagged = reduce(DataFrame.unionByName, [
        delta.select(F.lit("delta").alias("_part")),
        target.select(F.lit("target").alias("_part")),
        kept.select(F.lit("unmatched").alias("_part"))])
    part = F.col("_part")
    counts = tagged.agg(F.count(F.when(part == "delta", 1)).alias("delta_rows"),
                        F.count(F.when(part == "target", 1)).alias("target_rows"),
                        F.count(F.when(part == "unmatched", 1)).alias("unmatched_rows"))
    return counts.withColumn("merged_rows", F.col("delta_rows") + F.col("unmatched_rows"))


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of each stage of the hotel, booking and weather jobs."""
    hotels = read_table(spark, root, "hotels")
    invalid = hotels.where(missing_coordinates("latitude", "longitude"))
    valid = ht.valid_coordinates(hotels)
    final = ht.cleanse_hotels(hotels, read_table(spark, root, "geocodes"))
    delta, _ = _delta(spark, root)
    target = read_table(spark, root, "bookings_dw")
    merged = up.upsert(target, delta)
    messages = read_table(spark, root, "weather_log")
    parts = [_count(hotels, "hotels_raw"), _count(invalid, "hotels_invalid"),
             _count(valid, "hotels_valid_distinct"), _count(final, "hotels_final"),
             _count(delta, "bookings_delta"), _count(target, "bookings_target"),
             _count(merged, "bookings_merged"), _count(messages, "weather_messages")]
    return reduce(DataFrame.unionByName, parts)
