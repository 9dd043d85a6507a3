"""Keyed upsert of a delta into a target table, and the extraction of the delta."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import parse_timestamp


def changed_since(df: DataFrame, mark: dt.datetime, time_col: str = "date_time",
                  parsed: bool = False) -> DataFrame:
    """Rows whose time is at or after ``mark``; a NULL or unreadable time never
    qualifies. With ``parsed`` the column is already a timestamp, and the
    comparison with a typed literal is pushed into the scan."""
    t = F.col(time_col) if parsed else parse_timestamp(time_col)
    return df.where(t >= mark_literal(mark))


def before(df: DataFrame, mark: dt.datetime, time_col: str = "date_time") -> DataFrame:
    """Rows whose readable time is before ``mark``."""
    return df.where(parse_timestamp(time_col) < mark_literal(mark))


def mark_literal(mark: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal. Built from text, so neither the Python process's
    time zone nor the session's can shift it."""
    return F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz")


def unmatched(target: DataFrame, delta: DataFrame,
              keys: Sequence[str] = ("id", "hotel_id")) -> DataFrame:
    """Target rows whose key is carried by no delta row (NULL keys never match).

    The delta's keys are de-duplicated before the anti-join, which shuffles on the
    whole key; a single hotel's share of rows does not concentrate there because
    the key includes the booking id.
    """
    delta_keys = delta.select(*keys).distinct()
    return target.join(delta_keys, list(keys), "left_anti").select(*target.columns)


def upsert(target: DataFrame, delta: DataFrame,
           keys: Sequence[str] = ("id", "hotel_id")) -> DataFrame:
    """Every delta row plus every target row the delta does not replace.

    Repeats and several versions of one key inside the delta all survive; rows
    missing from the delta never delete target rows.
    """
    cols = target.columns
    return delta.select(*cols).unionByName(unmatched(target, delta, keys).select(*cols))


def differences(source: DataFrame, target: DataFrame, keys: Sequence[str] = ("id", "hotel_id")) -> DataFrame:
    """Keys whose distinct rows in ``source`` and in ``target`` are not the same set: the keys,
    ``status`` (``missing`` in the target, ``deleted`` from the source, or ``different``) and the
    distinct rows on each side, ``export_rows`` and ``warehouse_rows``.

    Rows are equal when all columns of ``source`` are, NULLs included. Both tables are laid end to end
    and grouped, first by whole rows, where copies collapse before the shuffle, then by key;
    nothing is joined, so a key with many versions on both sides makes no pairs.
    """
    told = lambda df, side: df.select(*source.columns, F.lit(side).alias("_target"))
    rows = told(source, False).unionByName(told(target, True)).groupBy(*source.columns).agg(
        F.max("_target").alias("_in_target"), (~F.min("_target")).alias("_in_source"))
    counted = rows.groupBy(*keys).agg(
        F.count_if("_in_source").alias("export_rows"), F.count_if("_in_target").alias("warehouse_rows"),
        F.count_if(F.col("_in_source") & F.col("_in_target")).alias("_same"))
    status = (F.when(F.col("warehouse_rows") == 0, "missing").when(F.col("export_rows") == 0, "deleted").otherwise("different"))
    return counted.where((F.col("_same") < F.col("export_rows")) | (F.col("_same") < F.col("warehouse_rows"))).select(
        *keys, status.alias("status"), "export_rows", "warehouse_rows")


def history(versions: DataFrame, keys: Sequence[str] = ("id", "hotel_id"), time_col: str = "date_time") -> DataFrame:
    """Every distinct row of ``versions`` with the period in which it held: from its own time
    (``valid_from``) to the next later one of its key (``valid_to``, NULL for the last).

    Rows saved at the same time share their period. Rows without a readable time are left out.
    Periods are worked out among the distinct times of a key and joined back to the rows.
    """
    rows = versions.distinct().withColumn("valid_from", parse_timestamp(time_col)).where(F.col("valid_from").isNotNull())
    later = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from"))
    times = versions.select(*keys, parse_timestamp(time_col).alias("valid_from")).where(F.col("valid_from").isNotNull()).distinct()
    periods = times.withColumn("valid_to", later)
    return rows.join(periods, [*keys, "valid_from"]).select(*versions.columns, "valid_from", "valid_to")
