"""Booking validation: typed dates, idle days between check-ins, valid and invalid
bookings, duplicate keys, ordered limits and repeatable samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import is_unreadable, parse_date, parse_timestamp
from innsight.session import checkpoint_root
from innsight.sources.tables import POSITION

VALID_IDLE_DAYS = (2, 30)
DAY = "_idle_day"


def typed_bookings(bookings: DataFrame) -> DataFrame:
    """``date_time`` as ``timestamp_ntz``, ``srch_ci``/``srch_co`` as dates.

    Unreadable text (impossible dates, other layouts) becomes NULL; other columns
    are unchanged and keep their places.
    """
    typed = {
        "date_time": parse_timestamp("date_time"),
        "srch_ci": parse_date("srch_ci"),
        "srch_co": parse_date("srch_co"),
    }
    return bookings.select(*[typed[c].alias(c) if c in typed else F.col(c)
                             for c in bookings.columns])


def bad_date_bookings(bookings: DataFrame) -> DataFrame:
    """Rows whose booking time or stay dates are present but unreadable."""
    bad = (is_unreadable("date_time", parse_timestamp("date_time"))
           | is_unreadable("srch_ci", parse_date("srch_ci"))
           | is_unreadable("srch_co", parse_date("srch_co")))
    return bookings.where(bad)


def add_row_position(df: DataFrame) -> tuple[DataFrame, tuple[str, ...]]:
    """Give rows a stable identity when the input has none.

    The identity from ``monotonically_increasing_id`` depends on the physical split
    of its input, so the frame is checkpointed (to the shared checkpoint folder) to
    pin it before it is used by more than one branch of a plan.
    """
    checkpoint_root(df.sparkSession)  # the shared folder must be set before a checkpoint
    name = "_pos_seq"
    pinned = df.withColumn(name, F.monotonically_increasing_id()).checkpoint(eager=True)
    return pinned, (name,)


def first_rows(bookings: DataFrame, partition: str = "hotel_id", date: str = "srch_ci",
               tie_break: Sequence[str] = ("id", "date_time"),
               position: Sequence[str] = POSITION) -> DataFrame:
    """One row per (hotel, check-in date) group: the group's first booking in full
    (``_first``, a struct of every column but the hotel) and ``_gap``, the days since
    the hotel's previous check-in date (NULL for a hotel's first date, for the group
    of unreadable dates and for the date right after that group). ``bookings`` must
    carry the ``position`` columns; pass the result to ``idle_days`` or
    ``valid_first_rows`` only together with the same input.

    Rows of one hotel are ordered by check-in date (NULL first), then ``tie_break``,
    then every other column in table order (NULL first), then ``position``.
    """
    position = tuple(position)
    data_cols = [c for c in bookings.columns if c not in position]
    rest = [c for c in data_cols if c not in (partition, date, *tie_break)]
    order = [*tie_break, *rest, date, *position]
    keyed = bookings.withColumn(DAY, parse_date(date))
    firsts = (keyed.groupBy(partition, DAY)
              .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_first")))
    by_date = Window.partitionBy(partition).orderBy(F.col(DAY).asc_nulls_first())
    return firsts.withColumn("_gap", F.datediff(F.col(DAY), F.lag(DAY).over(by_date)))


def idle_days(bookings: DataFrame, partition: str = "hotel_id", date: str = "srch_ci",
              tie_break: Sequence[str] = ("id", "date_time"),
              position: Sequence[str] | None = POSITION,
              name: str = "idle_days", firsts: DataFrame | None = None) -> DataFrame:
    """Days since the same hotel's previous check-in, per booking.

    Rows of one hotel are ordered by check-in date (NULL first), then ``tie_break``,
    then every other column in table order (NULL first). A row's idle days are the
    days from the previous row's check-in to its own, or 0 when there is no previous
    row or either date is NULL.

    Only the first row of each (hotel, check-in date) group can score above 0: every
    later row in the group follows a row with the same date. So the operator never
    sorts a hotel's bookings as one window partition (a single hotel may hold a large
    share of all rows). Instead it

    1. aggregates each (hotel, date) group to its first row (partial aggregation
       before the shuffle, so hot groups collapse map-side),
    2. takes the gap to the previous date over the distinct dates of each hotel, a
       window bounded by the calendar rather than by the number of bookings, and
    3. joins the gaps back to their rows by row identity, a key with no skew.

    ``position`` names columns that identify each row uniquely (see
    ``innsight.sources.tables.with_position``); exact copies are told apart by it, so
    only one copy takes the gap. When absent, an identity is added and pinned with a
    checkpoint. ``firsts``, the result of ``first_rows`` on the same input, may be
    passed to share it with other outputs.
    """
    if position is None or not all(p in bookings.columns for p in position):
        bookings, position = add_row_position(bookings)
    position = tuple(position)
    if firsts is None:
        firsts = first_rows(bookings, partition, date, tie_break, position)
    gaps = (firsts
            .select(*[F.col("_first").getField(p).alias(p) for p in position], "_gap")
            .where(F.col("_gap").isNotNull()))
    scored = bookings.join(gaps, list(position), "left")
    return scored.select(*[F.col(c) for c in bookings.columns],
                         F.coalesce(F.col("_gap"), F.lit(0)).cast("int").alias(name))


def valid_first_rows(bookings: DataFrame, partition: str = "hotel_id", date: str = "srch_ci",
                     tie_break: Sequence[str] = ("id", "date_time"),
                     position: Sequence[str] | None = POSITION,
                     bounds=VALID_IDLE_DAYS, name: str = "idle_days",
                     firsts: DataFrame | None = None) -> DataFrame:
    """The valid bookings, read straight from the per-(hotel, date) first rows.

    A booking is valid only when it is the first of its group and the gap lies
    within ``bounds``; every other row scores 0. So the valid set is one row per
    qualifying group, already held whole in the group's ``_first`` struct: no
    second scan of the bookings and no join back. Output columns are the input's
    (row identity dropped) plus ``name``.
    """
    if position is None or not all(p in bookings.columns for p in position):
        bookings, position = add_row_position(bookings)
    position = tuple(position)
    if firsts is None:
        firsts = first_rows(bookings, partition, date, tie_break, position)
    valid = firsts.where(F.col("_gap").between(bounds[0], bounds[1]))
    cols = [c for c in bookings.columns if c not in position]
    return valid.select(*[F.col(partition) if c == partition else F.col("_first").getField(c).alias(c)
                          for c in cols], F.col("_gap").cast("int").alias(name))


def idle_days_summary(bookings: DataFrame, partition: str = "hotel_id", date: str = "srch_ci",
                      tie_break: Sequence[str] = ("id", "date_time"),
                      position: Sequence[str] | None = POSITION) -> tuple[DataFrame, DataFrame]:
    """(rows per hotel, non-zero gaps per hotel): enough to count bookings by idle
    days without scoring each row. Every row not first in its group, and every first
    row without a gap, scores 0."""
    if position is None or not all(p in bookings.columns for p in position):
        bookings, position = add_row_position(bookings)
    totals = bookings.groupBy(partition).agg(F.count(F.lit(1)).alias("_rows"))
    gaps = (first_rows(bookings, partition, date, tie_break, position)
            .where(F.col("_gap").isNotNull()).select(partition, "_gap"))
    return totals, gaps


def is_valid(idle: str | Column = "idle_days", bounds=VALID_IDLE_DAYS) -> Column:
    c = F.col(idle) if isinstance(idle, str) else idle
    return c.between(bounds[0], bounds[1])


def valid_bookings(scored: DataFrame, bounds=VALID_IDLE_DAYS) -> DataFrame:
    """Bookings whose idle days lie within ``bounds`` (inclusive), repeats kept."""
    return scored.where(is_valid("idle_days", bounds))


def invalid_bookings(scored: DataFrame, bounds=VALID_IDLE_DAYS) -> DataFrame:
    """Bookings outside ``bounds``, each distinct row once (NULLs compare equal).

    Together with ``valid_bookings`` (repeats removed) this covers every row once.
    """
    return scored.where(~is_valid("idle_days", bounds)).distinct()


def split_bookings(scored: DataFrame, bounds=VALID_IDLE_DAYS) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) as two outputs of one scoring."""
    return valid_bookings(scored, bounds), invalid_bookings(scored, bounds)


def idle_days_histogram(scored: DataFrame) -> DataFrame:
    """Rows per idle-days value, from scored rows."""
    return scored.groupBy("idle_days").agg(F.count(F.lit(1)).alias("bookings"))


def idle_days_histogram_from_summary(totals: DataFrame, gaps: DataFrame) -> DataFrame:
    """Rows per idle-days value from ``idle_days_summary``: each gap is one row with
    that value, and all remaining rows score 0 (counted as all rows minus one per
    gap, in one aggregation)."""
    non_zero = gaps.groupBy(F.col("_gap").cast("int").alias("idle_days")).agg(
        F.count(F.lit(1)).alias("bookings"))
    parts = totals.select(F.col("_rows").alias("_n")).unionByName(
        gaps.select(F.lit(-1).cast("long").alias("_n")))
    zero = (parts.agg(F.sum("_n").alias("bookings"))
            .select(F.lit(0).alias("idle_days"), "bookings")
            .where(F.col("bookings") > 0))
    return non_zero.unionByName(zero)


def validity_counts(scored: DataFrame, key: str = "hotel_id",
                    bounds=VALID_IDLE_DAYS) -> DataFrame:
    """Valid and other bookings per hotel, from scored rows."""
    valid = is_valid("idle_days", bounds)
    return scored.groupBy(key).agg(
        F.count(F.when(valid, 1)).alias("valid_bookings"),
        F.count(F.when(~valid, 1)).alias("other_bookings"),
    )


def validity_counts_from_summary(totals: DataFrame, gaps: DataFrame, key: str = "hotel_id",
                                 bounds=VALID_IDLE_DAYS) -> DataFrame:
    """Valid and other bookings per hotel from ``idle_days_summary``: one valid row
    per gap within ``bounds``; the hotel's other rows are the rest."""
    valid = (gaps.where(F.col("_gap").between(bounds[0], bounds[1]))
             .groupBy(key).agg(F.count(F.lit(1)).alias("valid_bookings")))
    joined = totals.join(valid, key, "left")
    n_valid = F.coalesce(F.col("valid_bookings"), F.lit(0))
    return joined.select(key, n_valid.alias("valid_bookings"),
                         (F.col("_rows") - n_valid).alias("other_bookings"))


def duplicate_keys(bookings: DataFrame, keys: Sequence[str] = ("id", "hotel_id")) -> DataFrame:
    """Keys carried by two or more rows, with the row count and the number of
    distinct rows among them (NULLs equal; 1 means exact repeats only).

    Two aggregations, each with map-side partial aggregation: copies of a row
    collapse before the first shuffle, rows of a key before the second.
    """
    per_row = bookings.groupBy(*bookings.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(*keys)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1))


def first_values_bound(df: DataFrame, column: str, n: int, ranges: int = 1000) -> int | None:
    """A value of the whole-number ``column`` up to which at least ``n`` rows lie, NULLs first, but
    not many more than that; None when there are fewer rows.

    Rows are counted in ``ranges`` equal ranges, and again inside the range where the total
    passes ``n`` while that one alone holds more than ``n`` rows. Only this column is read.
    """
    value = F.col(column)
    low, high, before = df.agg(F.min(value), F.max(value), F.count_if(value.isNull())).first()
    while low is not None:
        width = (high - low) // ranges + 1
        counts = (df.where(value.between(low, high)).groupBy(F.floor((value - low) / width).alias("range"))
                  .agg(F.count(F.lit(1)).alias("rows")).orderBy("range").collect())
        for row in counts:
            if before + row["rows"] >= n:
                break
            before += row["rows"]
        else:
            return None
        low, high = low + row["range"] * width, min(high, low + (row["range"] + 1) * width - 1)
        if width == 1 or row["rows"] <= n:
            return high
    return None


def first_by(df: DataFrame, n: int, leading: Sequence[str]) -> DataFrame:
    """The first ``n`` rows ordered by ``leading`` then every other column (NULL
    first). The first of ``leading`` holds whole numbers.

    A bound on it is found first and pushed into the scan, so the ordering, a top-k without
    a full sort, gets little more than ``n`` rows in total rather than ``n`` from every task.
    """
    rest = [c for c in df.columns if c not in leading]
    order = [F.col(c).asc_nulls_first() for c in (*leading, *rest)]
    bound, first = first_values_bound(df, leading[0], n), F.col(leading[0])
    return (df if bound is None else df.where(first.isNull() | (first <= bound))).orderBy(*order).limit(n)


def hash_sample(df: DataFrame, fraction: float, seed: int,
                identity: Sequence[str] | None = POSITION) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With a row identity the draw is a hash of that identity and the seed, so the
    same rows come back on every run whatever the cluster's split sizes; without
    one it falls back to ``DataFrame.sample`` with the seed.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if identity is None or not all(c in df.columns for c in identity):
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    unit = F.pmod(draw, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return df.where(unit < F.lit(fraction))
