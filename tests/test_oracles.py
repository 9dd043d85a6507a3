"""Each job compared with its expected-result SQL, run by DuckDB over the same tables.

The Spark result is written to Parquet and DuckDB checks that the two multisets
are equal with EXCEPT ALL in both directions, so large results never pass
through Python.
"""

import importlib
import os
from pathlib import Path

import duckdb
import pytest

from innsight.plans.hotels import hotel_cleansing_from_csv
from innsight.sources.files import write_csv
from innsight.sources.tables import read_table

SQL_DIR = Path(__file__).resolve().parent.parent / "innsight" / "plans"
TABLES = ["bookings", "bookings_dw", "hotels", "geocodes", "weather", "weather_log", "load_marks"]
MODULES = ["innsight.plans.bookings", "innsight.plans.hotels", "innsight.plans.matching",
           "innsight.plans.stays", "innsight.plans.weather", "innsight.plans.loads", "innsight.plans.weather_loads",
           "innsight.streaming.weather_stream", "innsight.streaming.booking_stream"]
# Results that multiply bookings by readings: checked on the smallest tables only.
FAN_OUT = {"bookings_with_weather", "stay_report", "stay_report_as_written"}


def job(name):
    for module in MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if fn is not None:
            return fn
    if name == "hotel_cleansing":
        def run(spark, root):
            folder = os.path.join(spark.sparkContext.getCheckpointDir(), "oracle_hotels")
            csv_path = os.path.join(folder, f"csv-{abs(hash(root))}")
            write_csv(read_table(spark, root, "hotels"), csv_path, mode="overwrite")
            return hotel_cleansing_from_csv(spark, csv_path, read_table(spark, root, "geocodes"),
                                            os.path.join(folder, f"out-{os.urandom(6).hex()}"))
        return run
    raise LookupError(name)


def compare(spark, root, name, tmp_path):
    df = job(name)(spark, root)
    out = str(tmp_path / name)
    df.write.parquet(out)
    con = duckdb.connect()
    try:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
        con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{out}/*.parquet')")
        con.execute(f"CREATE VIEW want AS {(SQL_DIR / f'{name}.sql').read_text()}")
        got_desc = con.execute("DESCRIBE got").fetchall()
        want_cols = [r[0] for r in con.execute("DESCRIBE want").fetchall()]
        assert [r[0] for r in got_desc] == want_cols
        # sums and averages may differ in the last bits between engines
        cols = ", ".join(f'ROUND("{n}", 9)' if t in ("DOUBLE", "FLOAT") else f'"{n}"'
                         for n, t, *_ in got_desc)
        got_sql, want_sql = f"SELECT {cols} FROM got", f"SELECT {cols} FROM want"
        missing = con.execute(f"SELECT COUNT(*) FROM ({want_sql} EXCEPT ALL {got_sql})").fetchall()[0][0]
        extra = con.execute(f"SELECT COUNT(*) FROM ({got_sql} EXCEPT ALL {want_sql})").fetchall()[0][0]
        total = con.execute("SELECT COUNT(*) FROM want").fetchall()[0][0]
    finally:
        con.close()
    assert (missing, extra) == (0, 0), f"{name}: {missing} missing, {extra} unexpected of {total}"


NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, data_dir, name, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    compare(spark, root, name, tmp_path)


@pytest.mark.parametrize("name", [n for n in NAMES if n not in FAN_OUT])
def test_matches_expected_sql_on_odd_rows(spark, data_dir, name, tmp_path):
    compare(spark, os.path.join(data_dir, "odd"), name, tmp_path)
