"""Daily temperatures of the months to come, from each station's yearly course."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR = 365.2425
LEAST_DAYS = 180
DAYS_AHEAD = 153
#: Pull towards 0 on the yearly and the half-yearly wave, in days of evidence. A station that was
#: read for half a year says little about the other half.
PULL = (1.0, 10.0)


def _waves(days: np.ndarray) -> np.ndarray:
    turns = 2 * math.pi * np.asarray(days, float)[:, None] / YEAR
    return np.hstack([np.ones_like(turns), np.cos(turns), np.sin(turns), np.cos(2 * turns), np.sin(2 * turns)])


def yearly_course(days: np.ndarray, values: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Values on the days ``ahead`` of a yearly and a half-yearly wave fitted to ``values`` on ``days`` (numbers of days)."""
    known = _waves(days)
    pull = np.diag([0.0, PULL[0], PULL[0], PULL[1], PULL[1]])
    middle = values.mean()
    return middle + _waves(ahead) @ np.linalg.solve(known.T @ known + pull, known.T @ (values - middle))


def forecast(readings: DataFrame, days_ahead: int = DAYS_AHEAD, least_days: int = LEAST_DAYS) -> DataFrame:
    """Expected Celsius average of each station for every one of the ``days_ahead`` days after the last reading of all.

    ``readings`` holds one row for each station (lat, lng) and day (wthr_date), as cleansed weather
    does, so a station's rows are bounded by the calendar. Stations with fewer than ``least_days`` rows are left out.
    """
    day = F.unix_date(F.to_date("wthr_date"))
    dated = readings.select("lat", "lng", day.alias("day"), "avg_tmpr_c")
    last = dated.agg(F.max("day")).first()[0] or 0

    def station(rows: pd.DataFrame) -> pd.DataFrame:
        if len(rows) < least_days:
            return pd.DataFrame({"lat": [], "lng": [], "day": [], "forecast_c": []})
        rows = rows.sort_values("day")
        ahead = np.arange(last + 1, last + 1 + days_ahead)
        expected = yearly_course(rows["day"].to_numpy(), rows["avg_tmpr_c"].to_numpy(), ahead)
        return pd.DataFrame({"lat": rows["lat"].iloc[0], "lng": rows["lng"].iloc[0], "day": ahead, "forecast_c": expected})

    found = dated.groupBy("lat", "lng").applyInPandas(station, "lat double, lng double, day int, forecast_c double")
    return found.select("lat", "lng", F.date_from_unix_date("day").cast("string").alias("wthr_date"), "forecast_c")
