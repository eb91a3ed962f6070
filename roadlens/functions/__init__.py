"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from roadlens.functions.geo import grid_cell, haversine_m
from roadlens.functions.timecols import (
    epoch_micros,
    seconds_between,
    utc_day,
    utc_hour_of_day,
    utc_hour_start,
    window_start,
)
from roadlens.functions.units import MISSING_SPEED, kmh

__all__ = [
    "MISSING_SPEED",
    "epoch_micros",
    "grid_cell",
    "haversine_m",
    "kmh",
    "seconds_between",
    "utc_day",
    "utc_hour_of_day",
    "utc_hour_start",
    "window_start",
]
