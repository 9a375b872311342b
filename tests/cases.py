"""Synthetic ``(patient, rate, seconds)`` readings, with one patient per edge case of the alert rule."""

import math

_EDGE_CASE_SERIES = {
    "sustained": [(101, 0), (103, 30), (104, 120), (106, 150)],
    "exactly at the threshold": [(100, 0), (100, 30), (120, 120)],
    "normal window between": [(130, 0), (90, 120), (130, 240)],
    "empty window between": [(130, 0), (130, 240)],
    "run of four": [(110, 0), (111, 120), (112, 240), (113, 360)],
    "spike averaged away": [(180, 0), (70, 30), (70, 60), (70, 90), (110, 120)],
    "window boundary": [(110, 119.999999), (110, 120)],
    "one null rate": [(110, 0), (None, 30), (120, 120)],
    "window of nulls": [(110, 0), (None, 120), (110, 240)],
    "window with NaN": [(110, 0), (110, 120), (math.nan, 150), (110, 240)],
}

EDGE_READINGS = [
    (patient_id, *reading)
    for patient_id, series in enumerate(_EDGE_CASE_SERIES.values(), 1)
    for reading in series
]
EDGE_READINGS += [(None, 150, 0), (None, 150, 120), (None, 150, 99_999), (1, 150, None)]

EDGE_ALERTS = [
    (1, 0, 120, 105.0),
    (5, 0, 120, 111.0),
    (5, 120, 240, 112.0),
    (5, 240, 360, 113.0),
    (7, 0, 120, 110.0),
    (8, 0, 120, 120.0),
]
